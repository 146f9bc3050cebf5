"""Schemas of the message envelope, the payload and the results table."""

from pyspark.sql.types import (DoubleType, LongType, StringType, StructField,
                               StructType, TimestampType)

# Column names of the results table, in table order.
UUID = "uuid"
TIMESTAMP = "timestamp"
DEVICE = "device"
TEMPERATURE = "temperature"
LOCATION = "location"
AVG_LAST_MINUTE = "avg_temperature_of_the_last_minute_by_location"

ENVELOPE = StructType([
    StructField("message_id", StringType()),
    StructField("event_time", TimestampType()),
    StructField("value", StringType()),
])

# The landed message log also records when each delivery arrived.
MESSAGE_LOG = StructType(ENVELOPE.fields + [StructField("received_at", TimestampType())])

REGISTRY = StructType([
    StructField("device", StringType()),
    StructField("location", StringType()),
])

STORED_READINGS = StructType([
    StructField("reading_id", LongType()),
    StructField("event_time", TimestampType()),
    StructField("timestamp", LongType()),
    StructField("device", StringType()),
    StructField("temperature", DoubleType()),
])

RESULT = StructType([
    StructField(UUID, StringType()),
    StructField(TIMESTAMP, LongType()),
    StructField(DEVICE, StringType()),
    StructField(TEMPERATURE, DoubleType()),
    StructField(LOCATION, StringType()),
    StructField(AVG_LAST_MINUTE, DoubleType()),
])

# Results from several sources in one table.
JOINED_RESULT = StructType([StructField("source", StringType()), RESULT[UUID], StructField("event_time", TimestampType())]
                           + [field for field in RESULT.fields if field.name != UUID])

# The full-refresh variant of the results table stores the device clock as text.
RECREATED_RESULT = StructType([
    StructField(UUID, StringType()),
    StructField(TIMESTAMP, StringType()),
    StructField(DEVICE, StringType()),
    StructField(TEMPERATURE, DoubleType()),
    StructField(LOCATION, StringType()),
    StructField(AVG_LAST_MINUTE, DoubleType()),
])

REJECT_REASONS = ("missing_event_time", "malformed", "missing_field", "wrong_type")
