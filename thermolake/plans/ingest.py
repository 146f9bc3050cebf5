"""Jobs on raw messages and stored readings before enrichment: parsing,
validation, reject accounting, payload and size profiles, id assignment,
schema conformance, export as messages and registry checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolake import schemas
from thermolake.functions.ids import random_uuid
from thermolake.functions.time import seconds_between, utc_date, utc_hour
from thermolake.operators import lookup, validate
from thermolake.plans.enrichment import conform
from thermolake.sources import tables

RATED_MIN = -40.0
RATED_MAX = 85.0


def parse_json_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed fields of every message, NULL where absent or of the wrong JSON type."""
    return validate.parse_json_readings(tables.messages(spark, root))


def validate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Every message with its payload fields (valid rows) or its reject reason."""
    return validate.validate_readings(tables.messages(spark, root))


def reject_reason_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages per reason and their share of all input rows."""
    counts = (validate.validate_readings(tables.messages(spark, root))
              .groupBy(validate.REASON).agg(F.count(F.lit(1)).alias("rows")))
    # At most five groups: the total is a window over the aggregate.
    total = F.sum("rows").over(Window.partitionBy())
    return (counts.select(F.col(validate.REASON).alias("reason"), F.col("rows").alias("rejects"),
                          (F.col("rows") / total).alias("share"))
            .where(F.col("reason").isNotNull()))


def assign_row_uuid(spark: SparkSession, root: str) -> DataFrame:
    """A fresh random UUID for every valid delivery."""
    return (validate.valid_readings(tables.messages(spark, root))
            .select("message_id", random_uuid().alias("uuid")))


def conform_to_table_schema(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings with the required fields, in the results-table layout."""
    readings = tables.stored_readings(spark, root)
    keep = readings.where(F.col("device").isNotNull() & F.col("timestamp").isNotNull()
                          & F.col("temperature").isNotNull())
    return conform(keep)


def device_lookup_check(spark: SparkSession, root: str) -> DataFrame:
    """Registry problems: devices listed twice and devices without a location."""
    return lookup.registry_issues(tables.registry(spark, root))


def join_device_location(spark: SparkSession, root: str) -> DataFrame:
    """Each valid delivery with its registry location (NULL when unknown)."""
    valid = validate.valid_readings(tables.messages(spark, root))
    located = lookup.attach_location(valid, tables.registry(spark, root))
    return located.select("message_id", "event_time", "device", "location")


def encode_json_messages(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings as JSON message payloads: message_id, event_time, value."""
    r = tables.stored_readings(spark, root)
    sendable = (r.where(F.col("event_time").isNotNull() & F.col("device").isNotNull()
                        & F.col("temperature").isNotNull() & ~F.isnan("temperature")
                        & (F.abs("temperature") != F.lit(float("inf")))))
    value = F.to_json(F.struct("timestamp", "device", "temperature"), {"ignoreNullFields": "false"})
    return sendable.select(F.col("reading_id").cast("string").alias("message_id"), "event_time",
                           value.alias("value"))


def unsendable() -> Column:
    """Why a stored reading can't be sent as a message; NULL if it can."""
    return (F.when(F.col("event_time").isNull(), F.lit("missing_event_time"))
              .when(F.col("device").isNull(), F.lit("missing_device"))
              .when(F.col("temperature").isNull(), F.lit("missing_temperature"))
              .when(F.isnan("temperature") | (F.abs("temperature") == F.lit(float("inf"))),
                    F.lit("non_finite_temperature")))


def replay_rejects(readings: DataFrame) -> DataFrame:
    """Stored readings that cannot be sent as messages, with the reason."""
    return readings.withColumn("reason", unsendable()).where(F.col("reason").isNotNull())


def payload_shape_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: valid payloads, multi-line ones, whole-number temperatures, extra keys."""
    shaped = validate.payload_shape(tables.messages(spark, root))
    return (shaped.groupBy(utc_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("multi_line"), 1)).alias("multi_line"),
                 F.count(F.when(F.col("integer_temperature"), 1)).alias("integer_temperature"),
                 F.count(F.when(F.col("extra_keys"), 1)).alias("extra_keys")))


def message_size_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour: rows, NULL payloads, bytes in total and at most, payloads over 1 KiB."""
    m = tables.messages(spark, root).where(F.col("event_time").isNotNull())
    size = F.octet_length("value")
    return (m.groupBy(utc_hour("event_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
                 F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("total_bytes"),
                 F.max(size).cast("long").alias("max_bytes"),
                 F.count(F.when(size > 1024, 1)).alias("over_1kb")))


def out_of_range_readings(spark: SparkSession, root: str, low: float = RATED_MIN,
                          high: float = RATED_MAX) -> DataFrame:
    """Valid readings outside the probe's rated range [low, high]."""
    valid = validate.valid_readings(tables.messages(spark, root))
    return (valid.where((F.col("temperature") < F.lit(low)) | (F.col("temperature") > F.lit(high)))
            .select("message_id", "event_time", "device", "temperature"))


def _latency(m: DataFrame) -> DataFrame:
    return (m.where(F.col("event_time").isNotNull())
            .select(utc_hour("event_time").alias("hour_start"),
                    seconds_between("received_at", "event_time").alias("latency")))


def arrival_latency_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour of event time: rows, rows over a minute late, mean and worst delay."""
    lat = _latency(tables.messages(spark, root))
    return (lat.groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("latency") > 60, 1)).alias("late_rows"),
                 F.avg("latency").alias("avg_latency_seconds"),
                 F.max("latency").alias("max_latency_seconds")))


def approx_latency_quantiles(spark: SparkSession, root: str, accuracy: int = 2000) -> DataFrame:
    """Per UTC hour: exact row count and approximate p50, p95, p99 of arrival delay.

    ``percentile_approx`` keeps a mergeable sketch per group, so the
    partial aggregation runs map-side; rank error is at most rows / accuracy.
    """
    lat = _latency(tables.messages(spark, root))
    q = F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy)
    return (lat.groupBy("hour_start").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("hour_start", "rows", F.col("_q")[0].alias("p50_seconds"),
                    F.col("_q")[1].alias("p95_seconds"), F.col("_q")[2].alias("p99_seconds")))


# DuckDB references.
MESSAGE_SIZE_PROFILE_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS null_values, coalesce(sum(octet_length(encode(value))), 0)::BIGINT AS total_bytes,
       max(octet_length(encode(value)))::BIGINT AS max_bytes, count(*) FILTER (WHERE octet_length(encode(value)) > 1024) AS over_1kb
FROM sensor_messages WHERE event_time IS NOT NULL GROUP BY ALL"""

ARRIVAL_LATENCY_STATS_SQL = """
WITH l AS (SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start,
                  (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS latency
           FROM sensor_messages WHERE event_time IS NOT NULL)
SELECT hour_start, count(*) AS rows, count(*) FILTER (WHERE latency > 60) AS late_rows,
       avg(latency) AS avg_latency_seconds, max(latency) AS max_latency_seconds
FROM l GROUP BY hour_start"""

REJECT_REASON_SUMMARY_SQL = "WITH " + validate.VALID_READINGS_SQL + """
SELECT reject_reason AS reason, count(*) AS rejects, count(*) / (SELECT count(*) FROM sensor_messages) AS share
FROM checked WHERE reject_reason IS NOT NULL GROUP BY reject_reason"""

OUT_OF_RANGE_READINGS_SQL = "WITH " + validate.VALID_READINGS_SQL + """
SELECT message_id, event_time, device, temperature FROM valid_readings
WHERE temperature < -40 OR temperature > 85"""

JOIN_DEVICE_LOCATION_SQL = "WITH " + validate.VALID_READINGS_SQL + """
SELECT message_id, event_time, device, location FROM located"""

DEVICE_LOOKUP_CHECK_SQL = """
SELECT device, 'duplicate_device' AS issue, count(*) AS copies FROM device_locations GROUP BY device HAVING count(*) > 1
UNION ALL SELECT device, 'null_location', 1 FROM device_locations WHERE location IS NULL"""

CONFORM_TO_TABLE_SCHEMA_SQL = """
SELECT NULL::VARCHAR AS uuid, "timestamp", device, temperature, NULL::VARCHAR AS location,
       NULL::DOUBLE AS avg_temperature_of_the_last_minute_by_location
FROM sensor_readings WHERE device IS NOT NULL AND "timestamp" IS NOT NULL AND temperature IS NOT NULL"""

PAYLOAD_SHAPE_PROFILE_SQL = "WITH " + validate.VALID_READINGS_SQL + """
SELECT event_time::DATE AS day, count(*) AS messages, count(*) FILTER (contains(value, chr(10))) AS multi_line,
       count(*) FILTER (t_temp IN ('BIGINT', 'UBIGINT')) AS integer_temperature,
       count(*) FILTER (len(list_filter(json_keys(j), lambda k: k NOT IN ('timestamp', 'device', 'temperature'))) > 0) AS extra_keys
FROM (SELECT event_time, value, j, reject_reason, json_type(j, '$.temperature') AS t_temp FROM checked) WHERE reject_reason IS NULL GROUP BY ALL"""
