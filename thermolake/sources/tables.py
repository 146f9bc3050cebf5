"""Stored inputs: the landed message log, the device registry, stored readings.

Each table is one Parquet dataset under a root folder.  Readers return
lazy DataFrames; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGES = "sensor_messages"
REGISTRY = "device_locations"
READINGS = "sensor_readings"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def messages(spark: SparkSession, root: str) -> DataFrame:
    """The message log: message_id, event_time, received_at, value."""
    return read_table(spark, root, MESSAGES)


def registry(spark: SparkSession, root: str) -> DataFrame:
    """The device registry: device, location."""
    return read_table(spark, root, REGISTRY)


def stored_readings(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings loaded earlier: reading_id, event_time, timestamp, device, temperature."""
    return read_table(spark, root, READINGS)
