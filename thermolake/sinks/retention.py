"""Thinning out a table of readings: new days stay in full, older ones as hourly summaries.

The table is a view over one version of its files.  Thinning writes the next
version and then points the view at it.  That is one change in the catalog, so no
reader sees a reading together with its summary, or neither.  Earlier versions
stay for readers that are still at them; delete them when none is left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.functions.time import utc_date, utc_hour


def with_extremes(readings: DataFrame) -> DataFrame:
    """Plain readings as rows of the table: each counts once, and is its own minimum and maximum."""
    return readings.select("reading_id", "event_time", "timestamp", "device", "temperature", F.lit(1).cast("long").alias("readings"),
                           F.col("temperature").alias("min_temperature"), F.col("temperature").alias("max_temperature"))


def _marked(table: DataFrame) -> DataFrame:
    """The table with ``old``: whether a row is from before the newest day and can be summed up."""
    newest = table.agg(utc_date(F.max("event_time")).alias("_newest"))  # one row
    finite = ~F.isnan("temperature") & (F.abs("temperature") < F.lit(float("inf")))
    old = (utc_date("event_time") < F.col("_newest")) & F.col("device").isNotNull() & finite
    return table.crossJoin(F.broadcast(newest)).withColumn("old", F.coalesce(old, F.lit(False))).drop("_newest")


def thinned(table: DataFrame) -> DataFrame:
    """The table with one row per device and hour before its newest day.

    Summaries count as the readings they replaced, so late readings can be added and thinned again.
    """
    rows, n = _marked(table), F.sum("readings")
    mean = F.when(F.count(F.lit(1)) == 1, F.first("temperature")).otherwise(F.sum(F.col("temperature") * F.col("readings")) / n)
    summaries = (rows.where("old").groupBy("device", utc_hour("event_time").alias("event_time"))
                 .agg(F.min("reading_id").alias("reading_id"), F.lit(None).cast("long").alias("timestamp"), mean.alias("temperature"),
                      n.alias("readings"), F.min("min_temperature").alias("min_temperature"), F.max("max_temperature").alias("max_temperature")))
    return rows.where("NOT old").drop("old").unionByName(summaries)


def _needs_thinning(table: DataFrame) -> bool:
    raw = F.col("timestamp").isNotNull() | (F.col("event_time") != utc_hour("event_time"))
    hours = _marked(table).where("old").groupBy("device", utc_hour("event_time")).agg(F.count(F.lit(1)).alias("n"), F.max(raw).alias("raw"))
    return not hours.where("n > 1 OR raw").isEmpty()


def publish(rows: DataFrame, name: str, folder: str) -> None:
    """Make ``rows`` the content of the table ``name``, whose versions are under ``folder``."""
    version = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(version)
    rows.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{version}`")


def thin(spark: SparkSession, name: str, folder: str) -> bool:
    """Thin out the table ``name``; return whether there was anything to do."""
    table = spark.table(name)
    if not _needs_thinning(table):
        return False
    publish(thinned(table), name, folder)
    return True
