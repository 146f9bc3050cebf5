"""Delivery and data-quality reports: redeliveries, republished readings and
the defects of the stored readings table, plus its de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolake.functions.time import shift
from thermolake.operators import validate
from thermolake.sources import tables

LATE_LOAD_SECONDS = 600
# Ids per chunk for the running maximum over load order; each chunk is one window partition.
LOAD_ORDER_CHUNK = 1 << 20


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Message ids delivered more than once, with exact copies and arrival span.

    Rows equal in message_id and received_at are exact copies of each
    other, so distinct arrivals stand for distinct rows and the payload
    text never has to be compared or shuffled.
    """
    m = tables.messages(spark, root)
    return (m.groupBy("message_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_distinct("received_at").alias("_arrivals"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"))
            .where(F.col("deliveries") > 1)
            .select("message_id", "deliveries", (F.col("deliveries") - F.col("_arrivals")).alias("exact_copies"),
                    "first_received_at", "last_received_at"))


def republished_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings a device published under more than one message id."""
    v = validate.valid_readings(tables.messages(spark, root))
    return (v.groupBy("device", "timestamp", "temperature")
            .agg(F.count_distinct("message_id").alias("messages"),
                 F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time"))
            .where(F.col("messages") > 1))


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                       chunk: int = LOAD_ORDER_CHUNK) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` over rows with a smaller ``order_col``.

    A running maximum over a whole table would put every row into one
    window partition.  Instead rows are cut into chunks of ``order_col``
    values: a window inside each chunk gives the local running maximum,
    and a window over the one-row-per-chunk maxima gives what earlier
    chunks contribute.
    """
    keyed = df.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk)))
    per_chunk = keyed.groupBy("_chunk").agg(F.max(value_col).alias("_chunk_max"))
    earlier = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select("_chunk", F.max("_chunk_max").over(earlier).alias("_carry"))
    inside = Window.partitionBy("_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (keyed.withColumn("_local", F.max(value_col).over(inside))
            .join(carry, on="_chunk", how="left")
            .withColumn(out_col, F.greatest("_local", "_carry"))
            .drop("_chunk", "_local", "_carry"))


def readings_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Defect counts of the stored readings table, one row per issue (zeros listed)."""
    r = tables.stored_readings(spark, root)
    key = ["device", "event_time", "timestamp", "temperature"]
    flagged = running_max_before(r, "reading_id", "event_time", "_prev_max")
    late = F.col("event_time") < shift(F.col("_prev_max"), -LATE_LOAD_SECONDS)
    counts = flagged.agg(
        F.count(F.lit(1)).alias("_total"),
        F.count(F.when(F.col("event_time").isNull(), 1)).alias("null_event_time"),
        F.count(F.when(F.col("device").isNull(), 1)).alias("null_device"),
        F.count(F.when(F.col("temperature").isNull(), 1)).alias("null_temperature"),
        F.count(F.when(F.isnan("temperature"), 1)).alias("nan_temperature"),
        F.count(F.when(late, 1)).alias("late_load"))
    # Grouping treats NULL as equal to NULL and NaN as equal to NaN.
    groups = r.groupBy(*key).count().agg(F.count(F.lit(1)).alias("_groups"))
    both = counts.crossJoin(groups).withColumn("repeated_reading", F.col("_total") - F.col("_groups"))
    issues = ["null_event_time", "null_device", "null_temperature", "nan_temperature", "repeated_reading", "late_load"]
    stacked = ", ".join(f"'{i}', `{i}`" for i in issues)
    return both.selectExpr(f"stack({len(issues)}, {stacked}) as (issue, rows)").withColumn("rows", F.col("rows").cast("long"))


def readings_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Stored readings without repeats, keeping each set's first-loaded row unchanged."""
    r = tables.stored_readings(spark, root)
    key = ["device", "event_time", "timestamp", "temperature"]
    first = (r.groupBy(*key)
             .agg(F.min_by(F.struct("reading_id", "event_time", "timestamp", "device", "temperature"),
                           F.col("reading_id")).alias("r")))
    return first.select("r.reading_id", "r.event_time", "r.timestamp", "r.device", "r.temperature")


# DuckDB references.
DUPLICATE_DELIVERIES_SQL = """
SELECT message_id, count(*) AS deliveries,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sensor_messages s2 WHERE s2.message_id = s.message_id)) AS exact_copies,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM sensor_messages s GROUP BY message_id HAVING count(*) > 1"""

READINGS_DEDUP_SQL = """
SELECT DISTINCT ON (device, event_time, "timestamp", temperature) reading_id, event_time, "timestamp", device, temperature
FROM sensor_readings ORDER BY device, event_time, "timestamp", temperature, reading_id"""

REPUBLISHED_READINGS_SQL = "WITH " + validate.VALID_READINGS_SQL + """
SELECT device, "timestamp", temperature, count(DISTINCT message_id) AS messages,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM valid_readings GROUP BY ALL HAVING count(DISTINCT message_id) > 1"""
