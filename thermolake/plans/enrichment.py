"""The enrichment job: validate, locate, attach the sliding location mean.

For every valid reading: its payload fields, its device's location and
the mean temperature at that location over the 60 seconds ending where
the reading's 5-second bucket ends.  All readings of one location and
bucket therefore share one mean, which includes later readings of the
same bucket.  One output row per valid message delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake import schemas
from thermolake.functions.ids import random_uuid
from thermolake.operators import lookup, validate, windows
from thermolake.session import run_dir, stored, tasks_for

WINDOW_SIZE = 60
WINDOW_SLIDE = 5


def enriched_frame(messages: DataFrame, registry: DataFrame, size: float = WINDOW_SIZE,
                   slide: float = WINDOW_SLIDE, keep: tuple[str, ...] = (),
                   watermark_col: str | None = None) -> DataFrame:
    """Wide enriched readings: message_id, event_time, *keep, timestamp, device,
    temperature, location, window_end and the location mean (``avg_temperature``)."""
    valid = validate.valid_readings(messages, keep=keep)
    located = lookup.attach_location(valid, registry)
    return windows.with_window_mean(located, size, slide, mean_col="avg_temperature",
                                    watermark_col=watermark_col)


def conform(df: DataFrame, schema=schemas.RESULT) -> DataFrame:
    """The results-table columns in table order, cast to the table's types.

    Missing result columns are added as NULL; helper columns are dropped.
    """
    cols = []
    for field in schema.fields:
        c = F.col(field.name) if field.name in df.columns else F.lit(None)
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def to_results(enriched: DataFrame) -> DataFrame:
    """Assign each row a fresh UUID and conform to the results table."""
    return conform(enriched.withColumnRenamed("avg_temperature", schemas.AVG_LAST_MINUTE)
                   .withColumn(schemas.UUID, random_uuid()))


def enriched_results(messages: DataFrame, registry: DataFrame, size: float = WINDOW_SIZE,
                     slide: float = WINDOW_SLIDE) -> DataFrame:
    """The job's output rows in the results-table schema."""
    return to_results(enriched_frame(messages, registry, size, slide))


# Jobs over stored tables -------------------------------------------------

def _located(spark, root: str) -> DataFrame:
    from thermolake.sources import tables
    valid = validate.valid_readings(tables.messages(spark, root))
    return lookup.attach_location(valid, tables.registry(spark, root))


def _staged(spark, root: str) -> DataFrame:
    """The located readings, parsed once and stored: a window join reads them for its rows and for its means."""
    return stored(_located(spark, root), run_dir(spark, "located"))


def enriched_readings(spark, root: str) -> DataFrame:
    """The enrichment over the whole stored message table, in the results-table schema."""
    from thermolake.sources import tables
    return enriched_results(tables.messages(spark, root), tables.registry(spark, root))


def join_window_average(spark, root: str, size: float = WINDOW_SIZE, slide: float = WINDOW_SLIDE) -> DataFrame:
    """Each valid delivery with its location's mean from the window ending at its bucket end."""
    df = windows.with_window_mean(_staged(spark, root), size, slide)
    return df.select("message_id", "event_time", "location", "window_end", "avg_temperature")


def location_half_day_mean(spark, root: str) -> DataFrame:
    """The same window join at 12-hour windows sliding hourly."""
    df = windows.with_window_mean(_staged(spark, root), 12 * 3600, 3600)
    return df.select("message_id", "event_time", "location", "avg_temperature")


def location_temperature_anomalies(spark, root: str, threshold: float = 10.0) -> DataFrame:
    """Readings more than ``threshold`` degrees from their location's last-minute mean."""
    df = windows.with_window_mean(_staged(spark, root), WINDOW_SIZE, WINDOW_SLIDE)
    dev = F.col("temperature") - F.col("avg_temperature")
    return (df.where(F.col("location").isNotNull() & (F.abs(dev) > F.lit(threshold)))
            .select("message_id", "event_time", "device", "location", "temperature", "avg_temperature",
                    dev.alias("deviation")))


def group_readings_by_location(spark, root: str, size: float = WINDOW_SIZE, slide: float = WINDOW_SLIDE) -> DataFrame:
    """Per location and sliding window, its readings as a sorted list."""
    from thermolake.sources import tables
    return windows.group_readings(_located(spark, root), size, slide, tasks_for(tables.messages(spark, root)))


def window_tumbling(spark, root: str, seconds: float = WINDOW_SLIDE) -> DataFrame:
    """Each valid delivery with its fixed event-time bucket."""
    from thermolake.sources import tables
    v = validate.valid_readings(tables.messages(spark, root))
    return windows.tumbling(v, seconds).select("message_id", "event_time", "window_start", "window_end")


def window_sliding(spark, root: str, size: float = WINDOW_SIZE, slide: float = WINDOW_SLIDE) -> DataFrame:
    """Each valid delivery once per sliding window holding it."""
    from thermolake.sources import tables
    v = validate.valid_readings(tables.messages(spark, root))
    return windows.sliding(v, size, slide).select("message_id", "event_time", "window_start", "window_end")


# DuckDB reference: the one sliding window ending at each reading's
# 5-second bucket end is a range frame of 12 buckets per location.
JOIN_WINDOW_AVERAGE_SQL = "WITH " + validate.VALID_READINGS_SQL + """,
b AS (SELECT *, epoch_us(event_time) // 5000000 AS k FROM located)
SELECT message_id, event_time, location, to_timestamp((k + 1) * 5) AS window_end,
       CASE WHEN location IS NOT NULL THEN
         avg(temperature) OVER (PARTITION BY location ORDER BY k RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
       END AS avg_temperature
FROM b"""

LOCATION_HALF_DAY_MEAN_SQL = "WITH " + validate.VALID_READINGS_SQL + """,
b AS (SELECT *, epoch_us(event_time) // 3600000000 AS k FROM located)
SELECT message_id, event_time, location,
       CASE WHEN location IS NOT NULL THEN
         avg(temperature) OVER (PARTITION BY location ORDER BY k RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
       END AS avg_temperature
FROM b"""

WINDOW_TUMBLING_SQL = "WITH " + validate.VALID_READINGS_SQL + """
SELECT message_id, event_time, to_timestamp((epoch_us(event_time) // 5000000) * 5) AS window_start,
       to_timestamp((epoch_us(event_time) // 5000000) * 5 + 5) AS window_end
FROM valid_readings"""

WINDOW_SLIDING_SQL = "WITH " + validate.VALID_READINGS_SQL + """
SELECT message_id, event_time, to_timestamp((epoch_us(event_time) // 5000000 - i) * 5) AS window_start,
       to_timestamp((epoch_us(event_time) // 5000000 - i) * 5 + 60) AS window_end
FROM valid_readings, range(12) AS r(i)"""

# One row for each reading of each group's list, with its place in the list.
GROUPED_READINGS_SQL = "WITH " + validate.VALID_READINGS_SQL + """,
spread AS (SELECT location, to_timestamp((epoch_us(event_time) // 5000000 - i) * 5) AS window_start, event_time, device, temperature
           FROM located, range(12) AS r(i) WHERE location IS NOT NULL)
SELECT *, row_number() OVER (PARTITION BY location, window_start ORDER BY event_time, device, temperature) - 1 AS place FROM spread"""

LOCATION_TEMPERATURE_ANOMALIES_SQL = "WITH " + validate.VALID_READINGS_SQL + """,
b AS (SELECT *, epoch_us(event_time) // 5000000 AS k FROM located WHERE location IS NOT NULL),
means AS (SELECT *, avg(temperature) OVER (PARTITION BY location ORDER BY k RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS avg_temperature FROM b)
SELECT message_id, event_time, device, location, temperature, avg_temperature, temperature - avg_temperature AS deviation
FROM means WHERE abs(temperature - avg_temperature) > 10"""

# The results table without its random ids, and the day of each row.
DATED_RESULTS_SQL = "WITH " + validate.VALID_READINGS_SQL + """,
b AS (SELECT *, epoch_us(event_time) // 5000000 AS k FROM located)
SELECT "timestamp", device, temperature, location, CASE WHEN location IS NOT NULL THEN
         avg(temperature) OVER (PARTITION BY location ORDER BY k RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
       END AS avg_temperature_of_the_last_minute_by_location, event_time::DATE AS event_date
FROM b"""
