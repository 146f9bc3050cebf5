"""Aggregate reports over valid readings: per location, device, hour and day.

All are declarative group-bys, so Spark aggregates partially on the map
side and shuffles one partial row per group and task; a busy device or
location makes its partial rows busier, not more numerous.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolake.functions.time import epoch_seconds_floor, utc_date, utc_hour, utc_minute
from thermolake.operators import lookup, validate, windows
from thermolake.sources import tables

HEAVY_HITTER_SHARE = 0.0095


def valid(spark: SparkSession, root: str) -> DataFrame:
    return validate.valid_readings(tables.messages(spark, root))


def located(spark: SparkSession, root: str) -> DataFrame:
    return lookup.attach_location(valid(spark, root), tables.registry(spark, root))


def distinct_deliveries(df: DataFrame) -> DataFrame:
    """One row per message_id: redeliveries repeat event_time and payload, so any copy will do."""
    return df.dropDuplicates(["message_id"])


def location_minute_means(spark: SparkSession, root: str) -> DataFrame:
    """Per location (NULL is a group) and UTC minute: count, mean, min, max temperature."""
    return (located(spark, root)
            .groupBy("location", utc_minute("event_time").alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temperature"),
                 F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature")))


def location_hourly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per location (NULL is a group) and UTC hour: readings, devices, mean, extremes, spread."""
    return (located(spark, root)
            .groupBy("location", utc_hour("event_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"), F.countDistinct("device").alias("devices"),
                 F.avg("temperature").alias("avg_temperature"), F.min("temperature").alias("min_temperature"),
                 F.max("temperature").alias("max_temperature"),
                 F.stddev_samp("temperature").alias("stddev_temperature")))


def device_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per device and UTC day: count, extremes, mean, first and last temperature."""
    d = distinct_deliveries(valid(spark, root))
    return (d.groupBy("device", utc_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.min("temperature").alias("min_temperature"),
                 F.max("temperature").alias("max_temperature"), F.avg("temperature").alias("avg_temperature"),
                 F.min_by("temperature", F.struct("event_time", "temperature")).alias("first_temperature"),
                 F.max_by("temperature", F.struct("event_time", "temperature")).alias("last_temperature")))


def location_baseline_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Each location's hourly mean against the stored history of the same hour of the day, in standard deviations."""
    current = (located(spark, root).where(F.col("location").isNotNull())
               .groupBy("location", utc_hour("event_time").alias("hour_start"))
               .agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temperature")))
    finite = ~F.isnan("temperature") & (F.abs("temperature") < F.lit(float("inf")))
    history = tables.stored_readings(spark, root).where(F.col("event_time").isNotNull() & F.col("device").isNotNull() & finite)
    hour = F.pmod(F.floor(F.unix_micros("hour_start") / F.lit(3_600_000_000)), F.lit(24)).alias("_hour")
    usual = (lookup.attach_location(history, tables.registry(spark, root)).where(F.col("location").isNotNull())
             .withColumn("hour_start", utc_hour("event_time")).groupBy("location", hour)
             .agg(F.count(F.lit(1)).alias("baseline_readings"), F.avg("temperature").alias("baseline_avg"),
                  F.when(F.min("temperature") < F.max("temperature"), F.stddev_samp("temperature")).alias("baseline_stddev")))
    return (current.withColumn("_hour", hour).join(usual, ["location", "_hour"], "left")
            .select("location", "hour_start", "readings", "avg_temperature", F.coalesce("baseline_readings", F.lit(0)).alias("baseline_readings"),
                    "baseline_avg", "baseline_stddev", ((F.col("avg_temperature") - F.col("baseline_avg")) / F.col("baseline_stddev")).alias("score")))


def device_latest_state(spark: SparkSession, root: str) -> DataFrame:
    """Each device's newest valid reading by event time, with its location."""
    v = valid(spark, root)
    newest = (v.groupBy("device")
              .agg(F.max_by(F.struct("event_time", "timestamp", "temperature"),
                            F.struct("event_time", "temperature", "timestamp")).alias("s"))
              .select("device", "s.event_time", "s.timestamp", "s.temperature"))
    return lookup.attach_location(newest, tables.registry(spark, root))


def _location_day(spark: SparkSession, root: str) -> DataFrame:
    return located(spark, root).where(F.col("location").isNotNull()).withColumn("day", utc_date("event_time"))


def hottest_locations_topk(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` warmest locations of each UTC day by mean temperature."""
    daily = (_location_day(spark, root).groupBy("day", "location")
             .agg(F.avg("temperature").alias("avg_temperature"), F.count(F.lit(1)).alias("readings")))
    # Ranking runs on the (day, location) aggregate, not on readings.
    w = Window.partitionBy("day").orderBy(F.desc("avg_temperature"), F.asc("location"))
    return (daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("day", "rank", "location", "avg_temperature", "readings"))


def location_hour_rank(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of locations by hourly mean temperature, warmest first."""
    hourly = (located(spark, root).where(F.col("location").isNotNull())
              .groupBy("location", utc_hour("event_time").alias("hour_start"))
              .agg(F.avg("temperature").alias("avg_temperature")))
    w = Window.partitionBy("hour_start").orderBy(F.desc("avg_temperature"))
    return hourly.withColumn("rank", F.dense_rank().over(w))


def temperature_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Readings and mean per location and hour, per location, and overall, in one rollup."""
    rows = (located(spark, root).where(F.col("location").isNotNull())
            .withColumn("hour_start", utc_hour("event_time")))
    rolled = (rows.rollup("location", "hour_start")
              .agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temperature"),
                   F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, F.lit("location_hour"))
             .when(F.col("_g") == 1, F.lit("location")).otherwise(F.lit("total")))
    return rolled.select(level.alias("level"), "location", "hour_start", "readings", "avg_temperature")


def location_day_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile per location and UTC day."""
    return (_location_day(spark, root).groupBy("location", "day")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY temperature)").alias("median"),
                 F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY temperature)").alias("p90")))


def approx_temperature_quantiles(spark: SparkSession, root: str, accuracy: int = 2000) -> DataFrame:
    """Approximate p10, p50, p90 per location and UTC day from mergeable sketches."""
    q = F.percentile_approx("temperature", [0.1, 0.5, 0.9], accuracy)
    return (_location_day(spark, root).groupBy("location", "day")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("location", "day", "readings", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))


def approx_distinct_devices_per_location(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per location (NULL is a group) and UTC day: readings and a HyperLogLog++ device count."""
    return (located(spark, root).groupBy("location", utc_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.approx_count_distinct("device", rsd).alias("devices_approx")))


def heavy_hitter_devices(spark: SparkSession, root: str, min_share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Devices sending at least ``min_share`` of valid messages, in one aggregation pass.

    Counts per device are exact (one partial row per device and task);
    the total is the sum over the per-device aggregate.
    """
    per_device = valid(spark, root).groupBy("device").agg(F.count(F.lit(1)).alias("messages_approx"))
    total = per_device.agg(F.sum("messages_approx").alias("_total"))  # one row
    return (per_device.crossJoin(total).where(F.col("messages_approx") / F.col("_total") >= F.lit(min_share))
            .select("device", "messages_approx", (F.col("messages_approx") / F.col("_total")).alias("share_approx")))


def device_offset_vs_location(spark: SparkSession, root: str) -> DataFrame:
    """Per device and UTC hour: device mean, location mean and their difference."""
    rows = located(spark, root).where(F.col("location").isNotNull())
    dev = (rows.groupBy("device", "location", utc_hour("event_time").alias("hour_start"))
           .agg(F.sum("temperature").alias("_s"), F.count(F.lit(1)).alias("_n")))
    loc = (dev.groupBy("location", "hour_start")
           .agg((F.sum("_s") / F.sum("_n")).alias("location_avg")))
    return (dev.join(loc, on=["location", "hour_start"])
            .select("device", "hour_start", "location", (F.col("_s") / F.col("_n")).alias("device_avg"),
                    "location_avg")
            .withColumn("offset", F.col("device_avg") - F.col("location_avg")))


def device_clock_skew(spark: SparkSession, root: str) -> DataFrame:
    """Per device: how far its own clock strays from broker time, and whether it counts milliseconds."""
    d = distinct_deliveries(valid(spark, root))
    skew = F.col("timestamp") - epoch_seconds_floor("event_time")
    return (d.groupBy("device")
            .agg(F.count(F.lit(1)).alias("readings"), F.min(skew).alias("min_skew"),
                 F.max(skew).alias("max_skew"),
                 (F.min("timestamp") > F.lit(100_000_000_000)).alias("millis_clock")))


def device_temperature_trend(spark: SparkSession, root: str, flat_tolerance: float = 1e-9) -> DataFrame:
    """Least-squares temperature slope per device in degrees per hour, and its direction."""
    d = distinct_deliveries(valid(spark, root))
    hours = F.unix_micros("event_time") / F.lit(3_600_000_000.0)
    agg = (d.groupBy("device")
           .agg(F.count(F.lit(1)).alias("readings"), F.min("event_time").alias("first_event_time"),
                F.max("event_time").alias("last_event_time"),
                F.regr_slope(F.col("temperature"), hours).alias("_slope")))
    slope = F.when(F.abs("_slope") <= F.lit(flat_tolerance), F.lit(0.0)).otherwise(F.col("_slope"))
    trend = (F.when(F.col("slope_per_hour").isNull(), F.lit(None).cast("string"))
             .when(F.col("slope_per_hour") > 0, F.lit("rising"))
             .when(F.col("slope_per_hour") < 0, F.lit("falling")).otherwise(F.lit("flat")))
    return (agg.withColumn("slope_per_hour", slope).withColumn("trend", trend)
            .select("device", "readings", "first_event_time", "last_event_time", "slope_per_hour", "trend"))


def unknown_device_report(spark: SparkSession, root: str) -> DataFrame:
    """Devices sending valid readings that the registry does not list."""
    per_device = (valid(spark, root).groupBy("device")
                  .agg(F.count(F.lit(1)).alias("messages"), F.min("event_time").alias("first_event_time"),
                       F.max("event_time").alias("last_event_time")))
    known = tables.registry(spark, root).select("device")
    return per_device.join(known, on="device", how="left_anti")


def lookup_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per registry location: devices registered, devices reporting, valid readings."""
    per_device = valid(spark, root).groupBy("device").agg(F.count(F.lit(1)).alias("_n"))
    reg = tables.registry(spark, root)
    return (reg.join(per_device, on="device", how="left")
            .groupBy("location")
            .agg(F.count(F.lit(1)).alias("registered"), F.count("_n").alias("reporting"),
                 F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("readings")))


def silent_devices(spark: SparkSession, root: str) -> DataFrame:
    """Registered devices with no valid reading at all."""
    heard = valid(spark, root).select("device").distinct()
    return tables.registry(spark, root).join(heard, on="device", how="left_anti").select("device", "location")


def agg_sliding_average(spark: SparkSession, root: str, size: float = 60, slide: float = 5) -> DataFrame:
    """Mean temperature per location and sliding window (NULL locations left out)."""
    return windows.sliding_location_means(located(spark, root), size, slide)


_LOCATED = "WITH " + validate.VALID_READINGS_SQL

# DuckDB references for the report jobs.
AGG_SLIDING_AVERAGE_SQL = _LOCATED + """,
w AS (SELECT location, temperature, epoch_us(event_time) // 5000000 - g.i AS s
      FROM located, range(0, 12) AS g(i) WHERE location IS NOT NULL)
SELECT location, to_timestamp(s * 5) AS window_start, to_timestamp(s * 5 + 60) AS window_end,
       count(*) AS readings, avg(temperature) AS avg_temperature
FROM w GROUP BY location, s"""

LOCATION_MINUTE_MEANS_SQL = _LOCATED + """
SELECT location, time_bucket(INTERVAL 1 MINUTE, event_time) AS minute_start, count(*) AS readings,
       avg(temperature) AS avg_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM located GROUP BY ALL"""

LOCATION_HOURLY_SUMMARY_SQL = _LOCATED + """
SELECT location, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, count(*) AS readings,
       count(DISTINCT device) AS devices, avg(temperature) AS avg_temperature, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, stddev_samp(temperature) AS stddev_temperature
FROM located GROUP BY ALL"""

DEVICE_DAILY_SUMMARY_SQL = _LOCATED + """,
d AS (SELECT DISTINCT ON (message_id) * FROM valid_readings)
SELECT device, CAST(time_bucket(INTERVAL 1 DAY, event_time) AS DATE) AS day, count(*) AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, avg(temperature) AS avg_temperature,
       arg_min(temperature, (event_time, temperature)) AS first_temperature,
       arg_max(temperature, (event_time, temperature)) AS last_temperature
FROM d GROUP BY ALL"""

HOTTEST_LOCATIONS_TOPK_SQL = _LOCATED + """,
daily AS (SELECT CAST(time_bucket(INTERVAL 1 DAY, event_time) AS DATE) AS day, location,
                 avg(temperature) AS avg_temperature, count(*) AS readings
          FROM located WHERE location IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY avg_temperature DESC, encode(location)) AS rank FROM daily)
SELECT day, CAST(rank AS INTEGER) AS rank, location, avg_temperature, readings FROM r WHERE rank <= 5"""

TEMPERATURE_ROLLUP_SQL = _LOCATED + """,
r AS (SELECT location, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, temperature
      FROM located WHERE location IS NOT NULL)
SELECT CASE grouping(location, hour_start) WHEN 0 THEN 'location_hour' WHEN 1 THEN 'location' ELSE 'total' END AS level,
       location, hour_start, count(*) AS readings, avg(temperature) AS avg_temperature
FROM r GROUP BY ROLLUP (location, hour_start)"""

LOCATION_DAY_PERCENTILES_SQL = _LOCATED + """
SELECT location, CAST(time_bucket(INTERVAL 1 DAY, event_time) AS DATE) AS day, count(*) AS readings,
       quantile_disc(temperature, 0.5) AS median, quantile_disc(temperature, 0.9) AS p90
FROM located WHERE location IS NOT NULL GROUP BY ALL"""

DEVICE_CLOCK_SKEW_SQL = _LOCATED + """,
d AS (SELECT DISTINCT ON (message_id) * FROM valid_readings)
SELECT device, count(*) AS readings, min("timestamp" - epoch_us(event_time) // 1000000) AS min_skew,
       max("timestamp" - epoch_us(event_time) // 1000000) AS max_skew,
       min("timestamp") > 100000000000 AS millis_clock
FROM d GROUP BY device"""

UNKNOWN_DEVICE_REPORT_SQL = _LOCATED + """
SELECT device, count(*) AS messages, min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM valid_readings WHERE device NOT IN (SELECT device FROM device_locations) GROUP BY device"""

LOOKUP_COVERAGE_SQL = _LOCATED + """,
per_device AS (SELECT device, count(*) AS n FROM valid_readings GROUP BY device)
SELECT d.location, count(*) AS registered, count(p.n) AS reporting, coalesce(sum(p.n), 0)::BIGINT AS readings
FROM device_locations d LEFT JOIN per_device p ON d.device = p.device GROUP BY d.location"""

SILENT_DEVICES_SQL = _LOCATED + """
SELECT device, location FROM device_locations
WHERE device NOT IN (SELECT device FROM valid_readings)"""

DEVICE_LATEST_STATE_SQL = _LOCATED + """
SELECT DISTINCT ON (device) device, event_time, "timestamp", temperature, location
FROM located ORDER BY device, event_time DESC, temperature DESC, "timestamp" DESC"""

LOCATION_HOUR_RANK_SQL = _LOCATED + """,
hourly AS (SELECT location, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, avg(temperature) AS avg_temperature
           FROM located WHERE location IS NOT NULL GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY hour_start ORDER BY avg_temperature DESC) AS INTEGER) AS rank FROM hourly"""

DEVICE_OFFSET_VS_LOCATION_SQL = _LOCATED + """,
hourly AS (SELECT *, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start FROM located WHERE location IS NOT NULL),
places AS (SELECT location, hour_start, avg(temperature) AS location_avg FROM hourly GROUP BY ALL),
devices AS (SELECT device, location, hour_start, avg(temperature) AS device_avg FROM hourly GROUP BY ALL)
SELECT device, hour_start, location, device_avg, location_avg, device_avg - location_avg AS "offset"
FROM devices JOIN places USING (location, hour_start)"""

DEVICE_TEMPERATURE_TREND_SQL = _LOCATED + """,
first AS (SELECT DISTINCT ON (message_id) device, event_time, temperature,
                 epoch_us(event_time - min(event_time) OVER (PARTITION BY device)) / 3.6e9 AS h FROM valid_readings),
fitted AS (SELECT device, count(*) AS readings, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
                  CASE WHEN min(event_time) < max(event_time) THEN regr_slope(temperature, h) END AS s FROM first GROUP BY device)
SELECT device, readings, first_event_time, last_event_time, CASE WHEN abs(s) <= 1e-9 THEN 0 ELSE s END AS slope_per_hour,
       CASE WHEN abs(s) <= 1e-9 THEN 'flat' WHEN s > 0 THEN 'rising' WHEN s < 0 THEN 'falling' END AS trend
FROM fitted"""

HEAVY_HITTER_DEVICES_SQL = _LOCATED + """
SELECT device, count(*) AS messages_approx, count(*) / (SELECT count(*) FROM valid_readings) AS share_approx
FROM valid_readings GROUP BY device HAVING share_approx >= 0.0095"""

LOCATION_BASELINE_DEVIATION_SQL = _LOCATED + """,
usual AS (SELECT location, hour(event_time) AS h, count(*) AS n, avg(temperature) AS mean,
                 CASE WHEN min(temperature) < max(temperature) THEN stddev_samp(temperature) END AS spread
          FROM sensor_readings JOIN device_locations USING (device)
          WHERE event_time IS NOT NULL AND isfinite(temperature) AND location IS NOT NULL GROUP BY ALL),
hourly AS (SELECT location, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, count(*) AS readings, avg(temperature) AS avg_temperature
           FROM located WHERE location IS NOT NULL GROUP BY ALL)
SELECT c.*, coalesce(n, 0) AS baseline_readings, mean AS baseline_avg, spread AS baseline_stddev, (avg_temperature - mean) / spread AS score
FROM hourly c LEFT JOIN usual u ON c.location = u.location AND hour(hour_start) = h"""
