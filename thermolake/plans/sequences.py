"""Per-device sequence jobs: jumps, gaps, sessions, stuck runs, smoothing,
time-weighted means and minute resampling.  Deliveries of one message_id
count once; a device's readings are ordered by event_time, then message_id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolake.functions.time import floor_time, seconds_between, shift, utc_hour, utc_minute
from thermolake.operators import lookup, sequences, validate
from thermolake.session import run_dir, stored, tasks_for
from thermolake.sources import tables


def _base(spark: SparkSession, root: str) -> DataFrame:
    # Stored, so that payloads are parsed once however often the sequences are read.
    valid = stored(validate.valid_readings(tables.messages(spark, root)), run_dir(spark, "sequences"))
    return sequences.sequence_base(valid, tasks=tasks_for(valid))


def temperature_spikes(spark: SparkSession, root: str, threshold: float = 20.0) -> DataFrame:
    """Readings that differ from the device's previous reading by more than ``threshold``."""
    df = sequences.with_neighbour(_base(spark, root), ("temperature",))
    jump = F.col("temperature") - F.col("prev_temperature")
    return (df.where(F.abs(jump) > F.lit(threshold))
            .select("device", "message_id", "event_time", "prev_temperature", "temperature", jump.alias("jump")))


def device_reporting_gaps(spark: SparkSession, root: str, threshold_seconds: float = 600) -> DataFrame:
    """Consecutive readings of a device more than ``threshold_seconds`` apart."""
    df = sequences.with_neighbour(_base(spark, root), ("event_time",))
    gap = seconds_between("event_time", "prev_event_time")
    return (df.where(gap > F.lit(threshold_seconds))
            .select("device", F.col("prev_event_time").alias("gap_start"), F.col("event_time").alias("gap_end"),
                    gap.alias("gap_seconds")))


def device_sessions(spark: SparkSession, root: str, gap_seconds: float = 300) -> DataFrame:
    """Activity sessions: readings less than ``gap_seconds`` apart belong together."""
    df = sequences.with_neighbour(_base(spark, root), ("event_time",))
    new = F.col("prev_event_time").isNull() | (seconds_between("event_time", "prev_event_time") >= F.lit(gap_seconds))
    df = sequences.with_segment_start(df.withColumn("_new", new), "_new", "_session")
    return (df.groupBy("device", "_session")
            .agg(F.min("event_time").alias("session_start"), F.max("event_time").alias("_last"),
                 F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temperature"))
            .select("device", "session_start", shift(F.col("_last"), gap_seconds).alias("session_end"),
                    "readings", "avg_temperature"))


def first_deliveries(valid: DataFrame, tasks: int | None = None) -> DataFrame:
    """Each message once, as it was first delivered (``received_at``); gathered in ``tasks`` tasks."""
    rows = valid.repartition(tasks, "message_id") if tasks else valid
    return (rows.groupBy("message_id")
            .agg(F.min_by(F.struct("device", "event_time", "timestamp", "temperature"), "received_at").alias("r"))
            .select("message_id", "r.*"))


def _with_runs(base: DataFrame) -> DataFrame:
    """Readings with ``_run``, the start of their run of equal temperatures."""
    df = sequences.with_neighbour(base, ("temperature",))
    new = F.col("prev_temperature").isNull() | (F.col("temperature") != F.col("prev_temperature"))
    return sequences.with_segment_start(df.withColumn("_new", new), "_new", "_run")


def stuck_messages(readings: DataFrame, min_run: int = 20, tasks: int | None = None) -> DataFrame:
    """(message_id) of the readings in runs of at least ``min_run`` equal temperatures."""
    rows = _with_runs(sequences.sequence_base(readings, tasks=tasks))
    long = rows.groupBy("device", "_run").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= F.lit(min_run))
    return rows.join(long, ["device", "_run"], "left_semi").select("message_id")


def stuck_sensors(spark: SparkSession, root: str, min_run: int = 20) -> DataFrame:
    """Runs of at least ``min_run`` consecutive readings with exactly the same temperature."""
    return (_with_runs(_base(spark, root)).groupBy("device", "_run")
            .agg(F.min("event_time").alias("run_start"), F.max("event_time").alias("run_end"),
                 F.count(F.lit(1)).alias("readings"), F.first("temperature").alias("temperature"))
            .where(F.col("readings") >= F.lit(min_run))
            .select("device", "run_start", "run_end", "readings", "temperature"))


def temperature_excursions(spark: SparkSession, root: str, limit: float = 35.0) -> DataFrame:
    """Incident log of overheating: each stretch of consecutive readings of a device above ``limit``.

    An excursion ends at the device's next reading, or has no end yet.
    ``degree_minutes`` weighs each reading's excess by the minutes until the next one.
    Of a message delivered several times, the first delivery counts.
    """
    messages = tables.messages(spark, root)
    tasks = tasks_for(messages)
    delivered = stored(first_deliveries(validate.valid_readings(messages, keep=("received_at",)), tasks), run_dir(spark, "delivered"))
    df = sequences.with_neighbour(sequences.sequence_base(delivered, tasks=tasks), ("temperature",))
    df = sequences.with_neighbour(df, ("event_time",), "next")
    above = F.col("temperature") > F.lit(limit)
    begins = above & (F.col("prev_temperature").isNull() | (F.col("prev_temperature") <= F.lit(limit)))
    df = sequences.with_segment_start(df.withColumn("_begins", begins), "_begins", "_start").where(above)
    minutes = F.coalesce(seconds_between("next_event_time", "event_time") / 60, F.lit(0.0))
    found = (df.groupBy("device", "_start")
             .agg(F.max_by("next_event_time", F.struct("event_time", "message_id")).alias("end_time"),
                  F.count(F.lit(1)).alias("readings"), F.max("temperature").alias("peak_temperature"),
                  F.sum((F.col("temperature") - F.lit(limit)) * minutes).alias("degree_minutes")))
    return (lookup.attach_location(found, tables.registry(spark, root))
            .select("_start.message_id", "device", "location", F.col("_start.event_time").alias("start_time"), "end_time",
                    "readings", "peak_temperature", "degree_minutes"))


def location_outages(spark: SparkSession, root: str, silence_seconds: float = 600, share: float = 0.5) -> DataFrame:
    """Times when at least ``share`` of a location's devices were silent at once, as when a gateway fails.

    A device is silent from ``silence_seconds`` after a reading (or after the
    log's start) until its next one.  Only the ends of such silences are
    compared within a location, not its readings.
    """
    heard = sequences.with_neighbour(_base(spark, root), ("event_time",), "next").select("device", "event_time", "next_event_time")
    heard = stored(heard, run_dir(spark, "heard"))
    span = heard.agg(F.min("event_time").alias("since"), F.max("event_time").alias("until"))  # one row
    devices = lookup.attach_location(heard.groupBy("device").agg(F.min("event_time").alias("first")), tables.registry(spark, root))
    devices = devices.where(F.col("location").isNotNull())
    between = heard.crossJoin(F.broadcast(span)).select(
        "device", shift("event_time", silence_seconds).alias("start"), F.coalesce("next_event_time", "until").alias("end"))
    silences = between.where("start < end").join(devices.select("device", "location"), "device").select("location", "start", "end")
    at_first = devices.crossJoin(F.broadcast(span)).select("location", shift("since", silence_seconds).alias("start"), F.col("first").alias("end"))
    changes = silences.union(at_first.where("start < end")).select("location", F.inline(F.array(
        F.struct(F.col("start").alias("t"), F.lit(1).alias("change")), F.struct(F.col("end").alias("t"), F.lit(-1).alias("change")))))
    at_once = Window.partitionBy("location").orderBy("t")
    levels = (changes.groupBy("location", "t").agg(F.sum("change").alias("change"))
              .select("location", "t", F.sum("change").over(at_once).alias("silent"), F.lead("t").over(at_once).alias("until"))
              .join(devices.groupBy("location").agg(F.count(F.lit(1)).alias("devices")), "location"))
    out = F.col("silent") >= F.col("devices") * share
    return (levels.withColumn("_nr", F.count(F.when(~out, 1)).over(at_once)).where(out)
            .groupBy("location", "devices", "_nr")
            .agg(F.min("t").alias("outage_start"), F.max("until").alias("outage_end"), F.max("silent").alias("peak_silent"))
            .select("location", "outage_start", "outage_end", "devices", "peak_silent"))


def device_ewma_temperature(spark: SparkSession, root: str, alpha: float = 0.1) -> DataFrame:
    """Exponentially weighted moving average of each device's temperature."""
    df = sequences.with_ewma(_base(spark, root), alpha)
    return df.select("device", "message_id", "event_time", "temperature", "ewma")


def time_weighted_device_mean(spark: SparkSession, root: str) -> DataFrame:
    """Per device and UTC hour: seconds covered by held readings and their time-weighted mean.

    A reading holds until the device's next reading (the last one until
    the end of its hour); each hold is split at hour boundaries.
    """
    df = sequences.with_neighbour(_base(spark, root), ("event_time",), direction="next")
    end = F.coalesce(F.col("next_event_time"), shift(utc_hour("event_time"), 3600))
    held = df.select("device", "temperature", F.col("event_time").alias("_from"), end.alias("_to"))
    held = held.where(F.col("_to") > F.col("_from"))
    hours = F.sequence(utc_hour("_from"), utc_hour(shift(F.col("_to"), -1e-6)), F.expr("INTERVAL 1 HOUR"))
    split = held.select("*", F.explode(hours).alias("hour_start"))
    lo = F.greatest("_from", "hour_start")
    hi = F.least("_to", shift(F.col("hour_start"), 3600))
    split = split.withColumn("_secs", seconds_between(hi, lo)).where(F.col("_secs") > 0)
    return (split.groupBy("device", "hour_start")
            .agg(F.sum("_secs").alias("covered_seconds"),
                 F.sum(F.col("_secs") * F.col("temperature")).alias("_integral"))
            .select("device", "hour_start", "covered_seconds",
                    (F.col("_integral") / F.col("covered_seconds")).alias("twa_temperature")))


def device_minute_resample(spark: SparkSession, root: str) -> DataFrame:
    """One value per device and minute from its first to its last reading, carried forward."""
    v = validate.valid_readings(tables.messages(spark, root))
    per_minute = (v.groupBy("device", utc_minute("event_time").alias("minute_start"))
                  .agg(F.max_by("temperature", F.struct("event_time", "message_id")).alias("temperature")))
    # One row per device and minute with data: bounded by the time span, not the message rate.
    nxt = F.lead("minute_start").over(Window.partitionBy("device").orderBy("minute_start"))
    spans = per_minute.withColumn("_next", nxt)
    last = F.coalesce(shift(F.col("_next"), -60), F.col("minute_start"))
    filled = spans.select("device", "temperature", "minute_start",
                          F.explode(F.sequence("minute_start", last, F.expr("INTERVAL 1 MINUTE"))).alias("_m"))
    return filled.select("device", F.col("_m").alias("minute_start"), "temperature",
                         (F.col("_m") != F.col("minute_start")).alias("filled"))


_ORDERED = "WITH " + validate.VALID_READINGS_SQL + """,
first AS (SELECT DISTINCT ON (v.message_id) v.* FROM valid_readings v ORDER BY v.message_id, v.received_at),
ordered AS (SELECT *, lag(temperature) OVER w AS before, lag(event_time) OVER w AS since, lead(event_time) OVER w AS until
            FROM first WINDOW w AS (PARTITION BY device ORDER BY event_time, message_id))"""

TEMPERATURE_SPIKES_SQL = _ORDERED + """
SELECT device, message_id, event_time, before AS prev_temperature, temperature, temperature - before AS jump
FROM ordered WHERE abs(temperature - before) > 20"""

DEVICE_REPORTING_GAPS_SQL = _ORDERED + """
SELECT device, since AS gap_start, event_time AS gap_end, epoch_us(event_time - since) / 1e6 AS gap_seconds
FROM ordered WHERE event_time - since > INTERVAL 10 MINUTE"""

DEVICE_SESSIONS_SQL = _ORDERED + """,
numbered AS (SELECT *, count(*) FILTER (since IS NULL OR event_time - since >= INTERVAL 5 MINUTE)
                       OVER (PARTITION BY device ORDER BY event_time, message_id) AS nr FROM ordered)
SELECT device, min(event_time) AS session_start, max(event_time) + INTERVAL 5 MINUTE AS session_end,
       count(*) AS readings, avg(temperature) AS avg_temperature
FROM numbered GROUP BY device, nr"""

STUCK_SENSORS_SQL = _ORDERED + """,
numbered AS (SELECT *, count(*) FILTER (before IS NULL OR temperature <> before)
                       OVER (PARTITION BY device ORDER BY event_time, message_id) AS nr FROM ordered)
SELECT device, min(event_time) AS run_start, max(event_time) AS run_end, count(*) AS readings, min(temperature) AS temperature
FROM numbered GROUP BY device, nr HAVING count(*) >= 20"""

TEMPERATURE_EXCURSIONS_SQL = _ORDERED + """,
numbered AS (SELECT *, count(*) FILTER (temperature <= 35)
                       OVER (PARTITION BY device ORDER BY event_time, message_id) AS nr FROM ordered),
found AS (SELECT device, arg_min(message_id, (event_time, message_id)) AS message_id, min(event_time) AS start_time,
                 arg_max_null(until, (event_time, message_id)) AS end_time, count(*) AS readings,
                 max(temperature) AS peak_temperature,
                 sum((temperature - 35) * coalesce(epoch_us(until - event_time) / 6e7, 0)) AS degree_minutes
          FROM numbered WHERE temperature > 35 GROUP BY device, nr)
SELECT message_id, device, location, start_time, end_time, readings, peak_temperature, degree_minutes
FROM found LEFT JOIN device_locations USING (device)"""

TIME_WEIGHTED_DEVICE_MEAN_SQL = _ORDERED + """,
held AS (SELECT device, temperature, event_time AS since,
                coalesce(until, time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR) AS until FROM ordered),
hourly AS (SELECT *, unnest(generate_series(time_bucket(INTERVAL 1 HOUR, since), until, INTERVAL 1 HOUR)) AS hour_start FROM held),
parts AS (SELECT *, epoch_us(least(until, hour_start + INTERVAL 1 HOUR) - greatest(since, hour_start)) / 1e6 AS s FROM hourly)
SELECT device, hour_start, sum(s) AS covered_seconds, sum(s * temperature) / sum(s) AS twa_temperature
FROM parts WHERE s > 0 GROUP BY ALL"""

DEVICE_MINUTE_RESAMPLE_SQL = _ORDERED + """,
minutes AS (SELECT device, time_bucket(INTERVAL 1 MINUTE, event_time) AS minute, arg_max(temperature, (event_time, message_id)) AS temperature
            FROM first GROUP BY ALL),
every AS (SELECT device, unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute_start FROM minutes GROUP BY device)
SELECT e.device, minute_start, temperature, minute <> minute_start AS filled
FROM every e ASOF JOIN minutes m ON e.device = m.device AND minute_start >= minute"""

# At each moment at which a device may fall silent or speak again, count the silent ones.
LOCATION_OUTAGES_SQL = _ORDERED + """,
heard AS (SELECT DISTINCT location, device, event_time FROM located WHERE location IS NOT NULL),
span AS (SELECT min(event_time) AS since, max(event_time) AS until FROM valid_readings),
moments AS (
  SELECT DISTINCT location, unnest([event_time, event_time + INTERVAL 10 MINUTE, since + INTERVAL 10 MINUTE, until]) AS t FROM heard, span
),
asked AS (SELECT location, device, t FROM (SELECT DISTINCT location, device FROM heard) JOIN moments USING (location), span WHERE t <= until),
known AS (SELECT a.location, t, event_time AS latest FROM asked a ASOF LEFT JOIN heard h ON a.device = h.device AND a.t >= h.event_time),
levels AS (
  SELECT location, t, count(*) AS devices,
         count(*) FILTER (t >= since + INTERVAL 10 MINUTE AND (latest IS NULL OR t >= latest + INTERVAL 10 MINUTE)) AS silent
  FROM known, span GROUP BY location, t
),
steps AS (SELECT *, lead(t) OVER (PARTITION BY location ORDER BY t) AS later FROM levels),
numbered AS (SELECT *, count(*) FILTER (2 * silent < devices) OVER (PARTITION BY location ORDER BY t) AS nr FROM steps)
SELECT location, min(t) AS outage_start, max(later) AS outage_end, devices, max(silent) AS peak_silent
FROM numbered WHERE 2 * silent >= devices AND later IS NOT NULL GROUP BY location, devices, nr"""
