"""Windowed results as the live job emits them, lateness included.

Each job reads the landed message log and applies the live job's
arrival rule (see ``thermolake.operators.arrival``): a reading counts in
a window only if it arrived before the watermark passed the window's
end.  Results equal what the streaming jobs in ``thermolake.streaming``
append once every window has closed, so these jobs serve as backfills
and audits of the live tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.functions.time import floor_time, shift, utc_hour, utc_minute
from thermolake.operators import arrival, lookup, validate, windows
from thermolake.plans import enrichment
from thermolake.sources import tables


def located_with_watermark(spark: SparkSession, root: str, delay: float = arrival.WATERMARK_DELAY) -> DataFrame:
    """Valid readings with received_at, arrival watermark and location."""
    msgs = arrival.with_arrival_watermark(tables.messages(spark, root), delay)
    valid = validate.valid_readings(msgs, keep=("received_at", "watermark"))
    return lookup.attach_location(valid, tables.registry(spark, root))


def frozen_enrichment(spark: SparkSession, root: str, size: float = 60, slide: float = 5) -> DataFrame:
    """Every valid reading with the mean of its window over the readings that
    arrived before the window closed (``avg_temperature``), and ``window_end``."""
    return windows.with_window_mean(located_with_watermark(spark, root), size, slide,
                                    mean_col="avg_temperature", watermark_col="watermark")


def stream_emit_on_watermark(spark: SparkSession, root: str, size: float = 60, slide: float = 5) -> DataFrame:
    """Per location and sliding window: the readings counted before it closed and their mean."""
    rows = windows.with_bucket_end(located_with_watermark(spark, root), slide)
    partials = windows.slide_partials(rows, extra_keys=("watermark",))
    expanded = windows.expand_partials(partials, size, slide).where(arrival.counted())
    return windows.window_means(expanded)


def stream_late_readings(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings that arrived after their window closed, with the frozen mean."""
    df = frozen_enrichment(spark, root)
    return (df.where(arrival.is_late())
            .select("message_id", "event_time", "received_at", "location",
                    F.col("avg_temperature").alias("frozen_avg")))


def late_rows_merge(spark: SparkSession, root: str) -> DataFrame:
    """Every valid delivery once, with the mean frozen when its window closed."""
    return frozen_enrichment(spark, root).select("message_id", "event_time", "location", "avg_temperature")


def enriched_readings_stream(spark: SparkSession, root: str) -> DataFrame:
    """The live job's results table once all windows have closed."""
    return enrichment.to_results(frozen_enrichment(spark, root))


def late_arrival_report(spark: SparkSession, root: str, slide: float = 5) -> DataFrame:
    """Per location and hour: valid readings and how many missed their window."""
    rows = located_with_watermark(spark, root).withColumn("window_end", shift(floor_time("event_time", slide), slide))
    return (rows.groupBy("location", utc_hour("event_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count(F.when(arrival.is_late(), 1)).alias("late_readings"))
            .withColumn("late_share", F.col("late_readings") / F.col("readings")))


def windowed_device_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per device and minute: deliveries counted before the minute's window closed."""
    msgs = arrival.with_arrival_watermark(tables.messages(spark, root))
    rows = (validate.valid_readings(msgs, keep=("watermark",))
            .withColumn("minute_start", utc_minute("event_time"))
            .withColumn("window_end", shift(F.col("minute_start"), 60)))
    return (rows.where(arrival.counted())
            .groupBy("device", "minute_start").agg(F.count(F.lit(1)).alias("messages")))


def location_alerts_stream(spark: SparkSession, root: str, threshold: float = 35.0) -> DataFrame:
    """Location minutes whose mean over counted readings exceeds ``threshold``."""
    rows = (located_with_watermark(spark, root)
            .where(F.col("location").isNotNull())
            .withColumn("minute_start", utc_minute("event_time"))
            .withColumn("window_end", shift(F.col("minute_start"), 60)))
    return (rows.where(arrival.counted())
            .groupBy("location", "minute_start")
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("temperature").alias("avg_temperature"))
            .where(F.col("avg_temperature") > F.lit(threshold)))

#: Watermark delays to compare, in seconds.
DELAYS = (0, 5, 30, 60, 300, 1800, 3600)


def watermark_delay_tradeoff(spark: SparkSession, root: str, delays: tuple[int, ...] = DELAYS, size: float = 60, slide: float = 5) -> DataFrame:
    """For each watermark delay: late readings, readings left without a mean, and the error of the streamed means.

    All delays are judged in one pass.  Readings are first summed by location,
    bucket and watermark; each sum then counts in a window for those delays
    under which it came in time.  Errors weigh by reading.
    """
    rows = windows.with_bucket_end(located_with_watermark(spark, root, delay=0), slide)
    parts = windows.expand_partials(windows.slide_partials(rows, extra_keys=("watermark",), drop_null_location=False), size, slide)
    own = F.col("bucket_end") == F.col("window_end")

    def judged(delay: int) -> F.Column:
        timely = F.col("watermark").isNull() | (shift("watermark", -delay) < F.col("window_end"))
        mean = F.sum(F.when(timely, F.col("temp_sum"))) / F.sum(F.when(timely, F.col("readings")))
        return F.struct(F.lit(delay).alias("delay_seconds"), mean.alias("streamed"),
                        F.coalesce(F.sum(F.when(own & ~timely, F.col("readings"))), F.lit(0)).alias("late"))

    means = (parts.groupBy("location", "window_end")
             .agg(F.sum(F.when(own, F.col("readings"))).alias("n"), (F.sum("temp_sum") / F.sum("readings")).alias("full"),
                  F.array(*map(judged, delays)).alias("judged"))
             .where("n > 0").select("location", "n", "full", F.inline("judged")))
    error = F.abs(F.col("full") - F.col("streamed"))
    known = F.when(F.col("location").isNotNull(), F.when(error < 1e-9, 0.0).otherwise(error))
    return (means.withColumn("error", known).groupBy("delay_seconds")
            .agg(F.sum("n").alias("readings"), F.sum("late").alias("late_readings"),
                 F.coalesce(F.sum(F.when(F.col("location").isNotNull() & F.col("streamed").isNull(), F.col("n"))), F.lit(0)).alias("missing_means"),
                 (F.sum(F.col("error") * F.col("n")) / F.sum(F.when(F.col("error").isNotNull(), F.col("n")))).alias("mean_abs_error"),
                 F.max("error").alias("max_abs_error")))
