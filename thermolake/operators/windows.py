"""Event-time windows and the per-location sliding-window mean.

Windows are epoch-aligned and half-open, as in Spark's ``window()``.
The sliding mean is computed from per-slide partial sums rather than
from the 12-fold expanded readings: readings are first reduced to one
(sum, count) per location and slide bucket (a map-side partial
aggregate), and only those small partials are expanded into the
``size / slide`` windows that contain them.  The shuffle therefore
carries partial sums, not readings, and a hot location only makes its
partials busier, not bigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermolake.functions.time import bucket_end, floor_time, shift


def _seconds(x: float) -> str:
    return f"{int(x)} seconds" if float(x).is_integer() else f"{int(round(x * 1_000_000))} microseconds"


def tumbling(readings: DataFrame, seconds: float = 5) -> DataFrame:
    """Add ``window_start``/``window_end`` of the fixed bucket holding ``event_time``."""
    start = floor_time("event_time", seconds)
    return readings.withColumn("window_start", start).withColumn("window_end", shift(start, seconds))


def sliding(readings: DataFrame, size: float = 60, slide: float = 5) -> DataFrame:
    """One row per reading and sliding window that holds its ``event_time``."""
    w = F.window("event_time", _seconds(size), _seconds(slide))
    return (readings.select("*", w.alias("_w"))
            .withColumn("window_start", F.col("_w.start"))
            .withColumn("window_end", F.col("_w.end"))
            .drop("_w"))


def _check(size: float, slide: float) -> int:
    n = size / slide
    if not float(n).is_integer() or n < 1:
        raise ValueError(f"window size {size}s must be a whole multiple of the slide {slide}s")
    return int(n)


def slide_partials(rows: DataFrame, extra_keys: tuple[str, ...] = (),
                   drop_null_location: bool = True) -> DataFrame:
    """(location, bucket_end, *extra_keys, readings, temp_sum) per slide bucket.

    ``rows`` must carry ``bucket_end`` (see ``with_bucket_end``).  NULL
    locations are left out unless ``drop_null_location`` is False (then
    they form their own group, which callers that join on location
    never match).
    """
    if drop_null_location:
        rows = rows.where(F.col("location").isNotNull())
    return (rows.groupBy("location", "bucket_end", *extra_keys)
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("temp_sum")))


def expand_partials(partials: DataFrame, size: float = 60, slide: float = 5) -> DataFrame:
    """Each bucket partial once per sliding window that contains the bucket.

    The bucket ending at ``e`` lies in the windows ending at
    ``e, e + slide, ..., e + (n - 1) * slide`` with ``n = size / slide``.
    """
    n = _check(size, slide)
    out = partials.select("*", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_k"))
    end = F.timestamp_micros(F.unix_micros("bucket_end") + F.col("_k") * F.lit(int(slide * 1_000_000)))
    return (out.withColumn("window_end", end)
            .withColumn("window_start", shift(end, -size))
            .drop("_k"))


def window_means(partials_expanded: DataFrame) -> DataFrame:
    """(location, window_start, window_end, readings, avg_temperature) from expanded partials."""
    return (partials_expanded.groupBy("location", "window_start", "window_end")
            .agg(F.sum("readings").alias("readings"), F.sum("temp_sum").alias("_sum"))
            .select("location", "window_start", "window_end", "readings",
                    (F.col("_sum") / F.col("readings")).alias("avg_temperature")))


def own_window_means(partials: DataFrame, key: str, size: float = 60, slide: float = 5) -> DataFrame:
    """(key, bucket_end, _mean): for each bucket with readings, the mean of the window that ends with it.

    ``partials`` has one row per key and bucket.  Each goes to the task that has its
    key's windows of that stretch of time (or to two, near its end), rather than to
    every window that holds it.
    """
    _check(size, slide)
    stretch, reach = max(3600, 60 * size), int(round((size - slide) * 1_000_000))
    first, last = floor_time("bucket_end", stretch), floor_time(shift("bucket_end", size - slide), stretch)
    rows = partials.select("*", F.explode(F.array_distinct(F.array(first, last))).alias("_stretch"))
    held = Window.partitionBy(key, "_stretch").orderBy(F.unix_micros("bucket_end")).rangeBetween(-reach, 0)
    return (rows.withColumn("_mean", F.sum("temp_sum").over(held) / F.sum("readings").over(held))
            .where(floor_time("bucket_end", stretch) == F.col("_stretch")).select(key, "bucket_end", "_mean"))


def with_bucket_end(located: DataFrame, slide: float = 5) -> DataFrame:
    return located.withColumn("bucket_end", bucket_end("event_time", slide))


def sliding_location_means(located: DataFrame, size: float = 60, slide: float = 5) -> DataFrame:
    """Mean temperature per location and sliding window, every reading weighing the same."""
    return window_means(expand_partials(slide_partials(with_bucket_end(located, slide)), size, slide))


def with_window_mean(located: DataFrame, size: float = 60, slide: float = 5,
                     mean_col: str = "avg_temperature", watermark_col: str | None = None) -> DataFrame:
    """Give each reading the mean of the one window ending where its slide bucket ends.

    Adds ``window_end`` (= the reading's bucket end) and ``mean_col``.
    Readings are summed per location and bucket before any shuffle, so the
    means come from one partial row per location, bucket and task.  How to
    join the readings with the means is left to Spark: it broadcasts small
    means, and in a shuffle it can split a busy location's bucket.  The input
    is read once for the means and once for the readings.

    The location enters the keys as a non-nullable code ('+' and the
    name, or '-' for no location) so the optimizer infers no extra NULL
    filter on the mean side.

    With ``watermark_col`` (the event-time watermark when the reading
    arrived), a reading counts in a window only if it arrived while the
    watermark was below the window end; a NULL watermark is below all.
    A NULL location gets a NULL mean.
    """
    lkey = F.coalesce(F.concat(F.lit("+"), F.col("location")), F.lit("-"))
    rows = (with_bucket_end(located, slide)
            .where(F.col("bucket_end").isNotNull())
            .withColumn("_lkey", lkey))
    keys = (watermark_col,) if watermark_col else ()
    partials = (rows.groupBy("_lkey", "bucket_end", *keys)
                .agg(F.count(F.lit(1)).alias("readings"), F.sum("temperature").alias("temp_sum")))
    if watermark_col:
        # Whether a partial counts differs from window to window.
        expanded = expand_partials(partials, size, slide)
        means = (expanded.where(F.col(watermark_col).isNull() | (F.col(watermark_col) < F.col("window_end")))
                 .groupBy("_lkey", "window_end").agg((F.sum("temp_sum") / F.sum("readings")).alias("_mean"))
                 .withColumnRenamed("window_end", "bucket_end"))
    else:
        means = own_window_means(partials, "_lkey", size, slide)
    return (rows.join(means, on=["_lkey", "bucket_end"], how="left")
            .withColumn(mean_col, F.when(F.col("location").isNotNull(), F.col("_mean")))
            .withColumnRenamed("bucket_end", "window_end")
            .drop("_lkey", "_mean"))


def group_readings(located: DataFrame, size: float = 60, slide: float = 5, tasks: int | None = None) -> DataFrame:
    """Per location and sliding window, the list of its readings sorted by time, device, temperature.

    Readings move once, to the task that has their location's windows of that
    stretch of time (or twice, near its end), and are repeated for each window only
    there.  ``tasks`` says over how many tasks they are spread.
    """
    stretch = max(3600, 60 * size)
    # The windows of a reading start less than ``size`` before it.
    first, last = floor_time(shift("event_time", -size), stretch), floor_time("event_time", stretch)
    rows = (located.where(F.col("location").isNotNull())
            .select("location", "event_time", "device", "temperature", F.explode(F.array_distinct(F.array(first, last))).alias("_stretch")))
    keys = ("location", "_stretch")
    rows = sliding(rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys), size, slide)
    return (rows.where(floor_time("window_start", stretch) == F.col("_stretch"))
            .groupBy(*keys, "window_start", "window_end")
            .agg(F.sort_array(F.collect_list(F.struct("event_time", "device", "temperature"))).alias("readings"))
            .drop("_stretch"))
