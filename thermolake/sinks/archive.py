"""Archive of raw message text: one text file per event-time window and shard.

Files are laid out as ``date=YYYY-MM-DD/window=HHmmss-HHmmss/shard=N``:
dated, so windows of different days never share a folder, and free of
colons.  Records are separated by the ASCII record separator (U+001E),
so multi-line payloads stay intact and can be read back one per record.
The label of each file follows the short form
``prefix-HH:mm:ss-HH:mm:ss-shard-of-n`` (UTC, no date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.functions.time import floor_time, shift, utc_clock, utc_date

RECORD_SEPARATOR = "\u001e"


def assign_windows(messages: DataFrame, window_seconds: float = 10, num_shards: int = 1) -> DataFrame:
    """Rows with event_time and value, with window_start, window_end and shard."""
    rows = messages.where(F.col("event_time").isNotNull() & F.col("value").isNotNull())
    start = floor_time("event_time", window_seconds)
    return (rows.withColumn("window_start", start)
            .withColumn("window_end", shift(start, window_seconds))
            .withColumn("shard", F.pmod(F.xxhash64("message_id"), F.lit(num_shards)).cast("int")))


def label(prefix: str, num_shards: int) -> F.Column:
    """``prefix-HH:mm:ss-HH:mm:ss-shard-of-n`` from window_start, window_end and shard."""
    return F.format_string(f"{prefix}-%s-%s-%d-of-{num_shards}", utc_clock("window_start"),
                           utc_clock("window_end"), F.col("shard"))


def manifest(windowed: DataFrame, prefix: str = "raw", num_shards: int = 1) -> DataFrame:
    """(window_start, window_end, shard, label, messages) per non-empty window and shard."""
    counts = windowed.groupBy("window_start", "window_end", "shard").agg(F.count(F.lit(1)).alias("messages"))
    return counts.select("window_start", "window_end", "shard", label(prefix, num_shards).alias("label"), "messages")


def _clock_digits(c: str) -> F.Column:
    return F.regexp_replace(utc_clock(c), ":", "")


def _dirs(df: DataFrame) -> DataFrame:
    return (df.withColumn("date", utc_date("window_start").cast("string"))
            .withColumn("window", F.concat(_clock_digits("window_start"), F.lit("-"), _clock_digits("window_end"))))


#: Files that one task writes, on average.
FOLDERS_PER_TASK = 500


def _spread(df: DataFrame) -> DataFrame:
    """Hash-partition by folder, with a partition for every FOLDERS_PER_TASK folders.

    A stated count keeps adaptive execution from merging the partitions
    into a few tasks: each task writes one file per folder it holds, so
    many small windows need many tasks to be written in parallel.
    """
    folders = df.select("date", "window", "shard").distinct().count()
    n = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), folders // FOLDERS_PER_TASK)
    return df.repartition(n, "date", "window", "shard")


def write_archive(windowed: DataFrame, path: str) -> None:
    """Write each (window, shard) group's values as one text file under ``path``.

    Rows are hash-partitioned by (date, window, shard), so every group is
    written by exactly one task and lands in exactly one file.
    """
    out = _spread(_dirs(windowed)).select("date", "window", "shard", "value")
    (out.write.mode("append").option("lineSep", RECORD_SEPARATOR)
     .partitionBy("date", "window", "shard").text(path))


def write_archive_batch(windowed: DataFrame, path: str) -> None:
    """Write one micro-batch of closed windows; replaying the batch rewrites the same files.

    Each batch holds only windows that closed in it, so their folders are
    new; dynamic overwrite of those folders makes a replay idempotent.
    """
    out = _spread(_dirs(windowed)).select("date", "window", "shard", "value")
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("lineSep", RECORD_SEPARATOR)
     .partitionBy("date", "window", "shard").text(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archived values with their file path and partition values (date, window, shard)."""
    return (spark.read.option("lineSep", RECORD_SEPARATOR).text(path)
            .withColumn("path", F.input_file_name()))


def window_start() -> F.Column:
    """The start of an archived text's window, from the names of its folders."""
    return F.to_timestamp(F.concat_ws(" ", F.col("date").cast("string"), F.substring("window", 1, 6)), "yyyy-MM-dd HHmmss")


def folder_of(path: str) -> F.Column:
    """The folder that holds the file of each (window, shard) under ``path``."""
    return F.concat(F.lit(path.rstrip("/") + "/date="), F.col("date"), F.lit("/window="), F.col("window"),
                    F.lit("/shard="), F.col("shard").cast("string"))


def written_manifest(windowed: DataFrame, path: str, prefix: str = "raw", num_shards: int = 1) -> DataFrame:
    """The manifest of an archive written from ``windowed`` under ``path``.

    Every non-empty (window, shard) folder holds exactly one file, so
    the folder identifies the file; counts come from the archived rows
    themselves rather than from listing thousands of folders.
    """
    counts = (windowed.groupBy("window_start", "window_end", "shard")
              .agg(F.count(F.lit(1)).alias("messages")))
    return (_dirs(counts)
            .select("window_start", "window_end", "shard", F.lit(num_shards).alias("num_shards"),
                    label(prefix, num_shards).alias("label"), "messages", folder_of(path).alias("path")))
