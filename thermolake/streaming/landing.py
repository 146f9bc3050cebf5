"""Stateless and merge-style streaming jobs on the message stream.

* ``land_messages``: envelopes appended unchanged to a landing table.
* ``quarantine_rejects``: rejected envelopes with their reason.
* ``dedup_messages``: each message_id passed on once, at its first arrival.
* ``upsert_latest_state``: a per-device current-state table.

Parquet file sinks commit each micro-batch through the checkpoint and
the sink's metadata log, so a restart neither loses nor repeats rows.
The two ``foreachBatch`` jobs write each batch into a folder named by
its batch id with overwrite semantics, so replaying a batch after a
restart rewrites the same rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from thermolake.functions.time import floor_time, shift
from thermolake.operators import lookup, validate

REDELIVERY_HORIZON_SECONDS = 600


def land_messages(stream: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Append envelopes (message_id, event_time, value), unparsed, to a Parquet table at ``path``."""
    return (stream.select("message_id", "event_time", "value")
            .writeStream.format("parquet").outputMode("append")
            .option("path", path).option("checkpointLocation", checkpoint))


def quarantine_rejects(stream: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Append every rejected envelope, unchanged, with its ``reason``."""
    rejects = validate.rejected_messages(stream.select("message_id", "event_time", "received_at", "value"))
    return (rejects.writeStream.format("parquet").outputMode("append")
            .option("path", path).option("checkpointLocation", checkpoint))


def _batch_dedup(path: str, horizon_seconds: float):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = (batch.groupBy("message_id")
                 .agg(F.min_by(F.struct("event_time", "received_at", "value"), F.col("received_at")).alias("r"))
                 .select("message_id", "r.event_time", "r.received_at", "r.value"))
        bounds = batch.agg(F.min("received_at").alias("lo")).first()
        fresh = first
        if bounds["lo"] is not None and _exists(spark, path):
            # Only ids emitted within the redelivery horizon can come again.
            lo_hour = floor_time(shift(F.lit(bounds["lo"]), -horizon_seconds), 3600)
            seen = (spark.read.parquet(path)
                    .where((F.col("batch_id") < batch_id) & (F.col("arrival_hour") >= lo_hour))
                    .select("message_id"))
            fresh = first.join(seen, on="message_id", how="left_anti")
        out = (fresh.withColumn("arrival_hour", floor_time("received_at", 3600))
               .withColumn("batch_id", F.lit(batch_id)))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", "arrival_hour").parquet(path))
    return process


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written; any fault but a missing or empty folder is raised."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def dedup_messages(stream: DataFrame, path: str, checkpoint: str,
                   horizon_seconds: float = REDELIVERY_HORIZON_SECONDS) -> DataStreamWriter:
    """Pass each message_id on once, with the received_at of its first arrival.

    Within a batch the earliest delivery wins; ids emitted earlier are
    looked up only among rows that arrived within ``horizon_seconds``
    (partition-pruned by arrival hour), so what is kept for
    de-duplication is bounded by the redelivery horizon.
    """
    return (stream.writeStream.foreachBatch(_batch_dedup(path, horizon_seconds))
            .option("checkpointLocation", checkpoint))


def read_dedup(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("message_id", "event_time", "received_at", "value")


STATE_ORDER = ("event_time", "temperature", "timestamp")


def _batch_upsert(path: str, registry: DataFrame):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = (validate.valid_readings(batch)
                  .groupBy("device")
                  .agg(F.max_by(F.struct(*STATE_ORDER), F.struct(*STATE_ORDER)).alias("s"))
                  .select("device", "s.*"))
        merged = newest
        if _exists(spark, path):
            earlier = spark.read.parquet(path).where((F.col("slot") != batch_id % 2) & (F.col("version") < batch_id))
            merged = newest.unionByName(earlier.select("device", *STATE_ORDER))
        best = Window.partitionBy("device").orderBy(*[F.desc(c) for c in STATE_ORDER])
        state = (merged.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1).drop("_r"))
        located = (lookup.attach_location(state, registry)
                   .withColumn("version", F.lit(batch_id)).withColumn("slot", F.lit(batch_id % 2)))
        (located.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("slot").parquet(path))
    return process


def upsert_latest_state(stream: DataFrame, registry: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Keep a per-device current-state table: newest reading by event time
    (ties: greater temperature, then greater timestamp) and its location.

    Each batch writes a full new version of the state (one row per
    device) from the previous version and the batch's newest readings.
    Versions take turns in two slots, so readers keep the last complete
    one while the next is written, and older ones make room.  Replaying
    a batch rewrites the same version.
    """
    return (stream.writeStream.foreachBatch(_batch_upsert(path, registry))
            .option("checkpointLocation", checkpoint))


def read_latest_state(spark: SparkSession, path: str) -> DataFrame:
    table = spark.read.parquet(path)
    last = table.agg(F.max("version")).first()[0]
    return (table.where(F.col("version") == last)
            .select("device", "event_time", "timestamp", "temperature", "location"))
