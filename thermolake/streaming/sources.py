"""Streaming message sources.

On a cluster the broker is read with Spark's Kafka source and projected
to the envelope (``message_id`` from topic/partition/offset, ``value``
cast to string, ``event_time`` from the record timestamp).  The file
source below reads landed envelopes (Parquet) from a folder and is what
the jobs and tests here run on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake import schemas


#: Files that one micro-batch reads at most; older files come first.
FILES_PER_BATCH = 1000


def message_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Envelopes (message_id, event_time, value, received_at) streamed from the Parquet table at ``path``."""
    return spark.readStream.schema(schemas.MESSAGE_LOG).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def kafka_message_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Envelopes from a Kafka topic (needs the Kafka connector on the classpath)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).load())
    return raw.select(
        F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
        .alias("message_id"),
        F.col("timestamp").alias("event_time"),
        F.col("value").cast("string").alias("value"),
        F.current_timestamp().alias("received_at"))
