"""The live results table: committed by batch, merged with late readings, restated.

Two checkpointed queries keep the tables of one live enrichment.

*   ``land`` parses each message once and files it as ``on_time``, ``late`` or
    ``rejected``.  A reading is late if the window that ends with its 5-second
    bucket had closed when it arrived.
*   ``publish`` reads what has landed.  Its state has only sums and counts.  When a
    window closes, its mean is frozen, and the landed readings of its last bucket
    are committed to the results table with that mean.  A commit replaces the partitions of its batch, so a batch that is
    written again after a failure leaves the same rows.

``merge_late`` then adds the late readings that the table lacks, with the frozen
means.  ``restate`` puts the means in that the late readings would have given.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from thermolake import schemas
from thermolake.functions.ids import random_uuid
from thermolake.functions.time import bucket_end, shift
from thermolake.operators import arrival, lookup, validate, windows
from thermolake.sinks import tables as sink_tables
from thermolake.streaming import runner

SIZE, SLIDE = 60, 5
WATERMARK_DELAY = "5 seconds"

#: The results table, with what is needed to merge and restate; partitioned by the last two.
LIVE_RESULT = StructType(schemas.RESULT.fields + [
    StructField("message_id", StringType()), StructField("event_time", TimestampType()), StructField("received_at", TimestampType()),
    StructField("window_end", TimestampType()), StructField("batch", LongType()), StructField("hour", LongType())])

LANDED = StructType(schemas.MESSAGE_LOG.fields + [
    StructField("watermark", TimestampType()), StructField("timestamp", LongType()), StructField("device", StringType()),
    StructField("temperature", schemas.RESULT["temperature"].dataType), StructField("location", StringType()),
    StructField("uuid", StringType()), StructField("reason", StringType()), StructField("kind", StringType())])

#: The batch number of late readings that were merged in.
MERGED = -1

#: A mean that differs by less was merely summed in another order.
SAME = 1e-9


def _hour(event_time: str) -> Column:
    return F.floor(F.unix_micros(event_time) / 3_600_000_000).cast("long")


@dataclass(frozen=True)
class LiveResults:
    """One live enrichment: its working ``folder`` in shared storage and its results ``table``."""

    spark: SparkSession
    folder: str
    table: str

    def create(self, registry: DataFrame) -> None:
        """Check the registry, and create the results table unless it exists."""
        lookup.assert_registry_fit(registry)
        sink_tables.create_if_missing(self.spark, self.table, LIVE_RESULT, f"{self.folder}/results", partitions=("batch", "hour"))

    # The two queries ------------------------------------------------------

    def land(self, stream: DataFrame, registry: DataFrame) -> None:
        """File what is available in ``stream``: envelopes with the watermark in force when they arrived."""
        checked = validate.validate_readings(stream, keep=("received_at", "watermark", "value"))
        located = lookup.attach_location(checked, registry)
        rejected = F.col(validate.REASON).isNotNull()
        kind = (F.when(rejected, "rejected").when(arrival.is_late("bucket_end"), "late").otherwise("on_time"))
        rows = (located.withColumn("bucket_end", bucket_end("event_time", SLIDE)).withColumn("kind", kind)
                .withColumn("uuid", random_uuid()).withColumn("reason", F.col(validate.REASON))
                .withColumn("value", F.when(rejected, F.col("value"))))
        runner.run_available(rows.select(*LANDED.names).writeStream.format("parquet").outputMode("append").partitionBy("kind")
                             .option("path", f"{self.folder}/landed").option("checkpointLocation", f"{self.folder}/landing"))

    def publish(self, interrupt: Callable[[int], None] | None = None, attempts: int = 3) -> None:
        """Freeze the means of the windows that have closed, and commit their readings.

        ``interrupt`` is called with the batch number when a batch is half written; recovery drills raise there.
        """
        stream = self.spark.readStream.schema(LANDED).parquet(f"{self.folder}/landed").withWatermark("event_time", WATERMARK_DELAY)
        # Rejected messages count for the watermark, so they are left out only after it.
        rows = validate.select_where(stream.withColumn("valid", F.col("kind") != "rejected"), "valid", ["event_time", "temperature", "location", "watermark"])
        rows = rows.select("*", F.window("event_time", f"{SIZE} seconds", f"{SLIDE} seconds").alias("w")).where(arrival.counted("w.end"))
        closed = (rows.groupBy("location", "w").agg(F.avg("temperature").alias("mean"))
                  .select("location", F.col("w.end").alias("window_end"), F.when(F.col("location").isNotNull(), F.col("mean")).alias("mean")))

        def commit(batch: DataFrame, number: int) -> None:
            spark, path = batch.sparkSession, f"{self.folder}/windows/batch={number}"
            batch.write.mode("overwrite").parquet(path)
            if interrupt:
                interrupt(number)
            self._commit(self._readings_of(spark.read.schema(batch.schema).parquet(path)), number)

        runner.run_available(closed.writeStream.outputMode("append").foreachBatch(commit)
                             .option("checkpointLocation", f"{self.folder}/publishing"), attempts=attempts)

    def _readings_of(self, closed: DataFrame) -> DataFrame:
        """The readings of the last bucket of each ``closed`` window, with its mean.

        All that came in time have landed by then, so they needn't wait in the state of the query.
        """
        first, last = closed.agg(F.min("window_end"), F.max("window_end")).first()
        rows = self.landed("on_time").where((F.col("event_time") >= shift(F.lit(first), -SLIDE)) & (F.col("event_time") < F.lit(last)))
        rows = rows.withColumn("window_end", bucket_end("event_time", SLIDE))
        means = closed.select(F.col("location").alias("place"), F.col("window_end").alias("end"), F.col("mean").alias(schemas.AVG_LAST_MINUTE))
        return rows.join(means, F.col("location").eqNullSafe(F.col("place")) & (F.col("window_end") == F.col("end"))).drop("place", "end")

    def _commit(self, rows: DataFrame, batch: int, append: bool = False) -> None:
        columns = [f"`{name}`" for name in LIVE_RESULT.names if name not in ("batch", "hour")]
        rows.sparkSession.sql(f"INSERT {'INTO' if append else 'OVERWRITE'} TABLE {self.table} PARTITION (batch = {batch}, hour) "
                              f"SELECT {', '.join(columns)}, hour FROM {{rows}}", rows=rows.withColumn("hour", _hour("event_time")))

    def load(self, rows: DataFrame) -> None:
        """Fill the table with the enriched rows of a batch job."""
        self._commit(rows, 0)

    # What the tables hold -------------------------------------------------

    def landed(self, *kinds: str) -> DataFrame:
        return self.spark.read.schema(LANDED).parquet(f"{self.folder}/landed").where(F.col("kind").isin(*kinds))

    def rejects(self) -> DataFrame:
        """Rejected messages as they came, each with its reason.  Markers, which have no id, aren't messages."""
        return self.landed("rejected").where("message_id is not null").select("message_id", "event_time", "received_at", "value", "reason")

    def frozen_means(self) -> DataFrame:
        """(location, window_end, mean) of each window that has closed with readings."""
        schema = StructType([StructField("location", StringType()), StructField("window_end", TimestampType()),
                             StructField("mean", schemas.RESULT["temperature"].dataType)])
        return self.spark.read.schema(schema).parquet(f"{self.folder}/windows").select(*schema.names)

    def late_readings(self) -> DataFrame:
        """Readings that arrived after their window had closed, with its frozen mean, as rows of the results table."""
        late = self.landed("late").withColumn("window_end", bucket_end("event_time", SLIDE))
        means = self.frozen_means().where(F.col("location").isNotNull()).withColumnRenamed("mean", schemas.AVG_LAST_MINUTE)
        return late.join(means, ["location", "window_end"], "left").select(*[n for n in LIVE_RESULT.names if n not in ("batch", "hour")])

    def results(self) -> DataFrame:
        return self.spark.table(self.table)

    # Late readings --------------------------------------------------------

    def merge_late(self) -> None:
        """Add the late readings that the results table lacks.

        Run it once the queries have caught up.  Each landed reading has its own id,
        so a second run, or one after a failure, adds only what is still missing.
        """
        known = self.results().where(F.col("batch") == MERGED).select("uuid")  # no other batch has late readings
        missing = self.late_readings().join(known, "uuid", "left_anti")
        path = f"{self.folder}/missing/{uuid.uuid4().hex}"
        missing.write.parquet(path)  # the table can't be read while it is written
        rows = self.spark.read.schema(missing.schema).parquet(path)
        if not rows.isEmpty():
            self._commit(rows, MERGED, append=True)

    def restated_means(self) -> DataFrame:
        """Buckets with readings whose window has late ones: the mean without and with these."""
        rows = windows.with_bucket_end(self.landed("on_time", "late"), SLIDE)
        parts = windows.expand_partials(windows.slide_partials(rows, extra_keys=("watermark",)), SIZE, SLIDE)
        late, own = arrival.is_late(), F.col("bucket_end") == F.col("window_end")
        total = lambda name, when: F.coalesce(F.sum(F.when(when, F.col(name))), F.lit(0))
        sums = parts.groupBy("location", F.col("window_end").alias("bucket_end")).agg(
            total("readings", own).alias("result_rows"), total("readings", late).alias("late_readings"),
            F.sum("readings").alias("_n"), F.sum("temp_sum").alias("_sum"),
            F.sum(F.when(~late, F.col("readings"))).alias("_n_timely"), F.sum(F.when(~late, F.col("temp_sum"))).alias("_sum_timely"))
        return sums.where("result_rows > 0 AND late_readings > 0").select(
            "location", "bucket_end", "result_rows", "late_readings", (F.col("_sum_timely") / F.col("_n_timely")).alias("streamed_avg"),
            (F.col("_sum") / F.col("_n")).alias("restated_avg"))

    def restate(self, means: DataFrame) -> int:
        """Put ``restated_avg`` into each row of its location and bucket; return how many rows changed.

        Only the partitions that hold such rows are rewritten, so all others keep their files.
        """
        new = means.select("location", F.col("bucket_end").alias("window_end"), "restated_avg", F.lit(True).alias("named"))
        old, mean = F.col(schemas.AVG_LAST_MINUTE), F.col("restated_avg")
        differs = F.col("named").isNotNull() & F.coalesce(F.abs(old - mean) > SAME * F.abs(mean), old.isNotNull() | mean.isNotNull())
        rows = self.results().join(new, ["location", "window_end"], "left").withColumn("changes", differs)
        touched = rows.where("changes").groupBy("batch", "hour").agg(F.count(F.lit(1)).alias("changed"))
        path = f"{self.folder}/restated"
        (rows.join(touched, ["batch", "hour"]).withColumn(schemas.AVG_LAST_MINUTE, F.when(F.col("changes"), F.col("restated_avg")).otherwise(old))
         .select(*LIVE_RESULT.names, "changes").write.mode("overwrite").parquet(path))
        staged = self.spark.read.schema(LIVE_RESULT).parquet(path)
        changed = self.spark.read.parquet(path).where("changes").count()
        if changed:
            sink_tables.replace_partitions(staged, self.table)
        return changed
