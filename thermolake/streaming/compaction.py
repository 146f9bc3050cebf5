"""A landing table that a stream appends to and a job compacts, seen through one view.

Each micro-batch lands in a folder of its own, which appears by one rename when it
is complete.  Compaction copies all rows into few files for each day, and then
points the view at the copy and at the batches that came later.  That is one
change in the catalog, so a reader sees the old files or the new ones, and the
stream can go on meanwhile.  Replaced files stay for readers that are still at
them; delete them when none is left.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake import schemas
from thermolake.functions.time import utc_date
from thermolake.streaming import runner

#: Bytes of message text in one compacted file.
FILE_BYTES = 128 * 1024 * 1024

# What the view's properties say: the compacted version, and the last batch in it.
_VERSION, _UPTO = "compacted.version", "compacted.upto"


@dataclass(frozen=True)
class LandingTable:
    """Unparsed messages under ``folder``, read through the view ``name``."""

    spark: SparkSession
    folder: str
    name: str

    def create(self) -> None:
        """Prepare an empty table."""
        none = self.spark.createDataFrame([], schemas.ENVELOPE)
        none.write.parquet(f"{self.folder}/landed/batch=-1")
        none.withColumn("event_date", F.lit(None).cast("date")).write.parquet(f"{self.folder}/compacted/none")
        self._point("none", -1)

    def _point(self, version: str, upto: int) -> None:
        columns = ", ".join(schemas.ENVELOPE.names)
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {self.name} TBLPROPERTIES ('{_VERSION}' = '{version}', '{_UPTO}' = '{upto}') AS
            SELECT {columns} FROM parquet.`{self.folder}/compacted/{version}`
            UNION ALL SELECT {columns} FROM parquet.`{self.folder}/landed` WHERE batch > {upto}""")

    def land(self, stream: DataFrame) -> None:
        """Append what is available in ``stream``, each micro-batch at most once."""
        def write(batch: DataFrame, number: int) -> None:
            path = batch.sparkSession._jvm.org.apache.hadoop.fs.Path
            done, staged = path(f"{self.folder}/landed/batch={number}"), f"{self.folder}/staged/{uuid.uuid4().hex}"
            files = done.getFileSystem(batch.sparkSession._jsc.hadoopConfiguration())
            if files.exists(done):  # the stream stopped between the rename and its own commit
                return
            batch.select(*schemas.ENVELOPE.names).write.parquet(staged)
            if not files.rename(path(staged), done):
                raise OSError(f"can't move {staged} to {done}")

        runner.run_available(stream.writeStream.foreachBatch(write).option("checkpointLocation", f"{self.folder}/checkpoint"))

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def files(self) -> DataFrame:
        """(event_date, files): the files that hold rows of each day."""
        return (self.rows().select(utc_date("event_time").alias("event_date"), F.input_file_name().alias("file")).distinct()
                .groupBy("event_date").agg(F.count(F.lit(1)).alias("files")))

    def compact(self, file_bytes: int = FILE_BYTES) -> None:
        """Rewrite the table with at most one file a day, and one more for each ``file_bytes`` of its text.

        Without new messages since the last time, nothing is written.
        """
        state = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()}
        landed = self.spark.read.parquet(f"{self.folder}/landed").where(F.col("batch") > int(state[_UPTO]))
        upto = landed.agg(F.max("batch")).first()[0]
        if upto is None:
            return
        # What lands from here on stays in its own folder until the next time.
        columns = schemas.ENVELOPE.names
        rows = (self.spark.read.parquet(f"{self.folder}/compacted/{state[_VERSION]}").select(*columns)
                .union(landed.where(F.col("batch") <= upto).select(*columns)).withColumn("event_date", utc_date("event_time")))
        files = 1 + F.floor(F.sum(F.coalesce(F.octet_length("value"), F.lit(0))) / file_bytes)
        days = rows.groupBy(F.col("event_date").alias("day")).agg(files.alias("files"))
        # One task writes each part of a day.
        spread = (rows.join(F.broadcast(days), F.col("event_date").eqNullSafe(F.col("day")))
                  .withColumn("part", F.pmod(F.xxhash64("message_id", "value"), "files")))
        version, parts = uuid.uuid4().hex, days.agg(F.sum("files")).first()[0]
        (spread.repartition(parts, "event_date", "part").select(*columns, "event_date")
         .write.partitionBy("event_date").parquet(f"{self.folder}/compacted/{version}"))
        self._point(version, upto)
