"""Removal of lines that many documents repeat, by levelled sorted runs.

Lines are known by a 128-bit hash of their key: the line without outer white
space, A-Z as a-z.  Documents go through in batches, from the largest doc_id to
the smallest.  Each batch writes one sorted run of its keys, with the documents
that hold each; it leaves out, by a merge anti-join with the earlier runs, the
keys already known to be very common.  When a level has ``FAN`` runs, they are
compacted into one run of the next level.  What the last runs add up to decides
which lines go.

Runs are bucketed by key, so an anti-join moves only the new batch.  No text is
shuffled for its lines; documents meet their dropped lines by position.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.llm.graph import Workspace, weighted_join

BATCHES = 4
#: Runs of one level that are compacted into one of the next.
FAN = 2
#: A key is very common from one in so many lines on, so there are no more such keys than this.
VERY_COMMON = 100_000

_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_KEY = ["h", "g"]


def _folded(line: Column) -> Column:
    """``line`` with A-Z as a-z and all else unchanged."""
    ascii_only = F.octet_length(line) == F.char_length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, _UPPER, _LOWER))


class Runs:
    """Sorted runs of (h, g, holders, top): documents that hold a key, and the largest doc_id among them."""

    def __init__(self, work: Workspace, common: int):
        self.work, self.common = work, common
        self.levels: list[list[str]] = []

    def _write(self, keys: DataFrame) -> str:
        name = f"run_{uuid.uuid4().hex}"
        buckets = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        (keys.repartition(buckets, *_KEY).write.bucketBy(buckets, *_KEY).sortBy(*_KEY)
         .option("path", self.work.path(name)).saveAsTable(name))
        return name

    def _drop(self, name: str) -> None:
        self.work.spark.sql(f"DROP TABLE {name}")
        self.work.drop(name)

    def add(self, keys: DataFrame) -> None:
        """Add a batch whose documents have smaller ids than all before."""
        for name in (name for level in self.levels for name in level):
            known = self.work.spark.table(name).where(F.col("holders") >= self.common)
            keys = keys.join(known, _KEY, "left_anti")
        run, level = self._write(keys), 0
        while True:
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < FAN:
                return
            run = self._write(self._merged(self.levels[level]))
            for old in self.levels[level]:
                self._drop(old)
            self.levels[level] = []
            level += 1

    def _merged(self, names: list[str]) -> DataFrame:
        # Merge joins of runs bucketed alike need no shuffle.
        merged = self.work.spark.table(names[0])
        for name in names[1:]:
            other = self.work.spark.table(name).select(*_KEY, F.col("holders").alias("more"), F.col("top").alias("other"))
            count = F.coalesce("holders", F.lit(0)) + F.coalesce("more", F.lit(0))
            merged = merged.join(other, _KEY, "full").select(*_KEY, count.alias("holders"), F.greatest("top", "other").alias("top"))
        return merged

    def finish(self, least: int) -> DataFrame:
        """Keys that ``least`` documents hold, as a stored table; the runs are dropped."""
        names = [name for level in self.levels for name in level]
        keys = self.work.store(self._merged(names).where(F.col("holders") >= least), "repeated")
        for name in names:
            self._drop(name)
        return keys


def _long_lines(docs: DataFrame, min_chars: int, batches: int) -> DataFrame:
    """(batch, doc_id, text_id, at, h, g) for each line long enough; batch 0 has the largest ids."""
    cuts = (docs.agg(F.percentile_approx("doc_id", [(i + 1) / batches for i in range(batches)], 1000)).first()[0] or [])[:-1]
    batch = sum((F.when(F.col("doc_id") > cut, 0).otherwise(1) for cut in sorted(set(cuts))), F.lit(0))
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    key = F.btrim("line", F.lit(_SPACE))
    # Folding keeps the length, so short lines needn't be folded.
    return (lines.where(F.char_length(key) >= min_chars)
            .select(batch.alias("batch"), "doc_id", "text_id", "at",
                    F.xxhash64(_folded(key)).alias("h"), F.xxhash64(F.lit(1), _folded(key)).alias("g")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = BATCHES) -> DataFrame:
    r"""``doc_id``, ``text`` without repeated lines, ``n_lines`` before and ``n_dropped``; one row a document.

    ``docs`` has ``doc_id`` (integer) and ``text``, which is cut at each \n.  A
    line whose key has ``min_chars`` characters and is in ``min_docs`` documents
    stays only in the one of largest doc_id, there as often as it occurs.  Null
    and empty texts are one empty line.  Rows of one doc_id count as one document,
    and so do all rows without doc_id, which comes before every other.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "line_dedup")
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = _long_lines(docs, min_chars, batches)
    lines.write.partitionBy("batch").parquet(work.path("lines"))
    lines = spark.read.schema(lines.schema).parquet(f"{work.folder}/lines")

    runs = Runs(work, max(min_docs, lines.count() // VERY_COMMON))
    for batch in range(batches):
        # A line counts once a document; documents are told apart before keys are, so that no key gathers in one task.
        held = lines.where(F.col("batch") == batch).select(*_KEY, "doc_id").distinct()
        runs.add(held.groupBy(*_KEY).agg(F.count(F.lit(1)).alias("holders"), F.max("doc_id").alias("top")))
    repeated = runs.finish(min_docs)

    # Very common keys are few and broadcast; no other key has many lines.
    found = weighted_join(lines, repeated, _KEY, F.col("holders") >= runs.common)
    gone = found.where(~F.col("doc_id").eqNullSafe(F.col("top"))).groupBy("doc_id", "text_id").agg(F.sort_array(F.collect_set("at")).alias("gone"))
    # The stretches of lines between those that go.
    stretch = F.zip_with(F.concat(F.array(F.lit(-1)), "gone"), F.concat("gone", F.array(F.lit(2 ** 31 - 1))),
                         lambda before, after: F.struct((before + 2).alias("start"), (after - before - 1).alias("n")))
    gone = work.store(gone.select(F.col("doc_id").alias("of"), "text_id", F.size("gone").alias("n_gone"), stretch.alias("kept")), "gone")
    work.drop("lines", "repeated")

    whole = docs.select("doc_id", "text", F.xxhash64("text").alias("id"), F.split("text", "\n").alias("lines"))
    out = whole.join(gone, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("id") == F.col("text_id")), "left")
    kept = F.array_join(F.flatten(F.transform("kept", lambda s: F.slice("lines", s["start"], s["n"]))), "\n")
    return out.select("doc_id", F.when(F.col("kept").isNull(), F.col("text")).otherwise(kept).alias("text"),
                      F.size("lines").cast("long").alias("n_lines"), F.coalesce("n_gone", F.lit(0)).cast("long").alias("n_dropped"))
