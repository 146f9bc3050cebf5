"""Intermediate tables in the shared folder, and connected components as rounds of joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from thermolake.session import run_dir


class Workspace:
    """A fresh shared folder for the intermediate tables of one run.

    A stored table ends the lineage of what led to it.  Once its last reader
    has finished it can be dropped; only tables stored here ever are.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.folder, self._made = spark, run_dir(spark, job), set()

    def path(self, name: str) -> str:
        """The path of a table that the caller will write here itself."""
        self._made.add(name)
        return f"{self.folder}/{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        return stored(df, self.path(name))

    def drop(self, *names: str) -> None:
        for name in names:
            if name in self._made:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self._made.remove(name)


#: A table of a few numbers a row is broadcast if it has no more rows: about 50 MB.
BROADCAST_ROWS = 2_000_000


def light(table: DataFrame) -> DataFrame:
    """A stored table of ids, marked to be broadcast if it is small enough, so that texts joined with it stay where they are."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def weighted_join(rows: DataFrame, table: DataFrame, on: list[str], heavy: Column) -> DataFrame:
    """``rows`` with the columns of ``table``, whose keys are unique; rows without a match go.

    ``heavy`` marks the keys that many rows may have.  These are broadcast, so the
    caller must see to it that they are few; the others are joined in a shuffle,
    where no key gathers many rows in one task.
    """
    often, seldom = F.broadcast(table.where(heavy)), table.where(~heavy)
    return rows.join(often, on).unionByName(rows.join(often.select(*on), on, "left_anti").join(seldom, on))


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which ends its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """(node, root) for each node of ``edges`` (columns a, b; long).

    ``root`` is the smallest node of the component.  Each round hangs the
    larger, then the smaller neighbours of every node onto its smallest
    neighbour, so that components shrink to stars in a logarithmic number of
    rounds.  A node's neighbours are only ever reduced to their minimum,
    never gathered.  Each round is stored in ``work`` and replaces the one before.
    """
    def round_of(df: DataFrame, turn: int) -> tuple[DataFrame, tuple]:
        # The state is measured while the round is written.
        seen = Observation()
        out = work.store(df.observe(seen, F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")),
                         f"{name}{turn}")
        work.drop(f"{name}{turn - 1}")
        return out, tuple(seen.get.values())

    edges, state = round_of(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), 0)
    before, turn = None, 0
    while state != before and state[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Sort-merge joins: many small broadcasts would fill the driver's memory.
        large = both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least).where("a <> b").distinct())
        before, turn = state, turn + 1
        edges, state = round_of(small, turn)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
