"""Sharding by jump consistent hashing.

A key's shard depends on the key and the number of shards alone; no ring or
table is kept.  When a shard is appended, rows only move into the new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that are numbered together, on average.
RUN = 50_000


def jump_hash(key: Column, shards: int) -> Column:
    """Shard (0 to ``shards`` - 1) of a long key.

    A pseudo-random walk jumps to ever later shards; the last one before the
    end is the key's.  Each jump moves on by one shard at least, so ``shards``
    steps always suffice.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")

    def step(state: Column, _: Column) -> Column:
        # 64-bit products wrap, as the generator wants, without ever overflowing a long.
        seed = _wrapped_multiply(state["seed"])
        far = ((state["next"] + 1) * (F.lit(2.0 ** 31) / (F.shiftrightunsigned(seed, 33) + 1).cast("double"))).cast("long")
        return F.when(state["next"] >= shards, state).otherwise(
            F.struct(state["next"].alias("shard"), far.alias("next"), seed.alias("seed")))

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"), key.cast("long").alias("seed"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, step)["shard"].cast("int")


#: Multiplier of the 64-bit linear congruential generator.
MULTIPLIER = 2862933555777941757


def _wrapped_multiply(x: Column) -> Column:
    """x * MULTIPLIER + 1 modulo 2**64, as a signed long, without overflow.

    The product is put together from 16-bit digits of the multiplier and
    32-bit halves of ``x``, so that no intermediate value leaves a long.
    """
    low, high = x.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(x, 32)
    m_low, m_high = MULTIPLIER & 0xFFFFFFFF, MULTIPLIER >> 32
    part = lambda a, m: (a * F.lit(m & 0xFFFF), a * F.lit(m >> 16))
    a0, a1 = part(low, m_low)
    base = a0 + F.lit(1)
    mid = a1 + F.shiftrightunsigned(base, 16)      # bits from 16 on
    upper = F.shiftrightunsigned(mid, 16)          # bits from 32 on
    for value, m in ((low, m_high), (high, m_low)):
        b0, b1 = part(value, m)
        upper = upper + b0.bitwiseAND(F.lit(0xFFFFFFFF)) + F.shiftleft(b1.bitwiseAND(F.lit(0xFFFF)), 16)
    lower = F.shiftleft(mid.bitwiseAND(F.lit(0xFFFF)), 16).bitwiseOR(base.bitwiseAND(F.lit(0xFFFF)))
    return F.shiftleft(upper, 32).bitwiseOR(lower)


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Place every row in a shard, one row out for each row in.

    Columns: ``key``; ``size``, the text's UTF-8 bytes plus 1; ``text_crc32``;
    ``shard``; ``slot``, which numbers a shard's rows from 0 without gaps; and
    ``grown_shard``, the row's shard if there were one more.  Null texts count
    as empty.  Rows with a null key share one shard.

    Slots come from counts of small runs of rows, added up, and a row's place
    in its run, so no task holds a whole shard.
    """
    hashed = F.xxhash64(key)
    rows = docs.select(
        key, (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        jump_hash(hashed, shards).alias("shard"), jump_hash(hashed, shards + 1).alias("grown_shard"))
    runs = 1 + docs.select(key).count() // (RUN * shards)
    # Rows with equal keys are told apart by their text, so that repeated keys spread too.
    rows = rows.withColumn("run", F.pmod(F.xxhash64(key, "text_crc32", F.lit(7)), F.lit(runs)))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "run").count().select(
        "shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("shard", "run").orderBy(key, "text_crc32", "size"))
    return rows.withColumn("place", place).join(counts, ["shard", "run"]).select(
        key, "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"), "grown_shard")
