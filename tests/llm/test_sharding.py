"""Jump consistent hashing against its published definition, and the laws of shards."""

from __future__ import annotations

import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from thermolake.llm import sharding


def jump(key: int, shards: int) -> int:
    key, shard, after = key & (2**64 - 1), -1, 0
    while after < shards:
        shard = after
        key = (key * 2862933555777941757 + 1) & (2**64 - 1)
        after = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_same_shards_as_the_definition(spark):
    keys = [0, 1, -1, 2**63 - 1, -2**63, *range(10**9, 10**9 + 300)]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    for shards in (1, 2, 8, 60):
        got = df.select("k", sharding.jump_hash(F.col("k"), shards)).collect()
        assert all(shard == jump(k, shards) for k, shard in got)


def test_slots_growth_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RUN", 10)
    rows = [(i, f"té {i % 7}", "x") for i in range(900)] + [(5, None, None), (None, "", "y"), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, shard string")
    got = sharding.shard_documents(docs, 8).collect()
    assert len(got) == len(rows)
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted((r["size"], r["text_crc32"]) for r in got) == sorted((len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for _, t, _ in rows)
    assert sharding.shard_documents(docs.limit(0), 8).count() == 0
