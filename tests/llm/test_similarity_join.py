"""The similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from thermolake.llm import graph, similarity_join


def brute_force(rows, n=3, num=90, den=100):
    sets = []
    for _, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and den * len(a & b) >= num * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (doc, _), x in zip(rows, label):
        least[x] = min(least.get(x, doc), doc)
    return {(doc, len(s), least[x]) for (doc, _), s, x in zip(rows, sets, label)}


def near_copies(rng, base, copies, edits):
    out = []
    for _ in range(copies):
        words = list(base)
        for _ in range(rng.randint(0, edits)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(10_000)}"
        out.append(" ".join(words))
    return out


def corpus(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(40))
    texts = [None, "", "  \t\n", "one", "One", "one two", "ONE  two", "two one", "é É", "  x"]
    for size, edits in ((12, 1), (40, 2), (150, 8), (600, 30)):
        for _ in range(4):
            texts += near_copies(rng, [word() for _ in range(size)], 12, edits)
    texts += [" ".join(word() for _ in range(60)) for _ in range(20)]
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block, n, num", [(500_000, 3, 90), (1_500, 5, 80)])
def test_same_components_as_all_pairs(spark, monkeypatch, block, n, num):
    monkeypatch.setattr(similarity_join, "BLOCK", block)
    monkeypatch.setattr(similarity_join, "LEADERS", 2)
    rows = corpus(block)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {tuple(r) for r in similarity_join.jaccard_join(docs, n, num).collect()}
    assert got == brute_force(rows, n, num)


def test_linked_sets_share_more_routing_keys_than_they_can_spare():
    rng = np.random.default_rng(5)
    for num in (80, 90):
        for size in (1, 5, 9, 20, 100, 700):
            for _ in range(40):
                shared = rng.integers(0, 2**64, size, dtype=np.uint64)
                most = size * (100 - num) // num  # extra members that keep the pair linked
                mine = int(rng.integers(0, most + 1))
                extra = rng.integers(0, 2**64, most, dtype=np.uint64)
                a, b = (np.unique(np.concatenate([shared, x])) for x in (extra[:mine], extra[mine:]))
                mine, theirs = (similarity_join.routing_keys(x, num, 100) for x in (a, b))
                assert any(np.intersect1d(x, y).size > max(i, j) for i, x in mine for j, y in theirs)


def test_empty_table_repeated_rows_and_missing_ids(spark):
    schema = "doc_id long, text string, set_id string, root int"
    assert similarity_join.jaccard_join(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d", "x", 1), (1, "a b c d", "x", 1), (None, "a b c d", None, None), (2, "A b c d", None, 2)]
    got = sorted(map(tuple, similarity_join.jaccard_join(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (None, 2, None)]


def test_routing_keys_are_dealt_once(spark):
    docs = spark.createDataFrame([(" ".join(f"w{i // 2}x{k}" for k in range(40)) + f" end{i}",) for i in range(20)], "text string")
    keys = similarity_join._rare_keys(docs.mapInArrow(similarity_join._router(3, 90, 100), similarity_join._ROUTES))
    assert len({r["set_id"] for r in keys.collect()}) == 20
    assert "ReusedExchange" in keys._jdf.queryExecution().executedPlan().toString()


def test_only_shared_routing_keys_leave_their_packs(spark):
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(300)) for _ in range(60)]
    texts += [t.replace(" ", " more ", 1) for t in texts[:20]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    packs = docs.mapInArrow(similarity_join._packer(3, 90, 100), similarity_join._PACKS)
    found = packs.repartition("part").sortWithinPartitions("part").mapInArrow(similarity_join._shared_routes, similarity_join._ROUTES)
    routes = docs.mapInArrow(similarity_join._router(3, 90, 100), similarity_join._ROUTES).collect()
    every = [(r["set_id"] % 2**64 >> 24, c["spare"] if i == 0 else -1 - c["spare"], k % 2**64 >> 13)
             for r in routes for i, c in enumerate(r["classes"]) for k in c["keys"]]
    holders = {}
    for who, _, key in every:
        holders.setdefault(key, set()).add(who)
    assert sorted((r["set_id"], c["spare"], k) for r in found.collect() for c in r["classes"] for k in c["keys"]) == sorted(
        x for x in every if len(holders[x[2]]) > 1)
    # Each key takes its own bytes and little more.
    size = packs.selectExpr("sum(length(keys) + length(sets) + length(low))").first()[0]
    assert size == 11 * len(every)


def test_a_short_list_of_ids_is_sent_to_the_texts(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "1")
    try:
        found = spark.range(1000).join(graph.light(spark.range(0, 1000, 7)), "id")
        assert found.count() == 143 and "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
