"""Ranked search against a plain count of every term in every document."""

from __future__ import annotations

import math
import random
import re

import pytest

from thermolake.llm import lexical_search


def terms(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def brute_force(docs, items, k):
    own = [(i, terms(t)) for i, t in docs]
    n, total = sum(1 for _, t in own if t), sum(len(t) for _, t in own)
    out = []
    for name, text in items:
        scored = []
        for i, held in own:
            score = 0
            for term in terms(text):
                df = sum(1 for _, t in own if term in t)
                if tf := held.count(term):
                    m = 25 + 75 * len(held) * n // total
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(name, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def corpus():
    rng = random.Random(5)
    vocabulary = ["Ärger", "ärger", "cat", "Cat", "category", "ca", "at", "x1", "1", "日本", "ß", "the", "THE"]
    text = lambda most: rng.choice([" ", ", ", "--", "\n"]).join(rng.choice(vocabulary) for _ in range(rng.randrange(most)))
    docs = [(i, text(40)) for i in range(70)]
    docs += [(70, None), (71, ""), (72, "cat"), (73, "cat"), (72, "cat"), (None, "cat the"), (74, "cat " * 3000 + "the")]
    items = [(f"q{i}", text(12)) for i in range(12)] + [("q0", "cat cat"), ("q0", "cat cat"), (None, "the cat"), ("none", None), ("blank", "?!")]
    return docs, items


@pytest.mark.parametrize("block, chunk, matches", [(4_000_000, 1 << 20, 1 << 18), (150, 60, 7)])
def test_ranks_as_a_plain_count_does(spark, monkeypatch, block, chunk, matches):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(lexical_search, "_CHUNK", chunk)
    monkeypatch.setattr(lexical_search, "_MATCHES", matches)
    docs, items = corpus()
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id int, text string"),
                                  spark.createDataFrame([(*x, 1) for x in items], "item_id string, text string, doc_id int"), k=4)
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_force(docs, items, 4)


def test_small_chunks_count_alike(monkeypatch):
    import pyarrow as pa
    docs, items = corpus()
    texts = pa.array([t for _, t in docs])
    own = lexical_search.Items(items)
    count = lambda: [(row, n, ids.tolist(), tf.tolist()) for row, n, ids, tf in own.count(texts)]
    whole = count()
    monkeypatch.setattr(lexical_search, "_CHUNK", 50)
    monkeypatch.setattr(lexical_search, "_MATCHES", 3)
    assert count() == whole


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a")], "item_id int, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    assert [r["item_id"] for r in lexical_search.search(docs, items).collect()] == [7]
