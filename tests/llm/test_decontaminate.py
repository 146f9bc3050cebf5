"""Benchmark windows against a word-by-word search."""

from __future__ import annotations

import random
import re

import pytest

from thermolake.llm import decontaminate


def words(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def brute_force(text, items, n):
    own, hit, names = words(text), set(), set()
    for name, item in items:
        theirs = words(item)
        size = min(n, len(theirs))
        for j in range(len(theirs) - size + 1 if size else 0):
            for i in range(len(own) - size + 1):
                if own[i:i + size] == theirs[j:j + size]:
                    hit |= set(range(i, i + size))
                    names.add(str(name))
    return len(own), len(hit), sorted(names)


def corpus():
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["Äb", "cD", "e1", "f-g", "h", "i"]) for _ in range(n))
    items = [(i, text(rng.choice((3, 5, 12, 30)))) for i in range(12)] + [(12, ""), (13, None), (14, "...")]
    docs = [None, "", "!?", "h"]
    for _ in range(60):
        part = rng.choice(items)[1] or ""
        docs.append(text(rng.randrange(30)) + ", " + part.upper().replace("Ä", "Ä") + "! " + text(rng.randrange(30)))
    return list(enumerate(docs)), items


@pytest.mark.parametrize("block", [16_000_000, 300])
def test_hits(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
    rows, items = corpus()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id int, text string, items string")
    found = decontaminate.benchmark_hits(docs, spark.createDataFrame(items, "item_id int, text string"), n=5).collect()
    assert len(found) == len(rows)
    for r in found:
        text = rows[r["doc_id"]][1]
        assert (r["n_words"], sum(h["end"] - h["start"] for h in r["hits"]), r["items"]) == brute_force(text, items, 5)
        for h in r["hits"]:
            assert words((text or "").encode()[h["from_byte"]:h["to_byte"]].decode()) == words(text)[h["start"]:h["end"]]


def test_removal_keeps_columns_and_clean_rows(spark):
    item = "one two three four five six seven eight nine ten"
    rows = [(1, f"x {item} y", "a"), (2, "clean", None), (None, None, "b"), (2, "clean", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, hits string")
    benchmark = spark.createDataFrame([("q", item, 1)], "item_id string, text string, doc_id int")
    kept = decontaminate.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(map(tuple, rows[1:]), key=str)
    assert decontaminate.remove_contaminated(docs, benchmark.limit(0)).count() == 4
    assert decontaminate.remove_contaminated(docs.limit(0), benchmark).count() == 0


@pytest.mark.parametrize("block", [16_000_000, 30])
def test_each_row_comes_back_whatever_its_id(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
    items = [("p", "one two three four five six"), ("q", "red green blue black white grey")]
    rows = [(1, items[0][1]), (1, items[0][1]), (None, items[0][1]), (None, "x " + items[1][1]), (None, None), (2, f"{items[0][1]} {items[1][1]}")]
    found = decontaminate.benchmark_hits(spark.createDataFrame(rows, "doc_id int, text string"),
                                         spark.createDataFrame(items, "item_id string, text string"), n=5).collect()
    assert sorted(((r["doc_id"], r["n_words"], r["items"]) for r in found), key=str) == sorted(
        [(1, 6, ["p"]), (1, 6, ["p"]), (None, 6, ["p"]), (None, 7, ["q"]), (None, 0, []), (2, 12, ["p", "q"])], key=str)
