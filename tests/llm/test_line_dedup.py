"""Repeated lines against a plain count over all documents."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from thermolake.llm import line_dedup


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def brute_force(rows, min_chars, min_docs):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        goes = [len(key(line)) >= min_chars and len(holders[key(line)]) >= min_docs
                and i != max(holders[key(line)], key=lambda x: -1 if x is None else x) for line in lines]
        out.append((i, "\n".join(line for line, gone in zip(lines, goes) if not gone), len(lines), sum(goes)))
    return sorted(out, key=str)


def corpus():
    rng = random.Random(11)
    shared = ["Ünder ÄLL rights reserved", "all rights reserved", "cookies make this site work", "short", "", "日本語の長い行です"]
    rows = [(i, rng.choice(["\n", "\n\n", "\n \t"]).join(
        rng.choice(["", " ", "\x0b"]) + rng.choice([str.upper, str.lower, str])(rng.choice(shared)) if rng.random() < 0.7 else f"line {rng.random()}"
        for _ in range(rng.randrange(9)))) for i in range(80)]
    rows += [(80, None), (81, ""), (82, "\n"), (5, "all rights reserved"), (5, "all rights reserved"), (None, "all rights reserved\nonly here, once"),
             (None, "all rights reserved"), (83, "all rights reserved\n" * 3000 + "end")]
    return rows


@pytest.mark.parametrize("very_common", [100_000, 1])
@pytest.mark.parametrize("batches", [1, 5])
def test_drops_what_a_plain_count_drops(spark, monkeypatch, batches, very_common):
    monkeypatch.setattr(line_dedup, "VERY_COMMON", very_common)
    rows = corpus()
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id int, text string, h int, lines int")
    for min_docs in (2, 5):
        found = line_dedup.drop_repeated_lines(docs, min_chars=9, min_docs=min_docs, batches=batches)
        assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
        assert sorted((tuple(r) for r in found.collect()), key=str) == brute_force(rows, 9, min_docs)


def test_nothing_to_drop(spark):
    docs = spark.createDataFrame([(1, "a\nb"), (2, None)], "doc_id long, text string")
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0
    assert sorted(map(tuple, line_dedup.drop_repeated_lines(docs).collect())) == [(1, "a\nb", 2, 0), (2, "", 1, 0)]
