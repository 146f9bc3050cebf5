"""The trie of prefixes against one that is built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from thermolake.llm import prefix_trie


def brute_force(paths):
    """The nodes of a trie; ``paths`` maps each conversation to its (role, text) turns."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
        ends[tuple(path)].append(conv)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = lambda n: [c for c in members if len(c) == len(n) + 1 and c[:-1] == n]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()
        out.append((own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children(node)),
                    sum(1 for n in below if not children(n)), saved, digest))
    return sorted(out)


def talks():
    """Short made-up chat turns, so that many conversations begin alike."""
    rng = random.Random(2)
    paths = {i - 3: [(rng.choice(["user", "bot"]), rng.choice(["hi", "hi there", "", "how are  you"]))
                     for _ in range(rng.choice((0, 1, 2, 2, 3, 7)))] for i in range(60)}
    for i in range(100, 112):
        paths[i] = [("user", "hi")] * 9
    return paths


@pytest.mark.parametrize("block, run, heavy", [(8, 4096, 100_000), (2, 2, 10), (3, 4096, 1)])
def test_nodes(spark, monkeypatch, block, run, heavy):
    for name, value in (("BLOCK", block), ("RUN", run), ("HEAVY", heavy)):
        monkeypatch.setattr(prefix_trie, name, value)
    paths = talks()
    rows = [(c, i * 3 if i else None, role or None, text or None, 0) for c, path in paths.items() for i, (role, text) in enumerate(path)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", 0)], "conv_id int, turn int, role string, text string, depth int")
    names = spark.createDataFrame([(c,) for c in paths] + [(None,), (5,)], "conv_id int")
    found = prefix_trie.prefix_trie(turns, names).collect()
    key = lambda r: (r[0], r[1])
    assert sorted((tuple(r) for r in found), key=key) == sorted(brute_force(paths), key=key)


def test_no_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(turns).count() == 0
    assert [r["n_convs"] for r in prefix_trie.prefix_trie(turns, spark.range(3).withColumnRenamed("id", "conv_id")).collect()] == [3]
