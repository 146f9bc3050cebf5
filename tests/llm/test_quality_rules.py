"""Statistics against plain Python, and rules learned from made-up labels."""

from __future__ import annotations

import random
import re
from collections import Counter

from thermolake.llm import quality_rules


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count, covered = Counter(windows), set()
    for i, w in enumerate(windows):
        if count[w] > 1:
            covered |= set(range(i, i + 5))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_statistics(spark):
    rng = random.Random(4)
    texts = [None, "", " \n\n ", "a b c d e", "a b c d e a b c d e", "a " * 30, "x\n\nx\n \n \nx \r\nx", "🙂 é # $$ b"]
    texts += ["".join(rng.choice(["a", "b", "ß", " ", " ", "\n", "\t", "#"]) for _ in range(rng.randrange(300))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "a", 1)], "doc_id int, text string, n_words int")
    got = quality_rules.statistics(docs).collect()
    assert len(got) == len(texts) + 1
    for r in got:
        want = brute_force("a" if r["doc_id"] is None else texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want


def test_rules_find_the_planted_law(spark):
    # Made-up law: shouting or very short words are bad.
    rng, rows = random.Random(6), []
    for i in range(900):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(3, 9))) for _ in range(rng.randrange(20, 60))]
        bad = i % 5 == 0
        rows.append((i, " ".join(w.upper() if i % 2 else w[:1] for w in words) if bad else " ".join(words), int(not bad)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id int, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 600] + [(1, None), (None, 0)], "doc_id int, quality int")
    judged = {r["doc_id"]: r["rule"] for r in quality_rules.judge(docs, labels).collect()}
    assert sum((judged[i] == 0) == bool(good) for i, _, good in rows[600:]) >= 290
    assert {r["rule"] for r in quality_rules.judge(docs, labels.limit(0)).collect()} == {0}
    assert quality_rules.judge(docs.limit(0), labels).count() == 0
