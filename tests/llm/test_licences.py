"""Notices in texts: exact, edited, absent."""

from __future__ import annotations

import random

from thermolake.llm import licences


def common_words(a, b):
    """Most words that two texts share in order, by comparing all pairs."""
    row = [0] * (len(b) + 1)
    for x in a:
        now = [0]
        for j, y in enumerate(b):
            now.append(row[j] + 1 if x == y else max(row[j + 1], now[j]))
        row = now
    return row[-1]


def test_notices_are_found_with_their_place(spark):
    mit = licences.NOTICES["MIT"][2]
    edited = mit.replace("free of charge", "entirely free of any charge").replace("software", "program")
    rows = [(1, "é some text.\nLicensed under the Apache License, Version 2.0. More"), (2, f"x {mit.upper()} y"), (3, f"intro {edited}"),
            (4, "a licence to cook under the old law of the land"), (5, None), (6, ""), (7, "Licensed under CC BY-NC 4.0."), (None, "Released under the MIT License."),
            (8, "filler words " * 30_000 + "Released under the MIT License.")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, text string, licence string")
    found = licences.find_licences(docs).collect()
    assert {(r["doc_id"], r["licence"]) for r in found} == {(1, "Apache-2.0"), (2, "MIT"), (3, "MIT"), (7, "CC-BY-NC-4.0"), (None, "MIT"), (8, "MIT")}
    one = next(r for r in found if r["doc_id"] == 1)
    assert rows[0][1].encode()[one["start"]:one["end"]] == b"Licensed under the Apache License, Version 2.0" and one["coverage"] == 1
    assert all(0.8 <= r["coverage"] <= 1 for r in found)
    assert licences.find_licences(docs.limit(0)).count() == 0


def test_headers_full_texts_and_changed_words(spark):
    header = ("This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as published by\n"
              "# the Free Software Foundation, either version {} of the License, or\n# (at your option) any later version.")
    expected = {1: (header.format("", "3"), "GPL-3.0"), 2: (header.format("", "2"), "GPL-2.0"), 3: (header.format("Lesser ", "3"), "LGPL-3.0"),
                4: (header.format("Lesser ", "2.1"), "LGPL-2.1"), 5: ("Released under an MIT License", "MIT"),
                6: ("Released under the Foo License", None), 7: ("Released with the MIT License", "MIT")}
    full = {name: own[-1] for name, own in licences.NOTICES.items() if len(own[-1]) > 1000}
    assert {"GPL-3.0", "GPL-2.0", "LGPL-3.0", "Apache-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0"} <= set(full)
    expected |= {100 + i: (f"Copyright 2020\n{text}", name) for i, (name, text) in enumerate(full.items())}
    docs = spark.createDataFrame([(i, text) for i, (text, _) in expected.items()], "doc_id int, text string")
    found = licences.find_licences(docs).collect()
    assert sorted((r["doc_id"], r["licence"]) for r in found) == sorted((i, name) for i, (_, name) in expected.items() if name)


def test_changed_long_texts_against_a_full_alignment(spark):
    rng = random.Random(8)
    text = " ".join(f"w{rng.randrange(400)}" for _ in range(600))
    rows, words = [], text.split()
    for i in range(24):
        own = list(words)
        for _ in range(rng.choice((0, 1, 3, 8, 30))):
            at, size = rng.randrange(len(own)), rng.choice((1, 10, 15))
            own[at:at + (size if rng.random() < 0.5 else 0)] = [f"x{rng.randrange(9)}" for _ in range(size if rng.random() < 0.6 else 0)]
        rows.append((i, " ".join(["before"] * rng.randrange(40) + own + ["after"])))
    rows += [(90, f"{text} and again {text}"), (91, " ".join(words[:300] + ["ten"] * 10 + words[300:]))]
    found = {}
    for r in licences.find_licences(spark.createDataFrame(rows, "doc_id int, text string"), 0.8, {"Long": [text]}).collect():
        found.setdefault(r["doc_id"], []).append(r["coverage"])
    assert found.pop(90) == [1, 1] and found[91] == [1]
    for i, own in rows:
        if i != 90:
            share = common_words(words, own.split()) / len(words)
            assert (i in found) == (share >= 0.8), (i, share)
            assert i not in found or share - 0.01 <= found[i][0] <= share
