"""The corpus pipeline over a few texts, one for each reason to change or drop."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    # All texts, names and addresses are made up for the test.
    rng, folder = random.Random(9), tmp_path_factory.mktemp("corpus")
    text = lambda n: " ".join(f"word{rng.randrange(5000)}" for _ in range(n))
    item, long = text(12), text(60)
    docs = [(i, text(rng.randrange(20, 80)) + (" you dumb idiot, shut up" if i < 80 else ""), "en") for i in range(160)]
    docs += [(200, long, "en"), (201, long, "en"), (202, long + " more", "en"), (203, f"{text(5)} {item} {text(5)}", "en"),
             (204, "write to jo@mail.example.com now", "en"), (205, None, None), (206, "", "en"), (None, "no id at all", "en")]
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    write(docs, "doc_id long, text string, lang string", "documents")
    write([("q", item)], "item_id string, text string", "benchmark")
    write([(i, 1, int(i < 80)) for i in range(160)], "doc_id long, quality int, toxic int", "labels")
    return str(folder)


def test_each_stage_takes_effect(spark, root):
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, root).collect()}
    assert not set(found) & {*range(80), 201, 202, 203}
    assert set(found) == {*range(80, 160), 200, 204, 205, 206, None}
    assert found[204]["text"] == "write to [private] now"
    assert found[205]["text"] is None and not found[205]["token_ids"] and found[200]["token_ids"]
