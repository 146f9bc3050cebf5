"""The clause grammar's rules, and accuracy on texts that training hasn't seen."""

from __future__ import annotations

import random

from thermolake.llm import toxicity


def test_rules_of_the_grammar():
    grammar = toxicity.Grammar(toxicity.Model({b"fool ": 2.0}, [0.0] * 4))
    value = lambda text: grammar.clause([w.encode() for w in text.split()])
    assert value("a fool") == 2.0
    assert value("you fool") == 3.0
    assert value("not a fool") == 0.6
    assert value("someone said you fool") == 1.0
    assert value("kill you") < value("you kill") == 2.0
    assert value("the sky") == 0


def test_held_out_accuracy_and_odd_rows(spark):
    # Insults are made-up words; each toxic text holds some, inflected at random.
    rng = random.Random(2)
    filler = lambda n: [rng.choice(["stone", "river", "walk", "blue", "seven", "lamp"]) + rng.choice(["", "s", "ed"]) for _ in range(n)]
    rows = []
    for i in range(600):
        words = filler(rng.randrange(5, 80))
        for _ in range(rng.randrange(2, 5) if i % 4 == 0 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["grumpf", "snorfle"]) + rng.choice(["", "ing", "ers"]))
        rows.append((i, " ".join(words), "x", int(i % 4 == 0)))
    docs = spark.createDataFrame([r[:3] for r in rows] + [(900, None, None), (None, "", None), (901, "x" * 200_000, None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows if r[0] < 400] + [(900, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    found = {r["doc_id"]: r["score"] for r in toxicity.score(docs, model).collect()}
    assert len(found) == 603 and all(0 <= x <= 1 for x in found.values())
    assert sum((found[i] >= 0.7) == bool(toxic) for i, _, _, toxic in rows[400:]) >= 195
    kept = toxicity.reject_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == sum(x < 0.7 for x in found.values())


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.reject_toxic(docs, model).count() == 1
    assert toxicity.score(docs.limit(0), model).count() == 0
