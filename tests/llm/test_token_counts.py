"""Sections' tokens against a count of single tokens."""

from __future__ import annotations

import os
import random

import pytest

from thermolake.llm import byte_bpe, token_counts


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_tokens_of_sections(spark, rule):
    tokens = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rng = random.Random(9)
    texts = [None, "", "\n", "a\n\n\n  b", "é\n" * 40, "word " * 50_000]
    texts += ["".join(rng.choice(["the", " ", "\n", "\n\n", "ü", "x9", "  "]) for _ in range(60)) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, n_tokens int")
    encoder = byte_bpe.Encoder(tokens)
    for r in token_counts.count_section_tokens(docs, tokens, rule=rule).collect():
        text = (texts[r["doc_id"]] or "").encode()
        lines = text.splitlines(keepends=True) if text else []
        spans = [(s["start"], s["end"]) for s in r["sections"]]
        assert [text[a:b] for a, b in spans] == lines
        want, at = [0] * len(lines), 0
        ids = encoder.encode(text.decode())
        for i in ids:
            end = at + len(tokens[i])
            share = [max(0, min(b, end) - max(a, at)) for a, b in spans]
            touched = [k for k, s in enumerate(share) if s]
            want[{"first": touched[0], "last": touched[-1], "most": share.index(max(share))}[rule]] += 1
            at = end
        assert [s["n_tokens"] for s in r["sections"]] == want and r["n_tokens"] == len(ids)
