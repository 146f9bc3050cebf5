"""Encoding against a published encoder with the same ranks, and exact round trips."""

from __future__ import annotations

import os
import random
import tracemalloc

import pytest
import tiktoken

from thermolake.llm import byte_bpe


@pytest.fixture(scope="module")
def tokens():
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


#: The published pattern of this vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def texts():
    rng = random.Random(5)
    out = [None, "", " ", "\n\n  \t x", "<|endoftext|> isn't special", "héllo wörld ñandú 漢字かな 🙂👩‍👩‍👧", "a" * 5000, " " * 3000 + "b",
           "It's 12345 they'll don't", "  x\u0000y", "thwhesou onesen erblest"]
    out += ["".join(chr(rng.choice((rng.randrange(32, 127), rng.randrange(160, 900), rng.randrange(0x4E00, 0x4F00)))) for _ in range(rng.randrange(200)))
            for _ in range(200)]
    return out


def test_perfect_hash_has_a_slot_for_each_key(tokens):
    find = byte_bpe.PerfectHash(tokens)
    assert sorted(find.slots) == list(range(len(tokens)))
    assert all(find(t) == i for i, t in enumerate(tokens))


def test_ids_and_round_trip(spark, tokens, monkeypatch):
    monkeypatch.setattr(byte_bpe, "BATCH", 6000)
    rows = [(i, t, "x") for i, t in enumerate(texts())] + [(1, "", None), (1, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string")
    reference = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    encoded = byte_bpe.encode(docs, tokens)
    assert encoded.columns == ["doc_id", "text", "decoded", "token_ids"]
    got = encoded.select("doc_id", "text", "token_ids").collect()
    assert len(got) == len(rows)
    for row in got:
        assert row["token_ids"] == reference.encode_ordinary(row["text"] or "")
    back = {r["doc_id"]: bytes(r["decoded"]) for r in byte_bpe.decode(encoded, tokens).collect()}
    assert all(back[i] == (t or "").encode() for i, t, _ in rows)


def test_empty_table_and_taken_name(spark, tokens):
    docs = spark.createDataFrame([], "doc_id long, text string")
    encoded = byte_bpe.encode(docs, tokens)
    assert byte_bpe.decode(encoded, tokens).count() == 0
    with pytest.raises(ValueError):
        byte_bpe.encode(encoded, tokens)


def test_remembered_pre_tokens_take_little_memory(tokens):
    encoder = byte_bpe.Encoder(tokens)
    text = " ".join(f"{i * 7919:09}" for i in range(100_000))
    tracemalloc.start()
    encoder.encode(text)
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(encoder) > 99_000 and held < 220 * len(encoder)
