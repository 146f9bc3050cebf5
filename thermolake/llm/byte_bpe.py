"""Byte-level BPE encoding and decoding with two-tier lookup.

The split pattern cuts a text into pre-tokens, and each is encoded alone.
A minimal perfect hash over the vocabulary resolves a pre-token that is itself
a token.  Any other one is merged from its bytes: a linked list holds the parts,
and a heap gives the next pair to join, so a pre-token of n bytes takes
O(n log n) steps however long it is.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import DataFrame

from thermolake.llm.words import column

# No two alternatives but the apostrophe's start alike, so words come first for speed.
SPLIT = r""" ?\p{L}++|'s|'t|'re|'ve|'m|'ll|'d| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Resolved pre-tokens that a task remembers before it starts afresh, in about 140 MB.
REMEMBERED = 1_000_000
#: Token ids in an output batch.
BATCH = 2_000_000


def read_ranks(path: str) -> list[bytes]:
    """Tokens in order of rank, from lines of a base64 token and its rank.

    A vocabulary has some ten thousands of tokens, so the file is read where
    the job starts, and tasks get its tokens with their code.
    """
    with open(path, "rb") as lines:
        pairs = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, filter(bytes.strip, lines)))
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError(f"ranks in {path} have gaps or repeat")
    return [token for _, token in pairs]


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _place(h: int, shift: int) -> int:
    return ((h ^ shift * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF) >> 24


class PerfectHash:
    """Gives each key its own slot among as many slots as keys.

    Keys are first dealt into buckets.  Buckets with several keys, largest
    first, try displacements until all their keys fall on free slots; single
    keys then take the slots that are left.
    """

    def __init__(self, keys: list[bytes]):
        self.size, self.buckets = len(keys), len(keys) // 3 + 1
        dealt: list[list[tuple[int, int]]] = [[] for _ in range(self.buckets)]
        for i, key in enumerate(keys):
            h = xxhash.xxh3_64_intdigest(key)
            dealt[h % self.buckets].append((h, i))
        self.shift, self.slots = [0] * self.buckets, [-1] * self.size
        free = iter(())
        for bucket in sorted(range(self.buckets), key=lambda b: -len(dealt[b])):
            own = dealt[bucket]
            if len(own) > 1:
                shift = 1
                while True:
                    at = {_place(h, shift) % self.size for h, _ in own}
                    if len(at) == len(own) and all(self.slots[x] < 0 for x in at):
                        break
                    shift += 1
                self.shift[bucket] = shift
                for h, i in own:
                    self.slots[_place(h, shift) % self.size] = i
            elif own:
                if not isinstance(free, list):
                    free = [x for x, i in enumerate(self.slots) if i < 0]
                x = free.pop()
                self.shift[bucket], self.slots[x] = -x - 1, own[0][1]

    def __call__(self, key: bytes) -> int:
        """Index of ``key``; any index if it is none of the keys."""
        h = xxhash.xxh3_64_intdigest(key)
        shift = self.shift[h % self.buckets]
        return self.slots[-shift - 1 if shift < 0 else _place(h, shift) % self.size]


class Encoder(dict):
    """Token ids by pre-token, as packed 32-bit integers; missing ones are resolved and remembered."""

    def __init__(self, tokens: list[bytes]):
        super().__init__()
        self.tokens, self.find = tokens, PerfectHash(tokens)
        self.split = regex.compile(SPLIT).findall
        self.ranks = {token: i for i, token in enumerate(tokens)}
        self.bytes = [self.ranks[bytes((b,))] for b in range(256)]
        self.pairs = [self.ranks.get(bytes((a, b)), -1) for a in range(256) for b in range(256)]

    def __missing__(self, word: str) -> bytes:
        key = word.encode()
        i = self.find(key)
        ids = array("i", (i,) if self.tokens[i] == key else self.merge(key)).tobytes()
        self[word] = ids
        return ids

    def merge(self, key: bytes) -> list[int]:
        """Join the pair of lowest rank, the leftmost first, until none is a token.

        ``end`` links each part to the next one, ``before`` to the one before.
        ``pair`` is the rank of a part joined with its follower, or -1; heap
        entries that no longer agree with it are out of date.
        """
        n, rank = len(key), self.ranks.get
        end, before, ids = list(range(1, n + 1)), list(range(-1, n - 1)), [self.bytes[b] for b in key]
        pair = [self.pairs[a << 8 | b] for a, b in zip(key, key[1:])] + [-1]
        heap = [r << 32 | i for i, r in enumerate(pair) if r >= 0]
        heapify(heap)
        while heap:
            top = heappop(heap)
            i = top & 0xFFFFFFFF
            if pair[i] != top >> 32:
                continue
            ids[i], joined = top >> 32, end[i]
            end[i] = follower = end[joined]
            pair[i] = pair[joined] = -1
            if follower < n:
                before[follower] = i
                if (r := rank(key[i:end[follower]])) is not None:
                    pair[i] = r
                    heappush(heap, r << 32 | i)
            if (i := before[i]) >= 0:
                if (r := rank(key[i:follower])) is not None:
                    pair[i] = r
                    heappush(heap, r << 32 | i)
                else:
                    pair[i] = -1
        out, i = [], 0
        while i < n:
            out.append(ids[i])
            i = end[i]
        return out

    def encode(self, text: str) -> np.ndarray:
        if len(self) > REMEMBERED:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, self.split(text))), dtype=np.int32)


_encoder: list = []  # a worker process builds its encoder once


def _encoder_of(tokens: list[bytes]) -> Encoder:
    if not _encoder or _encoder[0].tokens != tokens:
        _encoder[:] = [Encoder(tokens)]
    return _encoder[0]


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])


def encode(docs: DataFrame, tokens: list[bytes], text: str = "text", out: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text added as ``out``.

    Null texts count as empty and have no ids.  Special tokens don't exist:
    their spelling is ordinary text.  Other columns and repeated rows pass
    unchanged; ``out`` must be a new name.
    """
    if out in docs.columns:
        raise ValueError(f"the table already has a column {out}")
    shared = docs.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder_of(shared.value)
        for batch in batches:
            texts = column(batch, text)
            start, sizes, ids = 0, [], []

            def flush(upto: int) -> pa.RecordBatch:
                ends = np.cumsum([0, *sizes], dtype=np.int32)
                flat = np.concatenate([np.zeros(0, np.int32), *ids])
                return _with_column(batch.slice(start, upto - start), out, pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)))

            for i in range(len(texts)):
                own = encoder.encode(texts[i].as_py() or "")
                ids.append(own)
                sizes.append(len(own))
                if sum(sizes) >= BATCH if len(own) > 10_000 or i % 500 == 499 else False:
                    yield flush(i + 1)
                    start, sizes, ids = i + 1, [], []
            yield flush(len(texts))

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, `{out}` array<int>")


def decode(encoded: DataFrame, tokens: list[bytes], key: str = "doc_id", ids: str = "token_ids") -> DataFrame:
    """``key``, ``ids`` and ``decoded``, the bytes that the ids stand for (null ids: none).

    Cutting a character in two is allowed in a token, hence the result is binary;
    for the ids of a whole text it is that text's UTF-8.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            lists = pc.fill_null(column(batch, ids), [])
            pieces = vocabulary.take(lists.flatten())
            ends = np.frombuffer(pieces.buffers()[1], dtype=np.int64)[:len(pieces) + 1]
            cuts = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)))
            whole = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(lists), [None, pa.py_buffer(ends[cuts].tobytes()), pieces.buffers()[2]])
            yield _with_column(batch, "decoded", whole.cast(pa.binary()))

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, ids).mapInArrow(run, f"`{key}` {kind}, `{ids}` array<int>, decoded binary")
