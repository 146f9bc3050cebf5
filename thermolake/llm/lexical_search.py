"""Ranked lexical search by one automaton over whole texts.

No index of the documents is kept.  The terms of all search items form an
Aho-Corasick automaton that is broadcast; each term is guarded by a border on
both sides, so that it never matches inside a longer one.  Each task runs the
automaton over its texts and counts the terms as they occur.

A first scan counts documents, lengths and the documents of each term; a second
one scores.  The outputs of the automaton map to the items that hold the term,
and each task keeps only the best documents of each item.  Items too many for
one broadcast are taken in blocks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from heapq import heappush, heappushpop
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermolake.llm.words import ASCII_PUNCTUATION, column

#: Bytes of item text in one broadcast.
BLOCK_BYTES = 4_000_000
#: Bytes of text, and matches in it, that are handled together.
_CHUNK, _MATCHES = 1 << 20, 1 << 18
#: Parts in which the tasks' best documents of an item are first reduced.
_PARTS = 64

# Separators become blanks, A-Z become a-z; bytes beyond ASCII stay.
_FOLD = bytes(0x20 if ASCII_PUNCTUATION[b] else ord(chr(b).lower()) if b < 128 else b for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text, in order: runs of ASCII digits and letters and of all other characters beyond ASCII."""
    return (text or "").encode().translate(_FOLD).split()


class Items:
    """Some search items: their distinct terms, and which items hold each."""

    def __init__(self, rows: list[tuple[str | None, str | None]]):
        self.names = [name for name, _ in rows]
        held = [Counter(terms_of(text)) for _, text in rows]
        self.terms = sorted(set().union(*held))
        number = {term: i for i, term in enumerate(self.terms)}
        found = np.array([(number[t], item, times) for item, own in enumerate(held) for t, times in own.items()],
                         dtype=np.int64).reshape(-1, 3)
        found = found[np.argsort(found[:, 0], kind="stable")]
        #: Term t is in items[starts[t]:starts[t + 1]], ``times`` times in each.
        self.starts = np.searchsorted(found[:, 0], np.arange(len(self.terms) + 1))
        self.items, self.times = found[:, 1], found[:, 2]

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "automaton"}  # each worker builds its own

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for i, term in enumerate(self.terms):
            found.add_word(f" {term.decode('latin-1')} ", i)
        found.make_automaton()
        return found

    def count(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(row, number of terms, item terms in it, occurrences of each) for each text."""
        row = 0
        for part in _chunks(texts):
            # Neighbouring terms share one blank as their border.
            data = b" ".join([b"", *part, b""]).translate(_FOLD)
            blank = np.frombuffer(data, dtype=np.uint8) == 0x20
            ends = np.cumsum([1 + len(text) for text in part])
            lengths = np.diff(np.searchsorted(np.flatnonzero(blank[:-1] & ~blank[1:]), ends), prepend=0)
            keys, times = self._matches(data, ends)
            cuts = np.searchsorted(keys, np.arange(len(part) + 1) * len(self.terms))
            for i, length in enumerate(lengths.tolist()):
                own = slice(cuts[i], cuts[i + 1])
                yield row + i, length, keys[own] - i * len(self.terms), times[own]
            row += len(part)

    def _matches(self, data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Text number * number of terms + term, ascending, and the occurrences of each."""
        keys, times = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        matches = self.automaton.iter(data.decode("latin-1")) if self.terms else iter(())
        while len(some := np.fromiter(chain.from_iterable(islice(matches, _MATCHES)), dtype=np.int64)):
            new, counts = np.unique(np.searchsorted(ends, some[::2]) * len(self.terms) + some[1::2], return_counts=True)
            keys, at = np.unique(np.concatenate([keys, new]), return_inverse=True)
            total = np.zeros(len(keys), dtype=np.int64)
            np.add.at(total, at, np.concatenate([times, counts]))
            times = total
        return keys, times


def _chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Successive texts as UTF-8, about a megabyte or one longer text at a time."""
    part, size = [], 0
    for text in texts:
        own = (text.as_py() or "").encode()
        if part and size + len(own) > _CHUNK:
            yield part
            part, size = [], 0
        part.append(own)
        size += len(own)
    if part:
        yield part


def _counter(shared):
    """Per task: documents with each term; as term -1, all documents with terms; as -2, all terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        held, docs, total = np.zeros(len(items.terms), dtype=np.int64), 0, 0
        for batch in batches:
            for _, length, terms, _ in items.count(column(batch, "text")):
                held[terms] += 1
                docs += length > 0
                total += length
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, [-1, -2])), pa.array(np.append(held[some], [docs, total]))],
                                         names=["term", "n"])
    return run


class Best:
    """The best documents of each item so far: highest score, then smallest doc_id."""

    def __init__(self, items: int, k: int):
        self.k, self.found = k, [[] for _ in range(items)]
        self.least = np.ones(items, dtype=np.int64)  # scores below can't enter

    def add(self, doc_id: int, scores: np.ndarray) -> None:
        for item in np.flatnonzero(scores >= self.least).tolist():
            own, entry = self.found[item], (int(scores[item]), -doc_id)
            if len(own) < self.k:
                heappush(own, entry)
            else:
                heappushpop(own, entry)
            if len(own) == self.k:
                self.least[item] = own[0][0]


def _scorer(shared, weights: np.ndarray, docs: int, total: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = shared.value
        best = Best(len(items.names), k)
        for batch in batches:
            ids = column(batch, "doc_id").to_pylist()
            for row, length, terms, times in items.count(column(batch, "text")):
                if not len(terms):
                    continue
                # Long texts need more occurrences for the same score.
                norm = 25 + 75 * length * docs // total
                value = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * norm))
                sizes = items.starts[terms + 1] - items.starts[terms]
                at = np.arange(sizes.sum()) + np.repeat(items.starts[terms] - np.cumsum(sizes) + sizes, sizes)
                scores = np.zeros(len(items.names), dtype=np.int64)
                np.add.at(scores, items.items[at], np.repeat(value, sizes) * items.times[at])
                best.add(ids[row], scores)
        out = [(item, -doc, score) for item, own in enumerate(best.found) for score, doc in own]
        item, doc, score = zip(*out) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(item, pa.int64()), pa.array([items.names[i] for i in item], pa.string()), pa.array(doc, pa.int64()),
             pa.array(score, pa.int64())], names=["item", "item_id", "doc_id", "score"])
    return run


def _ranked(found: DataFrame, k: int, *keys) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` (integer) and ``text``, ``items`` has ``item_id``
    and ``text``.  A document scores for each occurrence of a term in the item;
    rare terms, and many occurrences in a short text, score higher.  Equal scores
    rank by doc_id.  Documents without a common term aren't listed, so an item
    can have fewer rows or none.  Null texts have no terms.  Each row of ``items``
    is ranked by itself, repeated ones too, as is each row of ``docs``; documents
    without doc_id count in the statistics, but can't be listed.
    """
    context = docs.sparkSession.sparkContext
    kind = items.schema["item_id"].dataType
    items = items.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = None
    for block in range(blocks):
        own = Items([tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()])
        shared = context.broadcast(own)
        counts = dict(docs.select("text").mapInArrow(_counter(shared), "term long, n long").groupBy("term").agg(F.sum("n")).collect())
        n, total = counts.get(-1, 0), counts.get(-2, 0)
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(own.terms))],
                           dtype=np.int64)
        best = (docs.where("doc_id is not null")
                .mapInArrow(_scorer(shared, weights, n, total, k), "item long, item_id string, doc_id long, score long")
                .withColumn("block", F.lit(block)))
        found = best if found is None else found.union(best)
    # Many tasks report on each item: they are reduced in parts first.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS))
    top = _ranked(_ranked(found, k, "block", "item", part), k, "block", "item")
    return top.select(F.col("item_id").cast(kind).alias("item_id"), "rank", "doc_id", "score")
