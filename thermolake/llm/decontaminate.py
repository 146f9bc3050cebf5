"""Benchmark decontamination: find and remove benchmark passages in documents.

Benchmark texts become a set of hashed windows of ``n`` normalised words that
is broadcast to all tasks.  Each task slides the same window over its documents
and verifies every hit word by word.  A benchmark too large to broadcast is
taken in blocks of bounded size, each scanned against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.llm.graph import stored
from thermolake.llm.words import ASCII_PUNCTUATION, U64, Words, column, ngrams, word_chunks
from thermolake.session import run_dir

#: Bytes of benchmark text in one broadcast.
BLOCK_BYTES = 16_000_000
#: Bits of the filter that most windows fail at once.
_FILTER = 1 << 22

_SCHEMA = "doc_id {}, n_words long, hits array<struct<start:int,end:int,from_byte:int,to_byte:int>>, items array<string>"


class Windows:
    """The word windows of some benchmark items, by hash."""

    def __init__(self, items: list[tuple[str, str]], n: int):
        self.n, self.names = n, [name for name, _ in items]
        texts = pa.array([text for _, text in items], pa.large_string())
        self.words: list[list[bytes]] = []
        found: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for row, words, rows in word_chunks(texts, ASCII_PUNCTUATION):
            for i in range(rows):
                low, high = int(words.first[i]), int(words.first[i + 1])
                self.words.append([words.text(k) for k in range(low, high)])
                if size := min(n, high - low):
                    hashes = ngrams(words.hash[low:high], size)
                    found.setdefault(size, []).append((hashes, np.full(len(hashes), row + i), np.arange(len(hashes))))
        #: By window size: sorted hashes, with the item and first word of each.
        self.by_size = {}
        for size, parts in found.items():
            hashes, item, at = map(np.concatenate, zip(*parts))
            order = np.argsort(hashes, kind="stable")
            bits = np.zeros(_FILTER, dtype=bool)
            bits[hashes & U64(_FILTER - 1)] = True
            self.by_size[size] = (hashes[order], item[order], at[order], bits)

    def scan(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """(first word, size, item) of each verified window in some texts."""
        for size, (hashes, item, at, bits) in self.by_size.items():
            grams = ngrams(words.hash, size)
            maybe = np.flatnonzero(bits[grams & U64(_FILTER - 1)])
            maybe = maybe[words.row[maybe] == words.row[maybe + size - 1]]
            low, high = (np.searchsorted(hashes, grams[maybe], side=s) for s in ("left", "right"))
            for k in np.flatnonzero(low < high).tolist():
                first = int(maybe[k])
                text = [words.text(w) for w in range(first, first + size)]
                for j in range(low[k], high[k]):
                    if self.words[item[j]][at[j]:at[j] + size] == text:
                        yield first, size, int(item[j])


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _scanner(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        for batch in batches:
            counts, hits, items = [], [], []
            for _, words, rows in word_chunks(column(batch, "text"), ASCII_PUNCTUATION):
                own: list[list[tuple[int, int]]] = [[] for _ in range(rows)]
                names: list[set[str]] = [set() for _ in range(rows)]
                for first, size, item in windows.scan(words):
                    row = int(words.row[first])
                    own[row].append((first, first + size))
                    if windows.names[item] is not None:
                        names[row].add(windows.names[item])
                for row in range(rows):
                    low = int(words.first[row])
                    ranges = _merged(own[row])
                    begin = int(words.offsets[row])
                    counts.append(int(words.first[row + 1]) - low)
                    hits.append([(a - low, b - low, int(words.start[a]) - begin, int(words.end[b - 1]) - begin) for a, b in ranges])
                    items.append(sorted(names[row]))
            fields = ("start", "end", "from_byte", "to_byte")
            ranges = pa.array([[dict(zip(fields, h)) for h in own] for own in hits], pa.list_(pa.struct([(f, pa.int32()) for f in fields])))
            yield pa.RecordBatch.from_arrays(
                [column(batch, "doc_id"), pa.array(counts, pa.int64()), ranges, pa.array(items, pa.list_(pa.string()))],
                names=["doc_id", "n_words", "hits", "items"])
    return run


def _blocks(benchmark: DataFrame) -> tuple[int, Iterator[list[tuple[str, str]]]]:
    """Number of blocks of about BLOCK_BYTES, and the benchmark items in each; at least one, which may be empty."""
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    number = 1 + total // BLOCK_BYTES
    part = lambda i: items if number == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(number)) == i)
    return number, ([tuple(r) for r in part(i).collect()] for i in range(number))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """Benchmark windows in each document, one row a document.

    Columns: ``doc_id``; ``n_words``; ``hits``, the merged word ranges that
    windows cover, with the same ranges in UTF-8 bytes of the text; and ``items``, the sorted ids (as strings) of the items found.  Letters and
    digits form words, with A-Z as a-z.  An item of fewer than ``n`` words is
    one window.  Null texts have no words; an item without id counts for
    hits, but isn't named.  Repeated rows and rows without doc_id stay as they are.
    """
    docs = docs.select("doc_id", "text")
    number, blocks = _blocks(benchmark)
    if number > 1:
        # The hits of several blocks meet by row, not by doc_id.  Stored, each row keeps its number.
        docs = stored(docs.select(F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias("doc_id"), "text"),
                      f"{run_dir(docs.sparkSession, 'decontamination')}/documents")
    schema, context, found = _SCHEMA.format(docs.schema["doc_id"].dataType.simpleString()), docs.sparkSession.sparkContext, []
    for items in blocks:
        found.append(docs.mapInArrow(_scanner(context.broadcast(Windows(items, n))), schema))
    if number == 1:
        return found[0]
    every = found[0]
    for more in found[1:]:
        every = every.union(more.where("size(hits) > 0"))

    ranges = F.array_sort(F.flatten(F.collect_list("hits")))

    def add(done, x):
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"),
                          last["from_byte"].alias("from_byte"), F.greatest(last["to_byte"], x["to_byte"]).alias("to_byte"))
        return (F.when(F.size(done) == 0, F.array(x))
                .when(last["end"] >= x["start"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer)))
                .otherwise(F.concat(done, F.array(x))))

    return every.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.aggregate(ranges, F.slice(ranges, 1, 0), add).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")).withColumn("doc_id", F.col("doc_id.doc_id"))


def _cleaner(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        for batch in batches:
            clean = np.ones(batch.num_rows, dtype=bool)
            for row, words, _ in word_chunks(column(batch, "text"), ASCII_PUNCTUATION):
                for first, _, _ in windows.scan(words):
                    clean[row + words.row[first]] = False
            yield batch.filter(pa.array(clean))
    return run


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark window; all columns stay."""
    schema, context = docs.schema, docs.sparkSession.sparkContext
    for items in _blocks(benchmark)[1]:
        docs = docs.mapInArrow(_cleaner(context.broadcast(Windows(items, n))), schema)
    return docs
