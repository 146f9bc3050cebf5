"""Token counts of the sections of documents, from one encoding of the whole.

Encoding a section alone would cut tokens that run across its border, and so
count too many.  Here a document is encoded once; the byte spans of its tokens
are then joined with those of its sections, and a token that crosses a border
goes to one section by a stated rule.  Sections add up to the document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from thermolake.llm.byte_bpe import SPLIT
from thermolake.llm.words import column

#: Where a token that crosses a border counts: with its first byte, with its last,
#: or where most of its bytes are (the earlier section in a tie).
RULES = ("first", "last", "most")


def section_spans(data: np.ndarray, border: int) -> np.ndarray:
    """Starts of a text's sections and its end; a section keeps the border byte that ends it."""
    cuts = np.flatnonzero(data == border) + 1
    return np.concatenate([[0], cuts[cuts < len(data)], [len(data)]]) if len(data) else np.zeros(1, dtype=np.int64)


def attribute(ends: np.ndarray, spans: np.ndarray, rule: str) -> np.ndarray:
    """Tokens in each section, for the byte ends of tokens and the bounds of sections."""
    starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    first = np.searchsorted(spans, starts, side="right") - 1
    last = np.searchsorted(spans, ends - 1, side="right") - 1
    own = {"first": first, "last": last}.get(rule)
    if own is None:
        own = first.copy()
        for k in np.flatnonzero(last > first).tolist():
            inside = np.arange(first[k], last[k] + 1)
            share = np.minimum(spans[inside + 1], ends[k]) - np.maximum(spans[inside], starts[k])
            own[k] = inside[int(np.argmax(share))]
    return np.bincount(own, minlength=len(spans) - 1)


def count_section_tokens(docs: DataFrame, tokens: list[bytes], border: str = "\n", rule: str = "first") -> DataFrame:
    """One row a document: ``doc_id``, ``n_tokens`` and ``sections``.

    ``tokens`` is a byte-level vocabulary in order of rank.  A section ends with
    the character ``border`` (ASCII), or with the text.  ``sections`` holds the
    ``start``, ``end`` (UTF-8 bytes) and ``n_tokens`` of each.  Null and empty
    texts have no section; repeated rows come back as often as given.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    shared, code = docs.sparkSession.sparkContext.broadcast(tokens), ord(border)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {token: i for i, token in enumerate(shared.value)}
        encoder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        sizes = np.array([len(t) for t in shared.value], dtype=np.int64)
        for batch in batches:
            totals, cuts, starts, ends, counts = [], [0], [], [], []
            for text in column(batch, "text"):
                text = text.as_py() or ""
                ids = np.array(encoder.encode_ordinary(text), dtype=np.int64)
                spans = section_spans(np.frombuffer(text.encode(), dtype=np.uint8), code)
                totals.append(len(ids))
                cuts.append(cuts[-1] + len(spans) - 1)
                starts.append(spans[:-1])
                ends.append(spans[1:])
                counts.append(attribute(np.cumsum(sizes[ids]), spans, rule) if len(ids) else spans[:0])
            flat = lambda parts: pa.array(np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64))
            sections = pa.StructArray.from_arrays([flat(starts), flat(ends), flat(counts)], names=["start", "end", "n_tokens"])
            yield pa.RecordBatch.from_arrays(
                [column(batch, "doc_id"), pa.array(totals, pa.int64()), pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), sections)],
                names=["doc_id", "n_tokens", "sections"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_tokens long, sections array<struct<start:long,end:long,n_tokens:long>>")
