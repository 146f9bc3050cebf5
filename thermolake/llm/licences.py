"""Licence notices and texts in documents, by winnowed fingerprints and banded alignment.

Each notice is cut into overlapping word triples (pairs, if a changed word could
spoil all triples).  Of a long text, winnowing keeps the smallest hash in every
short window; of a short notice, all are kept.  An inverted index of these
fingerprints picks candidate places in a document.  Where enough words agree,
aligning the notice with the words there tells how much of it is present.  The
band that the alignment stays in follows the fingerprints, so it goes along with
words added or left out inside a long text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from thermolake.llm.words import ASCII_PUNCTUATION, U64, Words, column, ngrams, word_chunks

#: Common notices, file headers and full texts by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
                     "Licensed under the BSD 3-Clause License"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3",
                "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2",
                "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License"],
    "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3",
                "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "LGPL-2.1": ["licensed under the GNU Lesser General Public License, version 2.1",
                 "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License"],
    "AGPL-3.0": ["licensed under the GNU Affero General Public License, version 3",
                 "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
}
for _text in sorted(files("thermolake.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
    NOTICES.setdefault(_text.name.removesuffix(".txt"), []).append(_text.read_text("utf-8"))
GRAM, BAND = 3, 4
#: Fingerprints of a long text of which one is kept; ten words in a row that a document shares with it hold one.
WINDOW = 8
#: Words that tell short notices apart: without its own, a notice is another licence's.
TELLING = {b"apache", b"mit", b"bsd", b"gnu", b"lesser", b"affero", b"mozilla", b"cc", b"creative", b"attribution", b"nc", b"sa", b"0", b"1", b"2", b"3", b"4"}
#: Words of the longest notice that counts as short.
SHORT = 50


def gram_size(words: int, coverage: float) -> int:
    """Words in a row, up to GRAM, that stay whatever words of a notice are changed."""
    changed = int(words * (1 - coverage) + 1e-9)
    return max(1, min(GRAM, -(-(words - changed) // (changed + 1))))


def most_matches(notice: np.ndarray, words: np.ndarray, shift: int, band: int = BAND) -> int:
    """Words of the notice that stand somewhere within the band; an alignment has no more."""
    near = np.zeros(len(notice), dtype=bool)
    for by in range(shift - band, shift + band + 1):
        low, high = max(0, -by), min(len(notice), len(words) - by)
        if low < high:
            near[low:high] |= notice[low:high] == words[low + by:high + by]
    return int(np.count_nonzero(near))


def winnow(hashes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Places of the smallest hash in each window, the last of equal ones."""
    if len(hashes) < window:
        return np.arange(len(hashes))
    every = np.lib.stride_tricks.sliding_window_view(hashes, window)[:, ::-1]
    return np.unique(np.arange(len(every)) + window - 1 - np.argmin(every, axis=1))


def chain(hits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The most (place in the notice, place in the text) that ascend in both."""
    tails: list[int] = []  # of the chains of each length, the lowest last place in the notice
    last: list[int] = []
    before = [-1] * len(hits)
    hits = sorted(hits, key=lambda hit: (hit[1], -hit[0]))
    for k, (offset, _) in enumerate(hits):
        size = bisect_left(tails, offset)
        before[k] = last[size - 1] if size else -1
        tails[size:size + 1], last[size:size + 1] = [offset], [k]
    out, k = [], last[-1] if last else -1
    while k >= 0:
        out.append(hits[k])
        k = before[k]
    return out[::-1]


def align(notice: list[bytes], words: list[bytes], anchors: list[tuple[int, int]], band: int = BAND) -> tuple[int, int, int]:
    """(words of the notice found in order, start, end) within ``band`` of the way between ``anchors``.

    An anchor is a place in the notice and its place among ``words``.  Of
    alignments with as many matches, the one that starts last counts.
    """
    offsets, shifts = np.array([a for a, _ in anchors]), np.array([b - a for a, b in anchors])
    after = np.searchsorted(offsets, np.arange(len(notice)), side="right")
    ways = np.stack([shifts[np.maximum(after - 1, 0)], shifts[np.minimum(after, len(shifts) - 1)]])
    nothing = (0, 0, 0)  # matches, start, minus end
    row: dict[int, tuple[int, int, int]] = {}
    best = nothing
    for i, (word, low, high) in enumerate(zip(notice, (ways.min(axis=0) - band).tolist(), (ways.max(axis=0) + band).tolist())):
        now = {}
        for j in range(max(0, i + low), min(len(words), i + high + 1)):
            before = row.get(j - 1, nothing)
            now[j] = max(row.get(j, nothing), now.get(j - 1, nothing), before)
            if words[j] == word:
                now[j] = max(now[j], (before[0] + 1, before[1] if before[0] else j, -j - 1))
        row = now
        best = max(best, *row.values()) if row else best
    n, start, end = best
    return n, start, -end


class Index:
    """Fingerprints of notices."""

    def __init__(self, notices: dict[str, list[str]], coverage: float):
        #: Name, words, word hashes and telling words of each notice.
        self.notices: list[tuple[str, list[bytes], np.ndarray, set[bytes]]] = []
        #: By words in a fingerprint: notices and places by hash.
        self.places: dict[int, dict[int, list[tuple[int, int]]]] = {}
        texts = pa.array([t for own in notices.values() for t in own], pa.large_string())
        names = [name for name, own in notices.items() for _ in own]
        for row, words, rows in word_chunks(texts, ASCII_PUNCTUATION):
            for i in range(rows):
                low, high = int(words.first[i]), int(words.first[i + 1])
                own, text = words.hash[low:high], [words.text(k) for k in range(low, high)]
                size = gram_size(len(own), coverage)
                places = self.places.setdefault(size, {})
                grams = ngrams(own, size)
                for at in (winnow(grams) if len(own) > SHORT else np.arange(len(grams))).tolist():
                    places.setdefault(int(grams[at]), []).append((len(self.notices), at))
                self.notices.append((names[row + i], text, own, TELLING.intersection(text) if len(text) <= SHORT else set()))
        self.filters = {size: np.zeros(1 << 20, dtype=bool) for size in self.places}
        for size, places in self.places.items():
            self.filters[size][np.array(list(places), dtype=U64) & U64((1 << 20) - 1)] = True

    def candidates(self, words: Words, coverage: float) -> Iterator[tuple[int, int, list[tuple[int, int]]]]:
        """(text, notice, anchors) where a notice can stand; anchors tell which of its words would stand where."""
        short: set[tuple[int, int, int]] = set()
        long: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for size, places in self.places.items():
            grams = ngrams(words.hash, size)
            for at in np.flatnonzero(self.filters[size][grams & U64((1 << 20) - 1)]).tolist():
                for notice, offset in places.get(int(grams[at]), ()):
                    row = int(words.row[at])
                    if len(self.notices[notice][1]) > SHORT:
                        long.setdefault((row, notice), []).append((offset, at))
                    else:
                        short.add((row, notice, at - offset))
        for row, notice, start in short:
            first, last, hashes = int(words.first[row]), int(words.first[row + 1]), self.notices[notice][2]
            low, high = max(first, start - BAND), min(last, start + len(hashes) + BAND)
            if most_matches(hashes, words.hash[low:high], start - low) >= coverage * len(hashes):
                yield row, notice, [(0, start)]
        for (row, notice), hits in long.items():
            first, last, hashes = int(words.first[row]), int(words.first[row + 1]), self.notices[notice][2]
            # Fingerprints of one copy of the text start it at about the same word.
            hits.sort(key=lambda hit: hit[1] - hit[0])
            starts = np.array([at - offset for offset, at in hits])
            for own in np.split(np.arange(len(hits)), np.flatnonzero(np.diff(starts) > len(hashes) // 5) + 1):
                low, high = max(first, int(starts[own[0]]) - BAND), min(last, int(starts[own[-1]]) + len(hashes) + BAND)
                if np.count_nonzero(np.isin(hashes, words.hash[low:high])) >= coverage * len(hashes):
                    yield row, notice, chain([hits[k] for k in own.tolist()])


def find_licences(docs: DataFrame, coverage: float = 0.8, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """One row for each notice found in a document.

    Columns: ``doc_id``, ``licence``, ``coverage`` (share of the notice's words that
    are there, in order), and ``start`` and ``end`` in UTF-8 bytes of the text.  Of
    notices found at overlapping places, the one with most matching words stays.
    A short notice needs the words that name its licence; a text of more than fifty
    words is only looked for where ten words in a row are unchanged.
    Documents without notices, null and empty texts give no row; repeated rows
    give their rows again.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(notices, coverage)
        for batch in batches:
            rows, out = [], []
            for row, words, _ in word_chunks(column(batch, "text"), ASCII_PUNCTUATION):
                by_text: dict[int, list[tuple[int, float, int, int, str]]] = {}
                for own, notice, anchors in index.candidates(words, coverage):
                    name, text, _, telling = index.notices[notice]
                    low = max(int(words.first[own]), min(at - offset for offset, at in anchors) - BAND)
                    high = min(int(words.first[own + 1]), max(at - offset for offset, at in anchors) + len(text) + BAND)
                    there = [words.text(k) for k in range(low, high)]
                    n, start, end = align(text, there, [(offset, at - low) for offset, at in anchors])
                    if n >= coverage * len(text) and telling.issubset(there[start:end]):
                        by_text.setdefault(own, []).append((n, n / len(text), low + start, low + end, name))
                for own, found in sorted(by_text.items()):
                    taken: list[tuple[int, int]] = []
                    for n, share, start, end, name in sorted(found, key=lambda x: (-x[0], -x[1], x[2:])):
                        if all(end <= a or start >= b for a, b in taken):
                            taken.append((start, end))
                            begin = int(words.offsets[own])
                            rows.append(row + own)
                            out.append((name, share, int(words.start[start]) - begin, int(words.end[end - 1]) - begin))
            names, shares, starts, ends = zip(*out) if out else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [column(batch, "doc_id").take(pa.array(rows, pa.int64())), pa.array(names, pa.string()), pa.array(shares, pa.float64()),
                 pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], names=["doc_id", "licence", "coverage", "start", "end"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, licence string, coverage double, start long, end long")
