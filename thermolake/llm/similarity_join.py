"""Exact Jaccard join of documents on word n-grams, by T-occurrence search.

Documents link when their sets of distinct word n-grams overlap by at least
``num / den`` of their union.  The join runs in three steps.

1.  *Routing.*  The hash space is cut into more ranges than two linked sets of
    a size class can differ in, and the hash of each range's content is a
    routing key.  With d differences and d + 1 + s ranges, two linked sets have
    at least s + 1 keys in common.  So each set may leave out its s most frequent
    keys, counted over all documents, and still share one with every set that it
    links to.  What goes are empty ranges and passages that many documents share;
    a set with no more than s keys known elsewhere has no links at all.
2.  *Clusters.*  Sets that share a key are tied to the smallest one; the
    components of those ties bound where links can be.
3.  *Search.*  In each cluster, a set looks up its n-grams in inverted lists.
    Sets on at least T lists are its links, T being the overlap that the
    threshold demands.  As in DivideSkip, the shortest lists are heap-merged,
    and the longest are only probed by binary search for what the merge left.
    Lists that most near copies of a text share are probed for all at once.

Equal sets act as one, so groups of exact copies cost nothing.  A large cluster
is dealt into blocks.  Every block is searched together with the same few
leaders, which unites most of a group of near copies; only the sets left over
are then searched against all blocks.  Nothing is sampled or capped.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermolake.llm.graph import Workspace, components, light
from thermolake.llm.words import SPACES, U64, column, groups, mix, ngrams, word_chunks

#: One range can be left out for so many that are kept.
SPARE = 4
#: N-grams in a block of a large cluster: about 4 MB.
BLOCK = 500_000
#: Sets of a large cluster that every one of its blocks is compared with.
LEADERS = 32
#: A list is dense if it holds more than one in so many sets.
DENSE = 8
#: Routing keys travel in so many groups, by their first bits.
GROUP_BITS = 11
#: Bytes kept of the rest of a key, and of a set's id.  A chance match merely adds a candidate.
SHORT = 5
#: Routing keys packed at a time.
PACKED = 1 << 20

_PROFILE = "doc_id long, n_shingles long, set_id long"
_ROUTES = "set_id long, classes array<struct<spare: int, keys: array<long>>>"
_PACKS = "part int, keys binary, sets binary, low binary, high binary"


def shingle_sets(batch: pa.RecordBatch, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct n-gram hashes) of each text.

    A text of fewer than ``n`` words has its whole sequence as its only
    n-gram; one without words has none.
    """
    for row, words, rows in word_chunks(column(batch, "text"), SPACES):
        grams = ngrams(words.hash, n)
        for i in range(rows):
            low, high = words.first[i], words.first[i + 1]
            if high - low >= n:
                yield row + i, np.unique(grams[low:high - n + 1])
            else:
                yield row + i, ngrams(words.hash[low:high], max(1, high - low))


def set_id(shingles: np.ndarray) -> int:
    """An order-free 64-bit hash of a set."""
    return int(np.sum(mix(shingles ^ U64(0x5851F42D4C957F2D)), dtype=U64).astype(np.int64))


def _size_class(n: int) -> int:
    """The largest size in the class of ``n``; each is half as large again as the one before."""
    most = 8
    while most < n:
        most += most // 2
    return most


def routing_keys(shingles: np.ndarray, num: int, den: int) -> list[tuple[int, np.ndarray]]:
    """(spare, keys) for each size class in which the set can have links.

    In one of these classes, two linked sets have more keys in common than either can spare.
    """
    n = len(shingles)
    out = []
    for most in sorted({_size_class(n), _size_class(n * den // num)}) if n else ():
        need = 2 * most * (den - num) // (den + num) + 1
        spare = need // SPARE
        ranges = need + spare
        at = ((shingles >> U64(32)) * U64(ranges)) >> U64(32)
        total = np.zeros(n + 1, dtype=U64)
        np.cumsum(mix(shingles), out=total[1:])
        ends = np.searchsorted(at, np.arange(ranges + 1, dtype=U64))
        sizes = np.diff(ends)
        empty = min(spare, int(np.count_nonzero(sizes == 0)))  # these are left out first
        kept = np.sort(np.argsort(-sizes, kind="stable")[:ranges - empty])
        content = total[ends[kept + 1]] - total[ends[kept]]
        out.append((spare - empty, mix(content ^ mix(kept.astype(U64) + U64(most << 32))).astype(np.int64)))
    return out


def _lists(values: list, items: pa.Array) -> pa.ListArray:
    """Cut ``items`` into lists as long as those of ``values``."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, values)], dtype=np.int32)), items)


def _profiler(n: int):
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [(len(s), set_id(s)) for _, s in shingle_sets(batch, n)]
            yield pa.RecordBatch.from_arrays(
                [column(batch, "doc_id").cast(pa.int64()), pa.array([x for x, _ in own], pa.int64()),
                 pa.array([x for _, x in own], pa.int64())],
                names=["doc_id", "n_shingles", "set_id"])
    return profile


def _router(n: int, num: int, den: int):
    """The routing keys of each set; equal sets of a batch send theirs once."""
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            routes = {}
            for _, shingles in shingle_sets(batch, n):
                own = set_id(shingles)
                if own not in routes:
                    routes[own] = routing_keys(shingles, num, den)
            classes = list(routes.values())
            spare = pa.array([x for own in classes for x, _ in own], pa.int32())
            keys = [x for own in classes for _, x in own]
            keys = _lists(keys, pa.array(np.concatenate([np.zeros(0, np.int64), *keys])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(routes), pa.int64()),
                 _lists(classes, pa.StructArray.from_arrays([spare, keys], ["spare", "keys"]))],
                names=["set_id", "classes"])
    return route


def _cut(values: np.ndarray, low: int, high: int, ends: np.ndarray) -> pa.Array:
    """Bytes ``low`` to ``high`` of each value, in one binary for each stretch between ``ends``."""
    data = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, low:high])
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((ends * (high - low)).astype(np.int32)), pa.py_buffer(data)])


def _joined(binaries: pa.ChunkedArray, width: int) -> np.ndarray:
    """The values of ``width`` bytes each in some binaries."""
    data = np.frombuffer(b"".join(binaries.to_pylist()), dtype=np.uint8).reshape(-1, width)
    out = np.zeros((len(data), 8), dtype=np.uint8)
    out[:, :width] = data
    return out.view("<u8").ravel()


def _packer(n: int, num: int, den: int):
    """The routing keys of many sets, packed by their first bits.

    Nearly all keys belong to one set only.  A row for each would take twice the room.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for routes in _router(n, num, den)(batches):
            classes = column(routes, "classes")
            own, lists = np.diff(classes.offsets), classes.values.field("keys")
            lengths, second = np.diff(lists.offsets), np.arange(own.sum()) > np.repeat(classes.offsets.to_numpy()[:-1], own)
            ids = np.repeat(column(routes, "set_id").to_numpy().view(U64) >> U64(64 - 8 * SHORT), own)
            # The last bit tells a set's two classes apart.
            spare = classes.values.field("spare").to_numpy().astype(np.int64) * 2 + second
            every = lists.values.to_numpy().view(U64), np.repeat(ids, lengths), np.repeat(spare, lengths)
            for i in range(0, len(every[0]), PACKED):
                keys, sets, rooms = (x[i:i + PACKED] for x in every)
                part = (keys >> U64(64 - GROUP_BITS)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                parts, starts = np.unique(part[order], return_index=True)
                ends = np.append(starts, len(part))
                keys = keys[order] >> U64(64 - GROUP_BITS - 8 * SHORT)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts), _cut(keys, 0, SHORT, ends), _cut(sets[order], 0, SHORT, ends),
                     _cut(rooms[order], 0, 1, ends), _cut(rooms[order], 1, 4, ends)], names=["part", "keys", "sets", "low", "high"])
    return pack


def _shared_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The packed keys that several sets have, one a row; a set's second class has a negative ``spare``."""
    for own in groups(batches, "part"):
        keys, sets = _joined(own["keys"], SHORT), _joined(own["sets"], SHORT)
        order = np.argsort(keys, kind="stable")
        keys, sets = keys[order], sets[order]
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        shared = np.minimum.reduceat(sets, starts) < np.maximum.reduceat(sets, starts)
        kept = np.flatnonzero(np.repeat(shared, np.diff(np.append(starts, len(keys)))))
        room = (_joined(own["low"], 1) + (_joined(own["high"], 3) << U64(8)))[order[kept]].astype(np.int64)
        room = np.where(room % 2, -1 - room // 2, room // 2).astype(np.int32)
        keys = keys[kept] + (U64(own["part"][0].as_py()) << U64(8 * SHORT))
        each = pa.array(np.arange(len(kept) + 1, dtype=np.int32))
        lists = pa.ListArray.from_arrays(each, pa.array(keys.astype(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(sets[kept].astype(np.int64)), pa.ListArray.from_arrays(each, pa.StructArray.from_arrays([pa.array(room), lists], ["spare", "keys"]))],
            names=["set_id", "classes"])


def _rare_keys(routes: DataFrame) -> DataFrame:
    """(set_id, key): the keys of each set that others have too, without the most frequent it can spare."""
    # A set has one or two classes; the sign of ``room`` tells them apart.
    keys = (routes.select("set_id", F.posexplode("classes").alias("class", "own"))
            .select("set_id", F.when(F.col("class") == 0, F.col("own.spare")).otherwise(-1 - F.col("own.spare")).alias("room"),
                    F.explode("own.keys").alias("key")).where("key is not null").repartition("key"))
    # Counted and joined by the same columns, the keys are computed and dealt once.
    known = (keys.groupBy("key").agg(F.count("room").alias("rows"), F.min("set_id").alias("least"), F.max("set_id").alias("most"))
             .where("least < most").select("key", "rows"))
    shared = (keys.join(known.hint("merge"), "key").groupBy("set_id", "room")
              .agg(F.sort_array(F.collect_set(F.struct("rows", "key"))).alias("shared")))
    spare = F.when(F.col("room") < 0, -1 - F.col("room")).otherwise(F.col("room"))
    rare = F.slice("shared", F.lit(1), F.greatest(F.lit(0), F.size("shared") - spare))
    return shared.select("set_id", F.explode(rare).alias("of")).select("set_id", "of.key")


def _fetcher(n: int):
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, s) for i, s in shingle_sets(batch, n)]
            own = pa.array([set_id(s) for _, s in rows], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [own, column(batch, "cluster"), pa.array([len(s) for _, s in rows], pa.int64()),
                 pa.array([s.tobytes() for _, s in rows], pa.binary())],
                names=["set_id", "cluster", "n", "shingles"])
    return fetch


class Lists:
    """Inverted lists over some sets, for T-occurrence queries.

    Lists that hold a large share of the sets are kept as rows of bytes, one a
    set, so that many sets can be probed at once.  They take at most ``DENSE``
    bytes for each n-gram of the sets.
    """

    def __init__(self, sets: list[np.ndarray], num: int, den: int):
        self.sets, self.num, self.den = sets, num, den
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        grams = np.concatenate([np.zeros(0, dtype=U64), *sets])
        order = np.argsort(grams, kind="stable")
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.grams, self.starts = np.unique(grams[order], return_index=True)
        self.starts = np.append(self.starts, len(grams))
        lengths = np.diff(self.starts)
        dense = np.flatnonzero(lengths * DENSE > len(sets))
        self.row = np.full(len(self.grams), -1)
        self.row[dense] = np.arange(len(dense))
        self.held = np.zeros((len(dense), len(sets)), dtype=np.uint8)
        of = np.repeat(self.row, lengths)
        self.held[of[of >= 0], self.owners[of >= 0]] = 1

    def _held(self, rows: np.ndarray, sets: np.ndarray) -> np.ndarray:
        """On how many of some dense lists each of some sets is."""
        # A column sum of bytes can't overflow within 255 rows.
        part = self.held[rows] if len(sets) == len(self.sets) else self.held[np.ix_(rows, sets)]
        total = np.zeros(len(sets), dtype=np.int64)
        for i in range(0, len(rows), 255):
            total += np.add.reduce(part[i:i + 255], axis=0, dtype=np.uint8)
        return total

    def search(self, shingles: np.ndarray, skip: np.ndarray) -> np.ndarray:
        """Sets linked to ``shingles``, but for those that ``skip`` marks."""
        none = np.zeros(0, dtype=np.int64)
        at = np.searchsorted(self.grams, shingles)
        at[at == len(self.grams)] = 0
        at = at[self.grams[at] == shingles] if len(self.grams) else at[:0]
        need = -(-self.num * len(shingles) // self.den)  # the smallest overlap with a set of any size
        if not need or len(at) < need or skip.all():
            return none
        dense, at = self.row[at[self.row[at] >= 0]], at[self.row[at] < 0]
        need -= len(dense)  # hits that the other lists must give
        lengths = self.starts[at + 1] - self.starts[at]
        at = at[np.argsort(lengths, kind="stable")]
        skipped = max(0, min(need - 1, int(need / (0.01 * np.log2(1 + lengths.max(initial=1)) + 1))))
        short, long = at[:len(at) - skipped], np.sort(self.grams[at[len(at) - skipped:]])
        lists = [self.owners[self.starts[k]:self.starts[k + 1]] for k in short]
        merged = heapq.merge(*(owners[~skip[owners]].tolist() for owners in lists))
        hits = [(other, count) for other, same in groupby(merged) if (count := sum(1 for _ in same)) >= need - skipped]
        others, found = (np.array(hits, dtype=np.int64).reshape(-1, 2)).T
        if need <= 0:  # the dense lists alone can be enough
            total = np.zeros(len(self.sets), dtype=np.int64)
            total[others] = found
            others = np.flatnonzero(~skip)
            found = total[others]
        found = found + self._held(dense, others)
        if len(long):
            for i, other in enumerate(others.tolist()):
                theirs = self.sets[other]
                probe = np.searchsorted(theirs, long)
                probe[probe == len(theirs)] = 0
                found[i] += np.count_nonzero(theirs[probe] == long)
        return others[self.den * found >= self.num * (self.sizes[others] + len(shingles) - found)]


def _searcher(num: int, den: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in groups(batches, "unit"):
            ids = unit["set_id"].to_numpy()
            sets = [np.frombuffer(x, dtype=U64) for x in unit["shingles"].to_pylist()]
            asks = np.flatnonzero(unit["asks"].to_numpy())
            # A group is named by one of its members.
            lists, group = Lists(sets, num, den), np.arange(len(ids))
            for i in asks.tolist():
                for other in lists.search(sets[i], group == group[i]).tolist():
                    if group[other] != group[i]:
                        group[group == group[other]] = group[i]
            linked = group != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array(ids[group[linked]])], names=["a", "b"])
    return search


def _search(units: DataFrame, num: int, den: int) -> DataFrame:
    """Links (a, b) that tie together what is linked within each unit."""
    return (units.select("unit", "set_id", "shingles", "asks").repartition("unit").sortWithinPartitions("unit")
            .mapInArrow(_searcher(num, den), "a long, b long"))


def _blocks() -> Column:
    """Blocks needed for the sets of a group."""
    return F.ceil(F.sum("n") / BLOCK)


def _links(sets: DataFrame, work: Workspace, num: int, den: int) -> DataFrame:
    """Links within clusters, given their sets (set_id, cluster, n, shingles)."""
    # A cluster of several blocks has more than BLOCK n-grams, so these are few.
    weight = F.broadcast(sets.groupBy("cluster").agg(_blocks().alias("blocks")).where("blocks > 1"))
    sets = (sets.join(weight, "cluster", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1).cast("long")))
            .withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks")))
    small = sets.where("blocks = 1").select(F.xxhash64("cluster").alias("unit"), "set_id", "shingles", F.lit(True).alias("asks"))
    links = work.store(_search(small, num, den), "links")
    large = sets.where("blocks > 1")
    if large.isEmpty():
        return links
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    unit = F.xxhash64("cluster", "block").alias("unit")

    def beside(some: DataFrame, asks: bool) -> DataFrame:
        """``some`` sets sent to the blocks that don't hold them."""
        return (some.select("*", every.alias("to")).where("to <> block").drop("block").withColumnRenamed("to", "block")
                .withColumn("asks", F.lit(asks)))

    # All members of a block ask, the leaders among them.
    order = Window.partitionBy("cluster").orderBy(F.xxhash64("set_id", F.lit(1)), "set_id")
    leaders = (large.select("cluster", "set_id").withColumn("rank", F.row_number().over(order))
               .where(F.col("rank") <= LEADERS).select("set_id"))
    own = large.withColumn("asks", F.lit(True))
    first = own.unionByName(beside(large.join(leaders, "set_id"), False))
    links = links.union(work.store(_search(first.select("*", unit), num, den), "blocks"))

    # Sets outside the largest component of their cluster can still have links in other blocks.
    roots = components(links, work, "block_roots")
    named = large.select("cluster", "set_id").join(roots, F.col("set_id") == F.col("node"), "left").select(
        "cluster", "set_id", F.coalesce("root", "set_id").alias("root"))
    largest = (named.groupBy("cluster", "root").count().groupBy("cluster")
               .agg(F.max_by("root", F.struct("count", "root")).alias("main")))
    rest = named.join(largest, "cluster").where("root <> main").select("set_id")
    asked = large.join(rest, "set_id")
    asked = (asked.join(asked.groupBy("cluster").agg(_blocks().alias("parts")), "cluster")
             .withColumn("part", F.pmod(F.xxhash64("set_id", F.lit(2)), "parts")).drop("parts"))
    parts = asked.select("cluster", "part").distinct()
    index = large.join(parts, "cluster").withColumn("asks", F.lit(False))
    pair = F.xxhash64("cluster", "block", "part").alias("unit")
    return links.union(work.store(_search(index.unionByName(beside(asked, True)).select("*", pair), num, den), "rest"))


def jaccard_join(docs: DataFrame, n: int = 3, num: int = 90, den: int = 100) -> DataFrame:
    """One row a document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``docs`` has ``doc_id`` (integer) and ``text``.  White space separates
    words, and A-Z count as a-z.  ``n_shingles`` is the number of distinct
    ``n``-word runs, ``component_id`` the smallest doc_id that links lead to,
    the document's own included.  Null and blank texts have 0 shingles and no
    link.  Repeated rows come back as often as given.  A row without doc_id
    can't be named by a link: its component_id is null.
    """
    work = Workspace(docs.sparkSession, "similarity_join")
    docs = docs.select("doc_id", "text")
    profile = work.store(docs.mapInArrow(_profiler(n), _PROFILE), "profile")
    packs = docs.mapInArrow(_packer(n, num, den), _PACKS).repartition("part").sortWithinPartitions("part")
    keys = work.store(_rare_keys(packs.mapInArrow(_shared_routes, _ROUTES)), "keys")

    hubs = keys.groupBy("key").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("top")).where("hub <> top")
    ties = keys.join(hubs, "key").where("set_id <> hub").select(F.col("set_id").alias("a"), F.col("hub").alias("b"))
    clusters = components(ties, work, "ties")
    work.drop("keys")

    short = F.shiftrightunsigned("set_id", 64 - 8 * SHORT)
    chosen = (profile.where("doc_id is not null").select("doc_id", "set_id").join(clusters, short == F.col("node"))
              .groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.min("root").alias("cluster")))
    texts = docs.join(light(work.store(chosen, "chosen")), "doc_id").select("text", "cluster", "set_id")
    sets = (texts.mapInArrow(_fetcher(n), "set_id long, cluster long, n long, shingles binary")
            .dropDuplicates(["set_id"]))
    roots = components(_links(work.store(sets, "sets"), work, num, den), work, "roots")
    work.drop("chosen", "sets", "links", "blocks", "rest")

    named = profile.select("doc_id", "n_shingles", "set_id").join(roots, F.col("set_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.struct(F.coalesce("root", "set_id").alias("root"), F.lit(None).cast("long").alias("only")))
        .otherwise(F.struct(F.lit(0).cast("long").alias("root"), F.col("doc_id").alias("only"))).alias("group"))
    least = named.where("n_shingles > 0").groupBy("group.root").agg(F.min("doc_id").alias("least"))
    return named.join(least, (F.col("group.root") == F.col("root")) & F.col("group.only").isNull(), "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id")).alias("component_id"))
