"""The trie of shared conversation prefixes, by ROLLUP over turn columns.

Each turn has a hash, and a conversation lays those of its turns side by side in
columns.  One ROLLUP over these columns aggregates the prefixes of every length
together.  Conversations longer than a row has columns continue in further rows,
or blocks, that are grouped by the node where the block before ended.

Each conversation owns the nodes of which it is the smallest member; these are
the lower end of its path.  So what a subtree adds up to is the sum over its
members of all they own, less what the smallest one owns further up.  A second
ROLLUP takes these sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermolake.llm.graph import Workspace, weighted_join
from thermolake.llm.words import column

#: Turns in one row.
BLOCK = 8
#: Turn numbers of one conversation that a task puts in order.
RUN = 4096
#: A key is heavy if it has more than one in so many rows.
HEAVY = 100_000

_NODE = ["depth", "a", "b"]


def _before(rows: DataFrame, run: Column, order: list, total: Callable, add: Callable, **values) -> DataFrame:
    """Add to each row, by name, the ``total`` of a value over the earlier rows of its conversation.

    The rows are cut into runs, so that a long conversation isn't one task.
    """
    rows = rows.withColumn("run", run)
    earlier = lambda *keys: Window.partitionBy("conv_id", *keys).rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("conv_id", "run").agg(*(total(v).alias(f"run_{name}") for name, v in values.items()))
    past = runs.select("conv_id", "run", *(
        F.coalesce(total(f"run_{name}").over(earlier().orderBy("run")), F.lit(0)).alias(f"run_{name}") for name in values))
    own = rows.select("*", *(F.coalesce(total(v).over(earlier("run").orderBy(*order)), F.lit(0)).alias(name) for name, v in values.items()))
    return own.join(past, ["conv_id", "run"]).select(*rows.drop("run").columns, *(add(F.col(name), F.col(f"run_{name}")).alias(name) for name in values))


def numbered(turns: DataFrame, *ties) -> DataFrame:
    """``turns`` with ``number``, from 1, in order of ``turn`` (null first) and then of ``ties``."""
    run = F.coalesce(F.floor(F.col("turn") / RUN), F.lit(-2 ** 63)).cast("long")
    rows = _before(turns, run, [F.asc_nulls_first("turn"), *ties], F.sum, lambda x, y: x + y, number=F.lit(1).cast("long"))
    return rows.withColumn("number", F.col("number") + 1)


def _xor(values: list[Column]) -> Column:
    out = F.lit(0).cast("long")
    for value in values:
        out = out.bitwiseXOR(F.coalesce(value, F.lit(0)))
    return out


def _blocks(turns: DataFrame, convs: DataFrame) -> DataFrame:
    """(conv_id, block, a, b, t0, t1, ...): a row of turns, and the node that they continue."""
    at = F.col("number") - 1
    slots = [f"t{i}" for i in range(BLOCK)]
    turn = F.struct("a", "b", "words")
    rows = (turns.select("conv_id", F.floor(at / BLOCK).alias("block"), (at % BLOCK).alias("slot"), turn.alias("turn"))
            # Every conversation has a first block, if only an empty one.
            .unionByName(convs.select("conv_id", F.lit(0).cast("long").alias("block")), allowMissingColumns=True)
            .groupBy("conv_id", "block").agg(*(F.max(F.when(F.col("slot") == i, F.col("turn"))).alias(s) for i, s in enumerate(slots))))
    own = {x: _xor([F.col(f"{s}.{x}") for s in slots]) for x in ("a", "b")}
    return _before(rows, F.floor(F.col("block") / RUN), ["block"], F.bit_xor, lambda x, y: x.bitwiseXOR(y), **own)


def _rollup(blocks: DataFrame, **measures: str) -> DataFrame:
    """(depth, a, b, parent_a, parent_b, words, measures) for each node, aggregated over its members."""
    slots = [f"t{i}" for i in range(BLOCK)]
    listed = ", ".join(slots)
    found = blocks.sparkSession.sql(
        f"SELECT block, a, b, {listed}, {BLOCK} - bit_count(grouping_id()) AS used, "
        + ", ".join(f"{sql} AS {name}" for name, sql in measures.items())
        + f" FROM {{blocks}} GROUP BY block, a, b, ROLLUP({listed})", blocks=blocks)
    # Each grouping set sees shorter conversations as nulls; and a block's start is a node of the block before.
    last = F.coalesce(*(F.when(F.col("used") == i + 1, F.col(s)) for i, s in enumerate(slots)))
    found = found.withColumn("last", last).where(F.col("last").isNotNull() | ((F.col("used") == 0) & (F.col("block") == 0)))
    key = {x: F.col(x).bitwiseXOR(_xor([F.col(f"{s}.{x}") for s in slots])) for x in ("a", "b")}
    return found.select((F.col("block") * BLOCK + F.col("used")).alias("depth"), key["a"].alias("a"), key["b"].alias("b"),
                        *(key[x].bitwiseXOR(F.col(f"last.{x}")).alias(f"parent_{x}") for x in ("a", "b")),
                        F.coalesce("last.words", F.lit(0)).alias("words"), *measures)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's conversation ids, from rows sorted by node and id."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*(pa.array([x], pa.int64()) for x in node), pa.array([digest.hexdigest()])], names=[*_NODE, "ends_sha256"])

    for batch in batches:
        keys = np.stack([column(batch, name).to_numpy() for name in _NODE], axis=1)
        ids = column(batch, "conv_id").to_pylist()
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        for low, high in zip(cuts, cuts[1:]):
            if low == high:
                continue
            own = ",".join(map(str, ids[low:high]))
            if node == tuple(keys[low].tolist()):
                digest.update(f",{own}".encode())
                continue
            if node is not None:
                yield done()
            node, digest = tuple(keys[low].tolist()), hashlib.sha256(own.encode())
    if node is not None:
        yield done()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    r"""One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id`` (integer), ``turn``, ``role`` and ``text``;
    ``conversations`` can name further conversations, which have no turns.
    Turns are in order of ``turn``, null first; equal ones in an order that depends
    on their content.  Null roles and texts count as empty.  Rows without conv_id
    are left out.  Without conversations there is no node at all.

    A node is named by ``conv_id``, its smallest member, and ``depth``, its number
    of turns.  ``parent_conv_id`` names the node above.  ``n_convs`` counts the
    members and ``n_children`` the nodes right below.  ``n_leaves`` counts the
    nodes of the subtree with none below, and ``saved_tokens`` the words that
    members of its nodes need not repeat if each node is stored once.
    ``ends_sha256`` is a digest of the ids, in order and joined by commas, of the
    conversations that end here; a digest has to be taken in one go, so one task
    reads these ids, but holds only a batch of them.
    """
    work = Workspace(turns.sparkSession, "prefix_trie")
    content = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    found = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(*content).alias("x"), F.xxhash64(F.lit(1), *content).alias("y"),
        F.size(F.filter(F.split(F.coalesce("text", F.lit("")), r"[ \t\n\x0B\f\r]+"), lambda w: w != "")).cast("long").alias("words"))
    # The number of a turn is part of its hash, so the hashes of a path can be combined in any order.
    found = numbered(found, "x", "y", "words")
    found = work.store(found.select("conv_id", "number", F.xxhash64("number", "x", "y").alias("a"),
                                    F.xxhash64("number", "y", "x").alias("b"), "words"), "turns")
    convs = found.where("number = 1").select("conv_id")
    if conversations is not None:
        convs = convs.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"))).distinct()
    blocks = work.store(_blocks(found, convs), "blocks")
    nodes = work.store(_rollup(blocks, n_convs="count(1)", conv_id="min(conv_id)"), "nodes")

    heavy = max(1, nodes.count() // HEAVY)
    children = (nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b"))
                .agg(F.count(F.lit(1)).alias("n_children")))
    nodes = (nodes.join(children, _NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
             .withColumn("saved", (F.col("n_convs") - 1) * F.col("words")))
    nodes = work.store(_before(nodes, F.floor(F.col("depth") / RUN), ["depth"], F.sum, lambda x, y: x + y, above="saved"), "counted")

    # What each conversation owns, brought to every row of its turns.
    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count(F.when(F.col("n_children") == 0, 1)).alias("leaves"),
                                         F.max("depth").alias("length"))
    owners = weighted_join(blocks, owned, ["conv_id"], F.col("length") > heavy * BLOCK)
    sums = _rollup(owners, all_saved="sum(saved)", n_leaves="sum(leaves)").select(*_NODE, "all_saved", "n_leaves")

    ends = (convs.join(found, "conv_id", "left").groupBy("conv_id")
            .agg(F.count("number").alias("depth"), *(F.coalesce(F.bit_xor(x), F.lit(0)).alias(x) for x in ("a", "b"))))
    digests = (ends.repartition(*_NODE).sortWithinPartitions(*_NODE, "conv_id")
               .mapInArrow(_digests, "depth long, a long, b long, ends_sha256 string"))

    parents = nodes.where("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                                                   F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("siblings"))
    below = weighted_join(nodes.where("depth > 0"), parents, ["depth", "parent_a", "parent_b"], F.col("siblings") > heavy)
    every = below.unionByName(nodes.where("depth = 0"), allowMissingColumns=True)
    return every.join(sums, _NODE).join(digests, _NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", (F.col("all_saved") - F.col("above")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
