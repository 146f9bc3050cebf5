"""Per-device reading sequences without a per-device hot spot.

Jobs that compare a reading with the device's previous or next one
(jumps, gaps, sessions, runs, smoothing) would naturally use a window
partitioned by device, which puts all readings of the busiest device
into one task.  Here every device's series is cut into time chunks
(one hour by default): windows run inside (device, chunk) partitions,
and a small per-chunk summary carries what crosses a chunk boundary
(the last reading, the current run or session start, the smoothing
state).  A hot device is thus spread over as many tasks as it has
chunks, and the readings are shuffled exactly once, by (device, chunk).
Where a device sends very many readings in one chunk, that chunk is cut
into shorter ones, so none outgrows a task as the log grows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermolake.functions.time import MICROS, floor_time

CHUNK_SECONDS = 3600
#: Readings of a chunk, if they come evenly, beyond which it is cut.
CHUNK_ROWS = 20_000
ORDER = ("event_time", "message_id")
KEYS = ("device", "_chunk")


def _with_chunk(valid: DataFrame, chunk_seconds: float) -> DataFrame:
    """Readings with ``_chunk``, the start of the time chunk of their device that they are in."""
    rows = (valid.withColumn("_chunk", floor_time("event_time", chunk_seconds))
            .where(F.col("device").isNotNull() & F.col("_chunk").isNotNull()))
    # At most one row for every CHUNK_ROWS readings, hence small enough to broadcast.
    busy = (rows.groupBy(*KEYS).agg(F.ceil(F.count(F.lit(1)) / CHUNK_ROWS).alias("_parts")).where("_parts > 1"))
    step, start = int(round(chunk_seconds * MICROS)), F.unix_micros("_chunk")
    part = F.floor((F.unix_micros("event_time") - start) * F.col("_parts") / step)
    cut = F.timestamp_micros((start + part * F.floor(F.lit(step) / F.col("_parts"))).cast("long"))
    return rows.join(F.broadcast(busy), list(KEYS), "left").withColumn("_chunk", F.coalesce(cut, "_chunk")).drop("_parts")


def sequence_base(valid: DataFrame, chunk_seconds: float = CHUNK_SECONDS, tasks: int | None = None) -> DataFrame:
    """Distinct deliveries (one row per message_id), hash-partitioned by (device, chunk) over ``tasks`` tasks.

    Redeliveries share device and event time, hence the chunk, so the
    de-duplication needs no shuffle of its own.  ``valid`` is read several
    times, so it had better be stored.
    """
    rows = _with_chunk(valid, chunk_seconds)
    rows = rows.repartition(tasks, *KEYS) if tasks else rows.repartition(*KEYS)
    return (rows.groupBy(*KEYS, "message_id")
            .agg(F.first("event_time").alias("event_time"), F.first("temperature").alias("temperature"),
                 F.first("timestamp").alias("timestamp")))


def _in_chunk():
    return Window.partitionBy(*KEYS).orderBy(*ORDER)


def _over_chunks():
    return Window.partitionBy("device").orderBy("_chunk")


def with_neighbour(base: DataFrame, cols: tuple[str, ...], direction: str = "previous",
                   prefix: str | None = None) -> DataFrame:
    """Add the previous (or next) reading's ``cols`` in (event_time, message_id) order.

    Inside a chunk this is ``lag``/``lead``; the first (last) row of a
    chunk takes the last (first) row of the nearest earlier (later)
    chunk of the same device.
    """
    prev = direction == "previous"
    prefix = prefix or ("prev_" if prev else "next_")
    w = _in_chunk()
    shift = F.lag if prev else F.lead
    edge = F.row_number().over(w) if prev else F.row_number().over(
        Window.partitionBy(*KEYS).orderBy(*[F.desc(c) for c in ORDER]))
    local = base.select("*", *[shift(c).over(w).alias(prefix + c) for c in cols], edge.alias("_edge"))
    pick = F.max_by if prev else F.min_by
    ends = base.groupBy(*KEYS).agg(pick(F.struct(*cols), F.struct(*ORDER)).alias("_end"))
    carry = ends.select(*KEYS, (F.lag if prev else F.lead)("_end").over(_over_chunks()).alias("_carry"))
    out = local.join(carry, on=list(KEYS), how="left")
    for c in cols:
        out = out.withColumn(prefix + c, F.when(F.col("_edge") == 1, F.col(f"_carry.{c}")).otherwise(F.col(prefix + c)))
    return out.drop("_edge", "_carry")


def with_segment_start(flagged: DataFrame, flag_col: str, out_col: str = "segment_start") -> DataFrame:
    """Add the (event_time, message_id) of the latest row at or before each row whose flag is set.

    Segments (runs, sessions) start at flagged rows and may span chunks;
    rows before the first flag of a chunk inherit the last flagged row
    of earlier chunks.
    """
    mark = F.when(F.col(flag_col), F.struct(*ORDER))
    running = _in_chunk().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = flagged.withColumn("_local", F.last(mark, ignorenulls=True).over(running))
    per_chunk = flagged.groupBy(*KEYS).agg(F.max(mark).alias("_chunk_last"))
    earlier = _over_chunks().rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(*KEYS, F.last("_chunk_last", ignorenulls=True).over(earlier).alias("_carry"))
    return (local.join(carry, on=list(KEYS), how="left")
            .withColumn(out_col, F.coalesce("_local", "_carry"))
            .drop("_local", "_carry"))


_SMOOTHED_SCHEMA = T.StructType([
    T.StructField("device", T.StringType()), T.StructField("_chunk", T.TimestampType()),
    T.StructField("message_id", T.StringType()), T.StructField("event_time", T.TimestampType()),
    T.StructField("temperature", T.DoubleType()), T.StructField("_pos", T.LongType()),
    T.StructField("_y", T.DoubleType()),
])


def _smoother(alpha: float):
    def smooth(frame: pd.DataFrame) -> pd.DataFrame:
        groups = frame.groupby(["device", "_chunk"], sort=False)
        out = frame.copy()
        out["_pos"] = groups.cumcount().astype("int64") + 1
        out["_y"] = (groups["temperature"].ewm(alpha=alpha, adjust=False).mean()
                     .reset_index(level=[0, 1], drop=True).sort_index())
        return out[[f.name for f in _SMOOTHED_SCHEMA.fields]]

    def run(batches):
        # Partitions arrive sorted by (device, chunk, order); a chunk may
        # straddle two Arrow batches, so the last chunk of each batch
        # waits for the next one.
        pending = None
        for frame in batches:
            if pending is not None:
                frame = pd.concat([pending, frame], ignore_index=True)
            last = (frame["device"] == frame["device"].iloc[-1]) & (frame["_chunk"] == frame["_chunk"].iloc[-1])
            pending = frame[last].reset_index(drop=True)
            done = frame[~last].reset_index(drop=True)
            if len(done):
                yield smooth(done)
        if pending is not None and len(pending):
            yield smooth(pending)

    return run


def with_ewma(base: DataFrame, alpha: float, out_col: str = "ewma") -> DataFrame:
    """Exponentially weighted moving average per device, reading by reading.

    The first reading's value is its temperature; each later one is
    ``alpha * x + (1 - alpha) * previous``.  Each chunk is smoothed on
    its own, starting from its first temperature (``_y``), in one
    vectorised pass per partition.  Because the recurrence is linear,
    entering a chunk with state S instead changes the value at position
    p by ``(1 - alpha) ** p * (S - first)``.  The states are chained over
    the per-chunk summaries with a SQL fold per device, whose input has
    one element per chunk.
    """
    decay = 1.0 - alpha
    ordered = (base.select("device", "_chunk", "message_id", "event_time", "temperature")
               .sortWithinPartitions(*KEYS, *ORDER))
    smoothed = ordered.mapInPandas(_smoother(alpha), _SMOOTHED_SCHEMA)
    summary = (smoothed.groupBy(*KEYS)
               .agg(F.max("_pos").alias("n"), F.max_by("_y", "_pos").alias("y_end"),
                    F.min_by("temperature", "_pos").alias("x1")))
    chunks = summary.groupBy("device").agg(F.sort_array(F.collect_list(F.struct("_chunk", "n", "y_end", "x1"))).alias("cs"))
    init = F.struct(F.lit(None).cast("double").alias("s"),
                    F.array().cast("array<struct<_chunk:timestamp,d:double>>").alias("out"))

    def step(acc, c):
        state = F.coalesce(acc["s"], c["x1"])
        nxt = F.pow(F.lit(decay), c["n"]) * (state - c["x1"]) + c["y_end"]
        entry = F.struct(c["_chunk"].alias("_chunk"), (state - c["x1"]).alias("d"))
        return F.struct(nxt.alias("s"), F.concat(acc["out"], F.array(entry)).alias("out"))

    states = (chunks.select("device", F.inline(F.aggregate("cs", init, step)["out"])))
    out = smoothed.join(states, on=list(KEYS), how="left")
    value = F.col("_y") + F.pow(F.lit(decay), F.col("_pos")) * F.col("d")
    return out.withColumn(out_col, value).drop("_pos", "_y", "d")
