"""Readings are spread over more tasks as they grow, and repeated only within a task."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from thermolake import session
from thermolake.operators import sequences as operators
from thermolake.operators import windows
from thermolake.plans import sequences
from thermolake.sources import tables


def test_sequences_use_more_tasks_for_more_readings(spark, tmp_path, monkeypatch):
    payload = F.format_string('{"timestamp": %d, "device": "d%d", "temperature": 20.5}', "id", F.col("id") % 7)
    (spark.range(1000).select(F.col("id").cast("string").alias("message_id"), F.timestamp_seconds("id").alias("event_time"),
                              F.timestamp_seconds("id").alias("received_at"), payload.alias("value"))
     .write.parquet(tables.table_path(str(tmp_path), tables.MESSAGES)))
    monkeypatch.setattr(session, "TASK_ROWS", 100)
    rows = sequences._base(spark, str(tmp_path))
    assert rows.rdd.getNumPartitions() == 11 and rows.count() == 1000


@pytest.mark.parametrize("size, slide", [(60, 5), (50, 20)])
def test_readings_are_repeated_for_their_windows_within_one_task(spark, size, slide):
    start = datetime(2026, 3, 2, 0, 58)
    rows = [("hall", start + timedelta(seconds=7 * i), f"d{i % 3}", float(i)) for i in range(40)] + [(None, start, "d", 1.0)]
    located = spark.createDataFrame(rows, "location string, event_time timestamp, device string, temperature double")
    found = windows.group_readings(located, size, slide, tasks=16)
    plain = (windows.sliding(located.where("location is not null"), size, slide).groupBy("location", "window_start", "window_end")
             .agg(F.sort_array(F.collect_list(F.struct("event_time", "device", "temperature"))).alias("readings")))
    assert sorted(found.collect()) == sorted(plain.collect())
    tasks = {(r["window_start"].hour, r["task"]) for r in found.withColumn("task", F.spark_partition_id()).collect()}
    assert len(tasks) == 2


def test_a_busy_hour_is_cut_without_changing_the_sequences(spark, monkeypatch):
    start = datetime(2026, 3, 2)
    # Device "a" sends 2880 readings in two hours, two at each instant; "b" sends 20.
    rows = ([(f"{i:05}", start + timedelta(seconds=5 * (i // 2)), i, "a", float(i // 7)) for i in range(2880)]
            + [(f"b{i}", start + timedelta(minutes=5 * i), i, "b", 1.0) for i in range(20)])
    valid = spark.createDataFrame(rows, "message_id string, event_time timestamp, timestamp long, device string, temperature double")

    def neighbours():
        found = operators.with_neighbour(operators.sequence_base(valid, tasks=8), ("temperature",))
        return sorted(found.select("device", "message_id", "prev_temperature").collect(), key=lambda r: r[:2])

    whole = neighbours()
    monkeypatch.setattr(operators, "CHUNK_ROWS", 100)
    assert neighbours() == whole
    sizes = operators.sequence_base(valid, tasks=8).groupBy("device", "_chunk").count().collect()
    assert max(r["count"] for r in sizes) <= 100 and len([r for r in sizes if r["device"] == "b"]) == 2


@pytest.mark.parametrize("size, slide", [(60, 5), (7200, 3600)])
def test_means_of_windows_across_hours_do_not_repeat_the_sums_for_every_window(spark, size, slide):
    start, step = datetime(2026, 3, 2, 0, 58), timedelta(seconds=slide * 1.4)
    rows = [(place, start + i * step, float(i * i % 17)) for i in range(90) for place in ("hall", "yard")[:1 + i % 2]]
    located = spark.createDataFrame(rows, "location string, event_time timestamp, temperature double")
    found = windows.with_window_mean(located, size, slide)
    assert "sequence(" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == len(rows)
    for r in found.collect():
        held = [t for place, at, t in rows if place == r["location"] and r["window_end"] - timedelta(seconds=size) <= at < r["window_end"]]
        assert abs(r["avg_temperature"] - sum(held) / len(held)) < 1e-9
