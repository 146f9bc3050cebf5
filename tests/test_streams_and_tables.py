"""Streams over a log of several files, and what the writing jobs leave in their tables."""

from __future__ import annotations

import json
import math

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_result
from thermolake import schemas
from thermolake.operators import lookup, validate
from thermolake.plans import enrichment, ingest, outputs, summaries
from thermolake.sinks import tables as sink_tables
from thermolake.sources import tables
from thermolake.streaming import landing, runner, sources

MEAN = schemas.AVG_LAST_MINUTE


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def cut_log(spark, root, tmp_path_factory):
    """A folder of tables whose message log has four files, in order of arrival."""
    folder = str(tmp_path_factory.mktemp("cut"))
    log = tables.messages(spark, root)
    part = F.ntile(4).over(Window.orderBy("received_at", "message_id"))
    numbered = log.withColumn("part", part).cache()
    for i in range(1, 5):
        numbered.where(F.col("part") == i).drop("part").coalesce(1).write.mode("append").parquet(f"{folder}/sensor_messages.parquet")
    tables.registry(spark, root).write.parquet(f"{folder}/device_locations.parquet")
    return folder


STREAMS = {
    "source_message_stream": outputs.SOURCE_MESSAGE_STREAM_SQL,
    "rejects_quarantine_stream": outputs.REJECTS_QUARANTINE_STREAM_SQL,
    "dedup_messages_stream": outputs.DEDUP_MESSAGES_STREAM_SQL,
    "device_latest_state_upsert": summaries.DEVICE_LATEST_STATE_SQL,
}


@pytest.mark.parametrize("job", sorted(STREAMS))
def test_several_batches_give_the_whole_result(spark, root, cut_log, job):
    assert_same_rows(getattr(outputs, job)(spark, cut_log, files_per_batch=1), duckdb_result(root, STREAMS[job]))


@pytest.mark.parametrize("job", sorted(STREAMS))
def test_a_log_of_one_file(spark, root, job):
    assert_same_rows(getattr(outputs, job)(spark, root), duckdb_result(root, STREAMS[job]))


def test_restarts_change_nothing(spark, root, cut_log, tmp_path):
    """Each query is stopped after every file, resumes, and finds nothing new at last."""
    registry = tables.registry(spark, root)
    for i, file in enumerate(spark.read.parquet(f"{cut_log}/sensor_messages.parquet").inputFiles()):
        spark.read.parquet(file).coalesce(1).write.mode("append").parquet(f"{tmp_path}/log")
        log = sources.message_stream(spark, f"{tmp_path}/log", 1)
        for _ in range(2 if i == 3 else 1):
            runner.run_available(landing.land_messages(log, f"{tmp_path}/landed", f"{tmp_path}/c1"))
            runner.run_available(landing.dedup_messages(log, f"{tmp_path}/once", f"{tmp_path}/c2"))
            runner.run_available(landing.upsert_latest_state(log, registry, f"{tmp_path}/state", f"{tmp_path}/c3"))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/landed"), duckdb_result(root, outputs.SOURCE_MESSAGE_STREAM_SQL))
    assert landing.read_dedup(spark, f"{tmp_path}/once").count() == tables.messages(spark, root).select("message_id").distinct().count()
    assert_same_rows(landing.read_latest_state(spark, f"{tmp_path}/state"), duckdb_result(root, summaries.DEVICE_LATEST_STATE_SQL))
    # Only the last two versions of the state are kept.
    versions = spark.read.parquet(f"{tmp_path}/state").select("version").distinct().collect()
    assert sorted(r[0] for r in versions) == [2, 3]


def test_replay_in_stretches(spark, root):
    columns = ["timestamp", "device", "temperature", "location", MEAN]
    replayed = outputs.readings_backfill_replay(spark, root, hours=12)
    messages = ingest.encode_json_messages(spark, root)
    batch = enrichment.enriched_results(messages, tables.registry(spark, root))
    assert_same_rows(replayed.select(columns), batch.select(columns).toPandas())
    assert replayed.select("uuid").distinct().count() == replayed.count()


def test_appending_twice(spark, root, tmp_path):
    assert_same_rows(outputs.sink_table_append(spark, root).drop("uuid"), duckdb_result(root, enrichment.DATED_RESULTS_SQL))
    seen = []
    for _ in range(2):
        sink_tables.append(enrichment.enriched_readings(spark, root), "appended", schemas.RESULT, f"{tmp_path}/appended")
        seen.append({tuple(r) for r in spark.table("appended").collect()})
    assert spark.table("appended").schema == schemas.RESULT
    assert seen[0] <= seen[1] and len(seen[1]) == 2 * len(seen[0]) == spark.table("appended").count()


def test_a_recreated_table_starts_empty(spark, root, tmp_path):
    found = outputs.results_table_recreate(spark, root)
    want = duckdb_result(root, enrichment.DATED_RESULTS_SQL)
    want["timestamp"] = want["timestamp"].astype(str)
    assert found.schema == schemas.RECREATED_RESULT
    assert_same_rows(found.drop("uuid"), want)
    sink_tables.create_if_missing(spark, "refreshed", schemas.RESULT, f"{tmp_path}/old")
    spark.sql("INSERT INTO refreshed VALUES ('u', 1, 'd', 2.0, 'l', 3.0)")
    sink_tables.recreate(spark, "refreshed", schemas.RECREATED_RESULT, f"{tmp_path}/new")
    assert spark.table("refreshed").isEmpty() and spark.table("refreshed").schema == schemas.RECREATED_RESULT


def test_results_by_date(spark, root, tmp_path):
    found = outputs.enriched_results_partitioned(spark, root)
    assert_same_rows(found.drop("uuid"), duckdb_result(root, enrichment.DATED_RESULTS_SQL))
    # Writing one day again leaves the other.
    days = spark.createDataFrame([("2026-03-02", 1), ("2026-03-03", 2)], "event_date string, n int")
    sink_tables.overwrite_partitions(days, f"{tmp_path}/days", "event_date")
    sink_tables.overwrite_partitions(days.where("n = 2").withColumn("n", F.lit(5)), f"{tmp_path}/days", "event_date")
    assert sorted(r["n"] for r in spark.read.parquet(f"{tmp_path}/days").collect()) == [1, 5]


def test_trace_lines_show_the_rows(spark, root):
    rows = outputs.trace_tap_log(spark, root).collect()
    shown = []
    for r in rows:
        time, text = r["line"].split(" ", 1)
        fields = json.loads(text)
        assert time == r["event_time"].strftime("%Y-%m-%dT%H:%M:%S.") + f"{r['event_time'].microsecond // 1000:03d}Z"
        assert list(fields) == schemas.RESULT.names and fields["uuid"] == r["uuid"]
        shown.append(fields)
    assert_same_rows(spark.createDataFrame(pd.DataFrame(shown).astype(object).where(lambda d: d.notna(), None).values.tolist(), schemas.RESULT).drop("uuid"),
                     duckdb_result(root, enrichment.DATED_RESULTS_SQL))


def test_row_ids(spark, root):
    found = ingest.assign_row_uuid(spark, root).toPandas()
    want = duckdb_result(root, "WITH " + validate.VALID_READINGS_SQL + " SELECT message_id FROM valid_readings")
    assert sorted(found["message_id"]) == sorted(want["message_id"])
    assert found["uuid"].is_unique
    assert found["uuid"].str.fullmatch("[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}").all()


def test_encoded_messages_give_the_readings_back(spark, root):
    stored = {str(r["reading_id"]): r for r in tables.stored_readings(spark, root).collect()}
    sent = {r["message_id"]: r for r in ingest.encode_json_messages(spark, root).collect()}
    for key, r in stored.items():
        sendable = None not in (r["event_time"], r["device"], r["temperature"]) and math.isfinite(r["temperature"])
        assert (key in sent) == sendable
        if sendable:
            value = json.loads(sent[key]["value"])
            assert value == {k: r[k] for k in ("timestamp", "device", "temperature")} and sent[key]["event_time"] == r["event_time"]


def test_windows_of_each_reading(spark, root):
    assert_same_rows(enrichment.window_sliding(spark, root), duckdb_result(root, enrichment.WINDOW_SLIDING_SQL))
    groups = enrichment.group_readings_by_location(spark, root)
    assert groups.where("window_end <> window_start + INTERVAL 60 SECONDS").isEmpty()
    flat = groups.select("location", "window_start", F.posexplode("readings").alias("place", "r")).select("location", "window_start", "r.*", "place")
    assert_same_rows(flat, duckdb_result(root, enrichment.GROUPED_READINGS_SQL))


def test_registry_problems(spark):
    registry = spark.createDataFrame([("a", "x"), ("a", None), ("A", "x"), ("b", None)], schemas.REGISTRY)
    found = sorted(tuple(r) for r in lookup.registry_issues(registry).collect())
    assert found == [("a", "duplicate_device", 2), ("a", "null_location", 1), ("b", "null_location", 1)]
    with pytest.raises(ValueError, match="'a' 2 times"):
        lookup.assert_registry_fit(registry)


def test_approximate_quantiles_are_near_the_exact_rank(spark, root):
    log = tables.messages(spark, root).where("event_time is not null").toPandas()
    log["s"] = (log["received_at"] - log["event_time"]).dt.total_seconds()
    hours = {k: sorted(g["s"]) for k, g in log.groupby(log["event_time"].dt.floor("h"))}
    found = ingest.approx_latency_quantiles(spark, root).toPandas()
    assert len(found) == len(hours)
    for r in found.itertuples():
        values = hours[r.hour_start]
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50_seconds), (0.95, r.p95_seconds), (0.99, r.p99_seconds)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks and min(abs(i - math.ceil(q * len(values))) for i in ranks) <= max(1, 0.01 * len(values))
