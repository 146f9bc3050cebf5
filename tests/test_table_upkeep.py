"""Jobs that keep tables in order: hand-over from history to the live log, retention, and means without stuck probes."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_result
from thermolake import schemas
from thermolake.plans import outputs
from thermolake.sinks import retention
from thermolake.sources import tables

MEAN = schemas.AVG_LAST_MINUTE


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_hand_over(spark, root, tmp_path):
    """Some live readings, and some from just before them, have also been stored."""
    con = duckdb.connect()
    for name in ("sensor_messages", "device_locations"):
        con.execute(f"COPY (FROM '{root}/{name}.parquet') TO '{tmp_path}/{name}.parquet'")
    con.execute(f"""COPY (
        FROM '{root}/sensor_readings.parquet'
        UNION ALL SELECT 9000000000 + row_number() OVER (), event_time - INTERVAL 20 SECOND * (i - 1), (value->>'timestamp')::BIGINT,
                         value->>'device', (value->>'temperature')::DOUBLE
        FROM (FROM '{root}/sensor_messages.parquet' WHERE event_time IS NOT NULL AND value LIKE '{{"%}}' AND json_valid(value) LIMIT 200), range(1, 3) AS r(i)
    ) TO '{tmp_path}/sensor_readings.parquet'""")
    here = str(tmp_path)
    rejects = outputs.cut_over(spark, here, "handed_over", f"{here}/work")
    found = spark.table("handed_over")
    assert found.schema == schemas.JOINED_RESULT
    assert_same_rows(found.drop("uuid"), duckdb_result(here, outputs.HISTORY_LIVE_CUTOVER_SQL))
    rows = found.count()
    assert found.select("uuid").distinct().count() == rows
    assert rejects.where("reject_reason = 'delivered_live'").count() > 100
    assert rows + rejects.count() == tables.messages(spark, here).count() + tables.stored_readings(spark, here).count()
    outputs.cut_over(spark, here, "handed_over", f"{here}/work")
    assert spark.table("handed_over").count() == rows


def test_thinning_again_after_late_readings(spark, tmp_path):
    at = "2026-01-0{} {}:00".format
    readings = spark.createDataFrame(
        [(1, at(1, "10:05"), 5, "a", 10.0), (2, at(1, "10:50"), 6, "a", 20.0), (3, at(1, "11:00"), 7, "a", 1.0), (4, at(2, "10:00"), 8, "a", 2.0),
         (5, at(1, "10:05"), 9, None, 3.0), (6, None, 9, "a", 3.0), (7, at(1, "10:05"), 9, "a", float("nan"))],
        "reading_id long, event_time string, timestamp long, device string, temperature double").withColumn("event_time", F.to_timestamp("event_time"))
    folder = f"{tmp_path}/versions"
    retention.publish(retention.with_extremes(readings), "thinned", folder)
    assert retention.thin(spark, "thinned", folder)
    assert not retention.thin(spark, "thinned", folder)

    def old():
        rows = spark.table("thinned").where("device = 'a' AND timestamp IS NULL").sort("reading_id")
        return [tuple(r) for r in rows.select("reading_id", F.hour("event_time"), "temperature", "readings", "min_temperature", "max_temperature").collect()]

    assert old() == [(1, 10, 15.0, 2, 10.0, 20.0), (3, 11, 1.0, 1, 1.0, 1.0)] and spark.table("thinned").count() == 6
    late = readings.where("reading_id = 1").withColumn("reading_id", F.lit(8).cast("long")).withColumn("temperature", F.lit(30.0))
    retention.publish(spark.table("thinned").unionByName(retention.with_extremes(late)), "thinned", folder)
    assert retention.thin(spark, "thinned", folder)
    assert old() == [(1, 10, 20.0, 3, 10.0, 30.0), (3, 11, 1.0, 1, 1.0, 1.0)]


def test_means_without_stuck_probes(spark, root):
    results, means = outputs.restate_trusted(spark, root)
    new = {(r["location"], r["bucket_end"]): r["trusted_avg"] for r in means.collect()}
    assert new
    plain = {(r["message_id"], r["received_at"]): r for r in outputs.enrichment.enriched_frame(
        tables.messages(spark, root), tables.registry(spark, root), keep=("received_at",)).collect()}
    rows = results.results().collect()
    assert {(r["message_id"], r["received_at"]) for r in rows} == set(plain)
    for r in rows:
        before = plain[r["message_id"], r["received_at"]]
        want = new.get((r["location"], r["window_end"]), before["avg_temperature"])
        assert r[MEAN] == (None if want is None else pytest.approx(want, rel=1e-8))
        assert (r["device"], r["temperature"]) == (before["device"], before["temperature"])
    assert results.restate(means.withColumnRenamed("trusted_avg", "restated_avg")) == 0
