"""Jobs without a SQL statement, checked against plain pandas loops over
the same valid readings (taken from the DuckDB reference rules)."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from compare import duckdb_result
from thermolake.operators import validate
from thermolake.plans import arrival, sequences

LOCATED_SQL = "WITH " + validate.VALID_READINGS_SQL + " SELECT * FROM located"
ALL_SQL = "SELECT message_id, event_time, received_at FROM sensor_messages"


def _utc(s):
    s = pd.to_datetime(s)
    return s.dt.tz_convert("UTC").dt.tz_localize(None) if s.dt.tz is not None else s


@pytest.fixture(scope="module")
def located(data_dir):
    df = duckdb_result(f"{data_dir}/sf0.01", LOCATED_SQL)
    for c in ("event_time", "received_at"):
        df[c] = _utc(df[c])
    return df


@pytest.fixture(scope="module")
def distinct(located):
    d = located.drop_duplicates("message_id").sort_values(["device", "event_time", "message_id"])
    return d.reset_index(drop=True)


def _watermarks(data_dir):
    msgs = duckdb_result(f"{data_dir}/sf0.01", ALL_SQL)
    for c in ("event_time", "received_at"):
        msgs[c] = _utc(msgs[c])
    msgs["batch"] = msgs.received_at.dt.floor("min")
    marks, seen = {}, None
    for batch, rows in msgs.sort_values("batch").groupby("batch", sort=True):
        marks[batch] = None if seen is None else seen - pd.Timedelta(seconds=5)
        m = rows.event_time.max()
        if pd.notna(m):
            seen = m if seen is None else max(seen, m)
    return marks


def test_late_readings_match_micro_batch_loop(spark, data_dir, located):
    marks = _watermarks(data_dir)
    df = located.copy()
    df["wm"] = df.received_at.dt.floor("min").map(marks)
    df["E"] = df.event_time.dt.floor("5s") + pd.Timedelta(seconds=5)
    late = df[df.wm.notna() & (df.wm >= df.E)]
    got = arrival.stream_late_readings(spark, f"{data_dir}/sf0.01").toPandas()
    assert sorted(got.message_id) == sorted(late.message_id)
    # Frozen mean of one late row, recomputed by hand.
    on_loc = df[df.location.notna()]
    for _, row in late[late.location.notna()].head(20).iterrows():
        E = row.E
        win = on_loc[(on_loc.location == row.location) & (on_loc.event_time >= E - pd.Timedelta(seconds=60))
                     & (on_loc.event_time < E) & (on_loc.wm.isna() | (on_loc.wm < E))]
        want = win.temperature.mean() if len(win) else None
        have = got[got.message_id == row.message_id].frozen_avg.iloc[0]
        if want is None:
            assert pd.isna(have)
        else:
            assert have == pytest.approx(want)


def test_spikes_gaps_and_runs(spark, data_dir, distinct):
    root = f"{data_dir}/sf0.01"
    d = distinct.copy()
    d["prev_t"] = d.groupby("device").temperature.shift()
    d["prev_e"] = d.groupby("device").event_time.shift()
    spikes = d[(d.temperature - d.prev_t).abs() > 20]
    got = sequences.temperature_spikes(spark, root).toPandas()
    assert sorted(got.message_id) == sorted(spikes.message_id)
    gaps = d[(d.event_time - d.prev_e).dt.total_seconds() > 600]
    assert sequences.device_reporting_gaps(spark, root).count() == len(gaps)
    new_session = d.prev_e.isna() | ((d.event_time - d.prev_e).dt.total_seconds() >= 300)
    assert sequences.device_sessions(spark, root).count() == int(new_session.sum())
    new_run = d.prev_t.isna() | (d.temperature != d.prev_t)
    run_len = d.groupby(new_run.cumsum()).size()
    assert sequences.stuck_sensors(spark, root).count() == int((run_len >= 20).sum())


def test_ewma_matches_loop(spark, data_dir, distinct):
    got = sequences.device_ewma_temperature(spark, f"{data_dir}/sf0.01").toPandas().set_index("message_id")
    want = {}
    for _, rows in distinct.groupby("device"):
        state = None
        for mid, x in zip(rows.message_id, rows.temperature):
            state = x if state is None else 0.1 * x + 0.9 * state
            want[mid] = state
    assert len(got) == len(want)
    diff = np.array([abs(got.loc[m, "ewma"] - v) for m, v in want.items()])
    assert diff.max() < 1e-9


def test_readings_quality_report(spark, data_dir):
    from thermolake.plans import quality
    root = f"{data_dir}/sf0.01"
    counts = duckdb_result(root, """
        SELECT count(*) FILTER (WHERE event_time IS NULL) AS null_event_time,
               count(*) FILTER (WHERE device IS NULL) AS null_device,
               count(*) FILTER (WHERE temperature IS NULL) AS null_temperature,
               count(*) FILTER (WHERE isnan(temperature)) AS nan_temperature,
               count(*) - (SELECT count(*) FROM (SELECT DISTINCT device, event_time, "timestamp",
                                                   temperature FROM sensor_readings)) AS repeated_reading
        FROM sensor_readings""").iloc[0].to_dict()
    r = duckdb_result(root, "SELECT reading_id, event_time FROM sensor_readings ORDER BY reading_id")
    r["event_time"] = _utc(r["event_time"])
    prev_max = r.event_time.cummax().shift()
    counts["late_load"] = int((r.event_time < prev_max - pd.Timedelta(minutes=10)).sum())
    want = {k: int(v) for k, v in counts.items()}
    got = {row.issue: row.rows for row in quality.readings_quality_report(spark, root).collect()}
    assert got == want, (got, want)
