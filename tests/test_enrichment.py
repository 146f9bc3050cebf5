"""The enrichment's window rule on small inputs built here, in batch and as a stream."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from thermolake import schemas
from thermolake.operators import validate
from thermolake.plans import enrichment

T0 = dt.datetime(2024, 1, 1)

# Made-up readings: a 13-step ramp from one sensor, 10 s apart.
RAMP = [(i * 10, 20210113 + i, 10 + 5 * i) for i in range(13)]
RAMP_MEANS = [10.0, 12.5, 15.0, 17.5, 20.0, 22.5, 27.5, 32.5, 37.5, 42.5, 47.5, 52.5, 57.5]


def _messages(spark, rows, multi_line=False):
    data = []
    for n, (offset, device, temperature) in enumerate(rows):
        payload = {"timestamp": 1700000000 + n, "device": device, "temperature": temperature}
        text = json.dumps(payload, indent=4) if multi_line and n % 2 else json.dumps(payload)
        when = T0 + dt.timedelta(seconds=offset)
        data.append((str(n), when, text, when))
    return spark.createDataFrame(data, schemas.MESSAGE_LOG)


def _registry(spark, extra=()):
    return spark.createDataFrame([("sensor-1", "İstanbul"), ("sensor-2", "İzmir"), *extra], schemas.REGISTRY)


def test_ramp_means(spark):
    msgs = _messages(spark, [(o, "sensor-1", t) for o, _, t in RAMP], multi_line=True)
    out = enrichment.enriched_results(msgs, _registry(spark)).orderBy("temperature").collect()
    assert [r[schemas.AVG_LAST_MINUTE] for r in out] == pytest.approx(RAMP_MEANS)
    assert len({r.uuid for r in out}) == 13


EDGES = [  # offset, device, temperature, expected mean
    (0, "sensor-1", 10, 15.0), (4.999, "sensor-3", 20, 15.0), (5, "sensor-1", 60, 30.0),
    (5, "sensor-2", -4, -4.0), (6, "sensor-9", 99, None), (59.999, "sensor-1", 30, 30.0),
    (60, "sensor-1", 90, 60.0), (200, "sensor-1", 7, 7.0),
]


def test_window_edges_and_unknown_device(spark):
    msgs = _messages(spark, [(o, d, t) for o, d, t, _ in EDGES])
    reg = _registry(spark, [("sensor-3", "İstanbul")])
    got = {r["message_id"]: r["avg_temperature"] for r in
           enrichment.enriched_frame(msgs, reg).select("message_id", "avg_temperature").collect()}
    for n, (_, _, _, want) in enumerate(EDGES):
        if want is None:
            assert got[str(n)] is None
        else:
            assert got[str(n)] == pytest.approx(want)


def test_duplicate_registry_device_fails(spark):
    msgs = _messages(spark, [(0, "sensor-1", 1.0)])
    reg = _registry(spark, [("sensor-1", "Ankara")])
    with pytest.raises(Exception):
        enrichment.enriched_results(msgs, reg).collect()


def _strict_reason(event_time, value):
    """Brute-force classification with Python's json module in strict mode."""
    if event_time is None:
        return "missing_event_time"
    if value is None:
        return "malformed"

    def no_constants(x):
        raise ValueError(x)

    try:
        doc = json.loads(value, parse_constant=no_constants)
    except (ValueError, RecursionError):
        return "malformed"
    if not isinstance(doc, dict):
        return "malformed"
    if any(doc.get(k) is None for k in ("timestamp", "device", "temperature")):
        return "missing_field"
    ts, dev, temp = doc["timestamp"], doc["device"], doc["temperature"]
    if not (type(ts) is int and -2**63 <= ts < 2**63) or type(dev) is not str \
            or type(temp) not in (int, float) or isinstance(temp, bool):
        return "wrong_type"
    return None


def test_validation_matches_strict_json(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = validate.validate_readings(spark.read.parquet(f"{root}/sensor_messages.parquet")).toPandas()
    src = spark.read.parquet(f"{root}/sensor_messages.parquet").toPandas()
    for (_, g), (_, s) in zip(got.iterrows(), src.iterrows()):
        assert g.message_id == s.message_id
        et = None if s.event_time is None or (isinstance(s.event_time, float) and math.isnan(s.event_time)) \
            or str(s.event_time) == "NaT" else s.event_time
        want = _strict_reason(et, s.value)
        assert (g.reject_reason if isinstance(g.reject_reason, str) else None) == want, (s.value, g.reject_reason)
        if want is None:
            doc = json.loads(s.value)
            assert g.device == doc["device"] and g.timestamp == doc["timestamp"]
            assert g.temperature == float(doc["temperature"])


FIXTURE_MESSAGES = [
    ('{"timestamp":1,"device":"d","temperature":10}', None),
    ('{"timestamp":1,"device":"d","temperature":1e1,"x":1}', None),
    ('{"timestamp":1,"device":"d"}', "missing_field"),
    ('{"timestamp":1,"device":null,"temperature":1}', "missing_field"),
    ('{"timestamp":"1","device":"d","temperature":1}', "wrong_type"),
    ('{"timestamp":1.5,"device":"d","temperature":1}', "wrong_type"),
    ('{"timestamp":1,"device":7,"temperature":1}', "wrong_type"),
    ('{"timestamp":1,"device":"d","temperature":"1.5"}', "wrong_type"),
    ('{"timestamp":1,"device":"d","temperature":NaN}', "malformed"),
    ("{'timestamp':1,'device':'d','temperature':1}", "malformed"),
    ('{"timestamp":1,', "malformed"),
    ('[{"timestamp":1,"device":"d","temperature":1}]', "malformed"),
    ("", "malformed"),
    ('{"timestamp":1,"device":"d","temperature":1} trailing', "malformed"),
    ('{"timestamp":1,"device":"d","temperature":1},0]', "malformed"),
    ('{"timestamp":1,"device":"d","temperature":1},0] trailing', "malformed"),
    ('{"timestamp":1,"device":"d]","temperature":1,"x":[1,2]}', None),
    ('{"timestamp":1.0,"device":"d","temperature":1}', "wrong_type"),
    ('{"timestamp":99999999999999999999,"device":"d","temperature":1}', "wrong_type"),
]


def test_reject_reasons(spark):
    data = [(str(i), T0, v, T0) for i, (v, _) in enumerate(FIXTURE_MESSAGES)] + [("null-time", None, "{}", T0)]
    df = spark.createDataFrame(data, schemas.MESSAGE_LOG)
    got = {r.message_id: r.reject_reason for r in validate.validate_readings(df).collect()}
    for i, (_, want) in enumerate(FIXTURE_MESSAGES):
        assert got[str(i)] == want
    assert got["null-time"] == "missing_event_time"


def test_backfill_replay_equals_batch(spark, data_dir):
    from thermolake.plans import ingest, outputs
    from thermolake.sources import tables
    root = f"{data_dir}/sf0.01"
    cols = ["timestamp", "device", "temperature", "location", schemas.AVG_LAST_MINUTE]
    replayed = outputs.readings_backfill_replay(spark, root).select(cols).toPandas()
    msgs = ingest.encode_json_messages(spark, root).withColumn("received_at", F.col("event_time"))
    batch = enrichment.enriched_results(msgs, tables.registry(spark, root)).select(cols).toPandas()
    key = ["timestamp", "device", "temperature"]
    a = replayed.sort_values(key + [schemas.AVG_LAST_MINUTE]).reset_index(drop=True)
    b = batch.sort_values(key + [schemas.AVG_LAST_MINUTE]).reset_index(drop=True)
    assert len(a) == len(b)
    assert (a[key] == b[key]).all().all()
    diff = (a[schemas.AVG_LAST_MINUTE] - b[schemas.AVG_LAST_MINUTE]).abs().fillna(0)
    assert diff.max() < 1e-9
    assert (a[schemas.AVG_LAST_MINUTE].isna() == b[schemas.AVG_LAST_MINUTE].isna()).all()


def test_parse_fields_match_strict_json(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    src = spark.read.parquet(f"{root}/sensor_messages.parquet")
    got = validate.parse_json_readings(src).toPandas()
    values = src.select("value").toPandas()["value"]

    def no_constants(x):
        raise ValueError(x)

    for (_, g), value in zip(got.iterrows(), values):
        try:
            doc = json.loads(value, parse_constant=no_constants) if value is not None else None
        except ValueError:
            doc = None
        doc = doc if isinstance(doc, dict) else {}
        ts, dev, temp = doc.get("timestamp"), doc.get("device"), doc.get("temperature")
        want_ts = ts if type(ts) is int and -2**63 <= ts < 2**63 else None
        want_dev = dev if type(dev) is str else None
        want_temp = float(temp) if type(temp) in (int, float) else None
        assert (None if pd_isna(g.timestamp) else int(g.timestamp)) == want_ts, value
        assert (None if pd_isna(g.device) else g.device) == want_dev, value
        assert (None if pd_isna(g.temperature) else g.temperature) == want_temp, value


def pd_isna(v):
    return v is None or (isinstance(v, float) and math.isnan(v)) or str(v) in ("<NA>", "nan", "NaT")
