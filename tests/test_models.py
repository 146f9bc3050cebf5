"""Laws of the learned models."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from thermolake.plans import models, summaries


def _devices(spark, points):
    rows = [(f"d{i}", *map(float, p)) for i, p in enumerate(points)]
    return spark.createDataFrame(rows, "device string, " + ", ".join(f"z_{c} double" for c in models.FEATURES))


def test_an_emptied_cluster_gets_devices_again(spark):
    z = _devices(spark, [(0, 0, 0), (0, 1, 0), (10, 0, 0), (10, 1, 0), (50, 0, 0)])
    rows = models.refine_clusters(z, [[0, 0, 0], [9, 0, 0], [900, 0, 0]]).collect()
    clusters = {}
    for r in rows:
        clusters.setdefault(r["cluster"], []).append(tuple(r[f"z_{c}"] for c in models.FEATURES))
    assert set(clusters) == {0, 1, 2}
    means = {k: [sum(x) / len(v) for x in zip(*v)] for k, v in clusters.items()}
    gap = lambda p, m: sum((a - b) ** 2 for a, b in zip(p, m))
    assert all(gap(p, means[k]) <= min(gap(p, m) for m in means.values()) + 1e-9 for k, v in clusters.items() for p in v)


def test_equal_devices_and_missing_convergence(spark):
    assert models.refine_clusters(_devices(spark, [(1, 1, 1)] * 3), [[0, 0, 0], [5, 5, 5]]).count() == 3
    with pytest.raises(RuntimeError):
        models.refine_clusters(_devices(spark, [(0, 0, 0), (9, 0, 0)]), [[1, 0, 0], [2, 0, 0]], max_refinements=1)


def test_clusters_are_made_from_stored_features(spark, tmp_path, monkeypatch):
    """The result must not lead back to the messages, or they are parsed again."""
    rows = [(f"d{i}", float(i // 5 * 10 + i % 5), 1.0 + i % 2, None if i == 3 else 0.1 * i) for i in range(20)]
    spark.createDataFrame(rows, "device string, mean_temperature double, stddev_temperature double, slope_per_hour double").write.parquet(f"{tmp_path}/source")
    monkeypatch.setattr(models, "device_features", lambda spark, root: spark.read.parquet(f"{root}/source"))
    found = models.device_profile_clusters(spark, str(tmp_path))
    assert found.inputFiles() and not any(str(tmp_path / "source") in f for f in found.inputFiles())
    assert {(r["device"], r["mean_temperature"], r["slope_per_hour"]) for r in found.collect()} == {(d, m, s) for d, m, _, s in rows}
    assert {r["cluster"] for r in found.collect()} == {0, 1, 2, 3}


def test_forecast_hours_do_not_depend_on_volume(spark):
    at = lambda h, m, s=0: datetime.datetime(2026, 3, 2, h, m, s, tzinfo=datetime.timezone.utc)
    rows = [(at(9, 5),)] * 5000 + [(at(15, 1),), (at(16, 0, 20),)]  # the last one was republished after the span's end
    found = models.forecast_hours(spark.createDataFrame(rows, "event_time timestamp"), 3)
    assert [h.astimezone(datetime.timezone.utc).hour for h in found] == [13, 14, 15]


START = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)


def _readings(spark, means):
    """Two readings around each (location, hour) mean."""
    rows = [(place, START + datetime.timedelta(hours=hour, minutes=m), mean + d)
            for (place, hour), mean in means.items() for m, d in ((5, -1.0), (50, 1.0))]
    return spark.createDataFrame(rows, "location string, event_time timestamp, temperature double")


def _errors(spark, means):
    hours = lambda at: round((at.astimezone(datetime.timezone.utc) - START).total_seconds() / 3600)
    return {(r["location"], hours(r["origin"]), r["horizon"]): r for r in models.forecast_errors(_readings(spark, means)).collect()}


def test_backtest_covers_every_origin_and_uses_no_later_reading(spark):
    means = {(place, h): level + 5.0 * (h % 24 > 11) + h * 0.01
             for place, level, begin in (("a", 10.0, 0), ("b", 20.0, 7)) for h in range(begin, 60) if h % 13}
    means[None, 3] = 99.0  # readings of unknown places take no part
    found = _errors(spark, means)
    first = {"a": 1, "b": 7}
    expected = {(place, h - k + 1, k) for place, h in means if place for k in range(1, 7) if h - k + 1 >= first[place] + 24}
    assert set(found) == expected
    for (place, origin, k), r in found.items():
        assert r["readings"] == 2 and r["actual_temperature"] == pytest.approx(means[place, origin + k - 1])
        assert r["error"] == pytest.approx(r["forecast_temperature"] - r["actual_temperature"])
        same = [abs(x["error"]) for (p, _, j), x in found.items() if (p, j) == (place, k)]
        assert r["horizon_mae"] == pytest.approx(sum(same) / len(same))
    later = _errors(spark, {key: mean + 50.0 * (key[1] >= 45) for key, mean in means.items()})
    for key, r in found.items():
        if key[1] <= 45:
            assert later[key]["forecast_temperature"] == pytest.approx(r["forecast_temperature"])
    assert _errors(spark, {(None, 0): 1.0}) == {}


def test_backtest_beats_simple_forecasts(spark, data_dir):
    """The mean error stays within 1.1 times that of the last hour's mean and of the mean so far."""
    rows = summaries.located(spark, f"{data_dir}/sf0.01").where("location is not null").select("location", "event_time", "temperature")
    hourly = {}
    for r in rows.groupBy("location", F.floor(F.unix_timestamp("event_time") / 3600).alias("h")).agg(F.avg("temperature").alias("m")).collect():
        hourly.setdefault(r["location"], {})[r["h"]] = r["m"]
    own, last, mean = [], [], []
    for r in models.forecast_errors(rows).where("readings >= 30").collect():
        origin = int(r["origin"].timestamp()) // 3600
        before = {h: m for h, m in hourly[r["location"]].items() if h < origin}
        own.append(abs(r["error"]))
        last.append(abs(before[max(before)] - r["actual_temperature"]))
        mean.append(abs(sum(before.values()) / len(before) - r["actual_temperature"]))
    assert sum(own) <= 1.1 * min(sum(last), sum(mean))
