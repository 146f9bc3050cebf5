"""Jobs that write tables: cleaned lookup, reprocessed archive, results and their rejects."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_result
from thermolake import schemas
from thermolake.operators import cleaning, validate
from thermolake.plans import outputs
from thermolake.sources import tables

MEAN = schemas.AVG_LAST_MINUTE

# The mean over a 10-second window and the 50 seconds before it, by location.
ARCHIVE_REPROCESS_SQL = "WITH " + validate.VALID_READINGS_SQL + """,
filed AS (SELECT *, epoch_us(event_time) // 10000000 AS k FROM located)
SELECT to_timestamp(k * 10) AS window_start, "timestamp", device, temperature, location,
       CASE WHEN location IS NOT NULL THEN
         avg(temperature) OVER (PARTITION BY location ORDER BY k RANGE BETWEEN 5 PRECEDING AND CURRENT ROW)
       END AS avg_temperature_of_the_last_minute_by_location
FROM filed"""


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_results_and_rejects_add_up(spark, root):
    results, rejects = outputs.enrich_to_table(spark, root)
    assert results.schema == schemas.RESULT and not rejects.isEmpty()
    assert results.count() + rejects.count() == tables.messages(spark, root).count()
    want = duckdb_result(root, "WITH " + validate.VALID_READINGS_SQL + " SELECT message_id, event_time, received_at, value, reject_reason AS reason "
                               "FROM checked WHERE reject_reason IS NOT NULL")
    assert_same_rows(rejects, want)
    with pytest.raises(Exception, match="rejected message"):
        outputs.enrich_to_table(spark, root, strict=True)


def test_archive_gives_the_readings_back(spark, root):
    found = outputs.archive_reprocess(spark, root)
    assert found.select("uuid").distinct().count() == found.count()
    assert_same_rows(found.drop("uuid"), duckdb_result(root, ARCHIVE_REPROCESS_SQL))


def test_cleaned_lookup(spark, root):
    registry = spark.createDataFrame([
        ("thermo-1", "İzmir "), ("Thermo-2", "İzmir"), ("dev-x", "  "), ("DEV-X", "Van"), ("quiet", None)], schemas.REGISTRY)
    sent = spark.createDataFrame([("THERMO‐1 ",), ("thermo-1",), ("thermo—2",), ("Dev-x",), ("other",), ("quiet ",)], "device string")
    found = {tuple(r) for r in cleaning.cleaned_lookup(sent, registry).collect()}
    assert found == {("thermo-1", "thermo-1", "İzmir"), ("Thermo-2", "Thermo-2", "İzmir"), ("dev-x", "dev-x", None), ("DEV-X", "DEV-X", "Van"),
                     ("quiet", "quiet", None), ("THERMO‐1 ", "thermo-1", "İzmir"), ("thermo—2", "Thermo-2", "İzmir"), ("quiet ", "quiet", None)}
    lookup = outputs.registry_cleaned_lookup(spark, root)
    devices = [r[0] for r in lookup.where(F.col("device") == F.col("registry_device")).select("device").collect()]
    assert sorted(devices) == sorted(r[0] for r in tables.registry(spark, root).select("device").collect())
    assert lookup.count() > len(devices)
