"""A landing table keeps its rows while its files are replaced and more arrive."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from thermolake import schemas
from thermolake.session import run_dir
from thermolake.streaming.compaction import LandingTable


def test_compaction_between_appends(spark):
    base = run_dir(spark, "compaction_test")
    table = LandingTable(spark, base, f"landing_{uuid.uuid4().hex}")
    table.create()
    assert table.rows().count() == 0
    day = lambda d: datetime(2026, 3, d, 12, tzinfo=timezone.utc)
    given = []

    def arrive(n, *rows):
        given.extend(rows)
        spark.createDataFrame(rows, schemas.ENVELOPE).repartition(3).write.parquet(f"{base}/input/{n}")
        table.land(spark.readStream.schema(schemas.ENVELOPE).option("recursiveFileLookup", "true").parquet(f"{base}/input"))

    def check():
        assert sorted(map(repr, table.rows().collect())) == sorted(map(repr, spark.createDataFrame(given, schemas.ENVELOPE).collect()))
        return {r["event_date"] and r["event_date"].day: r["files"] for r in table.files().collect()}

    arrive(0, ("1", day(2), "a\nb"), ("1", day(2), "a\nb"), ("2", day(2), None), ("3", None, "Ü" * 10))
    arrive(1, ("4", day(2), "c"), ("5", day(3), ""), ("6", day(3), "x" * 40))
    assert check()[2] > 1
    held = table.rows()  # a reader that began before the switch
    table.compact()
    assert check() == {None: 1, 2: 1, 3: 1} and held.count() == len(given)
    again = table.rows().inputFiles()
    table.compact()
    assert table.rows().inputFiles() == again
    arrive(2, ("7", day(2), "late"), ("1", day(2), "a\nb"))
    assert check()[2] > 1
    table.compact(file_bytes=20)
    found = check()
    assert found[None] <= 2 and found[2] == 1 and found[3] <= 3
