"""The device registry as a lookup: checks and the device-to-location join.

The registry grows with the fleet, so it is never assumed small.  The
join is a plain equi-join: Spark broadcasts the registry when its size
estimate is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise
uses a sort-merge join, which adaptive execution can still turn into a
broadcast once the real size is measured, and whose skewed partitions
(one busy device) it splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def registry_issues(registry: DataFrame) -> DataFrame:
    """One row per registry problem: (device, issue, copies).

    ``duplicate_device`` once per device listed more than once, with its
    row count; ``null_location`` per row without a location.  No rows
    means the registry is fit for lookups.
    """
    dups = (registry.groupBy("device").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("device", F.lit("duplicate_device").alias("issue"), "copies"))
    nulls = (registry.where(F.col("location").isNull())
             .select("device", F.lit("null_location").alias("issue"), F.lit(1).cast("long").alias("copies")))
    return dups.unionByName(nulls)


def assert_registry_fit(registry: DataFrame) -> None:
    """Raise when any device is listed twice (the lookup would be ambiguous)."""
    dup = (registry.groupBy("device").count().where(F.col("count") > 1).limit(1).collect())
    if dup:
        raise ValueError(f"device registry lists device {dup[0]['device']!r} {dup[0]['count']} times")


def unique_lookup(registry: DataFrame) -> DataFrame:
    """(device, location) with one row per device; evaluation fails on a duplicate.

    The check rides inside the plan, so it costs no separate pass: the
    aggregation by device is also the shuffle a sort-merge lookup needs.
    """
    return (registry.groupBy("device")
            .agg(F.count(F.lit(1)).alias("_n"), F.first("location").alias("location"))
            .select("device",
                    F.when(F.col("_n") > 1,
                           F.raise_error(F.concat(F.lit("device registry lists a device twice: "), F.col("device"))))
                    .otherwise(F.col("location")).alias("location")))


def attach_location(readings: DataFrame, registry: DataFrame, checked: bool = True) -> DataFrame:
    """Add ``location`` by exact, case-sensitive device match; unknown devices get NULL.

    Any ``location`` column already on ``readings`` (say, copied from a
    payload) is replaced.
    """
    lookup = unique_lookup(registry) if checked else registry.select("device", "location")
    base = readings.drop("location") if "location" in readings.columns else readings
    return base.join(lookup, on="device", how="left")
