"""Results tables in the session catalog, stored as Parquet in a given folder.

Tables are external (``LOCATION``) so their files live in shared storage
chosen by the caller, never in a machine-local warehouse.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from thermolake.plans.enrichment import conform


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_if_missing(spark: SparkSession, name: str, schema: StructType, location: str, partitions: tuple[str, ...] = ()) -> None:
    """Create table ``name`` with ``schema`` at ``location``, partitioned by its columns ``partitions``, unless it exists."""
    parted = f" PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet{parted} LOCATION '{location}'")


def append(df: DataFrame, name: str, schema: StructType, location: str, attempts: int = 3,
           backoff_seconds: float = 2.0) -> None:
    """Create the table if missing, then append ``df`` conformed to ``schema``.

    Existing files are never rewritten.  A failed append is retried up
    to ``attempts`` times in all, then the error is raised; Spark's file
    commit protocol publishes a write's files only when it succeeds.
    """
    spark = df.sparkSession
    create_if_missing(spark, name, schema, location)
    rows = conform(df, schema)
    for attempt in range(1, attempts + 1):
        try:
            rows.write.insertInto(name)
            return
        except Exception:
            if attempt == attempts:
                raise
            time.sleep(backoff_seconds * attempt)


def recreate(spark: SparkSession, name: str, schema: StructType, location: str) -> None:
    """Drop ``name`` if present and create it empty with ``schema`` at a new ``location``.

    ``location`` must be a folder the previous table did not use, so no
    earlier row can survive the refresh.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet LOCATION '{location}'")


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions present in ``df``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def replace_partitions(df: DataFrame, name: str) -> None:
    """Replace the partitions of table ``name`` that ``df`` has rows for; all others stay.

    ``df`` must not read the table, and has its columns in table order.
    """
    mode, spark = "spark.sql.sources.partitionOverwriteMode", df.sparkSession
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        df.write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(mode, before)
