"""Session helpers: the settings the jobs rely on and the shared work folder.

Jobs never pick a machine-local folder.  Anything they persist (tables,
checkpoints, archives) goes under the folder named by
``spark.checkpoint.dir``, which on a cluster points at shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that make the plans behave as designed at scale: adaptive
# execution re-plans joins from measured sizes and splits skewed
# partitions; UTC keeps every day and hour boundary in UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "thermolake",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for persisted job state, from ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions expose no SparkContext
            folder = None
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder that every "
            "executor can reach before running jobs that persist data")
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/thermolake/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder in shared storage and read it back, which ends its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Rows that one task sorts or gathers, where a job names its number of tasks.
TASK_ROWS = 50_000


def tasks_for(table: DataFrame) -> int:
    """How many tasks the rows of a stored table need, so that each task's memory stays the same as the table grows.

    Adaptive execution sizes tasks by their compressed bytes.  Readings compress so
    well that such a task can need a hundred times as much memory.
    """
    return table.count() // TASK_ROWS + 1
