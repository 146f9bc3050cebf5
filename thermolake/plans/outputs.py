"""Jobs that write: results tables, partitioned folders, archives, trace
logs and the streaming landings.  Each writes under a fresh folder below
the session's shared folder (``spark.checkpoint.dir``) and returns what
it wrote, read back."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from thermolake import schemas
from thermolake.functions.ids import random_uuid, uuid_from_text
from thermolake.functions.time import utc_date
from thermolake.operators import cleaning, lookup, validate, windows
from thermolake.plans import enrichment, ingest, sequences
from thermolake.session import run_dir, stored, tasks_for
from thermolake.sinks import archive, retention, tables as sink_tables, trace
from thermolake.sources import tables
from thermolake.streaming import enrichment as live, landing, runner, sources
from thermolake.streaming.results import LiveResults

ARCHIVE_WINDOW = 10
ARCHIVE_SHARDS = 1
ARCHIVE_PREFIX = "raw"


def _table_name(job: str) -> str:
    return f"{job}_{uuid.uuid4().hex[:12]}"


def registry_cleaned_lookup(spark: SparkSession, root: str) -> DataFrame:
    """A lookup table with clean place names that also knows misspelt devices; the enrichment can use it as its registry."""
    registry = tables.registry(spark, root)
    lookup.assert_registry_fit(registry)
    found = cleaning.cleaned_lookup(validate.valid_readings(tables.messages(spark, root)), registry)
    return stored(found, run_dir(spark, "lookup"))


def archive_reprocess(spark: SparkSession, root: str) -> DataFrame:
    """Archive the raw messages, then rebuild the enriched readings from the archive's texts and the registry alone."""
    path, base, registry = run_dir(spark, "archive"), run_dir(spark, "reprocessed"), tables.registry(spark, root)
    lookup.assert_registry_fit(registry)
    archive.write_archive(archive.assign_windows(tables.messages(spark, root), ARCHIVE_WINDOW, ARCHIVE_SHARDS), path)
    # A text's time is known to its window only.
    texts = archive.read_archive(spark, path).select(
        F.lit(None).cast("string").alias("message_id"), archive.window_start().alias("event_time"), "value")
    checked = stored(validate.validate_readings(texts, keep=("value",)), f"{base}/checked")
    checked.where(F.col(validate.REASON).isNotNull()).select("value", F.col(validate.REASON).alias("reason")).write.parquet(f"{base}/rejects")
    located = lookup.attach_location(checked.where(F.col(validate.REASON).isNull()), registry)
    rows = windows.with_window_mean(located, 60, ARCHIVE_WINDOW, mean_col=schemas.AVG_LAST_MINUTE).withColumn(schemas.UUID, random_uuid())
    schema = StructType([*schemas.RESULT.fields, StructField("window_start", TimestampType())])
    name = _table_name("reprocessed")
    sink_tables.append(rows.withColumnRenamed("event_time", "window_start"), name, schema, f"{base}/results")
    return spark.table(name)


def sink_table_append(spark: SparkSession, root: str) -> DataFrame:
    """Enrich the stored messages and append them to a new results table; return the table."""
    folder = run_dir(spark, "results")
    name = _table_name("results")
    sink_tables.append(enrichment.enriched_readings(spark, root), name, schemas.RESULT, folder)
    return spark.table(name)


def enriched_readings_batch(spark: SparkSession, root: str) -> DataFrame:
    """The batch enrichment job: parse the log once, keep the rejects, enrich, append; return the results table."""
    return enrich_to_table(spark, root)[0]


def enrich_to_table(spark: SparkSession, root: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """(results, rejects): the enriched readings in a new results table, and the rejected messages with their reason.

    ``strict`` makes the job fail on the first rejected message instead.
    """
    registry, base = tables.registry(spark, root), run_dir(spark, "enriched")
    lookup.assert_registry_fit(registry)
    checked = validate.validate_readings(tables.messages(spark, root), keep=("received_at", "value"))
    if strict:
        checked = validate.fail_on_reject(checked)
    reason = F.col(validate.REASON)
    # Stored once, the parsed messages serve the rows, the means and the rejects.
    checked = stored(checked.withColumn("value", F.when(reason.isNotNull(), F.col("value"))), f"{base}/checked")
    located = lookup.attach_location(checked.where(reason.isNull()), registry)
    name = _table_name("results")
    sink_tables.append(enrichment.to_results(windows.with_window_mean(located)), name, schemas.RESULT, f"{base}/results")
    rejects = checked.where(reason.isNotNull()).select("message_id", "event_time", "received_at", "value", reason.alias("reason"))
    return spark.table(name), stored(rejects, f"{base}/rejects")


def results_table_recreate(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of a results table with the text ``timestamp`` schema, loaded from the enrichment."""
    base = run_dir(spark, "results_recreated")
    name = _table_name("results_recreated")
    sink_tables.recreate(spark, name, schemas.RECREATED_RESULT, f"{base}/v1")
    sink_tables.append(enrichment.enriched_readings(spark, root), name, schemas.RECREATED_RESULT, f"{base}/v1")
    return spark.table(name)


def enriched_results_partitioned(spark: SparkSession, root: str) -> DataFrame:
    """Enriched readings written to a folder partitioned by UTC event date; the folder read back."""
    path = run_dir(spark, "results_by_date")
    wide = enrichment.enriched_frame(tables.messages(spark, root), tables.registry(spark, root))
    dated = (wide.withColumnRenamed("avg_temperature", schemas.AVG_LAST_MINUTE)
             .withColumn(schemas.UUID, random_uuid())
             .withColumn("event_date", utc_date("event_time")))
    cols = [f.name for f in schemas.RESULT.fields] + ["event_date"]
    sink_tables.overwrite_partitions(dated.select(*cols), path, "event_date")
    return spark.read.parquet(path).select(*cols)


def window_file_manifest(spark: SparkSession, root: str, window_seconds: float = ARCHIVE_WINDOW,
                         num_shards: int = ARCHIVE_SHARDS, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """Archive file labels per window and shard with the rows each file would hold."""
    windowed = archive.assign_windows(tables.messages(spark, root), window_seconds, num_shards)
    return archive.manifest(windowed, prefix, num_shards)


def _archive(spark: SparkSession, windowed: DataFrame, job: str, prefix: str, num_shards: int) -> DataFrame:
    path = run_dir(spark, job)
    archive.write_archive(windowed, path)
    return archive.written_manifest(windowed, path, prefix, num_shards)


def raw_message_archive(spark: SparkSession, root: str, window_seconds: float = ARCHIVE_WINDOW,
                        num_shards: int = ARCHIVE_SHARDS, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """Write raw message text as one file per window and shard; return the manifest of written files."""
    windowed = archive.assign_windows(tables.messages(spark, root), window_seconds, num_shards)
    return _archive(spark, windowed, "archive", prefix, num_shards)


def trace_tap_log(spark: SparkSession, root: str) -> DataFrame:
    """Write one trace line per enriched reading; return (uuid, event_time, line)."""
    path = run_dir(spark, "trace")
    wide = enrichment.enriched_frame(tables.messages(spark, root), tables.registry(spark, root))
    rows = (wide.withColumnRenamed("avg_temperature", schemas.AVG_LAST_MINUTE)
            .withColumn(schemas.UUID, random_uuid()))
    cols = [f.name for f in schemas.RESULT.fields] + ["event_time"]
    # Stage the enriched rows once: ids are random, so lines and rows must come from one evaluation.
    rows.select(*cols).write.parquet(f"{path}/rows")
    staged = spark.read.parquet(f"{path}/rows")
    trace.write_trace(staged, f"{path}/lines")
    return staged.select("uuid", "event_time", trace.trace_line().alias("line"))


def readings_retention_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Keep the newest day of the stored readings in full, and older ones as hourly summaries per device; return the table."""
    folder, name = run_dir(spark, "retention"), _table_name("readings")
    retention.publish(retention.with_extremes(tables.stored_readings(spark, root)), name, folder)
    retention.thin(spark, name, folder)
    return spark.table(name)


def history_live_cutover(spark: SparkSession, root: str) -> DataFrame:
    """One new results table for the stored readings and the live log; return it."""
    name, folder = _table_name("joined"), run_dir(spark, "cutover")
    cut_over(spark, root, name, folder)
    return spark.table(name)


def cut_over(spark: SparkSession, root: str, name: str, folder: str) -> DataFrame:
    """Append to the table ``name`` what it lacks of the stored and the live readings; return what was left out, with the reason.

    A stored reading that also came live counts once, as live.  Means cover both
    sources.  Ids follow from the rows, so a second run adds nothing.
    """
    registry, work = tables.registry(spark, root), f"{folder}/{uuid.uuid4().hex}"
    lookup.assert_registry_fit(registry)
    fields, reason = ["event_time", "timestamp", "device", "temperature"], F.col(validate.REASON)
    checked = stored(validate.validate_readings(tables.messages(spark, root), keep=("received_at",)), f"{work}/checked")
    # Exact copies of a delivery are told apart by number.
    copy = F.row_number().over(Window.partitionBy("message_id", "received_at").orderBy(*fields))
    sent = checked.where(reason.isNull()).select(
        F.lit("live").alias("source"), F.concat_ws("|", "message_id", F.unix_micros("received_at"), copy).alias("key"), *fields)
    also_live = sent.select(*fields).distinct().withColumn("live", F.lit(True))
    unusable = (F.when(F.col("timestamp").isNull(), "missing_timestamp").when(F.col("live"), "delivered_live"))
    history = stored(tables.stored_readings(spark, root).join(also_live, fields, "left").select(
        F.lit("stored").alias("source"), F.col("reading_id").cast("string").alias("key"), *fields,
        F.coalesce(ingest.unsendable(), unusable).alias(validate.REASON)), f"{work}/history")
    rows = lookup.attach_location(sent.unionByName(history.where(reason.isNull()).drop(validate.REASON)), registry)
    sink_tables.create_if_missing(spark, name, schemas.JOINED_RESULT, f"{folder}/results")
    # Ids follow after the means, so that the rows are narrow while they move.
    known = stored(spark.table(name).select(schemas.UUID), f"{work}/known")
    missing = (windows.with_window_mean(rows, mean_col=schemas.AVG_LAST_MINUTE)
               .withColumn(schemas.UUID, uuid_from_text(F.concat_ws("|", "source", "key"))).join(known, schemas.UUID, "left_anti"))
    sink_tables.append(missing, name, schemas.JOINED_RESULT, f"{folder}/results")
    rejects = checked.select(F.lit("live").alias("source"), F.col("message_id").alias("key"), reason)
    return rejects.unionByName(history.select("source", "key", reason)).where(reason.isNotNull())


def stuck_probe_means_restatement(spark: SparkSession, root: str, min_run: int = 20) -> DataFrame:
    """Buckets whose last-minute mean includes readings of stuck probes; the results table gets the means without them."""
    return restate_trusted(spark, root, min_run)[1]


def restate_trusted(spark: SparkSession, root: str, min_run: int = 20) -> tuple[LiveResults, DataFrame]:
    """(results table, restated means): the enrichment of the whole log, without stuck probes' readings in its means."""
    registry, base = tables.registry(spark, root), run_dir(spark, "trusted")
    readings = stored(lookup.attach_location(validate.valid_readings(tables.messages(spark, root), keep=("received_at",)), registry), f"{base}/located")
    results = LiveResults(spark, base, _table_name("trusted"))
    results.create(registry)
    results.load(windows.with_window_mean(readings, mean_col=schemas.AVG_LAST_MINUTE).withColumn(schemas.UUID, random_uuid()))
    tasks = tasks_for(readings)
    delivered = stored(sequences.first_deliveries(readings, tasks), f"{base}/delivered")
    stuck = sequences.stuck_messages(delivered, min_run, tasks).withColumn("stuck", F.lit(True))
    rows = readings.join(stuck, "message_id", "left").withColumn("stuck", F.coalesce("stuck", F.lit(False)))
    parts = windows.expand_partials(windows.slide_partials(windows.with_bucket_end(rows), extra_keys=("stuck",)))
    total = lambda name, when: F.sum(F.when(when, F.col(name)))
    own, trusted = F.col("bucket_end") == F.col("window_end"), ~F.col("stuck")
    means = (parts.groupBy("location", F.col("window_end").alias("bucket_end"))
             .agg(total("readings", own).alias("result_rows"), total("readings", F.col("stuck")).alias("stuck_rows"),
                  (F.sum("temp_sum") / F.sum("readings")).alias("published_avg"),
                  (total("temp_sum", trusted) / total("readings", trusted)).alias("trusted_avg"))
             .where("result_rows > 0 AND stuck_rows > 0"))
    means = stored(means, f"{base}/means")
    results.restate(means.withColumnRenamed("trusted_avg", "restated_avg"))
    return results, means


# Streaming jobs --------------------------------------------------------

def _message_stream(spark: SparkSession, root: str, files_per_batch: int) -> DataFrame:
    # As a pattern, the path may also be a single file; a plain stream path must be a folder.
    return sources.message_stream(spark, tables.table_path(root, f"{{{tables.MESSAGES}}}"), files_per_batch)


def source_message_stream(spark: SparkSession, root: str, files_per_batch: int = sources.FILES_PER_BATCH) -> DataFrame:
    """Land the message stream unparsed; return the landing table."""
    base = run_dir(spark, "landing")
    runner.run_available(landing.land_messages(_message_stream(spark, root, files_per_batch), f"{base}/table", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/table")


def rejects_quarantine_stream(spark: SparkSession, root: str, files_per_batch: int = sources.FILES_PER_BATCH) -> DataFrame:
    """Stream rejected messages with their reason into a quarantine table; return it."""
    base = run_dir(spark, "quarantine")
    runner.run_available(landing.quarantine_rejects(_message_stream(spark, root, files_per_batch), f"{base}/table",
                                                    f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/table").select("message_id", "event_time", "received_at", "value", "reason")


def dedup_messages_stream(spark: SparkSession, root: str, files_per_batch: int = sources.FILES_PER_BATCH) -> DataFrame:
    """Stream messages with redeliveries dropped; return the de-duplicated table."""
    base = run_dir(spark, "dedup")
    runner.run_available(landing.dedup_messages(_message_stream(spark, root, files_per_batch), f"{base}/table", f"{base}/checkpoint"))
    return landing.read_dedup(spark, f"{base}/table")


def device_latest_state_upsert(spark: SparkSession, root: str, files_per_batch: int = sources.FILES_PER_BATCH) -> DataFrame:
    """Stream messages into a per-device current-state table; return its latest version."""
    base = run_dir(spark, "device_state")
    writer = landing.upsert_latest_state(_message_stream(spark, root, files_per_batch), tables.registry(spark, root),
                                         f"{base}/table", f"{base}/checkpoint")
    runner.run_available(writer)
    return landing.read_latest_state(spark, f"{base}/table")


def readings_backfill_replay(spark: SparkSession, root: str, hours: int = 24) -> DataFrame:
    """Replay stored readings as timed messages through the live enrichment; return the results.

    The readings are delivered in order of time, ``hours`` of them in each
    run of the query, which resumes from its checkpoint.  So no reading is
    late, and only one such stretch is in the query's state at once.  Then two
    far-future marker messages (rejected as malformed, never written) are
    delivered in two further runs: the first moves the watermark past every
    window, the second lets the query close them.  Unsendable readings go
    to a rejects folder.
    """
    base = run_dir(spark, "replay")
    ingest.replay_rejects(tables.stored_readings(spark, root)).write.parquet(f"{base}/rejects")
    stretch = F.floor(F.unix_micros("event_time") / F.lit(hours * 3_600_000_000)).cast("long")
    # Stored by stretch, so that each delivery reads its own rows only.
    messages = ingest.encode_json_messages(spark, root).withColumn("received_at", F.col("event_time"))
    messages.withColumn("stretch", stretch).write.partitionBy("stretch").parquet(f"{base}/messages")
    staged = spark.read.schema(StructType([*messages.schema.fields, StructField("stretch", LongType())])).parquet(f"{base}/messages")
    registry = tables.registry(spark, root)

    def deliver(rows: DataFrame, name: str) -> None:
        rows.write.parquet(f"{base}/input/part={name}")
        stream = (spark.readStream.schema(schemas.MESSAGE_LOG).option("recursiveFileLookup", "true")
                  .parquet(f"{base}/input"))
        results = live.enrich_stream(stream, registry)
        runner.run_available(live.write_results(results, f"{base}/results", f"{base}/checkpoint"))

    for row in staged.select("stretch").distinct().sort("stretch").toLocalIterator():
        deliver(staged.where(F.col("stretch") == row["stretch"]).drop("stretch"), str(row["stretch"]))
    far = spark.sql("SELECT CAST(NULL AS STRING) AS message_id, TIMESTAMP'9999-01-01 00:00:00' AS event_time, "
                    "CAST(NULL AS STRING) AS value, TIMESTAMP'9999-01-01 00:00:00' AS received_at")
    for marker in ("end-1", "end-2"):
        deliver(far.coalesce(1), marker)
    return spark.read.schema(schemas.RESULT).parquet(f"{base}/results")


# DuckDB references for the tables that streams leave behind.
SOURCE_MESSAGE_STREAM_SQL = "SELECT message_id, event_time, value FROM sensor_messages"

REJECTS_QUARANTINE_STREAM_SQL = "WITH " + validate.VALID_READINGS_SQL + """
SELECT message_id, event_time, received_at, value, reject_reason AS reason FROM checked WHERE reject_reason IS NOT NULL"""

DEDUP_MESSAGES_STREAM_SQL = """
SELECT DISTINCT ON (message_id) message_id, event_time, received_at, value FROM sensor_messages ORDER BY message_id, received_at"""

WINDOW_FILE_MANIFEST_SQL = """
WITH w AS (SELECT to_timestamp(epoch_us(event_time) // 10000000 * 10) AS window_start, count(*) AS messages
           FROM sensor_messages WHERE event_time IS NOT NULL AND value IS NOT NULL GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, 0::INTEGER AS shard, messages,
       strftime(window_start, 'raw-%H:%M:%S-') || strftime(window_start + INTERVAL 10 SECOND, '%H:%M:%S-0-of-1') AS label
FROM w"""

READINGS_RETENTION_TIERS_SQL = """
WITH marked AS (
  SELECT *, coalesce(event_time::DATE < (SELECT max(event_time)::DATE FROM sensor_readings) AND device IS NOT NULL AND isfinite(temperature), false) AS old
  FROM sensor_readings
)
SELECT reading_id, event_time, "timestamp", device, temperature, 1 AS readings, temperature AS min_temperature, temperature AS max_temperature
FROM marked WHERE NOT old
UNION ALL
SELECT min(reading_id), time_bucket(INTERVAL 1 HOUR, event_time) AS hour, NULL, device, avg(temperature), count(*), min(temperature), max(temperature)
FROM marked WHERE old GROUP BY device, hour"""

HISTORY_LIVE_CUTOVER_SQL = "WITH " + validate.VALID_READINGS_SQL + """,
both_sources AS (
  SELECT 'live' AS source, event_time, "timestamp", device, temperature FROM valid_readings
  UNION ALL
  SELECT 'stored', event_time, "timestamp", device, temperature
  FROM sensor_readings ANTI JOIN valid_readings USING (event_time, "timestamp", device, temperature)
  WHERE event_time IS NOT NULL AND "timestamp" IS NOT NULL AND device IS NOT NULL AND isfinite(temperature)
),
b AS (SELECT s.*, location, epoch_us(event_time) // 5000000 AS k FROM both_sources s LEFT JOIN device_locations USING (device))
SELECT source, event_time, "timestamp", device, temperature, location, CASE WHEN location IS NOT NULL THEN
         avg(temperature) OVER (PARTITION BY location ORDER BY k RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
       END AS avg_temperature_of_the_last_minute_by_location
FROM b"""

STUCK_PROBE_MEANS_RESTATEMENT_SQL = "WITH " + validate.VALID_READINGS_SQL + """,
first AS (SELECT DISTINCT ON (message_id) * FROM valid_readings ORDER BY message_id, received_at),
steps AS (SELECT *, coalesce(temperature = lag(temperature) OVER own, false) AS same FROM first WINDOW own AS (PARTITION BY device ORDER BY event_time, message_id)),
runs AS (SELECT *, count(*) FILTER (NOT same) OVER (PARTITION BY device ORDER BY event_time, message_id) AS nr FROM steps),
stuck AS (SELECT message_id FROM runs QUALIFY count(*) OVER (PARTITION BY device, nr) >= 20),
spread AS (
  SELECT location, temperature, k = 0 AS own, message_id IN (FROM stuck) AS stuck, to_timestamp((epoch_us(event_time) // 5000000 + 1 + k) * 5) AS bucket_end
  FROM located, range(12) AS r(k) WHERE location IS NOT NULL
)
SELECT location, bucket_end, count(*) FILTER (own) AS result_rows, count(*) FILTER (stuck) AS stuck_rows,
       avg(temperature) AS published_avg, avg(temperature) FILTER (NOT stuck) AS trusted_avg
FROM spread GROUP BY ALL HAVING result_rows > 0 AND stuck_rows > 0"""
