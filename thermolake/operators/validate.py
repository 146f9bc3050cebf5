"""Parsing and validation of message envelopes.

Input: any DataFrame with ``message_id``, ``event_time`` and ``value``
(other columns pass through).  These operators are stateless and work
on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.functions import payload

REASON = "reject_reason"


def select_where(df: DataFrame, condition: str, columns: list) -> DataFrame:
    """``df.where(condition).select(columns)`` that evaluates each expression once.

    A plain ``where`` on a parsed column is pushed below the projection
    that parses the payload, and Catalyst then inlines the parse into
    every reference, parsing each message many times.  Filtering through
    a generator (``inline`` of a one-row or NULL array) is a barrier the
    optimizer does not push through, so the payload is parsed once.
    """
    packed = F.struct(*[F.col(c) if isinstance(c, str) else c for c in columns])
    return df.select(F.inline(F.when(F.col(condition), F.array(packed))))


def _typed(df: DataFrame) -> DataFrame:
    parsed = payload.with_parsed_payload(df)
    return (parsed
            .withColumn("timestamp", payload.typed_field("timestamp"))
            .withColumn("device", payload.typed_field("device"))
            .withColumn("temperature", payload.typed_field("temperature"))
            .withColumn(REASON, payload.reject_reason()))


def parse_json_readings(messages: DataFrame) -> DataFrame:
    """Typed payload fields per message; a field is NULL when absent or of the wrong JSON type."""
    out = _typed(messages)
    return out.select("message_id", "event_time", "timestamp", "device", "temperature")


def validate_readings(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every message with its reject reason; typed fields only for valid rows.

    ``keep`` names extra input columns to carry along (e.g. ``received_at``).
    """
    out = _typed(messages)
    valid = F.col(REASON).isNull()
    return out.select(
        "message_id", "event_time",
        *[F.col(c) for c in keep],
        *[F.when(valid, F.col(c)).alias(c) for c in ("timestamp", "device", "temperature")],
        REASON)


def valid_readings(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Only the valid readings: message_id, event_time, timestamp, device, temperature (+ ``keep``)."""
    out = _typed(messages).withColumn("_tl_ok", F.col(REASON).isNull())
    return select_where(out, "_tl_ok", ["message_id", "event_time", *keep, "timestamp", "device", "temperature"])


def rejected_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rejected envelopes, unchanged, with their reason in ``reason``."""
    out = _typed(messages).withColumn("_tl_bad", F.col(REASON).isNotNull())
    cols = [c for c in messages.columns] + [c for c in keep if c not in messages.columns]
    return select_where(out, "_tl_bad", [*cols, F.col(REASON).alias("reason")])


def fail_on_reject(validated: DataFrame) -> DataFrame:
    """Strict mode: evaluating the result raises on the first rejected message."""
    return validated.withColumn(
        REASON,
        F.when(F.col(REASON).isNotNull(),
               F.raise_error(F.concat(F.lit("rejected message "), F.coalesce(F.col("message_id"), F.lit("?")),
                                      F.lit(": "), F.col(REASON))))
        .otherwise(F.col(REASON).cast("string")))


def payload_shape(messages: DataFrame) -> DataFrame:
    """Valid readings with how their payload was written.

    Adds ``multi_line`` (value has a line feed), ``integer_temperature``
    (no fraction, no exponent) and ``extra_keys`` (keys beyond the three).
    """
    out = _typed(messages).withColumn("_tl_ok", F.col(REASON).isNull())
    return select_where(out, "_tl_ok", [
        "message_id", "event_time", "timestamp", "device", "temperature",
        F.col("value").contains("\n").alias("multi_line"),
        payload.temperature_written_as_integer().alias("integer_temperature"),
        (payload.top_level_key_count() > 3).alias("extra_keys")])


# DuckDB reference for the validation rules, used to check the Spark
# operators: one CTE chain ending in ``checked`` (every message with its
# reject reason) and ``valid_readings`` (typed fields of valid rows).
# DuckDB's JSON reader accepts NaN and Infinity, which strict JSON does
# not, so those tokens are rejected explicitly.
VALID_READINGS_SQL = r"""
parsed AS (
  SELECT message_id, event_time, received_at, value,
         CASE WHEN value IS NOT NULL AND json_valid(value)
                   AND NOT regexp_matches(value, '[:\[,]\s*-?(NaN|Infinity)')
                   AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
  FROM sensor_messages
),
typed AS (
  SELECT *, json_type(j, '$.timestamp') AS t_ts, json_type(j, '$.device') AS t_dev,
         json_type(j, '$.temperature') AS t_temp
  FROM parsed
),
checked AS (
  SELECT message_id, event_time, received_at, value, j,
    CASE WHEN event_time IS NULL THEN 'missing_event_time'
         WHEN j IS NULL THEN 'malformed'
         WHEN coalesce(t_ts, 'NULL') = 'NULL' OR coalesce(t_dev, 'NULL') = 'NULL'
              OR coalesce(t_temp, 'NULL') = 'NULL' THEN 'missing_field'
         WHEN NOT (t_ts = 'BIGINT' OR (t_ts = 'UBIGINT'
                   AND TRY_CAST(json_extract_string(j, '$.timestamp') AS BIGINT) IS NOT NULL))
              OR t_dev <> 'VARCHAR' OR t_temp NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'wrong_type'
    END AS reject_reason
  FROM typed
),
valid_readings AS (
  SELECT message_id, event_time, received_at, value,
         CAST(json_extract_string(j, '$.timestamp') AS BIGINT) AS "timestamp",
         json_extract_string(j, '$.device') AS device,
         CAST(json_extract_string(j, '$.temperature') AS DOUBLE) AS temperature
  FROM checked WHERE reject_reason IS NULL
),
located AS (
  SELECT v.*, d.location FROM valid_readings v LEFT JOIN device_locations d ON v.device = d.device
)"""

VALIDATE_READINGS_SQL = "WITH " + VALID_READINGS_SQL + """
SELECT c.message_id, c.event_time,
       CASE WHEN c.reject_reason IS NULL THEN CAST(json_extract_string(c.j, '$.timestamp') AS BIGINT) END AS "timestamp",
       CASE WHEN c.reject_reason IS NULL THEN json_extract_string(c.j, '$.device') END AS device,
       CASE WHEN c.reject_reason IS NULL THEN CAST(json_extract_string(c.j, '$.temperature') AS DOUBLE) END AS temperature,
       c.reject_reason
FROM checked c"""
