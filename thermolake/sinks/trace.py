"""Trace tap: one text line per result row, prefixed by its event time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake import schemas
from thermolake.functions.time import utc_iso_millis


def trace_line(result_cols=tuple(f.name for f in schemas.RESULT.fields)) -> F.Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` (UTC) then the result fields as JSON, NULLs written as null."""
    fields = F.to_json(F.struct(*result_cols), {"ignoreNullFields": "false"})
    return F.concat(utc_iso_millis("event_time"), F.lit(" "), fields)


def write_trace(rows: DataFrame, path: str) -> DataFrame:
    """Write the trace lines of ``rows`` (result columns plus event_time) as text; return ``rows``."""
    rows.select(trace_line().alias("value")).write.mode("append").text(path)
    return rows
