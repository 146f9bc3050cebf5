"""Strict parsing of the JSON payload carried in a message envelope.

A payload is valid when it is exactly one JSON object in strict syntax
(double quotes, no NaN or Infinity, nothing but white space after the
closing brace) whose ``timestamp`` is a JSON integer that fits in 64
bits, ``device`` a JSON string and ``temperature`` a JSON number.
Extra keys and key order do not matter.

Spark's ``try_parse_json`` is a strict parser except that it ignores
text after the first complete value.  Parsing ``[value,0]`` instead
closes that gap: any trailing text makes the array invalid or gives it a
third element, so an array of exactly (object, 0) means the payload was
one object and nothing else.  Text that closes the array itself, such as
``{...},0]``, could still pass; a payload with a ``]`` is therefore parsed as
``[0,value]`` too, where such text makes a third element.  The parse builds one binary variant per
message; every check below reads that variant, so the text is parsed
once and everything stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("timestamp", "device", "temperature")

# Variant type names that count as a JSON number for the temperature.
_NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT")

_DOC = "_tl_doc"
_OBJ = "_tl_obj"
_SHAPE_OK = "_tl_shape_ok"


def _field(name: str) -> str:
    return f"_tl_f_{name}"


def _ftype(name: str) -> str:
    return f"_tl_t_{name}"


def with_parsed_payload(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add helper columns describing the payload in ``value_col``.

    Adds ``_tl_shape_ok`` (strict single object), and per field the
    variant value and its variant type name.  ``payload_columns`` turns
    them into typed fields and a reject reason.
    """
    value = F.col(value_col)
    wrapped = F.concat(F.lit("["), value, F.lit(",0]"))
    df = df.withColumn(_DOC, F.try_parse_json(wrapped))
    doc = F.col(_DOC)
    df = df.withColumn(_OBJ, F.variant_get(doc, "$[0]", "variant"))
    shape_ok = (
        doc.isNotNull()
        & F.try_variant_get(doc, "$[2]", "variant").isNull()
        & (F.try_variant_get(doc, "$[1]", "int") == F.lit(0))
        & F.schema_of_variant(F.col(_OBJ)).startswith("OBJECT<")
        & F.when(value.contains("]"), F.try_variant_get(
            F.try_parse_json(F.concat(F.lit("[0,"), value, F.lit("]"))), "$[2]", "variant").isNull()).otherwise(True)
    )
    df = df.withColumn(_SHAPE_OK, F.coalesce(shape_ok, F.lit(False)))
    for name in FIELDS:
        df = df.withColumn(_field(name), F.when(F.col(_SHAPE_OK), F.variant_get(F.col(_OBJ), f"$.{name}", "variant")))
    for name in FIELDS:
        df = df.withColumn(_ftype(name), F.schema_of_variant(F.col(_field(name))))
    return df


def _present(name: str) -> Column:
    # Absent keys give SQL NULL; a JSON null has the variant type VOID.
    return F.col(_field(name)).isNotNull() & (F.col(_ftype(name)) != F.lit("VOID"))


def _type_ok(name: str) -> Column:
    t = F.col(_ftype(name))
    if name == "timestamp":
        return t == F.lit("BIGINT")
    if name == "device":
        return t == F.lit("STRING")
    return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL(")


def typed_field(name: str) -> Column:
    """The field's value when it has the right JSON type, else NULL."""
    sql_type = {"timestamp": "bigint", "device": "string", "temperature": "double"}[name]
    return F.when(F.col(_SHAPE_OK) & _present(name) & _type_ok(name),
                  F.variant_get(F.col(_field(name)), "$", sql_type))


def reject_reason(event_time_col: str = "event_time") -> Column:
    """First reason that applies, or NULL for a valid reading."""
    all_present = _present("timestamp") & _present("device") & _present("temperature")
    all_typed = _type_ok("timestamp") & _type_ok("device") & _type_ok("temperature")
    return (F.when(F.col(event_time_col).isNull(), F.lit("missing_event_time"))
            .when(~F.col(_SHAPE_OK), F.lit("malformed"))
            .when(~all_present, F.lit("missing_field"))
            .when(~all_typed, F.lit("wrong_type")))


def temperature_written_as_integer() -> Column:
    """True when the temperature was written with neither fraction nor exponent."""
    return F.col(_ftype("temperature")) == F.lit("BIGINT")


def top_level_key_count() -> Column:
    """Number of keys of the payload object (NULL when it is not an object)."""
    return F.size(F.try_variant_get(F.col(_OBJ), "$", "map<string,variant>"))


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_tl_")])
