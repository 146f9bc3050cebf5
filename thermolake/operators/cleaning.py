"""A cleaned device lookup: one spelling for each place, and misspelt device names recognised."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: White space at the ends of names, as Unicode defines it.
_BLANK = r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@F.pandas_udf(StringType())
def _composed(names: pd.Series) -> pd.Series:
    """Names in Unicode form NFC, for which Spark has no function."""
    return names.map(lambda name: name and unicodedata.normalize("NFC", name))


def folded(name: str | Column) -> Column:
    """A device name with plain hyphens for all dashes, without outer white space, and with A-Z as a-z."""
    return F.translate(F.regexp_replace(F.regexp_replace(name, r"\p{Pd}", "-"), _BLANK, ""), _UPPER, _LOWER)


def clean_places(registry: DataFrame) -> DataFrame:
    """The registry with each place in one spelling: composed Unicode, no outer white space; empty ones are null."""
    places = (registry.select("location").where("location is not null").distinct()
              .withColumn("clean", F.regexp_replace(_composed("location"), _BLANK, "")))
    return registry.join(places, "location", "left").select("device", F.nullif("clean", F.lit("")).alias("location"))


def cleaned_lookup(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """(device, registry_device, location): each registered device, and each sent name that can only mean one of them.

    Names are the same device if they agree once folded.  A sent name that fits
    several registered devices, or none, is left out.
    """
    known = clean_places(registry)
    unique = (known.groupBy(folded("device").alias("name"))
              .agg(F.count(F.lit(1)).alias("n"), F.first("device").alias("registry_device"), F.first("location").alias("location")).where("n = 1"))
    sent = (readings.select("device").distinct().join(registry.select("device"), "device", "left_anti").withColumn("name", folded("device")))
    return (known.select("device", F.col("device").alias("registry_device"), "location")
            .unionByName(sent.join(unique, "name").select("device", "registry_device", "location")))
