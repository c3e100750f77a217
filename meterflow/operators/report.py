"""Reports joining the property dimension to the reading fact.

A reading belongs to a property when code and location are both equal, byte
for byte; NULL never matches.  The combined report keeps properties without
readings.  A left outer join would have to shuffle the whole fact, because the
preserved side of an outer join cannot be the broadcast side; instead the
matched rows come from an inner join, which Spark may broadcast the dimension
into, and the unmatched properties from an anti join against the fact's
distinct keys, which partial aggregation shrinks before any shuffle.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.schemas import PROPERTY_COLUMNS, PROPERTY_KEY, READING_COLUMNS

READING_PART = ["recordedDate", "EnergyType", "Value"]
REPORT_COLUMNS = PROPERTY_COLUMNS + READING_PART

# Tie-breakers after the day: the report is ordered by day only, but extra keys
# let the range partitioner split one busy day across many sort partitions.
_TIE_BREAK = ["propertyCode", "locationName", "EnergyType"]


def by_day(df: DataFrame, ties: Sequence[str] = _TIE_BREAK) -> DataFrame:
    """Sort by recordedDate ascending with NULL days first."""
    extra = [F.asc_nulls_first(c) for c in ties if c in df.columns]
    return df.orderBy(F.asc_nulls_first("recordedDate"), *extra)


def _dim(dim: DataFrame, broadcast: bool) -> DataFrame:
    d = dim.select(*PROPERTY_COLUMNS)
    return F.broadcast(d) if broadcast else d


def matched_readings(dim: DataFrame, fact: DataFrame, broadcast_dim: bool = False) -> DataFrame:
    """Every dimension row with each of its readings; unmatched rows drop out.

    Duplicate rows on either side multiply.  Register columns come from the
    dimension, reading columns from the fact.
    """
    f = fact.select(*PROPERTY_KEY, *READING_PART).where(
        F.col("propertyCode").isNotNull() & F.col("locationName").isNotNull()
    )
    d = _dim(dim, broadcast_dim)
    return f.join(d, PROPERTY_KEY, "inner").select(*REPORT_COLUMNS)


def fact_keys(fact: DataFrame) -> DataFrame:
    """Distinct non-NULL (propertyCode, locationName) pairs of the fact."""
    return (
        fact.select(*PROPERTY_KEY)
        .where(F.col("propertyCode").isNotNull() & F.col("locationName").isNotNull())
        .distinct()
    )


def without_readings(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Dimension rows that match no fact row; duplicates kept.

    Rows with a NULL code or location never match and always appear.
    """
    return dim.select(*PROPERTY_COLUMNS).join(fact_keys(fact), PROPERTY_KEY, "left_anti")


def attach_readings(
    dim: DataFrame, fact: DataFrame, how: str = "left", broadcast_dim: bool = False
) -> DataFrame:
    """Dimension rows with their readings, unordered.

    `how="left"` keeps dimension rows without readings as one row with NULL
    reading columns; `how="inner"` leaves them out.
    """
    matched = matched_readings(dim, fact, broadcast_dim)
    if how == "inner":
        return matched
    if how != "left":
        raise ValueError(f"how must be 'left' or 'inner', not {how!r}")
    unmatched = without_readings(dim, fact).select(
        *PROPERTY_COLUMNS,
        F.lit(None).cast("date").alias("recordedDate"),
        F.lit(None).cast("string").alias("EnergyType"),
        F.lit(None).cast("double").alias("Value"),
    )
    return matched.unionByName(unmatched)


def combined_report(dim: DataFrame, fact: DataFrame, how: str = "left", broadcast_dim: bool = False) -> DataFrame:
    """Dimension rows with their readings, ordered by day with NULL days first."""
    return by_day(attach_readings(dim, fact, how, broadcast_dim))


def semi_filter(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows that belong to some dimension row, once per stored copy."""
    keys = dim.select(*PROPERTY_KEY).where(
        F.col("propertyCode").isNotNull() & F.col("locationName").isNotNull()
    )
    return fact.select(*READING_COLUMNS).join(keys, PROPERTY_KEY, "left_semi")


def unknown_readings(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows that belong to no dimension row; NULL codes or locations always appear."""
    keys = dim.select(*PROPERTY_KEY).where(
        F.col("propertyCode").isNotNull() & F.col("locationName").isNotNull()
    )
    return fact.select(*READING_COLUMNS).join(keys, PROPERTY_KEY, "left_anti")


def first_n(dim: DataFrame, n: int = 5, order: Sequence[str] = ("propertyName", "propertyCode", "locationName")) -> DataFrame:
    """The first `n` rows in a total order (ascending by code point, NULLs first).

    Planned as a distributed top-k: each task keeps its best `n` rows.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    return dim.select(*PROPERTY_COLUMNS).orderBy(*[F.asc_nulls_first(c) for c in order]).limit(n)


def measure_view(report: DataFrame, measure: str) -> DataFrame:
    """One energy type's series with the reading named after the measure.

    Only rows whose EnergyType equals `measure` exactly; properties without
    such readings do not appear.  Ordered by day, NULL days first.
    """
    view = report.where(F.col("EnergyType") == F.lit(measure)).select(
        "propertyCode", "locationName", "recordedDate", F.col("Value").alias(measure)
    )
    return by_day(view, ["propertyCode", "locationName"])


def monthly_use(stored: DataFrame) -> DataFrame:
    """Energy use per series and calendar month, each day counted once, with the days read and missing.

    Copies and revisions of a day count as its greatest value.  A month without any
    value has NULL use, and readings without a day are left out.
    """
    series = ["propertyCode", "locationName", "EnergyType"]
    days = stored.where(F.col("recordedDate").isNotNull()).groupBy(*series, "recordedDate").agg(F.max("Value").alias("Value"))
    months = days.groupBy(*series, F.trunc("recordedDate", "month").alias("month")).agg(
        F.sum("Value").alias("energyUse"), F.count("Value").alias("daysRead")
    )
    return months.withColumn("daysMissing", F.day(F.last_day("month")) - F.col("daysRead"))


def spelling_matches(stored: DataFrame, cleansed: DataFrame) -> DataFrame:
    """Stored locations that no property has, beside the property locations of the same code that are spelled alike.

    Names are alike if they agree in composed Unicode form and lower case, without
    spaces at the ends.
    """

    @F.pandas_udf("string")
    def plain_name(names: pd.Series) -> pd.Series:
        return names.map(lambda name: unicodedata.normalize("NFC", name).lower().strip(" "), na_action="ignore")

    pair = ["propertyCode", "locationName"]
    registered = cleansed.select(*pair).dropna().distinct()
    unknown = stored.dropna(subset=pair).groupBy(*pair).agg(F.count("*").alias("readings")).join(registered, pair, "left_anti")
    left = unknown.select("propertyCode", F.col("locationName").alias("storedLocation"), "readings", plain_name("locationName").alias("plain"))
    right = registered.select("propertyCode", F.col("locationName").alias("registeredLocation"), plain_name("locationName").alias("plain"))
    return left.join(right, ["propertyCode", "plain"]).select("propertyCode", "storedLocation", "registeredLocation", "readings")
