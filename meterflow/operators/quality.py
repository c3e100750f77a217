"""Audits of the stored reading fact.

Nothing enforces the fact's grain, so these summaries show where it breaks:
repeated rows, revised readings, NULL key parts and values kept as 32-bit
floats by older loads.  Each is a grouping with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.schemas import FACT_KEY, READING_COLUMNS, SERIES_KEY


def fact_key_audit(fact: DataFrame) -> DataFrame:
    """One row: rows, keys, repeatedKeys, conflictingKeys, nullKeyRows.

    A key conflicts when it holds two or more distinct non-NULL values, which
    is exactly when its least and greatest non-NULL values differ, so one
    aggregation per key suffices.
    """
    per_key = fact.groupBy(*FACT_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        (F.min("Value") != F.max("Value")).alias("conflict"),
    )
    null_part = None
    for c in FACT_KEY:
        term = F.col(c).isNull()
        null_part = term if null_part is None else null_part | term
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("keys"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("repeatedKeys"),
        F.count_if(F.col("conflict")).cast("bigint").alias("conflictingKeys"),
        F.coalesce(F.sum(F.when(null_part, F.col("n"))), F.lit(0)).cast("bigint").alias("nullKeyRows"),
    )


def revised_readings(fact: DataFrame) -> DataFrame:
    """Keys stored with two or more distinct non-NULL values.

    valuesSeen lists the distinct values in ascending order; rows counts every
    stored row of the key, copies and NULL values included.  The set of values
    per key is bounded by the number of loads that touched that day.
    """
    return (
        fact.groupBy(*FACT_KEY)
        .agg(
            F.array_sort(F.collect_set("Value")).alias("valuesSeen"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.size("valuesSeen") >= 2)
    )


def duplicate_rows(fact: DataFrame) -> DataFrame:
    """Whole rows stored more than once, with the number of copies."""
    return (
        fact.groupBy(*READING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def reading_coverage(fact: DataFrame) -> DataFrame:
    """Per series: all rows, distinct non-NULL days, first and last day.

    Counted in two steps (series and day, then series), so a long series is
    reduced inside each task before it is gathered.
    """
    per_day = fact.groupBy(*SERIES_KEY, "recordedDate").agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy(*SERIES_KEY).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count("recordedDate").cast("bigint").alias("days"),
        F.min("recordedDate").alias("firstDay"),
        F.max("recordedDate").alias("lastDay"),
    )


def approx_distinct_series(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct property locations per energy type, with exact row counts.

    HyperLogLog++ sketches merge across tasks, so the estimate costs one small
    aggregation at any scale.  `rsd` is the sketch's relative standard
    deviation; the default keeps estimates well within 5%.  NULL parts count as
    values, and the NULL flags keep (NULL, x) apart from (x, NULL).
    """
    pair = F.struct(
        F.col("propertyCode"),
        F.col("propertyCode").isNull(),
        F.col("locationName"),
        F.col("locationName").isNull(),
    )
    return fact.groupBy("EnergyType").agg(
        F.approx_count_distinct(pair, rsd).cast("bigint").alias("approxSeries"),
        F.count(F.lit(1)).cast("bigint").alias("exactRows"),
    )


def widened_value_matches(incoming: DataFrame, fact: DataFrame) -> DataFrame:
    """Incoming readings whose stored twin differs only by a 32-bit round trip.

    The stored value must equal the incoming value narrowed to the nearest
    float and widened back.  That widened value is computed on the incoming side
    and used as a fifth equality key, so the join pairs exactly those rows.
    """
    inc = (
        incoming.select(*FACT_KEY, F.col("Value").alias("incomingValue"))
        .where(F.col("incomingValue").isNotNull())
        .distinct()
        .withColumn("storedValue", F.col("incomingValue").cast("float").cast("double"))
        .where(F.col("storedValue") != F.col("incomingValue"))
    )
    stored = (
        fact.select(*FACT_KEY, F.col("Value").alias("storedValue"))
        .where(F.col("storedValue") == F.col("storedValue").cast("float").cast("double"))
        .distinct()
    )
    joined = inc.join(stored, FACT_KEY + ["storedValue"], "inner")
    return joined.select(*FACT_KEY, "storedValue", "incomingValue").distinct()


def repaired_readings(stored: DataFrame) -> DataFrame:
    """The fact with values rounded to two places, half away from zero, and each row once.

    Values that older loads kept as 32-bit floats so become what the service sent.
    Repairing the result again changes nothing.
    """
    return stored.withColumn("Value", F.round("Value", 2)).select(*READING_COLUMNS).distinct()
