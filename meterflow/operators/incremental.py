"""Incremental loading of readings into the fact.

Each load run re-fetches an overlapping window, so most incoming readings are
already stored.  "New" means a reading equal to no stored row in all five
columns, NULL equal to NULL and values compared as exact doubles; a revised
value for a stored day is therefore new.  With `keys`, only readings whose key
the fact lacks are new, so stored values win over revisions.

The fact is large and one run's readings are few, so the stored side is never
shuffled whole: it is cut to the incoming date range (partition pruning on the
date-partitioned fact).  Rows are dealt to tasks by day, in shares of the
properties, which serves both the comparison and the write to the fact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions import null_safe_equal
from meterflow.schemas import FACT_KEY, PROPERTY_KEY, READING_COLUMNS

# Parts of a day that different tasks can work on.
DAY_SHARES = 16


class ConflictingReadingsError(ValueError):
    """One batch holds different readings for the same key."""


def distinct_readings(readings: DataFrame) -> DataFrame:
    """Each distinct reading once (five columns, NULL equal to NULL)."""
    return readings.select(*READING_COLUMNS).distinct()


def dealt_by_day(rows: DataFrame) -> DataFrame:
    """The rows, spread over the tasks by day and by `share`, a number that follows from the property.

    Grouping by `share` and the fact's key needs no other shuffle, and each task then
    holds few days, so that a table partitioned by day gets few files.
    """
    share = F.pmod(F.xxhash64(*PROPERTY_KEY), F.lit(DAY_SHARES))
    return rows.withColumn("share", share).repartition("recordedDate", "share")


def stored_on_days(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored rows from the first to the last incoming day, and those without a day if some incoming row has none.

    `incoming` should be materialised: its date range is read to prune the fact.
    """
    stats = incoming.agg(
        F.min("recordedDate").alias("lo"),
        F.max("recordedDate").alias("hi"),
        F.count_if(F.col("recordedDate").isNull()).alias("nulls"),
    ).first()
    day = F.col("recordedDate")
    in_range = day.between(F.lit(stats["lo"]), F.lit(stats["hi"])) if stats["lo"] is not None else F.lit(False)
    return stored.where(in_range | day.isNull() if stats["nulls"] else in_range)


def new_rows(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str] | None = None,
    materialised: bool = False,
) -> DataFrame:
    """Distinct incoming readings the stored fact does not hold yet.

    Without `keys` a row is new when it equals no stored row in all five
    columns.  With `keys` it is new when no stored row has its key; if two new
    rows then share a key with different values, ConflictingReadingsError names
    one such key.  The incoming rows are checkpointed once, unless `materialised`
    tells that they are read from a table or a checkpoint already.
    """
    inc = incoming.select(*READING_COLUMNS) if materialised and not keys else distinct_readings(incoming).checkpoint()
    held = stored_on_days(stored.select(*READING_COLUMNS), inc)
    if not keys:
        both = inc.withColumn("held", F.lit(False)).unionAll(held.withColumn("held", F.lit(True)))
        found = dealt_by_day(both).groupBy(*READING_COLUMNS, "share").agg(F.max("held").alias("held"))
        return found.where(~F.col("held")).select(*READING_COLUMNS)
    out = inc.alias("i").join(held.alias("s"), null_safe_equal("i", "s", keys), "left_anti").checkpoint()
    clash = out.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if clash:
        key = {k: clash[0][k] for k in keys}
        raise ConflictingReadingsError(f"incoming rows disagree on the value of key {key}")
    return out.select(*READING_COLUMNS)


def lacking_days(answers: DataFrame, stored: DataFrame) -> DataFrame:
    """Readings of `answers` whose key the stored fact lacks, one per key, with their `round`.

    The earliest round that has a key counts, and within it the last answer and its last
    element.  `answers` should be materialised (see `stored_on_days`).  The result is dealt by day.
    """
    order = F.struct(-F.col("round"), "responseId", "position")
    fresh = answers.select(*FACT_KEY, F.struct("Value", "round").alias("found"), order.alias("ord"))
    held = stored_on_days(stored.select(*FACT_KEY), answers)
    both = fresh.withColumn("held", F.lit(False)).unionByName(held.withColumn("held", F.lit(True)), allowMissingColumns=True)
    days = dealt_by_day(both).groupBy(*FACT_KEY, "share").agg(F.max("held").alias("held"), F.max_by("found", "ord").alias("found"))
    return days.where(~F.col("held")).select(*FACT_KEY, "found.*")


def latest_readings(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge readings into the fact keyed by code, location, day and energy type.

    `readings` carry fetchedAt, responseId and position.  For a key that some
    reading holds, the value of the latest answer wins (latest fetchedAt, then
    larger responseId, then the last element).  Other keys keep the greatest
    non-NULL stored value.  Both inputs are unioned and reduced in one
    aggregation, so there is a single shuffle and no join, and the result is dealt by day.
    """
    order = F.struct("fetchedAt", "responseId", "position")
    fresh = readings.select(*FACT_KEY, "Value", F.lit(True).alias("isReading"), order.alias("ord"))
    old = stored.select(
        *FACT_KEY, "Value", F.lit(False).alias("isReading"), F.lit(None).cast(fresh.schema["ord"].dataType).alias("ord")
    )
    merged = dealt_by_day(fresh.unionByName(old)).groupBy(*FACT_KEY, "share").agg(
        F.max("isReading").alias("hasReading"),
        F.max_by(F.struct("Value"), "ord").alias("latest"),
        F.max(F.when(~F.col("isReading"), F.col("Value"))).alias("storedMax"),
    )
    value = F.when(F.col("hasReading"), F.col("latest.Value")).otherwise(F.col("storedMax"))
    return merged.select(*FACT_KEY, value.alias("Value"))
