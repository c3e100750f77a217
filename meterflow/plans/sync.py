"""Keeping a second copy of the energy fact up to date, day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import null_safe_equal
from meterflow.operators.fingerprints import FINGERPRINT_DDL, day_files, day_fingerprints
from meterflow.sources import tables


def on_days(days: list[dt.date | None]) -> Column:
    """Rows of these days, as a condition that Spark applies before it opens any file."""
    day = F.col("recordedDate")
    named = day.isin([d for d in days if d is not None])
    return named | day.isNull() if None in days else named


def fingerprints(spark: SparkSession, table: str, store: str) -> DataFrame:
    """Each day's fingerprint of `table`, from `store` where the day's files are the same as then.

    Days with new files are read, and their fingerprints added to `store`.
    """
    held = day_files(spark.table(tables.quote(table))).withColumn("tableName", F.lit(table)).checkpoint()
    known = spark.table(tables.quote(store))
    same = ["tableName", "recordedDate", "files"]
    unknown = held.alias("h").join(known.alias("k"), null_safe_equal("h", "k", same), "left_anti")
    # One date per day of the calendar comes to the driver, however many rows a day has.
    days = [r["recordedDate"] for r in unknown.select("recordedDate").collect()]
    if days:
        read = day_fingerprints(tables.read_fact(spark, table).where(on_days(days)))
        named = read.alias("r").join(held.alias("h"), null_safe_equal("r", "h", ["recordedDate"])).select("h.tableName", "r.*", "h.files")
        tables.append_table(named.checkpoint(), store)
    current = spark.table(tables.quote(store)).alias("k").join(held.alias("h"), null_safe_equal("k", "h", same), "left_semi")
    return current.dropDuplicates(same)


def sync_days(spark: SparkSession, fact: str, copy: str, store: str) -> DataFrame:
    """Make the table `copy` equal to `fact` by replacing only the days whose rows differ.

    `store` is the table that remembers fingerprints; it is created if absent.  Returns
    recordedDate, rowsBefore and rowsAfter of each replaced day.  Spark stages a day's
    new files before it swaps them in, so a sync that stops leaves whole days, and the
    next one does the rest.  A second sync replaces nothing.
    """
    tables.create_table(spark, store, FINGERPRINT_DDL)
    sides = [fingerprints(spark, table, store).select("recordedDate", F.struct("dayRows", "first", "second").alias("print")) for table in (copy, fact)]
    both = sides[0].alias("c").join(sides[1].alias("f"), null_safe_equal("c", "f", ["recordedDate"]), "full")
    rows = lambda side: F.coalesce(F.col(f"{side}.print.dayRows"), F.lit(0))
    changed = both.where(~F.col("c.print").eqNullSafe(F.col("f.print"))).select(
        F.coalesce("c.recordedDate", "f.recordedDate").alias("recordedDate"), rows("c").alias("rowsBefore"), rows("f").alias("rowsAfter")
    )
    replaced = changed.checkpoint()
    days = [(r["recordedDate"], r["rowsAfter"]) for r in replaced.collect()]
    if arriving := [day for day, after in days if after]:
        tables.replace_partitions(tables.read_fact(spark, fact).where(on_days(arriving)), copy, dealt=True)
    for day in [day for day, after in days if not after]:
        tables.empty_partition(spark, copy, "recordedDate", day)
    return replaced
