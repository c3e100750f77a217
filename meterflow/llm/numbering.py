"""Gapless row numbers within keys of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.storage import materialize

#: Rows that one task sorts to number them.
ROWS_PER_BUCKET = 10_000


def number_rows(df: DataFrame, within: list[str], order: list[str], name: str) -> DataFrame:
    """Add a column `name` that numbers the rows of each key from 0 without gaps.

    The columns `within` hold no NULL.  Rows are dealt to buckets by a hash of the
    `order` columns, numbered there, and shifted by the sizes of the key's earlier
    buckets, so no task has to sort a whole key.  `df` is read more than once and
    should come from files.
    """
    buckets = df.count() // ROWS_PER_BUCKET + 1
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    keys = [*within, "_bucket"]
    earlier = Window.partitionBy(*within).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = dealt.groupBy(*keys).agg(F.count("*").alias("_rows")).withColumn("_shift", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    numbered = dealt.withColumn("_at", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1)
    return numbered.join(shifts.drop("_rows"), keys).withColumn(name, F.col("_shift") + F.col("_at")).drop("_bucket", "_shift", "_at")


def number_in_order(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add a column `name` that numbers all rows from 0 in ascending order of `column`, NULL last.

    Rows are dealt to ranges of the column, numbered there, and shifted by the sizes of
    the earlier ranges, so no task has to sort them all.
    """
    ranges = df.count() // ROWS_PER_BUCKET + 1
    dealt = df.repartitionByRange(ranges, F.col(column).asc_nulls_last()).withColumn("_range", F.spark_partition_id())
    dealt = materialize(dealt, "ranges")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    shifts = dealt.groupBy("_range").agg(F.count("*").alias("_rows")).withColumn("_shift", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    at = F.row_number().over(Window.partitionBy("_range").orderBy(F.col(column).asc_nulls_last())) - 1
    return dealt.withColumn("_at", at).join(shifts.drop("_rows"), "_range").withColumn(name, F.col("_shift") + F.col("_at")).drop("_range", "_shift", "_at")
