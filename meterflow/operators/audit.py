"""Key audits of the cleansed register.

All counts are hash aggregations with map-side partial aggregation, so a hot
code that holds a large share of the rows is combined inside each task before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.schemas import PROPERTY_COLUMNS, PROPERTY_VALUE_LIMIT


def group_counts(df: DataFrame, keys: Sequence[str], name: str = "counts") -> DataFrame:
    """Rows per distinct combination of `keys`; NULLs group together."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def duplicate_groups(df: DataFrame, keys: Sequence[str], name: str = "counts") -> DataFrame:
    """Groups of `keys` seen in more than one row, with their row count."""
    return group_counts(df, keys, name).where(F.col(name) > 1)


def key_audit(cleansed: DataFrame) -> DataFrame:
    """One row: cleansedRows, duplicatedCodes, duplicatedRows.

    Both duplicate figures count groups, not surplus rows.  Whole-row groups
    are counted first, then rolled up per code and finally to one row, so the
    register is shuffled once and no join is needed.
    """
    rows = group_counts(cleansed, PROPERTY_COLUMNS, "n")
    per_code = rows.groupBy("propertyCode").agg(
        F.sum("n").alias("codeRows"),
        F.count_if(F.col("n") > 1).alias("repeatedRows"),
    )
    return per_code.agg(
        F.coalesce(F.sum("codeRows"), F.lit(0)).cast("bigint").alias("cleansedRows"),
        F.count_if(F.col("codeRows") > 1).cast("bigint").alias("duplicatedCodes"),
        F.coalesce(F.sum("repeatedRows"), F.lit(0)).cast("bigint").alias("duplicatedRows"),
    )


def codes_at_several_locations(cleansed: DataFrame) -> DataFrame:
    """Codes registered at two or more distinct non-NULL locations.

    Locations are compared byte for byte.  The distinct count is planned as a
    two-level aggregation, so a code spread over many locations is not gathered
    into one task before it is reduced.
    """
    return (
        cleansed.groupBy("propertyCode")
        .agg(F.count_distinct("locationName").alias("locations"))
        .where(F.col("locations") >= 2)
    )


def oversize_values(
    cleansed: DataFrame,
    columns: Sequence[str] = PROPERTY_COLUMNS,
    limit: int = PROPERTY_VALUE_LIMIT,
) -> DataFrame:
    """One row per cleansed row and column whose value exceeds `limit` characters.

    Length counts Unicode code points, so a decomposed letter counts twice.
    The row's own values come along so the offending record can be found.
    """
    any_long = None
    for c in columns:
        term = F.length(F.col(c)) > limit
        any_long = term if any_long is None else any_long | term
    checks = F.array(
        *[
            F.struct(F.lit(c).alias("columnName"), F.length(F.col(c)).cast("int").alias("length"))
            for c in columns
        ]
    )
    return (
        cleansed.where(any_long)
        .select(*PROPERTY_COLUMNS, F.explode(checks).alias("check"))
        .select(*PROPERTY_COLUMNS, "check.columnName", "check.length")
        .where(F.col("length") > limit)
    )


def property_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Properties (code and location) that a new register adds, removes or renames, with their names before and after."""
    both = before.withColumn("isNew", F.lit(False)).unionByName(after.withColumn("isNew", F.lit(True)))
    old, new, name = ~F.col("isNew"), F.col("isNew"), F.col("propertyName")
    grouped = both.groupBy("propertyCode", "locationName").agg(
        F.bool_or(old).alias("was"),
        F.bool_or(new).alias("is"),
        F.array_sort(F.collect_set(F.when(old, name))).alias("oldNames"),
        F.array_sort(F.collect_set(F.when(new, name))).alias("newNames"),
        (F.bool_or(old & name.isNull()) != F.bool_or(new & name.isNull())).alias("nullChanged"),
    )
    renamed = (F.col("oldNames") != F.col("newNames")) | F.col("nullChanged")
    change = F.when(~F.col("was"), "added").when(~F.col("is"), "removed").when(renamed, "renamed")
    return grouped.withColumn("change", change).where("change IS NOT NULL").select(
        "propertyCode", "locationName", "change", "oldNames", "newNames"
    )
