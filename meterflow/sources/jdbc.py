"""JDBC tables: partitioned reads and writes that fail loudly.

A JDBC read without partition options runs in one task; `read_jdbc` splits it
on a numeric, date or timestamp column between bounds it asks the database for.
Writes raise on failure instead of being reported and ignored, and an
overwrite truncates the table so its definition (types, lengths) survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _options(url: str, table: str, properties: dict | None) -> dict:
    opts = {"url": url, "dbtable": table}
    opts.update(properties or {})
    return opts


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict | None = None):
    """Least and greatest value of `column`, computed by the database.

    The column name is quoted as standard SQL does, matching the case-preserving
    names Spark gives the tables it creates.
    """
    quoted = column if column.startswith('"') else f'"{column}"'
    query = f"(SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}) bounds"
    row = spark.read.format("jdbc").options(**_options(url, query, properties)).load().first()
    return row[0], row[1]


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    fetchsize: int = 10_000,
) -> DataFrame:
    """Read `table`, split into `num_partitions` ranges of `partition_column` if given.

    Rows whose partition column is NULL are read by the first range, so none
    are lost.
    """
    opts = _options(url, table, properties)
    opts["fetchsize"] = str(fetchsize)
    if partition_column:
        lo, hi = column_bounds(spark, url, table, partition_column, properties)
        if lo is not None and hi is not None and lo != hi:
            opts.update(
                partitionColumn=partition_column,
                lowerBound=str(lo),
                upperBound=str(hi),
                numPartitions=str(num_partitions),
            )
    return spark.read.format("jdbc").options(**opts).load()


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str,
    properties: dict | None = None,
    batchsize: int = 10_000,
) -> None:
    """Write `df` to `table`; `overwrite` truncates instead of dropping. Errors propagate."""
    if mode not in ("append", "overwrite", "ignore", "error", "errorifexists"):
        raise ValueError(f"unsupported mode {mode!r}")
    opts = _options(url, table, properties)
    opts.update(batchsize=str(batchsize), truncate="true")
    df.write.format("jdbc").options(**opts).mode(mode).save()


def create_if_absent(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Create `table` from the (possibly empty) frame's schema unless it exists."""
    write_jdbc(df.limit(0), url, table, "ignore", properties)
