"""Catalog tables for the property dimension and the reading fact.

Both tables are created once with a fixed definition.  Replacing all rows of a
table writes them to a new folder first and then points the table there, which
is one change in the catalog: readers find the old rows or the new ones, never
a part of either, and a write that fails changes nothing.  For that, the
partitions of a table are those its folder holds and are not listed in the
catalog.  Register names can exceed
the 100 characters of the source database's columns, so the property table
stores strings whole by default; `create_property_table(..., limit=100)` makes
Spark reject longer values on every insert instead, and the register audit
reports them either way.  The fact is partitioned
by reading day, so a load that compares against stored rows reads only the
days it brings.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from meterflow.schemas import FACT_COLUMNS, PROPERTY_COLUMNS, PROPERTY_KEY, PROPERTY_VALUE_LIMIT

PROPERTY_DDL = ", ".join(f"{c} STRING" for c in PROPERTY_COLUMNS)


def limited_property_ddl(limit: int = PROPERTY_VALUE_LIMIT) -> str:
    """Property columns as VARCHAR(limit): Spark then rejects longer values on insert."""
    return ", ".join(f"{c} VARCHAR({limit})" for c in PROPERTY_COLUMNS)
FACT_DDL = "propertyCode STRING, recordedDate DATE, locationName STRING, EnergyType STRING, Value DOUBLE"
REJECTED_RESPONSES_DDL = (
    "responseId BIGINT, runId BIGINT, propertyCode STRING, reportingGroup STRING, status INT, reason STRING"
)
REJECTED_RECORDS_DDL = "responseId BIGINT, position INT, reason STRING, runId BIGINT"
QUARANTINE_DDL = "locationName STRING, propertyCode STRING, propertyName STRING, reason STRING"
LOAD_RUNS_DDL = (
    "runId BIGINT, asOf DATE, lookbackDays INT, groups ARRAY<STRING>, startedAt TIMESTAMP, "
    "endedAt TIMESTAMP, state STRING, resumesRunId BIGINT"
)


def quote(name: str) -> str:
    """Backtick-quote each part of a dotted table name."""
    return ".".join(f"`{p.replace('`', '``')}`" for p in name.split("."))


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create `database` if it does not exist yet."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}{loc}")


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """A session setting that holds for one statement, where Spark takes it from nowhere else."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def create_table(
    spark: SparkSession,
    table: str,
    ddl: str,
    partitioned_by: Sequence[str] = (),
    location: str | None = None,
    buckets: tuple[int, Sequence[str]] | None = None,
) -> None:
    """Create a Parquet table with a fixed definition if it does not exist yet.

    `buckets` are a number and columns: rows with the same values lie in one bucket.
    """
    part = f" PARTITIONED BY ({', '.join(partitioned_by)})" if partitioned_by else ""
    if buckets:
        keys = ", ".join(buckets[1])
        part += f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets[0]} BUCKETS"
    loc = f" LOCATION '{location}'" if location else ""
    with _setting(spark, "spark.sql.hive.manageFilesourcePartitions", "false"):
        spark.sql(f"CREATE TABLE IF NOT EXISTS {quote(table)} ({ddl}) USING parquet{part}{loc}")


def create_property_table(
    spark: SparkSession, table: str, location: str | None = None, limit: int | None = None
) -> None:
    """The property dimension: code, location, name; with `limit`, at most that many characters each."""
    ddl = PROPERTY_DDL if limit is None else limited_property_ddl(limit)
    create_table(spark, table, ddl, location=location)


def create_fact_table(spark: SparkSession, table: str, location: str | None = None) -> None:
    """The reading fact, partitioned by reading day."""
    create_table(spark, table, FACT_DDL, partitioned_by=["recordedDate"], location=location)


def store_by_property(fact: DataFrame, table: str, buckets: int) -> DataFrame:
    """Replace `table` by the fact's rows in buckets by property; return it.

    Joins and groupings by code and location then read each bucket where it lies, without
    a shuffle.  A code with many locations is spread over the buckets.  `buckets` holds
    for the table's life: choose it so that one bucket fits a task at the size that the
    fact will reach.
    """
    spark = fact.sparkSession
    create_table(spark, table, FACT_DDL, buckets=(buckets, PROPERTY_KEY))
    overwrite_table(fact.repartition(buckets, *PROPERTY_KEY), table)
    return read_fact(spark, table)


def table_columns(spark: SparkSession, table: str) -> list[str]:
    """Columns of `table` in its stored order (partition columns last)."""
    return spark.table(quote(table)).columns


def _aligned(df: DataFrame, table: str) -> DataFrame:
    """`df` with the table's columns, matched by name and put in stored order."""
    cols = table_columns(df.sparkSession, table)
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"cannot write to {table}: missing columns {missing}")
    return df.select(*cols)


def location(spark: SparkSession, table: str) -> str:
    """The folder that holds the table's rows now."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}").where("col_name = 'Location'")
    return described.first()["data_type"]


def overwrite_table(df: DataFrame, table: str, partition_hint: Sequence[str] = ()) -> str:
    """Replace every row of `table` with `df` in one step, keeping the table's definition.

    The rows are written to a new folder beside the present one, through the same
    definition, so that a value it rejects (such as a string over its length limit) fails
    the write; nothing is cut silently.  Only then is the table pointed to the new
    folder.  A failure at any time leaves the old rows in place, and queries that are
    running read on undisturbed, so `df` may read the table itself.

    Returns the folder of the former rows, which stays until whoever owns the table
    deletes it.
    """
    spark, former = df.sparkSession, location(df.sparkSession, table)
    name = f"{table}_{uuid.uuid4().hex[:12]}"
    folder = f"{former.rstrip('/').rpartition('/')[0]}/{name.rpartition('.')[2]}"
    spark.sql(f"CREATE TABLE {quote(name)} LIKE {quote(table)} USING parquet LOCATION '{folder}'")
    try:
        append_table(df, name, partition_hint)
        spark.sql(f"ALTER TABLE {quote(table)} SET LOCATION '{folder}'")
    finally:
        # The second name goes; the files of a table with a location of its own stay.
        spark.sql(f"DROP TABLE {quote(name)}")
    return former


def append_table(df: DataFrame, table: str, partition_hint: Sequence[str] = ()) -> None:
    """Append `df` to `table`, columns matched by name.

    With `partition_hint`, rows are rebalanced on those columns first, so each
    table partition gets few files while adaptive execution still splits an
    oversized one.
    """
    out = _aligned(df, table)
    if partition_hint:
        out = out.hint("rebalance", *partition_hint)
    out.write.insertInto(quote(table), overwrite=False)


def append_fact(df: DataFrame, table: str, dealt: bool = False) -> None:
    """Append readings to the date-partitioned fact.

    `dealt` tells that each task of `df` holds few days already, as when it reads a table
    partitioned by day; the rows are then written where they are.
    """
    append_table(df, table, partition_hint=[] if dealt else ["recordedDate"])


def overwrite_fact(df: DataFrame, table: str, dealt: bool = False) -> str:
    """Replace the date-partitioned fact's rows with `df` in one step; see `overwrite_table` and `append_fact`."""
    return overwrite_table(df, table, partition_hint=[] if dealt else ["recordedDate"])


def replace_partitions(df: DataFrame, table: str, dealt: bool = False) -> None:
    """Replace those partitions of `table` that `df` has rows for; the others stay untouched.

    `dealt` tells that each task of `df` holds few partitions already.

    Spark stages all new files before it swaps the partitions, so an error in `df` changes
    nothing.
    """
    rows = _aligned(df, table)
    if not dealt:
        rows = rows.hint("rebalance", table_columns(df.sparkSession, table)[-1])
    with _setting(df.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        rows.write.insertInto(quote(table), overwrite=True)


def empty_partition(spark: SparkSession, table: str, column: str, day: dt.date | None) -> None:
    """Remove the rows of one day's partition of `table`."""
    value = "null" if day is None else f"DATE'{day.isoformat()}'"
    nothing = ", ".join("NULL" for c in table_columns(spark, table) if c != column)
    spark.sql(f"INSERT OVERWRITE {quote(table)} PARTITION ({column} = {value}) SELECT {nothing} WHERE false")


def read_fact(spark: SparkSession, table: str) -> DataFrame:
    """The fact in table column order."""
    return spark.table(quote(table)).select(*FACT_COLUMNS)


def read_parquet_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """A table stored as `<directory>/<name>.parquet`."""
    return spark.read.parquet(f"{directory.rstrip('/')}/{name}.parquet")
