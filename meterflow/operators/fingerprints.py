"""Fingerprints of a day's rows that do not depend on their order.

A fingerprint is the number of rows and the sums of two independent 64-bit
hashes of each row, so repeated rows count, and partial sums of different tasks
add up without a sort.  It stays valid as long as the day has the same files,
because a file is never changed once written; so only days with new files are
read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT_DDL = "tableName STRING, recordedDate DATE, files DECIMAL(38,0), dayRows BIGINT, first DECIMAL(38,0), second DECIMAL(38,0)"


def _sum(hashed: Column) -> Column:
    """A sum of 64-bit hashes that cannot overflow."""
    return F.sum(hashed.cast("decimal(20,0)")).cast("decimal(38,0)")


def day_files(table: DataFrame) -> DataFrame:
    """recordedDate, `files` (which files hold the day, as one number) and `dayRows` of a stored fact.

    No column but the partition's own is read from the files.
    """
    files = table.select("recordedDate", F.col("_metadata.file_name").alias("file")).groupBy("recordedDate", "file").agg(F.count(F.lit(1)).alias("n"))
    return files.groupBy("recordedDate").agg(_sum(F.xxhash64("file")).alias("files"), F.sum("n").alias("dayRows"))


def day_fingerprints(rows: DataFrame) -> DataFrame:
    """recordedDate with the fingerprint (`dayRows`, `first`, `second`) of its rows."""
    # A hash skips NULLs, so which columns are NULL is hashed with the values.
    columns = [c for name in sorted(rows.columns) if name != "recordedDate" for c in (F.col(name).isNull(), F.col(name))]
    return rows.groupBy("recordedDate").agg(
        F.count(F.lit(1)).alias("dayRows"),
        _sum(F.xxhash64(*columns)).alias("first"),
        _sum(F.xxhash64(F.lit("second"), *columns)).alias("second"),
    )
