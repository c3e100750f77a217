"""Reading the property register as delivered: multi-line JSON documents.

Each file holds one JSON array of register objects.  A fixed schema avoids the
inference pass (and its alphabetical column order); keys other than the three
are ignored and a missing key gives NULL.  A multi-line JSON file cannot be
split, so parallelism comes from the number of files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import answer_array, value_is_number
from meterflow.schemas import REGISTER_SCHEMA


def read_register_json(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Register rows from multi-line JSON files (a path, a glob or a list of them)."""
    if isinstance(paths, str):
        paths = [paths]
    return (
        spark.read.schema(REGISTER_SCHEMA)
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .json(list(paths))
        .select(*REGISTER_SCHEMA.names)
    )


def _objects(content: Column) -> Column:
    """The elements of a file's JSON array, or its only value; NULL if the text is not one complete document."""
    alone = F.transform(F.array(answer_array(F.concat(F.lit("["), content, F.lit("]")))), lambda a: F.when(F.size(a) == 1, a))[0]
    return F.coalesce(answer_array(content), alone)


def delivered_rows(files: DataFrame) -> DataFrame:
    """fileId and the register columns of every object in `files`, whose `content` is a file's text."""
    found = files.select("fileId", F.explode(_objects(F.col("content"))).alias("element"))
    found = found.select("fileId", F.col("element").try_cast(REGISTER_SCHEMA).alias("row"))
    return found.where("row IS NOT NULL").select("fileId", "row.*")


def floor_areas(files: DataFrame) -> DataFrame:
    """The greatest positive floorArea that the delivered objects give each locationName."""
    found = files.select(F.explode(_objects(F.col("content"))).alias("element"))
    found = found.select(F.col("element").try_cast("struct<locationName: string, floorArea: variant>").alias("row"))
    area = F.when(value_is_number(F.col("row.floorArea")), F.col("row.floorArea").try_cast("double"))
    areas = found.select("row.locationName", area.alias("floorArea")).where("locationName IS NOT NULL AND floorArea > 0")
    return areas.groupBy("locationName").agg(F.max("floorArea").alias("floorArea"))


def unreadable_files(files: DataFrame) -> DataFrame:
    """The files whose text is missing, broken off or otherwise not one JSON document."""
    return files.where(_objects(F.col("content")).isNull())
