"""Merging readings shuffles them once, by day, so that the tables partitioned by day need no other shuffle."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from meterflow.operators import incremental, series
from meterflow.schemas import READING_SCHEMA


@pytest.fixture(scope="module")
def stored(spark):
    days = [dt.date(2024, 1, 1 + n) for n in range(20)] + [None]
    return spark.createDataFrame([(str(n % 3), "a", d, "Heat", float(n)) for n in range(4) for d in days], READING_SCHEMA)


def delivered(stored):
    return stored.select("*", F.lit("2024-02-01").cast("timestamp").alias("fetchedAt"), F.lit(1).cast("long").alias("responseId"), F.lit(1).alias("position"))


def shuffles(rows):
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange " in line]


def test_new_rows_are_dealt_by_day_once(stored):
    incoming = stored.withColumn("Value", F.col("Value") + 1)
    for materialised in (False, True):
        new = incremental.new_rows(incoming, stored, materialised=materialised)
        found = shuffles(new)
        assert len(found) == 1 and "hashpartitioning(recordedDate" in found[0]
        expected = {tuple(r) for r in incoming.collect()} - {tuple(r) for r in stored.collect()}
        assert sorted(map(repr, map(tuple, new.collect()))) == sorted(map(repr, expected))


def test_latest_readings_are_dealt_by_day_once(stored):
    found = shuffles(incremental.latest_readings(delivered(stored), stored))
    assert len(found) == 1 and "hashpartitioning(recordedDate" in found[0]


def test_versions_are_dealt_by_day_once(stored):
    found = shuffles(series.reading_versions(delivered(stored)))
    assert len(found) == 1 and "hashpartitioning(recordedDate" in found[0]


def test_lacking_days_are_dealt_by_day_once(stored):
    answers = delivered(stored).withColumn("propertyCode", F.concat("propertyCode", F.lit("b"))).unionByName(delivered(stored)).withColumn("round", F.lit(1))
    new = incremental.lacking_days(answers, stored)
    found = shuffles(new)
    assert len(found) == 1 and "hashpartitioning(recordedDate" in found[0]
    keys = {(r.propertyCode, r.recordedDate) for r in answers.collect() if r.propertyCode.endswith("b")}
    assert new.count() == len(keys) and {(r.propertyCode, r.recordedDate) for r in new.collect()} == keys
