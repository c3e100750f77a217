"""A fact stored by property is joined where it lies, and one history is read alone."""

import datetime as dt

from meterflow.operators import report
from meterflow.plans import jobs
from meterflow.plans.workspace import new_warehouse
from meterflow.schemas import READING_SCHEMA
from meterflow.sources import tables

REGISTER = "propertyCode string, locationName string, propertyName string"


def plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_report_and_histories_do_not_shuffle_the_fact(spark, monkeypatch, capsys):
    wh = new_warehouse(spark)
    days = [dt.date(2024, 1, n) for n in range(1, 9)]
    fact = spark.createDataFrame([(str(c), place, d, "Heat", 1.0) for c in range(30) for place in ("a", None) for d in days], READING_SCHEMA)
    register = spark.createDataFrame([(str(c), place, f"name {c}") for c in range(40) for place in ("a", "b", None)], REGISTER)
    stored = tables.store_by_property(fact, wh.fact_by_property_table, 8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = report.attach_readings(register, stored)
        text = plan(joined, capsys)
        # Every shuffle reads the register.
        shuffled = [part for part in text.split("Exchange hashpartitioning")[1:]]
        assert text.count("FileScan parquet") == 2 and shuffled
        assert all(part.find("Scan ExistingRDD") != -1 and "FileScan" not in part[: part.find("Scan ExistingRDD")] for part in shuffled)
        assert sorted(map(str, joined.collect())) == sorted(map(str, report.attach_readings(register, fact).collect()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_one_history_opens_one_bucket(spark):
    wh = new_warehouse(spark)
    register = spark.createDataFrame([(str(c), "a", n) for c in range(50) for n in ("x", None, "x", "b")] + [("1", None, None)], REGISTER)
    day = dt.date(2024, 1, 1)
    rows = [("1", "a", day, "Heat", 2.0), ("1", "a", day, "Heat", 1.0), ("1", "a", None, "Heat", 3.0), ("1", "a", day, None, None), ("1", "a", day, "Heat", 2.0), ("1", None, day, "Heat", 9.0)]
    assert jobs.publish_histories(spark, register, spark.createDataFrame(rows, READING_SCHEMA), wh, buckets=16).count() == 51
    one = jobs.history_of(spark, "1", "a", wh)
    # With files too costly to share a task, the tasks count the files that are opened.
    spark.conf.set("spark.sql.files.openCostInBytes", "128MB")
    try:
        assert one.rdd.getNumPartitions() == 1 < spark.table(wh.histories_table).rdd.getNumPartitions()
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert [(r.propertyNames, [tuple(x) for x in r.readings]) for r in one.collect()] == [
        (["b", "x"], [(None, "Heat", 3.0), (day, None, None), (day, "Heat", 1.0), (day, "Heat", 2.0)])
    ]
    assert [(r.propertyNames, r.readings) for r in jobs.history_of(spark, "1", None, wh).collect()] == [([], [])]
