"""Register deliveries, backfills, repairs and the views that plan them, on small made-up tables."""

import datetime as dt

import pytest

from meterflow.operators import audit, quality, report
from meterflow.plans import jobs
from meterflow.plans.workspace import new_warehouse
from meterflow.schemas import READING_SCHEMA, RESPONSE_SCHEMA
from meterflow.sources import register, tables

DAY = dt.date(2024, 2, 1)


def day(n):
    return DAY + dt.timedelta(days=n)


def test_files_give_their_objects_or_are_set_aside(spark):
    texts = [
        '[{"propertyName": "a\\u00e4", "propertyCode": "1",\r\n "address": {"propertyName": "no"}}, {}]',
        '{"locationName": "x", "propertyCode": null}', "[]", '[{"propertyCode": "1"}, {"prop', "", None,
        '{"propertyCode": "1"} {"propertyCode": "2"}',
    ]
    files = spark.createDataFrame(list(enumerate(texts)), "fileId long, content string")
    got = sorted((tuple(r) for r in register.delivered_rows(files).collect()), key=str)
    assert got == [(0, None, "1", "aä"), (0, None, None, None), (1, "x", None, None)]
    assert sorted(r.fileId for r in register.unreadable_files(files).collect()) == [3, 4, 5, 6]


def test_property_changes(spark):
    schema = "propertyCode string, locationName string, propertyName string"
    before = spark.createDataFrame([("1", "a", "x"), ("2", None, "x"), ("3", "a", "x"), ("4", "a", "x")], schema)
    after = spark.createDataFrame([("1", "a", "x"), ("1", "a", "x"), ("2", None, None), ("4", "a", "z"), ("4", "a", "b"), ("5", "a", None)], schema)
    assert {tuple(map(str, r)) for r in audit.property_changes(before, after).collect()} == {
        ("2", "None", "renamed", "['x']", "[]"), ("3", "a", "removed", "['x']", "[]"),
        ("4", "a", "renamed", "['x']", "['b', 'z']"), ("5", "a", "added", "[]", "[]"),
    }


def test_monthly_use_counts_each_day_once(spark):
    rows = [("1", "a", day(0), "Heat", 2.0), ("1", "a", day(0), "Heat", 3.0), ("1", "a", day(1), "Heat", None), ("1", "a", None, "Heat", 9.0), ("1", None, day(40), "Heat", None)]
    got = {(r.locationName, r.month.month, r.energyUse, r.daysRead, r.daysMissing) for r in report.monthly_use(spark.createDataFrame(rows, READING_SCHEMA)).collect()}
    assert got == {("a", 2, 3.0, 1, 28), (None, 3, None, 0, 31)}


def test_spellings_match_across_unicode_forms_and_case(spark):
    rows = [("1", "Mäki ", DAY, "Heat", 1.0)] * 2 + [("1", "exact", DAY, "Heat", 1.0), ("2", "mäki", DAY, "Heat", 1.0), (None, "x", DAY, "Heat", 1.0)]
    known = spark.createDataFrame([("1", "MÄKI", "n"), ("1", "exact", "n"), ("1", "EXACT", "n")], "propertyCode string, locationName string, propertyName string")
    got = [tuple(r) for r in report.spelling_matches(spark.createDataFrame(rows, READING_SCHEMA), known).collect()]
    assert got == [("1", "Mäki ", "MÄKI", 2)]


def test_repair_changes_nothing_twice(spark):
    rows = [("1", "a", DAY, "Heat", 12.34000015258789), ("1", "a", DAY, "Heat", 12.34), ("1", "a", DAY, "Heat", None)]
    once = quality.repaired_readings(spark.createDataFrame(rows, READING_SCHEMA))
    assert {r.Value for r in once.collect()} == {12.34, None} and once.count() == quality.repaired_readings(once).count() == 2


def _answer(id, run, value, at=DAY, location="a"):
    body = f'[{{"timestamp": "{at}", "reportingGroup": "Heat", "locationName": "{location}", "value": {value}}}]'
    return (id, run, "1", "Heat", DAY, day(6), 1, dt.datetime(2024, 3, 1), 200, body, None)


def test_backfill_takes_the_first_round_and_appends_once(spark):
    wh = new_warehouse(spark)
    jobs.seed_fact(spark, spark.createDataFrame([("1", "a", DAY, "Heat", 5.0)], READING_SCHEMA), wh)
    answers = spark.createDataFrame([_answer(1, 1, 6), _answer(2, 1, 7, day(1)), _answer(3, 1, 8, day(1)), _answer(4, 2, 9, day(1))], RESPONSE_SCHEMA).withColumnRenamed("runId", "round")
    assert [(r.recordedDate, r.Value, r.round) for r in jobs.backfill_fact(spark, answers, wh).collect()] == [(day(1), 8.0, 1)]
    assert jobs.backfill_fact(spark, answers, wh).count() == 0
    assert tables.read_fact(spark, wh.fact_table).count() == 2


class OneAnswer:
    """Made-up service that gives every request the same reading."""

    def __call__(self, request, attempt):
        return 200, f'[{{"timestamp": "{DAY}", "reportingGroup": "Heat", "locationName": "{request["propertyCode"]}", "value": 6}}]', None


def test_failed_overwrite_keeps_the_old_rows(spark):
    table = f"{new_warehouse(spark).database}.short_names"
    tables.create_property_table(spark, table, limit=3)
    schema = "propertyCode string, locationName string, propertyName string"
    tables.overwrite_table(spark.createDataFrame([("1", "a", "b")], schema), table)
    with pytest.raises(Exception):
        tables.overwrite_table(spark.createDataFrame([("2", "a", "b"), ("3", "a", "too long")], schema), table)
    assert [tuple(r) for r in spark.table(table).collect()] == [("1", "a", "b")]
