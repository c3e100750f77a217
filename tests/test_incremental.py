import datetime as dt

import pytest

from meterflow.operators import incremental
from meterflow.plans import jobs
from meterflow.plans.workspace import new_warehouse
from meterflow.schemas import FACT_KEY, READING_SCHEMA
from meterflow.sources import tables

D = dt.date(2024, 1, 16)


def _df(spark, rows):
    return spark.createDataFrame(rows, READING_SCHEMA)


def _rows(df):
    return sorted(tuple("" if v is None else v for v in r) for r in df.collect())


def test_new_rows_compare_whole_rows_null_safely(spark):
    stored = _df(spark, [
        ("P1", "L1", D, "Heat", 1.5),
        ("P2", "L2", D, "Heat", None),
        ("P3", None, D, "Heat", 2.0),
        ("P4", "L4", D, "Heat", 1.5),
    ])
    incoming = _df(spark, [
        ("P0", "L0", D, "Heat", 3.0),
        ("P0", "L0", D, "Heat", 3.0),  # one row, twice
        ("P1", "L1", D, "Heat", 1.5),  # already stored
        ("P2", "L2", D, "Heat", None),  # stored with a NULL value
        ("P3", None, D, "Heat", 2.0),  # stored with a NULL location
        ("P4", "L4", D, "Heat", 2.5),  # revised value
    ])
    got = _rows(incremental.new_rows(incoming, stored))
    assert got == _rows(_df(spark, [("P0", "L0", D, "Heat", 3.0), ("P4", "L4", D, "Heat", 2.5)]))
    by_key = _rows(incremental.new_rows(incoming, stored, keys=FACT_KEY))
    assert by_key == _rows(_df(spark, [("P0", "L0", D, "Heat", 3.0)]))


def test_exact_doubles_do_not_cancel_widened_floats(spark):
    stored = _df(spark, [("P1", "L1", D, "Heat", 12.34000015258789)])
    incoming = _df(spark, [("P1", "L1", D, "Heat", 12.34)])
    assert len(incremental.new_rows(incoming, stored).collect()) == 1


def test_conflicting_keys_fail(spark):
    stored = _df(spark, [("P9", "L9", D, "Heat", 1.0)])
    incoming = _df(spark, [("P1", "L1", D, "Heat", 1.0), ("P1", "L1", D, "Heat", 2.0)])
    with pytest.raises(incremental.ConflictingReadingsError, match="P1"):
        incremental.new_rows(incoming, stored, keys=FACT_KEY)


def test_append_twice_appends_once(spark):
    wh = new_warehouse(spark, "test")
    jobs.seed_fact(spark, _df(spark, [("P1", "L1", D, "Heat", 1.5), ("P1", "L1", D, "Heat", 1.5)]), wh)
    incoming = _df(spark, [("P1", "L1", D, "Heat", 1.5), ("P2", "L2", D, "Heat", None), ("P2", "L2", D, "Heat", None)])
    first = jobs.append_new(spark, incoming, wh)
    assert first.count() == 1
    again = jobs.append_new(spark, incoming, wh)
    assert again.count() == 0
    fact = tables.read_fact(spark, wh.fact_table)
    assert fact.count() == 3  # the stored copy stays duplicated, the new row appears once


def test_latest_answer_wins(spark):
    t1, t2 = dt.datetime(2024, 1, 1, 3), dt.datetime(2024, 1, 8, 3)
    readings = spark.createDataFrame(
        [
            ("P1", "L1", D, "Heat", 1.0, t1, 10, 1),
            ("P1", "L1", D, "Heat", None, t2, 11, 1),  # latest answer says NULL
            ("P2", "L2", D, "Heat", 5.0, t2, 12, 1),
            ("P2", "L2", D, "Heat", 6.0, t2, 12, 2),  # same answer, later element
        ],
        "propertyCode string, locationName string, recordedDate date, EnergyType string, Value double, "
        "fetchedAt timestamp, responseId long, position int",
    )
    stored = _df(spark, [("P1", "L1", D, "Heat", 9.0), ("P3", "L3", D, "Heat", 1.0), ("P3", "L3", D, "Heat", 4.0), ("P4", "L4", D, "Heat", None)])
    got = {(r.propertyCode): r.Value for r in incremental.latest_readings(readings, stored).collect()}
    assert got == {"P1": None, "P2": 6.0, "P3": 4.0, "P4": None}
