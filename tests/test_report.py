import datetime as dt

from meterflow.operators import report
from meterflow.schemas import READING_SCHEMA

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _dim(spark, rows):
    return spark.createDataFrame(rows, "propertyCode string, locationName string, propertyName string")


def _fact(spark, rows):
    return spark.createDataFrame(rows, READING_SCHEMA)


def test_left_report_keeps_properties_without_readings(spark):
    dim = _dim(spark, [
        ("P1", "A", "one"),
        ("P1", "B", "one at B"),  # one code at two locations
        ("P2", None, "no location"),
        ("P3", "C", "dup"),
        ("P3", "C", "dup"),  # duplicate dimension row
        ("P4", "D", "no readings"),
    ])
    fact = _fact(spark, [
        ("P1", "A", D2, "Heat", 1.0),
        ("P1", "B", D1, "Heat", 2.0),
        ("P2", None, D1, "Heat", 3.0),  # NULL never matches
        ("P3", "C", D1, "Electricity", 4.0),
        ("P9", "Z", D1, "Heat", 5.0),  # unknown property
    ])
    rows = report.combined_report(dim, fact).collect()
    got = sorted((r.propertyCode, r.locationName or "", r.recordedDate or dt.date.min, r.Value or 0.0) for r in rows)
    assert got == sorted([
        ("P1", "A", D2, 1.0), ("P1", "B", D1, 2.0), ("P2", "", dt.date.min, 0.0),
        ("P3", "C", D1, 4.0), ("P3", "C", D1, 4.0), ("P4", "D", dt.date.min, 0.0),
    ])
    days = [r.recordedDate for r in rows]
    assert days[:2] == [None, None] and days[2:] == sorted(days[2:])
    inner = report.combined_report(dim, fact, how="inner").count()
    assert inner == 4
    assert report.semi_filter(fact, dim).count() == 3
    assert sorted(r.propertyCode for r in report.unknown_readings(fact, dim).collect()) == ["P2", "P9"]


def test_measure_view_names_the_value(spark):
    dim = _dim(spark, [("P1", "A", "one")])
    fact = _fact(spark, [("P1", "A", D2, "Heat", 1.0), ("P1", "A", D1, "Heat", 2.0), ("P1", "A", D1, "heat", 3.0)])
    view = report.measure_view(report.attach_readings(dim, fact), "Heat")
    assert view.columns == ["propertyCode", "locationName", "recordedDate", "Heat"]
    assert [(r.recordedDate, r.Heat) for r in view.collect()] == [(D1, 2.0), (D2, 1.0)]


def test_first_n_orders_nulls_first_by_code_point(spark):
    dim = _dim(spark, [("b", "x", "Ä"), ("a", "x", "Z"), ("c", "x", None), ("d", "x", "A")])
    got = [r.propertyCode for r in report.first_n(dim, 3).collect()]
    assert got == ["c", "d", "a"]
