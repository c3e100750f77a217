"""Unusual values against exact quartiles, loaded at once and load by load."""

import datetime as dt
import math
import random

from meterflow.operators import unusual
from meterflow.plans import jobs
from meterflow.plans.workspace import new_warehouse
from meterflow.schemas import READING_SCHEMA

FIRST = dt.date(2023, 11, 1)


def rows_of(days, draw, location="a"):
    return [("1", location, FIRST + dt.timedelta(n), "Heat", draw.choice([draw.gauss(50, 5), draw.gauss(50, 5), draw.gauss(50, 40)])) for n in days]


def expected(rows):
    daily = {}
    for code, location, day, energy, value in rows:
        if day and value is not None:
            key = (code, location, energy, day)
            daily[key] = max(value, daily.get(key, value))
    groups = {}
    for (*series, day), value in daily.items():
        groups.setdefault((*series, day.weekday()), []).append(value)
    found = set()
    for (*series, day), value in daily.items():
        values = sorted(groups[(*series, day.weekday())])
        q1, q3 = (values[math.ceil(len(values) * share) - 1] for share in (0.25, 0.75))
        if value < q1 - 1.5 * (q3 - q1) or value > q3 + 1.5 * (q3 - q1):
            found.add((*series, day, value))
    return found


def test_loads_with_revisions_give_what_one_load_gives(spark):
    draw = random.Random(9)
    wh, rows = new_warehouse(spark), []
    loads = [rows_of(range(0, 150), draw), rows_of(range(100, 260), draw) + rows_of(range(90), draw, None), [("1", "a", None, "Heat", 9e9), ("1", "a", FIRST, "Heat", None)] + rows_of([3, 400], draw)]
    for load in loads:
        rows += load
        jobs.seed_fact(spark, spark.createDataFrame(load, READING_SCHEMA), wh)
        assert {tuple(r) for r in jobs.find_unusual(spark, wh).collect()} == expected(rows) != set()
    # The last load touched the first and the last quarter alone.
    noted = [r[0] for r in spark.table(f"{wh.sketches_table}_quarters").groupBy("quarter").count().where("count = 3").collect()]
    assert noted == [dt.date(2023, 10, 1)]


def test_quartiles_of_long_histories_stay_within_a_hundredth(spark):
    # 60,000 days hold over 8,000 of each day of the week; their values are their places.
    daily = spark.range(60_000).selectExpr(
        "'1' propertyCode", "'a' locationName", "'Heat' EnergyType", "date_add(date'1850-01-03', cast(id as int)) recordedDate", "cast(floor(id / 7) as double) Value"
    )
    n = 60_000 / 7
    for r in unusual.usual_limits(unusual.value_sketches(daily)).collect():
        q1, q3 = (r.lowest * 2.5 + r.highest * 1.5) / 4, (r.lowest * 1.5 + r.highest * 2.5) / 4
        assert abs(q1 - n / 4) <= n / 100 and abs(q3 - 3 * n / 4) <= n / 100
