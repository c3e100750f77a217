"""Views of stored series against plain Python."""

import datetime as dt
import json
import random
from collections import defaultdict

import pytest

from meterflow.operators import parse, series
from meterflow.plans import queries
from meterflow.schemas import READING_SCHEMA
from meterflow.sources.register import floor_areas

FIRST = dt.date(2024, 1, 1)
day = lambda n: FIRST + dt.timedelta(n)


def daily(rows):
    found = {}
    for code, location, date, energy, value in rows:
        if date is not None and value is not None:
            key = (code, location, energy, date)
            found[key] = max(value, found.get(key, value))
    return found


def stored(spark, small_dir):
    return daily(map(tuple, queries.stored_energy(spark, small_dir).collect()))


def test_missing_days_lie_between_their_neighbours(spark, small_dir):
    by_series, expected = defaultdict(dict), {}
    for (*key, date), value in stored(spark, small_dir).items():
        by_series[tuple(key)][date] = value
    for key, values in by_series.items():
        known = sorted(values)
        for n in range((known[-1] - known[0]).days + 1):
            d = known[0] + dt.timedelta(n)
            s, e = max(k for k in known if k <= d), min(k for k in known if k >= d)
            estimate = values[s] if s == e else values[s] + (values[e] - values[s]) * ((d - s).days / (e - s).days)
            expected[(*key, d)] = (estimate, d not in values)
    found = {tuple(r)[:4]: (r.Value, r.estimated) for r in queries.complete_daily_series(spark, small_dir).collect()}
    assert set(found) == set(expected) and any(estimated for _, estimated in found.values())
    assert all(found[k][1] == expected[k][1] and found[k][0] == pytest.approx(expected[k][0]) for k in expected)


def test_use_per_area_adds_codes_and_takes_the_greatest_area(spark):
    # Made-up delivery with areas as text, zero, repeated and in a file that broke off.
    objects = [{"locationName": "a", "floorArea": 100}, {"locationName": "a", "floorArea": 200.0}, {"locationName": "b", "floorArea": "900"}, {"locationName": "b", "floorArea": 0}, {"floorArea": 5},
               {"locationName": "c", "address": {"floorArea": 7}}]
    files = spark.createDataFrame([(1, json.dumps(objects)), (2, '{"locationName": "d", "floorArea": 50}'), (3, '[{"locationName": "a", "floorArea": 999}')], "fileId long, content string")
    assert sorted(map(tuple, floor_areas(files).collect())) == [("a", 200.0), ("d", 50.0)]
    rows = [("1", "a", day(0), "Heat", 10.0), ("1", "a", day(0), "Heat", 30.0), ("2", "a", day(0), "Heat", 20.0), ("2", "a", day(1), "Heat", 10.0), ("1", "a", day(3), None, 8.0), ("1", None, day(0), "Heat", 1.0), ("1", "d", None, "Heat", 1.0)]
    found = series.use_per_area(queries.unusual.daily_values(spark.createDataFrame(rows, READING_SCHEMA)), floor_areas(files))
    assert sorted(map(tuple, found.collect()), key=repr) == [("a", "Heat", 200.0, 2, 30.0, 0.15), ("a", None, 200.0, 1, 8.0, 0.04)]


def test_versions_follow_the_deliveries(spark, small_dir):
    deliveries = defaultdict(dict)
    rows = parse.element_readings(queries.fetch_responses(spark, small_dir)).collect()
    for r in sorted(rows, key=lambda r: r.position):
        deliveries[r.propertyCode, r.locationName, r.EnergyType, r.recordedDate][r.fetchedAt, r.responseId] = r.Value
    expected = set()
    for key, values in deliveries.items():
        kept = []
        for (at, _), value in sorted(values.items()):
            if not kept or kept[-1][0] != value:
                kept.append((value, at))
        ends = [at for _, at in kept[1:]] + [None]
        expected |= {(*key, n, value, at, end) for n, ((value, at), end) in enumerate(zip(kept, ends), 1)}
    found = queries.build_reading_versions(spark, small_dir).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) and max(r.version for r in found) > 1


def test_forecast_beats_repeating_last_week(spark, data_root):
    tables_dir, last = f"{data_root}/sf0.01", dt.date(2026, 8, 30)
    known = stored(spark, tables_dir)
    found = {tuple(r)[:4]: r.forecast for r in queries.forecast_energy_use(spark, tables_dir).collect()}
    begun = {key[:3] for key in known if key[3] <= last}
    assert set(found) == {(*key, last + dt.timedelta(n)) for key in begun for n in range(1, 15)} and min(found.values()) >= 0
    error = repeated = 0.0
    for (*key, date), forecast in found.items():
        same = [date - dt.timedelta(7 * n) for n in range(1, 20)]
        same = next((known[(*key, d)] for d in same if d <= last and (*key, d) in known), None)
        if same is not None and (*key, date) in known:
            error += abs(known[(*key, date)] - forecast)
            repeated += abs(known[(*key, date)] - same)
    assert error < 0.7 * repeated


def test_forecast_ignores_later_rows_and_needs_little_history(spark):
    draw = random.Random(1)
    rows = [("1", "a", day(n), "Heat", 100.0 + n + 20 * (day(n).weekday() > 4)) for n in range(60)] + [("2", None, day(50), None, 5.0), ("3", "a", day(1), "Heat", 7.0), ("4", "a", day(90), "Heat", 7.0)]
    forecast = lambda rows: {tuple(r) for r in series.forecast_use(queries.unusual.daily_values(spark.createDataFrame(rows, READING_SCHEMA)), day(59)).collect()}
    found = forecast(rows)
    assert found == forecast(rows + [("1", "a", day(60 + n), "Heat", draw.random() * 999) for n in range(20)])
    assert {(r[0], r[4]) for r in found if r[0] != "1"} == {("2", 5.0), ("3", 7.0)} and len(found) == 3 * 14
    assert all(abs(r[4] - (100 + (r[3] - FIRST).days + 20 * (r[3].weekday() > 4))) < 6 for r in found if r[0] == "1")


def test_a_series_of_zeros_is_forecast_as_zero(spark):
    rows = [("1", "a", day(n), "Heat", 0.0) for n in range(40)] + [("2", "a", day(3), "Heat", 0.0)]
    found = series.forecast_use(queries.unusual.daily_values(spark.createDataFrame(rows, READING_SCHEMA)), day(39)).collect()
    assert len(found) == 2 * 14 and {r.forecast for r in found} == {0.0}
