"""Register, fact and backfill queries over whole tables, against plain Python."""

import calendar
import json
import math
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from meterflow.operators import parse
from meterflow.plans import queries as q


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    if not (data_root / request.param / "stored_energy.parquet").exists():
        pytest.skip(f"no {request.param} tables")
    return str(data_root / request.param)


def table(spark, folder, name, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*columns).collect()]


def pieces(rows):
    """(code, location, name) of register rows (location, code, name), one per piece of the code."""
    return [(piece, location, name) for location, code, name in rows if code for piece in re.split(",| ja ", code)]


def delivered(spark, folder):
    """fileId with location, code and name of every object in the files that are whole."""
    found = []
    for file_id, content in table(spark, folder, "register_files", "fileId", "content"):
        try:
            document = json.loads(content or "")
        except ValueError:
            continue
        objects = document if isinstance(document, list) else [document]
        found += [(file_id, *(o.get(k) for k in ("locationName", "propertyCode", "propertyName"))) for o in objects if isinstance(o, dict)]
    return found


def test_delivered_rows(spark, folder):
    expected = delivered(spark, folder)
    assert Counter(map(tuple, q.property_register_json(spark, folder).collect())) == Counter(expected) and expected


def test_register_changes(spark, folder):
    sides = [defaultdict(set), defaultdict(set)]
    for side, rows in zip(sides, (table(spark, folder, "property_register", "locationName", "propertyCode", "propertyName"), [r[1:] for r in delivered(spark, folder)])):
        for code, location, name in pieces(rows):
            side[code, location].add(name)
    before, after = sides
    expected = set()
    for key in {*before, *after}:
        change = "added" if key not in before else "removed" if key not in after else "renamed" if before[key] != after[key] else None
        if change:
            expected.add((*key, change, *(tuple(sorted(n for n in side.get(key, ()) if n is not None)) for side in sides)))
    found = [(*tuple(r)[:3], tuple(r.oldNames), tuple(r.newNames)) for r in q.refresh_property_register(spark, folder).collect()]
    assert set(found) == expected != set() and len(found) == len(expected)


def test_use_per_month(spark, folder):
    days, months = {}, defaultdict(list)
    for code, location, energy, day, value in table(spark, folder, "stored_energy", "propertyCode", "locationName", "EnergyType", "recordedDate", "Value"):
        if day:
            key = (code, location, energy, day)
            days[key] = value if days.get(key) is None else max(days[key], value if value is not None else days[key])
    for (*key, day), value in days.items():
        months[(*key, day.replace(day=1))].append(value)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in q.monthly_energy_use(spark, folder).collect()}
    assert set(found) == set(months)
    for key, values in months.items():
        known = [v for v in values if v is not None]
        use, read, missing = found[key]
        assert (read, missing) == (len(known), calendar.monthrange(key[3].year, key[3].month)[1] - len(known))
        assert use == (pytest.approx(math.fsum(known)) if known else None)


def test_alike_spellings(spark, folder):
    alike = lambda name: unicodedata.normalize("NFC", name).lower().strip(" ")
    registered = {(c, l) for c, l, _ in pieces(table(spark, folder, "property_register", "locationName", "propertyCode", "propertyName")) if l is not None}
    stored = Counter(r for r in table(spark, folder, "stored_energy", "propertyCode", "locationName") if None not in r)
    expected = {(code, name, other, n) for (code, name), n in stored.items() if (code, name) not in registered for c, other in registered if c == code and alike(other) == alike(name)}
    found = [tuple(r) for r in q.match_location_spellings(spark, folder).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_repaired_fact(spark, folder):
    columns = ("propertyCode", "recordedDate", "locationName", "EnergyType", "Value")
    # The shortest decimal form of the value as a 32-bit float, where it is one, and of the double itself otherwise.
    rounded = lambda v: None if v is None else float(Decimal(repr(v)).quantize(Decimal("0.01"), ROUND_HALF_UP))
    expected = {(*rest, rounded(value)) for *rest, value in table(spark, folder, "stored_energy", *columns)}
    found = [tuple(r) for r in q.repair_energy_fact(spark, folder).select(*columns).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_backfilled_days(spark, folder):
    key = ["propertyCode", "locationName", "recordedDate", "EnergyType"]
    held = set(table(spark, folder, "stored_energy", *key)) | {tuple(r) for r in parse.element_readings(q.fetch_responses(spark, folder)).select(*key).collect()}
    answers = spark.read.parquet(f"{folder}/backfill_responses.parquet").withColumnRenamed("round", "runId")
    best = {}
    for *day, value, number, response, position in parse.element_readings(answers).select(*key, "Value", "runId", "responseId", "position").collect():
        if tuple(day) not in held:
            order = (-number, response, position)
            best[tuple(day)] = max(best.get(tuple(day), (order, None)), (order, value), key=lambda b: b[0]) if tuple(day) in best else (order, value)
    expected = {(*day, value, -order[0]) for day, (order, value) in best.items()}
    found = [tuple(r) for r in q.backfill_energy_fact(spark, folder).select(*key, "Value", "round").collect()]
    assert set(found) == expected != set() and len(found) == len(expected)
