import datetime as dt
import json

from pyspark.sql import functions as F

from meterflow.operators import parse
from meterflow.schemas import RESPONSE_SCHEMA

# Made-up landed answers covering each kind of good and bad response.
GOOD = (
    '[{"timestamp": "2024-01-16T00:00:00", "reportingGroup": "Heat", "locationName": "LOC-2", "value": 12.3456, "unit": "kWh"},'
    ' {"timestamp": "2024-01-17T00:30:00+02:00", "reportingGroup": "Heat", "locationName": "LOC-2", "value": 7, "unit": "kWh"},'
    ' {"timestamp": "2024-01-18T00:00:00", "reportingGroup": "Heat", "locationName": "LOC-3", "value": null, "unit": "kWh"},'
    ' {"timestamp": "2024-02-30T00:00:00", "reportingGroup": "Heat", "locationName": "LOC-2", "value": 1.0, "unit": "kWh"},'
    ' {"timestamp": "", "reportingGroup": "Heat", "locationName": "LOC-2", "value": 1.0, "unit": "kWh"},'
    ' {"timestamp": "2024-01-19T00:00:00", "reportingGroup": "Heat", "locationName": "LOC-2", "value": "n/a", "unit": "kWh"},'
    ' 5,'
    ' {"timestamp": "2024-01-20", "reportingGroup": "Heat", "locationName": "LOC-2", "value": 2.675, "unit": "kWh"},'
    ' {"timestamp": "2024-01-21T00:00:00", "reportingGroup": "Heat", "locationName": "LOC-2", "unit": "kWh"}]'
)


def _responses(spark):
    t = dt.datetime(2024, 1, 30, 3, 0)
    d0, d1 = dt.date(2024, 1, 16), dt.date(2024, 1, 30)

    def row(rid, status, body, error=None, code="P2"):
        return (rid, 1, code, "Heat", d0, d1, 1, t, status, body, error)

    rows = [
        row(1, 200, GOOD),
        row(1, 200, GOOD),  # the same landed row written twice
        row(2, 200, "[]"),
        row(3, 200, "<html><body>Maintenance</body></html>"),
        row(4, 200, '{"error": "quota exceeded"}'),
        row(5, 404, '{"message": "Not found"}', "HTTP 404"),
        row(6, None, None, "timeout after 30 s"),
        row(7, 500, "<html>oops</html>", "HTTP 500"),
        row(8, 200, None),
        row(9, 200, GOOD, code="P9"),  # same content, another response
    ]
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def test_readings_from_good_elements(spark):
    got = sorted(
        (r.responseId, r.propertyCode, r.locationName, str(r.recordedDate), r.EnergyType, r.Value)
        for r in parse.parse_readings(_responses(spark)).collect()
    )
    expected = []
    for rid, code in [(1, "P2"), (9, "P9")]:
        expected += [
            (rid, code, "LOC-2", "2024-01-16", "Heat", 12.35),
            (rid, code, "LOC-2", "2024-01-17", "Heat", 7.0),
            (rid, code, "LOC-3", "2024-01-18", "Heat", None),
            (rid, code, "LOC-2", "2024-01-20", "Heat", 2.68),
            (rid, code, "LOC-2", "2024-01-21", "Heat", None),
        ]
    assert got == sorted(expected, key=lambda r: tuple("" if v is None else v for v in r))


def test_rejected_records_keep_position_and_reason(spark):
    got = sorted((r.responseId, r.position, r.reason) for r in parse.rejected_records(_responses(spark)).collect())
    per = [(4, "bad_date"), (5, "bad_date"), (6, "bad_value"), (7, "bad_date")]
    assert got == sorted([(1, p, why) for p, why in per] + [(9, p, why) for p, why in per])


def test_rejected_responses_and_outcomes(spark):
    responses = _responses(spark)
    got = sorted((r.responseId, r.reason) for r in parse.rejected_responses(responses).collect())
    assert got == [
        (3, "not_json_array"), (4, "not_json_array"), (5, "http_status"),
        (6, "no_answer"), (7, "http_status"), (8, "not_json_array"),
    ]
    outcomes = {r.outcome: r.responses for r in parse.response_outcomes(responses).collect()}
    assert outcomes == {"data": 2, "empty": 1, "not_json_array": 3, "http_status": 2, "no_answer": 1}


def test_single_pass_parse_agrees_with_separate_views(spark):
    responses = _responses(spark)
    parsed = parse.parse_responses(responses)
    a = sorted(map(tuple, parse.parsed_rejected_responses(parsed).select("responseId", "reason").collect()))
    b = sorted(map(tuple, parse.rejected_responses(responses).select("responseId", "reason").collect()))
    assert a == b
    c = parse.parsed_readings(parsed).dropDuplicates(["responseId", "position"]).count()
    assert c == parse.parse_readings(responses).count()


def _one_body(spark, body):
    row = (1, 1, "P2", "Heat", dt.date(2024, 1, 1), dt.date(2024, 1, 2), 1, dt.datetime(2024, 1, 3), 200, body, None)
    responses = spark.createDataFrame([row], RESPONSE_SCHEMA)
    readings = [(str(r.recordedDate), r.Value) for r in parse.parse_readings(responses).collect()]
    records = sorted((r.position, r.reason) for r in parse.rejected_records(responses).collect())
    return readings, records, [r.reason for r in parse.rejected_responses(responses).collect()]


def test_text_after_the_closing_bracket_spoils_the_body(spark):
    good = '{"timestamp": "2024-01-01", "value": 1}'
    for rest in ["x", "]", ", 3", "[]"]:
        assert _one_body(spark, f"[{good}]{rest}") == ([], [], ["not_json_array"])
    assert _one_body(spark, f" [{good}] \n") == ([("2024-01-01", 1.0)], [], [])


def test_json_inside_a_string_is_no_reading(spark):
    assert _one_body(spark, r'["{\"timestamp\": \"2024-01-01\", \"value\": 1}"]') == ([], [(1, "bad_date")], [])


def test_repeated_key_costs_only_its_element(spark):
    body = '[{"timestamp": "2024-01-01", "value": 1, "value": 2}, {"timestamp": "2024-01-02", "value": 3}]'
    assert _one_body(spark, body) == ([("2024-01-02", 3.0)], [(1, "bad_date")], [])


def test_body_larger_than_one_variant(spark):
    element = '{"timestamp": "2024-01-01", "value": 1, "note": "' + "x" * 1_000_000 + '"}'
    row = (1, 1, "P2", "Heat", dt.date(2024, 1, 1), dt.date(2024, 1, 2), 1, dt.datetime(2024, 1, 3), 200, element, None)
    responses = spark.createDataFrame([row], RESPONSE_SCHEMA)
    long = responses.withColumn("body", F.concat(F.lit("["), F.repeat(F.concat("body", F.lit(",")), 299), "body", F.lit("]")))
    assert parse.parse_readings(long).count() == 300


def test_text_that_holds_an_object_is_no_reading(spark):
    # Made-up answer: beside an object that repeats a key, strings hold what looks like readings.
    reading = {"timestamp": "2024-01-16", "reportingGroup": "Heat", "locationName": 'The "Hall" \\', "value": 1.5}
    repeated = json.dumps(reading)[:-1] + ', "value": 2}'
    inner = json.dumps(json.dumps(reading))
    strings = [inner, inner.replace('\\"', "\\u0022"), json.dumps("{}"), json.dumps("a \\"), json.dumps('"')]
    body = f"[{', '.join([repeated, json.dumps(reading), *strings, '5', json.dumps(reading)])}]"
    responses = _responses(spark).where("responseId = 2").withColumn("body", F.lit(body))
    found = parse.answer_elements(responses).orderBy("position").collect()
    assert [r.reason for r in found] == ["bad_date", None, *["bad_date"] * 6, None]
    assert [(r.locationName, r.Value) for r in found if r.reason is None] == [('The "Hall" \\', 1.5)] * 2
