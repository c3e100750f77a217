"""Turning landed metering answers into readings and rejects.

A landed response row holds the request (code, reporting group, window), the
HTTP outcome and the raw body.  A 200 body is normally a JSON array with one
object per location and day.  Each element is parsed into Spark's VARIANT type,
which keeps JSON types exact, so a text value, a null value and a number are
told apart and one bad element costs only itself.  Failed or unreadable
responses give no readings and are listed as rejects instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions import (
    answer_array,
    element_fields,
    reading_date,
    reading_value,
    value_is_absent,
)
from meterflow.schemas import READING_COLUMNS, REJECTED_RECORD_COLUMNS, REJECTED_RESPONSE_COLUMNS

# Outcome of one landed response.
NO_ANSWER = "no_answer"  # no HTTP answer arrived (timeout, connection error)
HTTP_STATUS = "http_status"  # an answer other than 200
NOT_JSON_ARRAY = "not_json_array"  # 200 whose body is missing or not a JSON array
EMPTY = "empty"  # 200 with an empty array
DATA = "data"  # 200 with at least one element

# Why one element of a good body gives no reading.
BAD_DATE = "bad_date"
BAD_VALUE = "bad_value"

_REQUEST = ["responseId", "runId", "propertyCode", "reportingGroup", "startDate", "endDate", "fetchedAt"]


def reading_elements(body: Column) -> Column:
    """The elements of an answer body as readings, each with the `reason` why it gives none (NULL if it does).

    Readings are built inside the array, so a later filter on them never parses the
    body again.  NULL unless the body is a JSON array.
    """

    # Functions inside an array run once per mention, so dates and values are read in a step of their own.
    def read(e: Column) -> Column:
        return F.struct(
            e.locationName.alias("locationName"),
            reading_date(e.timestamp).alias("recordedDate"),
            e.reportingGroup.alias("EnergyType"),
            reading_value(e.value).alias("Value"),
            value_is_absent(e.value).alias("absent"),
        )

    def judged(r: Column) -> Column:
        reason = F.when(r.recordedDate.isNull(), F.lit(BAD_DATE)).when(r.Value.isNull() & ~r.absent, F.lit(BAD_VALUE))
        return F.struct(*[r[c].alias(c) for c in ("locationName", "recordedDate", "EnergyType", "Value")], reason.alias("reason"))

    return F.transform(F.transform(F.transform(answer_array(body), element_fields), read), judged)


def outcome(status: Column, answer: Column) -> Column:
    """Outcome of a response from its status and its parsed body."""
    return (
        F.when(status.isNull(), F.lit(NO_ANSWER))
        .when(status != 200, F.lit(HTTP_STATUS))
        .when(answer.isNull(), F.lit(NOT_JSON_ARRAY))
        .when(F.size(answer) == 0, F.lit(EMPTY))
        .otherwise(F.lit(DATA))
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Response metadata with its `outcome`; bodies are parsed only for status 200."""
    answered = responses.select(
        "responseId", "runId", "propertyCode", "reportingGroup", "status",
        F.when(F.col("status") == 200, answer_array(F.col("body"))).alias("answer"),
    )
    return answered.select(
        "responseId", "runId", "propertyCode", "reportingGroup", "status",
        outcome(F.col("status"), F.col("answer")).alias("outcome"),
    )


# Repeated response ids that every task may hold.
HELD_IDS = 1_000_000


def dedupe_responses(responses: DataFrame) -> DataFrame:
    """One row per responseId; copies of a landed row are identical, so any copy serves.

    Few responses land twice.  Their ids are found first, and only their rows are
    shuffled; all others stay where they are read, with their long bodies.
    """
    repeated = responses.groupBy("responseId").count().where(F.col("count") > 1).select("responseId").checkpoint()
    if repeated.count() > HELD_IDS:
        return responses.dropDuplicates(["responseId"])
    ids = F.broadcast(repeated)
    once = responses.join(ids, "responseId", "left_anti")
    return once.unionByName(responses.join(ids, "responseId", "left_semi").dropDuplicates(["responseId"]))


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses that give no readings, once per responseId, with the reason.

    A 200 answer with an empty array is not a reject: the service simply has no
    data for that code.
    """
    return (
        classify_responses(responses)
        .where(F.col("outcome").isin(NO_ANSWER, HTTP_STATUS, NOT_JSON_ARRAY))
        .withColumnRenamed("outcome", "reason")
        .select(*REJECTED_RESPONSE_COLUMNS)
        .dropDuplicates(["responseId"])
    )


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Distinct responses per run, reporting group and outcome."""
    return (
        classify_responses(responses)
        .groupBy("runId", "reportingGroup", "outcome")
        .agg(F.count_distinct("responseId").alias("responses"))
    )


def answer_elements(responses: DataFrame) -> DataFrame:
    """One row per element of every 200 answer that is a JSON array.

    Columns: the request (responseId, runId, propertyCode, reportingGroup,
    startDate, endDate, fetchedAt), the element's 1-based `position`, its
    reading columns and `reason`, which is NULL when the element gives a
    reading and otherwise `bad_date` or `bad_value`.
    """
    parsed = responses.where(F.col("status") == 200).select(
        *_REQUEST, F.posexplode(reading_elements(F.col("body"))).alias("pos", "e")
    )
    return parsed.select(*_REQUEST, (F.col("pos") + 1).cast("int").alias("position"), "e.*")


def element_readings(responses: DataFrame) -> DataFrame:
    """Readings with their request columns and element position (may repeat across copies)."""
    return answer_elements(responses).where(F.col("reason").isNull()).drop("reason")


def parse_readings(responses: DataFrame) -> DataFrame:
    """Readings of every response, each with the responseId it came from.

    A landed row written twice gives its readings once: elements are unique by
    responseId and position.  Different responses with the same content each
    give their readings.
    """
    return (
        element_readings(responses)
        .dropDuplicates(["responseId", "position"])
        .select("responseId", *READING_COLUMNS)
    )


def readings(responses: DataFrame) -> DataFrame:
    """Reading rows (reading-frame columns), duplicates across responses kept."""
    return element_readings(responses).select(*READING_COLUMNS)


def rejected_records(responses: DataFrame) -> DataFrame:
    """Elements of good bodies that give no reading, once per responseId and position."""
    return (
        answer_elements(responses)
        .where(F.col("reason").isNotNull())
        .select(*REJECTED_RECORD_COLUMNS, "runId")
        .dropDuplicates(["responseId", "position"])
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """All responses parsed in one pass, for jobs that need readings and rejects.

    One row per element of a data answer (with `reason` as in
    `answer_elements`), and one row with NULL element columns for every other
    response, carrying its `outcome`.  Materialise it once and derive readings,
    rejected responses and rejected records from it without parsing again.
    """
    # The body is parsed once into a column; outcome and elements then read
    # that column, so no expression re-parses the body per element.
    answered = responses.select(
        *_REQUEST, "status", F.when(F.col("status") == 200, reading_elements(F.col("body"))).alias("answer")
    )
    parsed = answered.select(
        *_REQUEST,
        "status",
        outcome(F.col("status"), F.col("answer")).alias("outcome"),
        F.posexplode_outer("answer").alias("pos", "e"),
    )
    return parsed.select(*_REQUEST, "status", "outcome", (F.col("pos") + 1).cast("int").alias("position"), "e.*")


def parsed_readings(parsed: DataFrame) -> DataFrame:
    """Reading rows (with request columns and position) of a `parse_responses` result."""
    return parsed.where(
        (F.col("outcome") == DATA) & F.col("position").isNotNull() & F.col("reason").isNull()
    )


def parsed_rejected_responses(parsed: DataFrame) -> DataFrame:
    """Rejected responses of a `parse_responses` result, once per responseId."""
    return (
        parsed.where(F.col("outcome").isin(NO_ANSWER, HTTP_STATUS, NOT_JSON_ARRAY))
        .select(*REJECTED_RESPONSE_COLUMNS[:-1], F.col("outcome").alias("reason"))
        .dropDuplicates(["responseId"])
    )


def parsed_rejected_records(parsed: DataFrame) -> DataFrame:
    """Rejected elements of a `parse_responses` result, once per responseId and position."""
    return (
        parsed.where((F.col("outcome") == DATA) & F.col("reason").isNotNull())
        .select(*REJECTED_RECORD_COLUMNS, "runId")
        .dropDuplicates(["responseId", "position"])
    )
