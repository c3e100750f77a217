"""The load, ingest and report jobs.

Each job reads its inputs, runs the operators and writes through the table
helpers.  Results that a caller gets back and a later write could change are
materialised first in the shared checkpoint folder, so they never depend on the
table that the job is writing and survive executor loss.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import null_safe_equal
from meterflow.operators import audit, cleanse, fingerprints, histories, incremental, parse, quality, report, runs, series, unusual
from meterflow.plans.workspace import Warehouse, fresh_path, staged
from meterflow.schemas import FACT_COLUMNS, FACT_KEY, PROPERTY_COLUMNS, PROPERTY_KEY, PROPERTY_VALUE_LIMIT, READING_COLUMNS
from meterflow.sources import landing, register, tables
from meterflow.sources.http import RetryPolicy, Transport, with_urls

log = logging.getLogger(__name__)


@dataclass
class RegisterLoad:
    """Outcome of a register load: the table as written and the key audit."""

    table: DataFrame
    audit: Row


def load_property_register(spark: SparkSession, register: DataFrame, warehouse: Warehouse) -> RegisterLoad:
    """Cleanse the register, audit its keys and replace the property table.

    The audit (cleansed rows, duplicated codes, duplicated whole rows, values
    over the source database's 100-character columns) is reported but never
    blocks the write.  The overwrite truncates the table and keeps its
    definition; a failed write raises.
    """
    tables.create_property_table(spark, warehouse.property_table)
    cleansed = cleanse.cleanse_register(register).checkpoint()
    found = audit.key_audit(cleansed).first()
    oversize = audit.oversize_values(cleansed).count()
    log.info(
        "register audit: %s cleansed rows, %s duplicated codes, %s duplicated rows, %s values over %s characters",
        found["cleansedRows"], found["duplicatedCodes"], found["duplicatedRows"], oversize, PROPERTY_VALUE_LIMIT,
    )
    tables.overwrite_table(cleansed, warehouse.property_table)
    return RegisterLoad(spark.table(tables.quote(warehouse.property_table)).select(*PROPERTY_COLUMNS), found)


def quarantine_register(spark: SparkSession, register: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the register rows cleansing drops, with the reason, to their own table."""
    tables.overwrite_table(cleanse.quarantine_blank_codes(register), warehouse.quarantine_table)
    return spark.table(tables.quote(warehouse.quarantine_table))


def seed_fact(spark: SparkSession, stored: DataFrame, warehouse: Warehouse) -> None:
    """Load earlier readings into an empty fact table, rows kept exactly as they are."""
    tables.append_fact(stored.select(*FACT_COLUMNS), warehouse.fact_table)


def _append_missing(rows: DataFrame, table: str, key: list[str], run_id: int | None = None) -> None:
    """Append rows whose key the table lacks, so a rerun lands nothing twice.

    With `run_id`, only that run's partition of the run-partitioned table is read.
    """
    spark = rows.sparkSession
    have = spark.table(tables.quote(table))
    if run_id is not None:
        have = have.where(F.col("runId") == F.lit(run_id))
    # The rows written become part of the table only when all of them are there.
    tables.append_table(rows.join(have.select(*key), key, "left_anti"), table)


def append_new(
    spark: SparkSession,
    incoming: DataFrame,
    warehouse: Warehouse,
    keys: list[str] | None = None,
    materialised: bool = False,
) -> DataFrame:
    """Append the incoming readings the fact lacks; return the appended rows.

    The new rows are fixed (checkpointed) before the write, and a rerun appends
    nothing, which also completes an append that stopped part way.  `materialised` tells
    that `incoming` is read from a table or a checkpoint.
    """
    stored = tables.read_fact(spark, warehouse.fact_table)
    new = incremental.new_rows(incoming, stored, keys, materialised).checkpoint()
    tables.append_fact(new, warehouse.fact_table, dealt=not keys)
    return new.select(*FACT_COLUMNS)


def add_new(incoming: DataFrame, fact_table: str) -> None:
    """Append the incoming readings the fact lacks, for callers that need not know which they were.

    They are compared with the fact and written in one pass.  Rows become part of the table
    only when all of them are there, and a rerun appends nothing.
    """
    readings = staged(incoming.select(*READING_COLUMNS), "readings")
    stored = tables.read_fact(incoming.sparkSession, fact_table)
    tables.append_fact(incremental.new_rows(readings, stored, materialised=True), fact_table, dealt=True)


def ingest_run(
    spark: SparkSession, responses: DataFrame, run_id: int, warehouse: Warehouse
) -> DataFrame:
    """Turn one run's landed responses into readings, land rejects, append new rows.

    Bodies are parsed once; readings, rejected responses and rejected records
    are all derived from that one result.  Returns the appended rows.
    """
    run = responses.where(F.col("runId") == F.lit(run_id))
    parsed = parse.parse_responses(run).checkpoint()
    _append_missing(parse.parsed_rejected_responses(parsed), warehouse.rejected_responses_table, ["responseId"], run_id)
    _append_missing(
        parse.parsed_rejected_records(parsed), warehouse.rejected_records_table, ["responseId", "position"], run_id
    )
    return append_new(spark, parse.parsed_readings(parsed).select(*READING_COLUMNS), warehouse, materialised=True)


def run_order(runs: DataFrame) -> list[int]:
    """Run ids in the order the runs started (a short control list)."""
    return [r["runId"] for r in runs.select("runId", "startedAt").orderBy("startedAt", "runId").collect()]


def weekly_load(spark: SparkSession, responses: DataFrame, runs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replay every landed run in start order onto the fact; return the final fact.

    Bodies of all runs are parsed once into a staging table partitioned by run, of
    which each run reads its own part, lands its rejects and appends its new readings.
    The staging table is dropped when all runs are loaded.  Every step appends only rows the
    table lacks, so a second replay adds nothing.
    """
    staging = tables.quote(f"{warehouse.database}.parsed_{uuid.uuid4().hex[:12]}")
    parse.parse_responses(responses).write.partitionBy("runId").saveAsTable(staging)
    parsed = spark.table(staging)
    for run_id in run_order(runs):
        mine = parsed.where(F.col("runId") == F.lit(run_id))
        _append_missing(parse.parsed_rejected_responses(mine), warehouse.rejected_responses_table, ["responseId"], run_id)
        _append_missing(
            parse.parsed_rejected_records(mine), warehouse.rejected_records_table, ["responseId", "position"], run_id
        )
        append_new(spark, parse.parsed_readings(mine).select(*READING_COLUMNS), warehouse, materialised=True)
    spark.sql(f"DROP TABLE {staging}")
    return tables.read_fact(spark, warehouse.fact_table)


def resume_runs(
    spark: SparkSession,
    owed: DataFrame,
    resuming: DataFrame,
    warehouse: Warehouse,
    transport: Transport | None = None,
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Fetch what stopped runs still owe, append the new readings and record the `resuming` runs.

    `owed` are the open requests of the stopped runs (`runs.stopped_run_backlog`) with
    what the transport needs.  `resuming` has the load runs' columns; each row's
    resumesRunId names the stopped run in whose place it sends them.  Answers land in the
    warehouse's folder as they come.  Returns the appended rows.  If the job breaks off,
    run it again: it sends only requests without an answer, and appends and records
    nothing twice.
    """
    instead = resuming.select(F.col("runId").alias("_resuming"), F.col("resumesRunId").alias("runId"))
    requests = owed.join(instead, "runId").drop("runId").withColumnRenamed("_resuming", "runId")
    answers = landing.fetch_open(requests, warehouse.path("answers"), transport, policy)
    new = append_new(spark, parse.readings(answers), warehouse)
    _append_missing(resuming, warehouse.load_runs_table, ["runId"])
    return new


def backfill_fact(spark: SparkSession, answers: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the days that `answers` to re-requests bring and the fact lacks; return them with their round.

    A day delivered in one `round` is not asked for again, so the earliest round that
    has it counts, and within it the last answer.  A rerun appends nothing.
    """
    got = parse.element_readings(answers.withColumn("runId", F.col("round").cast("bigint")))
    got = staged(got.select(*FACT_KEY, "Value", F.col("runId").cast("int").alias("round"), "responseId", "position"), "backfill")
    new = incremental.lacking_days(got, tables.read_fact(spark, warehouse.fact_table)).checkpoint()
    tables.append_fact(new, warehouse.fact_table, dealt=True)
    return new.select(*FACT_COLUMNS, "round")


def repair_fact(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Replace the fact with its repaired rows; return the fact."""
    tables.overwrite_fact(quality.repaired_readings(tables.read_fact(spark, warehouse.fact_table)), warehouse.fact_table)
    return tables.read_fact(spark, warehouse.fact_table)


def read_delivery(spark: SparkSession, files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rows of the delivered register files; unreadable files go to a table of their own."""
    register.unreadable_files(files).write.mode("append").saveAsTable(tables.quote(f"{warehouse.database}.unreadable_files"))
    return register.delivered_rows(files)


def refresh_register(spark: SparkSession, files: DataFrame, before: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Replace the property table with a new delivery and return what changed against the register `before`."""
    delivered = read_delivery(spark, files, warehouse).drop("fileId")
    after = load_property_register(spark, delivered, warehouse).table
    return audit.property_changes(cleanse.cleanse_register(before), after)


def upsert_latest(spark: SparkSession, responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge every landed reading into the fact so that the latest answer wins per key.

    The merged rows replace the fact in one step.  Merging the same readings again
    changes nothing.
    """
    stored = tables.read_fact(spark, warehouse.fact_table)
    merged = incremental.latest_readings(parse.element_readings(responses), stored)
    tables.overwrite_fact(merged, warehouse.fact_table, dealt=True)
    return tables.read_fact(spark, warehouse.fact_table)


@dataclass
class PublishedReport:
    """Where the combined report and its measure views were written."""

    report: str
    views: dict[str, str]


def publish_report(
    spark: SparkSession,
    properties: DataFrame,
    fact: DataFrame,
    out_dir: str,
    measures: tuple[str, ...] = ("Heat", "Electricity"),
) -> PublishedReport:
    """Write the combined report and one view per measure as Parquet under `out_dir`.

    The report is computed once into a checkpoint and every output is written
    sorted by day, NULL days first.
    """
    combined = report.attach_readings(properties, fact).checkpoint()
    report_path = f"{out_dir}/combined_report"
    report.by_day(combined).write.mode("errorifexists").parquet(report_path)
    views = {}
    for m in measures:
        path = f"{out_dir}/{m.lower()}_view"
        report.measure_view(combined, m).write.mode("errorifexists").parquet(path)
        views[m] = path
    return PublishedReport(report_path, views)


def refresh_sketches(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Sketch the daily values of those quarters anew whose files changed since the last call; return all sketches.

    Call it after each load.  If it stops before it has noted a quarter, the next call
    sketches that quarter again.
    """
    sketches, noted = warehouse.sketches_table, f"{warehouse.sketches_table}_quarters"
    tables.create_table(spark, sketches, unusual.SKETCHES_DDL, ["quarter"])
    tables.create_table(spark, noted, "quarter DATE, files DECIMAL(38,0)")
    quarter = F.trunc("recordedDate", "quarter").alias("quarter")
    held = fingerprints.day_files(spark.table(tables.quote(warehouse.fact_table))).where("recordedDate IS NOT NULL")
    held = held.groupBy(quarter).agg(F.sum("files").cast("decimal(38,0)").alias("files"))
    changed = held.join(spark.table(tables.quote(noted)), ["quarter", "files"], "left_anti").select("quarter", "files").checkpoint()
    # One date per quarter of the calendar comes to the driver.
    quarters = [r["quarter"] for r in changed.collect()]
    if quarters:
        days = F.lit(False)
        for first in quarters:
            days = days | F.col("recordedDate").between(F.lit(first), F.date_sub(F.add_months(F.lit(first), 3), 1))
        fresh = unusual.value_sketches(unusual.daily_values(tables.read_fact(spark, warehouse.fact_table).where(days)))
        tables.replace_partitions(fresh, sketches)
        tables.append_table(changed, noted)
    return spark.table(tables.quote(sketches))


def find_unusual(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Stored daily values far outside what their series shows on that day of the week."""
    limits = unusual.usual_limits(refresh_sketches(spark, warehouse))
    return unusual.unusual_readings(unusual.daily_values(tables.read_fact(spark, warehouse.fact_table)), limits)


HISTORIES_DDL = (
    "propertyCode STRING, locationName STRING, propertyNames ARRAY<STRING>, "
    "readings ARRAY<STRUCT<recordedDate: DATE, EnergyType: STRING, Value: DOUBLE>>, propertyKey BIGINT"
)


def publish_histories(spark: SparkSession, cleansed: DataFrame, fact: DataFrame, warehouse: Warehouse, buckets: int = 64) -> DataFrame:
    """Store the fact by property and publish one record per property with its whole history.

    The records lie in buckets by `propertyKey`, so that `history_of` opens one bucket.
    """
    stored = tables.store_by_property(fact, warehouse.fact_by_property_table, buckets)
    records = histories.property_histories(cleansed, stored).withColumn("propertyKey", F.xxhash64(*PROPERTY_KEY))
    tables.create_table(spark, warehouse.histories_table, HISTORIES_DDL, buckets=(buckets, ["propertyKey"]))
    tables.overwrite_table(records.repartition(buckets, "propertyKey"), warehouse.histories_table)
    return spark.table(tables.quote(warehouse.histories_table)).drop("propertyKey")


def history_of(spark: SparkSession, code: str | None, location: str | None, warehouse: Warehouse) -> DataFrame:
    """The published record of one property."""
    asked = [F.lit(code).cast("string"), F.lit(location).cast("string")]
    records = spark.table(tables.quote(warehouse.histories_table)).where(F.col("propertyKey") == F.xxhash64(*asked))
    return records.where(F.col("propertyCode").eqNullSafe(asked[0]) & F.col("locationName").eqNullSafe(asked[1])).drop("propertyKey")


VERSIONS_DDL = (
    "propertyCode STRING, locationName STRING, EnergyType STRING, version INT, Value DOUBLE, "
    "validFrom TIMESTAMP, validTo TIMESTAMP, recordedDate DATE"
)


def build_versions(spark: SparkSession, responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write every version of each daily reading to its table, by day, and return it."""
    tables.create_table(spark, warehouse.versions_table, VERSIONS_DDL, ["recordedDate"])
    versions = series.reading_versions(parse.element_readings(responses))
    tables.overwrite_table(versions, warehouse.versions_table)
    return spark.table(tables.quote(warehouse.versions_table)).select(*versions.columns)


def publish_dir(spark: SparkSession) -> str:
    """A fresh shared folder for published reports."""
    return fresh_path(spark, "report")


def backfill_missing_days(
    spark: SparkSession,
    element_readings: DataFrame,
    transport: Transport | None,
    out_dir: str,
    base_url: str,
    max_rounds: int = 3,
    policy: RetryPolicy = RetryPolicy(),
    prepare=None,
) -> DataFrame:
    """Re-request missing days round after round until all arrive or rounds run out.

    Each round asks, per run, code and reporting group, for the span from its
    first to its last still-missing day, lands the answers under `out_dir`, and
    drops the days they deliver.  `prepare`, if given, may add columns to each
    round's requests for the transport (credentials, routing).  Returns every
    originally missing day with `deliveredInRound` (NULL if it never arrived)
    and the delivered `Value`.
    """
    wanted = ["runId", "propertyCode", "locationName", "EnergyType", "missingDate"]
    missing = runs.missing_days(element_readings).checkpoint()
    remaining = missing
    found = None
    for round_no in range(1, max_rounds + 1):
        if remaining.isEmpty():
            break
        requests = remaining.groupBy("runId", "propertyCode", F.col("EnergyType").alias("reportingGroup")).agg(
            F.min("missingDate").alias("startDate"), F.max("missingDate").alias("endDate")
        )
        if prepare is not None:
            requests = prepare(requests)
        landed = landing.fetch_open(with_urls(requests, base_url), f"{out_dir}/round={round_no}", transport, policy)
        got = (
            parse.element_readings(landed)
            .select(
                "runId", "propertyCode", "locationName", "EnergyType",
                F.col("recordedDate").alias("missingDate"), "Value",
            )
            .dropDuplicates(wanted)
        )
        got = got.withColumn("deliveredInRound", F.lit(round_no))
        asked = (
            remaining.alias("m").join(got.alias("g"), null_safe_equal("m", "g", wanted), "left")
            .select(*[F.col(f"m.{c}").alias(c) for c in wanted], "g.Value", "g.deliveredInRound")
            .checkpoint()
        )
        delivered = asked.where("deliveredInRound IS NOT NULL")
        found = delivered if found is None else found.unionByName(delivered)
        remaining = asked.where("deliveredInRound IS NULL").select(*wanted)
    undelivered = remaining.select(
        *wanted, F.lit(None).cast("double").alias("Value"), F.lit(None).cast("int").alias("deliveredInRound")
    )
    return undelivered if found is None else found.unionByName(undelivered)
