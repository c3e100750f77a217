"""One entry function per query, each taking (spark, tables_dir).

`tables_dir` is a folder holding the input tables as `<name>.parquet`:
property_register, fetch_responses, stored_energy, reporting_groups and
load_runs.  Queries that write create their tables in a fresh warehouse under
the shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import audit, cleanse, incremental, parse, quality, report, series, unusual
from meterflow.plans import jobs, sync
from meterflow.plans.workspace import fresh_path, new_warehouse
from meterflow.schemas import (
    FACT_COLUMNS,
    FACT_KEY,
    PROPERTY_COLUMNS,
    READING_COLUMNS,
    REGISTER_SCHEMA,
    RESPONSE_COLUMNS,
    RESPONSE_SCHEMA,
)
from meterflow.sources import tables
from meterflow.sources.register import floor_areas

DEFAULT_RUN = 202611291
FIRST_RUN = 202609061
DEFAULT_BASE_URL = "https://metering.example/daily"

# Chosen properties up to this many go to the readings; with more, Spark chooses the join.
SENT_ROWS = 10_000


# ---------------------------------------------------------------- inputs


def register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw register, read with its fixed schema."""
    return spark.read.schema(REGISTER_SCHEMA).parquet(f"{tables_dir}/property_register.parquet")


def cleansed_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.cleanse_register(register(spark, tables_dir))


def stored_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_parquet_table(spark, tables_dir, "stored_energy").select(*READING_COLUMNS)


def fetch_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(RESPONSE_SCHEMA).parquet(f"{tables_dir}/fetch_responses.parquet").select(*RESPONSE_COLUMNS)


def load_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_parquet_table(spark, tables_dir, "load_runs")


def run_responses(spark: SparkSession, tables_dir: str, run_id: int) -> DataFrame:
    return fetch_responses(spark, tables_dir).where(F.col("runId") == F.lit(run_id))


# ---------------------------------------------------------------- register


def filter_blank_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.filter_blank_codes(register(spark, tables_dir))


def split_property_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleansed_register(spark, tables_dir)


def split_property_codes_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.cleanse_register(register(spark, tables_dir), trim=True)


def code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.group_counts(cleansed_register(spark, tables_dir), ["propertyCode"])


def full_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.group_counts(cleansed_register(spark, tables_dir), PROPERTY_COLUMNS)


def duplicate_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.duplicate_groups(cleansed_register(spark, tables_dir), ["propertyCode"])


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.duplicate_groups(cleansed_register(spark, tables_dir), PROPERTY_COLUMNS)


def key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.key_audit(cleansed_register(spark, tables_dir))


def codes_at_several_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.codes_at_several_locations(cleansed_register(spark, tables_dir))


def oversize_register_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.oversize_values(cleansed_register(spark, tables_dir))


def quarantine_register_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = new_warehouse(spark)
    return jobs.quarantine_register(spark, register(spark, tables_dir), wh)


def load_property_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = new_warehouse(spark)
    return jobs.load_property_register(spark, register(spark, tables_dir), wh).table


def overwrite_property_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = new_warehouse(spark)
    tables.overwrite_table(cleansed_register(spark, tables_dir), wh.property_table)
    return spark.table(tables.quote(wh.property_table)).select(*PROPERTY_COLUMNS)


def property_register_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the register's next delivery, as its files hold them."""
    return jobs.read_delivery(spark, tables.read_parquet_table(spark, tables_dir, "register_files"), new_warehouse(spark))


def refresh_property_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the next delivery and list the properties it adds, removes or renames."""
    files = tables.read_parquet_table(spark, tables_dir, "register_files")
    return jobs.refresh_register(spark, files, register(spark, tables_dir), new_warehouse(spark))


# ---------------------------------------------------------------- requests


# ---------------------------------------------------------------- responses


def dedupe_landed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.dedupe_responses(fetch_responses(spark, tables_dir))


def parse_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.parse_readings(fetch_responses(spark, tables_dir)).select(
        "responseId", *FACT_COLUMNS
    )


def rejected_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = new_warehouse(spark)
    tables.append_table(parse.rejected_responses(fetch_responses(spark, tables_dir)), wh.rejected_responses_table)
    return spark.table(tables.quote(wh.rejected_responses_table)).select(
        "responseId", "runId", "propertyCode", "reportingGroup", "status", "reason"
    )


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = new_warehouse(spark)
    tables.append_table(parse.rejected_records(fetch_responses(spark, tables_dir)), wh.rejected_records_table)
    return spark.table(tables.quote(wh.rejected_records_table)).select("responseId", "position", "reason")


def response_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.response_outcomes(fetch_responses(spark, tables_dir))


# ---------------------------------------------------------------- incremental load


def new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    incoming = parse.readings(fetch_responses(spark, tables_dir))
    return incremental.new_rows(incoming, stored_energy(spark, tables_dir)).select(*FACT_COLUMNS)


def new_rows_by_key(spark: SparkSession, tables_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    incoming = parse.readings(run_responses(spark, tables_dir, run_id))
    return incremental.new_rows(incoming, stored_energy(spark, tables_dir), keys=FACT_KEY).select(*FACT_COLUMNS)


def first_load_rows(spark: SparkSession, tables_dir: str, run_id: int = FIRST_RUN) -> DataFrame:
    wh = new_warehouse(spark)
    jobs.append_new(spark, parse.readings(run_responses(spark, tables_dir, run_id)), wh)
    return tables.read_fact(spark, wh.fact_table).select(*FACT_COLUMNS)


def _seeded(spark: SparkSession, tables_dir: str):
    wh = new_warehouse(spark)
    jobs.seed_fact(spark, stored_energy(spark, tables_dir), wh)
    return wh


def ingest_run_readings(spark: SparkSession, tables_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    wh = _seeded(spark, tables_dir)
    return jobs.ingest_run(spark, fetch_responses(spark, tables_dir), run_id, wh).select(*FACT_COLUMNS)


def append_new_readings(spark: SparkSession, tables_dir: str, run_id: int = DEFAULT_RUN) -> DataFrame:
    wh = _seeded(spark, tables_dir)
    jobs.append_new(spark, parse.readings(run_responses(spark, tables_dir, run_id)), wh)
    return tables.read_fact(spark, wh.fact_table).select(*READING_COLUMNS)


def weekly_energy_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _seeded(spark, tables_dir)
    final = jobs.weekly_load(spark, fetch_responses(spark, tables_dir), load_runs(spark, tables_dir), wh)
    return final.select(*FACT_COLUMNS)


def sync_changed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all landed readings and bring a copy of the fact, made before, up to date: the days replaced."""
    wh = _seeded(spark, tables_dir)
    copy = f"{wh.database}.property_energy_copy"
    tables.create_fact_table(spark, copy)
    tables.append_fact(tables.read_fact(spark, wh.fact_table), copy, dealt=True)
    jobs.append_new(spark, parse.readings(fetch_responses(spark, tables_dir)), wh)
    return sync.sync_days(spark, wh.fact_table, copy, wh.fingerprints_table)


def daily_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unusual.daily_values(stored_energy(spark, tables_dir))


def complete_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A value for every day of each stored series, missing days estimated from their neighbours."""
    return series.complete_series(daily_values(spark, tables_dir))


def energy_use_per_floor_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average daily energy use of each building, also per unit of its floor area."""
    areas = floor_areas(tables.read_parquet_table(spark, tables_dir, "register_files"))
    return series.use_per_area(daily_values(spark, tables_dir), areas)


def build_reading_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each daily reading with the time it was valid."""
    return jobs.build_versions(spark, fetch_responses(spark, tables_dir), new_warehouse(spark))


def forecast_energy_use(spark: SparkSession, tables_dir: str, last_day: dt.date = dt.date(2026, 8, 30)) -> DataFrame:
    """Expected daily energy use of each series for the fortnight after `last_day`."""
    return series.forecast_use(daily_values(spark, tables_dir), last_day)


def unusual_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings far outside what their series usually shows on that day of the week."""
    return jobs.find_unusual(spark, _seeded(spark, tables_dir))


def upsert_latest_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _seeded(spark, tables_dir)
    return jobs.upsert_latest(spark, fetch_responses(spark, tables_dir), wh).select(*FACT_COLUMNS)


def widened_value_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    incoming = parse.readings(fetch_responses(spark, tables_dir))
    return quality.widened_value_matches(incoming, stored_energy(spark, tables_dir))


def backfill_energy_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the days that recorded answers to re-requests bring and all loads missed."""
    wh = _seeded(spark, tables_dir)
    jobs.add_new(parse.readings(fetch_responses(spark, tables_dir)), wh.fact_table)
    return jobs.backfill_fact(spark, tables.read_parquet_table(spark, tables_dir, "backfill_responses"), wh)


# ---------------------------------------------------------------- stored fact


def repair_energy_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.repair_fact(spark, _seeded(spark, tables_dir))


def monthly_energy_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.monthly_use(stored_energy(spark, tables_dir))


def match_location_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.spelling_matches(stored_energy(spark, tables_dir), cleansed_register(spark, tables_dir))


def read_stored_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_energy(spark, tables_dir)


def readings_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.by_day(stored_energy(spark, tables_dir))


def revised_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.revised_readings(stored_energy(spark, tables_dir))


def stored_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_rows(stored_energy(spark, tables_dir))


def fact_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.fact_key_audit(stored_energy(spark, tables_dir))


def reading_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reading_coverage(stored_energy(spark, tables_dir))


def approx_distinct_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.approx_distinct_series(stored_energy(spark, tables_dir))


# ---------------------------------------------------------------- reports


def combined_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.combined_report(cleansed_register(spark, tables_dir), stored_energy(spark, tables_dir))


def inner_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.combined_report(
        cleansed_register(spark, tables_dir), stored_energy(spark, tables_dir), how="inner"
    )


def semi_filter_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.semi_filter(stored_energy(spark, tables_dir), cleansed_register(spark, tables_dir))


def unknown_property_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.unknown_readings(stored_energy(spark, tables_dir), cleansed_register(spark, tables_dir))


def properties_without_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.without_readings(cleansed_register(spark, tables_dir), stored_energy(spark, tables_dir))


def publish_property_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One published record per property with its names and its whole energy history."""
    return jobs.publish_histories(spark, cleansed_register(spark, tables_dir), stored_energy(spark, tables_dir), new_warehouse(spark))


def first_n_properties(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return report.first_n(cleansed_register(spark, tables_dir), n)


def first_n_report(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    chosen = report.first_n(cleansed_register(spark, tables_dir), n)
    return report.combined_report(chosen, stored_energy(spark, tables_dir), broadcast_dim=n <= SENT_ROWS)


def measure_view(spark: SparkSession, tables_dir: str, measure: str = "Water") -> DataFrame:
    joined = report.attach_readings(cleansed_register(spark, tables_dir), stored_energy(spark, tables_dir), "inner")
    return report.measure_view(joined, measure)


def heat_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure_view(spark, tables_dir, "Heat")


def electricity_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    return measure_view(spark, tables_dir, "Electricity")


def publish_energy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = jobs.publish_report(
        spark, cleansed_register(spark, tables_dir), stored_energy(spark, tables_dir), jobs.publish_dir(spark)
    )
    return report.by_day(spark.read.parquet(out.report).select(*report.REPORT_COLUMNS))


# ---------------------------------------------------------------- streams

# As a pattern, the name matches the table whether it is one file or a folder of part files.
RESPONSES_TABLE = "fetch_responses.parque[t]"
