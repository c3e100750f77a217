"""A copy of the fact follows it day by day and stays untouched elsewhere."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from meterflow.operators import incremental, parse
from meterflow.operators.fingerprints import day_fingerprints
from meterflow.plans import queries, sync
from meterflow.plans.workspace import new_warehouse
from meterflow.schemas import FACT_COLUMNS
from meterflow.sources import tables


def prints(spark, rows):
    df = spark.createDataFrame(rows, tables.FACT_DDL)
    return {r.recordedDate: tuple(r)[1:] for r in day_fingerprints(df.repartition(3)).collect()}


def test_fingerprints_ignore_order_but_not_copies_or_nulls(spark):
    day = dt.date(2024, 1, 1)
    rows = [("1", day, "a", "Heat", float(i)) for i in range(20)] + [("1", day, None, "x", 1.0), (None, None, "a", "Heat", None)]
    shuffled = random.Random(1).sample(rows, len(rows))
    assert prints(spark, rows) == prints(spark, shuffled)
    moved = [*rows[:20], ("1", day, "x", None, 1.0), rows[21]]
    swapped = [*rows[1:], rows[5]]
    assert len({prints(spark, r)[day] for r in (rows, rows + rows[:1], rows + rows[:1] * 2, moved, swapped)}) == 5


def test_only_changed_days_are_read_and_replaced(spark, capsys):
    wh = new_warehouse(spark)
    copy = f"{wh.database}.copy"
    tables.create_fact_table(spark, copy)
    day = lambda n: dt.date(2024, 1, n) if n else None
    fact = lambda *rows: spark.createDataFrame([("1", day(n), "a", "Heat", v) for n, v in rows], tables.FACT_DDL)
    tables.append_fact(fact((0, 1.0), (1, 1.0), (1, 1.0), (2, 2.0), (3, 3.0), (4, 4.0)), copy)
    tables.append_fact(fact((0, 1.0), (0, 2.0), (1, 1.0), (2, 2.0), (3, 3.5), (5, 5.0)), wh.fact_table)
    files = lambda: {(r[0], r[1]) for r in spark.table(copy).select("recordedDate", "_metadata.file_name").distinct().collect()}
    run = lambda: sorted(((r[0].day if r[0] else 0, r[1], r[2]) for r in sync.sync_days(spark, wh.fact_table, copy, wh.fingerprints_table).collect()))
    before = files()
    assert run() == [(0, 1, 2), (1, 2, 1), (3, 1, 1), (4, 1, 0), (5, 0, 1)]
    rows = lambda table: Counter(map(tuple, tables.read_fact(spark, table).collect()))
    assert rows(copy) == rows(wh.fact_table)
    assert {f for f in files() if f[0] == day(2)} == {f for f in before if f[0] == day(2)}
    assert run() == []
    # The next sync reads and remembers the one day that has a new file.
    known = spark.table(wh.fingerprints_table).count()
    tables.append_fact(fact((2, 9.0)), wh.fact_table)
    assert run() == [(2, 1, 2)]
    assert spark.table(wh.fingerprints_table).count() == known + 1
    plan = tables.read_fact(spark, wh.fact_table).where(sync.on_days([day(2), None]))
    plan.explain("formatted")
    scan = capsys.readouterr().out
    assert "Filter" not in scan.split("(1) Scan")[0] and "isnull(recordedDate" in scan.split("PartitionFilters")[1]


def test_copy_of_the_tables_catches_up_with_all_loads(spark, small_dir):
    stored = queries.stored_energy(spark, small_dir).select(*FACT_COLUMNS)
    new = incremental.new_rows(parse.readings(queries.fetch_responses(spark, small_dir)), stored).select(*FACT_COLUMNS)
    per_day = lambda df: {r[0]: r[1] for r in df.groupBy("recordedDate").agg(F.count("*")).collect()}
    before, added = per_day(stored), per_day(new)
    expected = {(day, before.get(day, 0), before.get(day, 0) + n) for day, n in added.items()}
    assert {tuple(r) for r in queries.sync_changed_days(spark, small_dir).collect()} == expected != set()
