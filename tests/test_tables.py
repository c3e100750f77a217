import datetime as dt
import json

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from meterflow.plans.workspace import fresh_path, new_warehouse
from meterflow.schemas import PROPERTY_COLUMNS
from meterflow.sources import register, tables


def test_overwrite_truncates_and_keeps_the_definition(spark):
    wh = new_warehouse(spark, "test")
    first = spark.createDataFrame([("old", "x", "stale")], "propertyCode string, locationName string, propertyName string")
    tables.overwrite_table(first, wh.property_table)
    # Columns in another order are matched by name.
    second = spark.createDataFrame([("L", "N", "P")], "locationName string, propertyName string, propertyCode string")
    tables.overwrite_table(second, wh.property_table)
    got = spark.table(tables.quote(wh.property_table)).select(*PROPERTY_COLUMNS).collect()
    assert [tuple(r) for r in got] == [("P", "L", "N")]


def test_limited_columns_reject_long_values(spark):
    wh = new_warehouse(spark, "test")
    table = f"{wh.database}.limited_property"
    tables.create_property_table(spark, table, limit=100)
    long = spark.createDataFrame([("P", "L", "n" * 101)], "propertyCode string, locationName string, propertyName string")
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        tables.overwrite_table(long, table)
    assert spark.table(tables.quote(table)).count() == 0


def test_register_json_files_read_with_fixed_schema(spark):
    path = fresh_path(spark, "register-json")
    import os

    os.makedirs(path)
    docs = [
        [{"propertyCode": "1,2", "locationName": " Kärki ", "propertyName": None, "extra": 1}],
        [{"propertyCode": "3"}, {"locationName": "X", "propertyCode": "", "propertyName": "Y"}],
    ]
    for i, doc in enumerate(docs):
        with open(os.path.join(path, f"part-{i}.json"), "w", encoding="utf-8") as fh:
            fh.write(json.dumps(doc, indent=2, ensure_ascii=False))
    df = register.read_register_json(spark, f"{path}/*.json")
    assert df.columns == ["locationName", "propertyCode", "propertyName"]
    assert sorted(df.collect(), key=lambda r: r.propertyCode) == [
        Row(locationName="X", propertyCode="", propertyName="Y"),
        Row(locationName=" Kärki ", propertyCode="1,2", propertyName=None),
        Row(locationName=None, propertyCode="3", propertyName=None),
    ]


NAMES = "propertyCode string, locationName string, propertyName string"


def test_failed_replacement_changes_nothing_and_readers_keep_their_rows(spark):
    wh = new_warehouse(spark, "test")
    tables.overwrite_table(spark.createDataFrame([("1", "a", "old")], NAMES), wh.property_table)
    before = spark.table(wh.property_table)
    # The last of many rows fails when the others have been written.
    broken = spark.range(2000).selectExpr("cast(id as string) propertyCode", "'a' locationName", "if(id = 1999, raise_error('broken'), 'new') propertyName")
    with pytest.raises(Exception, match="broken"):
        tables.overwrite_table(broken, wh.property_table)
    assert [tuple(r) for r in spark.table(wh.property_table).collect()] == [("1", "a", "old")]
    former = tables.overwrite_table(spark.createDataFrame([("2", "b", "new")], NAMES), wh.property_table)
    assert [tuple(r) for r in spark.table(wh.property_table).collect()] == [("2", "b", "new")]
    assert [tuple(r) for r in before.collect()] == [tuple(r) for r in spark.read.parquet(former).select(*PROPERTY_COLUMNS).collect()] == [("1", "a", "old")]
    tables.append_table(spark.createDataFrame([("3", "c", "more")], NAMES), wh.property_table)
    assert spark.table(wh.property_table).count() == 2
    assert [r.tableName for r in spark.sql(f"SHOW TABLES IN {wh.database} LIKE 'property_*'").collect()] == ["property_energy"]


def test_fact_is_replaced_from_itself_and_by_day(spark):
    wh = new_warehouse(spark, "test")
    day = lambda n: dt.date(2024, 1, n) if n else None
    fact = lambda *rows: spark.createDataFrame([("1", day(n), "a", "Heat", value) for n, value in rows], tables.FACT_DDL)
    stored = lambda: sorted(((r.recordedDate.day if r.recordedDate else 0, r.Value) for r in tables.read_fact(spark, wh.fact_table).collect()))
    tables.append_fact(fact((1, 1.0), (2, 2.0), (0, 0.5)), wh.fact_table)
    tables.overwrite_fact(tables.read_fact(spark, wh.fact_table).where("Value < 2").withColumn("Value", F.col("Value") + 1), wh.fact_table)
    assert stored() == [(0, 1.5), (1, 2.0)]
    tables.append_fact(fact((3, 3.0)), wh.fact_table)
    tables.replace_partitions(fact((1, 7.0), (1, 8.0), (0, 9.0)), wh.fact_table)
    assert stored() == [(0, 9.0), (1, 7.0), (1, 8.0), (3, 3.0)]
