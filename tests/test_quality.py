from pyspark.sql import functions as F

from meterflow.operators import quality
from meterflow.plans import queries as q


def test_approx_distinct_series_within_five_percent(spark, data_root):
    fact = q.stored_energy(spark, str(data_root / "sf0.01"))
    approx = {r.EnergyType: (r.approxSeries, r.exactRows) for r in quality.approx_distinct_series(fact).collect()}
    pairs = fact.select(
        "EnergyType",
        F.struct(F.col("propertyCode"), F.col("propertyCode").isNull(), F.col("locationName"), F.col("locationName").isNull()).alias("p"),
    )
    exact = {r.EnergyType: (r.n, r.rows) for r in pairs.groupBy("EnergyType").agg(
        F.count_distinct("p").alias("n"), F.count(F.lit(1)).alias("rows")).collect()}
    assert approx.keys() == exact.keys()
    for group, (estimate, rows) in approx.items():
        n, exact_rows = exact[group]
        assert rows == exact_rows
        assert abs(estimate - n) <= 0.05 * n


def test_fact_key_audit_law(spark, small_dir):
    row = quality.fact_key_audit(q.stored_energy(spark, small_dir)).first()
    assert row.conflictingKeys <= row.repeatedKeys <= row.keys <= row.rows
