"""Readings far outside what their series usually shows on a day of the week.

What is usual comes from quantile sketches of the series' daily values, one per
series, day of the week and calendar quarter.  Sketches of different quarters
merge, so a load only has to sketch the quarters it touches anew, and a revised
day replaces its old value instead of counting twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions import null_safe_equal
from meterflow.schemas import SERIES_KEY

SKETCHES_DDL = "propertyCode STRING, locationName STRING, EnergyType STRING, weekday INT, sketch BINARY, quarter DATE"

# Keeps a quartile within a hundredth of the values of its true place, and exact for fewer values than this.
SKETCH_SIZE = 800

# How many distances between the quartiles a usual value may lie beyond them.
USUAL_REACH = 1.5

_GROUP = [*SERIES_KEY, "weekday"]


def daily_values(fact: DataFrame) -> DataFrame:
    """The greatest stored value of each series and day; copies and revisions count once."""
    known = fact.where("recordedDate IS NOT NULL AND Value IS NOT NULL")
    return known.groupBy(*SERIES_KEY, "recordedDate").agg(F.max("Value").alias("Value"))


def value_sketches(daily: DataFrame) -> DataFrame:
    """One sketch of the daily values per series, day of the week and quarter."""
    dated = daily.select(*SERIES_KEY, F.weekday("recordedDate").alias("weekday"), "Value", F.trunc("recordedDate", "quarter").alias("quarter"))
    return dated.groupBy(*_GROUP, "quarter").agg(F.kll_sketch_agg_double("Value", SKETCH_SIZE).alias("sketch"))


def usual_limits(sketches: DataFrame) -> DataFrame:
    """The lowest and the highest usual value of each series and day of the week, over all its quarters."""
    whole = sketches.groupBy(*_GROUP).agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    quartile = lambda share: F.kll_sketch_get_quantile_double("sketch", F.lit(share))
    both = whole.select(*_GROUP, quartile(0.25).alias("q1"), quartile(0.75).alias("q3"))
    reach = USUAL_REACH * (F.col("q3") - F.col("q1"))
    return both.select(*_GROUP, (F.col("q1") - reach).alias("lowest"), (F.col("q3") + reach).alias("highest"))


def unusual_readings(daily: DataFrame, limits: DataFrame) -> DataFrame:
    """The daily values outside their limits."""
    dated = daily.withColumn("weekday", F.weekday("recordedDate"))
    joined = dated.alias("d").join(limits.alias("l"), null_safe_equal("d", "l", _GROUP))
    return joined.where("d.Value < l.lowest OR d.Value > l.highest").select(*[f"d.{c}" for c in daily.columns])
