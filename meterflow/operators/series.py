"""What stored series say about a building: complete days, use per area, versions and forecasts.

All views start from daily values: the greatest stored value of a series and
day, so copies and revisions count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.operators.incremental import dealt_by_day
from meterflow.schemas import FACT_KEY, SERIES_KEY

# Days that a forecast covers, days of history that it learns from, and values that show a trend.
FORECAST_DAYS, LEARNED_DAYS, TREND_VALUES = 14, 42, 14


def complete_series(daily: DataFrame) -> DataFrame:
    """Every day of each series from its first to its last value, missing days on the line between their neighbours.

    `daily` has the series' columns, recordedDate and Value.  `estimated` tells the days
    that were missing.
    """
    order = Window.partitionBy(*SERIES_KEY).orderBy("recordedDate")
    end, after = F.lead("recordedDate").over(order), F.lead("Value").over(order)
    spans = daily.select(*SERIES_KEY, F.col("recordedDate").alias("start"), "Value", end.alias("end"), after.alias("after"))
    # Each value brings the days up to the next one, so a series is sorted once and never joined.
    last = F.coalesce(F.date_sub("end", 1), "start")
    days = spans.select("*", F.explode(F.sequence("start", last)).alias("recordedDate"))
    share = F.datediff("recordedDate", "start") / F.datediff("end", "start")
    estimated = F.col("recordedDate") != F.col("start")
    value = F.when(estimated, F.col("Value") + (F.col("after") - F.col("Value")) * share).otherwise(F.col("Value"))
    return days.select(*SERIES_KEY, "recordedDate", value.alias("Value"), estimated.alias("estimated"))


def use_per_area(daily: DataFrame, areas: DataFrame) -> DataFrame:
    """Average daily use per building and energy type, also per unit of floor area.

    `areas` has locationName and a positive floorArea.  A building's codes are added up;
    energy types never are.
    """
    use = daily.where("locationName IS NOT NULL").groupBy("locationName", "EnergyType").agg(
        F.count_distinct("recordedDate").alias("days"), F.sum("Value").alias("total")
    )
    daily_use = F.col("total") / F.col("days")
    return use.join(areas, "locationName").select(
        "locationName", "EnergyType", "floorArea", "days", daily_use.alias("dailyUse"), (daily_use / F.col("floorArea")).alias("usePerArea")
    )


def reading_versions(element_readings: DataFrame) -> DataFrame:
    """Every value that a day of a series has had, numbered, with the time it was valid.

    `element_readings` carry fetchedAt, responseId and position.  Deliveries of one day
    are ordered by fetchedAt, then responseId; of a response that holds a day twice, the
    last element counts.  The newest version has no end.  The result is dealt by day.
    """
    day = [*FACT_KEY, "share"]
    dealt = dealt_by_day(element_readings.select(*FACT_KEY, "fetchedAt", "responseId", "position", "Value"))
    deliveries = dealt.groupBy(*day, "fetchedAt", "responseId").agg(F.max_by(F.struct("Value"), "position").Value.alias("Value"))
    order = Window.partitionBy(*day).orderBy("fetchedAt", "responseId")
    first = F.row_number().over(order) == 1
    changed = deliveries.select("*", (first | ~F.col("Value").eqNullSafe(F.lag("Value").over(order))).alias("changed")).where("changed")
    return changed.select(
        *SERIES_KEY,
        "recordedDate",
        F.row_number().over(order).alias("version"),
        "Value",
        F.col("fetchedAt").alias("validFrom"),
        F.lead("fetchedAt").over(order).alias("validTo"),
    )


def forecast_use(daily: DataFrame, last_day: dt.date) -> DataFrame:
    """Expected daily values of each series for the fortnight after `last_day`.

    A line through the last six weeks is carried on, as use rises and falls with the
    season, and each day of the week is scaled by how its values lay to that line.  With
    few recent values their mean is carried on, and without any the series' latest value.
    Later rows have no influence.
    """
    end = F.lit(last_day).cast("date")
    known = daily.where(F.col("recordedDate") <= end).select("*", F.datediff("recordedDate", end).alias("t"))
    recent = F.when(F.col("t") > -LEARNED_DAYS, F.col("Value"))
    on = [F.when(F.weekday("recordedDate") == day, recent) for day in range(7)]
    time = lambda values: F.when(values.isNotNull(), F.col("t"))
    sums = [F.struct(F.sum(v).alias("y"), F.count(v).alias("n"), F.sum(time(v)).alias("t")) for v in on]
    series = known.groupBy(*SERIES_KEY).agg(
        F.count(recent).alias("n"), F.avg(recent).alias("mean"), F.regr_slope(recent, F.col("t")).alias("slope"), F.regr_intercept(recent, F.col("t")).alias("level"),
        F.array(*sums).alias("weekdays"), F.max_by("Value", "recordedDate").alias("latest"),
    )
    trend = F.coalesce(F.col("n") >= TREND_VALUES, F.lit(False)) & F.col("slope").isNotNull()
    line = series.withColumn("slope", F.when(trend, F.col("slope")).otherwise(0.0)).withColumn("level", F.when(trend, F.col("level")).otherwise(F.coalesce("mean", "latest")))
    days = line.select("*", F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, FORECAST_DAYS))).alias("recordedDate"))
    day = F.element_at("weekdays", F.weekday("recordedDate") + 1)
    fitted = day.n * F.col("level") + day.t * F.col("slope")
    # Spark may divide before it looks at the condition, and a series of zeros lies on a line of zeros.
    ratio = F.try_divide(day.y, fitted)
    # A day of the week that lies beyond these bounds has too few values to go by.
    scale = F.when((fitted > 0) & ratio.between(0.25, 4), ratio).otherwise(1.0)
    expected = (F.col("level") + F.col("slope") * F.datediff("recordedDate", end)) * scale
    return days.select(*SERIES_KEY, "recordedDate", F.round(F.greatest(F.lit(0.0), expected), 2).alias("forecast"))
