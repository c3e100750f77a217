"""One record per property with everything it has used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.report import READING_PART
from meterflow.schemas import PROPERTY_KEY


def property_histories(cleansed: DataFrame, fact: DataFrame) -> DataFrame:
    """Each registered code and location with its `propertyNames` and `readings`, both sorted and without copies.

    Readings are (recordedDate, EnergyType, Value), in that order, NULLs first; revised
    values all stay.  A NULL location is a property of its own that has no readings, and
    lists without entries are empty.  A history has at most a few rows per day, so it is
    gathered where its property's readings are; a fact stored by property is not shuffled.
    """
    names = cleansed.groupBy(*PROPERTY_KEY).agg(F.sort_array(F.collect_set("propertyName")).alias("propertyNames"))
    reading = F.struct(*READING_PART)
    readings = fact.where(" AND ".join(f"{c} IS NOT NULL" for c in PROPERTY_KEY)).groupBy(*PROPERTY_KEY).agg(F.sort_array(F.collect_set(reading)).alias("readings"))
    none = F.array().cast(readings.schema["readings"].dataType)
    return names.join(readings, PROPERTY_KEY, "left").select(*PROPERTY_KEY, "propertyNames", F.coalesce("readings", none).alias("readings"))
