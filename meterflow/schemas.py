"""Column names and Spark schemas shared by every job."""

from pyspark.sql import types as T

# Register as delivered: one JSON object per record.
REGISTER_SCHEMA = T.StructType(
    [
        T.StructField("locationName", T.StringType()),
        T.StructField("propertyCode", T.StringType()),
        T.StructField("propertyName", T.StringType()),
    ]
)

# Property dimension: one row per code and location, in table order.
PROPERTY_COLUMNS = ["propertyCode", "locationName", "propertyName"]

# A property is identified by its code and its location together.
PROPERTY_KEY = ["propertyCode", "locationName"]

# Reading frame, in the order readings are built and reported.
READING_COLUMNS = ["propertyCode", "locationName", "recordedDate", "EnergyType", "Value"]
READING_SCHEMA = T.StructType(
    [
        T.StructField("propertyCode", T.StringType()),
        T.StructField("locationName", T.StringType()),
        T.StructField("recordedDate", T.DateType()),
        T.StructField("EnergyType", T.StringType()),
        T.StructField("Value", T.DoubleType()),
    ]
)

# Fact table column order (its DDL order differs from the reading frame).
FACT_COLUMNS = ["propertyCode", "recordedDate", "locationName", "EnergyType", "Value"]

# Intended grain of the fact: one reading per property, day and energy type.
FACT_KEY = ["propertyCode", "locationName", "recordedDate", "EnergyType"]

# A series is one energy type at one property location.
SERIES_KEY = ["propertyCode", "locationName", "EnergyType"]

# Planned request to the metering service.
REQUEST_COLUMNS = ["runId", "propertyCode", "reportingGroup", "startDate", "endDate"]

# One landed answer (or failure) of the metering service.
RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("responseId", T.LongType()),
        T.StructField("runId", T.LongType()),
        T.StructField("propertyCode", T.StringType()),
        T.StructField("reportingGroup", T.StringType()),
        T.StructField("startDate", T.DateType()),
        T.StructField("endDate", T.DateType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetchedAt", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)
RESPONSE_COLUMNS = RESPONSE_SCHEMA.names

REJECTED_RESPONSE_COLUMNS = ["responseId", "runId", "propertyCode", "reportingGroup", "status", "reason"]
REJECTED_RECORD_COLUMNS = ["responseId", "position", "reason"]

# The property table's string columns hold at most this many characters.
PROPERTY_VALUE_LIMIT = 100

# Reporting groups that load runs request unless told otherwise.
DEFAULT_GROUPS = ("Electricity", "Heat")

# Look-back of a load run: the window runs from as-of minus this many days to as-of.
DEFAULT_LOOKBACK_DAYS = 14

# Days that one request may span, both ends counted: as many as a load run's window has.
LONGEST_REQUEST = DEFAULT_LOOKBACK_DAYS + 1
