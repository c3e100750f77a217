"""Cleansing of the property register.

The register packs several property codes into one field, joined with `,` or
with the Finnish word ` ja ` ("and").  Cleansing drops rows without a code and
unnests the packed field into one row per code; every step is narrow, so it
runs inside the scan's stage without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions import split_pattern
from meterflow.schemas import PROPERTY_COLUMNS

# Delimiters of a packed property code: a comma, and " ja " with one space each side.
CODE_DELIMITERS = (",", " ja ")


def filter_blank_codes(register: DataFrame, column: str = "propertyCode") -> DataFrame:
    """Rows whose `column` is neither NULL nor the empty string.

    White space is a value: `" "` is kept, nothing is trimmed.
    """
    code = F.col(column)
    return register.where(code.isNotNull() & (code != ""))


def quarantine_blank_codes(register: DataFrame, column: str = "propertyCode") -> DataFrame:
    """Rows that `filter_blank_codes` drops, with the reason.

    `reason` is `null_code` or `empty_code`; together with the kept rows they
    make up the register exactly.
    """
    code = F.col(column)
    reason = F.when(code.isNull(), F.lit("null_code")).when(code == "", F.lit("empty_code"))
    return register.select("*", reason.alias("reason")).where(F.col("reason").isNotNull())


def split_codes(
    df: DataFrame,
    column: str = "propertyCode",
    delimiters: Sequence[str] = CODE_DELIMITERS,
    trim: bool = False,
) -> DataFrame:
    """One row per piece of a packed `column`; other columns are repeated.

    Pieces keep their spaces and empty pieces stay (`"a,"` gives `"a"` and
    `""`), so an input row yields one row more than it has delimiters.  With
    `trim=True` each piece loses leading and trailing spaces and empty pieces
    are dropped.
    """
    piece = F.explode(F.split(F.col(column), split_pattern(delimiters), -1))
    others = [c for c in df.columns if c != column]
    out = df.select(piece.alias(column), *others)
    if trim:
        out = out.withColumn(column, F.trim(F.col(column))).where(F.col(column) != "")
    return out


def cleanse_register(register: DataFrame, trim: bool = False) -> DataFrame:
    """The cleansed register: blank codes dropped, packed codes unnested.

    Columns come back in property-table order: propertyCode, locationName,
    propertyName.  Duplicates are kept; the audit reports them.
    """
    kept = filter_blank_codes(register).select(*PROPERTY_COLUMNS)
    return split_codes(kept, trim=trim).select(*PROPERTY_COLUMNS)
