"""Scalar column expressions.

Everything here is a composition of built-in functions, so it stays inside
whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields of one element of a metering answer; `value` stays a VARIANT so its
# JSON type can be checked before it is turned into a number.
ANSWER_TYPE = "struct<timestamp: string, reportingGroup: string, locationName: string, value: variant>"

# A double quote inside of a JSON string, with the backslashes before its own one.
_QUOTE_IN_STRING = r'((?<!\\)(?:\\\\)*)\\(?:"|u0022)'

# JSON number types as `schema_of_variant` names them.
_NUMBER_TYPES = ("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")


def split_pattern(delimiters: Iterable[str]) -> str:
    """Regular expression that matches any of the literal `delimiters`.

    Pieces are split left to right without overlap, which for the register's
    delimiters equals splitting on each delimiter in turn.
    """
    parts = [re.escape(d) for d in delimiters]
    if not parts or any(not d for d in delimiters):
        raise ValueError("delimiters must be non-empty strings")
    return "|".join(parts)


def reading_date(timestamp: Column) -> Column:
    """Date of a reading: the leading YYYY-MM-DD of its timestamp text.

    Any time of day or offset after the date is ignored, so the date is kept as
    written.  Text that does not start with a real calendar date gives NULL.
    """
    head = F.substring(timestamp, 1, 10)
    return F.when(
        timestamp.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), head.try_cast("date")
    )


def value_is_number(value: Column) -> Column:
    """True when a VARIANT holds a JSON number."""
    kind = F.schema_of_variant(value)
    return kind.startswith("DECIMAL") | kind.isin(*_NUMBER_TYPES)


def value_is_absent(value: Column) -> Column:
    """True when a reading has no value or JSON null, which a reading may."""
    return value.isNull() | F.is_variant_null(value)


def reading_value(value: Column, scale: int = 2) -> Column:
    """Numeric reading value rounded half away from zero; NULL if not a number."""
    return F.when(value_is_number(value), F.round(value.try_cast("double"), scale))


def answer_array(body: Column) -> Column:
    """The answer body as an array of VARIANT elements.

    NULL unless the whole body is one JSON array, so HTML, other text and JSON
    objects are told apart from `[]`.  Each element is a VARIANT of its own, so only an
    element, not the body, must stay within a VARIANT's size.  If an object repeats a
    key, that element alone becomes NULL.
    """

    def elements(text: Column, kind: str) -> Column:
        # A second array behind the body shows whether the body ended with its own bracket.
        parsed = F.array(F.from_json(F.concat(F.lit("["), text, F.lit(',["end"]]')), f"array<array<{kind}>>"))
        return F.transform(parsed, lambda p: F.when(F.size(p) == 2, p[0]))[0]

    # As texts, an object and a string that holds an object look alike.  Without the
    # double quotes inside of strings, only the object itself is still one.
    unquoted = F.regexp_replace(body, _QUOTE_IN_STRING, "$1'")
    is_object = lambda text: F.schema_of_variant(F.try_parse_json(text)).startswith("OBJECT")
    one_by_one = F.zip_with(elements(body, "string"), elements(unquoted, "string"), lambda text, plain: F.when(is_object(plain), F.try_parse_json(text)))
    return F.coalesce(elements(body, "variant"), one_by_one)


def element_fields(element: Column) -> Column:
    """Fields of one answer element; NULL when the element is not an object."""
    return element.try_cast(ANSWER_TYPE)


def form_encode(value: Column) -> Column:
    """application/x-www-form-urlencoded form of the UTF-8 bytes of `value`.

    Letters, digits and `. - * _` stay, a space becomes `+`, every other byte
    becomes `%XX` with upper-case hex digits.
    """
    return F.url_encode(value)


def null_safe_equal(left: str, right: str, columns: Sequence[str]) -> Column:
    """Join condition comparing `columns` of two aliased frames with NULL equal to NULL."""
    return reduce(and_, (F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns))
