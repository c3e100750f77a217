"""Column expressions built only from Spark's built-in functions."""

from meterflow.functions.columns import (
    ANSWER_TYPE,
    answer_array,
    element_fields,
    form_encode,
    null_safe_equal,
    reading_date,
    reading_value,
    split_pattern,
    value_is_absent,
    value_is_number,
)

__all__ = [
    "ANSWER_TYPE",
    "answer_array",
    "element_fields",
    "form_encode",
    "null_safe_equal",
    "reading_date",
    "reading_value",
    "split_pattern",
    "value_is_absent",
    "value_is_number",
]
