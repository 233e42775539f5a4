"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""

from quarry.functions.scalars import (
    CONTROL_AND_SPACE,
    TOKEN_DELIMITERS,
    classify_type,
    conditional,
    full_match,
    int_text_to_int,
    is_boolean_text,
    is_double_text,
    is_int_text,
    is_long_text,
    is_text_with_letter,
    java_trim,
    lenient_cast,
    month_of,
    nest,
    reformat_date,
    replace_regex,
    round_half_up,
    shape_mask,
    tokenize,
)

__all__ = [
    "CONTROL_AND_SPACE",
    "TOKEN_DELIMITERS",
    "classify_type",
    "conditional",
    "full_match",
    "int_text_to_int",
    "is_boolean_text",
    "is_double_text",
    "is_int_text",
    "is_long_text",
    "is_text_with_letter",
    "java_trim",
    "lenient_cast",
    "month_of",
    "nest",
    "reformat_date",
    "replace_regex",
    "round_half_up",
    "shape_mask",
    "tokenize",
]
