"""Column expressions shared by the jobs and reports.

All of them are built from Spark's own functions, so they run inside generated
code on the executors. The one exception is ``names.name_key``, which needs
Unicode normalization and runs as an Arrow-batched pandas function on distinct
texts only.
"""

from podium.functions.convert import (
    boolean_value,
    double_value,
    integer_ok,
    integer_value,
    is_boolean_text,
    is_decimal_text,
    is_integer_text,
)
from podium.functions.dates import DATE_FORMATS, parse_edition_date
from podium.functions.tokens import MISSING_TOKENS, is_missing, null_if_missing

__all__ = [
    "DATE_FORMATS",
    "MISSING_TOKENS",
    "boolean_value",
    "double_value",
    "integer_ok",
    "integer_value",
    "is_boolean_text",
    "is_decimal_text",
    "is_integer_text",
    "is_missing",
    "null_if_missing",
    "parse_edition_date",
]
