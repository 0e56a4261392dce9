"""Strict text-to-value conversions for standings fields.

Each converter comes as a pair: ``*_value`` gives the typed value (null when the
text is null or does not convert) and ``*_ok`` tells whether a present text
converts, so that a caller can quarantine the record instead of silently
nulling the field. Inputs are expected to have missing tokens nulled already.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z: $ would also match before a final line break.
# An optionally signed decimal integer.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# The integer part of a whole-number text such as '12', '-3' or '1100.0' (the whole text must match).
WHOLE_NUMBER_GROUP = r"^([+-]?[0-9]+)(?:\.0*)?\z"
# A decimal number with optional fraction and exponent ('1', '0.5', '.5', '1e-3').
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_integer_text(c: Column) -> Column:
    """An optionally signed decimal integer of any size."""
    return c.rlike(INTEGER_PATTERN)


def integer_value(c: Column) -> Column:
    """Integer value of a whole-number text such as ``12``, ``-3`` or ``1100.0``.

    A text that does not match extracts as the empty string, which does not
    cast, so one regular-expression evaluation decides both.
    """
    return F.regexp_extract(c, WHOLE_NUMBER_GROUP, 1).try_cast("bigint")


def integer_ok(c: Column) -> Column:
    """True when the text is null or converts with ``integer_value``."""
    return c.isNull() | integer_value(c).isNotNull()


def is_decimal_text(c: Column) -> Column:
    return c.rlike(DECIMAL_PATTERN)


def double_value(c: Column) -> Column:
    """Floating-point value of a decimal-number text."""
    return F.when(is_decimal_text(c), c.try_cast("double"))


def is_boolean_text(c: Column) -> Column:
    """``true`` or ``false`` in any letter case."""
    return F.lower(c).isin("true", "false")


def boolean_value(c: Column) -> Column:
    return F.when(is_boolean_text(c), F.lower(c) == F.lit("true"))
