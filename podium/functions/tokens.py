"""Missing-value tokens of a default CSV reader.

A field equal to one of these texts (exactly: case-sensitive, untrimmed) is read
as missing. The list is the default NA set of the pandas CSV reader, so files
read the same as with a default pandas read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 default missing-value tokens, in the pandas documentation's order.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def is_missing(c: Column) -> Column:
    """True when the text is null or a missing-value token."""
    return c.isNull() | c.isin(*MISSING_TOKENS)


def null_if_missing(c: Column) -> Column:
    """The text, or null when it is a missing-value token."""
    return F.when(~c.isin(*MISSING_TOKENS), c)
