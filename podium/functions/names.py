"""Name keys that ignore letter case, spacing and accent encoding.

``name_key`` puts a text in Unicode NFC, trims white space, collapses inner runs
of white space to one space and lower-cases the result. Spark has no built-in
Unicode normalization, so this runs as a vectorized pandas function. Callers
apply it to the distinct texts of a column (a small set next to the rows) and
join the keys back, so the Python step never sees the full table.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACES = re.compile(r"\s+")


def name_key_text(text: str | None) -> str | None:
    """The name key of one text (plain Python, for tests and small lookups)."""
    if text is None:
        return None
    return _SPACES.sub(" ", unicodedata.normalize("NFC", text).strip()).lower()


def _build_name_key_udf():
    # Built in a factory so that the function is shipped to the Python
    # workers by value and the workers need not have this package installed.
    spaces = re.compile(r"\s+")
    normalize = unicodedata.normalize

    def key(text: str) -> str:
        return spaces.sub(" ", normalize("NFC", text).strip()).lower()

    @F.pandas_udf(T.StringType())
    def name_key(texts: pd.Series) -> pd.Series:
        return texts.map(key, na_action="ignore")

    return name_key


name_key = _build_name_key_udf()


def with_name_keys(distinct_texts: DataFrame, text_col: str, key_col: str = "name_key") -> DataFrame:
    """Add ``key_col`` to a frame of distinct texts; null text keeps a null key."""
    return distinct_texts.withColumn(key_col, name_key(F.col(text_col)))