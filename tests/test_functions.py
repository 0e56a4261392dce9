"""Column functions on small rows built here, including odd ones."""

import datetime as dt
import hashlib
import unicodedata

import duckdb
import pytest
from pyspark.sql import functions as F

from podium.functions import MISSING_TOKENS, null_if_missing, parse_edition_date
from podium.functions.convert import boolean_value, double_value, integer_ok, integer_value, is_integer_text
from podium.functions.dates import date_month
from podium.functions.names import name_key, name_key_text
from podium.schemas import LANGUAGE_LABELS


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_missing_tokens_are_exact(spark):
    values = MISSING_TOKENS + [" NA", "na", "Null", "x", None]
    out = one_col(spark, values).select(null_if_missing(F.col("v")).alias("o")).collect()
    got = [r.o for r in out]
    assert got[: len(MISSING_TOKENS)] == [None] * len(MISSING_TOKENS)
    assert got[len(MISSING_TOKENS):] == [" NA", "na", "Null", "x", None]
    assert len(MISSING_TOKENS) == 19


@pytest.mark.parametrize(
    "text,value",
    [("12", 12), ("-3", -3), ("+7", 7), ("1100.0", 1100), ("12.", 12), ("0.000", 0), ("12.5", None),
     ("1e3", None), (" 12", None), ("abc", None), ("99999999999999999999", None), (None, None)],
)
def test_integer_value(spark, text, value):
    r = one_col(spark, [text]).select(integer_value(F.col("v")).alias("x"), integer_ok(F.col("v")).alias("ok")).first()
    assert r.x == value
    assert r.ok == (text is None or value is not None)


def test_integer_text_is_plain_integers_only(spark):
    got = [r.x for r in one_col(spark, ["12", "1100.0", "-4", "x"]).select(is_integer_text(F.col("v")).alias("x")).collect()]
    assert got == [True, False, True, False]


def test_boolean_and_double(spark):
    df = one_col(spark, ["True", "false", "TRUE", "yes", "1"])
    assert [r.x for r in df.select(boolean_value(F.col("v")).alias("x")).collect()] == [True, False, True, None, None]
    df = one_col(spark, ["1", "0.5", ".25", "0.9090909", "1e-3", "x", "1.2.3"])
    assert [r.x for r in df.select(double_value(F.col("v")).alias("x")).collect()] == [1.0, 0.5, 0.25, 0.9090909, 0.001, None, None]


def test_dates_fixed_order(spark):
    texts = ["2001-04-05", "4/5/2001", "03/04/2001", "April 5, 2001", "13/04/2001", "junk", None, "TBA"]
    rows = one_col(spark, texts).select(parse_edition_date(F.col("v")).alias("d"), date_month(F.col("v")).alias("m")).collect()
    assert [r.d for r in rows] == [dt.date(2001, 4, 5), dt.date(2001, 4, 5), dt.date(2001, 3, 4), dt.date(2001, 4, 5),
                                   None, None, None, None]
    assert [r.m for r in rows] == [4, 4, 3, 4, None, None, None, None]


def _label_by_hand(year, team):
    parts = [p for p in ["42", None if year is None else str(year), team] if p is not None]
    h = int(hashlib.md5("|".join(parts).encode("utf-8")).hexdigest()[:8], 16)
    return LANGUAGE_LABELS[h % 5]


def test_name_key_laws(spark):
    # Made-up names: NFD accents, stray case and spacing.
    nfc = unicodedata.normalize("NFC", "Universite\u0301 du Sud")
    nfd = unicodedata.normalize("NFD", nfc)
    assert nfc != nfd
    variants = [nfc, nfd, "  UNIVERSITÉ   du sud ", "université\tdu Sud", None]
    got = [r.k for r in one_col(spark, variants).select(name_key(F.col("v")).alias("k")).collect()]
    assert got[:4] == ["université du sud"] * 4
    assert got[4] is None
    assert name_key_text(nfd) == "université du sud"
