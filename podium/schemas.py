"""Declared schemas of the standings tables.

Every column is nullable, as in the warehouse definitions. Integers are 64-bit,
because the serving counts come from Spark's 64-bit ``count``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 fields of a standings file, in canonical order, as lower-case header names.
SOURCE_HEADER_NAMES = [
    "year", "date", "host", "city", "venue", "rank", "university", "country", "team",
    "contestant 1", "contestant 2", "contestant 3", "gold", "silver", "bronze", "honorable",
    "score", "total", "score percentage", "penalty", "prize",
]


def field_name(header_name: str) -> str:
    """Column name of a header name: lower-cased, spaces as underscores."""
    return header_name.lower().replace(" ", "_")


SOURCE_FIELDS = [field_name(n) for n in SOURCE_HEADER_NAMES]

INTEGER_FIELDS = ["year", "rank", "score", "total", "penalty"]
BOOLEAN_FIELDS = ["gold", "silver", "bronze", "honorable"]
DOUBLE_FIELDS = ["score_percentage"]
TEXT_FIELDS = [f for f in SOURCE_FIELDS if f not in INTEGER_FIELDS + BOOLEAN_FIELDS + DOUBLE_FIELDS]

# The seven columns the warehouse load drops.
DROPPED_COLUMNS = ["rank", "team", "contestant_1", "contestant_2", "contestant_3", "score_percentage", "prize"]

# The made-up language labels, in label-number order (label 1 is java).
LANGUAGE_LABELS = ["java", "cpp", "c", "kotlin", "python"]


def _typed(name: str) -> T.DataType:
    if name in INTEGER_FIELDS:
        return T.LongType()
    if name in BOOLEAN_FIELDS:
        return T.BooleanType()
    if name in DOUBLE_FIELDS:
        return T.DoubleType()
    return T.StringType()


SOURCE_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("source_year", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("header", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

SOURCE_ROWS = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("record_no", T.LongType())]
    + [T.StructField(f, T.StringType()) for f in SOURCE_FIELDS]
)

# Lake records as written by the ingest job: provenance, typed fields, label.
LAKE = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("record_no", T.LongType()),
     T.StructField("source_year", T.LongType())]
    + [T.StructField(f, _typed(f)) for f in SOURCE_FIELDS]
    + [T.StructField("language", T.StringType())]
)

WAREHOUSE = T.StructType([
    T.StructField("year", T.LongType()),
    T.StructField("month", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("venue", T.StringType()),
    T.StructField("university", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("gold", T.BooleanType()),
    T.StructField("silver", T.BooleanType()),
    T.StructField("bronze", T.BooleanType()),
    T.StructField("honorable", T.BooleanType()),
    T.StructField("score", T.LongType()),
    T.StructField("total", T.LongType()),
    T.StructField("penalty", T.LongType()),
    T.StructField("language", T.StringType()),
])
WAREHOUSE_COLUMNS = WAREHOUSE.fieldNames()

HOSTS = T.StructType([T.StructField("year", T.LongType()), T.StructField("city", T.StringType())])
COUNTRIES = T.StructType([T.StructField("year", T.LongType()), T.StructField("country", T.StringType())])
TEAMS = T.StructType([T.StructField("year", T.LongType()), T.StructField("teams", T.LongType())])
LANGUAGES = T.StructType([T.StructField("year", T.LongType()), T.StructField("language", T.StringType())])

SERVING = {"hosts": HOSTS, "countries": COUNTRIES, "teams": TEAMS, "languages": LANGUAGES}

QUARANTINE = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("source_year", T.LongType()),
    T.StructField("reason", T.StringType()),
])

FLOW_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("flow", T.StringType()),
    T.StructField("years", T.ArrayType(T.LongType())),
    T.StructField("mode", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
])

REPORT_PERIODS = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("first_year", T.LongType()),
    T.StructField("last_year", T.LongType()),
])
