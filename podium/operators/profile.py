"""Column profiles and type inference of raw source records.

Types follow the rules of a default CSV reader: a column of integers is
``bigint`` unless a value is missing (then ``double``), decimal numbers are
``double``, ``true``/``false`` in any case is ``boolean``, anything else
``string``, as are integers of which one exceeds 64 bits. Each value is classified
once into three "is not" bits and one for such a large integer; one wide
aggregation (with map-side partial aggregation) keeps, per field, the count
of missing values and the OR of the bits, so only one partial row per file
and task is shuffled and the records are never multiplied by the fields.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.convert import is_boolean_text, is_decimal_text, is_integer_text
from podium.functions.tokens import is_missing
from podium.operators.records import header_names
from podium.schemas import SOURCE_FIELDS, SOURCE_HEADER_NAMES
from podium.sources.tables import spread


# Bits of a value's class: 1 = not an integer, 2 = not a decimal, 4 = not a boolean, 8 = an integer beyond 64 bits.
_NOT_INT, _NOT_DEC, _NOT_BOOL, _LARGE = 1, 2, 4, 8


def _class_bits(c: Column) -> Column:
    """Class bits of a present value; 0 for a missing one (it constrains nothing)."""
    return (
        F.when(is_missing(c), F.lit(0))
        .when(is_integer_text(c), F.when(c.try_cast("bigint").isNull(), _NOT_BOOL | _LARGE).otherwise(_NOT_BOOL))
        .when(is_decimal_text(c), F.lit(_NOT_INT | _NOT_BOOL))
        .when(is_boolean_text(c), F.lit(_NOT_INT | _NOT_DEC))
        .otherwise(F.lit(_NOT_INT | _NOT_DEC | _NOT_BOOL))
    )


def _tallies(fields: list[str]) -> list[Column]:
    """Row count, and per field its missing count and the OR of its class bits."""
    aggs = [F.count("*").alias("n")]
    for f in fields:
        aggs += [
            F.count_if(is_missing(F.col(f"`{f}`"))).alias(f"{f}__missing"),
            F.bit_or(_class_bits(F.col(f"`{f}`"))).alias(f"{f}__bits"),
        ]
    return aggs


def column_types(df: DataFrame, columns: list[str], present: Mapping[str, Column] | None = None) -> dict[str, str]:
    """Inferred type of each text column over all rows (one aggregation).

    ``present`` tells which rows have a column at all; others don't count as missing values.
    """
    if not columns:
        return {}
    absent = [F.count_if(~present[c]).alias(f"{c}__absent") for c in columns] if present else []
    wide = df.agg(*_tallies(columns), *absent)
    if present:
        wide = wide.withColumns({f"{c}__missing": F.col(f"{c}__missing") - F.col(f"{c}__absent") for c in columns})
    rows = lambda c: F.col("n") - F.col(f"{c}__absent") if present else F.col("n")
    wide = wide.select("n", *[_inferred_type(c, rows(c)).alias(c) for c in columns]).first()
    return {c: wide[c] for c in columns}


def profile_columns(df: DataFrame) -> DataFrame:
    """Row count, type and non-null count of every column of a frame.

    A table in place of a printed frame summary: (column_name, data_type,
    non_null, row_count), computed in one aggregation.
    """
    counts = [F.count("*").alias("row_count")] + [
        F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(df.schema.fields)
    ]
    entries = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"c{i}").alias("non_null"), F.col("row_count").alias("row_count"))
        for i, f in enumerate(df.schema.fields)
    ]
    return df.agg(*counts).select(F.inline(F.array(*entries)))


def _inferred_type(f: str, n: Column | None = None) -> Column:
    n = F.col("n") if n is None else n
    miss, bits = F.col(f"{f}__missing"), F.coalesce(F.col(f"{f}__bits"), F.lit(0))
    return (
        F.when(miss == n, F.lit("double"))
        .when(bits.bitwiseAND(_NOT_INT | _LARGE) == _LARGE, F.lit("string"))
        .when((miss == 0) & (bits.bitwiseAND(_NOT_INT) == 0), F.lit("bigint"))
        .when(bits.bitwiseAND(_NOT_DEC) == 0, F.lit("double"))
        .when((miss == 0) & (bits.bitwiseAND(_NOT_BOOL) == 0), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )


def _unpivot(wide: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, n, per-field tallies) -> (keys, n, column_name, data_type, missing); the
    wide rows are few (one per file or one in all), so this is cheap."""
    entries = [
        F.struct(F.lit(f).alias("column_name"), _inferred_type(f).alias("data_type"),
                 F.col(f"{f}__missing").alias("missing"))
        for f in SOURCE_FIELDS
    ]
    return wide.select(*keys, "n", F.inline(F.array(*entries)))


def infer_column_types(source_files: DataFrame, source_rows: DataFrame) -> DataFrame:
    """Per file and field present in its header: inferred type and missing count.

    Files without records still get their rows (every value absent: ``double``).
    """
    per_file = spread(source_rows, "file_id", "record_no").groupBy("file_id").agg(*_tallies(SOURCE_FIELDS))
    files = source_files.select("file_id", header_names(F.col("header")).alias("names"))
    wide = files.join(per_file, "file_id", "left").fillna(0, ["n"] + [f"{f}__missing" for f in SOURCE_FIELDS])
    long = _unpivot(wide, ["file_id", "names"])
    header_of = F.create_map(*[x for h, f in zip(SOURCE_HEADER_NAMES, SOURCE_FIELDS) for x in (F.lit(f), F.lit(h))])
    return long.where(F.array_contains(F.col("names"), header_of[F.col("column_name")])).select(
        "file_id", "column_name", "data_type", "missing"
    )


def profile_source_columns(source_files: DataFrame, source_rows: DataFrame) -> DataFrame:
    """Type, non-missing count and row count per field, before and after lower-casing.

    ``before`` names a field as the first file (lowest id) that has it writes
    it; ``after`` uses the lower-cased name. Both carry the same figures.
    """
    overall = spread(source_rows, "file_id", "record_no").agg(*_tallies(SOURCE_FIELDS))
    long = _unpivot(overall, []).select(
        "column_name", "data_type", (F.col("n") - F.col("missing")).alias("non_null"), F.col("n").alias("row_count")
    )
    written = (
        source_files.select("file_id", F.explode(F.split("header", ",", -1)).alias("written"))
        .withColumn("lower_name", F.lower("written"))
        .groupBy("lower_name")
        .agg(F.min_by("written", "file_id").alias("written"))
    )
    canonical = source_files.sparkSession.createDataFrame(
        list(zip(SOURCE_FIELDS, SOURCE_HEADER_NAMES)), "column_name string, lower_name string"
    )
    names = canonical.join(written, "lower_name", "left").select(
        "column_name", "lower_name", F.coalesce("written", "lower_name").alias("written")
    )
    both = long.join(names, "column_name").select(
        "data_type", "non_null", "row_count",
        F.inline(F.array(
            F.struct(F.lit("before").alias("stage"), F.col("written").alias("name")),
            F.struct(F.lit("after").alias("stage"), F.col("lower_name").alias("name")),
        )),
    )
    return both.select("stage", F.col("name").alias("column_name"), "data_type", "non_null", "row_count")
