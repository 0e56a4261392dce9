"""Validation and grouping of source file headers.

A header is compared with the 21 expected names after lower-casing only (no
trimming). These reports run on the file table, one row per file, with
higher-order array functions: no shuffle except the final grouping by header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.records import header_names
from podium.schemas import SOURCE_HEADER_NAMES


def _expected():
    return F.array(*[F.lit(n) for n in SOURCE_HEADER_NAMES])


def check_file_headers(source_files: DataFrame) -> DataFrame:
    """Per file: missing, extra, colliding and reordered header names, and validity.

    ``valid`` means no expected name is missing and no two names collide
    ignoring case; extra names alone do not invalidate a file.
    """
    names = header_names(F.col("header"))
    expected = _expected()
    in_header_order = F.array_distinct(F.filter(names, lambda x: F.array_contains(expected, x)))
    in_expected_order = F.filter(expected, lambda x: F.array_contains(names, x))
    return source_files.select(
        "file_id",
        "source_year",
        F.size(names).alias("n_columns"),
        F.array_sort(F.filter(expected, lambda x: ~F.array_contains(names, x))).alias("missing"),
        F.array_sort(F.filter(names, lambda x: ~F.array_contains(expected, x))).alias("extra"),
        (F.size(F.array_distinct(names)) < F.size(names)).alias("collision"),
        (in_header_order != in_expected_order).alias("reordered"),
    ).withColumn("valid", (F.size("missing") == 0) & ~F.col("collision"))



def header_variants_report(source_files: DataFrame) -> DataFrame:
    """One row per exact header text: files, first file, distinct years, loadable."""
    checked = check_file_headers(source_files).select("file_id", "valid")
    return (
        source_files.join(checked, "file_id")
        .groupBy("header")
        .agg(
            F.count("*").alias("files"),
            F.min("file_id").alias("first_file_id"),
            F.countDistinct("source_year").alias("years"),
            F.bool_and("valid").alias("valid"),
        )
    )
