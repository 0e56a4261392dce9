"""Reading yearly standings CSV files.

One file per year is found from a path template such as
``/landing/standings-{year}.csv``. Files may order (and case) their header
differently, so columns are bound by name, never by position: the header of
each file is read first (Spark reads one line per file for this), files with
the same header are scanned together, and the groups are combined with
``unionByName``. Every value is read as text, so nothing is guessed per file;
typing happens later, once, over all years.

``multiLine`` is on by default because quoted fields may hold line breaks;
callers with very large single files and no such fields can turn it off to
let Spark split the files.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.schemas import SOURCE_FIELDS
from podium.session import materialize
from podium.sources.csvtext import split_fields

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "enforceSchema": "false", "mode": "FAILFAST"}


def yearly_paths(path_template: str, years: Iterable[int]) -> dict[int, str]:
    return {int(y): path_template.format(year=int(y)) for y in years}


def _year_pattern(path_template: str) -> str:
    """A regular expression capturing the year from a full file path."""
    head, _, tail = path_template.rpartition("{year}")
    prefix = re.escape(head.rsplit("/", 1)[-1]) if "/" in head else re.escape(head)
    return prefix + r"([0-9]+)" + re.escape(tail) + "$"


def read_header(spark: SparkSession, path: str, multi_line: bool = True) -> list[str]:
    """Column names of one file as written in its header line."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line).csv(path).columns


def read_yearly_csv(spark: SparkSession, path_template: str, years: Iterable[int],
                    multi_line: bool = True) -> DataFrame:
    """All values of the yearly files as text, bound by header name, plus
    ``source_file`` (its path) and ``source_year``.

    A requested year without a file fails with an error naming the path.
    Columns a file lacks are null for its rows.
    """
    paths = yearly_paths(path_template, years)
    groups: dict[tuple[str, ...], list[str]] = {}
    for year, path in sorted(paths.items()):
        groups.setdefault(tuple(read_header(spark, path, multi_line)), []).append(path)
    frames = []
    for header, group_paths in groups.items():
        schema = T.StructType([T.StructField(name, T.StringType()) for name in header])
        frame = (
            spark.read.options(**CSV_OPTIONS).option("multiLine", multi_line).schema(schema).csv(group_paths)
            .withColumn("source_file", F.col("_metadata.file_path"))
            .withColumn("source_year",
                        F.regexp_extract(F.col("source_file"), _year_pattern(path_template), 1).cast("bigint"))
        )
        frames.append(frame)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def _written_header(spark: SparkSession, path: str, multi_line: bool) -> tuple[str, ...]:
    """The first record of a file; as column names, Spark would rename those that are equal but for case."""
    options = {**CSV_OPTIONS, "header": "false"}
    first = spark.read.options(**options).option("multiLine", multi_line).csv(path).first()
    return tuple(name or "" for name in first or ())


def _bound_records(spark: SparkSession, header: list[str], paths: list[str], pattern: str, multi_line: bool) -> DataFrame:
    """Records of files with one header, as in ``csv_text_records``, but with their place in the scan for a number."""
    names = [n.lower() for n in header]
    fields = [n.replace(" ", "_") for n in names]
    columns = [f"c{i}" for i in range(len(names))]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "odd"]])
    options = {**CSV_OPTIONS, "enforceSchema": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "odd"}
    scan = spark.read.options(**options).option("multiLine", multi_line).schema(schema).csv(paths)
    path = F.col("_metadata.file_path")
    # Spark keeps the text of a record whose length differs from the header's; it may be longer or shorter.
    width = F.size(split_fields(F.regexp_replace("odd", r"\r?\n\z", "")))
    return scan.select(
        F.xxhash64(path).alias("file_id"), F.regexp_extract(path, pattern, 1).cast("bigint").alias("source_year"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"),
        *[(F.col(columns[fields.index(f)]) if f in fields else F.lit(None).cast("string")).alias(f) for f in SOURCE_FIELDS],
        F.lit(len(set(names)) < len(names)).alias("header_collision"),
        F.coalesce(width > len(names), F.lit(False)).alias("extra_fields"),
    )


def read_yearly_records(spark: SparkSession, path_template: str, years: Iterable[int], multi_line: bool = True) -> DataFrame:
    """The yearly files' records, bound by header name and numbered from 1 in each file; ``file_id`` is a hash of the path.

    Columns are those of ``podium.sources.csvtext.csv_text_records``. Without
    ``multi_line``, Spark splits large files over many tasks, and no field may hold a
    line break.
    """
    headers: dict[tuple[str, ...], list[str]] = {}
    for _, path in sorted(yearly_paths(path_template, years).items()):
        headers.setdefault(_written_header(spark, path, multi_line), []).append(path)
    frames = [_bound_records(spark, list(header), paths, _year_pattern(path_template), multi_line)
              for header, paths in headers.items() if header]
    if not frames:
        raise ValueError(f"no file of {path_template} has a header")
    # Written once: a record's place counts from the start of its task, which a second scan might deal otherwise.
    placed = materialize(reduce(DataFrame.unionByName, frames), "csv_records")
    blocks = placed.groupBy("file_id", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_id", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    numbered = placed.join(blocks, ["file_id", "block"])
    return numbered.withColumn("record_no", F.col("place") + F.col("shift")).drop("place", "shift", "block")
