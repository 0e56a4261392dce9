"""Source records to the lake.

Records are bound to their file's header by name, missing-value tokens nulled,
fields typed and labelled. Convertible records go to the lake, partitioned by
file year with dynamic overwrite, so a rerun replaces exactly the years it
loads. Records with an unconvertible value (and files whose header names
collide ignoring case) go to a quarantine table instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from podium.operators.records import (
    LAKE_OUTPUT_COLUMNS,
    accepted_by_ingest,
    rejected_by_ingest,
    typed_csv_records,
    typed_records,
)
from podium.operators.transforms import select_years
from podium.schemas import LAKE, QUARANTINE
from podium.session import materialize
from podium.sources.csv import read_yearly_records
from podium.sources.csvtext import csv_text_records
from podium.sources.tables import read_typed, replace_partitions, spread


def lake_records(source_files: DataFrame, source_rows: DataFrame, years: Iterable[int] | None = None) -> DataFrame:
    """Typed records of the chosen file years, with reasons; not yet split."""
    return typed_records(select_years(source_files, years), source_rows)


def ingest_source_to_lake(source_files: DataFrame, source_rows: DataFrame, lake_path: str,
                          quarantine_path: str, years: Iterable[int] | None = None) -> DataFrame:
    """Write the lake and the quarantine for ``years`` (default: every file year).

    Both tables afterwards hold exactly this run's records of those years: a year
    that has none in one of them is emptied there. The records are typed once and
    written to the work folder, from which both tables are filled. Returns the
    lake as read back from storage.
    """
    return _fill(lake_records(source_files, source_rows, years), source_files, lake_path, quarantine_path, years)


def _fill(records: DataFrame, files: DataFrame, lake_path: str, quarantine_path: str,
          years: Iterable[int] | None) -> DataFrame:
    """Type the records once, then replace the years of ``files`` in lake and quarantine."""
    typed = materialize(records, "ingest")
    if years is None:
        years = [r[0] for r in files.select("source_year").distinct().collect()]
    accepted = accepted_by_ingest(typed).select(*LAKE_OUTPUT_COLUMNS)
    replace_partitions(accepted, lake_path, years, "source_year")
    replace_partitions(rejected_by_ingest(typed), quarantine_path, years, "source_year")
    return read_typed(files.sparkSession, lake_path, LAKE)


def read_quarantine(spark, quarantine_path: str) -> DataFrame:
    return read_typed(spark, quarantine_path, QUARANTINE)


def ingest_csv_files(csv_files: DataFrame, lake_path: str, quarantine_path: str,
                     years: Iterable[int] | None = None) -> DataFrame:
    """Raw CSV files (file_id, source_year, text) to the lake, each read by its own header.

    Reruns replace the chosen years as in ``ingest_source_to_lake``. Also quarantined
    are records with more fields than their header.
    """
    files = select_years(csv_files, years)
    typed = typed_csv_records(csv_text_records(spread(files, "file_id")))
    return _fill(typed, files, lake_path, quarantine_path, years)


def ingest_csv_to_lake(spark: SparkSession, path_template: str, years: Iterable[int], lake_path: str,
                       quarantine_path: str, multi_line: bool = True) -> DataFrame:
    """Yearly CSV files to the lake: read by header name, type, label, write by file year.

    Files without line breaks inside fields can be read with ``multi_line`` off, which splits large ones.
    """
    years = list(years)
    records = read_yearly_records(spark, path_template, years, multi_line)
    return _fill(typed_csv_records(records), records, lake_path, quarantine_path, years)
