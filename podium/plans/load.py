"""Lake to warehouse.

The lake rows of the chosen file years become warehouse rows: the date becomes
its month, seven columns are dropped and the rest conform to the declared
schema. Two modes:

* ``append`` adds the rows and checks nothing against what is there, so
  loading a year twice doubles it;
* ``replace`` rewrites the partitions of the loaded years only and is
  idempotent. Rows whose own year is missing or differs from their file year
  are quarantined, since they would land in another year's partition.

Rows whose date text fits no accepted format are quarantined in both modes.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.dates import date_ok
from podium.operators.transforms import conform_schema, date_to_month, drop_columns
from podium.schemas import DROPPED_COLUMNS, WAREHOUSE
from podium.sources.tables import append_table, read_typed, replace_partitions

DEFAULT_YEARS = list(range(1999, 2022))


def conform_lake_rows(lake: DataFrame) -> DataFrame:
    """Lake rows -> warehouse rows: month from date, drop seven columns, conform."""
    kept = lake.transform(date_to_month).transform(lambda d: drop_columns(d, DROPPED_COLUMNS + ["source_year"]))
    return conform_schema(kept, WAREHOUSE)


def split_loadable(lake: DataFrame, check_year: bool) -> tuple[DataFrame, DataFrame]:
    """(loadable lake rows, quarantined rows with a reason)."""
    reason = F.when(~date_ok(F.col("date")), F.lit("bad_date"))
    if check_year:
        reason = reason.when(F.col("year").isNull(), F.lit("missing_year")).when(
            F.col("year") != F.col("source_year"), F.lit("year_mismatch")
        )
    flagged = lake.withColumn("_reason", reason)
    good = flagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = flagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def _chosen(lake: DataFrame, years: Iterable[int] | None) -> DataFrame:
    if years is None:
        years = DEFAULT_YEARS
    return lake.where(F.col("source_year").isin([int(y) for y in years]))


def rows_of_load(lake: DataFrame, mode: str, years: Iterable[int] | None = None) -> tuple[DataFrame, DataFrame, list[int]]:
    """(warehouse rows, quarantined lake rows, years replaced) of a load in ``append`` or ``replace`` mode."""
    chosen = _chosen(lake, years)
    replaced = []
    if mode == "replace":
        replaced = sorted(int(r[0]) for r in chosen.select("source_year").distinct().collect())
    elif mode != "append":
        raise ValueError(f"unknown load mode: {mode}")
    good, bad = split_loadable(chosen, check_year=mode == "replace")
    return conform_lake_rows(good), bad, replaced


def load_lake_to_warehouse(lake: DataFrame, warehouse_path: str, quarantine_path: str,
                           years: Iterable[int] | None = None) -> DataFrame:
    """Append the chosen lake years to the warehouse table; returns the table."""
    good, bad = split_loadable(_chosen(lake, years), check_year=False)
    append_table(bad, quarantine_path, "source_year")
    append_table(conform_lake_rows(good), warehouse_path)
    return read_typed(lake.sparkSession, warehouse_path, WAREHOUSE)


def reload_years_replace(lake: DataFrame, warehouse_path: str, quarantine_path: str,
                         years: Iterable[int] | None = None) -> DataFrame:
    """Replace the warehouse partitions of the chosen years that have lake rows.

    Every other partition, the null-year one included, is left untouched.
    Running it twice gives the same table as running it once.
    """
    loaded_years = [int(r[0]) for r in _chosen(lake, years).select("source_year").distinct().collect()]
    return replace_years(lake, warehouse_path, quarantine_path, loaded_years)


def replace_years(lake: DataFrame, warehouse_path: str, quarantine_path: str, years: Iterable[int]) -> DataFrame:
    """Make the warehouse hold exactly the loadable lake rows of ``years``, even where there are none."""
    years = list(years)
    good, bad = split_loadable(_chosen(lake, years), check_year=True)
    replace_partitions(bad, quarantine_path, years, "source_year")
    replace_partitions(conform_lake_rows(good), warehouse_path, years)
    return read_typed(lake.sparkSession, warehouse_path, WAREHOUSE)
