"""One spelling per university and country in the warehouse table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from podium.operators.names import replaced_spellings, with_one_spelling
from podium.schemas import WAREHOUSE
from podium.sources.tables import overwrite_table, read_typed


def unify_names_in_warehouse(warehouse: DataFrame, unified_path: str, replaced_path: str) -> DataFrame:
    """Write the warehouse rows with the most common spelling of each name; return that table.

    The replaced spellings, with their row counts, are written first and joined from
    there. They are few next to the rows, so the join is usually a broadcast.
    """
    spark = warehouse.sparkSession
    found = replaced_spellings(warehouse, "university").unionByName(replaced_spellings(warehouse, "country"))
    overwrite_table(found, replaced_path, None)
    replaced = spark.read.schema(found.schema).parquet(replaced_path)
    for column in ["university", "country"]:
        warehouse = with_one_spelling(warehouse, replaced, column)
    overwrite_table(warehouse, unified_path)
    return read_typed(spark, unified_path, WAREHOUSE)
