"""Warehouse to the four serving tables.

Each table is replaced as a whole (static overwrite), so years absent from the
warehouse disappear from it. The four writes are separate jobs over one scan
plan each; they read disjoint columns of the warehouse, so caching it would
only cost memory. A failed write raises, failing the run; rerunning rebuilds
all four from scratch, which makes a stopped run recoverable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.operators.serving import BUILDERS
from podium.schemas import SERVING
from podium.sources.tables import overwrite_table, read_typed


def serving_paths(root: str) -> dict[str, str]:
    return {name: f"{root}/{name}" for name in SERVING}


def build_table(warehouse: DataFrame, name: str, path: str) -> DataFrame:
    """Rebuild one serving table at ``path`` and return it as read back."""
    out = BUILDERS[name](warehouse).select(*SERVING[name].fieldNames())
    overwrite_table(out, path)
    return read_typed(warehouse.sparkSession, path, SERVING[name])


def build_serving_tables(warehouse: DataFrame, root: str) -> DataFrame:
    """Rebuild hosts, countries, teams and languages; report rows written per table."""
    spark: SparkSession = warehouse.sparkSession
    counts = []
    for name, path in serving_paths(root).items():
        table = build_table(warehouse, name, path)
        counts.append((name, table.count()))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def read_serving(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_typed(spark, f"{root}/{name}", SERVING[name])