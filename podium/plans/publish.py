"""The warehouse and serving tables under qualified names, for SQL users.

Tables are declared in the session's catalog with their columns, so an empty one
still reads as an empty table of those columns. Every table is partitioned by year.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.operators.serving import BUILDERS
from podium.schemas import SERVING, WAREHOUSE
from podium.sources.tables import overwrite_mode

RAW_TABLE = "raw_dataset.raw_data"
SERVING_TABLES = {name: f"prod_dataset.{name}_dimension_table" for name in SERVING}
NAMED_TABLES = {RAW_TABLE: WAREHOUSE} | {SERVING_TABLES[name]: schema for name, schema in SERVING.items()}


def create_named_tables(spark: SparkSession, root: str) -> None:
    """Create the two namespaces and five typed tables, each in its own folder under ``root``.

    Those that exist stay as they are, wherever they are stored.
    """
    for name, schema in NAMED_TABLES.items():
        namespace, table = name.split(".")
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY (year) "
            f"LOCATION '{root}/{namespace}/{table}'"
        )


def replace_named_table(rows: DataFrame, name: str) -> DataFrame:
    """Replace the contents of a named table; returns the table."""
    table = rows.sparkSession.table(name)
    with overwrite_mode(rows.sparkSession, "static"):
        rows.select(*table.columns).hint("rebalance", "year").write.insertInto(name, overwrite=True)
    return rows.sparkSession.table(name)


def publish_named_tables(warehouse: DataFrame, root: str) -> DataFrame:
    """Fill the named warehouse table, build the serving tables from it, and describe all five."""
    spark = warehouse.sparkSession
    create_named_tables(spark, root)
    raw = replace_named_table(warehouse, RAW_TABLE)
    for name, table in SERVING_TABLES.items():
        replace_named_table(BUILDERS[name](raw), table)
    return describe_tables(spark, list(NAMED_TABLES))


def describe_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per table and column: its type, the table's rows and the column's non-null values."""
    return reduce(DataFrame.unionByName, [_describe(spark.table(name), *name.split(".")) for name in names])


def _describe(table: DataFrame, namespace: str, table_name: str) -> DataFrame:
    def column(f: T.StructField):
        return F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("rows"),
            F.count(f.name).alias("non_null"),
        )

    described = table.agg(F.array(*[column(f) for f in table.schema.fields]).alias("columns"))
    return described.select(F.lit(namespace).alias("namespace"), F.lit(table_name).alias("table_name"), F.inline("columns"))
