"""Warehouse and serving tables that follow every load, without being rebuilt.

``countries`` and ``languages`` hold one row per warehouse row, so the rows of a load
are simply added to them, and a replaced year's old rows go. ``hosts`` and ``teams``
are summaries. They come from a ledger that keeps, for each load, by how many rows it
changed each year and city: a city stays a host until the changes of its year add up
to no row. Only years that a load touches are written.

Every load has a number, and whatever it writes is filed under that number. A load that
was stopped half-way is repeated and replaces what it had written, so no row counts
twice. A finished load is noted in the ``loads`` table and skipped from then on.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.plans.load import rows_of_load
from podium.schemas import HOSTS, LANGUAGES, COUNTRIES, TEAMS, WAREHOUSE
from podium.sources.tables import overwrite_mode

LOAD = T.StructField("load", T.LongType())
#: Tables that keep each warehouse row's load beside it.
BY_LOAD = {"warehouse": WAREHOUSE, "countries": COUNTRIES, "languages": LANGUAGES}
BY_YEAR = {"hosts": HOSTS, "teams": TEAMS}
LEDGER = T.StructType([HOSTS["year"], HOSTS["city"], T.StructField("rows", T.LongType()), LOAD])
LOADS = T.StructType([
    LOAD, T.StructField("mode", T.StringType()), T.StructField("years", T.ArrayType(T.LongType()))])


class MaintainedTables:
    """The maintained tables of one namespace, stored under ``root``.

    Tables that exist are taken over as they are. In a new session whose catalog has
    forgotten them, they are found again by their folders.
    """

    def __init__(self, spark: SparkSession, namespace: str, root: str):
        self.spark, self.namespace = spark, namespace
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        by_load = {name: (T.StructType([*schema.fields, LOAD]), ["year", "load"]) for name, schema in BY_LOAD.items()}
        by_year = {name: (schema, ["year"]) for name, schema in BY_YEAR.items()}
        for name, (schema, keys) in (by_load | by_year | {"ledger": (LEDGER, ["load"]), "loads": (LOADS, ["load"])}).items():
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
            spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(name)} ({columns}) USING parquet "
                      f"PARTITIONED BY ({', '.join(keys)}) LOCATION '{root}/{name}'")

    def name(self, table: str) -> str:
        return f"{self.namespace}.{table}"

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def write(self, rows: DataFrame, table: str) -> None:
        """Replace the partitions of ``table`` that receive rows."""
        with overwrite_mode(self.spark, "dynamic"):
            rows.select(*self.table(table).columns).write.insertInto(self.name(table), overwrite=True)

    def clear(self, table: str, year: int) -> None:
        """Remove a year from ``table``."""
        fields = [f for f in self.table(table).schema.fields if f.name != "year"]
        keys = f"year = {int(year)}" + (", load" if table in BY_LOAD else "")
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in fields)
        with overwrite_mode(self.spark, "static"):
            self.spark.sql(f"INSERT OVERWRITE {self.name(table)} PARTITION ({keys}) SELECT {nothing} WHERE false")

    def is_done(self, load: int) -> bool:
        return not self.table("loads").where(F.col("load") == load).isEmpty()


def _in_years(years: Iterable[int | None]) -> Column:
    years = set(years)
    return F.col("year").isin(sorted(years - {None})) | (F.col("year").isNull() if None in years else F.lit(False))


def _file_rows(tables: MaintainedTables, load: int, rows: DataFrame, replaced: Sequence[int]) -> None:
    """Write the rows of a load to all tables, in place of the years replaced."""
    # What the replaced years held before this load; a first attempt of it left nothing in the ledger that counts.
    before = tables.table("ledger").where(F.col("load") < load)
    old = before.where(F.col("year").isin(list(replaced))).groupBy("year", "city").agg(F.sum("rows").alias("rows"))
    old = old.where("rows != 0")
    for year in [r.year for r in old.select("year").distinct().collect()]:
        for name in BY_LOAD:
            tables.clear(name, year)
    tables.write(rows.withColumn("load", F.lit(load).cast("long")).hint("rebalance", "year"), "warehouse")
    added = tables.table("warehouse").where(F.col("load") == load)
    for name in ("countries", "languages"):
        tables.write(added.hint("rebalance", "year"), name)
    changes = added.groupBy("year", "city").agg(F.count("*").alias("rows")).union(old.withColumn("rows", -F.col("rows")))
    changes = changes.groupBy("year", "city").agg(F.sum("rows").alias("rows")).where("rows != 0")
    tables.write(changes.withColumn("load", F.lit(load).cast("long")).coalesce(1), "ledger")

    touched = {r.year for r in tables.table("ledger").where(F.col("load") == load).select("year").distinct().collect()}
    counts = tables.table("ledger").where((F.col("load") <= load) & _in_years(touched)).groupBy("year", "city").agg(
        F.sum("rows").alias("rows")).where("rows > 0")
    tables.write(counts.coalesce(1), "hosts")
    tables.write(counts.groupBy("year").agg(F.sum("rows").alias("teams")).coalesce(1), "teams")
    left = {r.year for r in counts.select("year").distinct().collect()}
    for year in touched - left:
        for name in BY_YEAR:
            tables.clear(name, year)


def _finish(tables: MaintainedTables, load: int, mode: str, years: Iterable[int] | None) -> None:
    done = [(load, mode, None if years is None else [int(y) for y in years])]
    tables.write(tables.spark.createDataFrame(done, "load long, mode string, years array<long>").coalesce(1), "loads")


def begin_with(tables: MaintainedTables, warehouse: DataFrame) -> None:
    """Fill empty tables from the rows that a warehouse has so far, as load 0. Done once; later calls change nothing."""
    if not tables.is_done(0):
        _file_rows(tables, 0, warehouse, [])
        _finish(tables, 0, "append", None)


def apply_load(tables: MaintainedTables, lake: DataFrame, load: int, mode: str, years: Iterable[int] | None,
               quarantine_path: str) -> bool:
    """Load years of the lake into the warehouse and bring the serving tables up to date; False if that was done before.

    ``append`` adds the rows of the years, ``replace`` puts them in place of what the
    warehouse holds for those years (see ``podium.plans.load``). Loads are numbered from
    1 and applied in that order, one at a time; a stopped one is repeated before the next.
    """
    if tables.is_done(load):
        return False
    if not tables.is_done(load - 1):
        raise ValueError(f"load {load - 1} has not been finished")
    rows, bad, replaced = rows_of_load(lake, mode, years)
    bad.withColumn("load", F.lit(load)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "load").parquet(quarantine_path)
    _file_rows(tables, load, rows, replaced)
    _finish(tables, load, mode, years)
    return True


def serving_contents(tables: MaintainedTables) -> DataFrame:
    """(table_name, year, value, rows): what the four serving tables hold, equal rows counted together."""
    value = {"hosts": "city", "countries": "country", "languages": "language"}
    counted = [
        tables.table(name).groupBy("year", F.col(column).alias("value")).agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "year", "value", "rows")
        for name, column in value.items()
    ]
    teams = tables.table("teams").select(
        F.lit("teams").alias("table_name"), "year", F.lit(None).cast("string").alias("value"), F.col("teams").alias("rows"))
    return reduce(DataFrame.union, [*counted, teams])


#: Years that the loads of a full season bring in: the long history once, the recent years anew.
DEFAULT_LOADS = [("append", range(1999, 2012)), ("replace", range(2012, 2022))]


def maintain_serving_tables(tables: MaintainedTables, warehouse: DataFrame, lake: DataFrame, quarantine_path: str,
                            loads: Sequence[tuple[str, Iterable[int]]] = DEFAULT_LOADS) -> DataFrame:
    """Start from the warehouse rows, carry out the loads in turn, and return what the serving tables hold then.

    May be stopped at any point and called again with the same tables and loads.
    """
    begin_with(tables, warehouse)
    for number, (mode, years) in enumerate(loads, 1):
        apply_load(tables, lake, number, mode, years, quarantine_path)
    return serving_contents(tables)
