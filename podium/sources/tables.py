"""Table sources and sinks.

Write modes are set on each writer rather than on the session, because the two
kinds of overwrite behave very differently:

* the lake is written with *dynamic* partition overwrite, so rerunning one year
  replaces that year and keeps the others;
* serving tables are written with *static* overwrite, which replaces the whole
  table, including years absent from the new data.

Partitioned writes are preceded by a ``rebalance`` hint on the partition key:
adaptive execution then sizes the output files and splits a year that holds a
large share of the rows over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from podium.schemas import SERVING, WAREHOUSE
from podium.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Scan the Parquet table ``name`` of a data folder.

    Selecting columns here lets the scan read only those (``ReadSchema``).
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def load_table(spark: SparkSession, path: str, fmt: str = "parquet", columns: Sequence[str] | None = None,
               **options: str) -> DataFrame:
    """Scan a table through any Spark data source (Parquet, ORC, a catalog connector)."""
    df = spark.read.format(fmt).options(**options).load(path)
    return df.select(*columns) if columns else df


def read_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a (possibly partitioned) dataset with a fixed schema, in declared order.

    A fixed schema types partition columns as declared (``year`` stays a
    64-bit integer), lets an empty dataset read as an empty table, and
    restores the declared column order, which partitioning moves.
    """
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*schema.fieldNames())


def write_lake(df: DataFrame, path: str, partition_col: str = "source_year") -> None:
    """Write lake records partitioned by file year, replacing only the years present.

    A rerun for some years leaves every other year's files in place.
    """
    (df.hint("rebalance", partition_col)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col)
       .parquet(path))


def read_lake(spark: SparkSession, path: str, schema: T.StructType, years: Iterable[int] | None = None,
              partition_col: str = "source_year") -> DataFrame:
    """Read the lake, optionally only some file years (pruned by directory)."""
    df = read_typed(spark, path, schema)
    if years is not None:
        df = df.where(F.col(partition_col).isin([int(y) for y in years]))
    return df


def append_table(df: DataFrame, path: str, partition_col: str = "year") -> None:
    """Append rows to a table partitioned by ``partition_col``; no key is checked."""
    df.hint("rebalance", partition_col).write.mode("append").partitionBy(partition_col).parquet(path)


def overwrite_table(df: DataFrame, path: str, partition_col: str | None = "year") -> None:
    """Replace the whole table, including partitions absent from ``df``."""
    writer_df = df.hint("rebalance", partition_col) if partition_col else df
    writer = writer_df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)
    if partition_col and df.sparkSession.read.schema(df.schema).parquet(path).isEmpty():
        # A partitioned write of no rows leaves no file; this one holds the schema.
        df.limit(0).coalesce(1).write.mode("overwrite").parquet(path)


def replace_partitions(df: DataFrame, path: str, values: Iterable[int], partition_col: str = "year") -> None:
    """Replace the partitions ``values`` of a table with the rows of ``df``.

    Rows of ``df`` must lie in those partitions. Other partitions stay. A
    listed partition that receives no row is emptied too, which dynamic
    overwrite alone would not do. Without values an absent table is made, empty.
    """
    values = {int(v) for v in values}
    (df.hint("rebalance", partition_col)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col)
       .parquet(path))
    years = lambda rows: {r[0] for r in rows.select(partition_col).distinct().collect()}
    spark = df.sparkSession
    stale = years(spark.read.schema(df.schema).parquet(path)) & values - years(df)
    data_schema = T.StructType([f for f in df.schema.fields if f.name != partition_col])
    for v in stale:
        if v is not None:
            # An empty static overwrite of the partition folder clears it.
            (spark.createDataFrame([], data_schema).coalesce(1)
                  .write.mode("overwrite").parquet(f"{path}/{partition_col}={v}"))


@contextmanager
def overwrite_mode(spark: SparkSession, mode: str) -> Iterator[None]:
    """Overwrites of named tables within the block replace the whole table (``static``), or only the
    partitions that receive rows (``dynamic``), whatever the session is set to."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, mode)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def create_tables(spark: SparkSession, root: str) -> dict[str, str]:
    """Create the empty, typed warehouse and serving tables under ``root``.

    Existing tables are left as they are. Returns the path of each table.
    """
    paths = {"warehouse": f"{root}/warehouse"} | {name: f"{root}/serving/{name}" for name in SERVING}
    schemas = {"warehouse": WAREHOUSE} | dict(SERVING)
    for name, path in paths.items():
        empty = spark.createDataFrame([], schemas[name])
        empty.write.mode("ignore").partitionBy("year").parquet(path)
    return paths


def partition_by_range(df: DataFrame, column: str, start: int, end: int, step: int,
                       bucket_col: str | None = None) -> tuple[DataFrame, str]:
    """Add the range-bucket column a table is laid out by; returns (frame, its name).

    With step 1 the column itself is the partition key and nothing is added.
    Rows outside ``[start, end)`` share the null bucket: none is lost.
    """
    if step == 1 and bucket_col is None:
        return df, column
    name = bucket_col or f"{column}_bucket"
    return df.withColumn(name, range_bucket(F.col(column), start, end, step)), name


def range_bucket(c: Column, start: int, end: int, step: int) -> Column:
    """Start of the ``[start, end)`` range bucket of width ``step`` holding ``c``.

    Null for a null value and for values outside the range, which share the
    table's catch-all partition.
    """
    return F.when((c >= start) & (c < end), F.lit(start) + F.floor((c - start) / step).cast("bigint") * step)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread rows over all cores before CPU-heavy per-row work.

    A large dataset already has many splits and is returned as is; a scan
    with fewer splits than the cluster has cores (one Parquet row group, a
    single small file) is redistributed round-robin, so typing or hashing its
    rows does not run on one core. The check plans the scan without running it.
    Hashing on ``keys`` (a unique or near-unique key) avoids the local sort
    that a round-robin split needs to stay deterministic under retries.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, *keys) if keys else df.repartition(parallelism)
