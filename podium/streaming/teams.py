"""Streaming teams-per-year table.

Accepted records are counted per year by a streaming aggregation whose
running totals live in the state store. In update mode each micro-batch emits
the new totals of the years it touched, and ``foreachBatch`` upserts them into
a small table keyed by year.

The table is kept as versions in three folders, used in turn: version ``n`` is
version ``n-1`` with the touched years replaced, and takes the place of version
``n-3``. Replaying a batch after a failure rewrites the same version from the same
base, so nothing is counted twice. Each version also has a row without a count,
which marks it even if no year has teams yet. Readers take the highest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from podium.operators.records import accepted_by_ingest
from podium.streaming.ingest import read_arrivals, typed_arrivals

VERSIONED = T.StructType([
    T.StructField("year", T.LongType()), T.StructField("teams", T.LongType()), T.StructField("version", T.LongType())
])
KEPT_VERSIONS = 3


def _slot_path(table_path: str, version: int) -> str:
    return f"{table_path}/slot={version % KEPT_VERSIONS}"


def upsert_counts(updates: DataFrame, batch_id: int, table_path: str) -> None:
    """Write version ``batch_id``: version ``batch_id - 1`` with ``updates`` upserted by year.

    Micro-batch ids of committed batches are consecutive and every batch
    writes its version, so the base is always the previous id.
    """
    spark = updates.sparkSession
    updates = updates.select("year", F.col("count").alias("teams")).persist()  # a row per touched year, used twice
    fresh = updates.unionByName(spark.sql("SELECT CAST(null AS BIGINT) AS year, CAST(null AS BIGINT) AS teams"))
    if batch_id > 0:
        base = spark.read.schema(VERSIONED).parquet(_slot_path(table_path, batch_id - 1)).where("teams IS NOT NULL")
        kept = base.join(updates, base.year.eqNullSafe(updates.year), "left_anti").select("year", "teams")
        fresh = kept.unionByName(fresh)
    # A shuffle into one file: merging partitions without it would run the whole count in one task.
    fresh.withColumn("version", F.lit(batch_id).cast("bigint")).repartition(1).write.mode("overwrite").parquet(
        _slot_path(table_path, batch_id))
    updates.unpersist()


def start_teams_per_year(spark: SparkSession, arrivals_path: str, table_path: str, checkpoint_path: str,
                         files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start keeping ``table_path`` equal to accepted records counted per year."""
    typed = typed_arrivals(read_arrivals(spark, arrivals_path, files_per_batch))
    counts = accepted_by_ingest(typed).groupBy("year").count()
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda df, batch_id: upsert_counts(df, batch_id, table_path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_teams(spark: SparkSession, table_path: str) -> DataFrame:
    """The current teams-per-year table: its latest version."""
    versions = spark.read.schema(VERSIONED).parquet(table_path)
    latest = versions.agg(F.max("version")).first()[0]
    return versions.where((F.col("version") == latest) & F.col("teams").isNotNull()).select("year", "teams")
