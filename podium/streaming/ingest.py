"""Streaming source-to-lake ingest.

The arrivals folder receives landed files as Parquet (records with
``file_id, record_no, source_year, header, published_at`` and the 21 text
fields). The file source picks new files up in modification-time order, that
is, in arrival order, ``files_per_batch`` at a time. Records are typed exactly
as in the batch ingest. Spark's file sink records each committed micro-batch in
its metadata log, and readers list only committed files, which makes the lake
exactly-once across failures and restarts. A file arriving late for a year
simply adds its rows to that year's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from podium.operators.records import LAKE_OUTPUT_COLUMNS, accepted_by_ingest, rejected_by_ingest
from podium.operators.records import typed_arrivals as _typed
from podium.schemas import SOURCE_FIELDS

ARRIVALS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("source_year", T.LongType()),
        T.StructField("header", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
    + [T.StructField(f, T.StringType()) for f in SOURCE_FIELDS]
)


def read_arrivals(spark: SparkSession, arrivals_path: str, files_per_batch: int = 1) -> DataFrame:
    """Stream of landed records, oldest landed files first."""
    return (
        spark.readStream.schema(ARRIVALS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(arrivals_path)
    )


def typed_arrivals(arrivals: DataFrame) -> DataFrame:
    """Arrived records typed exactly as by the batch ingest."""
    return _typed(arrivals)


def start_ingest(spark: SparkSession, arrivals_path: str, lake_path: str, checkpoint_path: str,
                 files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start appending accepted records to the lake, partitioned by file year."""
    typed = typed_arrivals(read_arrivals(spark, arrivals_path, files_per_batch))
    writer = (
        accepted_by_ingest(typed).select(*LAKE_OUTPUT_COLUMNS)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("source_year")
        .option("checkpointLocation", checkpoint_path)
        .option("path", lake_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_quarantine(spark: SparkSession, arrivals_path: str, quarantine_path: str, checkpoint_path: str,
                     files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start appending quarantined records (with their reason) to the quarantine table."""
    typed = typed_arrivals(read_arrivals(spark, arrivals_path, files_per_batch))
    writer = (
        rejected_by_ingest(typed)
        .writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("source_year")
        .option("checkpointLocation", checkpoint_path)
        .option("path", quarantine_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
