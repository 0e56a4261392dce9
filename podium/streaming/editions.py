"""A lake that follows corrected files: a year's newest file replaces the records of the older ones.

The stream carries the files themselves (year, header, time of publication), not their
records. For each year the state store remembers which file was published last. A newer
file passes on and an older one stops there, in whatever order they arrive. Only for a
file that passes are its records read; they take the place of all that the lake and the
quarantine held for that year. Repeating a batch after a failure writes the same again,
so nothing is doubled, lost or brought back.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from podium.plans.ingest import ingest_source_to_lake
from podium.schemas import SOURCE_FILES

EDITION = T.StructType([
    T.StructField("source_year", T.LongType()), T.StructField("file_id", T.LongType()), T.StructField("header", T.StringType())])
NEWEST = T.StructType([T.StructField("published", T.LongType()), T.StructField("file_id", T.LongType())])


def _pass_newer(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The year's newest file of these, if it is newer than the one remembered."""
    files = pd.concat(list(batches)).sort_values(["published", "file_id"]).iloc[-1:]
    newest = int(files["published"].iloc[0]), int(files["file_id"].iloc[0])
    if not state.exists or newest > tuple(state.get):
        state.update(newest)
        yield files[EDITION.fieldNames()]


def newest_editions(files: DataFrame) -> DataFrame:
    """(source_year, file_id, header) of each file that is its year's newest when it arrives; ties go to the greater file_id.

    A file without a time of publication counts as older than any other.
    """
    timed = files.select(
        "source_year", "file_id", "header", F.coalesce(F.unix_micros("published_at"), F.lit(-(2**63) + 1)).alias("published"))
    return timed.groupBy("source_year").applyInPandasWithState(
        _pass_newer, EDITION, NEWEST, "update", GroupStateTimeout.NoTimeout)


def replace_editions(editions: DataFrame, records: DataFrame, lake_path: str, quarantine_path: str) -> None:
    """Make lake and quarantine hold the records of these files, and no others, for their years."""
    files = [r.asDict() for r in editions.collect()]  # one file per year at most
    if files:
        spark = editions.sparkSession
        own = records.where(F.col("file_id").isin([f["file_id"] for f in files]))
        ingest_source_to_lake(spark.createDataFrame(files, EDITION), own, lake_path, quarantine_path,
                              [f["source_year"] for f in files])


def start_corrected_ingest(spark: SparkSession, files_path: str, records_path: str, lake_path: str, quarantine_path: str,
                           checkpoint_path: str, files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start keeping the lake equal to the newest file of every year.

    ``files_path`` is the folder in which file descriptions (``SOURCE_FILES``) arrive;
    the records of a file are at ``records_path`` by the time it does.
    """
    files = spark.readStream.schema(SOURCE_FILES).option("maxFilesPerTrigger", files_per_batch).parquet(files_path)

    def replace(editions: DataFrame, batch_id: int) -> None:
        replace_editions(editions, editions.sparkSession.read.parquet(records_path), lake_path, quarantine_path)

    writer = newest_editions(files).writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint_path).foreachBatch(replace)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
