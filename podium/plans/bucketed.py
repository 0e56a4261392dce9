"""The standings stored by year range and university.

Each range of years is a folder, so a report on some years reads only theirs. Within it,
rows are dealt into buckets by university, so whatever groups or joins by university
finds each one's rows together and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.sources.tables import overwrite_mode, partition_by_range, range_bucket

FIRST_YEAR, END_YEAR, STEP = 1999, 2022, 1
BUCKETS = 64
RANGE = "year_range"


def store_by_range_and_university(warehouse: DataFrame, name: str, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Write the rows as the named table and return it. Rows of other years, or of none, share one folder.

    Storing again replaces the table's contents.
    """
    spark = warehouse.sparkSession
    laid_out, _ = partition_by_range(warehouse, "year", FIRST_YEAR, END_YEAR, STEP, RANGE)
    # A task per bucket, as each writes its own file for every range and bucket; a bucket that is far too large is split.
    together = laid_out.hint("rebalance", buckets, "university")
    with overwrite_mode(spark, "static"):
        (together.write.mode("overwrite").option("path", path).partitionBy(RANGE)
         .bucketBy(buckets, "university").sortBy("university", "year").saveAsTable(name))
    return spark.table(name)


def standings_of_year(spark: SparkSession, name: str, year: int) -> DataFrame:
    """The rows of one year, read from its range only."""
    key = range_bucket(F.lit(year), FIRST_YEAR, END_YEAR, STEP)
    return spark.table(name).where(F.col(RANGE).eqNullSafe(key) & (F.col("year") == year)).drop(RANGE)


def results_between_appearances(standings: DataFrame) -> DataFrame:
    """Each university's teams and best score by year, beside the best score of its appearance before.

    Rows without a university or year are left out. From the bucketed table this needs no shuffle.
    """
    best = standings.where(F.col("university").isNotNull() & F.col("year").isNotNull()).groupBy("university", "year").agg(
        F.count("*").alias("teams"), F.max("score").alias("best_score"))
    before = Window.partitionBy("university").orderBy("year")  # one row per year
    return best.select("university", "year", "teams", "best_score", F.lag("year").over(before).alias("previous_year"),
                       F.lag("best_score").over(before).alias("previous_best"))


BUCKETED_STANDINGS_SQL = """
SELECT university, year, count(*)::BIGINT AS teams, max(score) AS best_score,
       lag(year) OVER w AS previous_year, lag(max(score)) OVER w AS previous_best
FROM warehouse_rows WHERE university IS NOT NULL AND year IS NOT NULL
GROUP BY university, year WINDOW w AS (PARTITION BY university ORDER BY year)
"""
