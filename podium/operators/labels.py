"""The repeatable language label of each (year, team) key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.labels import language_label


def assign_language_labels(lake: DataFrame) -> DataFrame:
    """One row per distinct (year, team), nulls being values, with its label."""
    return lake.select("year", "team").distinct().withColumn("language", language_label(F.col("year"), F.col("team")))


ASSIGN_LANGUAGE_LABELS_SQL = """
SELECT year, team,
  (['java', 'cpp', 'c', 'kotlin', 'python'])[
    CAST('0x' || substr(md5(concat_ws('|', '42', year, team)), 1, 8) AS BIGINT) % 5 + 1] AS language
FROM (SELECT DISTINCT year, team FROM lake_rows)
"""
