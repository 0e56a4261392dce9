"""One table of running totals that answers every dashboard chart for any range of years.

A range's count is the difference of two rows: the running total at its last year minus
that just before its first. The table's size depends on the countries, languages, cities
and years, not on the rows it was counted from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Each chart with the column that its values come from.
CHARTS = {"country": "country", "language": "language", "city": "city", "all": None}


def dashboard_cube(warehouse: DataFrame) -> DataFrame:
    """(chart, value, year, in_year, running) for every value and every year of the table, even without rows.

    Rows without a year are left out; a null country, language or city is a value.
    A city counts once a year, everything else once a row.
    """
    columns = [c for c in CHARTS.values() if c]
    rows = warehouse.where(F.col("year").isNotNull())
    # The finest grouping first, so that the coarser ones read counts, not rows.
    finest = rows.groupBy("year", *columns).agg(F.count("*").alias("n"))
    sets = finest.groupingSets([["year", c] if c else ["year"] for c in CHARTS.values()], "year", *columns)
    chart, value = F.lit("all"), F.lit(None).cast("string")
    for c in columns:
        chart, value = F.when(F.grouping(c) == 0, c).otherwise(chart), F.when(F.grouping(c) == 0, F.col(c)).otherwise(value)
    totals = sets.agg(F.sum("n").alias("n"), chart.alias("chart"), value.alias("value")).select(
        "chart", "value", "year", F.when(F.col("chart") == "city", 1).otherwise(F.col("n")).alias("n"))
    # A value has at most one total a year, so these maps and windows hold one entry per year.
    by_year = totals.groupBy("chart", "value").agg(F.map_from_entries(F.collect_list(F.struct("year", "n"))).alias("seen"))
    years = rows.agg(F.array_sort(F.collect_set("year"))).scalar()
    every = by_year.select("chart", "value", F.explode(years).alias("year"), "seen")
    earlier = Window.partitionBy("chart", "value").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    in_year = F.coalesce(F.try_element_at("seen", F.col("year")), F.lit(0)).cast("long")
    return every.select("chart", "value", "year", in_year.alias("in_year")).withColumn("running", F.sum("in_year").over(earlier))


def counts_in_range(cube: DataFrame, chart: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """(value, n) of a chart for an inclusive range of years, from two rows of the cube per value; zero counts are left out."""
    at_end = F.max(F.when(F.lit(True) if hi is None else F.col("year") <= hi, F.col("running")))
    before = F.lit(0) if lo is None else F.coalesce(F.max(F.when(F.col("year") < lo, F.col("running"))), F.lit(0))
    return cube.where(F.col("chart") == chart).groupBy("value").agg((at_end - before).alias("n")).where("n > 0")


DASHBOARD_CUBE_SQL = """
WITH dated AS (SELECT * FROM warehouse_rows WHERE year IS NOT NULL),
     counts AS (
       SELECT 'country' AS chart, country AS value, year, count(*) AS n FROM dated GROUP BY ALL
       UNION ALL SELECT 'language', language, year, count(*) FROM dated GROUP BY ALL
       UNION ALL SELECT 'city', city, year, 1 FROM dated GROUP BY ALL
       UNION ALL SELECT 'all', NULL, year, count(*) FROM dated GROUP BY ALL),
     cells AS (SELECT * FROM (SELECT DISTINCT chart, value FROM counts), (SELECT DISTINCT year FROM dated))
SELECT c.chart, c.value, c.year, coalesce(n, 0)::BIGINT AS in_year,
       sum(coalesce(n, 0)) OVER (PARTITION BY c.chart, c.value ORDER BY c.year)::BIGINT AS running
FROM cells c LEFT JOIN counts k ON c.chart = k.chart AND c.value IS NOT DISTINCT FROM k.value AND c.year = k.year
"""
