"""Histories per team country and per year.

All of these first reduce the warehouse to (country, year) or (year) counts.
Windows then run over those counts, where a country has at most one row per
year: even a country holding a large share of all entries stays a few dozen
rows. Year-to-year comparisons are equi-joins on shifted years rather than
single-partition windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _country_years(warehouse: DataFrame) -> DataFrame:
    return (
        warehouse.where(F.col("country").isNotNull() & F.col("year").isNotNull())
        .groupBy("country", "year")
        .agg(F.count("*").alias("teams"))
    )


def _teams_per_year(warehouse: DataFrame) -> DataFrame:
    return warehouse.where(F.col("year").isNotNull()).groupBy("year").agg(F.count("*").alias("teams"))


def first_appearance_by_country(warehouse: DataFrame) -> DataFrame:
    """First and last year, distinct years and entries of each country."""
    return _country_years(warehouse).groupBy("country").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count("*").alias("years"),
        F.sum("teams").cast("bigint").alias("teams"),
    )


FIRST_APPEARANCE_BY_COUNTRY_SQL = """
SELECT country, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year)::BIGINT AS years,
       count(*)::BIGINT AS teams
FROM warehouse_rows WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY country
"""


def new_countries_by_year(warehouse: DataFrame) -> DataFrame:
    """Countries first seen in each year, and countries present that year."""
    cy = _country_years(warehouse)
    firsts = cy.groupBy("country").agg(F.min("year").alias("year")).groupBy("year").agg(
        F.count("*").alias("new_countries")
    )
    present = cy.groupBy("year").agg(F.count("*").alias("countries"))
    years = warehouse.where(F.col("year").isNotNull()).select("year").distinct()
    return (
        years.join(firsts, "year", "left")
        .join(present, "year", "left")
        .select(
            "year",
            F.coalesce("new_countries", F.lit(0)).alias("new_countries"),
            F.coalesce("countries", F.lit(0)).alias("countries"),
        )
    )


NEW_COUNTRIES_BY_YEAR_SQL = """
WITH firsts AS (SELECT country, min(year) AS fy FROM warehouse_rows
                WHERE country IS NOT NULL AND year IS NOT NULL GROUP BY country)
SELECT y.year,
       (SELECT count(*) FROM firsts f WHERE f.fy = y.year)::BIGINT AS new_countries,
       (SELECT count(DISTINCT country) FROM warehouse_rows w WHERE w.year = y.year)::BIGINT AS countries
FROM (SELECT DISTINCT year FROM warehouse_rows WHERE year IS NOT NULL) y
"""


def country_participation_streaks(warehouse: DataFrame) -> DataFrame:
    """Longest run of consecutive years per country, earliest among equals.

    Gaps and islands: within a country, ``year - row_number`` is constant along
    a run of consecutive years.
    """
    years = _country_years(warehouse).select("country", "year")
    island = F.col("year") - F.row_number().over(Window.partitionBy("country").orderBy("year"))
    runs = (
        years.withColumn("island", island)
        .groupBy("country", "island")
        .agg(F.min("year").alias("s"), F.max("year").alias("e"), F.count("*").alias("n"))
    )
    return runs.groupBy("country").agg(
        F.max("n").alias("longest"),
        F.min_by("s", F.struct(-F.col("n"), F.col("s"))).alias("streak_start"),
        F.min_by("e", F.struct(-F.col("n"), F.col("s"))).alias("streak_end"),
        F.count("*").alias("streaks"),
    )


COUNTRY_PARTICIPATION_STREAKS_SQL = """
WITH y AS (SELECT DISTINCT country, year FROM warehouse_rows WHERE country IS NOT NULL AND year IS NOT NULL),
i AS (SELECT country, year, year - row_number() OVER (PARTITION BY country ORDER BY year) AS g FROM y),
r AS (SELECT country, min(year) AS s, max(year) AS e, count(*) AS n FROM i GROUP BY country, g)
SELECT country, max(n)::BIGINT AS longest, arg_min(s, (-n, s)) AS streak_start, arg_min(e, (-n, s)) AS streak_end,
       count(*)::BIGINT AS streaks
FROM r GROUP BY country
"""


def cumulative_entries_by_country(warehouse: DataFrame) -> DataFrame:
    """Running total of entries per country (null a group) over its years."""
    counts = (
        warehouse.where(F.col("year").isNotNull())
        .groupBy("country", "year")
        .agg(F.count("*").alias("teams"))
    )
    w = Window.partitionBy("country").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("cumulative", F.sum("teams").over(w).cast("bigint"))


CUMULATIVE_ENTRIES_BY_COUNTRY_SQL = """
SELECT country, year, teams, sum(teams) OVER (PARTITION BY country ORDER BY year)::BIGINT AS cumulative
FROM (SELECT country, year, count(*)::BIGINT AS teams FROM warehouse_rows WHERE year IS NOT NULL GROUP BY country, year)
"""


def teams_growth_by_year(warehouse: DataFrame) -> DataFrame:
    """Field size, the previous year's size and the change, per year."""
    t = _teams_per_year(warehouse)
    prev = t.select((F.col("year") + 1).alias("year"), F.col("teams").alias("previous_teams"))
    return t.join(prev, "year", "left").withColumn("change", F.col("teams") - F.col("previous_teams"))


TEAMS_GROWTH_BY_YEAR_SQL = """
WITH t AS (SELECT year, count(*)::BIGINT AS teams FROM warehouse_rows WHERE year IS NOT NULL GROUP BY year)
SELECT t.year, t.teams, p.teams AS previous_teams, t.teams - p.teams AS change
FROM t LEFT JOIN t p ON p.year = t.year - 1
"""


def rolling_teams_average(warehouse: DataFrame, width: int = 3) -> DataFrame:
    """Mean field size over the years ``y-width+1 .. y`` that have rows.

    Each year's count is sent to the years whose window covers it and summed
    there: an aggregation instead of a window over all years at once.
    """
    t = _teams_per_year(warehouse)
    spread = t.select("year", "teams", F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("d")).select(
        (F.col("year") + F.col("d")).alias("year"), F.col("teams").alias("t")
    )
    windows = spread.groupBy("year").agg(F.count("*").alias("years_in_window"), F.avg("t").alias("average"))
    return t.join(windows, "year", "inner").select("year", "teams", "years_in_window", "average")


ROLLING_TEAMS_AVERAGE_SQL = """
WITH t AS (SELECT year, count(*)::BIGINT AS teams FROM warehouse_rows WHERE year IS NOT NULL GROUP BY year)
SELECT t.year, t.teams, count(*)::BIGINT AS years_in_window, avg(w.teams) AS average
FROM t JOIN t w ON w.year BETWEEN t.year - 2 AND t.year GROUP BY t.year, t.teams
"""


CONTESTANTS = ["contestant_1", "contestant_2", "contestant_3"]


def returning_contestants_by_year(lake: DataFrame) -> DataFrame:
    """Per year: teams, those with a contestant of an earlier year, and mean scores of both kinds.

    Only contestants who occur in more than one year are joined to the rows.
    """
    dated = lake.where(F.col("year").isNotNull())
    came_back = (
        dated.select("year", F.explode(F.array(*CONTESTANTS)).alias("name"))
        .where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
        .where(F.col("first_year") < F.col("last_year"))
    )
    back = F.lit(False)
    for c in CONTESTANTS:
        first = came_back.select(F.col("name").alias(c), F.col("first_year").alias(f"first_{c}"))
        dated = dated.join(first, c, "left")
        back = back | F.coalesce(F.col(f"first_{c}") < F.col("year"), F.lit(False))
    return dated.select("year", "score", back.alias("back")).groupBy("year").agg(
        F.count("*").alias("teams"),
        F.count_if("back").alias("returning"),
        F.avg(F.when(F.col("back"), F.col("score"))).alias("returning_score"),
        F.avg(F.when(~F.col("back"), F.col("score"))).alias("other_score"),
    )


RETURNING_CONTESTANTS_BY_YEAR_SQL = """
WITH people AS (SELECT year, unnest([contestant_1, contestant_2, contestant_3]) AS name
                FROM lake_rows WHERE year IS NOT NULL),
     firsts AS (SELECT name, min(year) AS y FROM people WHERE name IS NOT NULL GROUP BY name),
     teams AS (SELECT l.year, l.score,
                      coalesce(a.y < l.year, false) OR coalesce(b.y < l.year, false)
                      OR coalesce(c.y < l.year, false) AS back
               FROM lake_rows l LEFT JOIN firsts a ON a.name = l.contestant_1
               LEFT JOIN firsts b ON b.name = l.contestant_2 LEFT JOIN firsts c ON c.name = l.contestant_3
               WHERE l.year IS NOT NULL)
SELECT year, count(*) AS teams, count(*) FILTER (WHERE back) AS "returning",
       avg(score) FILTER (WHERE back) AS returning_score, avg(score) FILTER (WHERE NOT back) AS other_score
FROM teams GROUP BY year
"""
