"""The four serving tables derived from the warehouse standings table.

``countries`` and ``languages`` keep one row per warehouse row: they are
projections with no shuffle, and deduplicating them would destroy the counts a
dashboard takes from them. ``hosts`` is a distinct and ``teams`` a grouped
count; both use partial aggregation before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hosts_dimension(warehouse: DataFrame) -> DataFrame:
    """Distinct (year, city) pairs; a null year or city is a value of its own."""
    return warehouse.select("year", "city").distinct()


def countries_dimension(warehouse: DataFrame) -> DataFrame:
    """(year, country) of every warehouse row, duplicates and nulls kept."""
    return warehouse.select("year", "country")


def teams_dimension(warehouse: DataFrame) -> DataFrame:
    """Rows per year (rows, not distinct teams); a null year is its own group."""
    return warehouse.groupBy("year").agg(F.count("*").alias("teams"))


def languages_dimension(warehouse: DataFrame) -> DataFrame:
    """(year, language) of every warehouse row, duplicates kept."""
    return warehouse.select("year", "language")


BUILDERS = {
    "hosts": hosts_dimension,
    "countries": countries_dimension,
    "teams": teams_dimension,
    "languages": languages_dimension,
}

BUILD_HOSTS_TABLE_SQL = "SELECT DISTINCT year, city FROM warehouse_rows"
BUILD_COUNTRIES_TABLE_SQL = "SELECT year, country FROM warehouse_rows"
BUILD_TEAMS_TABLE_SQL = "SELECT year, count(*)::BIGINT AS teams FROM warehouse_rows GROUP BY year"
BUILD_LANGUAGES_TABLE_SQL = "SELECT year, language FROM warehouse_rows"
BUILD_SERVING_TABLES_SQL = """
SELECT 'hosts' AS table_name, count(*)::BIGINT AS rows FROM (SELECT DISTINCT year, city FROM warehouse_rows)
UNION ALL SELECT 'countries', count(*)::BIGINT FROM warehouse_rows
UNION ALL SELECT 'teams', count(*)::BIGINT FROM (SELECT DISTINCT year FROM warehouse_rows)
UNION ALL SELECT 'languages', count(*)::BIGINT FROM warehouse_rows
"""
