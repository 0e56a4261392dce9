"""Dashboard views and standings reports over the warehouse table.

Every report aggregates first (with map-side partial aggregation) and applies
windows, shares and rankings only to the aggregated rows, whose number is
bounded by the key domain (years, countries, universities), not by the rows.
Optional inclusive year ranges are applied as filters before aggregation, so
they reach the scan and prune ``year`` partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.names import with_name_keys
from podium.schemas import LANGUAGE_LABELS
from podium.sources.tables import range_bucket


def in_year_range(df: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Rows with ``lo <= year <= hi``; a bound left as None is open. Null years
    drop out as soon as either bound is given."""
    if lo is not None:
        df = df.where(F.col("year") >= lo)
    if hi is not None:
        df = df.where(F.col("year") <= hi)
    return df


def _share_within(counts: DataFrame, group: list[str], count_col: str = "teams") -> DataFrame:
    """Add ``share`` = count / the group's total, computed on aggregated rows."""
    w = Window.partitionBy(*group) if group else Window.partitionBy()
    return counts.withColumn("share", F.col(count_col) / F.sum(count_col).over(w))


# ---- dashboard views -------------------------------------------------------

def teams_by_country(countries: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Team entries per country (exact text, null a group) within an optional range."""
    return in_year_range(countries, lo, hi).groupBy("country").agg(F.count("*").alias("teams"))


TEAMS_BY_COUNTRY_SQL = "SELECT country, count(*)::BIGINT AS teams FROM warehouse_rows GROUP BY country"


def top_countries_in_range(countries: DataFrame, lo: int = 1999, hi: int = 2021, k: int = 10) -> DataFrame:
    """The ``k`` countries with most entries in ``[lo, hi]``, ties by name, null last.

    ``orderBy().limit(k)`` runs as a per-partition top-k merged once; the
    position is numbered on those ``k`` rows only.
    """
    order = [F.col("teams").desc(), F.col("country").asc_nulls_last()]
    top = teams_by_country(countries, lo, hi).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "country", "teams")


TOP_COUNTRIES_IN_RANGE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY teams DESC, country ASC NULLS LAST) AS INTEGER) AS position, country, teams
FROM (SELECT country, count(*)::BIGINT AS teams FROM warehouse_rows WHERE year BETWEEN 1999 AND 2021 GROUP BY country)
ORDER BY teams DESC, country ASC NULLS LAST LIMIT 10
"""


def language_share(languages: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Count and fraction of entries per language label; shares sum to 1.

    The labels are made up per row, so this says nothing about real contests.
    """
    counts = in_year_range(languages, lo, hi).groupBy("language").agg(F.count("*").alias("teams"))
    return _share_within(counts, [])


LANGUAGE_SHARE_SQL = """
SELECT language, count(*)::BIGINT AS teams, count(*) / sum(count(*)) OVER () AS share
FROM warehouse_rows GROUP BY language
"""


def editions_by_city(hosts: DataFrame) -> DataFrame:
    """Editions hosted per city from the hosts table (distinct year, city pairs)."""
    return hosts.groupBy("city").agg(F.count("*").alias("editions"))


EDITIONS_BY_CITY_SQL = """
SELECT city, count(*)::BIGINT AS editions FROM (SELECT DISTINCT year, city FROM warehouse_rows) GROUP BY city
"""


def teams_over_time(teams: DataFrame, lo: int | None = 1999, hi: int | None = 2021) -> DataFrame:
    """Field size per year within ``[lo, hi]``, from the teams table."""
    return in_year_range(teams, lo, hi).select("year", "teams")


TEAMS_OVER_TIME_SQL = """
SELECT year, count(*)::BIGINT AS teams FROM warehouse_rows WHERE year BETWEEN 1999 AND 2021 GROUP BY year
"""


def years_in_period(per_year: DataFrame):
    """The years of a period that can hold rows: its range clipped to the data's years.

    The clip bounds come from scalar subqueries over the per-year counts, so
    a period written as a very wide range never expands beyond the years
    present. Without any year there, a period has none.
    """
    first, last = per_year.agg(F.min("year")).scalar(), per_year.agg(F.max("year")).scalar()
    lo, hi = F.greatest(F.col("first_year"), first), F.least(F.col("last_year"), last)
    return F.when(first.isNotNull() & (lo <= hi), F.sequence(lo, hi))


def compare_periods(warehouse: DataFrame, periods: DataFrame) -> DataFrame:
    """Editions and entries per named inclusive year range.

    Rows are counted per year first; each period is expanded to its years
    (clipped to the years present) and equi-joined to those counts, so no
    range or cross join is needed. A year in several periods counts in each.
    """
    per_year = warehouse.where(F.col("year").isNotNull()).groupBy("year").agg(F.count("*").alias("n"))
    period_years = periods.select("period", F.explode_outer(years_in_period(per_year)).alias("year"))
    return (
        period_years.join(per_year, "year", "left")
        .groupBy("period")
        .agg(F.count("n").alias("editions"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("teams"))
    )


COMPARE_PERIODS_SQL = """
SELECT p.period, count(DISTINCT w.year)::BIGINT AS editions, count(w.year)::BIGINT AS teams
FROM report_periods p LEFT JOIN warehouse_rows w ON w.year BETWEEN p.first_year AND p.last_year
GROUP BY p.period
"""


def medals_by_period(warehouse: DataFrame, periods: DataFrame) -> DataFrame:
    """Medal counts and entries per named year range and team country.

    The period companion of the medal table: rows are first counted per
    (year, country), then spread to the periods covering their year by an
    equi-join on the periods' expanded years.
    """
    per_year = (
        warehouse.where(F.col("year").isNotNull())
        .groupBy("year", "country")
        .agg(
            F.count_if(F.col("gold")).alias("gold"),
            F.count_if(F.col("silver")).alias("silver"),
            F.count_if(F.col("bronze")).alias("bronze"),
            F.count("*").alias("teams"),
        )
    )
    period_years = periods.select("period", F.explode(years_in_period(per_year)).alias("year"))
    return period_years.join(per_year, "year").groupBy("period", "country").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("gold", "silver", "bronze", "teams")]
    )


MEDALS_BY_PERIOD_SQL = """
SELECT p.period, w.country, count(*) FILTER (WHERE w.gold)::BIGINT AS gold,
       count(*) FILTER (WHERE w.silver)::BIGINT AS silver, count(*) FILTER (WHERE w.bronze)::BIGINT AS bronze,
       count(*)::BIGINT AS teams
FROM report_periods p JOIN warehouse_rows w ON w.year BETWEEN p.first_year AND p.last_year
GROUP BY p.period, w.country
"""


# ---- per-year shares -------------------------------------------------------

def language_share_by_year(warehouse: DataFrame) -> DataFrame:
    """Count and fraction of each language label among a year's entries."""
    counts = warehouse.groupBy("year", "language").agg(F.count("*").alias("teams"))
    return _share_within(counts, ["year"])


LANGUAGE_SHARE_BY_YEAR_SQL = """
SELECT year, language, count(*)::BIGINT AS teams,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM warehouse_rows GROUP BY year, language
"""


def country_share_by_year(warehouse: DataFrame) -> DataFrame:
    """Each team country's count and fraction of a year's entries."""
    counts = warehouse.groupBy("year", "country").agg(F.count("*").alias("teams"))
    return _share_within(counts, ["year"])


COUNTRY_SHARE_BY_YEAR_SQL = """
SELECT year, country, count(*)::BIGINT AS teams,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM warehouse_rows GROUP BY year, country
"""


def score_distribution_by_year(warehouse: DataFrame) -> DataFrame:
    """Histogram of problems solved: entries and share per year and score."""
    counts = warehouse.groupBy("year", "score").agg(F.count("*").alias("teams"))
    return _share_within(counts, ["year"])


SCORE_DISTRIBUTION_BY_YEAR_SQL = """
SELECT year, score, count(*)::BIGINT AS teams,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM warehouse_rows GROUP BY year, score
"""


def language_counts_pivot(warehouse: DataFrame, labels=LANGUAGE_LABELS) -> DataFrame:
    """One row per year, one count column per label (a pivot with fixed values,
    written as conditional counts in a single aggregation)."""
    return warehouse.groupBy("year").agg(
        *[F.count_if(F.col("language") == F.lit(x)).alias(x) for x in labels]
    )


LANGUAGE_COUNTS_PIVOT_SQL = """
SELECT year,
  count(*) FILTER (WHERE language = 'java')::BIGINT AS java, count(*) FILTER (WHERE language = 'cpp')::BIGINT AS cpp,
  count(*) FILTER (WHERE language = 'c')::BIGINT AS c, count(*) FILTER (WHERE language = 'kotlin')::BIGINT AS kotlin,
  count(*) FILTER (WHERE language = 'python')::BIGINT AS python
FROM warehouse_rows GROUP BY year
"""


# ---- medals and entries ----------------------------------------------------

def medal_table_by_country(warehouse: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Gold, silver, bronze, honorable counts and entries per country."""
    return in_year_range(warehouse, lo, hi).groupBy("country").agg(
        F.count_if(F.col("gold")).alias("gold"),
        F.count_if(F.col("silver")).alias("silver"),
        F.count_if(F.col("bronze")).alias("bronze"),
        F.count_if(F.col("honorable")).alias("honorable"),
        F.count("*").alias("teams"),
    )


MEDAL_TABLE_BY_COUNTRY_SQL = """
SELECT country, count(*) FILTER (WHERE gold)::BIGINT AS gold, count(*) FILTER (WHERE silver)::BIGINT AS silver,
       count(*) FILTER (WHERE bronze)::BIGINT AS bronze, count(*) FILTER (WHERE honorable)::BIGINT AS honorable, count(*)::BIGINT AS teams
FROM warehouse_rows GROUP BY country
"""


def gold_medal_countries(warehouse: DataFrame) -> DataFrame:
    """Team countries that won gold: gold entries, years with a gold, first and last gold year.

    Counted per (country, year) first, so a country with many entries is a
    few dozen rows before the final grouping.
    """
    per_year = (
        warehouse.where(F.col("gold") & F.col("country").isNotNull() & F.col("year").isNotNull())
        .groupBy("country", "year")
        .agg(F.count("*").alias("n"))
    )
    return per_year.groupBy("country").agg(
        F.sum("n").cast("bigint").alias("gold"),
        F.count("*").alias("gold_years"),
        F.min("year").alias("first_gold_year"),
        F.max("year").alias("last_gold_year"),
    )


GOLD_MEDAL_COUNTRIES_SQL = """
SELECT country, count(*)::BIGINT AS gold, count(DISTINCT year)::BIGINT AS gold_years,
       min(year) AS first_gold_year, max(year) AS last_gold_year
FROM warehouse_rows WHERE gold AND country IS NOT NULL AND year IS NOT NULL GROUP BY country
"""


def medal_table_by_university(warehouse: DataFrame) -> DataFrame:
    """Medal counts per university with at least one medal."""
    return (
        warehouse.where(F.col("university").isNotNull() & (F.col("gold") | F.col("silver") | F.col("bronze")))
        .groupBy("university")
        .agg(
            F.count_if(F.col("gold")).alias("gold"),
            F.count_if(F.col("silver")).alias("silver"),
            F.count_if(F.col("bronze")).alias("bronze"),
        )
        .withColumn("medals", F.col("gold") + F.col("silver") + F.col("bronze"))
    )


MEDAL_TABLE_BY_UNIVERSITY_SQL = """
SELECT university, count(*) FILTER (WHERE gold)::BIGINT AS gold, count(*) FILTER (WHERE silver)::BIGINT AS silver,
       count(*) FILTER (WHERE bronze)::BIGINT AS bronze,
       (count(*) FILTER (WHERE gold) + count(*) FILTER (WHERE silver) + count(*) FILTER (WHERE bronze))::BIGINT AS medals
FROM warehouse_rows WHERE university IS NOT NULL
GROUP BY university HAVING count(*) FILTER (WHERE gold) + count(*) FILTER (WHERE silver) + count(*) FILTER (WHERE bronze) > 0
"""


def medal_cutoffs_by_year(warehouse: DataFrame) -> DataFrame:
    """Lowest medal scores and the best score without a medal, per year."""
    no_medal = ~F.col("gold") & ~F.col("silver") & ~F.col("bronze")
    out = warehouse.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.min(F.when(F.col("gold"), F.col("score"))).alias("gold_min"),
        F.min(F.when(F.col("silver"), F.col("score"))).alias("silver_min"),
        F.min(F.when(F.col("bronze"), F.col("score"))).alias("bronze_min"),
        F.max(F.when(no_medal, F.col("score"))).alias("best_without_medal"),
    )
    return out.withColumn(
        "inverted", F.coalesce(F.col("best_without_medal") > F.col("bronze_min"), F.lit(False))
    )


MEDAL_CUTOFFS_BY_YEAR_SQL = """
SELECT year, min(score) FILTER (WHERE gold) AS gold_min, min(score) FILTER (WHERE silver) AS silver_min,
       min(score) FILTER (WHERE bronze) AS bronze_min,
       max(score) FILTER (WHERE NOT gold AND NOT silver AND NOT bronze) AS best_without_medal,
       coalesce(max(score) FILTER (WHERE NOT gold AND NOT silver AND NOT bronze)
                > min(score) FILTER (WHERE bronze), false) AS inverted
FROM warehouse_rows WHERE year IS NOT NULL GROUP BY year
"""


def penalty_stats_by_year(warehouse: DataFrame) -> DataFrame:
    """Exact count, min, max, mean and median of known penalties per year.

    ``percentile`` keeps a map of distinct values to counts per group, so its
    memory grows with the distinct penalties (a bounded range of whole
    minutes), not with the rows; durations, which are all distinct, use
    ``quantiles.exact_quantile`` instead.
    """
    p = F.col("penalty")
    return warehouse.groupBy("year").agg(
        F.count(p).alias("known"),
        F.count_if(p.isNull()).alias("missing"),
        F.min(p).alias("min_penalty"),
        F.max(p).alias("max_penalty"),
        F.avg(p).alias("mean_penalty"),
        F.percentile(p, 0.5).alias("median_penalty"),
    )


PENALTY_STATS_BY_YEAR_SQL = """
SELECT year, count(penalty)::BIGINT AS known, count(*) FILTER (WHERE penalty IS NULL)::BIGINT AS missing,
       min(penalty) AS min_penalty, max(penalty) AS max_penalty, avg(penalty) AS mean_penalty,
       quantile_cont(penalty, 0.5) AS median_penalty
FROM warehouse_rows GROUP BY year
"""


def score_penalty_correlation_by_year(warehouse: DataFrame) -> DataFrame:
    """Sample Pearson correlation of score and penalty per year.

    Null when fewer than two rows have both values or either has zero
    variance; the guarded division never raises under ANSI mode.
    """
    both = F.col("score").isNotNull() & F.col("penalty").isNotNull()
    s = F.when(both, F.col("score").cast("double"))
    p = F.when(both, F.col("penalty").cast("double"))
    out = warehouse.groupBy("year").agg(
        F.count_if(both).alias("n"),
        F.covar_samp(s, p).alias("cov"),
        F.var_samp(s).alias("vs"),
        F.var_samp(p).alias("vp"),
    )
    defined = (F.col("n") >= 2) & (F.col("vs") > 0) & (F.col("vp") > 0)
    r = F.try_divide(F.col("cov"), F.sqrt(F.col("vs")) * F.sqrt(F.col("vp")))
    return out.select("year", "n", F.when(defined, r).alias("correlation"))


SCORE_PENALTY_CORRELATION_BY_YEAR_SQL = """
SELECT year, count(*) FILTER (WHERE score IS NOT NULL AND penalty IS NOT NULL)::BIGINT AS n,
       CASE WHEN count(*) FILTER (WHERE score IS NOT NULL AND penalty IS NOT NULL) >= 2
             AND var_samp(score::DOUBLE) FILTER (WHERE penalty IS NOT NULL) > 0
             AND var_samp(penalty::DOUBLE) FILTER (WHERE score IS NOT NULL) > 0
            THEN corr(score::DOUBLE, penalty::DOUBLE) END AS correlation
FROM warehouse_rows GROUP BY year
"""


def top_universities_by_year(warehouse: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` universities with most entries per year, ties by name.

    Ranked on the (year, university) counts, so a year's window holds one row
    per university, not one per entry.
    """
    counts = (
        warehouse.where(F.col("year").isNotNull() & F.col("university").isNotNull())
        .groupBy("year", "university")
        .agg(F.count("*").alias("teams"))
    )
    w = Window.partitionBy("year").orderBy(F.col("teams").desc(), F.col("university").asc())
    return (
        counts.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("year", "position", "university", "teams")
    )


TOP_UNIVERSITIES_BY_YEAR_SQL = """
SELECT year, position, university, teams FROM (
  SELECT year, university, teams,
         CAST(row_number() OVER (PARTITION BY year ORDER BY teams DESC, university ASC) AS INTEGER) AS position
  FROM (SELECT year, university, count(*)::BIGINT AS teams FROM warehouse_rows
        WHERE year IS NOT NULL AND university IS NOT NULL GROUP BY year, university))
WHERE position <= 3
"""


def champions_by_year(lake: DataFrame) -> DataFrame:
    """Rows ranked first per year and their distinct universities, sorted."""
    return (
        lake.where((F.col("rank") == 1) & F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.count("*").alias("champions"),
            F.array_sort(F.collect_set("university")).alias("universities"),
        )
    )


CHAMPIONS_BY_YEAR_SQL = """
SELECT year, count(*)::BIGINT AS champions,
       coalesce(list_sort(list(DISTINCT university) FILTER (WHERE university IS NOT NULL)), []) AS universities
FROM lake_rows WHERE rank = 1 AND year IS NOT NULL GROUP BY year
"""


def university_appearances(warehouse: DataFrame) -> DataFrame:
    """Entries, distinct years and first and last year per university."""
    return (
        warehouse.where(F.col("university").isNotNull())
        .groupBy("university")
        .agg(
            F.count("*").alias("teams"),
            F.countDistinct("year").alias("years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


UNIVERSITY_APPEARANCES_SQL = """
SELECT university, count(*)::BIGINT AS teams, count(DISTINCT year)::BIGINT AS years,
       min(year) AS first_year, max(year) AS last_year
FROM warehouse_rows WHERE university IS NOT NULL GROUP BY university
"""


def universities_per_country_by_year(warehouse: DataFrame) -> DataFrame:
    """Distinct universities and entries per team country and year."""
    return warehouse.groupBy("year", "country").agg(
        F.countDistinct("university").alias("universities"), F.count("*").alias("teams")
    )


UNIVERSITIES_PER_COUNTRY_BY_YEAR_SQL = """
SELECT year, country, count(DISTINCT university)::BIGINT AS universities, count(*)::BIGINT AS teams
FROM warehouse_rows GROUP BY year, country
"""


def editions_by_host_country(warehouse: DataFrame) -> DataFrame:
    """Distinct years hosted and entries seen per host country."""
    return warehouse.groupBy("host").agg(
        F.countDistinct("year").alias("editions"), F.count("*").alias("teams")
    )


EDITIONS_BY_HOST_COUNTRY_SQL = """
SELECT host, count(DISTINCT year)::BIGINT AS editions, count(*)::BIGINT AS teams
FROM warehouse_rows GROUP BY host
"""


def host_country_entries_by_year(warehouse: DataFrame) -> DataFrame:
    """Entries per year from the hosting country, names compared by name key.

    Rows are first counted per (year, host, country); the name keys are
    computed once per distinct text and joined to those counts.
    """
    counts = (
        warehouse.where(F.col("year").isNotNull())
        .groupBy("year", "host", "country")
        .agg(F.count("*").alias("n"))
    )
    texts = counts.select(F.col("host").alias("text")).union(counts.select(F.col("country").alias("text")))
    keys = with_name_keys(texts.where(F.col("text").isNotNull()).distinct(), "text", "k")
    host_keys = keys.select(F.col("text").alias("host"), F.col("k").alias("host_key"))
    country_keys = keys.select(F.col("text").alias("country"), F.col("k").alias("country_key"))
    keyed = counts.join(host_keys, "host", "left").join(country_keys, "country", "left")
    home = F.col("host_key").isNotNull() & (F.col("host_key") == F.col("country_key"))
    return (
        keyed.groupBy("year")
        .agg(
            F.sum("n").cast("bigint").alias("teams"),
            F.coalesce(F.sum(F.when(home, F.col("n"))), F.lit(0)).cast("bigint").alias("home_teams"),
        )
        .withColumn("home_share", F.col("home_teams") / F.col("teams"))
    )


def bucket_years_by_range(warehouse: DataFrame, start: int = 1999, end: int = 2022, step: int = 5) -> DataFrame:
    """Rows per ``[start, end)`` range bucket of width ``step``; others in the null bucket."""
    return (
        warehouse.select(range_bucket(F.col("year"), start, end, step).alias("bucket_start"))
        .groupBy("bucket_start")
        .agg(F.count("*").alias("rows"))
    )


BUCKET_YEARS_BY_RANGE_SQL = """
SELECT CASE WHEN year >= 1999 AND year < 2022 THEN (1999 + 5 * floor((year - 1999) / 5))::BIGINT END AS bucket_start,
       count(*)::BIGINT AS rows
FROM warehouse_rows GROUP BY 1
"""
