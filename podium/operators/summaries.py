"""Small yearly summaries of the standings from which any period can be described.

A year's summary holds a theta sketch of its universities and a KLL sketch of its
penalties. Both merge, and theta sketches also intersect, so that periods, their unions
and what they share are estimated without reading rows again. Up to 16,384 universities
the sketch is exact; beyond, its standard error is 0.8%. A penalty quantile is off by at
most 0.4% of the ranks in 99 of 100 cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.reports import years_in_period

UNIVERSITIES_LOG_SIZE = 14
PENALTIES_SIZE = 800


def summarise_years(warehouse: DataFrame) -> DataFrame:
    """(year, universities, penalties): one row of sketches per year; rows without a year are left out."""
    return warehouse.where(F.col("year").isNotNull()).groupBy("year").agg(
        F.theta_sketch_agg("university", UNIVERSITIES_LOG_SIZE).alias("universities"),
        F.kll_sketch_agg_bigint("penalty", PENALTIES_SIZE).alias("penalties"),
    )


def overlap_of_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """For each ordered pair of periods: ``universities`` in either, ``shared`` by both, and the ``median_penalty`` of either.

    The median is null where no penalty is known. Works on one row per year and period, not on standings.
    """
    # Each year with the periods that hold it; then every pair of periods with the years of either.
    years = periods.select("period", F.explode_outer(years_in_period(summaries)).alias("year"))
    held = years.groupBy("period").agg(F.collect_set("year").alias("years"))
    named = held.agg(F.collect_list(F.struct("period", "years"))).scalar()
    pairs = held.select("period", "years", F.explode(named).alias("other")).select(
        "period", F.col("other.period").alias("other_period"), F.explode_outer(F.array_union("years", "other.years")).alias("year"),
        F.col("years").alias("mine"), F.col("other.years").alias("theirs"))
    met = pairs.join(summaries, "year", "left")
    own = lambda side: F.theta_union_agg(F.when(F.array_contains(side, F.col("year")), F.col("universities")), UNIVERSITIES_LOG_SIZE)
    merged = met.groupBy("period", "other_period").agg(
        F.theta_union_agg("universities", UNIVERSITIES_LOG_SIZE).alias("either"),
        own("mine").alias("one"), own("theirs").alias("two"),
        F.kll_merge_agg_bigint("penalties").alias("penalties"))
    return merged.select(
        "period", "other_period",
        F.theta_sketch_estimate("either").cast("double").alias("universities"),
        F.theta_sketch_estimate(F.theta_intersection("one", "two")).cast("double").alias("shared"),
        F.when(F.kll_sketch_get_n_bigint("penalties") > 0, F.kll_sketch_get_quantile_bigint("penalties", F.lit(0.5)))
        .cast("double").alias("median_penalty"))
