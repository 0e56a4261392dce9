"""Periods in which a country's number of teams was steady, found from the numbers alone.

A series of yearly counts is cut so that the counts of each run stay as close to their
mean as any cut allows. The best cuts of a series follow from the best cuts of its ends
(dynamic programming), computed in exact fractions so that ties are real ties.
"""

from __future__ import annotations

from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.names import with_name_keys

FOUND = "name_key string, period long, first_year long, last_year long, teams long"


def best_cuts(series: list[int], runs: int) -> list[int]:
    """Where each of ``runs`` runs starts, so that the squared differences from their means are least.

    Of equally good cuts, the one with the shortest first run counts, then the shortest second, and so on.
    """
    n = len(series)
    sums, squares = [0], [0]
    for x in series:
        sums.append(sums[-1] + x)
        squares.append(squares[-1] + x * x)
    spread = lambda i, j: squares[j] - squares[i] - Fraction((sums[j] - sums[i]) ** 2, j - i)
    # (cost, end of the first run) for the series from i on in so many runs.
    best = {(i, 1): (spread(i, n), n) for i in range(n)}
    for k in range(2, runs + 1):
        for i in range(runs - k, n - k + 1):
            best[i, k] = min((spread(i, j) + best[j, k - 1][0], j) for j in range(i + 1, n - k + 2))
    starts, at = [], 0
    for k in range(runs, 0, -1):
        starts.append(at)
        at = best[at, k][1]
    return starts


def find_periods(warehouse: DataFrame, periods: int) -> DataFrame:
    """(name_key, period, first_year, last_year, teams): every country's years in ``periods`` steady runs.

    Countries are told apart by name key, null included. Years in which any team took
    part count for every country, with 0 where it had none; with fewer years than
    periods there are as many periods as years. Rows without a year are left out.
    """
    counts = warehouse.where(F.col("year").isNotNull()).groupBy("year", "country").agg(F.count("*").alias("n"))
    keys = with_name_keys(counts.select(F.col("country").alias("raw")).distinct(), "raw")
    years = [r[0] for r in counts.select("year").distinct().orderBy("year").collect()]
    by_key = counts.join(keys, counts.country.eqNullSafe(keys.raw)).groupBy("name_key", "year").agg(F.sum("n").alias("n"))

    def cut(series: pd.DataFrame) -> pd.DataFrame:  # at most one row per year
        known = dict(zip(series["year"].tolist(), series["n"].tolist()))
        values = [int(known.get(y, 0)) for y in years]
        starts = best_cuts(values, min(periods, len(years)))
        return pd.DataFrame([
            (series["name_key"].iloc[0], i, years[a], years[b - 1], sum(values[a:b]))
            for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(years)]), 1)
        ], columns=["name_key", "period", "first_year", "last_year", "teams"])

    if periods < 1 or not years:
        return warehouse.sparkSession.createDataFrame([], FOUND)
    return by_key.groupBy("name_key").applyInPandas(cut, FOUND)
