"""Pending loads, bucketed standings and steady periods: results against plain versions, and what their plans read."""

import random
import uuid
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from podium import jobs
from podium.functions.names import name_key_text
from podium.operators.periods import best_cuts, find_periods
from podium.plans.bucketed import BUCKETED_STANDINGS_SQL, results_between_appearances, standings_of_year, store_by_range_and_university
from podium.plans.pending import load_pending_years, rows_of_years
from podium.schemas import WAREHOUSE_COLUMNS
from podium.sources.tables import  read_table, read_typed, write_lake
from tests.oracle import assert_matches_sql
from tests.test_physical_plans import plan_of


def tally(df):
    return Counter(tuple(r) for r in df.select(*WAREHOUSE_COLUMNS).collect())


def test_requested_years_prune_the_lake(spark, sf_small, scratch):
    lake = read_table(spark, sf_small, "lake_rows")
    write_lake(lake, f"{scratch}/lake")
    spark.createDataFrame([(2003, 5), (2004, 1)], "year long, wanted_by int").write.parquet(f"{scratch}/years")
    rows = rows_of_years(read_typed(spark, f"{scratch}/lake", lake.schema), spark.read.parquet(f"{scratch}/years").where("wanted_by > 2"))
    assert "dynamicpruning" in plan_of(rows)
    assert {r[0] for r in rows.select("source_year").distinct().collect()} <= {2003}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_bucketed_standings(spark, data_root, scratch, folder):
    data_dir = f"{data_root}/{folder}"
    warehouse = read_table(spark, data_dir, "warehouse_rows")
    name = f"bucketed_{uuid.uuid4().hex}"
    for _ in range(2):
        stored = store_by_range_and_university(warehouse, name, f"{scratch}/bucketed", buckets=4)
        assert tally(stored) == tally(warehouse)
    results = results_between_appearances(stored)
    assert_matches_sql(results, data_dir, BUCKETED_STANDINGS_SQL)
    assert "Exchange" not in plan_of(results)
    for year in (2005, 1990, 2022):
        one = standings_of_year(spark, name, year)
        assert tally(one) == tally(warehouse.where(F.col("year") == year))
        assert len(one.inputFiles()) < len(stored.inputFiles())
    # Joined by university, neither side moves.
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = stored.select("university", "score").join(results.where("previous_year IS NULL"), "university")
        assert "Exchange" not in plan_of(joined)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)


def cost(series, starts):
    runs = [series[a:b] for a, b in zip(starts, [*starts[1:], len(series)])]
    return sum(sum((x - Fraction(sum(run), len(run))) ** 2 for x in run) for run in runs)


def test_best_cuts_of_short_series():
    rng = random.Random(11)
    for _ in range(300):
        series = [rng.randrange(rng.choice([2, 5, 100])) for _ in range(rng.randrange(1, 9))]
        runs = rng.randrange(1, len(series) + 1)
        every = [[0, *cuts] for cuts in combinations(range(1, len(series)), runs - 1)]
        assert best_cuts(series, runs) == min(every, key=lambda starts: (cost(series, starts), starts))
    assert best_cuts([3] * 6 + [50] * 9 + [7] * 5, 3) == [0, 6, 15]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_periods_of_every_country(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    counts, years = {}, set()
    for r in read_table(spark, data_dir, "warehouse_rows", ["year", "country"]).where("year IS NOT NULL").collect():
        counts.setdefault(name_key_text(r.country), Counter())[r.year] += 1
        years.add(r.year)
    years = sorted(years)
    expected = set()
    for key, seen in counts.items():
        series = [seen[y] for y in years]
        starts = best_cuts(series, min(3, len(years)))
        for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(years)]), 1):
            expected.add((key, i, years[a], years[b - 1], sum(series[a:b])))
    assert {tuple(r) for r in jobs.find_periods(spark, data_dir).collect()} == expected
    warehouse = read_table(spark, data_dir, "warehouse_rows")
    assert find_periods(warehouse.limit(0), 3).isEmpty() and find_periods(warehouse, 0).isEmpty()
    assert {r.period for r in find_periods(warehouse.where("year IN (2003, 2004)"), 3).collect()} <= {1, 2}
