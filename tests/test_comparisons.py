"""Row differences, the dashboard cube and yearly summaries, each against a plain version."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from podium import jobs
from podium.operators import reports, serving
from podium.operators.cube import DASHBOARD_CUBE_SQL, counts_in_range, dashboard_cube
from podium.operators.rowdiff import differing_parts, row_differences
from podium.operators.summaries import overlap_of_periods, summarise_years
from podium.plans.load import conform_lake_rows
from podium.schemas import REPORT_PERIODS, WAREHOUSE, WAREHOUSE_COLUMNS
from podium.sources.tables import read_table
from tests.oracle import assert_matches_sql


def test_every_changed_row_is_listed(spark):
    rng = random.Random(7)
    schema = "year long, a string, b string, n long"
    rows = [(rng.choice([None, 1, 2, 3]), rng.choice([None, "x", "y"]), rng.choice([None, "x"]), rng.randrange(4)) for _ in range(600)]
    other = list(rows)
    for _ in range(30):
        other.pop(rng.randrange(len(other)))
    other += [rows[0]] * 3 + [(2, None, "x", 9), (2, "x", None, 9), (9, "new", "year", 0)]
    rows += [(2, "x", None, 9), (2, None, "x", 9), (None, None, None, None)]
    rng.shuffle(other)
    left, right = spark.createDataFrame(rows, schema), spark.createDataFrame(other, schema)
    a, b = Counter(rows), Counter(other)
    expected = {(*r, a[r], b[r]) for r in a.keys() | b.keys() if a[r] != b[r]}
    assert {tuple(r) for r in row_differences(left, right).collect()} == expected
    shuffled = spark.createDataFrame(rng.sample(rows, len(rows)), schema)
    assert differing_parts(left, shuffled).isEmpty() and row_differences(left, shuffled).isEmpty()
    assert row_differences(left, left.limit(0)).count() == len(a)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lake_and_warehouse_after_a_reload(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    tally = lambda df: Counter(tuple(r) for r in df.select(*WAREHOUSE_COLUMNS).collect())
    lake = tally(conform_lake_rows(read_table(spark, data_dir, "lake_rows")))
    warehouse = tally(jobs.reload_years_replace(spark, data_dir))
    found = {tuple(r) for r in jobs.diff_lake_and_warehouse(spark, data_dir).collect()}
    assert found == {(*r, lake[r], warehouse[r]) for r in lake.keys() | warehouse.keys() if lake[r] != warehouse[r]}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cube_answers_every_range(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_matches_sql(jobs.dashboard_cube(spark, data_dir), data_dir, DASHBOARD_CUBE_SQL)
    warehouse = read_table(spark, data_dir, "warehouse_rows").where("year is not null")
    cube = jobs.dashboard_cube(spark, data_dir).cache()
    answers = {
        "country": lambda lo, hi: reports.teams_by_country(serving.countries_dimension(warehouse), lo, hi),
        "language": lambda lo, hi: reports.language_share(serving.languages_dimension(warehouse), lo, hi).drop("share"),
        "city": lambda lo, hi: reports.editions_by_city(reports.in_year_range(serving.hosts_dimension(warehouse), lo, hi)),
    }
    for lo, hi in [(None, None), (2003, 2010), (None, 2001), (2015, None), (1990, 1994), (2005, 2005)]:
        for chart, direct in answers.items():
            found = {tuple(r) for r in counts_in_range(cube, chart, lo, hi).collect()}
            assert found == {tuple(r) for r in direct(lo, hi).collect()}, (chart, lo, hi)
        rows = counts_in_range(cube, "all", lo, hi).collect()
        assert sum(r.n for r in rows) == reports.in_year_range(warehouse, lo, hi).count()


def test_cube_of_no_rows(spark):
    assert dashboard_cube(spark.createDataFrame([], WAREHOUSE)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_overlaps_from_yearly_summaries(spark, data_root, folder):
    warehouse = read_table(spark, f"{data_root}/{folder}", "warehouse_rows", ["year", "university", "penalty"])
    periods = spark.createDataFrame(
        [("early", 1999, 2008), ("late", 2006, 2021), ("none", 1900, 1901), ("all", -(2**62), 2**62)], REPORT_PERIODS)
    rows = [tuple(r) for r in warehouse.where("year is not null").collect()]
    inside = {p.period: [r for r in rows if p.first_year <= r[0] <= p.last_year] for p in periods.collect()}
    universities = {p: {r[1] for r in held} - {None} for p, held in inside.items()}
    found = overlap_of_periods(summarise_years(warehouse), periods).collect()
    assert {(r.period, r.other_period) for r in found} == {(a, b) for a in inside for b in inside} and len(found) == 16
    for r in found:
        one, two = universities[r.period], universities[r.other_period]
        assert abs(r.universities - len(one | two)) <= 0.05 * len(one | two)
        assert abs(r.shared - len(one & two)) <= 0.05 * len(one | two)
        bounds = {p.period: (p.first_year, p.last_year) for p in periods.collect() if p.period in (r.period, r.other_period)}
        known = sorted(x[2] for x in rows if x[2] is not None and any(lo <= x[0] <= hi for lo, hi in bounds.values()))
        if not known:
            assert r.median_penalty is None
        else:
            ranks = [i for i, p in enumerate(known, 1) if p == r.median_penalty]
            slack = 0.01 * len(known) + 1
            assert ranks and ranks[0] <= 0.5 * len(known) + slack and ranks[-1] >= 0.5 * len(known) - slack


def test_summaries_of_no_rows(spark):
    periods = spark.createDataFrame([("p", 1999, 2008)], REPORT_PERIODS)
    empty = spark.createDataFrame([], WAREHOUSE)
    assert [tuple(r) for r in overlap_of_periods(summarise_years(empty), periods).collect()] == [("p", "p", 0.0, 0.0, None)]
    per_year = empty.groupBy("year").agg(F.count("*").alias("n"))
    assert periods.select(reports.years_in_period(per_year)).first()[0] is None
