"""Physical-plan checks: filters and column pruning reach the scan, projections
do not shuffle, year filters prune partitions, and reports stay in the JVM."""

import contextlib
import io


from podium import jobs
from podium.operators import reports, serving
from podium.schemas import WAREHOUSE
from podium.sources.tables import append_table, read_typed


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_year_range_is_pushed_to_the_scan(spark, sf_small):
    plan = plan_of(jobs.teams_over_time(spark, sf_small))
    assert "GreaterThanOrEqual(year,1999)" in plan and "LessThanOrEqual(year,2021)" in plan
    assert "ReadSchema: struct<year:bigint>" in plan


def test_projections_do_not_shuffle(spark, sf_small):
    wh = spark.read.parquet(f"{sf_small}/warehouse_rows.parquet")
    for df in (serving.countries_dimension(wh), serving.languages_dimension(wh)):
        plan = plan_of(df)
        assert "Exchange" not in plan
        assert "ReadSchema: struct<year:bigint," in plan


def test_year_filters_prune_partitions(spark, sf_small, scratch):
    path = f"{scratch}/wh"
    append_table(spark.read.parquet(f"{sf_small}/warehouse_rows.parquet").select(*WAREHOUSE.fieldNames()), path)
    wh = read_typed(spark, path, WAREHOUSE)
    plan = plan_of(reports.medal_table_by_country(wh, 1999, 2011))
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan


def test_reports_stay_in_the_jvm(spark, sf_small):
    for name in ["medal_table_by_country", "penalty_stats_by_year", "country_participation_streaks",
                 "top_universities_by_year", "compare_periods", "rolling_teams_average", "quarantine_bad_records"]:
        plan = plan_of(getattr(jobs, name)(spark, sf_small))
        assert "EvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_name_keys_run_on_distinct_texts_only(spark, sf_small):
    plan = plan_of(jobs.normalize_university_names(spark, sf_small))
    python_at = plan.index("ArrowEvalPython")
    assert "HashAggregate" in plan[python_at:], "the pandas function must run above the first aggregation"


def test_top_k_limits_before_the_window_shuffle(spark, sf_small):
    plan = plan_of(jobs.top_universities_by_year(spark, sf_small))
    assert "WindowGroupLimit" in plan
