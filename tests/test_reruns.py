"""Reruns replace what they load, empty inputs keep their schema, and the teams stream starts without teams."""

import os

import pytest

from podium import jobs
from podium.operators.profile import column_types
from podium.plans import ingest, serving
from podium.schemas import SERVING, WAREHOUSE
from podium.sources.tables import read_typed
from podium.streaming import read_teams
from podium.streaming.teams import upsert_counts
from tests.test_records import FULL, SWAPPED, files_df, record, rows_df


def test_each_record_is_in_one_table_after_every_rerun(spark, scratch):
    files = files_df(spark, [(1, 1999, FULL), (2, 2012, SWAPPED)])
    lake, quarantine = f"{scratch}/lake", f"{scratch}/quarantine"

    def run(first, second, years):
        records = [record(1, 1, penalty=first), record(2, 1, year="2012", penalty=second)]
        ingest.ingest_source_to_lake(files, rows_df(spark, records), lake, quarantine, years)
        places = [{(r.file_id, r.record_no) for r in df.collect()} for df in (
            read_typed(spark, lake, ingest.LAKE), ingest.read_quarantine(spark, quarantine))]
        return places

    assert run("100", "junk", None) == [{(1, 1)}, {(2, 1)}]
    assert run("junk", "junk", [1999]) == [set(), {(1, 1), (2, 1)}]
    assert run("100", "100", [1999, 2012]) == [{(1, 1), (2, 1)}, set()]


def test_empty_serving_tables_are_readable_without_a_schema(spark, scratch):
    serving.build_serving_tables(spark.createDataFrame([], WAREHOUSE), scratch)
    for name, schema in SERVING.items():
        assert set(spark.read.parquet(f"{scratch}/{name}").columns) == set(schema.fieldNames())


def test_stream_versions_start_empty_and_stay_few(spark, scratch):
    schema, path = "year bigint, count bigint", f"{scratch}/teams"
    upsert_counts(spark.createDataFrame([], schema), 0, path)
    assert read_teams(spark, path).count() == 0
    for batch in range(1, 7):
        upsert_counts(spark.createDataFrame([(2000 + batch % 2, batch)], schema), batch, path)
    assert {r.year: r.teams for r in read_teams(spark, path).collect()} == {2000: 6, 2001: 5}
    assert len([d for d in os.listdir(path) if d.startswith("slot=")]) == 3


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_estimates_are_within_five_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    for job, table, key, value in (
        (jobs.approx_distinct_teams_by_country, "lake_rows", "country", "team"),
        (jobs.approx_distinct_universities_by_year, "warehouse_rows", "year", "university"),
    ):
        rows = spark.read.parquet(f"{path}/{table}.parquet").select(key, value).distinct().collect()
        exact = {r[0]: 0 for r in rows}
        for r in rows:
            exact[r[0]] += r[1] is not None
        for key, estimate in job(spark, path).collect():
            assert abs(estimate - exact[key]) <= 0.05 * exact[key]


def test_texts_match_whole_and_large_integers_are_text(spark):
    df = spark.createDataFrame([("12\n", "1", "9" * 20), ("3", "2", "1")], "a string, b string, c string")
    assert column_types(df, ["a", "b", "c"]) == {"a": "string", "b": "bigint", "c": "string"}
