"""Streaming jobs on landed files written by the test: restart, replay and late files."""

import datetime as dt

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import functions as F

from podium.schemas import LAKE, SOURCE_FIELDS
from podium.sources.tables import read_typed
from podium.streaming import read_teams, start_ingest, start_teams_per_year
from podium.streaming.teams import upsert_counts
from tests.test_records import FULL, record


def land(spark, path, file_id, year, recs, published):
    """Land one made-up file: its records with header, year and publication time."""
    rows = [(file_id, r[1], year, FULL, published, *r[2:]) for r in recs]
    schema = ("file_id bigint, record_no bigint, source_year bigint, header string, published_at timestamp, "
              + ", ".join(f"{f} string" for f in SOURCE_FIELDS))
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def run(q):
    q.awaitTermination()
    q.stop()


def test_upsert_replay_is_idempotent(spark, scratch):
    path = f"{scratch}/teams"
    upsert_counts(spark.createDataFrame([(1999, 3), (None, 1)], "year bigint, count bigint"), 0, path)
    upsert_counts(spark.createDataFrame([(2000, 2), (1999, 5)], "year bigint, count bigint"), 1, path)
    upsert_counts(spark.createDataFrame([(2000, 2), (1999, 5)], "year bigint, count bigint"), 1, path)
    got = {r.year: r.teams for r in read_teams(spark, path).collect()}
    assert got == {1999: 5, 2000: 2, None: 1}


def test_counts_are_not_worked_out_in_one_task(spark, scratch):
    def task(batches):
        for _ in batches:
            yield pd.DataFrame({"year": [TaskContext.get().partitionId()], "count": [1]})

    upsert_counts(spark.range(0, 4, 1, 4).mapInPandas(task, "year bigint, count bigint"), 0, f"{scratch}/teams")
    assert {r.year for r in read_teams(spark, f"{scratch}/teams").collect()} == {0, 1, 2, 3}


def test_restart_and_late_file(spark, scratch):
    arrivals, lake, teams = f"{scratch}/arrivals", f"{scratch}/lake", f"{scratch}/teams"
    t = dt.datetime(2020, 1, 1)
    land(spark, arrivals, 1, 1999, [record(1, 1), record(1, 2, team="Bees", penalty="x")], t)
    run(start_ingest(spark, arrivals, lake, f"{scratch}/ck/lake"))
    run(start_teams_per_year(spark, arrivals, teams, f"{scratch}/ck/teams"))
    # A late file for 1999 and a new year arrive after the stop.
    land(spark, arrivals, 2, 1999, [record(2, 1, team="Cats")], t + dt.timedelta(days=400))
    land(spark, arrivals, 3, 2012, [record(3, 1, year="2012", team="Dogs")], t + dt.timedelta(days=500))
    run(start_ingest(spark, arrivals, lake, f"{scratch}/ck/lake"))
    run(start_teams_per_year(spark, arrivals, teams, f"{scratch}/ck/teams"))
    # Restarting with nothing new changes nothing.
    run(start_ingest(spark, arrivals, lake, f"{scratch}/ck/lake"))
    out = read_typed(spark, lake, LAKE)
    assert sorted((r.file_id, r.record_no, r.source_year) for r in out.collect()) == [(1, 1, 1999), (2, 1, 1999), (3, 1, 2012)]
    assert {r.year: r.teams for r in read_teams(spark, teams).collect()} == {1999: 2, 2012: 1}
    assert out.where(F.col("team") == "Bees").count() == 0
