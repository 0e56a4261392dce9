"""The loading jobs: write modes, reruns, replace semantics and restarts."""
from pyspark.sql import functions as F

from podium.plans import ingest, load, serving
from podium.schemas import LAKE, WAREHOUSE
from podium.sources.tables import append_table, create_tables, read_typed, write_lake
from tests.test_records import FULL, SWAPPED, files_df, record, rows_df


def lake_frame(spark, rows):
    """Lake rows as the given lake table has them (penalty as double)."""
    cols = [f.name for f in LAKE.fields if f.name not in ("file_id", "record_no")]
    base = dict(source_year=1999, year=1999, date="1999-04-11", host="Norland", city="Aston", venue="Hall",
                rank=1, university="North Tech", country="Norland", team="Ants", contestant_1="a",
                contestant_2="b", contestant_3="c", gold=True, silver=False, bronze=False, honorable=False,
                score=6, total=8, score_percentage=0.75, penalty=900.0, prize="Champion", language="java")
    data = []
    for r in rows:
        d = dict(base)
        d.update(r)
        data.append(tuple(d[c] for c in cols))
    schema = ", ".join(f"{f.name} {'double' if f.name == 'penalty' else f.dataType.simpleString()}"
                       for f in LAKE.fields if f.name in cols)
    return spark.createDataFrame(data, schema)


def test_ingest_rerun_replaces_only_loaded_years(spark, scratch):
    files = files_df(spark, [(1, 1999, FULL), (2, 2012, SWAPPED)])
    recs = [record(1, 1), record(1, 2, team="Bees", penalty="12.5"),
            record(2, 1, year="2012", date="5/17/2012", team="Dogs")]
    lake = f"{scratch}/lake"
    q = f"{scratch}/q"
    out = ingest.ingest_source_to_lake(files, rows_df(spark, recs), lake, q)
    assert out.count() == 2
    assert read_typed(spark, q, ingest.QUARANTINE).count() == 1
    # Rerun 1999 only, now with one more record: 2012 must stay.
    recs2 = recs + [record(1, 3, team="Cats")]
    out = ingest.ingest_source_to_lake(files, rows_df(spark, recs2), lake, q, years=[1999])
    assert sorted((r.source_year, r.team) for r in out.collect()) == [(1999, "Ants"), (1999, "Cats"), (2012, "Dogs")]


def test_append_doubles_and_replace_is_idempotent(spark, scratch):
    lake = lake_frame(spark, [
        {}, {"team": "Bees", "penalty": float("nan")}, {"team": "Cats", "date": "TBA"},
        {"source_year": 2012, "year": 2012, "date": "May 17, 2012", "team": "Dogs"},
        {"source_year": 2012, "year": 2011, "date": "5/17/2012", "team": "Stray"},
        {"source_year": 2012, "year": None, "date": None, "team": "NoYear"},
    ])
    wh = f"{scratch}/wh"
    first = load.load_lake_to_warehouse(lake, wh, f"{scratch}/q1", years=[1999, 2012])
    assert first.count() == 5  # one bad date quarantined; stray and null years are loaded in append mode
    row = first.where(F.col("penalty").isNull() & (F.col("year") == 1999)).first()
    assert row is not None and row.month == 4
    second = load.load_lake_to_warehouse(lake, wh, f"{scratch}/q2", years=[1999, 2012])
    assert second.count() == 10

    # Results are read back from files that the next write replaces, so collect them first.
    replaced = load.reload_years_replace(lake, wh, f"{scratch}/q3", years=[1999, 2012])
    once = sorted(map(tuple, replaced.collect()), key=str)
    counts = {r.year: r["count"] for r in replaced.groupBy("year").count().collect()}
    # 1999 and 2012 hold only fresh rows; stray 2011 rows and null years loaded by appends stay.
    assert counts == {1999: 2, 2012: 1, 2011: 2, None: 2}
    again = load.reload_years_replace(lake, wh, f"{scratch}/q4", years=[1999, 2012])
    assert sorted(map(tuple, again.collect()), key=str) == once
    assert again.columns == WAREHOUSE.fieldNames()


def test_replace_empties_a_year_whose_rows_are_all_quarantined(spark, scratch):
    wh = f"{scratch}/wh"
    seed = lake_frame(spark, [{}, {"source_year": 2001, "year": 2001, "date": "2001-04-05"}])
    load.load_lake_to_warehouse(seed, wh, f"{scratch}/q0", years=[1999, 2001])
    bad = lake_frame(spark, [{"source_year": 2001, "year": 2002, "date": "2001-04-05"}])
    out = load.reload_years_replace(bad, wh, f"{scratch}/q1", years=[2001])
    assert sorted(r.year for r in out.collect()) == [1999]


def test_serving_overwrite_drops_absent_years(spark, scratch):
    root = f"{scratch}/serving"
    full = lake_frame(spark, [{}, {"source_year": 2012, "year": 2012, "date": "2012-05-17"}])
    wh_path = f"{scratch}/wh"
    warehouse = load.load_lake_to_warehouse(full, wh_path, f"{scratch}/q", years=[1999, 2012])
    report = {r.table_name: r.rows for r in serving.build_serving_tables(warehouse, root).collect()}
    assert report == {"hosts": 2, "countries": 2, "teams": 2, "languages": 2}
    only_1999 = warehouse.where(F.col("year") == 1999)
    serving.build_serving_tables(only_1999, root)
    assert [r.year for r in serving.read_serving(spark, root, "teams").collect()] == [1999]


def test_empty_warehouse_gives_four_empty_tables(spark, scratch):
    empty = spark.createDataFrame([], WAREHOUSE)
    report = {r.table_name: r.rows for r in serving.build_serving_tables(empty, f"{scratch}/s").collect()}
    assert report == {"hosts": 0, "countries": 0, "teams": 0, "languages": 0}
    assert serving.read_serving(spark, f"{scratch}/s", "teams").schema.fieldNames() == ["year", "teams"]


def test_create_tables_and_append(spark, scratch):
    paths = create_tables(spark, f"{scratch}/t")
    assert read_typed(spark, paths["warehouse"], WAREHOUSE).count() == 0
    append_table(spark.createDataFrame([(None,) * 15], WAREHOUSE), paths["warehouse"])
    append_table(spark.createDataFrame([(None,) * 15], WAREHOUSE), paths["warehouse"])
    assert read_typed(spark, paths["warehouse"], WAREHOUSE).where(F.col("year").isNull()).count() == 2


def test_write_lake_keeps_other_years(spark, scratch):
    schema = "source_year bigint, v string"
    path = f"{scratch}/lake"
    write_lake(spark.createDataFrame([(1999, "a"), (2012, "b")], schema), path)
    write_lake(spark.createDataFrame([(1999, "c")], schema), path)
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("source_year", "v").collect())
    assert got == [(1999, "c"), (2012, "b")]
