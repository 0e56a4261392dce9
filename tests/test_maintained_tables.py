"""Maintained serving tables equal a full rebuild after any loads, also when a load is stopped and repeated."""

import random
import uuid
from collections import Counter

import pytest

from podium.operators.serving import BUILDERS
from podium.plans import upkeep
from podium.plans.load import load_lake_to_warehouse, reload_years_replace
from podium.schemas import SERVING, WAREHOUSE, WAREHOUSE_COLUMNS
from podium.sources.tables import append_table, read_table, read_typed


def tally(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def new_tables(spark, scratch):
    return upkeep.MaintainedTables(spark, f"t{uuid.uuid4().hex}", f"{scratch}/{uuid.uuid4().hex}")


def assert_current(spark, tables, path):
    warehouse = read_typed(spark, path, WAREHOUSE)
    assert tally(tables.table("warehouse"), WAREHOUSE_COLUMNS) == tally(warehouse, WAREHOUSE_COLUMNS)
    for name, schema in SERVING.items():
        columns = schema.fieldNames()
        assert tally(tables.table(name), columns) == tally(BUILDERS[name](warehouse), columns), name


@pytest.mark.parametrize("folder, seed", [("sf0.001", 1), ("odd", 2)])
def test_equal_a_rebuild_after_any_loads(spark, data_root, scratch, folder, seed):
    warehouse, lake = (read_table(spark, f"{data_root}/{folder}", t) for t in ("warehouse_rows", "lake_rows"))
    rng = random.Random(seed)
    path, tables = f"{scratch}/warehouse", new_tables(spark, scratch)
    append_table(warehouse, path)
    upkeep.begin_with(tables, warehouse)
    assert_current(spark, tables, path)
    for load in range(1, 4):
        mode, years = rng.choice(["append", "replace"]), rng.sample(range(1998, 2023), rng.randrange(1, 5))
        plain = load_lake_to_warehouse if mode == "append" else reload_years_replace
        plain(lake, path, f"{scratch}/rejected{load}", years)
        assert upkeep.apply_load(tables, lake, load, mode, years, f"{scratch}/quarantine")
        assert not upkeep.apply_load(tables, lake, load, mode, years, f"{scratch}/quarantine")
        assert_current(spark, tables, path)


def lake_rows(spark, lake, rows):
    """Made-up lake rows: (file year, own year, city) on top of an existing row's other values."""
    one = lake.where("date is not null and month(date) is not null").limit(1).drop("source_year", "year", "city")
    return spark.createDataFrame(rows, "source_year long, year long, city string").join(one).select(*lake.columns)


def test_a_city_stays_until_its_last_row_is_gone(spark, sf_small, scratch):
    lake = read_table(spark, sf_small, "lake_rows")
    made = lambda *rows: lake_rows(spark, lake, rows)
    tables = new_tables(spark, scratch)
    upkeep.begin_with(tables, spark.createDataFrame([], WAREHOUSE))
    quarantine = f"{scratch}/quarantine"
    hosts = lambda: {tuple(r) for r in tables.table("hosts").select("year", "city").collect()}
    upkeep.apply_load(tables, made((2001, 2001, "A"), (2001, 2001, "A"), (2001, 2002, "B"), (2001, None, None)), 1, "append", [2001], quarantine)
    assert hosts() == {(2001, "A"), (2002, "B"), (None, None)}
    upkeep.apply_load(tables, made((2001, 2001, "A"), (2001, 2001, "C")), 2, "replace", [2001], quarantine)
    assert hosts() == {(2001, "A"), (2001, "C"), (2002, "B"), (None, None)}
    # No row of the file belongs to its year, so the year is left empty.
    upkeep.apply_load(tables, made((2001, 1990, "A")), 3, "replace", [2001], quarantine)
    assert hosts() == {(2002, "B"), (None, None)}
    assert {(r.year, r.teams) for r in tables.table("teams").collect()} == {(2002, 1), (None, 1)}


def test_a_stopped_load_is_repeated_without_counting_twice(spark, sf_small, scratch, monkeypatch):
    warehouse, lake = (read_table(spark, sf_small, t) for t in ("warehouse_rows", "lake_rows"))
    loads = [("append", [2003, 2004]), ("replace", [2004, 2005])]
    path, tables = f"{scratch}/warehouse", new_tables(spark, scratch)
    append_table(warehouse, path)
    load_lake_to_warehouse(lake, path, f"{scratch}/r1", loads[0][1])
    reload_years_replace(lake, path, f"{scratch}/r2", loads[1][1])
    write = upkeep.MaintainedTables.write
    steps = []

    def stopping(self, rows, table):
        write(self, rows, table)
        steps.append(table)
        if len(steps) in stops:
            raise KeyboardInterrupt

    monkeypatch.setattr(upkeep.MaintainedTables, "write", stopping)
    stops = {2, 9, 15, 20}
    runs = 0
    while True:
        runs += 1
        try:
            upkeep.maintain_serving_tables(tables, warehouse, lake, f"{scratch}/quarantine", loads)
            break
        except KeyboardInterrupt:
            pass
    assert runs == 5
    assert_current(spark, tables, path)


def test_untouched_years_keep_their_files(spark, sf_small, scratch):
    warehouse, lake = (read_table(spark, sf_small, t) for t in ("warehouse_rows", "lake_rows"))
    tables = new_tables(spark, scratch)
    upkeep.begin_with(tables, warehouse)
    files = lambda name: {f for f in tables.table(name).inputFiles()}
    before = {name: files(name) for name in SERVING}
    upkeep.apply_load(tables, lake, 1, "replace", [2005], f"{scratch}/quarantine")
    for name in SERVING:
        assert all("/year=2005/" in f for f in before[name] ^ files(name)), name
        assert before[name] & files(name)
