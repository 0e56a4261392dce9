"""Late files, named tables and unified spellings, checked against their rules."""

from collections import Counter, defaultdict

import pytest

from podium.functions.names import name_key_text
from podium.operators.quality import quarantine_bad_records
from podium.operators.runlog import stale_years_to_reingest
from podium.plans import publish
from podium.plans.ingest import ingest_source_to_lake
from podium.plans.spelling import unify_names_in_warehouse
from podium.schemas import WAREHOUSE, WAREHOUSE_COLUMNS
from podium.sources.tables import  read_table


def tally(df):
    return Counter(tuple(r) for r in df.select(*WAREHOUSE_COLUMNS).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_names_get_one_spelling(spark, data_root, scratch, folder):
    warehouse = read_table(spark, f"{data_root}/{folder}", "warehouse_rows")
    before = tally(warehouse)
    expected = before
    for column in ["university", "country"]:
        at, spellings = WAREHOUSE_COLUMNS.index(column), defaultdict(Counter)
        for row, n in before.items():
            if row[at] is not None:
                spellings[name_key_text(row[at])][row[at]] += n
        best = {key: min(c, key=lambda t: (-c[t], t)) for key, c in spellings.items()}
        renamed = Counter()
        for row, n in expected.items():
            new = None if row[at] is None else best[name_key_text(row[at])]
            renamed[(*row[:at], new, *row[at + 1:])] += n
        expected = renamed
    unified = unify_names_in_warehouse(warehouse, f"{scratch}/once", f"{scratch}/replaced")
    assert tally(unified) == expected
    assert tally(unify_names_in_warehouse(unified, f"{scratch}/twice", f"{scratch}/none")) == expected
    assert not spark.read.parquet(f"{scratch}/replaced").isEmpty() and spark.read.parquet(f"{scratch}/none").isEmpty()


def test_named_tables(spark, sf_small, odd_dir, scratch):
    for folder in [sf_small, odd_dir, odd_dir]:
        warehouse = read_table(spark, folder, "warehouse_rows")
        described = {(r.table_name, r.column_name): r for r in publish.publish_named_tables(warehouse, scratch).collect()}
        assert len(described) == 23
        assert tally(spark.table(publish.RAW_TABLE)) == tally(warehouse)
        assert described["raw_data", "city"].non_null == warehouse.where("city is not null").count()
        assert described["teams_dimension_table", "teams"].data_type == "bigint"
    empty = publish.publish_named_tables(spark.createDataFrame([], WAREHOUSE), scratch).collect()
    assert len(empty) == 23 and {(r.rows, r.non_null) for r in empty} == {(0, 0)}
    assert set(spark.table(publish.RAW_TABLE).columns) == set(WAREHOUSE_COLUMNS)
