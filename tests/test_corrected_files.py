"""A year's newest file replaces the older ones, in any order of arrival and across failures."""

import random

import pytest
from pyspark.sql import functions as F

from podium.plans.ingest import ingest_source_to_lake
from podium.schemas import LAKE, QUARANTINE
from podium.sources.tables import read_table, read_typed, table_path
from podium.streaming import editions

KEY = ["file_id", "record_no", "source_year", "year", "team", "score", "penalty", "language"]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def newest_files(files):
    best = F.max_by(F.struct("file_id", "header"), F.struct("published_at", "file_id"))
    return files.groupBy("source_year").agg(best.alias("f")).select("source_year", "f.*")


@pytest.mark.parametrize("folder, seed", [("sf0.001", 1), ("odd", 2)])
def test_any_order_with_failures(spark, data_root, scratch, folder, seed, monkeypatch):
    data_dir = f"{data_root}/{folder}"
    given = read_table(spark, data_dir, "source_files").collect()
    # Made-up corrections: the same files published again for another file's year.
    years = [r.source_year for r in given]
    rng = random.Random(seed)
    given = [(r.file_id, rng.choice(years[:3]), r.path, r.header, r.published_at) for r in given]
    given.append((999_999, years[0], "incoming/none.csv", given[0][3], None))  # a file without records or date
    files = spark.createDataFrame(given, "file_id long, source_year long, path string, header string, published_at timestamp")
    records = read_table(spark, data_dir, "source_rows")
    expected = ingest_source_to_lake(newest_files(files), records, f"{scratch}/expected", f"{scratch}/expected_bad")

    replace, calls = editions.replace_editions, []

    def failing(*args):
        replace(*args)
        calls.append(1)
        if len(calls) % 3 == 1:
            raise RuntimeError("made-up failure after writing")

    monkeypatch.setattr(editions, "replace_editions", failing)
    rng.shuffle(given)
    for part in range(3):
        for row in given[part::3]:
            spark.createDataFrame([row], files.schema).coalesce(1).write.mode("append").parquet(f"{scratch}/files")
        while True:
            query = editions.start_corrected_ingest(
                spark, f"{scratch}/files", table_path(data_dir, "source_rows"), f"{scratch}/lake", f"{scratch}/bad",
                f"{scratch}/checkpoint", files_per_batch=rng.choice([7, 20]))
            try:
                query.awaitTermination()
                break
            except Exception as e:
                assert "made-up failure" in str(e)
    assert len(calls) > 2
    assert rows(read_typed(spark, f"{scratch}/lake", LAKE).select(*KEY)) == rows(expected.select(*KEY))
    read_bad = lambda path: rows(read_typed(spark, path, QUARANTINE))
    assert read_bad(f"{scratch}/bad") == read_bad(f"{scratch}/expected_bad")


def test_newest_file_without_accepted_records_empties_its_year(spark, sf_small, scratch):
    files, records = (read_table(spark, sf_small, t) for t in ("source_files", "source_rows"))
    one = files.select("source_year", "file_id", "header").limit(1)
    editions.replace_editions(one, records, f"{scratch}/lake", f"{scratch}/bad")
    assert not read_typed(spark, f"{scratch}/lake", LAKE).isEmpty()
    editions.replace_editions(one.withColumn("file_id", F.lit(-1).cast("long")), records, f"{scratch}/lake", f"{scratch}/bad")
    assert read_typed(spark, f"{scratch}/lake", LAKE).isEmpty()
