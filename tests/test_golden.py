"""Golden run: two hand-written yearly CSV files through lake, warehouse and serving tables.

The rows are made up for the test. The second file swaps Host and City; together
they cover a quoted comma, doubled quotes, non-ASCII text, missing-value tokens,
a null date and repeated null keys.
"""

import re

import pytest
from pyspark.sql import functions as F

from podium.operators import reports
from podium.plans import ingest, load, serving
from podium.sources.csv import read_yearly_csv
from podium.sources.tables import read_table

FILE_1999 = """Year,Date,Host,City,Venue,Rank,University,Country,Team,Contestant 1,Contestant 2,Contestant 3,Gold,Silver,Bronze,Honorable,Score,Total,Score Percentage,Penalty,Prize
1999,1999-04-11,Norland,Aston,"Hall ""A"", East",1,North Tech,Norland,Ants,a1,a2,a3,True,False,False,False,6,8,0.75,900,Champion
1999,1999-04-11,Norland,Aston,"Hall ""A"", East",2,Université du Sud,Sudia,Bees,b1,b2,b3,False,True,False,False,5,8,0.625,800,
1999,1999-04-11,Norland,Aston,"Hall ""A"", East",3,Lake College,Norland,Cats,c1,c2,c3,False,False,True,False,4,8,0.5,700,
"""

FILE_2012 = """Year,Date,City,Host,Venue,Rank,University,Country,Team,Contestant 1,Contestant 2,Contestant 3,Gold,Silver,Bronze,Honorable,Score,Total,Score Percentage,Penalty,Prize
2012,5/17/2012,Aston,Norland,Arena,1,North Tech,Norland,Dogs,d1,d2,d3,True,False,False,False,9,12,0.75,1100.0,Champion
2012,5/17/2012,,Norland,Arena,2,Hill School,NA,Eels,,,,False,False,False,True,0,12,0.0,,
2012,,,Norland,Arena,2,Université du Sud,Sudia,Foxes,,,,False,False,False,True,0,12,0.0,N/A,
"""


@pytest.fixture()
def landing(scratch):
    for year, text in [(1999, FILE_1999), (2012, FILE_2012)]:
        with open(f"{scratch}/standings-{year}.csv", "w", encoding="utf-8") as fh:
            fh.write(text)
    return f"{scratch}/standings-{{year}}.csv"


def test_csv_binds_by_header_name(spark, landing):
    raw = read_yearly_csv(spark, landing, [1999, 2012])
    rows = {r.Team: r for r in raw.collect()}
    assert rows["Dogs"].Host == "Norland" and rows["Dogs"].City == "Aston"
    assert rows["Ants"]["Venue"] == 'Hall "A", East'
    assert {r.source_year for r in raw.collect()} == {1999, 2012}


def test_missing_year_file_fails(spark, landing):
    with pytest.raises(Exception, match="standings-2001"):
        read_yearly_csv(spark, landing, [1999, 2001]).collect()


def test_golden_run(spark, landing, scratch):
    lake = ingest.ingest_csv_to_lake(spark, landing, [1999, 2012], f"{scratch}/lake", f"{scratch}/lq")
    assert lake.count() == 6
    wh = load.load_lake_to_warehouse(lake, f"{scratch}/wh", f"{scratch}/wq", years=[1999, 2012])
    ordered = wh.orderBy(F.col("year"), F.col("score").desc(), F.col("month").asc_nulls_last()).collect()
    assert [r.month for r in ordered] == [4, 4, 4, 5, 5, None]
    assert [r.penalty for r in ordered] == [900, 800, 700, 1100, None, None]
    root = f"{scratch}/serving"
    serving.build_serving_tables(wh, root)
    teams = {(r.year, r.teams) for r in serving.read_serving(spark, root, "teams").collect()}
    assert teams == {(1999, 3), (2012, 3)}
    hosts = {(r.year, r.city) for r in serving.read_serving(spark, root, "hosts").collect()}
    assert hosts == {(1999, "Aston"), (2012, "Aston"), (2012, None)}
    countries = sorted(((r.year, r.country) for r in serving.read_serving(spark, root, "countries").collect()), key=str)
    assert countries == sorted([(1999, "Norland"), (1999, "Norland"), (1999, "Sudia"), (2012, "Norland"),
                                (2012, "Sudia"), (2012, None)], key=str)
    langs = serving.read_serving(spark, root, "languages").collect()
    assert len(langs) == 6 and {r.language for r in langs} <= {"java", "cpp", "c", "kotlin", "python"}
    d1 = {r.country: r.teams for r in reports.teams_by_country(serving.read_serving(spark, root, "countries")).collect()}
    assert d1 == {"Norland": 3, "Sudia": 2, None: 1}
    d3 = {r.city: r.editions for r in reports.editions_by_city(serving.read_serving(spark, root, "hosts")).collect()}
    assert d3 == {"Aston": 2, None: 1}
    periods = spark.createDataFrame([("1999-2011", 1999, 2011), ("2012-2021", 2012, 2021)],
                                    "period string, first_year bigint, last_year bigint")
    d5 = {r.period: (r.editions, r.teams) for r in reports.compare_periods(wh, periods).collect()}
    assert d5 == {"1999-2011": (1, 3), "2012-2021": (1, 3)}

    # A second append doubles the counts; rebuilding the serving tables reflects it, hosts unchanged.
    wh2 = load.load_lake_to_warehouse(lake, f"{scratch}/wh", f"{scratch}/wq2", years=[1999, 2012])
    serving.build_serving_tables(wh2, root)
    teams = {(r.year, r.teams) for r in serving.read_serving(spark, root, "teams").collect()}
    assert teams == {(1999, 6), (2012, 6)}
    assert serving.read_serving(spark, root, "hosts").count() == 3


@pytest.mark.parametrize("multi_line", [True, False])
def test_files_on_storage_load_like_texts_in_a_table(spark, odd_dir, scratch, multi_line):
    given = {r.source_year: r.text for r in read_table(spark, odd_dir, "csv_files").collect()}
    # Made-up additions: a record too long by an empty field, a short one, names that collide, and a header without records.
    given |= {1901: FILE_1999 + "1999,\n" + FILE_1999.splitlines()[2] + ",\n", 1902: "Year,YEAR,Team\n1902,1902,Ants\n", 1903: "Year,Team\n"}
    if not multi_line:
        given = {y: re.sub('"[^"]*"', lambda quoted: quoted[0].replace("\n", " "), t) for y, t in given.items()}
    for year, text in given.items():
        with open(f"{scratch}/s-{year}.csv", "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    texts = spark.createDataFrame([(y, y, t) for y, t in given.items()], "file_id long, source_year long, text string")
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lake = ingest.ingest_csv_to_lake(spark, f"{scratch}/s-{{year}}.csv", given, f"{scratch}/a", f"{scratch}/a_bad", multi_line)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
    expected = ingest.ingest_csv_files(texts, f"{scratch}/b", f"{scratch}/b_bad")
    rows = lambda df: sorted((tuple(r) for r in df.drop("file_id").collect()), key=str)
    assert rows(lake) == rows(expected)
    assert rows(ingest.read_quarantine(spark, f"{scratch}/a_bad")) == rows(ingest.read_quarantine(spark, f"{scratch}/b_bad"))
