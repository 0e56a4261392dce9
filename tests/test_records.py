"""Binding of source records to their headers, typing and reject reasons.

All files, headers and records here are made up for the tests.
"""

import datetime as dt

from podium.operators.headers import check_file_headers, header_variants_report
from podium.operators.quality import check_rank_order, conform_penalty, quarantine_bad_records, repeated_source_records
from podium.schemas import SOURCE_FIELDS, SOURCE_FILES, SOURCE_ROWS

FULL = ("Year,Date,Host,City,Venue,Rank,University,Country,Team,Contestant 1,Contestant 2,Contestant 3,"
        "Gold,Silver,Bronze,Honorable,Score,Total,Score Percentage,Penalty,Prize")
SWAPPED = FULL.replace("Host,City", "City,Host")
NO_PRIZE = FULL.replace(",Prize", "") + ",Notes"
COLLIDING = FULL + ",YEAR"
T0 = dt.datetime(2020, 1, 1)


def files_df(spark, rows):
    return spark.createDataFrame([(i, y, f"incoming/{y}/f{i}.csv", h, T0) for i, y, h in rows], SOURCE_FILES)


def record(file_id, record_no, **fields):
    """A made-up source record; keyword arguments override its field texts."""
    base = {f: None for f in SOURCE_FIELDS}
    base.update(year="1999", date="1999-04-11", host="Norland", city="Aston", venue='Hall "A", East',
                rank="1", university="North Tech", country="Norland", team="Ants", gold="True", silver="False",
                bronze="False", honorable="False", score="6", total="8", score_percentage="0.75", penalty="900",
                prize="Champion")
    base.update(fields)
    return (file_id, record_no, *[base[f] for f in SOURCE_FIELDS])


def rows_df(spark, recs):
    return spark.createDataFrame(recs, SOURCE_ROWS)


def test_check_file_headers(spark):
    files = files_df(spark, [(1, 1999, FULL), (2, 2012, SWAPPED), (3, 2012, NO_PRIZE), (4, 2012, COLLIDING)])
    out = {r.file_id: r for r in check_file_headers(files).collect()}
    assert out[1].valid and not out[1].reordered and out[1].missing == [] and out[1].extra == []
    assert out[2].valid and out[2].reordered
    assert not out[3].valid and out[3].missing == ["prize"] and out[3].extra == ["notes"]
    assert out[4].collision and not out[4].valid and out[4].n_columns == 22
    variants = {r.header: r for r in header_variants_report(files).collect()}
    assert variants[FULL].files == 1 and variants[FULL].valid


def brute_force_ranks(recs):
    """Expected competition ranks computed pair by pair (small input only)."""
    out = {}
    for fid, rno, score, pen in recs:
        better = 0
        for f2, r2, s2, p2 in recs:
            if f2 != fid or (f2, r2) == (fid, rno):
                continue
            p_key = float("inf") if pen is None else pen
            p2_key = float("inf") if p2 is None else p2
            if s2 > score or (s2 == score and p2_key < p_key):
                better += 1
        out[(fid, rno)] = 1 + better
    return out


def test_check_rank_order_brute_force(spark):
    files = files_df(spark, [(1, 1999, FULL), (2, 1999, FULL)])
    spec = [(1, 1, 9, 100, "1"), (1, 2, 9, 100, "1"), (1, 3, 9, None, "2"), (1, 4, 8, 50, "4"),
            (1, 5, 8, 50, "5"), (1, 6, 7, None, "6"), (2, 1, 3, None, "1"), (2, 2, 3, None, "1"),
            (2, 3, 5, 10, "3")]
    recs = [record(f, r, score=str(s), penalty=None if p is None else str(p), rank=rk) for f, r, s, p, rk in spec]
    recs.append(record(2, 4, score="x", rank="9"))
    got = {(r.file_id, r.record_no): (r.rank, r.computed) for r in check_rank_order(files, rows_df(spark, recs)).collect()}
    expected_rank = brute_force_ranks([(f, r, s, p) for f, r, s, p, _ in spec])
    expected = {(f, r): (int(rk), expected_rank[(f, r)]) for f, r, s, p, rk in spec if int(rk) != expected_rank[(f, r)]}
    assert got == expected


def test_repeated_source_records_and_penalty_texts(spark):
    recs = [record(1, 1), record(1, 2), record(1, 3, team="Other"), record(1, 4, team="Other"),
            record(1, 6, team="Other"), record(2, 1)]
    got = {(r.file_id, r.record_no) for r in repeated_source_records(rows_df(spark, recs)).collect()}
    assert got == {(1, 2), (1, 4)}
    pens = rows_df(spark, [record(1, i, penalty=p) for i, p in enumerate(["12", "12.0", "12.5", "NaN", None, "junk", "-3"])])
    out = {r.penalty_text: (r.penalty, r.valid, r.rows) for r in conform_penalty(pens).collect()}
    assert out == {"12": (12, True, 1), "12.0": (12, True, 1), "12.5": (None, False, 1), "NaN": (None, True, 1),
                   None: (None, True, 1), "junk": (None, False, 1), "-3": (-3, True, 1)}


def test_quarantine_summary_counts_match_records(spark, sf_small):
    from podium import jobs

    summary = jobs.quarantine_summary_by_year(spark, sf_small)
    detail = jobs.quarantine_bad_records(spark, sf_small).join(
        spark.read.parquet(f"{sf_small}/source_files.parquet").select("file_id", "source_year"), "file_id"
    )
    expected = {(r.source_year, r.reason): r["count"] for r in detail.groupBy("source_year", "reason").count().collect()}
    got = {(r.source_year, r.reason): r.rejected for r in summary.collect()}
    assert got == expected
    assert all(0 < r.share <= 1 for r in summary.collect())


def test_check_score_percentage(spark):
    from podium.operators.quality import check_score_percentage

    files = files_df(spark, [(1, 1999, FULL)])
    recs = [record(1, 1), record(1, 2, score_percentage="0.7"), record(1, 3, total="0", score="0", score_percentage="0"),
            record(1, 4, score_percentage="NaN"), record(1, 5, score="5", total="8", score_percentage="0.6250000001")]
    got = {(r.file_id, r.record_no): (r.score_percentage, r.expected)
           for r in check_score_percentage(files, rows_df(spark, recs)).collect()}
    assert got == {(1, 2): (0.7, 0.75)}
