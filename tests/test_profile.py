"""Type inference and column profiles against a plain-Python version of the rules."""

import re

from podium.functions.tokens import MISSING_TOKENS
from podium.operators.profile import infer_column_types, profile_source_columns
from podium.schemas import SOURCE_FIELDS, SOURCE_HEADER_NAMES
from tests.test_records import FULL, NO_PRIZE, files_df, record, rows_df


def python_type(values):
    present = [v for v in values if v is not None and v not in MISSING_TOKENS]
    missing = len(values) - len(present)
    if not present:
        return "double", missing
    if missing == 0 and all(re.fullmatch(r"[+-]?[0-9]+", v) for v in present):
        return "bigint", missing
    if all(re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in present):
        return "double", missing
    if missing == 0 and all(v.lower() in ("true", "false") for v in present):
        return "boolean", missing
    return "string", missing


def test_infer_column_types_brute_force(spark):
    files = files_df(spark, [(1, 1999, FULL), (2, 2012, NO_PRIZE), (3, 2013, FULL)])
    recs = [record(1, 1), record(1, 2, penalty="1100.0", gold="TRUE"), record(1, 3, penalty="NA", score="x"),
            record(2, 1, year="2012", rank=""), record(2, 2, year="2012", rank="3", total="nan")]
    got = {(r.file_id, r.column_name): (r.data_type, r.missing) for r in infer_column_types(files, rows_df(spark, recs)).collect()}
    expected = {}
    for fid, header in [(1, FULL), (2, NO_PRIZE), (3, FULL)]:
        names = header.lower().split(",")
        for h, f in zip(SOURCE_HEADER_NAMES, SOURCE_FIELDS):
            if h not in names:
                continue
            vals = [r[2 + SOURCE_FIELDS.index(f)] for r in recs if r[0] == fid]
            expected[(fid, f)] = python_type(vals)
    assert got == expected
    assert got[(1, "penalty")] == ("double", 1) and got[(1, "gold")] == ("boolean", 0)
    assert got[(2, "rank")] == ("double", 1) and got[(3, "year")] == ("double", 0)


def test_profile_source_columns(spark):
    files = files_df(spark, [(1, 1999, FULL), (2, 2012, FULL.replace("Score Percentage", "score PERCENTAGE"))])
    recs = [record(1, 1), record(1, 2, penalty="N/A"), record(2, 1, penalty="7")]
    out = {(r.stage, r.column_name): (r.data_type, r.non_null, r.row_count)
           for r in profile_source_columns(files, rows_df(spark, recs)).collect()}
    assert len(out) == 42
    assert out[("before", "Score Percentage")] == out[("after", "score percentage")] == ("double", 3, 3)
    assert out[("before", "Penalty")] == ("double", 2, 3)
    assert out[("after", "gold")] == ("boolean", 3, 3)
    assert out[("before", "Year")] == out[("after", "year")] == ("bigint", 3, 3)
