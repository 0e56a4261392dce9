"""Property tests: conversions agree with a plain-Python statement of the rules,
and name keys obey their laws, over generated texts."""

import re
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from podium.functions.convert import boolean_value, double_value, integer_value
from podium.functions.names import name_key, name_key_text

numberish = st.one_of(
    st.from_regex(r"[+-]?[0-9]{1,22}(\.0{0,3})?", fullmatch=True),
    st.from_regex(r"[+-]?[0-9]{0,4}\.[0-9]{0,4}([eE][+-]?[0-9]{1,2})?", fullmatch=True),
    st.sampled_from(["True", "false", "TRUE", "NaN", "inf", " 1", "1 ", "", "1,000", "0x1F", "١٢"]),
    st.text(max_size=6),
)


def python_integer(t):
    m = re.fullmatch(r"([+-]?[0-9]+)(\.0*)?", t, flags=re.ASCII)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else None


def python_double(t):
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t, flags=re.ASCII):
        return None
    return float(t)


def python_boolean(t):
    return {"true": True, "false": False}.get(t.lower())


@settings(max_examples=40, deadline=None)
@given(st.lists(numberish, min_size=1, max_size=30))
def test_conversions_follow_the_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        "t", integer_value(F.col("t")).alias("i"), double_value(F.col("t")).alias("d"), boolean_value(F.col("t")).alias("b")
    ).collect()
    for r in rows:
        assert r.i == python_integer(r.t), r.t
        assert r.d == python_double(r.t), r.t
        assert r.b == python_boolean(r.t), r.t


names = st.text(alphabet=st.sampled_from(list("abcéÉeE ü\tUn")), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(names, min_size=1, max_size=20))
def test_name_key_laws(spark, texts):
    variants = []
    for t in texts:
        variants += [t, t.upper(), unicodedata.normalize("NFD", t), f"  {t}  ".replace(" ", "  ")]
    df = spark.createDataFrame([(v,) for v in variants], "t string")
    keys = {r.t: r.k for r in df.select("t", name_key(F.col("t")).alias("k")).collect()}
    for t in texts:
        base = keys[t]
        assert base == name_key_text(t)
        assert keys[unicodedata.normalize("NFD", t)] == base
        assert keys[f"  {t}  ".replace(" ", "  ")] == base
        assert keys[t.upper()] == base


expected_names = ["year", "date", "host", "city", "venue", "rank", "university", "country", "team", "contestant 1",
                  "contestant 2", "contestant 3", "gold", "silver", "bronze", "honorable", "score", "total",
                  "score percentage", "penalty", "prize"]
header_names = st.lists(
    st.one_of(st.sampled_from(expected_names).map(lambda n: n.title() if len(n) % 2 else n.upper()),
              st.sampled_from(["Notes", "Extra", " year", "Prize "])),
    min_size=1, max_size=24,
)


@settings(max_examples=30, deadline=None)
@given(st.lists(header_names, min_size=1, max_size=5))
def test_check_file_headers_by_hand(spark, headers):
    import datetime as dt

    from podium.operators.headers import check_file_headers
    from podium.schemas import SOURCE_FILES

    files = spark.createDataFrame(
        [(i, 2000, "p", ",".join(h), dt.datetime(2020, 1, 1)) for i, h in enumerate(headers)], SOURCE_FILES
    )
    got = {r.file_id: r for r in check_file_headers(files).collect()}
    for i, h in enumerate(headers):
        names = [n.lower() for n in h]
        missing = sorted(n for n in expected_names if n not in names)
        extra = sorted(n for n in names if n not in expected_names)
        collision = len(set(names)) < len(names)
        seen = []
        for n in names:
            if n in expected_names and n not in seen:
                seen.append(n)
        reordered = seen != [n for n in expected_names if n in names]
        r = got[i]
        assert (r.n_columns, r.missing, r.extra, r.collision, r.reordered, r.valid) == (
            len(names), missing, extra, collision, reordered, not missing and not collision
        )


run_logs = st.lists(
    st.tuples(
        st.sampled_from(["lake_to_warehouse", "lake_to_warehouse", "source_to_lake"]),
        st.lists(st.integers(1999, 2003), max_size=4),
        st.sampled_from(["append", "replace"]),
        st.sampled_from(["COMPLETED", "COMPLETED", "FAILED"]),
        st.integers(0, 5),
    ),
    min_size=1, max_size=12,
)


@settings(max_examples=25, deadline=None)
@given(run_logs)
def test_double_loaded_years_replay(spark, runs):
    import datetime as dt

    from podium.operators.runlog import double_loaded_years

    rows = [(i + 1, flow, years, mode, state, 1, dt.datetime(2023, 1, 1) + dt.timedelta(days=day), None)
            for i, (flow, years, mode, state, day) in enumerate(runs)]
    df = spark.createDataFrame(
        rows, "run_id bigint, flow string, years array<bigint>, mode string, state string, attempts int, "
              "started_at timestamp, ended_at timestamp")
    got = {r.year: (r.copies, r.appends, r.last_run_id) for r in double_loaded_years(df).collect()}

    done = sorted((r for r in rows if r[1] == "lake_to_warehouse" and r[4] == "COMPLETED"), key=lambda r: (r[6], r[0]))
    copies, appends, last = {}, {}, {}
    for run_id, _, years, mode, *_ in done:
        for y in set(years):
            last[y] = run_id
            if mode == "replace":
                copies[y], appends[y] = 1, 0
        if mode == "append":
            for y in years:
                copies[y] = copies.get(y, 0) + 1
                appends[y] = appends.get(y, 0) + 1
    expected = {y: (c, appends.get(y, 0), last[y]) for y, c in copies.items() if c > 1}
    assert got == expected


field_texts = {
    "year": st.sampled_from(["1999", "2000", "1999.0", "NA", "", "19x9", None]),
    "date": st.sampled_from(["1999-04-11", "4/11/1999", "April 11, 1999", "TBA", "", "1999-4-11", None]),
    "rank": st.sampled_from(["1", "2", "n/a", "1.5", None]),
    "score": st.sampled_from(["0", "7", "7.0", "seven", "NaN"]),
    "penalty": st.sampled_from(["900", "1100.0", "12.5", "N/A", "", "-3", None]),
    "gold": st.sampled_from(["True", "false", "TRUE", "yes", "null"]),
    "score_percentage": st.sampled_from(["0.5", "1", ".25", "1e-1", "half", "nan"]),
    "team": st.sampled_from(["Ants", "Bees", "", "NA", None]),
}


def python_reason(rec, has_prize_header=True):
    from podium.functions.tokens import MISSING_TOKENS

    def text(f):
        v = rec.get(f)
        return None if v is None or v in MISSING_TOKENS else v

    def integer(v):
        m = re.fullmatch(r"([+-]?[0-9]+)(\.0*)?", v, flags=re.ASCII)
        return int(m.group(1)) if m else None

    def convertible(f, kind):
        v = text(f)
        if v is None:
            return True
        if kind == "int":
            return integer(v) is not None
        if kind == "bool":
            return v.lower() in ("true", "false")
        return re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v, flags=re.ASCII) is not None

    kinds = {"year": "int", "rank": "int", "score": "int", "penalty": "int", "gold": "bool", "score_percentage": "dec"}
    if not all(convertible(f, k) for f, k in kinds.items()):
        return "unconvertible", None
    y = text("year")
    year = integer(y) if y is not None else None
    d = text("date")
    if d is not None and not (re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", d) or re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", d)
                              or re.fullmatch(r"[A-Za-z]+ [0-9]{1,2}, [0-9]{4}", d)):
        return "bad_date", year
    if year is None:
        return "missing_year", None
    if year != 1999:
        return "year_mismatch", year
    return None, year


@settings(max_examples=20, deadline=None)
@given(run_logs)
def test_latest_load_and_never_loaded_replay(spark, runs):
    import datetime as dt

    from podium.operators.runlog import latest_completed_load_by_year, years_never_loaded

    rows = [(i + 1, flow, years, mode, state, i % 3 + 1, dt.datetime(2023, 1, 1) + dt.timedelta(days=day), None)
            for i, (flow, years, mode, state, day) in enumerate(runs)]
    df = spark.createDataFrame(
        rows, "run_id bigint, flow string, years array<bigint>, mode string, state string, attempts int, "
              "started_at timestamp, ended_at timestamp")
    loads = [r for r in rows if r[1] == "lake_to_warehouse"]
    done = [r for r in loads if r[4] == "COMPLETED"]

    latest = {}
    for r in sorted(done, key=lambda r: (r[6], r[0])):
        for y in r[2]:
            latest[y] = (r[0], r[3])
    got = {r.year: (r.run_id, r.mode) for r in latest_completed_load_by_year(df).collect()}
    assert got == latest

    covered = {y for r in done for y in r[2]}
    expected = {}
    for y in range(1999, 2004):
        if y in covered:
            continue
        tried = [r for r in loads if r[4] != "COMPLETED" and y in r[2]]
        expected[y] = (bool(tried), sum(r[5] for r in tried))
    got = {r.year: (r.attempted, r.attempts) for r in years_never_loaded(df, 1999, 2003).collect()}
    assert got == expected


@settings(max_examples=20, deadline=None)
@given(
    st.dictionaries(st.tuples(st.integers(0, 2), st.integers(-50, 200)), st.integers(1, 9), min_size=1, max_size=60),
    st.sampled_from([1, 2, 3, 7, 64]),
)
def test_blocked_prefix_sums(spark, tallies, block):
    from podium.operators.prefix import strict_prefix_sums

    df = spark.createDataFrame([(g, r, w) for (g, r), w in tallies.items()], "g bigint, r bigint, w bigint")
    got = {(x.g, x.r): (x.before, x.after) for x in strict_prefix_sums(df, ["g"], "r", "w", block_size=block).collect()}
    for (g, r), w in tallies.items():
        before = sum(w2 for (g2, r2), w2 in tallies.items() if g2 == g and r2 < r)
        after = sum(w2 for (g2, r2), w2 in tallies.items() if g2 == g and r2 > r)
        assert got[(g, r)] == (before, after)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-20, 20).map(float))),
             min_size=1, max_size=80),
    st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.9, 1.0]),
)
def test_exact_quantile_property(spark, data, q):
    import pytest

    from podium.operators.quantiles import exact_quantile

    df = spark.createDataFrame(data, "g string, x double")
    got = {r.g: r.m for r in exact_quantile(df, ["g"], "x", q, "m").collect()}
    expected = {r.g: r.m for r in df.groupBy("g").agg(F.percentile("x", q).alias("m")).where("m is not null").collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-9)
