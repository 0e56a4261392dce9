"""Estimates, name clusters, rating and histories against brute-force versions."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.functions.names import name_key_text
from podium.operators import history, names, rating, reports, runlog
from podium.schemas import WAREHOUSE


def wh_rows(spark, rows):
    """Warehouse rows from dicts; unspecified columns are null."""
    cols = WAREHOUSE.fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], WAREHOUSE)


def test_name_clusters_match_brute_force(spark):
    # Made-up university names with misspellings, case and spacing variants.
    names_list = ["North Tech", "north  tech", "Nörth Tech", "Norht Tech", "North Tec", "Nort Tec", "Lake College",
                  "Lake Colege", "Hill School", "Hil School", "Hill Schools", "ab", "ba", "a", "", "Zeta"]
    wh = wh_rows(spark, [{"university": n, "language": "c"} for n in names_list for _ in range(2)])
    got = {r.name_key: (r.cluster, r.rows) for r in names.university_name_clusters(wh).collect()}

    keys = sorted({name_key_text(n) for n in names_list})

    def lev(a, b):
        prev = list(range(len(b) + 1))
        for i, ca in enumerate(a, 1):
            cur = [i]
            for j, cb in enumerate(b, 1):
                cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
            prev = cur
        return prev[-1]

    parent = {k: k for k in keys}

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in itertools.combinations(keys, 2):
        if lev(a, b) == 1:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    expected_rows = {}
    for n in names_list:
        expected_rows[name_key_text(n)] = expected_rows.get(name_key_text(n), 0) + 2
    expected = {k: (min(x for x in keys if find(x) == find(k)), expected_rows[k]) for k in keys}
    assert got == expected


def test_normalize_university_names_most_common(spark):
    rows = [{"university": "North Tech"}] * 3 + [{"university": "NORTH TECH"}] * 3 + [{"university": " north tech"}] \
        + [{"university": None}]
    out = names.normalize_university_names(wh_rows(spark, rows)).collect()
    assert len(out) == 1
    assert (out[0].name_key, out[0].variants, out[0].rows, out[0].most_common) == ("north tech", 3, 7, "NORTH TECH")


def colley_dense(entries):
    """Colley ratings from explicit pairwise games (small input only)."""
    unis = sorted({u for _, u, _ in entries})
    idx = {u: i for i, u in enumerate(unis)}
    n = len(unis)
    c = 2 * np.eye(n)
    b = np.ones(n)
    for (y1, u1, r1), (y2, u2, r2) in itertools.combinations(entries, 2):
        if y1 != y2 or u1 == u2:
            continue
        i, j = idx[u1], idx[u2]
        c[i, i] += 1
        c[j, j] += 1
        c[i, j] -= 1
        c[j, i] -= 1
        if r1 < r2:
            b[i] += 0.5
            b[j] -= 0.5
        elif r2 < r1:
            b[j] += 0.5
            b[i] -= 0.5
    return dict(zip(unis, np.linalg.solve(c, b)))


def test_rating_matches_dense_colley(spark):
    entries = [(2001, "A", 1), (2001, "B", 2), (2001, "A", 3), (2001, "C", 3), (2001, "D", 5),
               (2002, "B", 1), (2002, "C", 2), (2002, "E", 3), (2003, "A", 1), (2003, "E", 2), (2003, "E", 2),
               (2004, "F", 1)]
    lake = spark.createDataFrame(entries + [(2001, None, 4), (None, "A", 1)], "year bigint, university string, rank bigint")
    got = {r.university: r.rating for r in rating.university_strength_rating(lake).collect()}
    expected = colley_dense(entries)
    assert got.keys() == expected.keys()
    for u, v in expected.items():
        assert got[u] == pytest.approx(v, abs=1e-9)


def test_streaks_brute_force(spark):
    years = {"X": [2001, 2002, 2003, 2005, 2006, 2007], "Y": [1999], "Z": [2001, 2003, 2004, 2010, 2011]}
    rows = [{"country": c, "year": y} for c, ys in years.items() for y in ys for _ in range(2)]
    rows += [{"country": None, "year": 2000}, {"country": "X", "year": None}]
    got = {r.country: (r.longest, r.streak_start, r.streak_end, r.streaks)
           for r in history.country_participation_streaks(wh_rows(spark, rows)).collect()}
    assert got == {"X": (3, 2001, 2003, 2), "Y": (1, 1999, 1999, 1), "Z": (2, 2003, 2004, 3)}


def test_double_loaded_years_replay(spark):
    import datetime as dt

    t = [dt.datetime(2023, 1, d) for d in range(1, 10)]
    runs = spark.createDataFrame(
        [
            (1, "lake_to_warehouse", [1999, 2000], "append", "COMPLETED", 1, t[0], t[1]),
            (2, "lake_to_warehouse", [1999, 1999], "append", "COMPLETED", 1, t[1], t[2]),
            (3, "lake_to_warehouse", [2000], "replace", "COMPLETED", 1, t[2], t[3]),
            (4, "lake_to_warehouse", [2000, 2001], "append", "COMPLETED", 2, t[3], t[4]),
            (5, "lake_to_warehouse", [2001], "append", "FAILED", 3, t[4], None),
            (6, "lake_to_warehouse", [2002], "replace", "COMPLETED", 1, t[5], t[6]),
            (7, "build_serving", None, None, "COMPLETED", 1, t[6], t[7]),
        ],
        "run_id bigint, flow string, years array<bigint>, mode string, state string, attempts int, "
        "started_at timestamp, ended_at timestamp",
    )
    got = {r.year: (r.copies, r.appends, r.last_run_id) for r in runlog.double_loaded_years(runs).collect()}
    assert got == {1999: (3, 3, 2), 2000: (2, 1, 4)}
    never = {r.year: (r.attempted, r.attempts) for r in runlog.years_never_loaded(runs, 1999, 2003).collect()}
    assert never == {2003: (False, 0)}


def test_rolling_and_growth(spark):
    rows = [{"year": y} for y, n in [(2000, 2), (2001, 4), (2003, 6)] for _ in range(n)] + [{"year": None}]
    wh = wh_rows(spark, rows)
    roll = {r.year: (r.teams, r.years_in_window, r.average) for r in history.rolling_teams_average(wh).collect()}
    assert roll == {2000: (2, 1, 2.0), 2001: (4, 2, 3.0), 2003: (6, 2, 5.0)}
    growth = {r.year: (r.teams, r.previous_teams, r.change) for r in history.teams_growth_by_year(wh).collect()}
    assert growth == {2000: (2, None, None), 2001: (4, 2, 2), 2003: (6, None, None)}


def test_host_country_entries_laws(spark):
    import unicodedata

    host = "Sudia Ünion"
    variants = [host, host.upper(), unicodedata.normalize("NFD", host), "  sudia   ünion ", "Norland", None]
    rows = [{"year": 2001, "host": host, "country": c} for c in variants]
    out = reports.host_country_entries_by_year(wh_rows(spark, rows)).collect()
    assert [(r.year, r.teams, r.home_teams) for r in out] == [(2001, 6, 4)]


def test_blocked_prefix_sums_match_direct(spark):
    from podium.operators.prefix import strict_prefix_sums

    data = [(g, r, (r * 7 + g) % 5 + 1) for g in (1, 2) for r in range(-3, 40) if (r + g) % 4 != 0]
    df = spark.createDataFrame(data, "g bigint, r bigint, w bigint")
    got = {(x.g, x.r): (x.before, x.after) for x in strict_prefix_sums(df, ["g"], "r", "w", block_size=4).collect()}
    for g, r, w in data:
        before = sum(w2 for g2, r2, w2 in data if g2 == g and r2 < r)
        after = sum(w2 for g2, r2, w2 in data if g2 == g and r2 > r)
        assert got[(g, r)] == (before, after)


def test_exact_quantile_matches_percentile(spark):
    import random

    from podium.operators.quantiles import exact_quantile

    rnd = random.Random(7)
    data = [(g, float(rnd.randint(0, 50))) for g in ("a", "b") for _ in range(3000)]
    data += [("c", 5.0), ("d", 1.0), ("d", 4.0), (None, 2.0), (None, 9.0), ("e", None)]
    df = spark.createDataFrame(data, "g string, x double")
    for q in (0.5, 0.25, 0.9):
        got = {r.g: r.m for r in exact_quantile(df, ["g"], "x", q, "m").collect()}
        expected = {r.g: r.m for r in df.groupBy("g").agg(F.percentile("x", q).alias("m")).where("m is not null").collect()}
        assert got.keys() == expected.keys()
        for k in expected:
            assert got[k] == pytest.approx(expected[k], abs=1e-9), (q, k)


def test_year_load_status(spark):
    import datetime as dt

    t = [dt.datetime(2023, 1, d) for d in range(1, 12)]
    files = spark.createDataFrame(
        [(1, 1999, "p", "h", t[0]), (2, 2000, "p", "h", t[5]), (3, 2001, "p", "h", t[0]), (4, 2002, "p", "h", t[0]),
         (5, 2003, "p", "h", t[0])],
        "file_id bigint, source_year bigint, path string, header string, published_at timestamp")
    lake = spark.createDataFrame([(y,) for y in [1999, 2000, 2002, 2003, 2003]], "year bigint")
    wh = wh_rows(spark, [{"year": y} for y in [1999, 2000, 2003, 2003, 2003, None]])
    runs = spark.createDataFrame(
        [(1, "source_to_lake", [1999, 2000, 2002, 2003], None, "COMPLETED", 1, t[1], t[2]),
         (2, "lake_to_warehouse", [1999, 2003, 2003], "append", "COMPLETED", 1, t[2], t[3])],
        "run_id bigint, flow string, years array<bigint>, mode string, state string, attempts int, "
        "started_at timestamp, ended_at timestamp")
    got = {r.year: r.status for r in runlog.year_load_status(files, lake, wh, runs).collect()}
    assert got == {1999: "ok", 2000: "stale", 2001: "not ingested", 2002: "not loaded", 2003: "excess"}


def test_periods_wider_than_the_data(spark):
    rows = [{"year": y, "country": "X", "gold": y % 2 == 0} for y in (2000, 2001, 2001)] + [{"year": None}]
    wh = wh_rows(spark, rows)
    periods = spark.createDataFrame(
        [("all", 0, 1_000_000_000), ("empty", 1990, 1995), ("backwards", 2001, 2000), ("one", 2001, 2001)],
        "period string, first_year bigint, last_year bigint")
    got = {r.period: (r.editions, r.teams) for r in reports.compare_periods(wh, periods).collect()}
    assert got == {"all": (2, 3), "empty": (0, 0), "backwards": (0, 0), "one": (1, 2)}
    medals = {(r.period, r.country): (r.gold, r.teams) for r in reports.medals_by_period(wh, periods).collect()}
    assert medals == {("all", "X"): (1, 3), ("one", "X"): (0, 2)}
