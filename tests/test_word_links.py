"""Names linked by their words, against a comparison of all pairs."""

import math
import random
import unicodedata
from itertools import combinations

import pytest

from podium.functions.names import name_key_text
from podium.operators.wordlinks import link_universities_by_tokens
from podium.sources.tables import read_table


def words_of(key):
    kept = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in key)
    return set(kept.split(" ")) - {""}


def all_pairs(names):
    keys = {name_key_text(n) for n in names if n is not None}
    words = {key: words_of(key) for key in keys}
    k = {}
    for found in words.values():
        for w in found:
            k[w] = k.get(w, 0) + 1
    weight = lambda ws: sum(math.log1p(len(keys) / k[w]) for w in ws)
    out = {}
    for a, b in combinations(sorted(keys), 2):
        shared, either = words[a] & words[b], words[a] | words[b]
        if shared and min(k[w] for w in shared) == min(k[w] for w in either):
            similarity = weight(shared) / weight(either)
            if similarity >= 0.8 - 1e-9:
                out[a, b] = similarity
    return out


def check(spark, names, group):
    df = spark.createDataFrame([(n,) for n in names], "university string")
    found = {(r.name_a, r.name_b): r.similarity for r in link_universities_by_tokens(df, group).collect()}
    expected = all_pairs(names)
    assert {p for p, s in expected.items() if s > 0.8 + 1e-9} <= set(found) <= set(expected)
    assert all(abs(found[p] - expected[p]) < 1e-9 for p in found)
    return found


def test_word_order_and_form(spark):
    names = ["University of Oslo", "Oslo University", " oslo  university", "University of Bergen", "Bergen, University (of)",
             "State University", "University", "of", "!!", "", None, "Universität Köln", "Köln: Universität", "12 Oslo"]
    names += [f"University of Place{i}" for i in range(40)]
    found = check(spark, names, 200)
    assert ("oslo university", "university of oslo") in found
    assert ("köln: universität", "universität köln") in found


@pytest.mark.parametrize("vocabulary, group", [(6, 2), (12, 5), (60, 3)])
def test_equals_all_pairs_where_groups_are_divided(spark, vocabulary, group):
    rng = random.Random(vocabulary)
    words = [f"w{i}" for i in range(vocabulary)]
    pick = lambda: min(int(rng.expovariate(3 / vocabulary)), vocabulary - 1)
    names = [" ".join(words[pick()] for _ in range(rng.randrange(1, 9))) for _ in range(250)]
    assert check(spark, names, group)


def test_given_tables(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        names = [r[0] for r in read_table(spark, folder, "warehouse_rows", ["university"]).distinct().collect()]
        check(spark, names, 20)
    assert link_universities_by_tokens(spark.createDataFrame([], "university string")).count() == 0
