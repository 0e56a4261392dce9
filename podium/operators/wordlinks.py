"""University names that share their telling words, in any order or form.

Two names are similar if the words they share weigh at least 80% of the words in either,
where a word weighs more the fewer names contain it. Names are never compared all with
all. A name's words stand in one order for all names, rarest first. Names that are
similar enough can each leave only a fifth of their weight unmatched, so the first word
they share is found among a name's first words, and so is every further one. Names are
therefore grouped by the first words that they may share. A group that is still large
is divided by the next shared word, until it is small or its names share nearly all
their weight, so that no group grows with a common word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.operators.names import university_keys
from podium.session import materialize

SIMILAR = 0.8
#: Groups of more names are divided by a further word.
GROUP = 200

# Allowance for sums of weights that rounding leaves a little apart.
_EPSILON = 1e-9


def weighted_words(keys: DataFrame) -> DataFrame:
    """(name_key, words, weight) of distinct keys: words as (k, word, w), the rarest first, and their total weight.

    A word is a longest run of letters, marks and digits. Keys without words are counted but not returned.
    """
    words = keys.select("name_key", F.explode(F.array_distinct(
        F.regexp_extract_all("name_key", F.lit(r"([\p{L}\p{M}\p{N}]+)"), F.lit(1)))).alias("word"))
    used = words.groupBy("word").agg(F.count("*").alias("k"))
    names = keys.count()
    weighed = words.join(used, "word").withColumn("w", F.log1p(F.lit(float(names)) / F.col("k")))
    listed = weighed.groupBy("name_key").agg(F.array_sort(F.collect_list(F.struct("k", "word", "w"))).alias("words"))
    return listed.withColumn("weight", F.aggregate("words", F.lit(0.0), lambda total, x: total + x.w))


def _next_words(allowance: Column, rarest_only: bool) -> Column:
    """The places at which the next shared word may stand: before it, at most ``allowance`` of weight is unmatched.

    Each is (place, unmatched weight up to there); place is null where all further words may be unmatched.
    """
    rest = F.slice("words", F.col("place") + 1, F.size("words"))
    start = F.struct(F.col("unmatched").alias("before"), F.array().cast("array<struct<place:int,unmatched:double>>").alias("found"))
    options = F.aggregate(rest, start, lambda state, x: F.struct(
        (state.before + x.w).alias("before"),
        F.concat(state.found, F.array(F.struct(
            (F.col("place") + F.size(state.found) + 1).alias("place"), state.before.alias("unmatched")))).alias("found")))
    reachable = F.filter(options.found, lambda o: o.unmatched <= allowance)
    if rarest_only:
        return F.filter(reachable, lambda o: F.get("words", o.place - 1).k == F.get("words", F.lit(0)).k)
    end = F.when(options.before <= allowance, F.array(F.struct(F.lit(None).cast("int").alias("place"), options.before.alias("unmatched"))))
    return F.concat(reachable, F.coalesce(end, F.array().cast("array<struct<place:int,unmatched:double>>")))


def _divided(members: DataFrame, rarest_only: bool) -> DataFrame:
    """Each member once for each word that may be the next it shares; ``shared`` lists the words shared so far."""
    allowance = (1 - SIMILAR) * F.col("weight") * (1 + _EPSILON) + _EPSILON
    options = members.withColumn("next", F.explode(_next_words(allowance, rarest_only)))
    word = F.coalesce(F.get("words", F.col("next.place") - 1).word, F.lit(""))
    return options.select(
        "name_key", "words", "weight", F.concat("shared", F.array(word)).alias("shared"),
        F.col("next.place").alias("place"), F.col("next.unmatched").alias("unmatched"))


def _pairs(members: DataFrame) -> DataFrame:
    """Similar pairs within groups of equal ``shared``."""
    side = lambda s: members.select("shared", F.col("name_key").alias(f"name_{s}"), F.col("words").alias(f"words_{s}"),
                                    F.col("weight").alias(f"weight_{s}"))
    met = side("a").join(side("b"), "shared").where("name_a < name_b")
    common = F.array_intersect("words_a", "words_b")
    both = F.aggregate(common, F.lit(0.0), lambda total, x: total + x.w)
    met = met.select("name_a", "name_b", (both / (F.col("weight_a") + F.col("weight_b") - both)).alias("similarity"),
                     F.get(common, F.lit(0)).k.alias("shared_k"),
                     F.least(F.get("words_a", F.lit(0)).k, F.get("words_b", F.lit(0)).k).alias("least_k"))
    return met.where((F.col("similarity") >= SIMILAR) & (F.col("shared_k") == F.col("least_k"))).select(
        "name_a", "name_b", "similarity")


def link_universities_by_tokens(warehouse: DataFrame, group: int = GROUP) -> DataFrame:
    """(name_a, name_b, similarity): each pair of name keys that share at least 80% of their weight in words.

    The rarest word of both must be among the shared ones, so that common words alone link no names.
    """
    keys = materialize(university_keys(warehouse).select("name_key").distinct(), "word_links")
    names = materialize(weighted_words(keys), "word_links")
    start = names.withColumns({"shared": F.array().cast("array<string>"), "place": F.lit(0), "unmatched": F.lit(0.0)})
    found, members = [], _divided(start, rarest_only=True)
    while True:
        members = materialize(members, "word_links")
        sizes = members.groupBy("shared").agg(F.count("*").alias("size")).where("size > 1")
        sized = members.join(sizes, "shared")
        small = (F.col("size") <= group) | F.col("place").isNull()
        found.append(_pairs(sized.where(small)))
        large = sized.where(~small)
        if large.isEmpty():
            return reduce(DataFrame.union, found).distinct()
        members = _divided(large, rarest_only=False)
