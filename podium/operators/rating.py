"""Strength rating of universities from pairwise outcomes in each year's standings.

Every pair of ranked entries in the same year is one game: the better rank
wins, equal ranks tie, and entries of the same university do not play each
other. Ratings follow Colley's method: solve ``C r = b`` with
``C_ii = 2 + games_i``, ``C_ij = -games between i and j`` and
``b_i = 1 + (wins_i - losses_i) / 2``. Ratings average 1/2; a university that
beats a strong field rates above one with the same record against a weak one.

No pair of entries is ever formed. Because the games of a year form a complete
round robin, ``C = D - B B^T`` where ``B`` holds each university's entries per
year and ``D`` is diagonal. The Woodbury identity reduces the solve to one
linear system with one unknown per year. Its matrix is summed up by Spark, and
only these years-by-years numbers are solved on the driver. Wins and losses
come from per-year rank tallies.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.prefix import strict_prefix_sums


def _entries(lake: DataFrame) -> DataFrame:
    return lake.where(
        F.col("year").isNotNull() & F.col("university").isNotNull() & F.col("rank").isNotNull()
    ).select("year", "university", "rank")


def _records(entries: DataFrame) -> DataFrame:
    """Per university: wins and losses against entries of other universities.

    An entry's wins are the entries of its year ranked below it, less those of
    its own university; losses likewise above. Both come from prefix sums over
    (year, rank) and (year, university, rank) tallies.
    """
    year_tally = entries.groupBy("year", "rank").agg(F.count("*").alias("n"))
    uni_tally = entries.groupBy("year", "university", "rank").agg(F.count("*").alias("n"))
    year_cum = strict_prefix_sums(year_tally, ["year"], "rank", "n").select(
        "year", "rank", F.col("before").alias("above_y"), F.col("after").alias("below_y")
    )
    uni_cum = strict_prefix_sums(uni_tally, ["year", "university"], "rank", "n").select(
        "year", "university", "rank", "n", F.col("before").alias("above_u"), F.col("after").alias("below_u")
    )
    joined = uni_cum.join(year_cum, ["year", "rank"])
    return joined.groupBy("university").agg(
        F.sum(F.col("n") * (F.col("below_y") - F.col("below_u"))).cast("bigint").alias("wins"),
        F.sum(F.col("n") * (F.col("above_y") - F.col("above_u"))).cast("bigint").alias("losses"),
    )


def university_strength_rating(lake: DataFrame) -> DataFrame:
    """Colley rating per university over every year's standings in the lake.

    Columns: university, rating, entries, years, games, wins, losses.
    """
    spark = lake.sparkSession
    entries = _entries(lake)
    m = entries.groupBy("university", "year").agg(F.count("*").cast("double").alias("m"))
    field = m.groupBy("year").agg(F.sum("m").alias("n_year"))
    per_uni = (
        m.join(field, "year")
        .groupBy("university")
        .agg(
            (F.lit(2.0) + F.sum(F.col("m") * F.col("n_year"))).alias("d"),
            F.sum(F.col("m") * (F.col("n_year") - F.col("m"))).alias("games"),
            F.sum("m").cast("bigint").alias("entries"),
            F.count("*").alias("years"),
        )
        .join(_records(entries), "university", "left")
        .fillna(0, ["wins", "losses"])
        .withColumn("b", F.lit(1.0) + (F.col("wins") - F.col("losses")) / F.lit(2.0))
        .checkpoint()
    )
    # (university, year, m, d, b), laid out by university so that its years need no further shuffle.
    mdb = (
        m.join(per_uni.select("university", "d", "b"), "university")
        .repartition("university")
        .checkpoint()
    )
    # K = B^T D^-1 B has a row and a column for each year: a university adds one term for each two of its years.
    own = mdb.groupBy("university").agg(F.collect_list(F.struct("year", "m")).alias("own"), F.first("d").alias("d"))
    pairs = own.select("own", "d", F.inline("own")).select(
        F.col("year").alias("a"), F.explode("own").alias("other"), (F.col("m") / F.col("d")).alias("w"))
    k_rows = pairs.groupBy("a", F.col("other.year").alias("b")).agg(F.sum(F.col("w") * F.col("other.m")).alias("k")).collect()
    g_rows = mdb.groupBy("year").agg(F.sum(F.col("m") * F.col("b") / F.col("d")).alias("g")).collect()

    years = sorted(int(r.year) for r in field.select("year").collect())
    place = {y: i for i, y in enumerate(years)}
    system, g = np.eye(len(years)), np.zeros(len(years))
    for r in k_rows:
        system[place[r.a], place[r.b]] -= r.k
    for r in g_rows:
        g[place[r.year]] = r.g
    z = np.linalg.solve(system, g)  # I - K is positive definite

    zdf = spark.createDataFrame([(y, float(z[place[y]])) for y in years], "year long, z double")
    bz = mdb.join(F.broadcast(zdf), "year").groupBy("university").agg(F.sum(F.col("m") * F.col("z")).alias("bz"))
    return per_uni.join(bz, "university", "left").select(
        "university",
        ((F.col("b") + F.coalesce("bz", F.lit(0.0))) / F.col("d")).alias("rating"),
        "entries",
        "years",
        F.col("games").cast("bigint").alias("games"),
        "wins",
        "losses",
    )
