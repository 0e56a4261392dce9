"""Connected components of a link graph, in a number of rounds logarithmic in its size.

The graph is rewritten round by round, alternating two steps on each vertex
``u`` with smallest known neighbour ``m`` (possibly ``u`` itself):

* *large star*: every neighbour greater than ``u`` is linked to ``m``;
* *small star*: every neighbour smaller than ``u``, and ``u``, is linked to ``m``.

Both keep the components as they are and shorten every path, so a chain of n
links becomes a star in about log n rounds. The work ends when a round changes
nothing; there is no limit on rounds. Each round's links are written to the
shared work folder, which cuts the lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import materialize


def _smallest_neighbours(pairs: DataFrame) -> DataFrame:
    """(u, m) with the smaller of u and its smallest neighbour."""
    return pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    joined = both.where(F.col("v") > F.col("u")).join(_smallest_neighbours(both), "u")
    return joined.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` run from the greater vertex u to the smaller v."""
    least = _smallest_neighbours(links)
    moved = links.join(least, "u").where(F.col("v") != F.col("m"))
    return moved.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
        least.select("u", F.col("m").alias("v"))
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(v, label): each linked vertex with the smallest vertex of its component.

    ``edges`` has columns a and b of one orderable type. Self-links, repeated
    links and links with a null end add nothing; a vertex without any link to
    another vertex is not returned.
    """
    links = edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    ).distinct()
    links = materialize(links, "components")
    before = None
    while True:
        links = materialize(_small_star(_large_star(links)), "components")
        now = links.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("v", "u"))
        ).first()
        if now == before:
            return links.select(F.col("u").alias("v"), F.col("v").alias("label")).union(
                links.select("v", F.col("v").alias("label")).distinct()
            )
        before = now
