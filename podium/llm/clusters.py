"""Clusters of vectors around centroids, exact to the last integer.

Every vector is rounded to integers, so that distances, sums and centroids are whole
numbers and a result doesn't depend on how the rows are spread over tasks. Most
distances are never computed. Each vector remembers its nearest and second-nearest
centroid, with bounds on its distance to them that follow the centroids' moves. Where
the bounds leave a doubt, the search starts from the closer of the two remembered
centroids and goes through that one's neighbours from near to far. It ends as soon as
no farther neighbour can beat the second-best found so far, so the ball that is
searched shrinks while the search goes on. Only the centroids within it are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.session import materialize

#: Rounded components beyond this in size are held at it, so that sums of distances fit into 64 bits.
LARGEST = 2**23
# Bounds are kept in double precision, and widened by this share against rounding.
SLACK = 1e-9


def _squared(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    gap = points - centroids
    return np.einsum("ij,ij->i", gap, gap)


class Centroids:
    """Centroids with the distances between them, and how far each one moved to get here."""

    def __init__(self, at: np.ndarray, before: np.ndarray | None = None):
        self.at = at
        gaps = at[:, None, :] - at[None, :, :]
        self.apart = np.sqrt((gaps * gaps).sum(axis=2).astype(np.float64))
        self.order = np.argsort(self.apart, axis=1, kind="stable")
        self.moved = np.zeros(len(at)) if before is None else np.sqrt(_squared(at, before).astype(np.float64))

    def assign(self, points: np.ndarray, first: np.ndarray, second: np.ndarray, upper: np.ndarray,
               lower: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
        """New (first, second, upper, lower) of each point, and how many distances were computed.

        ``first`` and ``second`` are the nearest and second-nearest centroids as last
        known, ``upper`` bounds the distance to the nearest from above, ``lower`` that to
        every other centroid from below. Of equally near centroids the smaller number wins.
        """
        if len(self.at) == 1:
            return first * 0, second * 0, np.sqrt(_squared(points, self.at[first * 0])), lower, len(points)
        upper = (upper + self.moved[first]) * (1 + SLACK)
        lower = (lower - self.moved.max()) * (1 - SLACK)
        open_ = np.flatnonzero(~(upper < lower))
        if not len(open_):
            return first, second, upper, lower, 0
        x, one, two = points[open_], first[open_], second[open_]
        d_one, d_two = _squared(x, self.at[one]), _squared(x, self.at[two])
        computed = 2 * len(open_)
        swap = (d_two < d_one) | ((d_two == d_one) & (two < one))
        one, two = np.where(swap, two, one), np.where(swap, one, two)
        d_one, d_two = np.where(swap, d_two, d_one), np.where(swap, d_one, d_two)
        start, known, radius = one.copy(), two.copy(), np.sqrt(d_one.astype(np.float64))
        alive = np.arange(len(open_))
        for rank in range(len(self.at)):
            other = self.order[start[alive], rank]
            # A centroid beyond this ball around the start is farther than the second-best.
            ball = (radius[alive] + np.sqrt(d_two[alive].astype(np.float64))) * (1 + SLACK)
            near = self.apart[start[alive], other] <= ball
            alive, other = alive[near], other[near]
            if not len(alive):
                break
            new = (other != start[alive]) & (other != known[alive])
            at, other = alive[new], other[new]
            d = _squared(x[at], self.at[other])
            computed += len(at)
            best = (d < d_one[at]) | ((d == d_one[at]) & (other < one[at]))
            better = ~best & (d < d_two[at])
            two[at] = np.where(best, one[at], np.where(better, other, two[at]))
            d_two[at] = np.where(best, d_one[at], np.where(better, d, d_two[at]))
            one[at], d_one[at] = np.where(best, other, one[at]), np.where(best, d, d_one[at])
        first, second = first.copy(), second.copy()
        first[open_], second[open_] = one, two
        upper[open_], lower[open_] = np.sqrt(d_one.astype(np.float64)), np.sqrt(d_two.astype(np.float64))
        return first, second, upper, lower, computed


def _rounded(vectors: DataFrame, vector: str, width: int, scale: int) -> DataFrame:
    """vec_id and ``point``, the vector's components as integers; vectors of another width or not finite are left out."""
    values = vectors.select("vec_id", F.transform(vector, lambda x: x.cast("double")).alias("point"))
    finite = F.forall("point", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = lambda x: F.greatest(F.least(F.floor(x * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")
    return values.where((F.size("point") == width) & finite).select("vec_id", F.transform("point", whole).alias("point"))


class Clustering(NamedTuple):
    """``members`` has vec_id, cluster and distance (squared) of each vector; ``centroids`` has, for each cluster
    with its final centroid, its sum of distances (``cluster_inertia``) and that of all clusters (``inertia``)."""

    members: DataFrame
    centroids: DataFrame


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1, vector: str = "embedding",
                    width: int = 64, scale: int = 64) -> Clustering:
    """Assign every vector to one of ``k`` centroids that have moved ``rounds`` times.

    A component x counts as the integer floor(scale * x). The first centroids are the
    ``k`` vectors whose SHA-256 of "seed:vec_id" is smallest, in that order (ties: the
    smaller vector); with fewer vectors there are fewer centroids. In each round every
    vector goes to its nearest centroid, by squared Euclidean distance (ties: the smaller
    number), and each centroid moves to the rounded-down mean of its vectors; one without
    vectors stays.

    Vectors that are null, of another width, or hold a null or non-finite component take
    no part. Repeated rows count each; a null vec_id hashes like an empty one. Rounded
    components beyond 2**23 in size are held at that. An empty table gives no rows.
    Columns other than vec_id and ``vector`` are not read. Only centroids and sums per
    cluster pass through the driver.
    """
    spark = vectors.sparkSession
    points = _rounded(vectors, vector, width, scale)
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = [r.point for r in points.orderBy(rank, "point").limit(k).collect()]
    centroids = Centroids(np.array(first, np.int64).reshape(-1, width))
    # Nothing is known of the first centroids: bounds that leave every doubt.
    state = points.select("vec_id", "point", F.lit(0).alias("cluster"), F.lit(min(1, len(first) - 1)).alias("second"),
                          F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"))
    layout = state.schema.add("distance", "long")
    known = ("cluster", "second", "upper", "lower")

    def assigned(rows: DataFrame, now: Centroids) -> DataFrame:
        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = batch.column("point").flatten().to_numpy().reshape(-1, width).astype(np.int64)
                *found, _ = now.assign(x, *(batch.column(c).to_numpy() for c in known))
                columns = [pa.array(values, batch.column(c).type) for c, values in zip(known, found)]
                distance = pa.array(_squared(x, now.at[found[0]]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("point"), *columns, distance], names=layout.fieldNames())

        return materialize(rows.select(*layout.fieldNames()[:-1]).mapInArrow(step, layout), "clusters")

    for _ in range(rounds if first else 0):
        state = assigned(state, centroids)
        sums = state.groupBy("cluster").agg(F.count("*").alias("n"), F.array(
            *(F.sum(F.get("point", F.lit(i)).cast("long")) for i in range(width))).alias("total")).collect()
        moved = centroids.at.copy()
        for row in sums:
            moved[row.cluster] = np.array(row.total, np.int64) // row.n
        centroids = Centroids(moved, centroids.at)
    members = assigned(state, centroids).select("vec_id", "cluster", "distance")
    inertia = dict(members.groupBy("cluster").agg(F.sum("distance")).collect())
    ends = [(i, at, inertia.get(i, 0), sum(inertia.values())) for i, at in enumerate(centroids.at.tolist())]
    return Clustering(members, spark.createDataFrame(
        ends, "cluster int, centroid array<long>, cluster_inertia long, inertia long"))
