"""Exact nearest neighbours by inner product, from tiles of 8-bit products.

Queries and candidates are dealt into blocks of bounded size, and each pair of
blocks is one tile. A tile first multiplies the vectors rounded to 8 bits. The
rounding errors' norms bound how far such a product can be from the true one, so
only candidates whose upper bound reaches the k-th best lower bound can be among
the k nearest. These are computed again in double precision and kept in a heap of
k. The heaps of a query's tiles are merged last.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id long, vec_id long, score double"


def _quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors rounded to 255 levels of their largest component, the rounding error's norm, and the norm."""
    step = np.abs(vectors).max(axis=1, keepdims=True) / 127
    codes = np.rint(vectors / step).astype(np.int8)
    return codes, step, np.linalg.norm(vectors - codes * step, axis=1)


def tile_neighbours(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best candidates of this tile for each of its queries."""
    q, c = (np.array(frame["vector"].tolist(), np.float64) for frame in (queries, candidates))
    ids = candidates["vec_id"].to_numpy()
    (q8, q_step, q_error), (c8, c_step, c_error) = _quantised(q), _quantised(c)
    # Sums of 8-bit products are whole numbers, exact in single precision up to 2**24.
    exact = np.float32 if q.shape[1] * 127 * 127 < 2**24 else np.float64
    c8, c_norm = c8.astype(exact).T, np.linalg.norm(c, axis=1)
    rows = []
    for at in range(0, len(q), 64):
        part = slice(at, at + 64)
        near = (q8[part].astype(exact) @ c8) * q_step[part] * c_step[:, 0]
        # |qc - q'c'| <= |q - q'| |c| + |q'| |c - c'|, and |q'| <= |q| + |q - q'|; a little more for rounding.
        size = np.linalg.norm(q[part], axis=1) + q_error[part]
        slack = (np.outer(q_error[part], c_norm) + np.outer(size, c_error)) * (1 + 1e-9) + 1e-6 * np.outer(size, c_norm)
        for i, query_id in enumerate(queries["query_id"].iloc[part]):
            others = ids != query_id
            low = np.where(others, near[i] - slack[i], -np.inf)
            best = np.partition(low, len(low) - k)[len(low) - k] if len(low) > k else -np.inf
            alive = np.flatnonzero(others & (near[i] + slack[i] >= best))
            scores = (c[alive] * q[at + i]).sum(axis=1)
            for minus, vec_id in heapq.nsmallest(k, zip((-scores).tolist(), ids[alive].tolist())):
                rows.append((query_id, vec_id, -minus))
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def nearest_neighbours(queries: DataFrame, candidates: DataFrame, k: int = 20, vector: str = "embedding",
                       block_rows: int = 4096) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k nearest candidates other than itself.

    Both tables have vec_id and the array column ``vector``. Ties go to the
    smaller vec_id. A vector that is null, zero, or has a null or non-finite
    component takes no part, and vectors of different lengths are not compared.
    Where an id occurs repeatedly, the smallest of its vectors stands for it. A
    query without any candidate has no rows. Other columns are ignored.
    """
    def usable(rows: DataFrame) -> DataFrame:
        values = F.transform(vector, lambda x: x.cast("double"))
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        rows = rows.select("vec_id", values.alias("vector")).where(
            F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
        )
        return rows.groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("width", F.size("vector"))

    def blocks(rows: DataFrame) -> int:
        return max(1, math.ceil(rows.count() / block_rows))

    asked, there = usable(queries).withColumnRenamed("vec_id", "query_id"), usable(candidates)
    n_asked, n_there = blocks(queries), blocks(candidates)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = asked.withColumns({"q": F.pmod(F.xxhash64("query_id"), F.lit(n_asked)).cast("int"), "c": every(n_there)})
    there = there.withColumns({"c": F.pmod(F.xxhash64("vec_id"), F.lit(n_there)).cast("int"), "q": every(n_asked)})

    def tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return tile_neighbours(left, right, k)

    found = asked.groupBy("q", "c", "width").cogroup(there.groupBy("q", "c", "width")).applyInPandas(tile, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
