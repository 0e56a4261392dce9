"""Clusters against a version that computes every distance."""

import hashlib

import numpy as np

from podium.llm.clusters import Centroids, cluster_vectors


def full_search(rows, k, rounds, width, scale):
    kept = [(i, np.floor(scale * np.array(v, np.float64)).astype(np.int64)) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and np.isfinite(x) for x in v)]
    rank = lambda row: (hashlib.sha256(f"1:{'' if row[0] is None else row[0]}".encode()).hexdigest(), row[1].tolist())
    points = np.array([p for _, p in kept])
    centroids = np.array([p for _, p in sorted(kept, key=rank)[:k]])

    def nearest():
        distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        return distances.argmin(axis=1), distances.min(axis=1)

    for _ in range(rounds):
        cluster, _ = nearest()
        for c in set(cluster.tolist()):
            members = points[cluster == c]
            centroids[c] = members.sum(axis=0) // len(members)
    return [i for i, _ in kept], *nearest(), centroids


def check(spark, rows, k, rounds=3, width=8, scale=64):
    df = spark.createDataFrame([(i, v, 7) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    members, centroids = cluster_vectors(df.repartition(3), k=k, rounds=rounds, width=width, scale=scale)
    ids, cluster, distance, expected = full_search(rows, k, rounds, width, scale)
    found = sorted(((r.vec_id, r.cluster, r.distance) for r in members.collect()), key=str)
    assert found == sorted(zip(ids, cluster.tolist(), distance.tolist()), key=str)
    ends = centroids.orderBy("cluster").collect()
    assert [r.centroid for r in ends] == expected.tolist()
    assert [r.cluster_inertia for r in ends] == [int(distance[cluster == c].sum()) for c in range(len(expected))]
    assert {r.inertia for r in ends} == {int(distance.sum())}


def test_equals_a_full_search(spark):
    rng = np.random.default_rng(5)
    rows = list(enumerate((rng.normal(size=(600, 8)) + rng.integers(0, 4, 600)[:, None]).tolist()))
    check(spark, rows, k=12)


def test_ties_repeats_and_unusable_vectors(spark):
    rng = np.random.default_rng(6)
    rows = [(i % 150, v) for i, v in enumerate(rng.integers(0, 2, (300, 8)).astype(float).tolist())]  # many ties
    rows += [(None, [1.0] * 8), (900, None), (901, [float("nan")] * 8), (902, [None] * 8), (903, [1.0]), (904, [])]
    check(spark, rows, k=20, scale=1)


def test_fewer_vectors_than_centroids(spark):
    check(spark, [(1, [0.5] * 8), (2, [0.25] * 8)], k=5)
    check(spark, [(1, [0.5] * 8)], k=5)
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    members, centroids = cluster_vectors(empty)
    assert members.count() == centroids.count() == 0


def test_bounds_save_most_distances():
    rng = np.random.default_rng(8)
    points = (rng.normal(size=(4000, 16)) * 20 + rng.integers(0, 5000, (16, 16))[rng.integers(0, 16, 4000)]).astype(np.int64)
    start = Centroids(points[:16].copy())
    state = (np.zeros(4000, int), np.ones(4000, int), np.full(4000, np.inf), np.zeros(4000))
    *state, _ = start.assign(points, *state)
    moved = Centroids(start.at + 1, start.at)
    cluster, *_, computed = moved.assign(points, *state)
    assert (cluster == ((points[:, None] - moved.at[None]) ** 2).sum(axis=2).argmin(axis=1)).all()
    assert computed < 4000 * 16 / 4
