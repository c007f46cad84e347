"""Clustering against plain k-means, and the parts that make it fast against exhaustive versions."""

import hashlib
import itertools
import math

import numpy as np

from shelfwise.llm import clusters


def brute_force(rows, k, rounds, width, scale):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def assigned():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        of = assigned()
        for j in range(len(centroids)):
            mine = [v for (_, v), (_, c) in zip(kept, of) if c == j]
            if mine:
                centroids[j] = [sum(x) // len(mine) for x in zip(*mine)]
    of = assigned()
    sums = [sum(d for d, c in of if c == j) for j in range(len(centroids))]
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((-1 if i is None else i, c, d, sums[c], sum(sums), names[c]) for (i, _), (d, c) in zip(kept, of))


def test_clusters_match_plain_k_means(spark):
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(5, 6)) * 3
    rows = [(k, (middles[k % 5] + rng.normal(size=6) * 0.3).tolist()) for k in range(900)]
    rows += [(k, rows[0][1]) for k in range(1000, 1400)]
    rows += [(7, rows[7][1]), (None, rows[3][1]), (2000, None), (2001, [1.0] * 5), (2002, []), (2003, [float("nan")] + [0.0] * 5)]
    rows += [(2004, [float("inf")] + [0.0] * 5), (2005, [None] + [0.0] * 5), (2006, [1e5] * 6), (2007, [-0.0] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' as v", "1 as cluster")
    for k in (1, 8):
        result = clusters.cluster_vectors(vectors.repartition(3), k, components=6).collect()
        assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in result) == brute_force(rows, k, 3, 6, 64)


def test_fewer_vectors_than_clusters(spark):
    rows = [(1, [0.5, 1.0]), (2, [0.25, -1.0])]
    result = clusters.cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), components=2).collect()
    assert sorted(tuple(r) for r in result) == brute_force(rows, 16, 3, 2, 64)


def test_no_vectors_give_no_rows(spark):
    vectors = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<double>")
    assert clusters.cluster_vectors(vectors).isEmpty()


def test_hilbert_curve_visits_neighbouring_cells():
    for width, bits in ((2, 4), (3, 3), (5, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=width)))
        keys = clusters.hilbert_keys(cells, bits)
        assert len(set(keys)) == len(cells)
        path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_boxes_never_rule_out_the_nearest_centroid():
    rng = np.random.default_rng(4)
    dropped = 0
    for _ in range(200):
        centroids = rng.integers(-50, 50, (12, 3))
        vectors = rng.integers(-50, 50, 3) + rng.integers(-8, 8, (20, 3))
        chosen = clusters.candidates(vectors.min(0), vectors.max(0), centroids)
        exact = ((vectors[:, None] - centroids) ** 2).sum(2)
        assert set(np.flatnonzero((exact == exact.min(1)[:, None]).any(0))) <= set(chosen)
        dropped += len(centroids) - len(chosen)
        place, distance = clusters.nearest(vectors, centroids)
        assert (place == exact.argmin(1)).all() and (distance == exact.min(1)).all()
    assert dropped > 1000
