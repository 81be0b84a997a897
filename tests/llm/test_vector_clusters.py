"""Clusters against the same steps in plain Python, with integers of any size."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from halfstar.llm import vector_clusters

INF, NAN = math.inf, math.nan


def apart(a, b) -> int:
    return sum((x - y) ** 2 for x, y in zip(a, b))


def expected(rows: list[tuple], size: int, k: int, rounds: int, seed: int) -> list[tuple]:
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    centroids = [v for _, v in sorted(kept, key=lambda r: (r[0] is None, digest(f"{seed}:{r[0]}")))[:k]]
    nearest = lambda v: min(range(len(centroids)), key=lambda c: (apart(v, centroids[c]), c))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)].append(v)
        centroids = [[sum(xs) // len(own) for xs in zip(*own)] if own else c for own, c in zip(members, centroids)]
    found = [(i, c := nearest(v), apart(v, centroids[c])) for i, v in kept]
    sums = [sum(d for _, c, d in found if c == number) for number in range(len(centroids))]
    return [(i, c, d, sums[c], sum(sums), digest(",".join(map(str, centroids[c])))) for i, c, d in found]


def in_order(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda r: (r[0] is None, r))


@pytest.mark.parametrize("leading", [1, 3, 6])
def test_clusters_equal_brute_force(spark, leading):
    draw = random.Random(9)
    middles = [[draw.uniform(-1, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i * 3 - 50, [x + draw.gauss(0, 0.2) for x in draw.choice(middles)]) for i in range(300)]
    # Many equal vectors and exact ties, a repeated row, and vectors to leave out.
    rows += [(1000 + i, [float(i % 2), 0.0, 0.0, 0.0, 0.0, 0.0]) for i in range(80)] + rows[:2]
    rows += [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [1.0] * 7), (2004, [1.0, None] * 3), (2005, [NAN] * 6), (2006, [0.0] * 5 + [-INF])]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    got = vector_clusters.clusters(table, size=6, k=5, rounds=4, seed=3, leading=leading)
    assert in_order(got.collect()) == in_order(expected(rows, 6, 5, 4, 3))


def test_few_and_equal_vectors(spark):
    schema = "id long, vector array<float>, cluster string"
    for rows in ([], [(1, [0.5, -0.5], "x")], [(None, [0.5, 2.0], "x"), (2, [0.5, 2.0], None), (3, [0.5, 2.0], None)]):
        got = vector_clusters.clusters(spark.createDataFrame(rows, schema), size=2, k=8).collect()
        assert in_order(got) == in_order(expected([r[:2] for r in rows], 2, 8, 10, 0))


def test_bounds_never_exceed_distances():
    draw = np.random.default_rng(1)
    vectors = draw.integers(-(2**24), 2**24, (200, 16))
    directions = np.linalg.qr(draw.normal(size=(16, 4)))[0]
    centroids = vectors[:20]
    cluster, least = vector_clusters.nearest(vectors, *vector_clusters.rotated(vectors.astype(float), directions), centroids, directions)
    exact = np.array([[apart(v, c) for c in centroids.tolist()] for v in vectors.tolist()])
    assert (cluster == exact.argmin(1)).all() and (least == exact.min(1)).all()


def test_components_too_large_for_exact_distances_are_refused(spark):
    table = spark.createDataFrame([(1, [1e9, 0.0]), (2, [0.0, 0.0])], "id long, vector array<double>")
    with pytest.raises(Exception, match="might not fit"):
        vector_clusters.clusters(table, size=2, k=1)
