"""Laws of the stratified draws, folds and coverage rules, on real and hand-built rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from halfstar.operators import splits


def _rows(n=3000, seed=2):
    rnd = random.Random(seed)
    out, seen = [], set()
    while len(out) < n:
        u, m = rnd.randint(1, 300), rnd.randint(1, 80)
        if (u, m) in seen:
            continue
        seen.add((u, m))
        out.append((u, m, rnd.choice([0.5, 1.0, 2.0, 3.0, 3.5, 4.0, 4.5, 5.0, 5.0, 4.0])))
    return out


def test_rating_breaks_and_strata(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 2, 3, 4, 5, 5, 5]], "rating double")
    breaks = splits.rating_breaks(df)
    assert breaks == sorted(set(breaks)) and breaks[0] == 1.0 and breaks[-1] == 5.0
    got = [r[0] for r in df.select(splits.stratum_of("rating", breaks)).collect()]
    assert got == [splits.stratum_of_value(float(x), breaks) for x in [1, 2, 2, 3, 4, 5, 5, 5]]
    assert got[0] == 1


def test_sample_quota_is_exact_per_stratum_and_independent_of_partitioning(spark):
    rows = _rows()
    base = spark.createDataFrame(rows, "userId long, movieId long, rating double")
    a = splits.stratified_sample(base, 0.1)
    b = splits.stratified_sample(base.repartition(7, "rating"), 0.1)
    ga = {(r["userId"], r["movieId"]): (r["stratum"], r["candidate"]) for r in a.collect()}
    gb = {(r["userId"], r["movieId"]): (r["stratum"], r["candidate"]) for r in b.collect()}
    assert ga == gb
    per = defaultdict(lambda: [0, 0])
    for stratum, cand in ga.values():
        per[stratum][0] += 1
        per[stratum][1] += int(cand)
    for n, c in per.values():
        assert c == math.ceil(round(0.1 * n, 9))
    other_seed = splits.stratified_sample(base, 0.1, seed=99)
    gc = {(r["userId"], r["movieId"]): r["candidate"] for r in other_seed.collect()}
    assert gc != {k: v[1] for k, v in ga.items()}


def test_fold_sizes_differ_by_at_most_one_per_stratum(spark):
    base = spark.createDataFrame(_rows(), "userId long, movieId long, rating double")
    folded = splits.stratified_folds(base, 5).collect()
    sizes = defaultdict(Counter)
    for r in folded:
        sizes[r["stratum"]][r["fold"]] += 1
    for c in sizes.values():
        assert set(c) <= set(range(1, 6))
        assert max(c.values()) - min(c.values()) <= 1


def test_cover_folds_rule_against_brute_force(spark):
    rows = _rows(800, seed=4)
    base = spark.createDataFrame(rows, "userId long, movieId long, rating double")
    folded = splits.cover_folds(splits.stratified_folds(base, 5)).collect()
    fold_of = {(r["userId"], r["movieId"]): r["fold"] for r in folded}
    for r in folded:
        f = r["fold"]
        user_elsewhere = any(u == r["userId"] and fo != f for (u, _), fo in fold_of.items())
        movie_elsewhere = any(m == r["movieId"] and fo != f for (_, m), fo in fold_of.items())
        want = f if (user_elsewhere and movie_elsewhere) else None
        assert r["held_out_fold"] == want


def test_cover_holdout_puts_back_uncovered_candidates(spark):
    # item only in candidates; user only in candidates; both covered; a chain.
    rows = [
        (1, 10, 4.0, False), (1, 11, 3.0, True),
        (2, 10, 4.0, True),
        (3, 12, 2.0, False), (3, 10, 5.0, True),
        (4, 13, 2.0, True), (5, 13, 3.0, True),
    ]
    df = spark.createDataFrame(rows, "userId long, movieId long, rating double, candidate boolean")
    got = {(r["userId"], r["movieId"]): r["held_out"] for r in splits.cover_holdout(df).collect()}
    assert got == {
        (1, 10): False, (1, 11): False, (2, 10): False, (3, 12): False, (3, 10): True,
        (4, 13): False, (5, 13): False,
    }


@pytest.fixture
def stored(monkeypatch):
    """The number of rows of each table that a split writes to the shared folder."""
    counts = []

    def watched(write, rows_of):
        def run(df):
            done = write(df)
            counts.append(rows_of(done).count())
            return done

        return run

    monkeypatch.setattr(splits, "sized", watched(splits.sized, lambda done: done.df))
    monkeypatch.setattr(splits, "materialize", watched(splits.materialize, lambda done: done))
    return counts


def three_ratings_each(spark, users: int):
    rows = [(u, (u + i) % 7, (u * 5 + i * i) % 10 / 2 + 0.5, (u + i) % 5 + 1) for u in range(users) for i in range(3)]
    return spark.createDataFrame(rows, "userId long, movieId long, rating double, fold int")


def test_holdout_stores_neither_ratings_nor_all_users(spark, stored):
    rows = three_ratings_each(spark, 500)
    found = splits.cover_holdout(splits.stratified_sample(rows.drop("fold"), 0.1))
    assert found.count() == 1500 and found.where("held_out").count() > 100
    assert max(stored, default=0) < 100


def test_fold_coverage_stores_no_row_per_user(spark, stored):
    found = splits.cover_folds(three_ratings_each(spark, 500))
    assert found.where("held_out_fold = fold").count() == 1500
    assert max(stored) < 100
