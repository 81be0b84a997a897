"""Effect histograms and the order of genres texts by mean rating, against plain counts over the same data."""

from __future__ import annotations

from collections import Counter

import pytest

from halfstar.plans import explore, models


def test_effect_histograms_count_every_key_once(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = models.effect_histograms(spark, data_dir).collect()
    n = Counter()
    for r in rows:
        n[r["effect"]] += r["n_values"]
    clean = explore.Workspace(spark, data_dir).clean()
    users, movies = (clean.select(c).distinct().count() for c in ("userId", "movieId"))
    assert len(rows) == 60 and n["hour"] == 24
    assert (n["userId"], n["userId after movieId"], n["movieId after userId"]) == (users, users, movies)


def test_genres_come_best_mean_first(spark, data_root):
    got = explore.genres_by_rating(spark, f"{data_root}/sf0.001").collect()
    top = {r["genres"]: r["rating"] for r in explore.top_genres_rating(spark, f"{data_root}/sf0.001").collect()}
    assert {r["genres"]: r["rating"] for r in got} == pytest.approx(top)
    assert [r["place"] for r in got] == [1 + sum(x > r["rating"] + 1e-9 for x in top.values()) for r in got]
    assert [r["place"] for r in got] == sorted(r["place"] for r in got)
