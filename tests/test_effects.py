"""Chained shrunken effects against a brute-force fit in plain Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from halfstar.operators import effects

# Eight ratings of three users and three movies, plus an hour key with a null.
TRAIN = [
    (1, 10, 4.0, 5), (1, 11, 3.0, 5), (1, 12, 5.0, 6),
    (2, 10, 2.0, 6), (2, 11, 1.0, None),
    (3, 10, 5.0, 5), (3, 12, 4.5, None), (3, 11, 3.5, 7),
]
TEST = [(1, 10, 4.5, 5), (2, 12, 2.0, None), (3, 99, 3.0, 8), (7, 11, 4.0, 6)]
SCHEMA = "userId long, movieId long, rating double, hour int"
COLS = {"userId": 0, "movieId": 1, "hour": 3, "genres": 4, "movie_age": 5, "weekday": 6}


def brute_fit(rows, keys, lams):
    mu = sum(r[2] for r in rows) / len(rows)
    tables = []
    for k, key in enumerate(keys):
        s, n = defaultdict(float), defaultdict(int)
        for r in rows:
            res = r[2] - mu - sum(tables[j].get(r[COLS[keys[j]]], 0.0) for j in range(k))
            s[r[COLS[key]]] += res
            n[r[COLS[key]]] += 1
        tables.append({v: s[v] / (n[v] + lams[k]) for v in s})
    return mu, tables


def brute_score(rows, keys, mu, tables):
    out = []
    for r in rows:
        pred = mu + sum(tables[j].get(r[COLS[key]], 0.0) for j, key in enumerate(keys))
        missing = any(r[COLS[key]] not in tables[j] for j, key in enumerate(keys))
        out.append((r, pred, missing))
    return out


@pytest.mark.parametrize(
    "keys,lams",
    [
        (["movieId"], [0.0]),
        (["movieId", "userId"], [0.0, 0.0]),
        (["movieId", "userId"], [1.0, 1.0]),
        (["userId", "movieId"], [4.25, 5.0]),
        (["movieId", "userId", "hour"], [1.0, 2.0, 3.0]),
    ],
)
def test_fit_and_score_match_brute_force(spark, keys, lams):
    train = spark.createDataFrame(TRAIN, SCHEMA)
    test = spark.createDataFrame(TEST, SCHEMA)
    chain = effects.fit_chain(train, keys, [tuple(lams)])
    mu, tables = brute_fit(TRAIN, keys, lams)
    assert abs(chain.mu[0] - mu) < 1e-12
    scored = {
        (r["userId"], r["movieId"]): (r["pred_0"], r["missing"])
        for r in effects.score_chain(test, chain).collect()
    }
    for r, pred, missing in brute_score(TEST, keys, mu, tables):
        got_pred, got_missing = scored[(r[0], r[1])]
        assert abs(got_pred - pred) < 1e-12
        assert got_missing == missing
    row = effects.rmse_frame(effects.score_chain(test, chain)).collect()[0]
    want = math.sqrt(sum((r[2] - p) ** 2 for r, p, _ in brute_score(TEST, keys, mu, tables)) / len(TEST))
    assert abs(row["rmse"] - want) < 1e-12
    assert row["n"] == len(TEST)
    assert row["n_missing"] == sum(m for _, _, m in brute_score(TEST, keys, mu, tables))


def test_six_effects_of_several_groups_and_variants_match_brute_force(spark):
    rnd = random.Random(3)
    rows = [
        (rnd.randint(1, 9), rnd.randint(1, 12), rnd.randint(1, 10) / 2, rnd.choice([5, 6, None]), rnd.choice(["a", "a|b", None]), rnd.choice([1.0, 2.0, None]), rnd.choice(["Monday", "Sunday"]), i % 3)
        for i in range(300)
    ]
    df = spark.createDataFrame(rows, SCHEMA + ", genres string, movie_age double, weekday string, part int")
    variants = [(0.0,) * 6, (4.0,) * 6, (4.0, 4.0, 4.0, 4.0, 4.0, 5.0), (4.0, 5.0, 1.0, 2.0, 3.0, 4.0)]
    chain = effects.fit_chain(df, effects.SIX_KEYS, variants, [F.col("part") != g for g in range(3)])
    scored = effects.score_chain(df, chain, "part").collect()
    for g in range(3):
        for i, lams in enumerate(variants):
            fitted = brute_fit([r for r in rows if r[7] != g], effects.SIX_KEYS, lams)
            want = sorted((r, p, m) for r, p, m in brute_score([r for r in rows if r[7] == g], effects.SIX_KEYS, *fitted) if None not in r)
            got = sorted((tuple(r)[:8], r[f"pred_{i}"], r["missing"]) for r in scored if r["part"] == g and None not in tuple(r)[:8])
            assert [(r, m) for r, _, m in got] == [(r, m) for r, _, m in want]
            assert all(abs(a[1] - b[1]) < 1e-9 for a, b in zip(got, want))


def test_null_keys_form_a_group_and_match_null(spark):
    train = spark.createDataFrame(TRAIN, SCHEMA)
    chain = effects.fit_chain(train, ["hour"], [(0.0,)])
    model = {r["key"]: (r["b"], r["n"]) for r in effects.effect_rows(chain).collect() if r["effect"] == "hour"}
    mu = sum(r[2] for r in TRAIN) / len(TRAIN)
    nulls = [r[2] - mu for r in TRAIN if r[3] is None]
    assert model[None][1] == 2
    assert abs(model[None][0] - sum(nulls) / 2) < 1e-12


def test_variants_of_one_fit_equal_separate_fits(spark):
    train = spark.createDataFrame(TRAIN, SCHEMA)
    test = spark.createDataFrame(TEST, SCHEMA)
    # (1, 3) and (1, 5) share the movie lambda: the user stage branches.
    variants = [(0.0, 0.0), (1.0, 3.0), (1.0, 5.0), (4.25, 5.0)]
    together = effects.score_chain(test, effects.fit_chain(train, ["movieId", "userId"], variants))
    rows = {(r["userId"], r["movieId"]): r for r in together.collect()}
    for i, v in enumerate(variants):
        alone = effects.score_chain(test, effects.fit_chain(train, ["movieId", "userId"], [v]))
        for r in alone.collect():
            assert abs(rows[(r["userId"], r["movieId"])][f"pred_{i}"] - r["pred_0"]) < 1e-12


def test_shrinkage_zero_is_the_plain_mean_and_shrinks_towards_zero(spark):
    train = spark.createDataFrame(TRAIN, SCHEMA)
    plain = effects.effect_rows(effects.fit_chain(train, ["movieId"], [(0.0,)]))
    shrunk = effects.effect_rows(effects.fit_chain(train, ["movieId"], [(2.25,)]))
    a = {r["key"]: r["b"] for r in plain.collect() if r["effect"] == "movieId"}
    b = {r["key"]: r["b"] for r in shrunk.collect() if r["effect"] == "movieId"}
    for k in a:
        assert abs(b[k]) <= abs(a[k]) and (a[k] == 0 or (a[k] > 0) == (b[k] > 0))


def test_results_do_not_depend_on_the_broadcast_limit(spark):
    from halfstar.plans import models

    train = spark.createDataFrame(TRAIN, SCHEMA)
    test = spark.createDataFrame(TEST, SCHEMA)
    keys, lams = ["movieId", "userId", "hour"], [1.0, 2.0, 3.0]

    def run():
        chain = effects.fit_chain(train, keys, [tuple(lams)])
        scored = sorted(tuple(r) for r in effects.score_chain(test, chain).collect())
        return scored, chain

    default, _ = run()
    spark.conf.set("spark.halfstar.broadcastMaxBytes", "1")
    try:
        shuffled, chain = run()
        model = effects.effect_rows(chain)
        rows = test.withColumn("genres", F.lit(None).cast("string")).withColumn(
            "movie_age", F.lit(None).cast("double")
        ).withColumn("weekday", F.lit(None).cast("string")).withColumn("event_id", F.col("userId"))
        saved = {r["event_id"]: r["prediction"] for r in models.score_with_model(model, rows).collect()}
    finally:
        spark.conf.unset("spark.halfstar.broadcastMaxBytes")
    assert default == shuffled
    by_user = {r[0]: r[4] for r in default}
    assert all(abs(saved[u] - by_user[u]) < 1e-12 for u in by_user)


def test_model_results_do_not_depend_on_partitioning(spark, data_root):
    from halfstar.plans import models

    data_dir = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = models.model_six_shrunk(spark, data_dir).collect()[0]
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = models.model_six_shrunk(spark, data_dir).collect()[0]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a["n"] == b["n"] and a["n_missing"] == b["n_missing"]
    assert abs(a["rmse"] - b["rmse"]) < 1e-12
