"""Ratings in buckets by user meet their users' sums and effects without being shuffled."""

from __future__ import annotations

from halfstar.operators import effects
from halfstar.plans.workspace import CLEAN_SCHEMA, Workspace
from halfstar.sources.store import TableStore, _registered_name


def exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_large_user_effects_come_to_the_ratings(spark, folder):
    raw = spark.createDataFrame([(u, m, (u + m) % 10 / 2 + 0.5, 1_000_000_000 + m) for u in range(50) for m in range(u % 7 + 1)], CLEAN_SCHEMA)
    raw.write.parquet(f"{folder}/ratings.parquet")
    ratings = Workspace(spark, folder).clean()
    assert sorted(map(tuple, ratings.collect())) == sorted(map(tuple, raw.collect()))
    assert exchanges(ratings.groupBy("userId").count()) == 0
    limits = {"spark.halfstar.broadcastMaxBytes": "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    try:
        for name, value in limits.items():
            spark.conf.set(name, value)
        chain = effects.fit_chain(ratings, ["userId"], [(0.0,)])
        joined = effects.with_effects(ratings, chain)
        # At most the effects are shuffled.
        assert exchanges(joined) <= 1
        assert joined.where("n0 is null").isEmpty() and joined.count() == raw.count()
    finally:
        for name in limits:
            spark.conf.unset(name)


def test_a_null_key_keeps_its_effect_in_a_shuffle_join(spark):
    rows = spark.createDataFrame([(None, 1.0), (None, 2.0), (1, 4.0)], "userId long, rating double")
    try:
        spark.conf.set("spark.halfstar.broadcastMaxBytes", "0")
        chain = effects.fit_chain(rows, ["userId"], [(0.0,)])
        assert sorted(r["n0"] for r in effects.with_effects(rows, chain).collect()) == [1, 2, 2]
    finally:
        spark.conf.unset("spark.halfstar.broadcastMaxBytes")


def test_buckets_without_rows(spark, folder):
    store = TableStore(spark, f"{folder}/it's")
    store.write_in_buckets(spark.createDataFrame([], CLEAN_SCHEMA), "none", "userId", 2)
    assert store.read_in_buckets("none", CLEAN_SCHEMA).count() == 0
    # A later session has to register the table by itself.
    spark.sql(f"DROP TABLE {_registered_name(store.latest_paths('none')[0])}")
    assert store.read_in_buckets("none", CLEAN_SCHEMA).count() == 0
