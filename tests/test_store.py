"""Stored tables are built again when their own inputs change, and only then."""

from __future__ import annotations

import shutil

from pyspark.sql import functions as F

from halfstar.plans import ingest, models
from halfstar.plans.workspace import Workspace
from halfstar.sources.store import TableStore


def test_a_new_feed_file_rebuilds_only_what_reads_the_feed(spark, data_root, folder, monkeypatch):
    for table in ("ratings", "movies", "rating_feed", "rating_lines", "movie_lines"):
        shutil.copy(f"{data_root}/sf0.001/{table}.parquet", folder)
    written: list[str] = []
    write = TableStore.write
    monkeypatch.setattr(TableStore, "write", lambda self, df, name, *args, **more: (written.append(name), write(self, df, name, *args, **more))[1])

    def run() -> tuple[set[str], int]:
        written.clear()
        models.score_feed(spark, folder)
        ingest.append_rating_drop(spark, folder)
        return set(written), ingest.dedupe_feed(spark, folder).count()

    tables, events = run()
    assert {"clean_ratings", "six_effect_model", "feed_events", "feed_predictions", "ratings_with_drops"} <= tables
    assert run() == (set(), events)
    late = spark.createDataFrame([(-1, 1, 1, 4.0)], "event_id long, userId long, movieId long, rating double")
    late.selectExpr("*", "timestamp_ntz'2009-02-01' as rated_at", "timestamp_ntz'2009-02-01' as received_at").write.parquet(f"{folder}/rating_feed_late.parquet")
    assert run() == ({"feed_events", "feed_quarantine", "feed_predictions"}, events + 1)


def test_clean_ratings_of_a_user_are_stored_in_one_file(spark, folder):
    rows = [(user, movie, 4.0, 100) for user in range(20) for movie in range(30)]
    spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long").write.parquet(f"{folder}/ratings.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        clean = Workspace(spark, folder).clean()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    placed = clean.withColumn("file", F.input_file_name())
    assert placed.select("file").distinct().count() > 1
    assert placed.select("userId", "file").distinct().count() == 20
    assert clean.count() == len(rows)
