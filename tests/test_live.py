"""The live model against its restatement in SQL, in one batch and in several with redeliveries and restarts."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from halfstar.plans.workspace import Workspace
from halfstar.sources.store import TableStore
from halfstar.streaming import feed, live
from helpers import bag_difference, duck_rows, rows_of


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_live_scores_equal_their_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    assert bag_difference(rows_of(live.stream_live_effects(spark, folder)), duck_rows(folder, live.STREAM_LIVE_EFFECTS_SQL)) is None


def test_several_files_and_restarts_score_as_one(spark, data_root, folder, monkeypatch):
    monkeypatch.setattr(feed, "GATHER_EVERY", 2)
    source = f"{data_root}/sf0.001"
    shutil.copy(f"{source}/ratings.parquet", folder)
    rows = Workspace(spark, source).raw("rating_feed")
    cuts = ["2009-01-01", "2009-01-09 05:00:00", "2009-01-10", "2009-01-11 12:00:00", "2009-01-12", "2009-02-01"]
    for i, (since, until) in enumerate(zip(cuts, cuts[1:])):
        part = rows.where(f"received_at >= timestamp_ntz'{since}' and received_at < timestamp_ntz'{until}'")
        part.coalesce(1).write.parquet(f"{folder}/rating_feed{i or ''}.parquet")
        got = rows_of(live.stream_live_effects(spark, folder))
    assert bag_difference(got, duck_rows(source, live.STREAM_LIVE_EFFECTS_SQL)) is None
    store = TableStore.for_streams(spark, folder)
    assert store.exists("live_sums_gathered")
    # A file that holds nothing new changes nothing.
    rows.where(F.col("received_at") < F.lit("2009-01-09").cast("timestamp_ntz")).coalesce(1).write.parquet(f"{folder}/rating_feed9.parquet")
    assert bag_difference(rows_of(live.stream_live_effects(spark, folder)), got) is None
