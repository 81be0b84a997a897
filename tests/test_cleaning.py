"""Validation and de-duplication of ratings, feed events and catalogue merges."""

from __future__ import annotations

import datetime as dt

from halfstar.operators import cleaning
from halfstar.plans.ingest import merge_catalogue

SCHEMA = "userId long, movieId long, rating double, timestamp long"


def test_clean_ratings_keep_latest_then_highest(spark):
    rows = [
        (1, 10, 3.0, 100), (1, 10, 3.0, 100),  # exact repeat
        (1, 10, 4.0, 200), (1, 10, 2.0, 200),  # same time: highest wins
        (2, 10, 5.0, 50), (2, 10, 1.0, 60),  # later wins
        (3, 10, None, 10), (3, 11, 3.25, 10), (3, 12, 6.0, 10), (3, 13, 4.0, None),
        (4, 10, 0.5, 0), (4, 11, 5.0, -5),
    ]
    raw = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in cleaning.clean_ratings(raw).collect())
    assert got == [(1, 10, 4.0, 200), (2, 10, 1.0, 60), (4, 10, 0.5, 0), (4, 11, 5.0, -5)]
    _, bad = cleaning.split_valid_ratings(raw)
    assert sorted(r["movieId"] for r in bad.collect() if r["userId"] == 3) == [10, 11, 12, 13]


def test_feed_first_arrival_wins_even_if_invalid(spark):
    t0 = dt.datetime(2009, 1, 10, 12, 0, 0)
    later = t0 + dt.timedelta(minutes=2)
    rows = [
        (1, 5, 50, None, t0, t0),
        (1, 5, 50, 4.5, t0, later),  # redelivery after an invalid first arrival
        (2, 5, 51, 3.0, t0, t0),
        (2, 5, 51, 3.0, t0, later),
        (3, 5, 50, 2.0, later, later),  # a re-rating is its own event
    ]
    feed = spark.createDataFrame(
        rows, "event_id long, userId long, movieId long, rating double, rated_at timestamp_ntz, received_at timestamp_ntz"
    )
    good, bad = cleaning.dedupe_feed(feed)
    assert sorted((r["event_id"], r["rating"]) for r in good.collect()) == [(2, 3.0), (3, 2.0)]
    assert [r["event_id"] for r in bad.collect()] == [1]


def test_catalogue_merge_takes_newest_drop_and_is_idempotent(spark):
    movies = spark.createDataFrame(
        [(1, "Old (1990)", "Drama"), (2, "Kept (1991)", "Comedy")], "movieId long, title string, genres string"
    )
    drops = spark.createDataFrame(
        [
            ("d1.dat", 1, 1, "Mid (1990)", "Drama"),
            ("d2.dat", 3, 1, "New (1990)", ""),
            ("d2.dat", 1, 3, "Brand new (2009)", "Action"),
            ("d1.dat", 9, 3, "Older line (2009)", "x"),
            ("d2.dat", 2, None, "no id", "x"),
        ],
        "file string, line_no long, movieId long, title string, genres string",
    )
    once = merge_catalogue(movies, drops)
    twice = merge_catalogue(once, drops)
    want = [(1, "New (1990)", ""), (2, "Kept (1991)", "Comedy"), (3, "Brand new (2009)", "Action")]
    assert sorted(tuple(r) for r in once.collect()) == want
    assert sorted(tuple(r) for r in twice.collect()) == want
