"""Validation and de-duplication of rating rows and feed events.

The winner of several ratings of one (user, movie) pair is chosen by one
aggregate, ``max(struct(timestamp, rating))``: latest timestamp first, then the
highest rating. It is a plain grouped aggregate, so Spark combines it map-side
before the shuffle and a hot movie costs nothing extra: the group key is the
pair, not the movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.values import STAR_VALUES, is_star

PAIR = ["userId", "movieId"]


def rating_problem(rating: str = "rating", ts: str | None = "timestamp"):
    """Why a rating row is invalid, or null when it is valid."""
    r = F.col(rating)
    reason = F.when(r.isNull(), F.lit("rating is null")).when(
        ~r.isin(STAR_VALUES), F.lit("rating off the half-star scale")
    )
    if ts is not None:
        reason = reason.when(F.col(ts).isNull(), F.lit("timestamp is null"))
    return reason


def latest_per_pair(rows: DataFrame, ts: str = "timestamp", keys=PAIR) -> DataFrame:
    """One row per key: the latest timestamp wins, then the highest rating."""
    best = F.max(F.struct(F.col(ts).alias("t"), F.col("rating").alias("r"))).alias("w")
    return rows.groupBy(*keys).agg(best).select(
        *keys, F.col("w.r").alias("rating"), F.col("w.t").alias(ts)
    )


def split_valid_ratings(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason``) of a ratings table."""
    tagged = raw.withColumn("reason", rating_problem())
    valid = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    return valid, bad


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Valid rows, one per (userId, movieId): userId, movieId, rating, timestamp."""
    valid, _ = split_valid_ratings(raw)
    return latest_per_pair(valid).select("userId", "movieId", "rating", "timestamp")


def feed_problem():
    return rating_problem("rating", None)


def first_arrivals(feed: DataFrame) -> DataFrame:
    """One row per event_id: its first delivery (earliest received_at).

    One grouped aggregate keyed by event_id, so redeliveries are combined
    map-side before the shuffle. Equal received_at values are broken by the
    event's content, which makes the choice independent of row order.
    """
    first = F.min(
        F.struct(
            F.col("received_at"),
            F.col("userId"),
            F.col("movieId"),
            F.col("rating"),
            F.col("rated_at"),
        )
    ).alias("f")
    return feed.groupBy("event_id").agg(first).select(
        "event_id", "f.userId", "f.movieId", "f.rating", "f.rated_at", "f.received_at"
    )


def split_valid_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events with a star rating, the others with a ``reason``)."""
    tagged = events.withColumn("reason", feed_problem())
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull())
    return good, bad


def dedupe_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(feed events, quarantined events).

    Deliveries of one event_id collapse to the first arrival; if that arrival
    has no rating on the star scale the event is set aside, even when a later
    redelivery carries a valid one.
    """
    return split_valid_events(first_arrivals(feed))
