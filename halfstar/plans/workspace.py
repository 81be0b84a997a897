"""The inputs and shared intermediate tables of all jobs over one data folder.

Tables that many jobs read (clean ratings, feed events, the catalogue after
its drops, the validation split) are written once to the shared folder as
snapshots and read back, so later jobs start from a compact, column-pruned
Parquet scan instead of recomputing the cleaning and de-duplication.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.calendar import epoch_seconds_of_ntz
from halfstar.operators import cleaning
from halfstar.operators.features import enrich, with_features
from halfstar.session import materialize, size_in_bytes
from halfstar.sources import tables
from halfstar.sources.store import TableStore

CLEAN_SCHEMA = "userId long, movieId long, rating double, timestamp long"

# Clean ratings in a bucket: one task reads it.
ROWS_PER_BUCKET = 500_000
LEAST_BUCKETS = 8


class Workspace:
    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.store = TableStore.for_data(spark, data_dir)

    # -- raw inputs -----------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name)

    @cached_property
    def movie_bytes(self) -> int:
        return size_in_bytes(self.movies())

    @cached_property
    def rating_buckets(self) -> int:
        return max(LEAST_BUCKETS, math.ceil(self.raw("ratings").count() / ROWS_PER_BUCKET))

    def movies(self) -> DataFrame:
        return self.raw("movies")

    # -- shared tables ----------------------------------------------------------
    def clean(self) -> DataFrame:
        """Valid, de-duplicated ratings (written with its quarantine)."""
        if not self.store.exists("clean_ratings"):
            valid, bad = cleaning.split_valid_ratings(self.raw("ratings"))
            self.store.write(bad, "ratings_quarantine")
            # A user's ratings lie in one bucket, so that later jobs sum them up, and look up the user's effect, where they lie.
            buckets = self.rating_buckets
            self.store.write_in_buckets(cleaning.latest_per_pair(valid.repartition(buckets, "userId")), "clean_ratings", "userId", buckets)
        return self.store.read_in_buckets("clean_ratings", CLEAN_SCHEMA).select("userId", "movieId", "rating", "timestamp")

    def feed_events(self) -> DataFrame:
        """Feed events: first arrival per event_id, valid ratings only (quarantine written)."""
        if not self.store.exists("feed_events"):
            good, bad = cleaning.split_valid_events(materialize(cleaning.first_arrivals(self.raw("rating_feed"))))
            self.store.write(bad, "feed_quarantine")
            self.store.write(good, "feed_events")
        return self.store.read("feed_events").select(
            "event_id", "userId", "movieId", "rating", "rated_at", "received_at"
        )

    def enriched(self) -> DataFrame:
        return enrich(self.clean(), self.movies(), self.movie_bytes)

    def featured(self) -> DataFrame:
        """Enriched clean rows with rating_year, hour, weekday, movie_year, movie_age."""
        return with_features(self.enriched())

    def feed_featured(self) -> DataFrame:
        """Feed events as rating rows (timestamp from rated_at, UTC) with all features."""
        events = self.feed_events().withColumn("timestamp", epoch_seconds_of_ntz("rated_at"))
        return with_features(enrich(events, self.movies(), self.movie_bytes))

    def quarantine(self, name: str) -> DataFrame:
        return self.store.read(name)

