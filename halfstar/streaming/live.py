"""The live model: movie and user effects that learn from every feed event and score the next ones.

An effect is a sum of deviations over a number of ratings. Both start from the clean ratings; a batch of the feed adds
what its events tell. An event's own effects are the sums left by all events received before it, which are earlier batches'
sums plus the earlier part of its own batch, so a batch is scored with grouped sums and not event by event. Each batch writes
the sums it adds as a part of its own: a replayed batch replaces them, and reads those of earlier batches only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.operators import cleaning
from halfstar.operators.history import with_earlier_sums
from halfstar.plans.ingest import CLEAN_CTE, FEED_CTE
from halfstar.plans.models import SIX_LAMBDA
from halfstar.plans.workspace import Workspace
from halfstar.session import materialize, sized
from halfstar.sources import tables
from halfstar.sources.store import TableStore
from halfstar.streaming import feed

# Microseconds of feed whose sums are added up together first.
SPAN = 60_000_000

SUMS_SCHEMA = "effect string, id long, total double, n long"
PREDICTION_SCHEMA = "event_id long, userId long, movieId long, rating double, b_i double, b_u double, prediction double"

STREAM_LIVE_EFFECTS_SQL = f"""WITH {CLEAN_CTE}, {FEED_CTE},
mu AS (SELECT avg(rating) AS mu FROM clean),
of_movie AS (SELECT movieId, sum(rating - mu) AS s, count(*) AS n FROM clean, mu GROUP BY movieId),
of_user AS (SELECT userId, sum(rating - mu - s / (n + 4.75)) AS s, count(*) AS n FROM clean JOIN of_movie USING (movieId), mu GROUP BY userId),
by_movie AS (
  SELECT event_id, f.userId, f.movieId, rating, received_at, mu,
         (coalesce(s, 0) + coalesce(sum(rating - mu) OVER earlier, 0)) / (coalesce(n, 0) + count(*) OVER earlier + 4.75) AS b_i
  FROM feed f LEFT JOIN of_movie m ON f.movieId = m.movieId, mu
  WINDOW earlier AS (PARTITION BY f.movieId ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)),
by_user AS (
  SELECT event_id, f.userId, movieId, rating, mu, b_i,
         (coalesce(s, 0) + coalesce(sum(rating - mu - b_i) OVER earlier, 0)) / (coalesce(n, 0) + count(*) OVER earlier + 4.75) AS b_u
  FROM by_movie f LEFT JOIN of_user u ON f.userId = u.userId
  WINDOW earlier AS (PARTITION BY f.userId ORDER BY received_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT event_id, userId, movieId, rating, b_i, b_u, mu + b_i + b_u AS prediction FROM by_user"""


def _effect(total: Column, n: Column) -> Column:
    return total / (n + F.lit(SIX_LAMBDA))


def _sums(rows: DataFrame, effect: str, key: str, deviation: Column) -> DataFrame:
    return rows.groupBy(F.lit(effect).alias("effect"), F.col(key).alias("id")).agg(F.sum(deviation).alias("total"), F.count("*").alias("n"))


def starting_sums(clean: DataFrame) -> DataFrame:
    """(effect, id, total, n) of the clean ratings: per movie, then per user on what the movie effects leave, and the overall mean."""
    mean = clean.agg(F.lit("mean").alias("effect"), F.lit(None).cast("long").alias("id"), F.avg("rating").alias("total"), F.count("*").alias("n"))
    mu = F.lit(mean.first()["total"]).cast("double")
    movies = sized(_sums(clean, "movie", "movieId", F.col("rating") - mu))
    effects = movies.for_join().select(F.col("id").alias("movieId"), _effect(F.col("total"), F.col("n")).alias("b_i"))
    users = _sums(clean.join(effects, "movieId"), "user", "userId", F.col("rating") - mu - F.col("b_i"))
    return mean.unionByName(movies.df).unionByName(users)


def _with_effect(events: DataFrame, known: DataFrame, effect: str, key: str, deviation: Column, name: str) -> DataFrame:
    """Events with the effect ``name`` of their ``key``: from the ``known`` sums and the events received before them."""
    ids = sized(events.select(F.col(key).alias("id")).distinct())
    before = known.where(F.col("effect") == effect).join(ids.for_join(), "id", "left_semi").groupBy("id").agg(F.sum("total").alias("known_total"), F.sum("n").alias("known_n"))
    rows = with_earlier_sums(events, key, "received", SPAN, {"total": deviation, "n": F.lit(1)})
    rows = rows.join(sized(before.withColumnRenamed("id", key)).for_join(), key, "left")
    both = lambda column: F.col(column) + F.coalesce(f"known_{column}", F.lit(0))
    return rows.select(*events.columns, _effect(both("total"), both("n")).alias(name))


def scored_live(events: DataFrame, known: DataFrame, mu: float) -> DataFrame:
    """Events with b_i, b_u and prediction, each learned from the ``known`` sums and from all events received strictly earlier."""
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', received_at)")
    rows = events.select("event_id", "userId", "movieId", "rating", micros.alias("received"))
    left = F.col("rating") - F.lit(mu)
    by_movie = materialize(_with_effect(rows, known, "movie", "movieId", left, "b_i"))
    scored = _with_effect(by_movie, known, "user", "userId", left - F.col("b_i"), "b_u")
    return scored.drop("received").withColumn("prediction", F.lit(mu) + F.col("b_i") + F.col("b_u"))


def stream_live_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feed event as it arrives with effects that have learned from every event before it; written.

    Feed files come in the order in which their events were received. The starting sums are saved with the stream, so a restart
    goes on from the same ones even if the clean ratings have changed. Events with invalid ratings are quarantined.
    """
    store = TableStore.for_streams(spark, data_dir)
    start = store.read_or_build("live_start", lambda: starting_sums(Workspace(spark, data_dir).clean()))
    mu = start.where("effect = 'mean'").first()["total"]
    if mu is None:
        raise ValueError("there are no clean ratings to start from")

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = cleaning.split_valid_events(feed.new_events(store, "live_events", batch, batch_id))
        store.write(bad, "live_quarantine", feed.batch_part(batch_id))
        known, (paths, single) = start, feed.earlier_parts(store, "live_sums", batch_id)
        if paths:
            added = spark.read.schema(SUMS_SCHEMA).parquet(*paths)
            if single >= feed.GATHER_EVERY:
                added = added.groupBy("effect", "id").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
                added = spark.read.schema(SUMS_SCHEMA).parquet(store.write(added, "live_sums_gathered", feed.batch_part(batch_id - 1)))
            known = start.unionByName(added)
        target = store.write(scored_live(good, known, mu), "live_predictions", feed.batch_part(batch_id))
        scored = spark.read.schema(PREDICTION_SCHEMA).parquet(target)
        left = F.col("rating") - F.lit(mu)
        sums = _sums(scored, "movie", "movieId", left).unionByName(_sums(scored, "user", "userId", left - F.col("b_i")))
        store.write(sums, "live_sums", feed.batch_part(batch_id))

    feed.run_batches(tables.rating_feed_stream(spark, data_dir), store, "live_effects", handle)
    if not store.exists("live_predictions"):
        return spark.createDataFrame([], PREDICTION_SCHEMA)
    return store.read("live_predictions", PREDICTION_SCHEMA)
