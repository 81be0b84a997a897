"""Structured Streaming jobs over the live rating feed.

Both jobs read the feed folder as a file stream and hand each micro-batch to
``foreachBatch``, where redeliveries are removed exactly:

* inside the micro-batch, every event_id collapses to its first arrival
  (earliest received_at) with one grouped aggregate;
* across micro-batches, the batch's event_ids are looked up in the log of all
  earlier batches, and those found are dropped. However late a redelivery
  comes, it is recognized. The log's ids are gathered into one part every
  ``GATHER_EVERY`` batches, so that a long-running job reads few parts.

Each batch's outputs are written as a snapshot part named by the batch id, so
a batch replayed after a failure replaces its earlier attempt instead of
adding rows twice, and it compares itself only with strictly earlier batches.
Offsets, logs and results live in a folder of the shared store that depends on the job
and the data folder alone, so a stopped job resumes where it left off, also after
new files have arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.calendar import epoch_seconds_of_ntz
from halfstar.operators import cleaning
from halfstar.plans.ingest import CLEAN_CTE, FEED_CTE
from halfstar.plans.models import SCORE_FEED_SQL, score_events, six_effect_model
from halfstar.plans.workspace import Workspace
from halfstar.session import materialize, sized
from halfstar.sources import tables
from halfstar.sources.merged import SCHEMA, merged_ratings
from halfstar.sources.store import TableStore, part_name

GATHER_EVERY = 50

# SQL restatements of the final tables after the whole stream, for DuckDB
# over the input tables: streamed scoring ends where batch scoring does, and
# the merged ratings are the latest row per pair over clean rows and events.
STREAM_SCORE_FEED_SQL = SCORE_FEED_SQL

STREAM_UPSERT_RATINGS_SQL = f"""WITH {CLEAN_CTE}, {FEED_CTE},
both_rows AS (
  SELECT userId, movieId, rating, "timestamp" FROM clean
  UNION ALL
  SELECT userId, movieId, rating, CAST(floor(epoch_us(rated_at) / 1000000.0) AS BIGINT) FROM feed)
SELECT userId, movieId, rating, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY "timestamp" DESC, rating DESC) AS rn
  FROM both_rows) WHERE rn = 1"""

PREDICTION_SCHEMA = "event_id long, userId long, movieId long, rating double, prediction double, missing boolean"


def batch_part(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def earlier_parts(store: TableStore, log: str, batch_id: int) -> tuple[list[str], int]:
    """Where the parts that all batches before ``batch_id`` wrote to ``log`` lie, and how many of these parts are not gathered yet."""
    here = part_name(batch_part(batch_id))
    gathered = store.latest_paths(f"{log}_gathered", lambda part: part < here)[-1:]
    since = gathered[0].rstrip("/").split("/")[-2] if gathered else ""
    single = store.latest_paths(log, lambda part: since < part < here)
    return gathered + single, len(single)


def new_events(store: TableStore, log: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """First arrivals in ``batch`` that no earlier batch recorded; recorded in ``log`` and returned.

    The returned frame is read back from the written log part, so the batch's
    source files are scanned once for all outputs of the batch.
    """
    first = materialize(cleaning.first_arrivals(batch))
    paths, single = earlier_parts(store, log, batch_id)
    if paths:
        earlier = store.spark.read.schema("event_id long").parquet(*paths)
        if single >= GATHER_EVERY:
            # Named for the last batch it holds, so that a replay of this one finds it as well.
            store.write(earlier, f"{log}_gathered", batch_part(batch_id - 1))
        ids = sized(first.select("event_id")).for_join()
        first = first.join(earlier.join(ids, "event_id", "left_semi").distinct(), "event_id", "left_anti")
    target = store.write(first, log, batch_part(batch_id))
    return store.spark.read.schema(first.schema).parquet(target)


def run_batches(stream: DataFrame, store: TableStore, name: str, handle) -> None:
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", store.path(f"_streams/{name}"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each feed event once with the saved six-effect model; invalid events quarantined."""
    ws, store = Workspace(spark, data_dir), TableStore.for_streams(spark, data_dir)
    model = six_effect_model(spark, data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = new_events(store, "score_events", batch, batch_id)
        good, bad = cleaning.split_valid_events(events)
        store.write(bad, "feed_quarantine", batch_part(batch_id))
        store.write(score_events(ws, good, model), "feed_predictions", batch_part(batch_id))

    run_batches(tables.rating_feed_stream(spark, data_dir), store, "score_feed", handle)
    if not store.exists("feed_predictions"):
        return spark.createDataFrame([], PREDICTION_SCHEMA)
    return store.read("feed_predictions", PREDICTION_SCHEMA)


def stream_upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings with the streamed feed events merged in, latest rating per pair winning; written.

    Each batch writes its events as rating rows (one latest row per pair). When all
    new events are in, the batches that the merged table doesn't hold yet are merged into the
    buckets that they touch. The result does not depend on arrival order or replays.
    """
    ws, store = Workspace(spark, data_dir), TableStore.for_streams(spark, data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        events = new_events(store, "upsert_events", batch, batch_id)
        good, _ = cleaning.split_valid_events(events)
        rows = good.select("userId", "movieId", "rating", epoch_seconds_of_ntz("rated_at").alias("timestamp"))
        store.write(cleaning.latest_per_pair(rows), "rating_updates", batch_part(batch_id))

    run_batches(tables.rating_feed_stream(spark, data_dir), store, "upsert_ratings", handle)
    rows_of = lambda batches: spark.read.schema(SCHEMA).parquet(*batches)
    return merged_ratings(ws.store, "ratings_with_feed", ws.clean, store.latest_paths("rating_updates"), rows_of)
