"""Daily refresh of the shrunken movie effects from the clean ratings and the feed.

For a day d the rating rows are the clean ratings plus the feed events rated
before the end of d, one latest row per (user, movie). Instead of rebuilding
that table per day, the job works with differences:

* base sums per movie and overall come from one aggregate over the clean rows;
* only (user, movie) pairs touched by the feed can change, and a pair's
  winner only changes on the days it has events. On each such day the change
  of the sums is the new winner (running best feed row against the pair's
  clean row, found by one join of the feed pairs with the clean rows) minus
  the winner before that day;
* mu_d and b_i(d) = (R_d(m) - n_d(m) mu_d) / (n_d(m) + lambda) follow from the
  base sums plus the changes summed over the days up to d.

The work is proportional to the feed events, not to the clean table and not
to pairs times days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from halfstar.functions.calendar import epoch_seconds_of_ntz
from halfstar.plans.ingest import CLEAN_CTE, FEED_CTE
from halfstar.plans.workspace import Workspace

DAILY_LAMBDA = 4.75

# SQL restatement for DuckDB over the input tables: the rows of every feed day
# rebuilt in full (clean rows plus events rated up to that day, latest per pair).
DAILY_MOVIE_EFFECTS_SQL = f"""WITH {CLEAN_CTE}, {FEED_CTE},
fr AS (SELECT userId, movieId, rating, CAST(floor(epoch_us(rated_at) / 1000000.0) AS BIGINT) AS "timestamp",
              CAST(rated_at AS DATE) AS day FROM feed),
days AS (SELECT DISTINCT day FROM fr),
rows_d AS (
  SELECT d.day, c.userId, c.movieId, c.rating, c."timestamp" FROM days d CROSS JOIN clean c
  UNION ALL
  SELECT d.day, f.userId, f.movieId, f.rating, f."timestamp" FROM days d JOIN fr f ON f.day <= d.day),
win AS (
  SELECT day, movieId, rating FROM (
    SELECT *, row_number() OVER (PARTITION BY day, userId, movieId ORDER BY "timestamp" DESC, rating DESC) AS rn
    FROM rows_d) WHERE rn = 1),
mus AS (SELECT day, avg(rating) AS mu FROM win GROUP BY day),
rated AS (SELECT DISTINCT day, movieId FROM fr)
SELECT r.day, r.movieId, m.mu, sum(w.rating - m.mu) / (count(*) + {DAILY_LAMBDA}) AS b_i, count(*) AS n_i
FROM rated r JOIN mus m ON m.day = r.day JOIN win w ON w.day = r.day AND w.movieId = r.movieId
GROUP BY r.day, r.movieId, m.mu"""


def daily_effects(clean: DataFrame, events: DataFrame, lam: float = DAILY_LAMBDA) -> DataFrame:
    """day, movieId, mu, b_i, n_i for every (UTC day of rated_at, movie with an event that day)."""
    ev = events.select(
        "userId", "movieId", "rating",
        epoch_seconds_of_ntz("rated_at").alias("timestamp"),
        F.to_date("rated_at").alias("day"),
    )
    # Per pair and day: the best feed event of that day (latest timestamp, then highest rating).
    per_day = ev.groupBy("userId", "movieId", "day").agg(F.max(F.struct("timestamp", "rating")).alias("w"))
    pairs = per_day.select("userId", "movieId").distinct()
    base_rows = clean.join(pairs, ["userId", "movieId"], "left_semi").select(
        "userId", "movieId", F.struct("timestamp", "rating").alias("b")
    )
    # The pair's winner only changes on its own event days: the running best
    # feed row up to that day against the clean row, before and after the day.
    by_pair = Window.partitionBy("userId", "movieId").orderBy("day")
    steps = (
        per_day.withColumn("run", F.max("w").over(by_pair.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("prev", F.lag("run").over(by_pair))
        .join(base_rows, ["userId", "movieId"], "left")
    )
    now = F.greatest(F.col("run"), F.col("b"))
    before = F.greatest(F.col("prev"), F.col("b"))
    delta = steps.select(
        "day", "movieId",
        (now["rating"] - F.coalesce(before["rating"], F.lit(0.0))).alias("dr"),
        F.when(before.isNull(), 1).otherwise(0).alias("dn"),
    )
    # Changes per (day, movie) summed over days so far; a movie's rows are its
    # event days only, so even the hottest movie is a handful of rows here.
    per_movie = delta.groupBy("day", "movieId").agg(F.sum("dr").alias("dr"), F.sum("dn").alias("dn"))
    upto = Window.partitionBy("movieId").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    movie_so_far = per_movie.select(
        "day", "movieId", F.sum("dr").over(upto).alias("dr"), F.sum("dn").over(upto).alias("dn")
    )
    # The same for all movies together: one row per feed day.
    per_all = delta.groupBy("day").agg(F.sum("dr").alias("dr"), F.sum("dn").alias("dn"))
    all_upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    all_so_far = per_all.select(
        "day", F.sum("dr").over(all_upto).alias("dr_all"), F.sum("dn").over(all_upto).alias("dn_all")
    )
    base = clean.agg(F.sum("rating").alias("r0"), F.count(F.lit(1)).alias("n0"))
    base_movie = clean.groupBy("movieId").agg(F.sum("rating").alias("rm"), F.count(F.lit(1)).alias("nm"))
    out = (
        movie_so_far.join(base_movie, "movieId", "left")
        .join(F.broadcast(all_so_far), "day")
        .crossJoin(F.broadcast(base))
        .select(
            "day", "movieId",
            ((F.col("r0") + F.col("dr_all")) / (F.col("n0") + F.col("dn_all"))).alias("mu"),
            (F.coalesce("rm", F.lit(0.0)) + F.col("dr")).alias("r"),
            (F.coalesce("nm", F.lit(0)) + F.col("dn")).cast("long").alias("n_i"),
        )
    )
    return out.select(
        "day", "movieId", "mu",
        ((F.col("r") - F.col("n_i") * F.col("mu")) / (F.col("n_i") + F.lit(lam))).alias("b_i"),
        "n_i",
    )


def daily_movie_effects(spark: SparkSession, data_dir: str, days: list | None = None) -> DataFrame:
    """Per feed day, the shrunken movie effects of the movies rated that day; one table part per day.

    ``days`` limits the refresh to those days; each refreshed day is written
    as a new snapshot of its own part, so rerunning a day replaces only it.
    """
    ws = Workspace(spark, data_dir)
    result = daily_effects(ws.clean(), ws.feed_events())
    if days != []:
        wanted = result if days is None else result.where(F.col("day").isin(days))
        # A day has no more rows than there are movies, so a task can write it; each day then reads its own folder.
        ws.store.write(wanted.repartition("day"), "daily_movie_effects_run", partition_by=["day"])
        done = ws.store.read("daily_movie_effects_run", result.schema).select(result.columns)
        for d in days or sorted(r["day"] for r in done.select("day").distinct().collect()):
            ws.store.write(done.where(F.col("day") == F.lit(d)), "daily_movie_effects", str(d))
    return ws.store.read("daily_movie_effects") if ws.store.exists("daily_movie_effects") else result
