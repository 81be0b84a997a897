"""Data-quality report: how many input rows each ingest job set aside, and why.

The ingest jobs never drop a row silently; every invalid rating, drop line,
catalogue line or feed event lands in a quarantine table with a reason. This
job counts those tables per (source, reason) and relates each count to the
rows of its input, so a team can watch the health of every drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.plans import ingest
from halfstar.plans.workspace import Workspace

# SQL restatement for DuckDB over the input tables. The reasons follow the
# same order of checks as the jobs: the first failing check names the row.
QUARANTINE_SUMMARY_SQL = f"""WITH
rating_reasons AS (
  SELECT 'ratings' AS source,
         CASE WHEN rating IS NULL THEN 'rating is null'
              WHEN rating NOT IN {ingest.STARS_SQL} THEN 'rating off the half-star scale'
              WHEN "timestamp" IS NULL THEN 'timestamp is null' END AS reason
  FROM ratings),
line_body AS (
  SELECT regexp_replace(line, '\\r$', '') AS body FROM rating_lines),
line_fields AS (
  SELECT body, string_split(body, '::') AS f FROM line_body),
line_parts AS (
  SELECT body, len(f) AS nf,
         regexp_replace(f[1], '^\\s+|\\s+$', '', 'g') AS u,
         regexp_replace(f[2], '^\\s+|\\s+$', '', 'g') AS m,
         regexp_replace(f[3], '^\\s+|\\s+$', '', 'g') AS r,
         regexp_replace(f[4], '^\\s+|\\s+$', '', 'g') AS t
  FROM line_fields),
line_typed AS (
  SELECT body, nf,
         CASE WHEN regexp_full_match(u, '[+-]?[0-9]+') THEN TRY_CAST(u AS BIGINT) END AS uid,
         CASE WHEN regexp_full_match(m, '[+-]?[0-9]+') THEN TRY_CAST(m AS BIGINT) END AS mid,
         CASE WHEN regexp_full_match(r, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(r AS DOUBLE) END AS rv,
         CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS ts
  FROM line_parts),
line_reasons AS (
  SELECT 'rating_lines' AS source,
         CASE WHEN length(regexp_replace(body, '^\\s+|\\s+$', '', 'g')) = 0 THEN 'empty line'
              WHEN nf <> 4 THEN 'not four fields'
              WHEN uid IS NULL THEN 'userId is not an integer'
              WHEN mid IS NULL THEN 'movieId is not an integer'
              WHEN rv IS NULL THEN 'rating is not a number'
              WHEN rv NOT IN {ingest.STARS_SQL} THEN 'rating off the half-star scale'
              WHEN ts IS NULL THEN 'timestamp is not epoch seconds' END AS reason
  FROM line_typed),
movie_body AS (
  SELECT regexp_replace(line, '\\r$', '') AS body FROM movie_lines),
movie_reasons AS (
  SELECT 'movie_lines' AS source,
         CASE WHEN body <> '' AND NOT coalesce(regexp_full_match(
                   trim(CASE WHEN strpos(body, '::') > 0 THEN substr(body, 1, strpos(body, '::') - 1) ELSE body END, ' \\t'),
                   '[+-]?[0-9]+'), false)
              THEN 'movieId is not an integer' END AS reason
  FROM movie_body),
first_events AS (
  SELECT rating FROM (
    SELECT rating, row_number() OVER (PARTITION BY event_id ORDER BY received_at, userId, movieId, rating, rated_at) AS rn
    FROM rating_feed) WHERE rn = 1),
feed_reasons AS (
  SELECT 'rating_feed' AS source,
         CASE WHEN rating IS NULL THEN 'rating is null'
              WHEN rating NOT IN {ingest.STARS_SQL} THEN 'rating off the half-star scale' END AS reason
  FROM first_events),
all_reasons AS (
  SELECT 'ratings' AS source, reason, (SELECT count(*) FROM ratings) AS input_rows FROM rating_reasons
  UNION ALL SELECT source, reason, (SELECT count(*) FROM rating_lines) FROM line_reasons
  UNION ALL SELECT source, reason, (SELECT count(*) FROM movie_lines) FROM movie_reasons
  UNION ALL SELECT source, reason, (SELECT count(*) FROM rating_feed) FROM feed_reasons)
SELECT source, reason, count(*) AS n, count(*) / max(input_rows) AS share
FROM all_reasons WHERE reason IS NOT NULL GROUP BY source, reason"""

SOURCES = ("ratings", "rating_lines", "movie_lines", "rating_feed")


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """source, reason, n (rows set aside) and share (n over the source's input rows).

    Builds any quarantine the ingest jobs have not written yet, then counts
    all four in one aggregate; the input row counts come from one more
    aggregate over the four input tables.
    """
    ws = Workspace(spark, data_dir)
    ws.clean()
    ws.feed_events()
    ingest.ingest_ratings(spark, data_dir)
    ingest.ingest_movies(spark, data_dir)
    quarantines = {
        "ratings": ws.quarantine("ratings_quarantine"),
        "rating_lines": ingest.drop_quarantine(ws),
        "movie_lines": ws.quarantine("drop_movies_quarantine"),
        "rating_feed": ws.quarantine("feed_quarantine"),
    }
    reasons = None
    inputs = None
    for source in SOURCES:
        part = quarantines[source].select(F.lit(source).alias("source"), "reason")
        reasons = part if reasons is None else reasons.unionByName(part)
        rows = ws.raw(source).select(F.lit(source).alias("source"))
        inputs = rows if inputs is None else inputs.unionByName(rows)
    counts = reasons.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n"))
    totals = inputs.groupBy("source").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        counts.join(F.broadcast(totals), "source")
        .select("source", "reason", "n", (F.col("n") / F.col("_rows")).alias("share"))
        .orderBy("source", F.desc("n"), "reason")
    )
