"""Ingest jobs: clean ratings, feed de-duplication, raw text drops, catalogue and rating upserts.

Each job takes ``(spark, data_dir)``, writes the tables it is responsible for
into the shared folder, and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.plans.workspace import Workspace
from halfstar.sources import lines
from halfstar.sources.merged import merged_ratings

# Shared pieces of the SQL statements that restate the jobs for DuckDB over
# the input tables: the valid star values and the clean ratings.
STARS_SQL = "(0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)"

CLEAN_CTE = f"""clean AS (
  SELECT userId, movieId, rating, "timestamp" FROM (
    SELECT userId, movieId, rating, "timestamp",
           row_number() OVER (PARTITION BY userId, movieId
                              ORDER BY "timestamp" DESC, rating DESC) AS rn
    FROM ratings WHERE rating IN {STARS_SQL} AND "timestamp" IS NOT NULL)
  WHERE rn = 1)"""

ENRICHED_CTE = CLEAN_CTE + """,
enriched AS (
  SELECT c.userId, c.movieId, c.rating, c."timestamp", m.title, m.genres
  FROM clean c LEFT JOIN movies m ON c.movieId = m.movieId)"""

FEED_CTE = f"""feed AS (
  SELECT event_id, userId, movieId, rating, rated_at, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at, userId, movieId, rating, rated_at) AS rn
    FROM rating_feed) WHERE rn = 1 AND rating IN {STARS_SQL})"""

DROP_ROWS_CTE = f"""drop_parts AS (
  SELECT file, line_no, string_split(regexp_replace(line, '\\r$', ''), '::') AS f FROM rating_lines),
drop_fields AS (
  SELECT file, line_no, len(f) AS nf,
         regexp_replace(f[1], '^\\s+|\\s+$', '', 'g') AS u,
         regexp_replace(f[2], '^\\s+|\\s+$', '', 'g') AS m,
         regexp_replace(f[3], '^\\s+|\\s+$', '', 'g') AS r,
         regexp_replace(f[4], '^\\s+|\\s+$', '', 'g') AS t
  FROM drop_parts),
drops AS (
  SELECT file, line_no, TRY_CAST(u AS BIGINT) AS userId, TRY_CAST(m AS BIGINT) AS movieId,
         TRY_CAST(r AS DOUBLE) AS rating, TRY_CAST(t AS BIGINT) AS "timestamp"
  FROM drop_fields
  WHERE nf = 4 AND regexp_full_match(u, '[+-]?[0-9]+') AND regexp_full_match(m, '[+-]?[0-9]+')
    AND regexp_full_match(r, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') AND regexp_full_match(t, '[+-]?[0-9]+')
    AND TRY_CAST(u AS BIGINT) IS NOT NULL AND TRY_CAST(m AS BIGINT) IS NOT NULL
    AND TRY_CAST(t AS BIGINT) IS NOT NULL AND TRY_CAST(r AS DOUBLE) IN {STARS_SQL})"""

CLEAN_RATINGS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

ENRICH_RATINGS_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"

DEDUPE_FEED_SQL = f"WITH {FEED_CTE} SELECT * FROM feed"

INGEST_RATINGS_SQL = f"WITH {DROP_ROWS_CTE} SELECT * FROM drops"

COVERED_SEMI_SQL = f"""WITH {CLEAN_CTE}, {DROP_ROWS_CTE}
SELECT * FROM drops d
WHERE d.movieId IN (SELECT movieId FROM clean) AND d.userId IN (SELECT userId FROM clean)"""

UNCOVERED_ANTI_SQL = f"""WITH {CLEAN_CTE}, {DROP_ROWS_CTE}
SELECT * FROM drops d
WHERE d.movieId NOT IN (SELECT movieId FROM clean) OR d.userId NOT IN (SELECT userId FROM clean)"""

HOLDOUT_TRAIN_SQL = f"""WITH {CLEAN_CTE}, {DROP_ROWS_CTE}
SELECT userId, movieId, rating, "timestamp" FROM clean
UNION ALL
SELECT userId, movieId, rating, "timestamp" FROM drops d
WHERE d.movieId NOT IN (SELECT movieId FROM clean) OR d.userId NOT IN (SELECT userId FROM clean)"""

APPEND_RATING_DROP_SQL = f"""WITH {CLEAN_CTE}, {DROP_ROWS_CTE},
both_rows AS (SELECT userId, movieId, rating, "timestamp" FROM clean
              UNION ALL SELECT userId, movieId, rating, "timestamp" FROM drops)
SELECT userId, movieId, rating, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY "timestamp" DESC, rating DESC) AS rn
  FROM both_rows) WHERE rn = 1"""

MOVIE_PARTS_CTE = """movie_body AS (
  SELECT file, line_no, regexp_replace(line, '\\r$', '') AS body FROM movie_lines),
movie_split AS (
  SELECT file, line_no, body,
         strpos(body, '::') AS p1 FROM movie_body WHERE body <> ''),
movie_split2 AS (
  SELECT file, line_no, body, p1,
         CASE WHEN p1 > 0 THEN strpos(substr(body, p1 + 2), '::') ELSE 0 END AS p2 FROM movie_split),
movie_rows AS (
  SELECT file, line_no,
         CASE WHEN p1 > 0 THEN substr(body, 1, p1 - 1) ELSE body END AS id_text,
         CASE WHEN p1 = 0 THEN ''
              WHEN p2 > 0 THEN substr(body, p1 + 2, p2 - 1)
              ELSE substr(body, p1 + 2) END AS title,
         CASE WHEN p1 > 0 AND p2 > 0 THEN substr(body, p1 + 2 + p2 + 1) ELSE '' END AS genres
  FROM movie_split2),
parsed_movies AS (
  SELECT file, line_no,
         CASE WHEN regexp_full_match(trim(id_text, ' \\t'), '[+-]?[0-9]+') THEN TRY_CAST(trim(id_text, ' \\t') AS BIGINT) END AS movieId,
         title, genres
  FROM movie_rows)"""

INGEST_MOVIES_SQL = f"WITH {MOVIE_PARTS_CTE} SELECT * FROM parsed_movies"

UPSERT_MOVIES_SQL = f"""WITH {MOVIE_PARTS_CTE},
candidates AS (
  SELECT movieId, title, genres, 0 AS prio, '' AS file, 0 AS line_no FROM movies
  UNION ALL
  SELECT movieId, title, genres, 1, file, line_no FROM parsed_movies WHERE movieId IS NOT NULL)
SELECT movieId, title, genres FROM (
  SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY prio DESC, file DESC, line_no DESC) AS rn
  FROM candidates) WHERE rn = 1"""


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings, one per (userId, movieId): latest timestamp, then highest rating.

    Invalid rows (rating off the half-star scale or null, timestamp null) are
    written to ``ratings_quarantine`` with a reason.
    """
    return Workspace(spark, data_dir).clean()


def dedupe_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed events: one row per event_id (first arrival); invalid ratings quarantined."""
    return Workspace(spark, data_dir).feed_events()


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows left-joined to the catalogue (title, genres null for unknown movies); written."""
    ws = Workspace(spark, data_dir)
    return ws.store.read_or_build("enriched_ratings", ws.enriched)


def _drop_lines(ws: Workspace) -> DataFrame:
    """All drop lines, typed and tagged; written once as one table in two status folders."""
    tagged = lines.tag_rating_lines(ws.raw("rating_lines"))
    if not ws.store.exists("drop_lines"):
        ws.store.write(tagged, "drop_lines", partition_by=["status"])
    return ws.store.read("drop_lines", tagged.schema)


def _drop_rows(ws: Workspace) -> DataFrame:
    return lines.valid_rating_rows(_drop_lines(ws))


def drop_quarantine(ws: Workspace) -> DataFrame:
    """Invalid drop lines with their reason (the quarantine folder of the drop table)."""
    return lines.quarantined_lines(_drop_lines(ws))


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the valid lines of the raw rating drops; other lines quarantined.

    The output is a snapshot table keyed by (file, line_no): a rerun over the
    same drops writes an equal snapshot instead of appending rows twice.
    """
    return _drop_rows(Workspace(spark, data_dir))


def ingest_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """movieId, title, genres of every non-empty catalogue drop line (three fields)."""
    ws = Workspace(spark, data_dir)
    if not ws.store.exists("drop_movies"):
        rows, bad = lines.parse_movie_lines(ws.raw("movie_lines"))
        ws.store.write(bad, "drop_movies_quarantine")
        ws.store.write(rows, "drop_movies")
    return ws.store.read("drop_movies").select("file", "line_no", "movieId", "title", "genres")


def merge_catalogue(movies: DataFrame, drops: DataFrame) -> DataFrame:
    """Catalogue after the drops: per movieId the newest drop row (file, then line_no) wins.

    One aggregate keyed by movieId over the union; re-applying the same drops
    gives the same table.
    """
    cat = movies.select(
        "movieId", F.lit(0).alias("_prio"), F.lit("").alias("_file"), F.lit(0).cast("long").alias("_line"),
        "title", "genres",
    )
    new = drops.where(F.col("movieId").isNotNull()).select(
        "movieId", F.lit(1).alias("_prio"), F.col("file").alias("_file"), F.col("line_no").alias("_line"),
        "title", "genres",
    )
    best = F.max(F.struct("_prio", "_file", "_line", "title", "genres")).alias("w")
    return cat.unionByName(new).groupBy("movieId").agg(best).select("movieId", "w.title", "w.genres")


def upsert_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue merged with its drops; written as the new catalogue snapshot."""
    ws = Workspace(spark, data_dir)
    drops = ingest_movies(spark, data_dir)
    return ws.store.read_or_build("movies_upserted", lambda: merge_catalogue(ws.movies(), drops))


def append_rating_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings plus the valid drop rows, one latest rating per (userId, movieId).

    Drop files that the table holds already are not merged again, and a new one rewrites only the
    buckets of users and movies that it touches. A rerun changes nothing.
    """
    ws = Workspace(spark, data_dir)
    drops = _drop_rows(ws)
    values = F.xxhash64("line_no", "userId", "movieId", "rating", "timestamp")
    state = drops.groupBy("file").agg(F.count("*").alias("n"), F.bit_xor(values).alias("values"))
    files = {f"{r['file']}:{r['n']}:{r['values']}": r["file"] for r in state.collect()}
    rows_of = lambda new: drops.where(F.col("file").isin([files[source] for source in new]))
    return merged_ratings(ws.store, "ratings_with_drops", ws.clean, list(files), rows_of)


def _coverage(ws: Workspace) -> DataFrame:
    """Valid drop rows with ``covered``: both user and movie have clean rows."""
    clean = ws.clean()
    users = clean.select("userId").distinct().withColumn("_u", F.lit(True))
    items = clean.select("movieId").distinct().withColumn("_m", F.lit(True))
    drops = _drop_rows(ws)
    return (
        drops.join(items, "movieId", "left")
        .join(users, "userId", "left")
        .withColumn("covered", F.col("_u").isNotNull() & F.col("_m").isNotNull())
        .select("file", "line_no", "userId", "movieId", "rating", "timestamp", "covered")
    )


def covered_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid drop rows whose user and movie both occur in the clean ratings."""
    return _coverage(Workspace(spark, data_dir)).where("covered").drop("covered")


def uncovered_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid drop rows whose user or movie has no clean row."""
    return _coverage(Workspace(spark, data_dir)).where(~F.col("covered")).drop("covered")


def holdout_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows plus the uncovered drop rows, duplicates kept (bag union)."""
    ws = Workspace(spark, data_dir)
    back = uncovered_anti(spark, data_dir).select("userId", "movieId", "rating", "timestamp")
    return ws.clean().unionByName(back)
