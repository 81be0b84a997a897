"""Descriptive jobs over the enriched ratings: features, label forms, profiles and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.calendar import weekday_name_order
from halfstar.operators import explore, features
from halfstar.plans.ingest import ENRICHED_CTE
from halfstar.plans.workspace import Workspace

# Featured rows in DuckDB: calendar fields of the epoch seconds (UTC) and the
# release year from characters 5 to 2 from the end of the title.
FEATURED_CTE = ENRICHED_CTE + """,
timed AS (
  SELECT *, make_timestamp("timestamp" * 1000000) AS ts_utc,
         substring(title, greatest(length(title) - 5, 0) + 1,
                   greatest(length(title) - 1, 0) - greatest(length(title) - 5, 0)) AS year_text
  FROM enriched),
featured AS (
  SELECT userId, movieId, rating, "timestamp", title, genres,
         CAST(year(ts_utc) AS INTEGER) AS rating_year, CAST(hour(ts_utc) AS INTEGER) AS hour,
         dayname(ts_utc) AS weekday, CAST(isodow(ts_utc) AS INTEGER) AS day_order,
         CASE WHEN regexp_full_match(trim(year_text), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN CAST(trim(year_text) AS DOUBLE) END AS movie_year
  FROM timed),
full_rows AS (SELECT *, rating_year - movie_year AS movie_age FROM featured)"""

LONG_CTE = FEATURED_CTE + """,
long_rows AS (
  SELECT f.*, g.genre FROM full_rows f,
  LATERAL (SELECT unnest(CASE WHEN f.genres IS NULL THEN [NULL] ELSE string_split(f.genres, '|') END) AS genre) g)"""

TIME_FEATURES_SQL = f"""WITH {FEATURED_CTE}
SELECT userId, movieId, "timestamp", rating_year, hour, weekday FROM full_rows"""

TITLE_YEAR_SQL = f"""WITH {FEATURED_CTE}
SELECT userId, movieId, title, movie_year, movie_age FROM full_rows"""

GENRES_LONG_SQL = f"WITH {LONG_CTE} SELECT userId, movieId, rating, genre FROM long_rows"

GENRE_COUNTS_SQL = f"""WITH {LONG_CTE}
SELECT genre, count(*) AS n FROM long_rows
WHERE genre IS NOT NULL AND genre <> 'NA' GROUP BY genre ORDER BY n DESC, genre"""

DATASET_PROFILE_SQL = f"""WITH {LONG_CTE},
g AS (SELECT count(DISTINCT genre) + max(CASE WHEN genre IS NULL THEN 1 ELSE 0 END) AS n_genres FROM long_rows),
p AS (SELECT count(*) AS n_ratings, count(DISTINCT userId) AS n_users, count(DISTINCT movieId) AS n_movies,
             avg(rating) AS mean_rating FROM full_rows)
SELECT n_ratings, n_users, n_movies, n_genres, mean_rating,
       n_ratings / n_users AS ratings_per_user, n_ratings / n_movies AS ratings_per_movie FROM p, g"""

TOP_GENRE_COMBOS_SQL = f"""WITH {ENRICHED_CTE},
c AS (SELECT genres, count(*) AS n FROM enriched WHERE genres IS NOT NULL AND genres <> 'NA' GROUP BY genres)
SELECT genres, n FROM (SELECT *, rank() OVER (ORDER BY n DESC) AS r FROM c) WHERE r <= 20"""

RATING_DISTRIBUTION_SQL = f"WITH {ENRICHED_CTE} SELECT rating, count(*) AS count FROM clean GROUP BY rating"

RATINGS_PER_USER_SQL = f"WITH {ENRICHED_CTE} SELECT userId, count(*) AS n_ratings FROM clean GROUP BY userId"

RATINGS_PER_MOVIE_SQL = f"WITH {ENRICHED_CTE} SELECT movieId, count(*) AS n_ratings FROM clean GROUP BY movieId"


def histogram_sql(source: str, bins: int, count_name: str) -> str:
    return f"""{source},
mm AS (SELECT min(v) AS lo, max(v) AS hi FROM vals),
binned AS (
  SELECT CASE WHEN mm.hi = mm.lo THEN 1
              ELSE least(CAST(floor((v - mm.lo) / ((mm.hi - mm.lo) / {bins})) AS BIGINT) + 1, {bins}) END AS bin
  FROM vals, mm),
counts AS (SELECT bin, count(*) AS c FROM binned GROUP BY bin)
SELECT CAST(b.bin AS INTEGER) AS bin, mm.lo + (b.bin - 1) * ((mm.hi - mm.lo) / {bins}) AS lo,
       mm.lo + b.bin * ((mm.hi - mm.lo) / {bins}) AS hi, coalesce(c.c, 0) AS {count_name}
FROM range(1, {bins} + 1) b(bin) CROSS JOIN mm LEFT JOIN counts c ON c.bin = b.bin"""


HIST_USER_ACTIVITY_SQL = histogram_sql(
    f"WITH {ENRICHED_CTE}, vals AS (SELECT log10(count(*)) AS v FROM clean GROUP BY userId)", 30, "n_users"
)

HIST_MOVIE_POPULARITY_SQL = histogram_sql(
    f"WITH {ENRICHED_CTE}, vals AS (SELECT log10(count(*)) AS v FROM clean GROUP BY movieId)", 30, "n_movies"
)

GENRE_BY_YEAR_SQL = f"""WITH {LONG_CTE}
SELECT genre, movie_year, count(*) AS n_ratings FROM long_rows
WHERE movie_year >= 1930 AND genre IS NOT NULL GROUP BY genre, movie_year"""

RATING_BY_RATING_YEAR_SQL = f"""WITH {FEATURED_CTE}
SELECT rating_year, avg(rating) AS rating FROM full_rows GROUP BY rating_year"""

RATING_BY_MOVIE_YEAR_SQL = f"""WITH {FEATURED_CTE}
SELECT movie_year, avg(rating) AS rating FROM full_rows GROUP BY movie_year"""

TOP_GENRES_RATING_SQL = f"""WITH {ENRICHED_CTE},
c AS (SELECT genres, avg(rating) AS rating, count(*) AS n FROM enriched
      WHERE genres IS NOT NULL AND genres <> 'NA' AND genres <> 'IMAX' GROUP BY genres)
SELECT genres, rating, n FROM (SELECT *, rank() OVER (ORDER BY n DESC) AS r FROM c) WHERE r <= 20"""

RATING_BY_AGE_SQL = f"""WITH {FEATURED_CTE}
SELECT movie_age, avg(rating) AS rating, count(*) AS n FROM full_rows
WHERE rating_year >= movie_year GROUP BY movie_age"""

RATING_BY_HOUR_SQL = f"""WITH {FEATURED_CTE}
SELECT hour, avg(rating) AS rating, count(*) AS n FROM full_rows GROUP BY hour"""

RATING_BY_WEEKDAY_SQL = f"""WITH {FEATURED_CTE}
SELECT weekday, day_order, avg(rating) AS rating, count(*) AS n FROM full_rows
GROUP BY weekday, day_order ORDER BY day_order"""

FEATURE_SAMPLE_SQL = f"""WITH {FEATURED_CTE}
SELECT userId, movieId, "timestamp", rating_year, weekday, hour FROM full_rows
ORDER BY userId, movieId LIMIT 3"""

SUMMARY_COLUMNS = ["userId", "movieId", "rating", "timestamp", "rating_year", "hour", "movie_year", "movie_age"]

COLUMN_SUMMARY_SQL = f"WITH {FEATURED_CTE} " + " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", CAST(min("{c}") AS DOUBLE) AS min,
       quantile_cont("{c}", 0.25) AS q1, quantile_cont("{c}", 0.5) AS median,
       quantile_cont("{c}", 0.75) AS q3, avg("{c}") AS mean, CAST(max("{c}") AS DOUBLE) AS max,
       count(*) - count("{c}") AS n_null FROM full_rows"""
    for c in SUMMARY_COLUMNS
)


def enriched(ws: Workspace) -> DataFrame:
    return ws.store.read_or_build("enriched_ratings", ws.enriched)


def featured(ws: Workspace) -> DataFrame:
    return features.with_features(enriched(ws))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar year, hour and English weekday of each rating's timestamp, in UTC."""
    return featured(Workspace(spark, data_dir)).select(
        "userId", "movieId", "timestamp", "rating_year", "hour", "weekday"
    )


def title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year from the title and the movie's age when rated."""
    return featured(Workspace(spark, data_dir)).select("userId", "movieId", "title", "movie_year", "movie_age")


def genres_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rating and label of its genres text (split on the bar, no trimming)."""
    return features.genres_long(
        enriched(Workspace(spark, data_dir)), keep=["userId", "movieId", "rating"]
    )


def genre_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rating with a 0/1 int column per distinct label in the data."""
    rows = enriched(Workspace(spark, data_dir))
    labels = features.distinct_labels(rows)
    return features.genre_indicators(rows, labels, ["userId", "movieId", "rating", "timestamp"])


def dataset_profile(spark: SparkSession, data_dir: str, exact: bool = True) -> DataFrame:
    """Rows, distinct users, movies and labels, mean rating, ratings per user and per movie."""
    rows = enriched(Workspace(spark, data_dir))
    distinct = F.count_distinct if exact else (lambda c: F.approx_count_distinct(c, 0.01))
    labels = features.genres_long(rows.select("genres").distinct(), keep=[])
    n_genres = labels.agg(
        (distinct(F.col("genre")) + F.max(F.when(F.col("genre").isNull(), 1).otherwise(0))).alias("n_genres")
    )
    main = rows.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        distinct(F.col("userId")).alias("n_users"),
        distinct(F.col("movieId")).alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
    )
    return main.crossJoin(n_genres).select(
        F.col("n_ratings").cast("long"),
        F.col("n_users").cast("long"),
        F.col("n_movies").cast("long"),
        F.col("n_genres").cast("long"),
        "mean_rating",
        (F.col("n_ratings") / F.col("n_users")).alias("ratings_per_user"),
        (F.col("n_ratings") / F.col("n_movies")).alias("ratings_per_movie"),
    )


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dataset profile with HyperLogLog distinct counts (relative error about 1 %)."""
    return dataset_profile(spark, data_dir, exact=False)


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """min, quartiles, mean, max and null count of each numeric column (exact quartiles)."""
    rows = featured(Workspace(spark, data_dir)).select(*SUMMARY_COLUMNS)
    return explore.column_summary(rows, SUMMARY_COLUMNS, exact=True)


def approx_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The column summary with approximate quartiles from a streaming quantile sketch."""
    rows = featured(Workspace(spark, data_dir)).select(*SUMMARY_COLUMNS)
    return explore.column_summary(rows, SUMMARY_COLUMNS, exact=False)


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per label, most rated first; null and 'NA' labels left out."""
    texts = enriched(Workspace(spark, data_dir)).groupBy("genres").agg(F.count(F.lit(1)).alias("n"))
    return (
        features.genres_long(texts, keep=["n"])
        .where(F.col("genre").isNotNull() & (F.col("genre") != "NA"))
        .groupBy("genre")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "genre")
    )


def top_genre_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most rated genres texts, ties at place 20 kept."""
    rows = enriched(Workspace(spark, data_dir))
    counts = (
        rows.where(F.col("genres").isNotNull() & (F.col("genres") != "NA"))
        .groupBy("genres")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return explore.top_k_with_ties(counts, "n", 20).orderBy(F.desc("n"), "genres")


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings per star value."""
    return (
        Workspace(spark, data_dir).clean().groupBy("rating").agg(F.count(F.lit(1)).alias("count")).orderBy("rating")
    )


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings per user."""
    return Workspace(spark, data_dir).clean().groupBy("userId").agg(F.count(F.lit(1)).alias("n_ratings"))


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings per movie, including movies missing from the catalogue."""
    return Workspace(spark, data_dir).clean().groupBy("movieId").agg(F.count(F.lit(1)).alias("n_ratings"))


def hist_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histogram of log10(ratings per user)."""
    v = ratings_per_user(spark, data_dir).select(F.log10("n_ratings").alias("v"))
    return explore.equal_width_histogram(v, "v", 30, "n_users")


def hist_movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-bin histogram of log10(ratings per movie)."""
    v = ratings_per_movie(spark, data_dir).select(F.log10("n_ratings").alias("v"))
    return explore.equal_width_histogram(v, "v", 30, "n_movies")


def genre_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per (label, release year) for movies released in 1930 or later."""
    rows = featured(Workspace(spark, data_dir)).where(F.col("movie_year") >= 1930)
    texts = rows.groupBy("genres", "movie_year").agg(F.count(F.lit(1)).alias("n"))
    return (
        features.genres_long(texts, keep=["movie_year", "n"])
        .where(F.col("genre").isNotNull())
        .groupBy("genre", "movie_year")
        .agg(F.sum("n").alias("n_ratings"))
    )


def _mean_by(spark, data_dir, key: str, with_n: bool, rows: DataFrame | None = None) -> DataFrame:
    rows = featured(Workspace(spark, data_dir)) if rows is None else rows
    aggs = [F.avg("rating").alias("rating")]
    if with_n:
        aggs.append(F.count(F.lit(1)).alias("n"))
    return rows.groupBy(key).agg(*aggs)


def rating_by_rating_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per UTC year of rating."""
    return _mean_by(spark, data_dir, "rating_year", False).orderBy("rating_year")


def rating_by_movie_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating per release year (null years form one group)."""
    return _mean_by(spark, data_dir, "movie_year", False).orderBy("movie_year")


def top_genres_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and count of the 20 most rated genres texts, without 'IMAX' alone."""
    rows = enriched(Workspace(spark, data_dir))
    groups = (
        rows.where(F.col("genres").isNotNull() & ~F.col("genres").isin("NA", "IMAX"))
        .groupBy("genres")
        .agg(F.avg("rating").alias("rating"), F.count(F.lit(1)).alias("n"))
    )
    return explore.top_k_with_ties(groups, "n", 20).orderBy(F.desc("n"), "genres")


def genres_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most rated genres texts, best mean rating first; means within 1e-9 of each other share a place."""
    place = F.expr("cast(1 + count(*) OVER (ORDER BY -rating RANGE BETWEEN UNBOUNDED PRECEDING AND 1e-9D PRECEDING) AS int)")
    return top_genres_rating(spark, data_dir).select(place.alias("place"), "genres", "rating", "n").orderBy("place", "genres")


def rating_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and count per movie age at rating time (ages >= 0)."""
    rows = featured(Workspace(spark, data_dir)).where(F.col("rating_year") >= F.col("movie_year"))
    return _mean_by(spark, data_dir, "movie_age", True, rows).orderBy("movie_age")


def rating_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and count per UTC hour."""
    return _mean_by(spark, data_dir, "hour", True).orderBy("hour")


def rating_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and count per weekday, Monday first."""
    return (
        _mean_by(spark, data_dir, "weekday", True)
        .select("weekday", weekday_name_order("weekday").alias("day_order"), "rating", "n")
        .orderBy("day_order")
    )


def feature_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three rows with the smallest (userId, movieId) and their calendar features."""
    return (
        featured(Workspace(spark, data_dir))
        .select("userId", "movieId", "timestamp", "rating_year", "weekday", "hour")
        .orderBy("userId", "movieId")
        .limit(3)
    )
