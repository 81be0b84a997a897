"""Every job with an exact answer equals its SQL restatement run by DuckDB over the same tables.

Run over the smallest scale folder and over the folder of odd rows (nulls,
repeated rows, repeated keys, dirty text).
"""

from __future__ import annotations

import pytest

from halfstar.plans import daily, explore, ingest, models, quality
from halfstar.streaming import feed
from helpers import bag_difference, duck_rows, rows_of

CASES = [
    ("clean_ratings", ingest.clean_ratings, ingest.CLEAN_RATINGS_SQL),
    ("dedupe_feed", ingest.dedupe_feed, ingest.DEDUPE_FEED_SQL),
    ("enrich_ratings", ingest.enrich_ratings, ingest.ENRICH_RATINGS_SQL),
    ("ingest_ratings", ingest.ingest_ratings, ingest.INGEST_RATINGS_SQL),
    ("ingest_movies", ingest.ingest_movies, ingest.INGEST_MOVIES_SQL),
    ("upsert_movies", ingest.upsert_movies, ingest.UPSERT_MOVIES_SQL),
    ("append_rating_drop", ingest.append_rating_drop, ingest.APPEND_RATING_DROP_SQL),
    ("covered_semi", ingest.covered_semi, ingest.COVERED_SEMI_SQL),
    ("uncovered_anti", ingest.uncovered_anti, ingest.UNCOVERED_ANTI_SQL),
    ("holdout_train", ingest.holdout_train, ingest.HOLDOUT_TRAIN_SQL),
    ("time_features", explore.time_features, explore.TIME_FEATURES_SQL),
    ("title_year", explore.title_year, explore.TITLE_YEAR_SQL),
    ("genres_long", explore.genres_long, explore.GENRES_LONG_SQL),
    ("dataset_profile", explore.dataset_profile, explore.DATASET_PROFILE_SQL),
    ("column_summary", explore.column_summary, explore.COLUMN_SUMMARY_SQL),
    ("genre_counts", explore.genre_counts, explore.GENRE_COUNTS_SQL),
    ("top_genre_combos", explore.top_genre_combos, explore.TOP_GENRE_COMBOS_SQL),
    ("rating_distribution", explore.rating_distribution, explore.RATING_DISTRIBUTION_SQL),
    ("ratings_per_user", explore.ratings_per_user, explore.RATINGS_PER_USER_SQL),
    ("ratings_per_movie", explore.ratings_per_movie, explore.RATINGS_PER_MOVIE_SQL),
    ("hist_user_activity", explore.hist_user_activity, explore.HIST_USER_ACTIVITY_SQL),
    ("hist_movie_popularity", explore.hist_movie_popularity, explore.HIST_MOVIE_POPULARITY_SQL),
    ("genre_by_year", explore.genre_by_year, explore.GENRE_BY_YEAR_SQL),
    ("rating_by_rating_year", explore.rating_by_rating_year, explore.RATING_BY_RATING_YEAR_SQL),
    ("rating_by_movie_year", explore.rating_by_movie_year, explore.RATING_BY_MOVIE_YEAR_SQL),
    ("top_genres_rating", explore.top_genres_rating, explore.TOP_GENRES_RATING_SQL),
    ("rating_by_age", explore.rating_by_age, explore.RATING_BY_AGE_SQL),
    ("rating_by_hour", explore.rating_by_hour, explore.RATING_BY_HOUR_SQL),
    ("rating_by_weekday", explore.rating_by_weekday, explore.RATING_BY_WEEKDAY_SQL),
    ("feature_sample", explore.feature_sample, explore.FEATURE_SAMPLE_SQL),
    ("model_mean", models.model_mean, models.MODEL_MEAN_SQL),
    ("model_movie", models.model_movie, models.MODEL_MOVIE_SQL),
    ("model_user", models.model_user, models.MODEL_USER_SQL),
    ("model_hour", models.model_hour, models.MODEL_HOUR_SQL),
    ("model_age", models.model_age, models.MODEL_AGE_SQL),
    ("model_genres", models.model_genres, models.MODEL_GENRES_SQL),
    ("model_movie_user", models.model_movie_user, models.MODEL_MOVIE_USER_SQL),
    ("model_user_movie", models.model_user_movie, models.MODEL_USER_MOVIE_SQL),
    ("model_six", models.model_six, models.MODEL_SIX_SQL),
    ("model_movie_shrunk", models.model_movie_shrunk, models.MODEL_MOVIE_SHRUNK_SQL),
    ("model_movie_user_shrunk", models.model_movie_user_shrunk, models.MODEL_MOVIE_USER_SHRUNK_SQL),
    ("model_pair_shrunk", models.model_pair_shrunk, models.MODEL_PAIR_SHRUNK_SQL),
    ("model_six_shrunk", models.model_six_shrunk, models.MODEL_SIX_SHRUNK_SQL),
    ("six_effect_model", models.six_effect_model, models.SIX_EFFECT_MODEL_SQL),
    ("movie_sums", models.movie_sums, models.MOVIE_SUMS_SQL),
    ("shrinkage_compare", models.shrinkage_compare, models.SHRINKAGE_COMPARE_SQL),
    ("hist_effect", models.hist_effect, models.HIST_EFFECT_SQL),
    ("worst_underpredicted", models.worst_underpredicted, models.WORST_UNDERPREDICTED_SQL),
    ("worst_overpredicted", models.worst_overpredicted, models.WORST_OVERPREDICTED_SQL),
    ("error_by_title", models.error_by_title, models.ERROR_BY_TITLE_SQL),
    ("score_feed", models.score_feed, models.SCORE_FEED_SQL),
    ("stream_score_feed", feed.stream_score_feed, feed.STREAM_SCORE_FEED_SQL),
    ("stream_upsert_ratings", feed.stream_upsert_ratings, feed.STREAM_UPSERT_RATINGS_SQL),
    ("daily_movie_effects", daily.daily_movie_effects, daily.DAILY_MOVIE_EFFECTS_SQL),
    ("quarantine_summary", quality.quarantine_summary, quality.QUARANTINE_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_equals_sql(spark, data_root, folder_name, name, job, sql):
    data_dir = f"{data_root}/{folder_name}"
    got = rows_of(job(spark, data_dir))
    want = duck_rows(data_dir, sql)
    diff = bag_difference(got, want)
    assert diff is None, f"{name} on {folder_name}: {diff}"


def test_ordered_outputs_keep_their_order(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    counts = rows_of(explore.genre_counts(spark, data_dir))
    assert counts == sorted(counts, key=lambda r: (-r[1], r[0]))
    days = [r["day_order"] for r in explore.rating_by_weekday(spark, data_dir).collect()]
    assert days == sorted(days)
