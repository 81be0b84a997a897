"""Group-effect models: fit on the clean ratings, score the feed events, analyse errors.

Training rows are the clean ratings with their features; test rows are the
de-duplicated feed events with the same features taken from ``rated_at``. An
effect missing for a test key counts 0 and marks the row ``missing``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halfstar.functions.calendar import epoch_seconds_of_ntz
from halfstar.operators import effects, explore
from halfstar.operators.features import enrich, with_features
from halfstar.plans.explore import FEATURED_CTE
from halfstar.plans.ingest import FEED_CTE
from halfstar.plans.workspace import Workspace
from halfstar.session import broadcast_max_bytes

# Method names of the models, in the order of the results table, with their
# effect keys and one shrinkage value per key.
MODELS = {
    "model_mean": ("Model 0: Just the average", [], []),
    "model_movie": ("Model 1a: Movie Effect alone Model", ["movieId"], [0.0]),
    "model_user": ("Model 1b: User Effect alone Model", ["userId"], [0.0]),
    "model_hour": ("Model 1c: Hour Effect alone Model", ["hour"], [0.0]),
    "model_age": ("Model 1d: Age Effect alone Model", ["movie_age"], [0.0]),
    "model_genres": ("Model 1e: Genres Effect alone Model", ["genres"], [0.0]),
    "model_movie_user": ("Model 2a: User Effect on top of Movie Effect", ["movieId", "userId"], [0.0, 0.0]),
    "model_user_movie": ("Model 2b: Movie Effect on top of User Effect", ["userId", "movieId"], [0.0, 0.0]),
    "model_six": ("Model 2c: Movie/User/Genre/Age/Hour/Day Effects", effects.SIX_KEYS, [0.0] * 6),
    "model_movie_shrunk": ("Model 3a: Movie Effect alone regularized", ["movieId"], [2.25]),
    "model_movie_user_shrunk": ("Model 3b: Movie then User Effect regularized", ["movieId", "userId"], [4.75, 4.75]),
    "model_pair_shrunk": (
        "Model 4: Different lambdas to Movie first then to User Effects",
        ["movieId", "userId"],
        [4.25, 5.0],
    ),
    "model_six_shrunk": ("Model 5: Movie/User/Genre/Age/Hour/Day Effects regularized", effects.SIX_KEYS, [4.75] * 6),
}

SIX_LAMBDA = 4.75

# Mean errors this close to each other are ties.
ROUNDING = 1e-9

# -- SQL restatement for DuckDB -------------------------------------------------

TEST_CTE = FEED_CTE + """,
test_timed AS (
  SELECT f.event_id, f.userId, f.movieId, f.rating,
         CAST(floor(epoch_us(f.rated_at) / 1000000.0) AS BIGINT) AS "timestamp", m.title, m.genres
  FROM feed f LEFT JOIN movies m ON f.movieId = m.movieId),
test_t2 AS (
  SELECT *, make_timestamp("timestamp" * 1000000) AS ts_utc,
         substring(title, greatest(length(title) - 5, 0) + 1,
                   greatest(length(title) - 1, 0) - greatest(length(title) - 5, 0)) AS year_text
  FROM test_timed),
test AS (
  SELECT event_id, userId, movieId, rating, "timestamp", title, genres,
         CAST(hour(ts_utc) AS INTEGER) AS hour, dayname(ts_utc) AS weekday,
         CAST(year(ts_utc) AS INTEGER) -
         CASE WHEN regexp_full_match(trim(year_text), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN CAST(trim(year_text) AS DOUBLE) END AS movie_age
  FROM test_t2)"""


def chain_sql(keys: list[str], lams: list[float]) -> str:
    """CTEs mu, e0..eK (k, b, n) fitted on ``train`` and ``scored`` test rows."""
    parts = ["mu AS (SELECT avg(rating) AS mu FROM train)"]
    for j, key in enumerate(keys):
        joins = "".join(
            f' LEFT JOIN e{i} ON t."{keys[i]}" IS NOT DISTINCT FROM e{i}.k' for i in range(j)
        )
        resid = "t.rating - mu.mu" + "".join(f" - e{i}.b" for i in range(j))
        parts.append(
            f'e{j} AS (SELECT t."{key}" AS k, sum({resid}) / (count(*) + {float(lams[j])}) AS b, '
            f'count(*) AS n FROM train t CROSS JOIN mu{joins} GROUP BY t."{key}")'
        )
    joins = "".join(f' LEFT JOIN e{i} ON t."{keys[i]}" IS NOT DISTINCT FROM e{i}.k' for i in range(len(keys)))
    pred = "mu.mu" + "".join(f" + coalesce(e{i}.b, 0)" for i in range(len(keys)))
    missing = " OR ".join(f"e{i}.n IS NULL" for i in range(len(keys))) or "false"
    parts.append(
        f"scored AS (SELECT t.*, {pred} AS pred, ({missing}) AS missing "
        f"FROM test t CROSS JOIN mu{joins})"
    )
    return ",\n".join(parts)


TRAIN_CTE = FEATURED_CTE + ",\ntrain AS (SELECT * FROM full_rows)"


def model_sql(name: str) -> str:
    method, keys, lams = MODELS[name]
    return (
        f"WITH {TRAIN_CTE},\n{TEST_CTE},\n{chain_sql(keys, lams)}\n"
        f"SELECT '{method}' AS method, sqrt(avg(power(rating - pred, 2))) AS rmse, count(*) AS n, "
        f"count(*) FILTER (WHERE missing) AS n_missing FROM scored"
    )


MODEL_MEAN_SQL = model_sql("model_mean")
MODEL_MOVIE_SQL = model_sql("model_movie")
MODEL_USER_SQL = model_sql("model_user")
MODEL_HOUR_SQL = model_sql("model_hour")
MODEL_AGE_SQL = model_sql("model_age")
MODEL_GENRES_SQL = model_sql("model_genres")
MODEL_MOVIE_USER_SQL = model_sql("model_movie_user")
MODEL_USER_MOVIE_SQL = model_sql("model_user_movie")
MODEL_SIX_SQL = model_sql("model_six")
MODEL_MOVIE_SHRUNK_SQL = model_sql("model_movie_shrunk")
MODEL_MOVIE_USER_SHRUNK_SQL = model_sql("model_movie_user_shrunk")
MODEL_PAIR_SHRUNK_SQL = model_sql("model_pair_shrunk")
MODEL_SIX_SHRUNK_SQL = model_sql("model_six_shrunk")


def _errors_sql(keys, lams, select: str) -> str:
    return f"WITH {TRAIN_CTE},\n{TEST_CTE},\n{chain_sql(keys, lams)},\n" + (
        "per_title AS (SELECT title, count(*) AS n, avg(rating - pred) AS error FROM scored GROUP BY title)\n"
        + select
    )


WORST_UNDERPREDICTED_SQL = _errors_sql(
    ["movieId", "userId"], [0.0, 0.0],
    "SELECT title, n, error FROM (SELECT *, rank() OVER (ORDER BY error DESC) AS r FROM per_title) WHERE r <= 10",
)
WORST_OVERPREDICTED_SQL = _errors_sql(
    ["movieId", "userId"], [0.0, 0.0],
    "SELECT title, n, error FROM (SELECT *, rank() OVER (ORDER BY error ASC) AS r FROM per_title) WHERE r <= 10",
)
ERROR_BY_TITLE_SQL = _errors_sql(
    effects.SIX_KEYS, [0.0] * 6,
    "SELECT title, n, error, rank() OVER (ORDER BY error DESC) <= 5 AS top5, "
    "rank() OVER (ORDER BY error ASC) <= 5 AS bottom5 FROM per_title",
)

SCORE_FEED_SQL = (
    f"WITH {TRAIN_CTE},\n{TEST_CTE},\n{chain_sql(effects.SIX_KEYS, [4.75] * 6)}\n"
    "SELECT event_id, userId, movieId, rating, pred AS prediction, missing FROM scored"
)


def _six_effect_model_sql() -> str:
    keys = effects.SIX_KEYS
    body = chain_sql(keys, [4.75] * 6).rsplit(",\nscored AS", 1)[0]
    texts = {
        "movie_age": "CASE WHEN k = floor(k) THEN CAST(CAST(k AS BIGINT) AS VARCHAR) ELSE CAST(k AS VARCHAR) END",
    }
    parts = ["SELECT 'mu' AS effect, CAST(NULL AS VARCHAR) AS key, mu AS b, (SELECT CAST(sum(n) AS BIGINT) FROM e0) AS n FROM mu"]
    for j, key in enumerate(keys):
        text = texts.get(key, "CAST(k AS VARCHAR)")
        parts.append(f"SELECT '{key}', {text}, b, n FROM e{j}")
    return f"WITH {TRAIN_CTE},\ntest AS (SELECT * FROM full_rows WHERE false),\n{body}\n" + "\nUNION ALL\n".join(parts)


SIX_EFFECT_MODEL_SQL = _six_effect_model_sql()

MOVIE_SUMS_SQL = """WITH {clean},
mu AS (SELECT avg(rating) AS mu FROM clean)
SELECT movieId, sum(rating - mu) AS s, count(*) AS n_i FROM clean, mu GROUP BY movieId"""

SHRINKAGE_COMPARE_SQL = """WITH {clean},
mu AS (SELECT avg(rating) AS mu FROM clean),
sums AS (SELECT movieId, sum(rating - mu) AS s, count(*) AS n_i FROM clean, mu GROUP BY movieId)
SELECT movieId, s / n_i AS original, s / (n_i + 2.25) AS regularized, n_i, sqrt(n_i) AS size FROM sums"""


def _sums_sql() -> tuple[str, str]:
    from halfstar.plans.ingest import CLEAN_CTE

    return MOVIE_SUMS_SQL.format(clean=CLEAN_CTE), SHRINKAGE_COMPARE_SQL.format(clean=CLEAN_CTE)


MOVIE_SUMS_SQL, SHRINKAGE_COMPARE_SQL = _sums_sql()


def _hist_effect_sql() -> str:
    from halfstar.plans.explore import histogram_sql
    from halfstar.plans.ingest import CLEAN_CTE

    source = (
        f"WITH {CLEAN_CTE}, mu AS (SELECT avg(rating) AS mu FROM clean), "
        "vals AS (SELECT sum(rating - mu) / count(*) AS v FROM clean, mu GROUP BY movieId)"
    )
    return histogram_sql(source, 10, "n_movies")


HIST_EFFECT_SQL = _hist_effect_sql()

# -- jobs ------------------------------------------------------------------------


def train_rows(ws: Workspace, keys: list[str]) -> DataFrame:
    return ws.featured().select("rating", *keys)


def fit(ws: Workspace, keys: list[str], lams: list[float]) -> effects.EffectChain:
    return effects.fit_chain(train_rows(ws, keys), keys, [tuple(lams)])


def scored_feed(ws: Workspace, keys: list[str], lams: list[float]) -> DataFrame:
    """Feed events with ``pred_0`` and ``missing`` for the model of ``keys``."""
    chain = fit(ws, keys, lams)
    test = ws.feed_featured().select(
        "event_id", "userId", "movieId", "rating", "title", "genres", "movie_age", "hour", "weekday"
    )
    return effects.score_chain(test, chain)


def run_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One row: method, rmse, n, n_missing of the named model scored on the feed events."""
    method, keys, lams = MODELS[name]
    scored = scored_feed(Workspace(spark, data_dir), keys, lams)
    return effects.rmse_frame(scored).select(F.lit(method).alias("method"), "rmse", "n", "n_missing")


def model_mean(spark, data_dir):
    """Predict the mean training rating for every feed event."""
    return run_model(spark, data_dir, "model_mean")


def model_movie(spark, data_dir):
    """Mean plus the movie effect."""
    return run_model(spark, data_dir, "model_movie")


def model_user(spark, data_dir):
    """Mean plus the user effect."""
    return run_model(spark, data_dir, "model_user")


def model_hour(spark, data_dir):
    """Mean plus the UTC hour-of-day effect."""
    return run_model(spark, data_dir, "model_hour")


def model_age(spark, data_dir):
    """Mean plus the movie-age effect."""
    return run_model(spark, data_dir, "model_age")


def model_genres(spark, data_dir):
    """Mean plus the effect of the whole genres text."""
    return run_model(spark, data_dir, "model_genres")


def model_movie_user(spark, data_dir):
    """Movie effect, then user effect on its residual."""
    return run_model(spark, data_dir, "model_movie_user")


def model_user_movie(spark, data_dir):
    """User effect, then movie effect on its residual."""
    return run_model(spark, data_dir, "model_user_movie")


def model_six(spark, data_dir):
    """Six chained effects without shrinkage."""
    return run_model(spark, data_dir, "model_six")


def model_movie_shrunk(spark, data_dir):
    """Movie effect shrunk with lambda 2.25."""
    return run_model(spark, data_dir, "model_movie_shrunk")


def model_movie_user_shrunk(spark, data_dir):
    """Movie then user effect, both shrunk with lambda 4.75."""
    return run_model(spark, data_dir, "model_movie_user_shrunk")


def model_pair_shrunk(spark, data_dir):
    """Movie effect shrunk with 4.25, then user effect shrunk with 5."""
    return run_model(spark, data_dir, "model_pair_shrunk")


def model_six_shrunk(spark, data_dir):
    """Six chained effects, all shrunk with lambda 4.75."""
    return run_model(spark, data_dir, "model_six_shrunk")


def six_effect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-effect model (lambda 4.75) as rows (effect, key, b, n), written for later scoring."""
    ws = Workspace(spark, data_dir)

    def build():
        chain = fit(ws, effects.SIX_KEYS, [SIX_LAMBDA] * 6)
        return effects.effect_rows(chain)

    return ws.store.read_or_build("six_effect_model", build)


def _errors_by_title(spark, data_dir, keys) -> DataFrame:
    scored = scored_feed(Workspace(spark, data_dir), keys, [0.0] * len(keys))
    return scored.groupBy("title").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("rating") - F.col("pred_0")).alias("error")
    )


def worst_underpredicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles with the 10 largest mean errors of the movie+user model, ties kept."""
    per_title = _errors_by_title(spark, data_dir, ["movieId", "userId"])
    return explore.top_k_with_ties(per_title, "error", 10, largest=True, near=ROUNDING).orderBy(F.desc("error"))


def worst_overpredicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles with the 10 smallest mean errors of the movie+user model, ties kept."""
    per_title = _errors_by_title(spark, data_dir, ["movieId", "userId"])
    return explore.top_k_with_ties(per_title, "error", 10, largest=False, near=ROUNDING).orderBy("error")


def error_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean error and count per title for the six-effect model, with top-5 / bottom-5 flags."""
    per_title = _errors_by_title(spark, data_dir, effects.SIX_KEYS)
    return explore.flag_extremes(per_title, "title", "error", 5, "top5", "bottom5", near=ROUNDING)


def movie_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per movie: s = sum(rating - mu) and n_i, the lambda-free parts of the shrunken effect."""
    clean = Workspace(spark, data_dir).clean()
    mu = clean.agg(F.avg("rating")).collect()[0][0]
    return clean.groupBy("movieId").agg(
        F.sum(F.col("rating") - F.lit(mu)).alias("s"), F.count(F.lit(1)).alias("n_i")
    )


def shrinkage_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain against shrunken (lambda 2.25) movie effect, with the count and its square root."""
    sums = movie_sums(spark, data_dir)
    return sums.select(
        "movieId",
        (F.col("s") / F.col("n_i")).alias("original"),
        (F.col("s") / (F.col("n_i") + F.lit(2.25))).alias("regularized"),
        "n_i",
        F.sqrt("n_i").alias("size"),
    )


def hist_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-bin histogram of the plain movie effects."""
    return explore.equal_width_histogram(shrinkage_compare(spark, data_dir), "original", 10, "n_movies")


def effect_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-bin histograms of the plain user, hour, age and genres effects and of both chained effects, one row per effect and bin."""
    ws = Workspace(spark, data_dir)
    chains = {
        "userId": ["userId"],
        "hour": ["hour"],
        "movie_age": ["movie_age"],
        "genres": ["genres"],
        "userId after movieId": ["movieId", "userId"],
        "movieId after userId": ["userId", "movieId"],
    }
    out = None
    for name, keys in chains.items():
        chain, last = fit(ws, keys, [0.0] * len(keys)), len(keys) - 1
        values = chain.tables[last].df.where(F.col(f"_g{last}") == 0).select(chain.effect(last, chain.variants[0]).alias("b"))
        bins = explore.equal_width_histogram(values, "b", 10, "n_values", near=1e-9).select(F.lit(name).alias("effect"), "bin", "lo", "hi", "n_values")
        out = bins if out is None else out.unionByName(bins)
    return out


def score_with_model(model: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows with ``prediction`` and ``missing`` from a saved (effect, key, b, n) model table.

    Each effect is looked up by the text form of the row's key. The size of
    every effect's table is counted first (one small aggregate over the model
    table); tables under the broadcast limit are broadcast, larger ones (the
    user effects of a very large population) are shuffle-joined.
    """
    limit = broadcast_max_bytes(rows.sparkSession)
    sizes = {r["effect"]: r["bytes"] for r in model.groupBy("effect").agg(F.sum(F.coalesce(F.octet_length("key"), F.lit(0)) + 32).alias("bytes")).collect()}
    mu = model.where(F.col("effect") == "mu").select(F.col("b").alias("_mu"))
    out = rows.crossJoin(F.broadcast(mu))
    total = F.col("_mu")
    missing = F.lit(False)
    for j, key in enumerate(effects.SIX_KEYS):
        part = model.where(F.col("effect") == key).select(
            F.col("key").alias(f"_key{j}"), F.col("b").alias(f"_b{j}")
        )
        if sizes.get(key, 0) <= limit:
            part = F.broadcast(part)
        dtype = rows.schema[key].dataType
        text = effects.as_key_text(F.col(key), dtype)
        out = out.join(part, text.eqNullSafe(F.col(f"_key{j}")), "left")
        total = total + F.coalesce(F.col(f"_b{j}"), F.lit(0.0))
        missing = missing | F.col(f"_b{j}").isNull()
    return out.select(*rows.columns, total.alias("prediction"), missing.alias("missing"))


def score_events(ws: Workspace, events: DataFrame, model: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Feed events (event_id, userId, movieId, rating, rated_at) scored with a saved model, and a catalogue if not the input one."""
    timed = events.withColumn("timestamp", epoch_seconds_of_ntz("rated_at"))
    enriched = enrich(timed, ws.movies(), ws.movie_bytes) if catalogue is None else enrich(timed, catalogue)
    rows = with_features(enriched).select("event_id", "userId", "movieId", "rating", *[k for k in effects.SIX_KEYS if k not in ("userId", "movieId")])
    scored = score_with_model(model, rows)
    return scored.select("event_id", "userId", "movieId", "rating", "prediction", "missing")


def score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed event scored with the saved six-effect model; predictions written."""
    ws = Workspace(spark, data_dir)
    model = six_effect_model(spark, data_dir)
    return ws.store.read_or_build("feed_predictions", lambda: score_events(ws, ws.feed_events(), model))
