"""The regular refresh of the model: take in new drops, refit, compare, and put the better model into service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import effects
from halfstar.operators.features import enrich, with_features
from halfstar.plans.ingest import append_rating_drop, upsert_movies
from halfstar.plans.models import SIX_LAMBDA, score_events, six_effect_model
from halfstar.plans.workspace import Workspace
from halfstar.sources.store import TableStore
from halfstar.sources.tables import table_path

POINTER = "model_in_service"
# A refreshed model has to be better by more than rounding.
LEAST_GAIN = 1e-9


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the current six-effect model with one refitted on the merged drops, each with its own catalogue, on the feed.

    The model with the smaller error goes into service together with its catalogue: one small table names the folders of
    both and is written last, so a refresh that stops before leaves the old pair in use. A rerun over the same inputs
    reads what is there and changes nothing. Feed events are only scored, never trained on.
    """
    ws = Workspace(spark, data_dir)
    ratings, catalogue = append_rating_drop(spark, data_dir), upsert_movies(spark, data_dir)

    def refit() -> DataFrame:
        rows = with_features(enrich(ratings, catalogue)).select("rating", *effects.SIX_KEYS)
        return effects.effect_rows(effects.fit_chain(rows, effects.SIX_KEYS, [tuple([SIX_LAMBDA] * 6)]))

    models = {
        "current": (six_effect_model(spark, data_dir), ws.movies(), ws.store.latest_paths("six_effect_model"), [table_path(data_dir, "movies")]),
        "refreshed": (ws.store.read_or_build("refreshed_model", refit), catalogue, ws.store.latest_paths("refreshed_model"), ws.store.latest_paths("movies_upserted")),
    }
    rows = {}
    for name, (model, movies, *_) in models.items():
        trained = model.where("effect = 'mu'").first()["n"]
        error = effects.rmse_frame(score_events(ws, ws.feed_events(), model, movies), "prediction").first()
        rows[name] = (name, trained, error["rmse"], error["n"], error["n_missing"])
    old, new = rows["current"][2], rows["refreshed"][2]
    chosen = "refreshed" if old is not None and new < old - LEAST_GAIN else "current"
    service = TableStore.for_streams(spark, data_dir)
    pointer = [(chosen, *models[chosen][2:])]
    if not service.exists(POINTER) or [tuple(r) for r in service.read(POINTER).collect()] != pointer:
        service.write(spark.createDataFrame(pointer, "model string, model_paths array<string>, catalogue_paths array<string>").coalesce(1), POINTER)
    out = [(*row, name == chosen) for name, row in rows.items()]
    return spark.createDataFrame(out, "model string, n_train long, rmse double, n long, n_missing long, chosen boolean")


def in_service(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The model and catalogue that the last complete refresh chose; before the first, those of the inputs."""
    service = TableStore.for_streams(spark, data_dir)
    if not service.exists(POINTER):
        return six_effect_model(spark, data_dir), Workspace(spark, data_dir).movies()
    pointer = service.read(POINTER).first()
    return spark.read.parquet(*pointer["model_paths"]), spark.read.parquet(*pointer["catalogue_paths"])
