"""The refresh compares two models and swaps them only when it is done."""

from __future__ import annotations

import shutil

import pytest

from halfstar.plans import models, refresh
from halfstar.plans.ingest import append_rating_drop
from halfstar.sources.store import TableStore


def test_a_refresh_takes_over_whole_or_not_at_all(spark, data_root, folder, monkeypatch):
    for table in ("ratings", "movies", "rating_feed", "rating_lines", "movie_lines"):
        shutil.copy(f"{data_root}/sf0.001/{table}.parquet", folder)
    old = refresh.in_service(spark, folder)[0].count()
    assert old == models.six_effect_model(spark, folder).count()
    write = TableStore.write

    def stopped(self, df, name, *args, **more):
        if name == refresh.POINTER:
            raise RuntimeError("stopped")
        return write(self, df, name, *args, **more)

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "write", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.weekly_refresh(spark, folder)
    assert refresh.in_service(spark, folder)[0].count() == old
    got = {r["model"]: r for r in refresh.weekly_refresh(spark, folder).collect()}
    want = models.model_six_shrunk(spark, folder).first()
    assert all(abs(got["current"][c] - want[c]) < 1e-9 for c in ("rmse", "n", "n_missing"))
    assert got["refreshed"]["n_train"] == append_rating_drop(spark, folder).count() and got["refreshed"]["n"] == want["n"]
    better = "refreshed" if got["refreshed"]["rmse"] < got["current"]["rmse"] - 1e-9 else "current"
    assert [name for name, r in got.items() if r["chosen"]] == [better]
    model, catalogue = refresh.in_service(spark, folder)
    assert model.where("effect = 'mu'").first()["n"] == got[better]["n_train"] and catalogue.columns == ["movieId", "title", "genres"]
    # A rerun writes nothing.
    monkeypatch.setattr(TableStore, "write", stopped)
    assert {r["model"]: r for r in refresh.weekly_refresh(spark, folder).collect()} == got
