"""ALS fitting, the grid log, best-trial choice and the refit, checked by their laws."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest
from recsmith.operators import evaluation as E
from recsmith.operators import split as S
from recsmith.plans import training
from recsmith.sources.lake import read_table


@pytest.fixture(scope="module")
def split(spark, data_root):
    return S.temporal_split(read_table(spark, os.path.join(data_root, "sf0.01"), "ratings")).cache()


def _rmse(df):
    return E.rmse(df).first()["rmse"]


def test_tuning_curves_mark_one_trial_per_rank(spark, data_root):
    rows = training.tuning_curves(spark, os.path.join(data_root, "sf0.001"), ranks=[2, 3], reg_params=[0.1, 0.5]).collect()
    assert len(rows) == 4
    for rank in (2, 3):
        trials = [r for r in rows if r["rank"] == rank]
        best = min(trials, key=lambda r: (round(r["rmse"], 5), r["reg_param"]))
        assert [r["reg_param"] for r in trials if r["best_of_rank"]] == [best["reg_param"]]


def test_implicit_comparison_has_a_row_for_each_model(spark, data_root):
    from recsmith.plans import analytics, training

    root = os.path.join(data_root, "sf0.001")
    rows = {r.model: r for r in training.implicit_als_evaluation(spark, root).collect()}
    assert set(rows) == {"als_implicit", "als_explicit", "popularity"}
    popular = analytics.popularity_baseline_eval(spark, root).first()
    found = rows["popularity"]
    assert {r.n_users for r in rows.values()} == {popular.n_users}
    assert (found.precision_at_k, found.recall_at_k, found.ndcg_at_k) == (popular.precision_at_k, popular.recall_at_k, popular.ndcg_at_k)
    assert all(0 <= r.ndcg_at_k <= 1 and 0 < r.coverage <= 1 for r in rows.values())
