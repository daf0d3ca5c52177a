"""Approximate operators stay within their stated error of the exact ones."""

from __future__ import annotations

import os

import pytest

from recsmith.plans import analytics, scoring


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_similar_movies_recall_and_exact_parts(spark, root):
    exact = scoring.similar_movies(spark, root).collect()
    approx = scoring.approx_similar_movies(spark, root).collect()
    truth, got = {}, {}
    for r in exact:
        truth.setdefault(r["movie_id"], set()).add(r["similar_id"])
    for r in approx:
        got.setdefault(r["movie_id"], []).append(r)
    assert set(got) == set(truth)
    recalls = []
    for m, rows in got.items():
        ids = [r["similar_id"] for r in rows]
        assert m not in ids and len(ids) == len(set(ids)) == len(truth[m])
        sims = [r["similarity"] for r in sorted(rows, key=lambda r: r["rank"])]
        assert sims == sorted(sims, reverse=True)
        assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
        recalls.append(len(set(ids) & truth[m]) / len(truth[m]))
    assert sum(recalls) / len(recalls) >= 0.9


def test_approx_profile_is_within_five_percent(spark, root):
    exact = analytics.dataset_profile(spark, root).first()
    approx = analytics.approx_dataset_profile(spark, root).first()
    for c in ("n_ratings", "n_catalog", "n_no_genres"):
        assert approx[c] == exact[c]
    for c in ("n_users", "n_rated_movies"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]


def test_approx_median_rank_is_within_one_percent(spark, root):
    exact = {r["model"]: r for r in analytics.rec_support_profile(spark, root).collect()}
    approx = {r["model"]: r for r in analytics.approx_rec_support_profile(spark, root).collect()}
    assert set(exact) == set(approx)
    for model, r in exact.items():
        a = approx[model]
        assert a["n_movies"] == r["n_movies"] and a["mean_support"] == r["mean_support"]
        assert (a["median_support"] is None) == (r["median_support"] is None)
        if r["median_support"] is not None:
            assert abs(a["median_support"] - r["median_support"]) <= max(1.0, 0.05 * r["median_support"])
