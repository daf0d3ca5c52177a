"""Ranking and rating metrics on small hand-computed lists."""

from __future__ import annotations

import math

import pytest
from recsmith.operators import evaluation as E


def test_ranking_metrics_average_users_unweighted(spark):
    lists = spark.createDataFrame(
        [("m", 1, 1, 1, None), ("m", 1, 2, 2, None), ("m", 2, 3, 1, None), ("m", 2, 4, 2, None)],
        "model string, user_id bigint, movie_id bigint, rank int, score double",
    )
    truth = spark.createDataFrame([(1, 1), (2, 3), (2, 4)], "user_id bigint, movie_id bigint")
    row = E.ranking_metrics(E.per_user_ranking_metrics(lists, truth, 2)).first()
    assert row["n_users"] == 2
    assert row["precision_at_k"] == 0.75
    assert row["recall_at_k"] == 1.0


def test_rank_gaps_close_and_duplicate_rows_count_once(spark):
    lists = spark.createDataFrame(
        [("m", 1, 7, 1, 0.9), ("m", 1, 7, 1, 0.9), ("m", 1, 8, 5, 0.1)],
        "model string, user_id bigint, movie_id bigint, rank int, score double",
    )
    truth = spark.createDataFrame([(1, 8)], "user_id bigint, movie_id bigint")
    row = E.per_user_ranking_metrics(lists, truth, 10).first()
    assert row["hits"] == 1
    assert row["dcg"] == pytest.approx(1 / math.log2(3))
    items = E.recs_item_lists(lists).first()
    assert list(items["items"]) == [7, 8]


def test_model_without_users_reports_zero(spark):
    per_user = spark.createDataFrame([], "model string, user_id bigint, hits int, precision double, recall double, dcg double, ndcg double")
    models = spark.createDataFrame([("empty",)], "model string")
    row = E.ranking_metrics(per_user, models).first()
    assert (row["n_users"], row["precision_at_k"], row["recall_at_k"], row["ndcg_at_k"]) == (0, 0.0, 0.0, 0.0)


def test_rating_metrics(spark):
    preds = spark.createDataFrame([(3.0, 4.0), (5.0, 4.0)], "rating double, prediction double")
    row = E.rating_metrics(preds).first()
    assert (row["n_rows"], row["rmse"], row["mae"]) == (2, 1.0, 1.0)
    empty = spark.createDataFrame([], "rating double, prediction double")
    row = E.rating_metrics(empty).first()
    assert row["n_rows"] == 0 and row["rmse"] is None and row["mae"] is None


def test_nested_lists_flatten_to_ranked_rows(spark):
    from recsmith.operators.evaluation import recs_flatten

    nested = spark.createDataFrame(
        [(1, [(10, 0.5), (11, 0.25)]), (2, []), (3, [(12, 1.0)])],
        "user_id bigint, recommendations array<struct<movie_id: bigint, rating: float>>",
    )
    rows = sorted(tuple(r) for r in recs_flatten(nested).collect())
    assert rows == [(1, 10, 1, 0.5), (1, 11, 2, 0.25), (3, 12, 1, 1.0)]
    assert dict(recs_flatten(nested).dtypes) == {"user_id": "bigint", "movie_id": "bigint", "rank": "int", "score": "double"}
