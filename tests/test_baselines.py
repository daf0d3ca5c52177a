"""Mean and popularity baselines and movie support."""

from __future__ import annotations

import pytest

from recsmith.operators import baselines as B

SPLIT = "user_id bigint, movie_id bigint, rating double, ts bigint, split string"


def test_item_mean_falls_back_to_the_global_mean(spark):
    train = spark.createDataFrame([(1, 10, 2.0), (2, 10, 4.0), (3, 20, 5.0)], "user_id bigint, movie_id bigint, rating double")
    target = spark.createDataFrame([(9, 10, 1.0), (9, 20, 1.0), (9, 30, 1.0)], "user_id bigint, movie_id bigint, rating double")
    got = {r["movie_id"]: r["prediction"] for r in B.item_mean_predict(train, target).collect()}
    assert got[10] == 3.0 and got[20] == 5.0 and got[30] == pytest.approx(11 / 3)


def test_global_mean_is_null_without_training_rows(spark):
    train = spark.createDataFrame([], "user_id bigint, movie_id bigint, rating double")
    target = spark.createDataFrame([(1, 1, 3.0)], "user_id bigint, movie_id bigint, rating double")
    assert B.global_mean_predict(train, target).first()["prediction"] is None
    assert B.item_mean_predict(train, target).first()["prediction"] is None


def test_popularity_counts_rows_not_ratings_and_breaks_ties_by_id(spark):
    rows = [(u, 1, 1.0, u, "train") for u in range(3)] + [(9, 2, 5.0, 1, "val"), (8, 3, 5.0, 1, "train"), (7, 4, 5.0, 1, "test")]
    split = spark.createDataFrame(rows, SPLIT)
    top = [(r["rank"], r["movie_id"], r["n_ratings"]) for r in B.popularity_top_n(split, 10).orderBy("rank").collect()]
    assert top == [(1, 1, 3), (2, 2, 1), (3, 3, 1)]


def test_popularity_recs_give_every_user_the_same_list(spark):
    rows = [(u, m, 4.0, m, "train") for u in range(3) for m in range(u + 1)]
    split = spark.createDataFrame(rows, SPLIT)
    users = spark.createDataFrame([(5,), (6,)], "user_id bigint")
    recs = B.popularity_recs(users, B.popularity_top_n(split, 2)).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append((r["rank"], r["movie_id"]))
    assert sorted(by_user[5]) == sorted(by_user[6]) == [(1, 0), (2, 1)]


def test_relevance_threshold_is_inclusive_and_not_range_checked(spark):
    rows = [(1, 1, 4.0, 1, "test"), (1, 2, 3.9, 1, "test"), (1, 3, 45.0, 1, "test"), (1, 4, 5.0, 1, "train"), (2, 1, 1.0, 1, "test")]
    got = B.relevant_items(spark.createDataFrame(rows, SPLIT)).collect()
    assert [(r["user_id"], list(r["relevant"])) for r in got] == [(1, [1, 3])]


def test_eligibility_counts_repeats(spark):
    rows = [(1, 7, 4.0, 1, "train")] * 20 + [(1, 8, 4.0, 1, "train")] * 19 + [(1, 8, 4.0, 1, "test")]
    got = {r["movie_id"]: r["n_ratings"] for r in B.eligible_movies(spark.createDataFrame(rows, SPLIT)).collect()}
    assert got == {7: 20}
