"""Uptake of recommendations and their reasons on small rows made for the tests."""

from __future__ import annotations

import datetime

import numpy as np
from pyspark.sql import functions as F

from recsmith.operators.feedback import recommendation_reasons, recommendation_uptake

SHOWN = "request_id long, requested_at timestamp, user_id long, rank int, movie_id long"
RATINGS = "user_id long, movie_id long, rating double, ts long"


def _at(seconds: float) -> datetime.datetime:
    return datetime.datetime.fromtimestamp(seconds, datetime.timezone.utc)


def _uptake(spark, shown, ratings, **options):
    found = recommendation_uptake(spark.createDataFrame(shown, SHOWN), spark.createDataFrame(ratings, RATINGS), **options)
    return {row["rank"]: tuple(row)[1:] for row in found.collect()}


def test_uptake_of_hand_made_requests(spark):
    shown = [
        (1, _at(100.0), 7, 1, 10),  # rated at the very time of the request: known
        (2, _at(99.5), 7, 1, 10),  # the same rating comes half a second later: taken and liked
        (3, _at(10.0), 7, 2, 11),  # two first ratings at one time, the higher one counts
        (4, _at(10.0), 7, 2, 12),  # liked only at the second later rating: taken, not liked
        (5, _at(10.0), 8, 2, 12),  # never rated
        (6, _at(900.0), 7, 3, 12),  # all known
    ]
    ratings = [
        (7, 10, 5.0, 100), (7, 11, 2.0, 50), (7, 11, 4.0, 50), (7, 12, 3.5, 60), (7, 12, 5.0, 70), (9, 12, 5.0, 70),
    ]
    wanted = {1: (2, 1, 1, 1, 1.0), 2: (3, 0, 2, 1, 2 / 3), 3: (1, 1, 0, 0, None)}
    assert _uptake(spark, shown, ratings) == wanted
    assert _uptake(spark, shown, ratings * 3, max_rows_per_task=1) == wanted
    assert _uptake(spark, shown[:0], ratings) == {}
    assert _uptake(spark, shown[4:5], []) == {2: (1, 0, 0, 0, 0.0)}


def test_uptake_equals_brute_force(spark):
    random = np.random.default_rng(4)
    draw = lambda high, n: random.integers(0, high, n).tolist()
    ratings = list(zip(draw(6, 300), draw(8, 300), [0.5 * (1 + r) for r in draw(10, 300)], draw(500, 300)))
    shown = [(i, _at(t), u, r + 1, m) for i, (t, u, r, m) in enumerate(zip(draw(500, 200), draw(7, 200), draw(4, 200), draw(9, 200)))]
    wanted = {}
    for _, at, user, rank, movie in shown:
        own = [(ts, rating) for u, m, rating, ts in ratings if (u, m) == (user, movie)]
        known = any(ts <= at.timestamp() for ts, _ in own)
        taken = bool(own) and not known
        liked = taken and max(rating for ts, rating in own if ts == min(own)[0]) >= 4
        wanted[rank] = np.add(wanted.get(rank, (0, 0, 0, 0)), (1, known, taken, liked))
    found = _uptake(spark, shown, ratings)
    assert {rank: counts[:4] for rank, counts in found.items()} == {rank: tuple(counts) for rank, counts in wanted.items()}


def test_uptake_of_rows_without_ids(spark):
    """A list row without a movie or user is shown but never rated; repeated requests count each time."""
    shown = [(1, _at(10.0), 7, 1, None), (2, _at(10.0), None, 1, 10), (3, _at(10.0), 7, 1, 10), (3, _at(10.0), 7, 1, 10)]
    ratings = [(7, 10, 4.0, 50), (7, 10, 4.0, 50), (8, 10, 5.0, 50), (7, 11, 5.0, 50)]
    assert _uptake(spark, shown, ratings) == {1: (4, 0, 2, 2, 0.5)}
    assert _uptake(spark, shown[:2], ratings) == {1: (2, 0, 0, 0, 0.0)}


def test_uptake_joins_only_ratings_of_shown_movies(spark):
    """Most ratings are of movies that were never shown; they are dropped before the join deals out its rows."""
    shown, ratings = spark.createDataFrame([], SHOWN), spark.createDataFrame([], RATINGS)
    plan = recommendation_uptake(shown, ratings)._jdf.queryExecution().optimizedPlan().toString()
    dealt = plan[plan.index("Generate explode"):]
    assert "Join LeftSemi" in dealt and dealt.index("Join LeftSemi") < dealt.index("min(struct(ts")


def test_reasons_of_hand_made_recommendations(spark):
    vectors = {1: [1.0, 0.0], 2: [3.0, 0.1], 3: [3.0, 0.1], 4: [-1.0, 0.0], 5: [0.0, 0.0]}
    factors = spark.createDataFrame(list(vectors.items()), "id long, features array<float>")
    ratings = [(7, 1, 5.0, 1), (7, 3, 4.0, 1), (7, 2, 4.5, 2), (7, 2, 4.5, 3), (8, 4, 5.0, 1), (8, 5, 5.0, 1), (9, 1, 3.5, 1)]
    recs = [(7, 1, 1), (7, 2, 2), (8, 1, 1), (9, 1, 2), (7, 3, 99), (6, 1, 1)]
    usable = spark.createDataFrame(ratings, RATINGS)
    for most in (1, 1000):
        found = recommendation_reasons(
            spark.createDataFrame(recs, "user_id long, rank int, movie_id long"), usable, factors, max_rows_per_task=most
        )
        rows = {(r.user_id, r["rank"]): r.reason_id for r in found.collect()}
        assert rows == {(7, 1): 2, (7, 2): 3, (8, 1): None, (9, 1): None, (7, 3): None, (6, 1): None}
    assert found.where(F.col("reason_id") == 3).first().similarity > 0.999999
