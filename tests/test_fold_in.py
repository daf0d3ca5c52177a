"""Folding unknown users into a saved model, against NumPy least squares."""

from __future__ import annotations

import os

import numpy as np
import pytest

from recsmith.operators.fold_in import fold_in_users
from recsmith.plans import scoring
from recsmith.sources.lake import read_table

ROWS = "user_id long, movie_id long, rating double"


@pytest.mark.parametrize("rank", [1, 2, 10])
def test_vectors_equal_least_squares(spark, rank):
    random = np.random.default_rng(rank)
    factors = {m: random.normal(size=rank).astype(np.float32) for m in range(30)}
    # User 3 has far more ratings than the others, user 4 only rates a movie without factors.
    rows = [(u, int(m), float(r)) for u in range(3) for m, r in zip(random.integers(0, 30, 6 + u), random.integers(1, 11, 9) / 2)]
    rows += [(3, int(m), float(m % 5 + 1)) for m in random.integers(0, 30, 5000)] + [(4, 99, 4.0), (0, 99, 1.0)]
    movies = spark.createDataFrame([(m, v.tolist()) for m, v in factors.items()], "id long, features array<float>")
    found = fold_in_users(spark.createDataFrame(rows, ROWS).repartition(8), movies, 0.1, max_rows_per_task=100)
    found = {r.id: np.array(r.features) for r in found.collect()}
    assert set(found) == {0, 1, 2, 3}
    for user, vector in found.items():
        rated = [(factors[m].astype(float), r) for u, m, r in rows if u == user and m in factors]
        v, r = np.array([x for x, _ in rated]), np.array([y for _, y in rated])
        wanted = np.linalg.solve(v.T @ v + 0.1 * len(r) * np.eye(rank), v.T @ r)
        np.testing.assert_allclose(vector, wanted, rtol=1e-9, atol=1e-12)


def test_single_rating(spark):
    movies = spark.createDataFrame([(1, [1.0])], "id long, features array<float>")
    vector = fold_in_users(spark.createDataFrame([(7, 1, 4.0)], ROWS), movies, 0.1).first().features
    assert vector == pytest.approx([4 / 1.1])
    assert fold_in_users(spark.createDataFrame([], ROWS), movies).count() == 0


def test_every_unknown_user_gets_a_full_list(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    lists = scoring.fold_in_recommendations(spark, root).toPandas()
    candidates = scoring.restrict_factors(spark, root).count()
    known = {r.id for r in read_table(spark, root, "user_factors").select("id").collect()}
    assert len(lists) and not known & set(lists.user_id)
    assert (lists.groupby("user_id").size() == min(20, candidates)).all()
    for _, rows in lists.groupby("user_id"):
        rows = rows.sort_values("rank")
        order = rows.sort_values(["score", "movie_id"], ascending=[False, True])
        assert rows["rank"].tolist() == list(range(1, len(rows) + 1)) and rows.movie_id.tolist() == order.movie_id.tolist()
