"""Checks of recommendation lists before publication."""

from __future__ import annotations

import os

from recsmith.operators import list_checks as C
from recsmith.plans import analytics
from recsmith.sources.lake import read_table

SCHEMA = "model string, user_id long, movie_id long, rank int, score double"
NAN = float("nan")


def _list(user, movies, scores=None, ranks=None, model="als"):
    ranks = ranks or range(1, len(movies) + 1)
    return [(model, user, m, r, s) for m, r, s in zip(movies, ranks, scores or [None] * len(movies))]


def _failed(spark, rows, length=3):
    table = C.distinct_list_rows(spark.createDataFrame(rows, SCHEMA))
    users = spark.createDataFrame([(u,) for u in range(1, 20)], "user_id long")
    return {r.user_id: set(r.failed) for r in C.check_lists(table, users, length).collect()}


def test_each_check(spark):
    # Made-up lists, one for each case.
    rows = _list(1, [7, 8, 9], [3.0, 2.0, 2.0]) * 2  # sound, though every row is repeated
    rows += _list(2, [7, 8, 9], ranks=[1, 2, 4]) + _list(3, [7, 8, 9], ranks=[2, 3, 4]) + _list(4, [7, 8, 9], ranks=[1, 2, 2])
    rows += _list(5, [7, 8, 7]) + _list(6, [7, 7, 8, 9], [1.0, 2.0, 1.0, 1.0], [1, 1, 2, 3])
    rows += _list(7, [7, 8, 9], [2.0, None, 3.0]) + _list(8, [7, 8, 9], [2.0, NAN, 1.0]) + _list(9, [7, 8, 9, 10], [1.0, 3.0, 2.0, 1.0])
    rows += _list(10, [7, 8]) + _list(77, [7])
    assert _failed(spark, rows) == {
        1: set(), 2: {"rank_gap"}, 3: {"rank_gap"}, 4: {"rank_gap"}, 5: {"repeated_movie"}, 6: {"rank_gap"},
        7: {"score_rise"}, 8: set(), 9: {"score_rise"}, 10: {"short_list"}, 77: {"short_list", "unknown_user"},
    }


def test_sound_and_faulty_lists_are_written_apart(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "sf0.001")
    counts = analytics.rec_lists_validation(spark, root, scratch_dir).toPandas()
    assert (counts.groupby("model").size() == 6).all()
    published, held = (spark.read.parquet(f"{scratch_dir}/{name}") for name in ("published", "quarantine"))
    rows = read_table(spark, root, "rec_lists")
    assert published.unionByName(held.drop("failed")).exceptAll(rows.distinct()).count() == 0
    assert published.count() + held.count() == rows.distinct().count()
    sound = published.select("model", "user_id").distinct().groupBy("model").count().collect()
    counted = counts[(counts.check_name == "sound") & (counts.n_lists > 0)]
    assert {r.model: r["count"] for r in sound} == dict(zip(counted.model, counted.n_lists))
    assert held.where("size(failed) = 0").count() == 0
