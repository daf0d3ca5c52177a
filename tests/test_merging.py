"""Merging rating drops: the latest sound rating holds, and merging is repeatable."""

from __future__ import annotations

import os

import numpy as np
import pytest
from recsmith.operators.merging import merge_ratings
from recsmith.plans import stages

SCHEMA = "user_id long, movie_id long, rating double, ts long"
T = 1_600_000_000


def _latest(rows):
    best = {}
    for user, movie, rating, ts in rows:
        best[user, movie] = max(best.get((user, movie), (ts, rating)), (ts, rating))
    return best


def test_latest_sound_rating_holds(spark):
    stored = [(1, 1, 3.0, T), (1, 1, 4.0, T + 5), (1, 2, 2.0, T), (1, 3, 5.0, T), (2, 1, 9.0, T)]
    # Made-up drop: a tie, an older row, a repeat, a new pair, and rows that aren't sound.
    drop = [(1, 1, 4.5, T + 5), (1, 2, 5.0, T - 9), (1, 3, 5.0, T), (2, 1, 1.0, T), (3, 3, 4.2, T), (1, 2, None, T + 9)]
    merged = merge_ratings(spark.createDataFrame(stored, SCHEMA), spark.createDataFrame(drop, SCHEMA))
    assert sorted(map(tuple, merged.collect())) == [
        (1, 1, 4.5, T + 5, "updated"), (1, 2, 2.0, T, "unchanged"), (1, 3, 5.0, T, "unchanged"), (2, 1, 1.0, T, "new"),
    ]


def test_merging_again_and_in_any_order_changes_nothing(spark):
    random = np.random.default_rng(8)
    draw = lambda n: [(int(u), int(m), float(r) / 2, T + int(t)) for u, m, r, t in random.integers(1, [6, 6, 11, 40], (n, 4))]
    stored, drop = draw(60), draw(60)
    once = merge_ratings(spark.createDataFrame(stored, SCHEMA), spark.createDataFrame(drop, SCHEMA)).drop("change")
    wanted = {(u, m): (ts, r) for (u, m), (ts, r) in _latest(stored + drop).items()}
    assert {(r.user_id, r.movie_id): (r.ts, r.rating) for r in once.collect()} == wanted
    again = merge_ratings(once, spark.createDataFrame(drop[::-1] * 2, SCHEMA))
    assert {(r.user_id, r.movie_id): (r.ts, r.rating) for r in again.collect()} == wanted
    assert {r.change for r in again.collect()} == {"unchanged"}


def test_output_may_not_replace_its_own_input(spark, scratch_dir):
    spark.createDataFrame([(1, 1, 3.0, T)], SCHEMA).write.parquet(f"{scratch_dir}/ratings")
    with pytest.raises(ValueError, match="reads"):
        stages.merge_rating_drop(spark, scratch_dir, scratch_dir + "/")
