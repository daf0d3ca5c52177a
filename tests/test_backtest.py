"""The popularity blend and the calendar backtest on small ratings made for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from recsmith.operators.factors import FactorModel, recommend_blended
from recsmith.operators.split import temporal_split
from recsmith.plans.training import calendar_backtest, popularity_blend_tuning

RATINGS = "user_id long, movie_id long, rating double, ts long"


def _second(year: int) -> int:
    return int(datetime(year, 1, 1, tzinfo=timezone.utc).timestamp())


def _ratings(n: int, users: int, movies: int) -> list[tuple]:
    random = np.random.default_rng(8)
    draw = lambda high: random.integers(0, high, n).tolist()
    times = random.integers(_second(1998), _second(2012), n).tolist()
    return list(zip(draw(users), draw(movies), [0.5 * (1 + r) for r in draw(10)], times))


def test_blended_lists_equal_brute_force(spark):
    random = np.random.default_rng(2)
    users = {u: random.normal(size=3).round(2).tolist() for u in (-4, 0, 5, 9)}
    movies = {m: random.normal(size=3).round(2).tolist() for m in range(12)}
    support = {m: 20 + 7 * (m % 5) for m in range(10)}
    table = lambda vectors: spark.createDataFrame(list(vectors.items()), "id long, features array<double>")
    found = recommend_blended(
        spark.createDataFrame([(u,) for u in (-4, 0, 5, 77)], "user_id long"),
        FactorModel(table(users), table(movies)),
        spark.createDataFrame(list(support.items()), "movie_id long, n_ratings long"),
        (0.0, 0.3, 3.0),
        4,
    )
    wanted = set()
    for weight in (0.0, 0.3, 3.0):
        for user in (-4, 0, 5):
            score = {m: np.dot(users[user], movies[m]) + weight * np.log(support[m]) for m in support}
            best = sorted(support, key=lambda m: (-round(score[m], 9), m))[:4]
            wanted |= {(str(weight), user, movie, at) for at, movie in enumerate(best, 1)}
    assert {(r.model, r.user_id, r.movie_id, r["rank"]) for r in found.collect()} == wanted


def test_the_choice_of_the_blend_never_sees_test_rows(spark, scratch_dir):
    ratings = spark.createDataFrame(_ratings(1500, 40, 12), RATINGS).dropDuplicates(["user_id", "ts"])
    split = temporal_split(ratings).orderBy("user_id", "ts").coalesce(1)
    split.drop("split").write.parquet(f"{scratch_dir}/one/ratings.parquet")
    test = (F.col("split") == "test") & (F.col("movie_id") % 2 == 0)
    changed = split.withColumn("rating", F.when(test, 0.5).otherwise(F.col("rating")))
    changed.drop("split").write.parquet(f"{scratch_dir}/two/ratings.parquet")
    one, two = ([tuple(r) for r in popularity_blend_tuning(spark, f"{scratch_dir}/{name}").collect()] for name in ("one", "two"))
    assert [row[1] for row in one] == pytest.approx([row[1] for row in two], abs=1e-3)
    assert [row[2] for row in one] == [row[2] for row in two]
    assert sum(row[2] for row in one) == 1 and [row[3] is not None for row in one] == [row[2] for row in one]
    assert [row[3] for row in one] != [row[3] for row in two]


def test_backtest_equals_brute_force(spark, scratch_dir):
    rows = _ratings(600, 30, 10) + [(1, 1, 9.0, _second(2001)), (1, None, 4.0, _second(2001))]
    spark.createDataFrame(rows, RATINGS).write.parquet(f"{scratch_dir}/ratings.parquet")
    found = {r.cut_year: r for r in calendar_backtest(spark, scratch_dir, (1996, 2000, 2011, 2015)).collect()}
    sound = rows[:-2]
    for year, until in ((1996, 2000), (2000, 2011), (2011, 2015), (2015, 9999)):
        train = [r for r in sound if r[3] < _second(year)]
        test = [r for r in sound if _second(year) <= r[3] < (_second(until) if until < 9999 else 2**40)]
        warm = [r for r in test if r[0] in {t[0] for t in train} and r[1] in {t[1] for t in train}]
        row = found[year]
        assert (row.n_train, row.n_test, row.n_warm) == (len(train), len(test), len(warm))
        if not warm:
            assert tuple(row)[4:] == (None,) * 5
            continue
        rmse = lambda guess: np.sqrt(np.mean([(guess(r) - r[2]) ** 2 for r in warm]))
        assert row.rmse_global_mean == pytest.approx(rmse(lambda r: np.mean([t[2] for t in train])))
        assert row.rmse_item_mean == pytest.approx(rmse(lambda r: np.mean([t[2] for t in train if t[1] == r[1]])))
        assert row.rmse_als > 0
        # With ten movies the popularity list holds them all, most rated first.
        counts = {m: sum(t[1] == m for t in train) for m in {t[1] for t in train}}
        order = sorted(counts, key=lambda m: (-counts[m], m))[:10]
        ndcg = []
        for user in {t[0] for t in train}:
            liked = {r[1] for r in test if r[0] == user and r[2] >= 4}
            if liked:
                gain = sum(1 / np.log2(at + 2) for at, m in enumerate(order) if m in liked)
                ndcg.append(gain / sum(1 / np.log2(at + 2) for at in range(min(10, len(liked)))))
        assert row.ndcg_popularity == pytest.approx(np.mean(ndcg))
        assert 0 <= row.ndcg_als <= 1
