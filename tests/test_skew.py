"""Joins on keys that hold most of a table: split over tasks, with unchanged results."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from recsmith.operators import baselines as B
from recsmith.operators import lookups as L
from recsmith.operators.skew import join_spread

REQ = "request_id bigint, requested_at timestamp, endpoint string, user_id bigint, movie_id bigint, query string, k int"
T0 = datetime.datetime(2026, 10, 1)
HOT_ROWS = 2000
# Makes the hot keys of these small tables hot.
LIMIT = 250


@pytest.fixture()
def shuffled(spark):
    """Joins as on large tables: no broadcasts, and no merging of small partitions."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.set(name, value)


def _tasks(df, hot) -> int:
    return df.where(hot).select(F.spark_partition_id().alias("task")).distinct().count()


def _requests(spark, endpoint, column, hot, others):
    """Made-up log in which most requests name one key."""
    values = [hot] * HOT_ROWS + others
    place = {"user_id": 3, "query": 5}[column]
    rows = [[i, T0, endpoint, None, None, None, 2] for i in range(len(values))]
    for row, value in zip(rows, values):
        row[place] = value
    return spark.createDataFrame(rows, REQ)


def _movies(spark):
    rows = [(m, f"{'The ' * (m % 3)}Movie {m}", "Drama") for m in range(40)]
    return spark.createDataFrame(rows, "movie_id bigint, title string, genres string")


def _same(found, plain) -> bool:
    return sorted(map(str, found.collect())) == sorted(map(str, plain.collect()))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_equals_a_plain_join(shuffled, how):
    rows = shuffled.createDataFrame([(i, None if i % 50 == 0 else i % 7 and 1) for i in range(3000)], "id long, k int")
    table = shuffled.createDataFrame([(1, "a"), (1, "b"), (5, "c"), (None, "d")], "k int, name string")
    spread = join_spread(rows, table, "k", ["id"], how, LIMIT)
    assert _same(spread.select("id", "k", "name"), rows.join(table, "k", how).select("id", "k", "name"))
    assert _tasks(spread, F.col("k") == 1) > 4


def test_recommendations_of_one_hot_user(shuffled):
    validated = L.validate_requests(_requests(shuffled, "recommendations", "user_id", 5, list(range(50))))
    lists = shuffled.createDataFrame(
        [("als", u, m, r, 1.0 / r) for u in range(50) for r, m in enumerate(range(u % 5, 20), 1)],
        "model string, user_id bigint, movie_id bigint, rank int, score double",
    )
    joined = L.requested_rows(L.valid_requests(validated, "recommendations"), lists, "user_id", LIMIT)
    assert _tasks(joined, F.col("user_id") == 5) > 4
    found = L.user_recommendation_lookup(validated, lists, _movies(shuffled), max_rows_per_task=LIMIT)
    assert _same(found, L.user_recommendation_lookup(validated, lists, _movies(shuffled))) and found.count() == 2 * (HOT_ROWS + 50)


def test_history_of_one_hot_user(shuffled):
    validated = L.validate_requests(_requests(shuffled, "history", "user_id", 5, list(range(50))))
    ratings = shuffled.createDataFrame(
        [(u, m, float(m % 5 + 1), 100) for u in range(50) for m in range(10)], "user_id long, movie_id long, rating double, ts long"
    )
    history = L.top_rated_per_user(ratings)
    joined = L.requested_rows(L.valid_requests(validated, "history"), history, "user_id", LIMIT)
    assert _tasks(joined, F.col("user_id") == 5) > 4
    found = L.user_history_lookup(validated, history, _movies(shuffled), max_rows_per_task=LIMIT)
    assert _same(found, L.user_history_lookup(validated, history, _movies(shuffled))) and found.count() == 2 * (HOT_ROWS + 50)


def test_search_for_one_hot_query(shuffled):
    validated = L.validate_requests(_requests(shuffled, "search", "query", "MOVIE", ["the", "the movie 7", "x"]))
    requests = L.valid_requests(validated, "search").withColumn("q", F.lower("query"))
    joined = L.requested_rows(requests, L.title_matches(requests, _movies(shuffled)), "q", LIMIT)
    assert _tasks(joined, F.col("q") == "movie") > 4
    found = L.title_search(validated, _movies(shuffled), max_rows_per_task=LIMIT)
    assert _same(found, L.title_search(validated, _movies(shuffled))) and found.count() == 2 * (HOT_ROWS + 1) + 1


def test_mean_of_one_hot_movie(shuffled):
    schema = "user_id long, movie_id long, rating double"
    train = shuffled.createDataFrame([(u, u % 9, float(u % 5)) for u in range(90)], schema)
    target = shuffled.createDataFrame([(u, 1 if u % 10 else u, 3.0) for u in range(HOT_ROWS)], schema)
    found = B.item_mean_predict(train, target, max_rows_per_task=LIMIT)
    assert _tasks(found, F.col("movie_id") == 1) > 4
    assert _same(found, B.item_mean_predict(train, target)) and found.count() == HOT_ROWS
