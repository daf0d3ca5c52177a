"""Batch answers to the request log: validation, search, history and recommendation lookups."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from recsmith.operators import lookups as L
from recsmith.operators.split import usable_ratings
from recsmith.sources.lake import read_table

REQ = "request_id bigint, requested_at timestamp, endpoint string, user_id bigint, movie_id bigint, query string, k int"
T0 = datetime.datetime(2026, 10, 1)


def _requests(spark, rows):
    return spark.createDataFrame([(i, T0, *r) for i, r in rows], REQ)


def test_validation_reasons_and_effective_k(spark):
    # Made-up request log rows, one per rule.
    rows = [
        (1, ("recommendations", 5, None, None, None)),
        (2, ("recommendations", 5, None, None, 21)),
        (3, ("recommendations", None, None, None, 0)),
        (4, ("history", 5, None, None, 50)),
        (5, ("similar", None, 9, None, 51)),
        (6, ("search", None, None, "", 5)),
        (7, ("search", None, None, "   ", 5)),
        (8, ("stats", None, None, None, None)),
        (8, ("stats", None, None, None, None)),
        (9, ("similar", None, None, None, -1)),
    ]
    got = {r["request_id"]: (r["k_used"], r["valid"], r["reason"]) for r in L.validate_requests(_requests(spark, rows)).collect()}
    assert got == {
        1: (10, True, None), 2: (21, False, "k_out_of_range"), 3: (0, False, "missing_argument"),
        4: (50, True, None), 5: (51, False, "k_out_of_range"), 6: (5, False, "missing_argument"),
        7: (5, True, None), 8: (None, True, None), 9: (-1, False, "missing_argument"),
    }


def _brute_search(titles, query, k):
    q = query.lower()
    hits = [(len(t), m, t) for m, t in titles if t is not None and q in t.lower()]
    return [m for _, m, _ in sorted(hits)[:k]]


def test_title_search_is_literal_and_case_insensitive(spark, data_root):
    movies = read_table(spark, os.path.join(data_root, "sf0.01"), "movies")
    titles = [(r["movie_id"], r["title"]) for r in movies.select("movie_id", "title").collect()]
    queries = ["a", "Th", "the", "THE", " (19", "100%", "_", "%", "love", "zzzz", "é", "war ", ", the"]
    rows = [(i + 1, ("search", None, None, q, 50)) for i, q in enumerate(queries)]
    got = {}
    for r in L.title_search(L.validate_requests(_requests(spark, rows)), movies).collect():
        got.setdefault(r["request_id"], []).append((r["position"], r["movie_id"]))
    for i, q in enumerate(queries):
        want = _brute_search(titles, q, 50)
        assert [m for _, m in sorted(got.get(i + 1, []))] == want, q
    assert sorted(got.get(3, [])) == sorted(got.get(4, []))


def test_history_lookup_never_exceeds_the_stored_depth(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    ratings = read_table(spark, root, "ratings")
    history = L.top_rated_per_user(usable_ratings(ratings), 20)
    user = history.groupBy("user_id").count().where("count = 20").first()["user_id"]
    rows = [(1, ("history", user, None, None, 50)), (2, ("history", user, None, None, 3)), (3, ("history", -5, None, None, 3))]
    out = L.user_history_lookup(L.validate_requests(_requests(spark, rows)), history, read_table(spark, root, "movies"))
    counts = {r["request_id"]: r["count"] for r in out.groupBy("request_id").count().collect()}
    assert counts == {1: 20, 2: 3}


def test_recommendation_lookup_uses_rank_order_and_placeholders(spark):
    recs = spark.createDataFrame(
        [("als", 1, 10, 2, 0.123456), ("als", 1, 11, 1, None), ("als", 1, 11, 1, None), ("als", 1, 12, 4, 0.5), ("popularity", 1, 13, 1, None)],
        "model string, user_id bigint, movie_id bigint, rank int, score double",
    )
    movies = spark.createDataFrame([(10, "Ten (1990)", "Drama"), (11, None, None)], "movie_id bigint, title string, genres string")
    rows = [(1, ("recommendations", 1, None, None, 2)), (2, ("recommendations", 2, None, None, 5))]
    out = L.user_recommendation_lookup(L.validate_requests(_requests(spark, rows)), recs, movies).orderBy("rank").collect()
    assert [(r["request_id"], r["rank"], r["movie_id"], r["score"], r["title"], r["genres"]) for r in out] == [
        (1, 1, 11, None, None, None), (1, 2, 10, 0.1235, "Ten (1990)", "Drama")
    ]
    stats = L.serving_stats(recs, movies, spark.createDataFrame([], "id bigint, features array<float>")).first()
    assert (stats["n_users"], stats["n_movies"], stats["factor_rank"]) == (1, 2, 0)


def test_missing_catalog_rows_get_placeholders(spark):
    rows = spark.createDataFrame([(1, 99)], "user_id bigint, movie_id bigint")
    movies = spark.createDataFrame([(1, "x", "y")], "movie_id bigint, title string, genres string")
    r = L.attach_movie_metadata(rows, movies).first()
    assert (r["title"], r["genres"]) == ("?", "")
    assert L.attach_movie_metadata(rows, movies).where(F.col("title").isNull()).count() == 0


def test_catalog_is_never_broadcast(spark, data_root):
    """Spark would judge the catalog by its small compressed file, and the driver would hold it in memory."""
    rows = spark.createDataFrame([(1, 99)], "user_id bigint, movie_id bigint")
    named = L.attach_movie_metadata(rows, read_table(spark, os.path.join(data_root, "sf0.001"), "movies"))
    assert "Broadcast" not in named._jdf.queryExecution().executedPlan().toString()


def test_batch_answers_equal_the_single_lookups(spark, data_root):
    from recsmith.plans import serving

    root = os.path.join(data_root, "sf0.001")
    answers = serving.answer_lookup_requests(spark, root)
    stats = serving.serving_stats(spark, root).first()
    stats_rows = answers.where(F.col("endpoint") == "stats").collect()
    valid = serving.validated_requests(spark, root)
    n_stats = valid.where(F.col("valid") & (F.col("endpoint") == "stats")).count()
    assert len(stats_rows) == n_stats
    for row in stats_rows:
        assert (row["n_users"], row["n_movies"], row["factor_rank"]) == (
            stats["n_users"], stats["n_movies"], stats["factor_rank"]
        )
    expected = {
        "recommendations": serving.user_recommendation_lookup(spark, root).count(),
        "history": serving.user_history_lookup(spark, root).count(),
        "similar": serving.similar_movie_lookup(spark, root).count(),
        "search": serving.title_search(spark, root).count(),
    }
    got = {r["endpoint"]: r["n"] for r in answers.groupBy("endpoint").agg(F.count(F.lit(1)).alias("n")).collect()}
    for endpoint, n in expected.items():
        assert got.get(endpoint, 0) == n


def test_title_index_is_never_broadcast(spark, data_root):
    """The catalog file is small, but the index of all substrings of its titles can exceed the driver's memory."""
    movies = read_table(spark, os.path.join(data_root, "sf0.001"), "movies")
    matches = L.title_matches(spark.createDataFrame([("th",), ("love",)], "q string"), movies)
    lines = matches._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()
    inside = None
    for line in lines:
        depth = len(line) - len(line.lstrip(" :+-*()0123456789"))
        if inside is not None and depth <= inside:
            inside = None
        if "BroadcastExchange" in line and inside is None:
            inside = depth
        assert not (inside is not None and "Generate explode" in line and "movie_id#" in line), line
    assert any("Generate explode" in line and "movie_id#" in line for line in lines)
