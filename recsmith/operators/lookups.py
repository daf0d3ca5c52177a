"""Batch answers to the serving request log.

The serving layer answers one request at a time; here every logged request is answered in
one distributed pass. Requests join precomputed, bounded per-key tables (stored lists,
20-row histories, top-50 similar movies, top-50 search matches per distinct query) on their
key, and each request keeps its first ``k_used`` rows. A key that very many requests name (a user,
a movie or a common search) is dealt over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recsmith import config
from recsmith.functions.text import with_metadata_defaults
from recsmith.operators.evaluation import list_entries
from recsmith.operators.skew import DEFAULT_MAX_ROWS_PER_TASK, join_spread

ENDPOINTS = ("recommendations", "history", "similar", "search", "stats")


def attach_movie_metadata(rows: DataFrame, movies: DataFrame, key: str = config.MOVIE) -> DataFrame:
    """Add ``title`` and ``genres`` of ``key``; '?' and '' when the movie is not in the catalog."""
    # In memory the catalog is about ten times the size of its file, from which Spark decides on a broadcast,
    # and jobs that answer several kinds of requests would hold several copies in the driver.
    catalog = movies.select(
        F.col(config.MOVIE).alias(key), F.lit(True).alias("_matched"),
        F.col("title").alias("_title"), F.col("genres").alias("_genres"),
    ).hint("merge")
    joined = rows.join(catalog, key, "left")
    title, genres = with_metadata_defaults(F.col("_matched"), F.col("_title"), F.col("_genres"))
    return joined.select(*rows.columns, title.alias("title"), genres.alias("genres"))


def top_rated_per_user(usable: DataFrame, n: int = config.HISTORY_ROWS) -> DataFrame:
    """Each user's n best-rated rows, ties to the lower movie id: ``user_id, position, movie_id, rating``."""
    order = Window.partitionBy(config.USER).orderBy(F.desc(config.RATING), F.asc(config.MOVIE))
    ranked = usable.withColumn("position", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("position") <= F.lit(n)).select(config.USER, "position", config.MOVIE, config.RATING)


def validate_requests(requests: DataFrame) -> DataFrame:
    """One row per request id with ``k_used``, ``valid`` and ``reason``; arguments are kept."""
    once = requests.dropDuplicates(["request_id"])
    ep = F.col("endpoint")
    k_used = F.when(ep == "stats", F.lit(None).cast("int")).otherwise(
        F.coalesce(F.col("k"), F.lit(config.LOOKUP_DEFAULT_K)).cast("int")
    )
    missing = (
        F.when(ep.isin("recommendations", "history"), F.col(config.USER).isNull())
        .when(ep == "similar", F.col(config.MOVIE).isNull())
        .when(ep == "search", F.col("query").isNull() | (F.length(F.col("query")) < 1))
        .when(ep == "stats", F.lit(False))
        .otherwise(F.lit(True))
    )
    max_k = F.when(ep == "recommendations", F.lit(config.LOOKUP_MAX_K_RECOMMENDATIONS)).otherwise(
        F.lit(config.LOOKUP_MAX_K_OTHER)
    )
    in_range = (ep == "stats") | ((F.col("k_used") >= 1) & (F.col("k_used") <= max_k))
    with_k = once.withColumn("k_used", k_used).withColumn("_missing", missing)
    reason = (
        F.when(F.col("_missing"), F.lit("missing_argument"))
        .when(~in_range, F.lit("k_out_of_range"))
    )
    return with_k.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).drop("_missing")


def valid_requests(validated: DataFrame, endpoint: str) -> DataFrame:
    return validated.where(F.col("valid") & (F.col("endpoint") == endpoint))


def requested_rows(
    requests: DataFrame, table: DataFrame, key: str, max_rows_per_task: int, extra: Sequence[str] = ()
) -> DataFrame:
    """Each request, with its columns ``extra``, joined with all rows that ``table`` holds for its ``key``."""
    wanted = requests.select("request_id", key, "k_used", *extra)
    return join_spread(wanted, table, key, ["request_id"], max_rows_per_task=max_rows_per_task)


def shown_recommendations(
    validated: DataFrame, rec_lists: DataFrame, model: str = "als", max_rows_per_task: int = DEFAULT_MAX_ROWS_PER_TASK
) -> DataFrame:
    """What each recommendation request was answered with: ``request_id, requested_at, user_id, rank, movie_id, score``."""
    stored = list_entries(rec_lists.where(F.col("model") == model), keys=(config.USER,))
    requests = valid_requests(validated, "recommendations")
    joined = requested_rows(requests, stored, config.USER, max_rows_per_task, extra=["requested_at"])
    return joined.where(F.col("position") <= F.col("k_used")).select(
        "request_id", "requested_at", config.USER, "rank", config.MOVIE, "score"
    )


def user_recommendation_lookup(
    validated: DataFrame,
    rec_lists: DataFrame,
    movies: DataFrame,
    model: str = "als",
    max_rows_per_task: int = DEFAULT_MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Each request's first ``k_used`` stored rows by rank, with metadata and scores to 4 places."""
    rows = shown_recommendations(validated, rec_lists, model, max_rows_per_task).select(
        "request_id", config.USER, "rank", config.MOVIE,
        F.round(F.col("score"), config.SCORE_DECIMALS).alias("score"),
    )
    return attach_movie_metadata(rows, movies)


def user_history_lookup(
    validated: DataFrame, history: DataFrame, movies: DataFrame, max_rows_per_task: int = DEFAULT_MAX_ROWS_PER_TASK
) -> DataFrame:
    """Each request's first ``min(k_used, 20)`` history rows, with metadata."""
    joined = requested_rows(valid_requests(validated, "history"), history, config.USER, max_rows_per_task)
    rows = joined.where(F.col("position") <= F.col("k_used")).select(
        "request_id", config.USER, "position", config.MOVIE, config.RATING
    )
    return attach_movie_metadata(rows, movies)


def _substrings(text, n: int):
    """All substrings of length n of a string column, in order (empty when shorter)."""
    length = F.length(text)
    starts = F.when(length >= n, F.sequence(F.lit(1), length - F.lit(n - 1))).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(starts, lambda i: F.substring(text, i, n))


def title_matches(queries: DataFrame, movies: DataFrame, max_k: int = config.LOOKUP_MAX_K_OTHER) -> DataFrame:
    """The first ``max_k`` matches of every distinct lower-cased query ``q``.

    Output ``q, position, movie_id, title, genres`` ordered by title length, then movie id.
    A title matches when ``lower(title)`` contains ``q`` literally. Titles are looked up by their
    substrings of one to three characters: a query of that length by itself, a longer one by its
    rarest trigram, since every matching title holds all of the query's trigrams.
    """
    titles = movies.where(F.col("title").isNotNull()).select(
        config.MOVIE, "title", "genres", F.lower("title").alias("_tl"), F.length("title").alias("_len")
    )
    asked = queries.select("q").distinct()
    short = asked.where(F.length("q") <= 3).select("q", F.col("q").alias("_g"))

    trigrams = titles.select(F.explode(F.array_distinct(_substrings(F.col("_tl"), 3))).alias("_g"))
    frequency = trigrams.groupBy("_g").agg(F.count(F.lit(1)).alias("_df"))
    parts = asked.where(F.length("q") > 3).select("q", F.explode(F.array_distinct(_substrings(F.col("q"), 3))).alias("_g"))
    rated = parts.join(frequency, "_g", "left").select("q", F.struct(F.coalesce("_df", F.lit(0)).alias("_df"), "_g").alias("_r"))
    rarest = rated.groupBy("q").agg(F.min("_r").alias("_r")).select("q", F.col("_r._g").alias("_g"))

    grams = F.array_distinct(F.concat(*[_substrings(F.col("_tl"), n) for n in (1, 2, 3)]))
    # The index is many times larger than the catalog file from which Spark estimates its size. Without
    # the hint it would be broadcast, through the memory of the driver.
    index = titles.select("*", F.explode(grams).alias("_g")).hint("merge")
    hits = short.unionByName(rarest).join(index, "_g").where(F.col("_tl").contains(F.col("q")))
    # A one-letter query matches most of the catalog. Spark keeps the first max_k hits of each query
    # in every task before it brings them together.
    order = Window.partitionBy("q").orderBy(F.asc("_len"), F.asc(config.MOVIE))
    ranked = hits.withColumn("position", F.row_number().over(order).cast("int")).where(F.col("position") <= F.lit(max_k))
    return ranked.select("q", "position", config.MOVIE, "title", "genres")


def title_search(validated: DataFrame, movies: DataFrame, max_rows_per_task: int = DEFAULT_MAX_ROWS_PER_TASK) -> DataFrame:
    """Each search request's first ``k_used`` matches: ``request_id, position, movie_id, title, genres``."""
    reqs = valid_requests(validated, "search").select("request_id", F.lower("query").alias("q"), "k_used")
    joined = requested_rows(reqs, title_matches(reqs, movies), "q", max_rows_per_task)
    return joined.where(F.col("position") <= F.col("k_used")).select("request_id", "position", config.MOVIE, "title", "genres")


def similar_movie_lookup(
    validated: DataFrame, similar: DataFrame, movies: DataFrame, max_rows_per_task: int = DEFAULT_MAX_ROWS_PER_TASK
) -> DataFrame:
    """Each similar request's first ``k_used`` neighbours, rounded to 4 places, with metadata."""
    joined = requested_rows(valid_requests(validated, "similar"), similar, config.MOVIE, max_rows_per_task)
    rows = joined.where(F.col("rank") <= F.col("k_used")).select(
        "request_id", config.MOVIE, "rank", "similar_id",
        F.round("similarity", config.SCORE_DECIMALS).alias("similarity"),
    )
    return attach_movie_metadata(rows, movies, key="similar_id").select(
        "request_id", config.MOVIE, "rank", "similar_id", "similarity", "title", "genres"
    )


def serving_stats(rec_lists: DataFrame, movies: DataFrame, movie_factors: DataFrame, model: str = "als") -> DataFrame:
    """Users with stored recommendations, catalog rows and factor rank (0 without factors)."""
    users = rec_lists.where(F.col("model") == model).agg(F.count_distinct(config.USER).alias("n_users"))
    n_movies = movies.agg(F.count(F.lit(1))).scalar()
    rank = movie_factors.agg(F.coalesce(F.max(F.size("features")), F.lit(0))).scalar()
    return users.select("n_users", n_movies.alias("n_movies"), rank.cast("int").alias("factor_rank"))


def answer_lookup_requests(
    validated: DataFrame,
    recommendations: DataFrame,
    history: DataFrame,
    similar: DataFrame,
    search: DataFrame,
    stats: DataFrame,
) -> DataFrame:
    """All answers in one table: ``request_id, endpoint, position, movie_id, value, title, genres``
    plus the three stats columns, which are set only for ``stats`` requests."""
    def shape(df, endpoint, position, value):
        return df.select(
            "request_id", F.lit(endpoint).alias("endpoint"), F.col(position).cast("int").alias("position"),
            F.col("movie_id" if endpoint != "similar" else "similar_id").alias(config.MOVIE),
            F.col(value).cast("double").alias("value"), "title", "genres",
            F.lit(None).cast("long").alias("n_users"), F.lit(None).cast("long").alias("n_movies"),
            F.lit(None).cast("int").alias("factor_rank"),
        )

    # One scalar subquery for the whole stats row, so its aggregates run once.
    stats_row = stats.select(F.struct("n_users", "n_movies", "factor_rank")).scalar()
    stats_rows = valid_requests(validated, "stats").select(
        "request_id", F.lit("stats").alias("endpoint"), F.lit(1).alias("position"),
        F.lit(None).cast("long").alias(config.MOVIE), F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("string").alias("title"), F.lit(None).cast("string").alias("genres"),
        stats_row["n_users"].alias("n_users"), stats_row["n_movies"].alias("n_movies"),
        stats_row["factor_rank"].alias("factor_rank"),
    )
    search_rows = search.select(
        "request_id", F.lit("search").alias("endpoint"), "position", config.MOVIE,
        F.lit(None).cast("double").alias("value"), "title", "genres",
        F.lit(None).cast("long").alias("n_users"), F.lit(None).cast("long").alias("n_movies"),
        F.lit(None).cast("int").alias("factor_rank"),
    )
    return (
        shape(recommendations, "recommendations", "rank", "score")
        .unionByName(shape(history, "history", "position", config.RATING))
        .unionByName(shape(similar, "similar", "rank", "similarity"))
        .unionByName(search_rows)
        .unionByName(stats_rows)
    )
