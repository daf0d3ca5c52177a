"""Jobs that answer the whole serving request log of a lake root in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith import config
from recsmith.operators import factors as FX
from recsmith.operators import feedback as FB
from recsmith.operators import lookups as L
from recsmith.operators.diagnostics import classify_ratings
from recsmith.operators.split import usable_ratings
from recsmith.plans.scoring import similarity_pool
from recsmith.session import fresh_dir
from recsmith.sources.csv_ingest import parse_rating_lines
from recsmith.sources.lake import read_table, write_parquet


def validated_requests(spark: SparkSession, root: str) -> DataFrame:
    return L.validate_requests(read_table(spark, root, "lookup_requests"))


def lookup_request_validation(spark: SparkSession, root: str) -> DataFrame:
    """One row per request with validity, effective k and reason; invalid ones quarantined."""
    validated = validated_requests(spark, root)
    quarantine = fresh_dir(spark, "request-quarantine")
    write_parquet(validated.where(~F.col("valid")), quarantine)
    return validated.select("request_id", "requested_at", "endpoint", "k_used", "valid", "reason")


def history_table(spark: SparkSession, root: str) -> DataFrame:
    return L.top_rated_per_user(usable_ratings(read_table(spark, root, "ratings")), config.HISTORY_ROWS)


def user_recommendation_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Stored recommendations for every valid recommendation request."""
    return L.user_recommendation_lookup(
        FX.materialize(validated_requests(spark, root)), read_table(spark, root, "rec_lists"), read_table(spark, root, "movies")
    )


def recommendation_uptake(spark: SparkSession, root: str) -> DataFrame:
    """By position in the list, how many recommended movies users already knew, went on to rate, and liked.

    Counts sound ratings of the stored table and of the raw lines that are still to be ingested.
    """
    shown = L.shown_recommendations(FX.materialize(validated_requests(spark, root)), read_table(spark, root, "rec_lists"))
    ratings = read_table(spark, root, "ratings").unionByName(parse_rating_lines(read_table(spark, root, "rating_lines")))
    sound = classify_ratings(ratings).where(F.col("check_name") == "ok")
    return FB.recommendation_uptake(FX.materialize(shown), sound)


def recommendation_reasons(spark: SparkSession, root: str, model: str = "als") -> DataFrame:
    """Every stored recommendation with the most similar movie that its user liked: id, similarity and title."""
    lists = read_table(spark, root, "rec_lists").where(F.col("model") == model).dropDuplicates()
    reasons = FB.recommendation_reasons(
        lists.select(config.USER, "rank", config.MOVIE),
        usable_ratings(read_table(spark, root, "ratings")),
        read_table(spark, root, "movie_factors"),
    )
    named = L.attach_movie_metadata(reasons, read_table(spark, root, "movies"), key="reason_id")
    return named.select(
        config.USER, "rank", config.MOVIE, "reason_id",
        F.round("similarity", config.SCORE_DECIMALS).alias("similarity"),
        F.when(F.col("reason_id").isNotNull(), F.col("title")).alias("reason_title"),
    )


def user_history_lookup(spark: SparkSession, root: str) -> DataFrame:
    """History rows for every valid history request."""
    validated = FX.materialize(validated_requests(spark, root))
    return L.user_history_lookup(validated, history_table(spark, root), read_table(spark, root, "movies"))


def title_search(spark: SparkSession, root: str) -> DataFrame:
    """Matches for every valid search request."""
    return L.title_search(FX.materialize(validated_requests(spark, root)), read_table(spark, root, "movies"))


def similar_table(spark: SparkSession, root: str, validated: DataFrame) -> DataFrame:
    """Top-50 similar pool movies of every movie named by a valid similar request."""
    requested = L.valid_requests(validated, "similar").select(config.MOVIE).distinct()
    return FX.similar_movies(similarity_pool(spark, root), config.LOOKUP_MAX_K_OTHER, queries=requested)


def similar_movie_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Nearest recommendable movies for every valid similar request."""
    validated = FX.materialize(validated_requests(spark, root))
    return L.similar_movie_lookup(validated, similar_table(spark, root, validated), read_table(spark, root, "movies"))


def serving_stats(spark: SparkSession, root: str) -> DataFrame:
    """Users with stored recommendations, catalog rows and factor rank."""
    return L.serving_stats(
        read_table(spark, root, "rec_lists"), read_table(spark, root, "movies"), read_table(spark, root, "movie_factors")
    )


def answer_lookup_requests(spark: SparkSession, root: str) -> DataFrame:
    """Answers to every valid request of the log in one table.

    The validated log feeds five branches, so it is checkpointed once instead of
    deduplicating the raw log in each of them.
    """
    validated = FX.materialize(validated_requests(spark, root))
    movies = read_table(spark, root, "movies")
    rec_lists = read_table(spark, root, "rec_lists")
    return L.answer_lookup_requests(
        validated,
        L.user_recommendation_lookup(validated, rec_lists, movies),
        L.user_history_lookup(validated, history_table(spark, root), movies),
        L.similar_movie_lookup(validated, similar_table(spark, root, validated), movies),
        L.title_search(validated, movies),
        L.serving_stats(rec_lists, movies, read_table(spark, root, "movie_factors")),
    )
