"""Jobs that score the saved factor model of a lake root.

The saved model is the pair of tables ``user_factors`` and ``movie_factors``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recsmith import config
from recsmith.operators import baselines as B
from recsmith.operators import evaluation as E
from recsmith.operators import factors as FX
from recsmith.operators.fold_in import fold_in_users
from recsmith.operators.lookups import attach_movie_metadata
from recsmith.operators.split import split_select
from recsmith.plans.analytics import split_of, stored_split
from recsmith.session import fresh_dir
from recsmith.sources.lake import read_table
from recsmith.sources.model_store import load_factor_model, save_factor_model


def saved_model(spark: SparkSession, root: str) -> FX.FactorModel:
    return FX.FactorModel(read_table(spark, root, "user_factors"), read_table(spark, root, "movie_factors"))


def als_predict(spark: SparkSession, root: str) -> DataFrame:
    """Dot-product predictions of the saved model for scorable test rows."""
    return FX.als_predict(split_select(split_of(spark, root), "test"), saved_model(spark, root))


def model_rating_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE and MAE of the saved model on scorable test rows."""
    pred = FX.als_predict(split_select(split_of(spark, root), "test"), saved_model(spark, root))
    return E.rating_metrics(pred).select(F.col("n_rows").alias("n_scored"), "rmse", "mae")


def model_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded validation RMSE of the saved model."""
    return E.rmse(FX.als_predict(split_select(split_of(spark, root), "val"), saved_model(spark, root)))


def cold_start_audit(spark: SparkSession, root: str) -> DataFrame:
    """Test rows the saved model cannot score and the RMSE with the mean filled in."""
    split = stored_split(spark, root)
    return FX.cold_start_audit(split_select(split, "test"), B.train_val_rows(split), saved_model(spark, root))


def normalize_factors(spark: SparkSession, root: str) -> DataFrame:
    """Unit-length movie vectors with their norms."""
    return FX.normalize_factors(read_table(spark, root, "movie_factors"))


def restrict_factors(spark: SparkSession, root: str) -> DataFrame:
    """Movie factors of eligible movies only."""
    return FX.restrict_factors(read_table(spark, root, "movie_factors"), B.eligible_movies(split_of(spark, root)))


def item_factor_export(spark: SparkSession, root: str) -> DataFrame:
    """Write the eligible movie vectors sorted by id and return the written table."""
    from recsmith.sources.lake import write_sorted

    out = fresh_dir(spark, "item-factors")
    write_sorted(restrict_factors(spark, root), out, "id")
    return spark.read.parquet(out)


def recommend_all_users(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 movies per user of the saved model over all factored movies."""
    model = saved_model(spark, root)
    return FX.recommend(model.user_factors, model.movie_factors, config.EXPORT_N).select(
        config.USER, config.MOVIE, "rank", "score"
    )


def recommend_user_subset(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 movies for evaluated users with factors."""
    users = B.evaluated_users(split_of(spark, root))
    return FX.recommend_for_users(users, saved_model(spark, root), config.EVAL_K).select(
        config.USER, config.MOVIE, "rank", "score"
    )


def recommend_eligible(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 eligible movies for evaluated users with factors; filter before ranking."""
    split = stored_split(spark, root)
    model = saved_model(spark, root)
    pool = FX.restrict_factors(model.movie_factors, B.eligible_movies(split))
    return FX.recommend_for_users(B.evaluated_users(split), model, config.EVAL_K, candidates=pool).select(
        config.USER, config.MOVIE, "rank", "score"
    )


def fold_in_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Top 20 eligible movies for users missing from the saved model, whose vectors are fitted to its movie factors.

    Users are those with train or val ratings of factored movies. Movies they have rated stay.
    """
    labelled = split_of(spark, root).where(F.col(config.SPLIT).isin(*B.TRAIN_VAL)).drop(config.TS)
    labelled = FX.materialize(labelled)
    model = saved_model(spark, root)
    known = model.user_factors.select(F.col("id").alias(config.USER))
    unknown = B.train_val_rows(labelled).join(known, config.USER, "left_anti")
    vectors = FX.materialize(fold_in_users(unknown, model.movie_factors))
    pool = FX.materialize(FX.restrict_factors(model.movie_factors, B.eligible_movies(labelled)))
    return FX.recommend(vectors, pool, config.EXPORT_N).select(config.USER, "rank", config.MOVIE, "score")


def similarity_pool(spark: SparkSession, root: str) -> DataFrame:
    """Movie factors of recommendable (eligible) movies."""
    return restrict_factors(spark, root)


def _with_metadata(similar: DataFrame, movies: DataFrame) -> DataFrame:
    rows = similar.select(
        config.MOVIE, "rank", "similar_id", F.round("similarity", config.SCORE_DECIMALS).alias("similarity")
    )
    return attach_movie_metadata(rows, movies, key="similar_id").select(
        config.MOVIE, "rank", "similar_id", "similarity", "title", "genres"
    )


def similar_movies(spark: SparkSession, root: str) -> DataFrame:
    """The 10 most similar recommendable movies of every recommendable movie."""
    sim = FX.similar_movies(similarity_pool(spark, root), config.EVAL_K)
    return _with_metadata(sim, read_table(spark, root, "movies"))


def approx_similar_movies(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10 nearest recommendable movies through k-means probing."""
    sim = FX.approx_similar_movies(similarity_pool(spark, root), config.EVAL_K)
    return _with_metadata(sim, read_table(spark, root, "movies"))


def factor_model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save the model twice over the same folder and read it back in a session of its own."""
    model = saved_model(spark, root)
    out = fresh_dir(spark, "model-roundtrip")
    save_factor_model(model, out)
    save_factor_model(model, out)
    return load_factor_model(spark.newSession(), out).tagged()


# Candidate support floors compared by the sweep: minimum train+val rows of a candidate movie.
SUPPORT_FLOORS = (1, 5, 20, 50, 100)


def support_threshold_sweep(spark: SparkSession, root: str, floors=SUPPORT_FLOORS) -> DataFrame:
    """Top-10 quality of the saved model as the candidate support floor rises.

    Movies estimated from a handful of ratings get extreme factor scores and crowd the lists;
    filtering candidates by support trades that against concentration on popular movies. For
    each floor, the users with relevant test movies get their top 10 among factored movies
    with at least that many train+val rows (filtering before ranking). One row per floor:
    ``min_support, n_candidates, n_users, precision_at_k, recall_at_k, ndcg_at_k, coverage``
    (over rated movies) and ``lead_share``, the share of users whose list starts with the most
    common first movie. The floor of 20 is the one evaluation and export use.
    """
    from recsmith.operators import diagnostics as D

    split = stored_split(spark, root)
    model = saved_model(spark, root)
    support = FX.materialize(B.movie_support(split))
    truth = B.relevant_pairs(split)
    users = FX.materialize(truth.select(config.USER).distinct())
    # Every movie is scored once, among those between two floors; a floor's lists are the best of all bands above it.
    wanted = FX.materialize(model.user_factors.join(users.select(F.col(config.USER).alias("id")), "id", "left_semi"))
    factors = FX.materialize(model.movie_factors.join(support.select(F.col(config.MOVIE).alias("id"), "n_ratings"), "id"))
    bounds = sorted(set(floors))
    bands = []
    for low, high in zip(bounds, [*bounds[1:], None]):
        band = factors.where((F.col("n_ratings") >= F.lit(low)) & (F.lit(high is None) | (F.col("n_ratings") < F.lit(high))))
        bands.append(FX.recommend(wanted, band, config.EVAL_K).withColumn("_reached", F.lit(low)))
    passed = F.filter(F.array(*[F.lit(floor) for floor in bounds]), lambda floor: floor <= F.col("_reached"))
    best = Window.partitionBy("model", config.USER).orderBy(F.desc("score"), F.asc(config.MOVIE))
    lists = (
        reduce(DataFrame.unionByName, bands)
        .select(F.explode(passed.cast("array<string>")).alias("model"), config.USER, config.MOVIE, "score")
        .withColumn("rank", F.row_number().over(best).cast("int"))
        .where(F.col("rank") <= F.lit(config.EVAL_K))
    )
    lists = FX.materialize(lists)
    labels = spark.createDataFrame([(str(f), int(f)) for f in floors], "model string, min_support int")
    factored = model.movie_factors.select(F.col("id").alias(config.MOVIE)).join(support, config.MOVIE, "inner")
    counts = factored.agg(
        *[F.count_if(F.col("n_ratings") >= F.lit(f)).alias(f"_c{i}") for i, f in enumerate(floors)]
    ).select(F.explode(F.array(*[
        F.struct(F.lit(str(f)).alias("model"), F.col(f"_c{i}").alias("n_candidates")) for i, f in enumerate(floors)
    ])).alias("_r")).select("_r.*")
    metrics = E.ranking_metrics(E.per_user_ranking_metrics(lists, truth, config.EVAL_K), labels.select("model"))
    coverage = E.catalog_coverage(lists, users, E.distinct_movie_count(split), config.EVAL_K)
    lead = D.lead_movie_concentration(lists).select("model", F.col("share").alias("lead_share"))
    out = (
        labels.join(counts, "model", "left")
        .join(metrics, "model", "left")
        .join(coverage.select("model", "coverage"), "model", "left")
        .join(lead, "model", "left")
    )
    return out.select(
        "min_support", F.coalesce("n_candidates", F.lit(0).cast("long")).alias("n_candidates"), "n_users",
        "precision_at_k", "recall_at_k", "ndcg_at_k", "coverage", "lead_share",
    ).orderBy("min_support")
