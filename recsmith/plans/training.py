"""ALS jobs over a lake root: fit, tune, pick, refit and recommend.

Every job works from the ratings as they are when it is called. ``ranks`` and ``reg_params``
pin the grid. ``out`` is the folder for what a job publishes (reports, the model); a rerun
replaces it. Without ``out`` a new folder under the checkpoint folder is used.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recsmith import config
from recsmith.operators import baselines as B
from recsmith.operators import evaluation as E
from recsmith.operators import factors as FX
from recsmith.operators import split as S
from recsmith.operators import training as TR
from recsmith.operators.diagnostics import classify_ratings
from recsmith.plans.analytics import ratings_of, write_split
from recsmith.session import fresh_dir
from recsmith.sources.lake import write_csv_report, write_parquet
from recsmith.sources.model_store import load_factor_model, save_factor_model

def materialized_split(spark: SparkSession, ratings: DataFrame) -> DataFrame:
    """The temporal split written once (partitioned by split) and read back."""
    return write_split(S.temporal_split(ratings), fresh_dir(spark, "split"))


def tune(
    spark: SparkSession,
    root: str,
    ranks: Sequence[int],
    reg_params: Sequence[float],
    out: str,
    concurrent_fits: int = TR.CONCURRENT_FITS,
) -> tuple[DataFrame, DataFrame]:
    """The stored split and the trial log of a grid search, which is also reported under ``out``."""
    split = materialized_split(spark, ratings_of(spark, root))
    train, val = S.split_select(split, "train"), S.split_select(split, "val")
    log = TR.als_grid_search(train, val, ranks, reg_params, concurrent_fits=concurrent_fits)
    write_csv_report(log.orderBy("trial_no"), f"{out}/tuning")
    return split, log


def refit(split: DataFrame, log: DataFrame, path: str) -> None:
    """Fit the best trial on train + val and save it under ``path``, replacing any earlier model."""
    best = TR.best_params(log).first()
    train_val = S.train_val_union(S.split_select(split, "train"), S.split_select(split, "val"))
    save_factor_model(TR.als_fit(train_val, int(best["rank"]), float(best["reg_param"]), int(best["max_iter"])), path)


def als_fit(spark: SparkSession, root: str) -> DataFrame:
    """Factors of ALS at the defaults fitted on the train split, tagged by side."""
    split = S.temporal_split(ratings_of(spark, root))
    model = TR.als_fit(S.split_select(split, "train"))
    out = fresh_dir(spark, "als-fit")
    save_factor_model(model, out)
    return load_factor_model(spark, out).tagged()


def als_grid_search(
    spark: SparkSession,
    root: str,
    ranks: Sequence[int] = config.GRID_RANKS,
    reg_params: Sequence[float] = config.GRID_REG_PARAMS,
    out: str | None = None,
) -> DataFrame:
    """One row per trial of the rank x regParam grid, scored on validation."""
    out = out or fresh_dir(spark, "tuning")
    return tune(spark, root, ranks, reg_params, out)[1]


def tuning_curves(
    spark: SparkSession,
    root: str,
    ranks: Sequence[int] = config.GRID_RANKS,
    reg_params: Sequence[float] = config.GRID_REG_PARAMS,
    out: str | None = None,
) -> DataFrame:
    """Validation RMSE and fit time of every trial, with the best regParam of each rank marked.

    Trials run one by one, so that their times can be compared.
    """
    out = out or fresh_dir(spark, "tuning")
    log = tune(spark, root, ranks, reg_params, out, concurrent_fits=1)[1]
    order = Window.partitionBy("rank").orderBy(F.round("rmse", config.METRIC_DECIMALS).asc_nulls_last(), "reg_param")
    return log.select("rank", "reg_param", "rmse", "fit_seconds", (F.row_number().over(order) == 1).alias("best_of_rank"))


def best_params(
    spark: SparkSession,
    root: str,
    ranks: Sequence[int] = config.GRID_RANKS,
    reg_params: Sequence[float] = config.GRID_REG_PARAMS,
    out: str | None = None,
) -> DataFrame:
    """The winning trial with the count of users too sparse to split."""
    out = out or fresh_dir(spark, "tuning")
    log = tune(spark, root, ranks, reg_params, out)[1]
    best = TR.best_params(log, S.excluded_user_count(ratings_of(spark, root)))
    write_csv_report(best, f"{out}/best_params")
    return best


def als_refit_best(
    spark: SparkSession,
    root: str,
    ranks: Sequence[int] = config.GRID_RANKS,
    reg_params: Sequence[float] = config.GRID_REG_PARAMS,
    out: str | None = None,
) -> DataFrame:
    """The best trial refitted on train + val, saved and read back, tagged by side."""
    out = out or fresh_dir(spark, "tuning")
    refit(*tune(spark, root, ranks, reg_params, out), f"{out}/model")
    return load_factor_model(spark, f"{out}/model").tagged()


def als_fit_recommend(
    spark: SparkSession,
    root: str,
    ranks: Sequence[int] = config.GRID_RANKS,
    reg_params: Sequence[float] = config.GRID_REG_PARAMS,
    out: str | None = None,
) -> DataFrame:
    """Top 20 eligible movies per user from the refitted model."""
    out = out or fresh_dir(spark, "tuning")
    split, log = tune(spark, root, ranks, reg_params, out)
    refit(split, log, f"{out}/model")
    model = load_factor_model(spark, f"{out}/model")
    pool = FX.materialize(FX.restrict_factors(model.movie_factors, B.eligible_movies(split)))
    return FX.recommend(model.user_factors, pool, config.EXPORT_N).select(config.USER, config.MOVIE, "rank", "score")


def train_als_tuning(
    spark: SparkSession,
    root: str,
    ranks: Sequence[int] = config.GRID_RANKS,
    reg_params: Sequence[float] = config.GRID_REG_PARAMS,
    out: str | None = None,
) -> DataFrame:
    """Tune, refit and save; returns the best-parameters row."""
    out = out or fresh_dir(spark, "tuning")
    split, log = tune(spark, root, ranks, reg_params, out)
    best = TR.best_params(log, S.excluded_user_count(ratings_of(spark, root)))
    write_csv_report(best, f"{out}/best_params")
    refit(split, log, f"{out}/model")
    return best


def implicit_als_evaluation(spark: SparkSession, root: str, k: int = config.EVAL_K) -> DataFrame:
    """Ranking quality on test of implicit ALS, explicit ALS and plain popularity.

    Both models are fitted on train + val at the defaults and rank the eligible movies for every user
    with relevant test movies. Implicit feedback is about pairs, so a pair rated again counts once, with
    its latest rating. One row per model: ``model, n_users, precision_at_k, recall_at_k, ndcg_at_k, coverage``.
    """
    split = materialized_split(spark, ratings_of(spark, root))
    rated = S.split_select(split, *B.TRAIN_VAL, columns=config.RATING_COLUMNS)
    truth = FX.materialize(B.relevant_pairs(split))
    users = truth.select(config.USER).distinct()
    eligible = FX.materialize(B.eligible_movies(split))
    models = {
        "als_implicit": TR.als_fit(TR.latest_rating_per_pair(rated), implicit=True),
        "als_explicit": TR.als_fit(rated),
    }
    lists = B.popularity_recs(users, B.popularity_top_n(split, k)).select(
        F.lit("popularity").alias("model"), config.USER, config.MOVIE, "rank", F.lit(None).cast("double").alias("score")
    )
    for name, model in models.items():
        pool = FX.restrict_factors(model.movie_factors, eligible)
        found = FX.recommend_for_users(users, model, k, candidates=pool)
        lists = lists.unionByName(found.withColumn("model", F.lit(name)))
    lists = FX.materialize(lists)
    names = spark.createDataFrame([(name,) for name in (*models, "popularity")], "model string")
    quality = E.ranking_metrics(E.per_user_ranking_metrics(lists, truth, k), names).drop("n_users")
    coverage = E.catalog_coverage(lists, users, E.distinct_movie_count(split), k).select("model", "coverage")
    return quality.join(coverage, "model", "left").select(
        "model",
        users.agg(F.count(F.lit(1))).scalar().alias("n_users"),
        "precision_at_k",
        "recall_at_k",
        "ndcg_at_k",
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
    )


# Weights of the logarithm of a movie's support that the blend is tried with.
BLEND_WEIGHTS = (0.0, 0.1, 0.3, 1.0, 3.0)


def popularity_blend_tuning(
    spark: SparkSession, root: str, weights: Sequence[float] = BLEND_WEIGHTS, k: int = config.EVAL_K
) -> DataFrame:
    """NDCG of lists that mix popularity into the factor score, for each weight of popularity.

    A movie scores the dot product of its factors with the user's, plus the weight times the logarithm of
    its support. A model fitted on train ranks for validation, which chooses the weight (ties at 5 places to
    the lower one); only then a model fitted on train + val is tested, with the chosen weight alone.
    One row per weight: ``weight, ndcg_val, chosen, ndcg_test``, the last null unless chosen.
    """
    split = materialized_split(spark, ratings_of(spark, root))

    def quality(fit_on: Sequence[str], judged_on: str, tried: Sequence[float]) -> dict[float, float]:
        fit_rows = S.split_select(split, *fit_on)
        model = TR.als_fit(fit_rows)
        support = fit_rows.groupBy(config.MOVIE).agg(F.count(F.lit(1)).alias("n_ratings"))
        truth = FX.materialize(B.relevant_pairs(split, judged_on=judged_on))
        users = truth.select(config.USER).distinct()
        lists = FX.materialize(FX.recommend_blended(users, model, support.where(F.col("n_ratings") >= config.MIN_ITEM_SUPPORT), tried, k))
        found = E.mean_ndcg(E.per_user_ranking_metrics(lists, truth, k), users)
        return {float(row["model"]): round(row["ndcg"], config.METRIC_DECIMALS) for row in found.collect()}

    on_val = quality(["train"], "val", weights)
    chosen = min(weights, key=lambda weight: (-on_val.get(weight, 0.0), weight))
    on_test = quality(B.TRAIN_VAL, "test", [chosen])
    rows = [(w, on_val.get(w, 0.0), w == chosen, on_test.get(w, 0.0) if w == chosen else None) for w in weights]
    return spark.createDataFrame(rows, "weight double, ndcg_val double, chosen boolean, ndcg_test double")


CUT_YEARS = (2000, 2005, 2010, 2015, 2020, 2025)


def calendar_backtest(spark: SparkSession, root: str, cut_years: Sequence[int] = CUT_YEARS, k: int = config.EVAL_K) -> DataFrame:
    """Quality of the models when they are trained on all that was rated before a date and judged on what follows.

    Each cut is 1 January, 00:00 UTC; its test rows reach to the next cut, those of the last one to the end.
    Only sound ratings count. One row per cut: rows, warm test rows (whose user and movie both occur in
    train), RMSE over warm rows of the mean, the movie's mean and ALS, and the mean NDCG of popularity and
    ALS lists over users with train rows and relevant test movies. Figures over nothing are null.
    """
    sound = FX.materialize(classify_ratings(ratings_of(spark, root)).where(F.col("check_name") == "ok").drop("check_name"))
    years = sorted(cut_years)
    cuts = [int(datetime(year, 1, 1, tzinfo=timezone.utc).timestamp()) for year in years]
    with ThreadPoolExecutor(TR.CONCURRENT_FITS) as pool:
        rows = list(pool.map(lambda cut: backtest_at(sound, *cut, k), zip(cuts, [*cuts[1:], None])))
    schema = (
        "cut_year int, n_train long, n_test long, n_warm long, rmse_global_mean double, rmse_item_mean double, "
        "rmse_als double, ndcg_popularity double, ndcg_als double"
    )
    return spark.createDataFrame([(year, *row) for year, row in zip(years, rows)], schema)


def backtest_at(ratings: DataFrame, cut: int, until: int | None, k: int = config.EVAL_K) -> tuple:
    """The figures of :func:`calendar_backtest` for one cut, in epoch seconds, and the end of its test rows."""
    ts = F.col(config.TS)
    labelled = ratings.where(ts < F.lit(until)) if until is not None else ratings
    labelled = labelled.withColumn(config.SPLIT, F.when(ts < F.lit(cut), "train").otherwise("test"))
    train, test = S.split_select(labelled, "train"), S.split_select(labelled, "test")
    n_train, n_test = train.count(), test.count()
    if not n_train or not n_test:
        return n_train, n_test, 0, None, None, None, None, None
    model = TR.als_fit(train)
    known_users, known_movies = train.select(config.USER).distinct(), train.select(config.MOVIE).distinct()
    warm = FX.materialize(test.join(known_users, config.USER, "left_semi").join(known_movies, config.MOVIE, "left_semi"))

    def error(predictions: DataFrame) -> float | None:
        return E.rmse(predictions).first()["rmse"]

    truth = FX.materialize(B.relevant_pairs(labelled).join(known_users, config.USER, "left_semi"))
    users = truth.select(config.USER).distinct()
    popular = B.popularity_recs(users, B.popularity_top_n(labelled, k)).select(
        F.lit("popularity").alias("model"), config.USER, config.MOVIE, "rank", F.lit(None).cast("double").alias("score")
    )
    candidates = FX.restrict_factors(model.movie_factors, B.eligible_movies(labelled))
    ranked = FX.recommend_for_users(users, model, k, candidates=candidates).withColumn("model", F.lit("als"))
    lists = FX.materialize(popular.unionByName(ranked))
    ndcg = {r["model"]: r["ndcg"] for r in E.mean_ndcg(E.per_user_ranking_metrics(lists, truth, k), users).collect()}
    # Users without a single list still count, with an NDCG of 0.
    without_lists = 0.0 if users.limit(1).count() else None
    return (
        n_train,
        n_test,
        warm.count(),
        error(B.global_mean_predict(train, warm)),
        error(B.item_mean_predict(train, warm)),
        error(FX.als_predict(warm, model)),
        ndcg.get("popularity", without_lists),
        ndcg.get("als", without_lists),
    )


def run_training_stage(
    spark: SparkSession,
    split: DataFrame,
    ratings: DataFrame,
    out: str,
    ranks: Sequence[int] = config.GRID_RANKS,
    reg_params: Sequence[float] = config.GRID_REG_PARAMS,
) -> DataFrame:
    """Training stage of the staged run: tuning log, best parameters and the saved model."""
    base = out.rstrip("/")
    log = TR.als_grid_search(S.split_select(split, "train"), S.split_select(split, "val"), ranks, reg_params)
    write_csv_report(log.orderBy("trial_no"), f"{base}/reports/tuning")
    best = TR.best_params(log, S.excluded_user_count(ratings))
    best_row = best.first()
    write_csv_report(best, f"{base}/reports/best_params")
    train_val = S.train_val_union(S.split_select(split, "train"), S.split_select(split, "val"))
    model = TR.als_fit(train_val, int(best_row["rank"]), float(best_row["reg_param"]), int(best_row["max_iter"]))
    write_parquet(best, f"{base}/reports/best_params_table")
    # The model comes last: once it is there, the stage counts as finished.
    save_factor_model(model, f"{base}/model")
    return best
