"""The staged batch run: ingest, tuning, evaluation and export under one output root.

Layout under ``out``::

    lake/ratings, lake/movies        ingested tables
    lake/split                       temporal split, partitioned by split
    model/                           saved factor model
    reports/                         ingest, tuning, best-parameter and metrics CSVs
    serving/                         recommendations, catalog, history, item factors

Every stage reads only what earlier stages stored. The last output of a finished stage holds a
``_SUCCESS`` marker; such a stage is skipped, unless ``force`` is set or an earlier stage ran again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith import config
from recsmith.operators import baselines as B
from recsmith.operators import evaluation as E
from recsmith.operators import factors as FX
from recsmith.operators import split as S
from recsmith.operators.diagnostics import classify_ratings
from recsmith.operators.lookups import top_rated_per_user
from recsmith.operators.merging import merge_ratings, quarantined_ratings
from recsmith.plans.analytics import write_split
from recsmith.plans.training import run_training_stage
from recsmith.session import fresh_dir
from recsmith.sources import csv_ingest as CI
from recsmith.sources.lake import path_exists, read_table, write_csv_report, write_parquet
from recsmith.sources.model_store import export_serving_tables, load_factor_model

METRICS_COLUMNS = ("model", "rmse", "mae", "precision_at_k", "recall_at_k", "ndcg_at_k", "coverage")


def ingest_ratings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse the raw ratings lines into ``<out>/lake/ratings``, replacing it, and return it read back."""
    out = out or fresh_dir(spark, "ingest")
    CI.ingest_ratings(read_table(spark, root, "rating_lines"), f"{out}/lake/ratings", f"{out}/reports/ingest_stats")
    return spark.read.parquet(f"{out}/lake/ratings")


def csv_scan_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the raw ratings lines, with malformed lines marked."""
    return CI.scan_rating_lines(read_table(spark, root, "rating_lines"))


def merge_rating_drop(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the raw ratings lines into the stored ratings, keeping the latest sound rating of each pair.

    The merged table goes to ``<out>/ratings``, and rows of the drop that aren't sound to ``<out>/quarantine``
    with the check they fail. A rerun replaces both. ``out`` can't be ``root``, as Spark reads the stored
    ratings while it writes the merged ones.
    """
    base = (out or fresh_dir(spark, "merge")).rstrip("/")
    if base == root.rstrip("/"):
        raise ValueError("the merged ratings would replace the table that the merge reads")
    drop = CI.parse_rating_lines(read_table(spark, root, "rating_lines"))
    write_parquet(quarantined_ratings(classify_ratings(drop)), f"{base}/quarantine")
    write_parquet(merge_ratings(read_table(spark, root, "ratings"), drop), f"{base}/ratings")
    return spark.read.parquet(f"{base}/ratings")


def ingest_movies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parse the raw catalog lines into the single file of ``<out>/lake/movies`` and return it read back."""
    out = out or fresh_dir(spark, "ingest-movies")
    return CI.ingest_movies(read_table(spark, root, "movie_lines"), f"{out}/lake/movies")


def ingest_report(spark: SparkSession, root: str, dataset: str = "ratings", out: str | None = None) -> DataFrame:
    """Rows, CSV bytes, Parquet bytes and file count of one ratings ingest into ``out``."""
    out = out or fresh_dir(spark, "ingest-report")
    return CI.ingest_ratings(read_table(spark, root, "rating_lines"), f"{out}/lake/ratings", f"{out}/reports/ingest_stats", dataset)


def model_comparison(split: DataFrame, model: FX.FactorModel, k: int = config.EVAL_K) -> tuple[DataFrame, DataFrame]:
    """The five-row metrics table and the count of short filtered lists.

    ``als_unfiltered`` ranks all factored movies, ``als`` only eligible ones; both share the
    RMSE and MAE of the model on scorable test rows. The baselines score every test row.
    Ranking metrics use users with relevant test movies; coverage divides by rated movies.
    """
    test = S.split_select(split, "test")
    train = B.train_val_rows(split)
    truth = B.relevant_pairs(split)
    users = truth.select(config.USER).distinct()
    catalog_size = E.distinct_movie_count(split)

    als_rating = E.rating_metrics(FX.als_predict(test, model))
    pool = FX.restrict_factors(model.movie_factors, B.eligible_movies(split))
    unfiltered = FX.recommend_for_users(users, model, k)
    filtered = FX.recommend_for_users(users, model, k, candidates=pool)
    popular = B.popularity_recs(users, B.popularity_top_n(split, k))

    def as_lists(recs: DataFrame, name: str) -> DataFrame:
        return recs.select(F.lit(name).alias("model"), config.USER, config.MOVIE, "rank",
                           (F.col("score") if "score" in recs.columns else F.lit(None)).cast("double").alias("score"))

    lists = as_lists(unfiltered, "als_unfiltered").unionByName(as_lists(filtered, "als")).unionByName(
        as_lists(popular, "popularity")
    )
    lists = FX.materialize(lists)
    names = split.sparkSession.createDataFrame([("als_unfiltered",), ("als",), ("popularity",)], "model string")
    ranking = E.ranking_metrics(E.per_user_ranking_metrics(lists, truth, k), names)
    cover = E.catalog_coverage(lists, users, catalog_size, k).select("model", "coverage")
    ranked = ranking.join(cover, "model", "left").select(
        "model", "precision_at_k", "recall_at_k", "ndcg_at_k", "coverage"
    )
    null = F.lit(None).cast("double")
    als_rows = ranked.where(F.col("model").isin("als_unfiltered", "als")).select(
        "model",
        als_rating.select("rmse").scalar().alias("rmse"),
        als_rating.select("mae").scalar().alias("mae"),
        "precision_at_k", "recall_at_k", "ndcg_at_k", "coverage",
    )
    base = []
    for name, pred in (("global_mean", B.global_mean_predict(train, test)), ("item_mean", B.item_mean_predict(train, test))):
        base.append(E.rating_metrics(pred).select(
            F.lit(name).alias("model"), "rmse", "mae", null.alias("precision_at_k"), null.alias("recall_at_k"),
            null.alias("ndcg_at_k"), null.alias("coverage"),
        ))
    pop = ranked.where(F.col("model") == "popularity").select(
        "model", null.alias("rmse"), null.alias("mae"), "precision_at_k", "recall_at_k", "ndcg_at_k", "coverage"
    )
    table = als_rows.unionByName(base[0]).unionByName(base[1]).unionByName(pop)
    short = E.short_list_count(lists.where(F.col("model") == "als"), k).select("n_lists", "n_short")
    return table.select(*METRICS_COLUMNS), short


def evaluate_models(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compare the saved model, filtered and unfiltered, with the three baselines on test.

    The metrics and short-list reports go to ``out``, replacing earlier ones.
    """
    split = write_split(S.temporal_split(read_table(spark, root, "ratings")), fresh_dir(spark, "split"))
    model = FX.FactorModel(read_table(spark, root, "user_factors"), read_table(spark, root, "movie_factors"))
    table, short = model_comparison(split, model)
    reports = out or fresh_dir(spark, "evaluation")
    result = spark.createDataFrame(table.collect(), table.schema)
    write_csv_report(result, f"{reports}/metrics")
    write_csv_report(short, f"{reports}/short_lists")
    return result


def export_tables(split: DataFrame, ratings: DataFrame, movies: DataFrame, model: FX.FactorModel, out: str,
                  n: int = config.EXPORT_N) -> dict[str, str]:
    """Write top-n eligible recommendations of every factored user and the serving tables."""
    pool = FX.materialize(FX.restrict_factors(model.movie_factors, B.eligible_movies(split)))
    recs = FX.recommend(model.user_factors, pool, n).select(config.USER, config.MOVIE, "rank", "score")
    history = top_rated_per_user(S.usable_ratings(ratings), config.HISTORY_ROWS)
    return export_serving_tables(recs, movies, history, pool, out)


def export_recommendations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the saved model's top 20 eligible movies per user and publish the serving tables.

    They go to ``out``, replacing earlier ones.
    """
    ratings = read_table(spark, root, "ratings")
    model = FX.FactorModel(read_table(spark, root, "user_factors"), read_table(spark, root, "movie_factors"))
    out = out or fresh_dir(spark, "export")
    paths = export_tables(S.temporal_split(ratings), ratings, read_table(spark, root, "movies"), model, out)
    return spark.read.parquet(paths["recommendations"])


def _done(spark: SparkSession, path: str) -> bool:
    """A stage output is finished once its ``_SUCCESS`` marker exists, on any file system."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def run_stages(
    spark: SparkSession,
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    out: str,
    ranks: Sequence[int] = config.GRID_RANKS,
    reg_params: Sequence[float] = config.GRID_REG_PARAMS,
    force: bool = False,
) -> DataFrame:
    """Ingest, split, tune, evaluate and export under ``out``; returns the metrics table."""
    base = out.rstrip("/")
    lake = f"{base}/lake"
    stale = force

    def due(*outputs: str) -> bool:
        nonlocal stale
        stale = stale or not all(_done(spark, output) for output in outputs)
        return stale

    if due(f"{lake}/ratings", f"{base}/reports/ingest_stats"):
        CI.ingest_ratings(rating_lines, f"{lake}/ratings", f"{base}/reports/ingest_stats")
    if due(f"{lake}/movies"):
        CI.ingest_movies(movie_lines, f"{lake}/movies")
    ratings = spark.read.parquet(f"{lake}/ratings")
    movies = spark.read.parquet(f"{lake}/movies")
    if due(f"{lake}/split"):
        S.temporal_split(ratings).write.mode("overwrite").partitionBy(config.SPLIT).parquet(f"{lake}/split")
    split = spark.read.parquet(f"{lake}/split")
    if due(f"{base}/model/movie_factors"):
        run_training_stage(spark, split, ratings, base, ranks, reg_params)
    model = load_factor_model(spark, f"{base}/model")
    if due(f"{base}/reports/metrics_table"):
        table, short = model_comparison(split, model)
        metrics = FX.materialize(table.coalesce(1))
        write_csv_report(metrics, f"{base}/reports/metrics")
        write_csv_report(short, f"{base}/reports/short_lists")
        write_parquet(metrics, f"{base}/reports/metrics_table")
    if due(f"{base}/serving/item_factors"):
        export_tables(split, ratings, movies, model, f"{base}/serving")
    return spark.read.parquet(f"{base}/reports/metrics_table")


def run_all_stages(spark: SparkSession, root: str, out: str | None = None, force: bool = False) -> DataFrame:
    """The staged run over the raw CSV lines of a lake root.

    A run into the same ``out`` resumes where the last one ended. Use ``force`` to start over, which new input
    lines need.
    """
    return run_stages(
        spark, read_table(spark, root, "rating_lines"), read_table(spark, root, "movie_lines"),
        out or fresh_dir(spark, "run"), force=force,
    )
