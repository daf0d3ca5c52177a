"""Model-free jobs over a lake root: the split, support, baselines and list metrics.

Each job takes a session and the folder holding the lake tables and returns a DataFrame. Jobs
that read the split in several branches store it when they are called; the others are lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith import config
from recsmith.operators import baselines as B
from recsmith.operators import diagnostics as D
from recsmith.operators import evaluation as E
from recsmith.operators import genres as G
from recsmith.operators import list_checks as LC
from recsmith.operators import split as S
from recsmith.operators.factors import materialize
from recsmith.operators.lookups import attach_movie_metadata as _attach
from recsmith.operators.lookups import top_rated_per_user as _top_rated
from recsmith.session import fresh_dir
from recsmith.sources.lake import read_table, write_parquet


def ratings_of(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ratings")


def split_of(spark: SparkSession, root: str) -> DataFrame:
    """The lazy temporal split, for jobs that read it once."""
    return S.temporal_split(ratings_of(spark, root))


def stored_split(spark: SparkSession, root: str) -> DataFrame:
    """The temporal split written once, partitioned by split, and read back.

    Jobs that read the split in several branches (train rows for means and support, test
    rows for truth and scoring) would otherwise plan the per-user window, a full shuffle of
    the ratings, once per branch: the branches prune different columns, so their exchanges
    are not reused. Written once under the checkpoint folder, the split also cuts lineage,
    and each branch reads only the split partitions it filters on.
    """
    return write_split(S.temporal_split(ratings_of(spark, root)), fresh_dir(spark, "split"))


def write_split(split: DataFrame, path: str) -> DataFrame:
    """Write a labelled split partitioned by ``split`` and read it back under the same schema."""
    split.write.mode("overwrite").partitionBy(config.SPLIT).parquet(path)
    return split.sparkSession.read.schema(split.schema).parquet(path).select(*split.columns)


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    """Every usable rating labelled train, val or test."""
    return split_of(spark, root)


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, users and movies per split."""
    return S.split_summary(split_of(spark, root))


def user_split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-user counts per split with first and last timestamps."""
    return S.user_split_counts(split_of(spark, root))


def excluded_user_count(spark: SparkSession, root: str) -> DataFrame:
    """Users too sparse to split."""
    return S.excluded_user_count(ratings_of(spark, root))


def eligible_movies(spark: SparkSession, root: str) -> DataFrame:
    """Movies with at least 20 train+val rows."""
    return B.eligible_movies(split_of(spark, root))


def relevant_items(spark: SparkSession, root: str) -> DataFrame:
    """Each user's relevant test movies (rating >= 4.0)."""
    return B.relevant_items(split_of(spark, root))


def movie_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-movie train+val support, users, mean rating and catalog membership."""
    return B.movie_rating_stats(split_of(spark, root), read_table(spark, root, "movies"))


def popularity_top_n(spark: SparkSession, root: str) -> DataFrame:
    """The 10 most-rated movies in train+val."""
    return B.popularity_top_n(split_of(spark, root), config.EVAL_K)


def popularity_recs(spark: SparkSession, root: str) -> DataFrame:
    """The popularity top-10 for every evaluated user."""
    split = stored_split(spark, root)
    return B.popularity_recs(B.evaluated_users(split), B.popularity_top_n(split, config.EVAL_K))


def global_mean_predict(spark: SparkSession, root: str) -> DataFrame:
    """Mean train+val rating for every test row."""
    split = stored_split(spark, root)
    return B.global_mean_predict(B.train_val_rows(split), S.split_select(split, "test"))


def item_mean_predict(spark: SparkSession, root: str) -> DataFrame:
    """Movie mean (or global mean) for every test row."""
    split = stored_split(spark, root)
    return B.item_mean_predict(B.train_val_rows(split), S.split_select(split, "test"))


def baseline_rating_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE and MAE of the global-mean and item-mean baselines on test."""
    split = stored_split(spark, root)
    train, test = B.train_val_rows(split), S.split_select(split, "test")
    g = E.rating_metrics(B.global_mean_predict(train, test)).select(F.lit("global_mean").alias("model"), "*")
    i = E.rating_metrics(B.item_mean_predict(train, test)).select(F.lit("item_mean").alias("model"), "*")
    return g.unionByName(i)


def popularity_baseline_eval(spark: SparkSession, root: str) -> DataFrame:
    """Mean precision, recall and NDCG at 10 of the popularity lists."""
    split = stored_split(spark, root)
    truth = B.relevant_pairs(split)
    recs = B.popularity_recs(truth.select(config.USER).distinct(), B.popularity_top_n(split, config.EVAL_K))
    lists = recs.select(F.lit("popularity").alias("model"), config.USER, config.MOVIE, "rank", F.lit(None).cast("double").alias("score"))
    return E.overall_ranking_metrics(E.per_user_ranking_metrics(lists, truth, config.EVAL_K))


def _rec_lists(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rec_lists")


def per_user_ranking_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Hits, precision, recall, DCG and NDCG at 10 of every stored list with truth."""
    return E.per_user_ranking_metrics(_rec_lists(spark, root), B.relevant_pairs(stored_split(spark, root)), config.EVAL_K)


def ranking_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Mean ranking metrics per model of the stored lists."""
    lists = _rec_lists(spark, root)
    per_user = E.per_user_ranking_metrics(lists, B.relevant_pairs(stored_split(spark, root)), config.EVAL_K)
    return E.ranking_metrics(per_user, lists.select("model").distinct())


def catalog_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of rated movies each model recommends to evaluated users in its top 10."""
    split = stored_split(spark, root)
    size = E.distinct_movie_count(split)
    return E.catalog_coverage(_rec_lists(spark, root), B.evaluated_users(split), size, config.EVAL_K)


def short_list_count(spark: SparkSession, root: str) -> DataFrame:
    """Lists shorter than 10 per model."""
    return E.short_list_count(_rec_lists(spark, root), config.EVAL_K)


def recs_item_lists(spark: SparkSession, root: str) -> DataFrame:
    """Ordered movie and score arrays per stored list."""
    return E.recs_item_lists(_rec_lists(spark, root))


def attach_movie_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Stored list rows with title and genres."""
    return _attach(_rec_lists(spark, root), read_table(spark, root, "movies"))


def top_rated_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Each user's 20 best-rated usable rows."""
    return _top_rated(S.usable_ratings(ratings_of(spark, root)), config.HISTORY_ROWS)


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Ratings, users, rated movies, catalog size, ratings per movie, movies without genres."""
    return D.dataset_profile(ratings_of(spark, root), read_table(spark, root, "movies"))


def approx_dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """The data-set profile with HyperLogLog distinct counts (1 % relative deviation)."""
    return D.dataset_profile(ratings_of(spark, root), read_table(spark, root, "movies"), approx_rsd=0.01)


def rec_support_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean and exact median training support of each model's recommended movies."""
    split = stored_split(spark, root)
    return D.rec_support_profile(_rec_lists(spark, root), split, B.movie_support(split))


def approx_rec_support_profile(spark: SparkSession, root: str) -> DataFrame:
    """Support profile with approximate medians (rank error at most 1/10000)."""
    split = stored_split(spark, root)
    return D.rec_support_profile(_rec_lists(spark, root), split, B.movie_support(split), approx_accuracy=10000)


def lead_movie_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Share of users whose list starts with the most common first movie, per model."""
    return D.lead_movie_concentration(_rec_lists(spark, root))


def eligible_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of eligible movies appearing in any list of each model."""
    return D.eligible_coverage(_rec_lists(spark, root), B.eligible_movies(stored_split(spark, root)))


def ratings_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rows per failed check of the lake ratings.

    Rows failing a check go to ``<out>/quarantine`` with the check name; rows passing every
    check go unchanged to ``<out>/clean``. The counts are taken from the written tables.
    """
    ratings = ratings_of(spark, root)
    base = (out or fresh_dir(spark, "ratings-validation")).rstrip("/")
    quarantine, clean = D.write_validated_ratings(ratings, f"{base}/quarantine", f"{base}/clean")
    return D.ratings_validation(ratings, quarantine=quarantine, clean=clean)


def rec_lists_validation(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Recommendation lists per model and failed check, and sound ones.

    The rows of sound lists go to ``<out>/published``, those of faulty lists to ``<out>/quarantine`` with all
    checks that their list fails; repeated rows are written once. A rerun replaces both.
    """
    rows = LC.distinct_list_rows(read_table(spark, root, "rec_lists"))
    users = ratings_of(spark, root).select(config.USER).where(F.col(config.USER).isNotNull()).distinct()
    checked = materialize(LC.check_lists(rows, users))
    base = (out or fresh_dir(spark, "list-validation")).rstrip("/")
    write_parquet(LC.publishable_rows(rows, checked), f"{base}/published")
    write_parquet(LC.held_back_rows(rows, checked), f"{base}/quarantine")
    return LC.count_lists(checked)


def movie_genres(spark: SparkSession, root: str) -> DataFrame:
    """One row per movie and normalised genre."""
    return G.movie_genres(read_table(spark, root, "movies"))


def genre_sources(spark: SparkSession, root: str, model: str = "als") -> DataFrame:
    """History (20 top-rated rows) and first 12 stored recommendations per user."""
    history = _top_rated(S.usable_ratings(ratings_of(spark, root)), config.HISTORY_ROWS).select(
        config.USER, F.lit("history").alias("source"), "position", config.MOVIE
    )
    recs = E.list_entries(_rec_lists(spark, root).where(F.col("model") == model), config.GENRE_PROFILE_RECS).select(
        config.USER, F.lit("recs").alias("source"), "position", config.MOVIE
    )
    return history.unionByName(recs)


def genre_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each user's five most frequent genres in history and in recommendations."""
    return G.genre_profile(genre_sources(spark, root), G.movie_genres(read_table(spark, root, "movies")))


def dominant_genre_mix(spark: SparkSession, root: str) -> DataFrame:
    """Users per leading genre of their first 12 recommendations."""
    profile = G.genre_profile(genre_sources(spark, root), G.movie_genres(read_table(spark, root, "movies")))
    users = _rec_lists(spark, root).where(F.col("model") == "als").select(config.USER)
    return G.dominant_genre_mix(users, profile, "recs")
