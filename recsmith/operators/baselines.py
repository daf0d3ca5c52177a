"""Movie support, ground truth and the three model-free baselines.

Support and popularity count rows (repeats and re-ratings included), not users. The global
mean and the popularity list reach every row through scalar subqueries, so no cross join is
planned and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recsmith import config
from recsmith.operators.skew import DEFAULT_MAX_ROWS_PER_TASK, join_spread
from recsmith.operators.split import split_select

TRAIN_VAL = ("train", "val")


def train_val_rows(split_df: DataFrame) -> DataFrame:
    """Usable train and validation rows (user_id, movie_id, rating)."""
    return split_select(split_df, *TRAIN_VAL)


def movie_support(split_df: DataFrame) -> DataFrame:
    """Train+val rows per movie: ``movie_id, n_ratings``."""
    return train_val_rows(split_df).groupBy(config.MOVIE).agg(F.count(F.lit(1)).alias("n_ratings"))


def movie_rating_stats(split_df: DataFrame, movies: DataFrame) -> DataFrame:
    """Per-movie train+val support, distinct users, mean rating and catalog membership."""
    stats = train_val_rows(split_df).groupBy(config.MOVIE).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct(config.USER).alias("n_users"),
        F.avg(config.RATING).alias("mean_rating"),
    )
    catalog = movies.select(config.MOVIE).distinct().withColumn("_in", F.lit(True))
    return stats.join(catalog, config.MOVIE, "left").select(
        config.MOVIE, "n_ratings", "n_users", "mean_rating", F.coalesce(F.col("_in"), F.lit(False)).alias("in_catalog")
    )


def eligible_movies(split_df: DataFrame, min_ratings: int = config.MIN_ITEM_SUPPORT) -> DataFrame:
    """Movies with at least ``min_ratings`` train+val rows: ``movie_id, n_ratings``."""
    return movie_support(split_df).where(F.col("n_ratings") >= F.lit(min_ratings))


def relevant_pairs(
    split_df: DataFrame, threshold: float = config.RELEVANCE_THRESHOLD, judged_on: str = "test"
) -> DataFrame:
    """Distinct ``(user_id, movie_id)`` pairs of the split ``judged_on`` rated at or above the threshold."""
    return (
        split_df.where((F.col(config.SPLIT) == judged_on) & (F.col(config.RATING) >= F.lit(threshold)))
        .select(config.USER, config.MOVIE)
        .distinct()
    )


def relevant_items(split_df: DataFrame, threshold: float = config.RELEVANCE_THRESHOLD) -> DataFrame:
    """Each user's ascending array of distinct relevant test movies; users with none drop out."""
    return relevant_pairs(split_df, threshold).groupBy(config.USER).agg(
        F.sort_array(F.collect_list(config.MOVIE)).alias("relevant")
    )


def evaluated_users(split_df: DataFrame, threshold: float = config.RELEVANCE_THRESHOLD) -> DataFrame:
    """Users with at least one relevant test movie."""
    return relevant_pairs(split_df, threshold).select(config.USER).distinct()


def popularity_top_n(split_df: DataFrame, n: int = config.EVAL_K) -> DataFrame:
    """The n movies with the most train+val rows, ties to the lower id: ``rank, movie_id, n_ratings``."""
    top = movie_support(split_df).orderBy(F.desc("n_ratings"), F.asc(config.MOVIE)).limit(n)
    order = Window.orderBy(F.desc("n_ratings"), F.asc(config.MOVIE))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), config.MOVIE, "n_ratings")


def popularity_list(top_n: DataFrame):
    """The top-n table as one sorted ``array<struct<rank, movie_id>>`` scalar (n entries)."""
    return top_n.agg(F.sort_array(F.collect_list(F.struct("rank", config.MOVIE)))).scalar()


def popularity_recs(users: DataFrame, top_n: DataFrame) -> DataFrame:
    """Give every user the same ranked list: ``user_id, rank, movie_id``; rated movies stay."""
    return users.select(config.USER, F.inline(popularity_list(top_n))).select(
        config.USER, F.col("rank").cast("int").alias("rank"), config.MOVIE
    )


def global_mean(train_rows: DataFrame):
    """Mean training rating as a scalar subquery (NULL without rows)."""
    return train_rows.agg(F.avg(config.RATING)).scalar()


def global_mean_predict(train_rows: DataFrame, target: DataFrame) -> DataFrame:
    """Predict the mean training rating for every target row."""
    return target.select(
        config.USER, config.MOVIE, config.RATING, global_mean(train_rows).cast("double").alias("prediction")
    )


def item_mean_predict(
    train_rows: DataFrame, target: DataFrame, max_rows_per_task: int = DEFAULT_MAX_ROWS_PER_TASK
) -> DataFrame:
    """Predict the movie's mean training rating, or the global mean for an unseen movie.

    A movie with very many target rows is dealt over several tasks.
    """
    means = train_rows.groupBy(config.MOVIE).agg(F.avg(config.RATING).alias("_item_mean"))
    joined = join_spread(target, means, config.MOVIE, [config.USER], "left", max_rows_per_task)
    return joined.select(
        config.USER,
        config.MOVIE,
        config.RATING,
        F.coalesce(F.col("_item_mean"), global_mean(train_rows)).cast("double").alias("prediction"),
    )
