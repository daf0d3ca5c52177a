"""Rating and ranking metrics over prediction tables and flat recommendation lists.

A flat list is ``(model, user_id, movie_id, rank, score)``. Exact duplicate rows count once,
and positions 1, 2, ... follow rank order, so gaps in rank close.

Ranking metrics are computed relationally: list entries are joined to the distinct relevant
``(user_id, movie_id)`` pairs and aggregated per list. Groups are bounded by k, the joins
are on well-spread keys, and no per-user array of the ground truth is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recsmith import config
from recsmith.functions.metrics import coverage, discount, ideal_dcg


def _round(c, places: int = config.METRIC_DECIMALS):
    return F.round(c, places)


def rating_metrics(predictions: DataFrame, label: str = config.RATING, prediction: str = "prediction") -> DataFrame:
    """One row: ``n_rows``, RMSE and MAE rounded to 5 places (NULL without rows)."""
    err = F.col(prediction) - F.col(label)
    return predictions.agg(
        F.count(F.lit(1)).alias("n_rows"),
        _round(F.sqrt(F.avg(err * err))).alias("rmse"),
        _round(F.avg(F.abs(err))).alias("mae"),
    )


def rmse(predictions: DataFrame, label: str = config.RATING, prediction: str = "prediction") -> DataFrame:
    """One row: ``n_scored`` and the unrounded RMSE."""
    err = F.col(prediction) - F.col(label)
    return predictions.agg(F.count(F.lit(1)).alias("n_scored"), F.sqrt(F.avg(err * err)).alias("rmse"))


def list_entries(rec_lists: DataFrame, k: int | None = None, keys=("model", config.USER)) -> DataFrame:
    """Distinct list rows with a 1-based ``position`` in rank order; at most k per list."""
    distinct_rows = rec_lists.dropDuplicates()
    order = Window.partitionBy(*keys).orderBy(F.asc("rank"), F.asc(config.MOVIE), F.asc_nulls_first("score"))
    ranked = distinct_rows.withColumn("position", F.row_number().over(order).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("position") <= F.lit(k))
    return ranked


def recs_item_lists(rec_lists: DataFrame) -> DataFrame:
    """One row per list: movie ids and scores ordered by rank, exact duplicates once."""
    entries = list_entries(rec_lists)
    grouped = entries.groupBy("model", config.USER).agg(
        F.sort_array(F.collect_list(F.struct("position", config.MOVIE, "score"))).alias("_e")
    )
    return grouped.select(
        "model",
        config.USER,
        F.col("_e")[config.MOVIE].alias("items"),
        F.col("_e")["score"].alias("scores"),
    )


def recs_flatten(nested: DataFrame, list_col: str = "recommendations", key: str = config.USER) -> DataFrame:
    """Nested ``array<struct<movie_id, rating|score>>`` to flat rows with a 1-based rank."""
    exploded = nested.select(key, F.posexplode(list_col).alias("_pos", "_rec"))
    fields = [f.name for f in nested.schema[list_col].dataType.elementType.fields]
    score_field = "score" if "score" in fields else "rating"
    return exploded.select(
        key,
        F.col("_rec")[config.MOVIE].alias(config.MOVIE),
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col("_rec")[score_field].cast("double").alias("score"),
    )


def per_user_ranking_metrics(
    rec_lists: DataFrame, relevant_pairs: DataFrame, k: int = config.EVAL_K
) -> DataFrame:
    """Hits, precision, recall, DCG and NDCG at k for every list whose user has relevant movies."""
    if k <= 0:
        raise ValueError("k must be positive")
    entries = list_entries(rec_lists, k).select("model", config.USER, config.MOVIE, "position")
    truth_size = relevant_pairs.groupBy(config.USER).agg(F.count(F.lit(1)).alias("_n_rel"))
    flagged = entries.join(
        relevant_pairs.withColumn("_rel", F.lit(True)), [config.USER, config.MOVIE], "left"
    )
    per_list = flagged.groupBy("model", config.USER).agg(
        F.count_distinct(F.when(F.col("_rel"), F.col(config.MOVIE))).cast("int").alias("hits"),
        F.coalesce(F.sum(F.when(F.col("_rel"), discount(F.col("position")))), F.lit(0.0)).alias("dcg"),
    )
    scored = per_list.join(truth_size, config.USER, "inner")
    ideal = ideal_dcg(F.least(F.lit(k), F.col("_n_rel")))
    return scored.select(
        "model",
        config.USER,
        "hits",
        (F.col("hits").cast("double") / F.lit(float(k))).alias("precision"),
        (F.col("hits").cast("double") / F.col("_n_rel").cast("double")).alias("recall"),
        "dcg",
        (F.col("dcg") / ideal).alias("ndcg"),
    )


def _mean_metrics():
    return (
        F.count(F.lit(1)).alias("n_users"),
        F.avg("precision").alias("_p"),
        F.avg("recall").alias("_r"),
        F.avg("ndcg").alias("_n"),
    )


def _finish_means(agg: DataFrame, *keys: str) -> DataFrame:
    return agg.select(
        *keys,
        F.coalesce(F.col("n_users"), F.lit(0).cast("long")).alias("n_users"),
        _round(F.coalesce(F.col("_p"), F.lit(0.0))).alias("precision_at_k"),
        _round(F.coalesce(F.col("_r"), F.lit(0.0))).alias("recall_at_k"),
        _round(F.coalesce(F.col("_n"), F.lit(0.0))).alias("ndcg_at_k"),
    )


def overall_ranking_metrics(per_user: DataFrame) -> DataFrame:
    """One row of unweighted means over all users of a single list source; 0.0 without users."""
    return _finish_means(per_user.agg(*_mean_metrics()))


def ranking_metrics(per_user: DataFrame, models: DataFrame | None = None) -> DataFrame:
    """Unweighted means over users per model, rounded to 5 places; 0.0 for a model without users."""
    agg = per_user.groupBy("model").agg(*_mean_metrics())
    if models is not None:
        agg = models.join(agg, "model", "left")
    return _finish_means(agg, "model")


def mean_ndcg(per_user: DataFrame, users: DataFrame) -> DataFrame:
    """``model, ndcg``: the unrounded mean over all ``users``, of whom those without a list count 0."""
    n_users = users.agg(F.count(F.lit(1))).scalar()
    return per_user.groupBy("model").agg(F.sum("ndcg").alias("_sum")).select("model", (F.col("_sum") / n_users).alias("ndcg"))


def distinct_movie_count(rows: DataFrame):
    """Distinct movie ids of a table, as a scalar subquery."""
    return rows.agg(F.count_distinct(config.MOVIE)).scalar()


def catalog_coverage(
    rec_lists: DataFrame, users: DataFrame, catalog_size, k: int = config.EVAL_K
) -> DataFrame:
    """Distinct movies in evaluated users' top-k over the catalog size, per model; not capped at 1."""
    entries = list_entries(rec_lists, k).join(users, config.USER, "left_semi")
    models = rec_lists.select("model").distinct()
    per_model = entries.groupBy("model").agg(F.count_distinct(config.MOVIE).alias("_n"))
    joined = models.join(per_model, "model", "left").select(
        "model",
        F.coalesce(F.col("_n"), F.lit(0).cast("long")).alias("n_recommended"),
        catalog_size.cast("long").alias("catalog_size"),
    )
    return joined.select(
        "model", "n_recommended", "catalog_size",
        _round(coverage(F.col("n_recommended"), F.col("catalog_size"))).alias("coverage"),
    )


def short_list_count(rec_lists: DataFrame, k: int = config.EVAL_K) -> DataFrame:
    """Lists per model and lists with fewer than k distinct rows."""
    per_list = rec_lists.dropDuplicates().groupBy("model", config.USER).agg(F.count(F.lit(1)).alias("_len"))
    return per_list.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_lists"),
        F.count_if(F.col("_len") < F.lit(k)).cast("long").alias("n_short"),
    )
