"""Usable ratings and the per-user temporal split.

A user's rows are ordered by ``(ts, movie_id)``. A row's rank is 1 plus the number of the
user's rows strictly before it, so equal rows share a rank, and ``p = (rank - 1) / (n - 1)``.
The row is ``train`` when the user has fewer than ``min_ratings`` rows or ``p < train_frac``,
``val`` when ``p < val_frac`` (cumulative), else ``test``.

Skew. A plain window over ``user_id`` sends each user to a single task, which fails when one
user holds a large share of all rows. Users with more than ``max_rows_per_task`` rows are
therefore cut into buckets along ``(ts, movie_id)``; ranks are computed per ``(user, bucket)``
and shifted by the row counts of the user's earlier buckets. The cut points are quantiles of a
hashed sample of the user's own rows, so odd timestamps or one time repeated over many movies
don't fill a single bucket. Rows with equal ``(ts, movie_id)`` always share a bucket, so the
result is exactly the single-window result. The heavy users' cut points and bucket offsets have
at most ``2 * rows / max_rows_per_task`` entries, which is what makes broadcasting them safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recsmith import config

DEFAULT_MAX_ROWS_PER_TASK = 4_000_000
# Sampled rows per bucket of a heavy user, from which the cut points are taken.
SAMPLE_PER_BUCKET = 200


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with all four fields present and a rating that is not NaN; values not range-checked."""
    return ratings.select(*config.RATING_COLUMNS).where(
        F.col(config.USER).isNotNull()
        & F.col(config.MOVIE).isNotNull()
        & F.col(config.RATING).isNotNull()
        & F.col(config.TS).isNotNull()
        & ~F.isnan(F.col(config.RATING))
    )


def heavy_user_buckets(rows: DataFrame, max_rows_per_task: int) -> DataFrame:
    """Add ``_bucket``, and for heavy users ``_n``, their row count (null for others)."""
    u, ts = config.USER, config.TS
    place = F.struct(F.col(ts).alias("ts"), F.col(config.MOVIE).alias("movie"))
    heavy = (
        rows.groupBy(u)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > F.lit(max_rows_per_task))
        .withColumn("_buckets", F.ceil(F.col("_n") / F.lit(max_rows_per_task)).cast("int"))
    )
    sampled = F.pmod(F.xxhash64(ts, config.MOVIE), F.col("_n")) < F.col("_buckets") * F.lit(SAMPLE_PER_BUCKET)
    cut = F.transform(
        F.sequence(F.lit(1), F.col("_buckets") - 1),
        lambda i: F.get("_sample", F.floor(i * F.size("_sample") / F.col("_buckets")).cast("int")),
    )
    cuts = (
        rows.join(F.broadcast(heavy), u)
        .where(sampled)
        .groupBy(u, "_buckets")
        .agg(F.sort_array(F.collect_list(place)).alias("_sample"))
        .select(u, F.array_distinct(cut).alias("_cuts"))
    )
    heavy = heavy.join(cuts, u, "left").select(u, "_n", "_cuts")
    return rows.join(F.broadcast(heavy), u, "left").withColumn(
        "_bucket",
        F.when(F.col("_n").isNull(), F.lit(0)).otherwise(F.size(F.filter("_cuts", lambda c: c <= place))),
    )


def _rank_and_count(rows: DataFrame, max_rows_per_task: int) -> DataFrame:
    """Add ``rank`` (rows strictly before, plus one) and ``n`` (rows of the user)."""
    u, ts = config.USER, config.TS
    tagged = heavy_user_buckets(rows, max_rows_per_task)
    offsets = (
        tagged.where(F.col("_n").isNotNull())
        .groupBy(u, "_bucket")
        .agg(F.count(F.lit(1)).alias("_bucket_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_bucket_rows").over(
                    Window.partitionBy(u).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0).cast("long"),
            ),
        )
        .select(u, "_bucket", "_offset")
    )
    within = Window.partitionBy(u, "_bucket").orderBy(ts, config.MOVIE)
    whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (
        tagged.withColumn("_local_rank", F.rank().over(within))
        .withColumn("_local_n", F.count(F.lit(1)).over(whole))
        .join(F.broadcast(offsets), [u, "_bucket"], "left")
    )
    return ranked.select(
        *config.RATING_COLUMNS,
        (F.col("_local_rank") + F.coalesce(F.col("_offset"), F.lit(0).cast("long"))).alias("rank"),
        F.coalesce(F.col("_n"), F.col("_local_n")).alias("n"),
    )


def temporal_split(
    ratings: DataFrame,
    train_frac: float = config.TRAIN_FRAC,
    val_frac: float = config.VAL_FRAC,
    min_ratings: int = config.MIN_RATINGS_TO_SPLIT,
    max_rows_per_task: int = DEFAULT_MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Label every usable row ``train``, ``val`` or ``test``; repeated rows stay."""
    ranked = _rank_and_count(usable_ratings(ratings), max_rows_per_task)
    p = (F.col("rank") - F.lit(1)).cast("double") / (F.col("n") - F.lit(1)).cast("double")
    label = (
        F.when(F.col("n") < F.lit(min_ratings), F.lit("train"))
        .when(p < F.lit(train_frac), F.lit("train"))
        .when(p < F.lit(val_frac), F.lit("val"))
        .otherwise(F.lit("test"))
    )
    return ranked.select(*config.RATING_COLUMNS, label.alias(config.SPLIT))


def split_select(split_df: DataFrame, *splits: str, columns=(config.USER, config.MOVIE, config.RATING)) -> DataFrame:
    """Keep the given splits and project the given columns."""
    return split_df.where(F.col(config.SPLIT).isin(*splits)).select(*columns)


def train_val_union(train: DataFrame, val: DataFrame) -> DataFrame:
    """Concatenate train and validation, keeping duplicates (UNION ALL)."""
    return train.unionByName(val)


def excluded_user_count(ratings: DataFrame, min_ratings: int = config.MIN_RATINGS_TO_SPLIT) -> DataFrame:
    """One row: users whose usable rows number fewer than ``min_ratings``."""
    per_user = usable_ratings(ratings).groupBy(config.USER).agg(F.count(F.lit(1)).alias("n"))
    return per_user.agg(
        F.count_if(F.col("n") < F.lit(min_ratings)).cast("long").alias("excluded_users")
    )


def split_summary(split_df: DataFrame) -> DataFrame:
    """Rows, distinct users and distinct movies per split value present."""
    return split_df.groupBy(config.SPLIT).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(config.USER).alias("n_users"),
        F.count_distinct(config.MOVIE).alias("n_movies"),
    )


def user_split_counts(split_df: DataFrame) -> DataFrame:
    """Per-user row counts in each split with the first and last timestamp."""
    s = F.col(config.SPLIT)
    return split_df.groupBy(config.USER).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(s == "train").cast("long").alias("n_train"),
        F.count_if(s == "val").cast("long").alias("n_val"),
        F.count_if(s == "test").cast("long").alias("n_test"),
        F.min(config.TS).alias("first_ts"),
        F.max(config.TS).alias("last_ts"),
    )
