"""What became of recommendations: whether users took them up, and which liked movie explains each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recsmith import config
from recsmith.functions.vectors import dot_of_length
from recsmith.operators.factors import normalize_factors
from recsmith.operators.skew import DEFAULT_MAX_ROWS_PER_TASK, join_spread

COSINE_DECIMALS = 9


def recommendation_uptake(
    shown: DataFrame,
    ratings: DataFrame,
    liked_from: float = config.RELEVANCE_THRESHOLD,
    max_rows_per_task: int = DEFAULT_MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Shown movies per rank that users knew before, rated later and liked.

    ``shown`` holds ``request_id, requested_at, user_id, rank, movie_id`` and ``ratings`` sound ratings;
    repeated ones change nothing. A movie that its user had rated by the time of the request is known,
    one rated only later is taken, and liked if that first later rating is at least ``liked_from`` (of
    several at that time, the highest). ``taken_share`` is taken over not known, null if all are known.

    If no rating precedes the request, the first later rating is the first of all. So one row for each
    user and movie is enough, however often the movie was rated. Movies that their user was never shown
    are left out before the join, which would otherwise send all ratings over the network a second time.
    """
    pair = F.struct(config.USER, config.MOVIE).alias("_pair")
    shown_pairs = shown.select(config.USER, config.MOVIE).distinct()
    first = ratings.groupBy(config.USER, config.MOVIE).agg(
        F.min(F.struct(F.col(config.TS).alias("ts"), (-F.col(config.RATING)).alias("neg"))).alias("_first")
    )
    first = first.join(shown_pairs, [config.USER, config.MOVIE], "left_semi")
    seen = join_spread(
        shown.select("request_id", "requested_at", "rank", pair),
        first.select(pair, "_first"),
        "_pair",
        ["request_id", "rank"],
        "left",
        max_rows_per_task,
    )
    known = F.coalesce(F.col("_first.ts") * F.lit(1_000_000) <= F.unix_micros(F.col("requested_at").cast("timestamp")), F.lit(False))
    taken = F.col("_first").isNotNull() & ~known
    counts = seen.groupBy(F.col("rank").cast("int").alias("rank")).agg(
        F.count(F.lit(1)).alias("n_shown"),
        F.count_if(known).alias("n_known"),
        F.count_if(taken).alias("n_taken"),
        F.count_if(taken & (-F.col("_first.neg") >= F.lit(liked_from))).alias("n_liked"),
    )
    fresh = F.col("n_shown") - F.col("n_known")
    return counts.withColumn("taken_share", F.when(fresh > 0, F.col("n_taken") / fresh))


def recommendation_reasons(
    recs: DataFrame,
    usable: DataFrame,
    movie_factors: DataFrame,
    liked_from: float = config.RELEVANCE_THRESHOLD,
    max_rows_per_task: int = DEFAULT_MAX_ROWS_PER_TASK,
) -> DataFrame:
    """For each recommendation the most similar other movie that its user liked.

    ``recs`` holds ``user_id, rank, movie_id``, few rows for each user. Output adds ``reason_id`` and
    ``similarity``, the cosine of the two factor vectors; ties at 9 decimal places go to the lower id. Both
    are null if the user liked no movie with a cosine above 0. The ratings of a user with very many are
    dealt over several tasks.
    """
    length = movie_factors.agg(F.max(F.size("features"))).first()[0] or 0
    units = normalize_factors(movie_factors).select(F.col("id").alias(config.MOVIE), "unit")
    liked = usable.where(F.col(config.RATING) >= F.lit(liked_from)).select(config.USER, config.MOVIE).distinct()
    liked = liked.join(units, config.MOVIE).select(
        config.USER, F.col(config.MOVIE).alias("_liked"), F.col("unit").alias("_liked_unit")
    )
    keys = [config.USER, "rank", config.MOVIE]
    pairs = join_spread(liked, recs.join(units, config.MOVIE), config.USER, ["_liked"], "inner", max_rows_per_task)
    cosine = dot_of_length(F.col("unit"), F.col("_liked_unit"), length)
    scored = (
        pairs.where(F.col("_liked") != F.col(config.MOVIE))
        .select(*keys, "_liked", cosine.alias("_cosine"))
        .where(F.round("_cosine", COSINE_DECIMALS) > 0)
    )
    best = scored.groupBy(*keys).agg(
        F.max(F.struct(F.round("_cosine", COSINE_DECIMALS).alias("near"), (-F.col("_liked")).alias("neg"), "_cosine")).alias("_best")
    )
    return recs.join(best, keys, "left").select(
        *keys, (-F.col("_best.neg")).alias("reason_id"), F.col("_best._cosine").alias("similarity")
    )
