"""Checks of whole recommendation lists before they are published.

A list is all rows of one model and user. Its rows are dealt by that key once; removing repeated
rows, comparing scores and counting all work on the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recsmith import config

LIST_KEY = ("model", config.USER)
LIST_CHECKS = ("rank_gap", "repeated_movie", "score_rise", "short_list", "unknown_user")


def distinct_list_rows(rec_lists: DataFrame) -> DataFrame:
    """List rows, exact duplicates once, dealt by list."""
    return rec_lists.select(*LIST_KEY, config.MOVIE, "rank", "score").repartition(*LIST_KEY).dropDuplicates()


def check_lists(rows: DataFrame, users: DataFrame, length: int = config.EXPORT_N) -> DataFrame:
    """``model, user_id, failed``: the names of all checks that each list fails, empty for a sound one.

    ``rows`` comes from :func:`distinct_list_rows`; ``users`` holds every known ``user_id`` once.

    - ``rank_gap``: the ranks of its n rows aren't exactly 1 to n.
    - ``repeated_movie``: a movie stands at several ranks.
    - ``score_rise``: a score is above one of a better rank; null and NaN scores are ignored.
    - ``short_list``: fewer than ``length`` rows.
    - ``unknown_user``: the user isn't in ``users``.
    """
    score = F.when(~F.isnan("score"), F.col("score"))
    better = Window.partitionBy(*LIST_KEY).orderBy("rank").rangeBetween(Window.unboundedPreceding, -1)
    compared = rows.withColumn("_rise", score > F.min(score).over(better))
    n = F.count(F.lit(1))
    ranks = F.collect_set("rank")
    places = F.collect_set(F.struct(config.MOVIE, "rank"))
    lists = compared.groupBy(*LIST_KEY).agg(
        ((F.size(ranks) != n) | (F.min("rank") != 1) | (F.max("rank") != n)).alias("rank_gap"),
        (F.size(places) > F.size(F.collect_set(config.MOVIE))).alias("repeated_movie"),
        F.coalesce(F.bool_or("_rise"), F.lit(False)).alias("score_rise"),
        (n < F.lit(length)).alias("short_list"),
    )
    known = users.select(config.USER, F.lit(True).alias("_known"))
    checked = lists.join(known, config.USER, "left").withColumn("unknown_user", F.col("_known").isNull())
    failed = F.array_compact(F.array(*[F.when(F.col(name), F.lit(name)) for name in LIST_CHECKS]))
    return checked.select(*LIST_KEY, failed.alias("failed"))


def publishable_rows(rows: DataFrame, checked: DataFrame) -> DataFrame:
    """The rows of sound lists."""
    return rows.join(checked.where(F.size("failed") == 0), list(LIST_KEY), "left_semi")


def held_back_rows(rows: DataFrame, checked: DataFrame) -> DataFrame:
    """The rows of faulty lists, each with all checks that its list fails."""
    return rows.join(checked.where(F.size("failed") > 0), list(LIST_KEY))


def count_lists(checked: DataFrame) -> DataFrame:
    """``model, check_name, n_lists``: for each model the lists that fail each check, and the ``sound`` ones."""
    counts = [F.count_if(F.array_contains("failed", name)).alias(name) for name in LIST_CHECKS]
    wide = checked.groupBy("model").agg(*counts, F.count_if(F.size("failed") == 0).alias("sound"))
    pairs = [F.struct(F.lit(name).alias("check_name"), F.col(name).alias("n_lists")) for name in (*LIST_CHECKS, "sound")]
    return wide.select("model", F.inline(F.array(*pairs)))
