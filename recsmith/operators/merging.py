"""Merging a drop of new ratings into the stored ones.

Of all sound ratings of a user for a movie the latest one holds, whichever table it comes from.
Merging is therefore repeatable: the order of rows, repeated rows and a drop merged twice change
nothing, and a late row never replaces a newer rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recsmith import config
from recsmith.operators.diagnostics import classify_ratings


def sound_ratings(classified: DataFrame) -> DataFrame:
    """The rows of a classified table that pass every check."""
    return classified.where(F.col("check_name") == "ok").select(*config.RATING_COLUMNS)


def quarantined_ratings(classified: DataFrame) -> DataFrame:
    """The rows that fail a check, with the name of the first check they fail."""
    return classified.where(F.col("check_name") != "ok")


def merge_ratings(stored: DataFrame, drop: DataFrame) -> DataFrame:
    """The latest sound rating of every pair: ``user_id, movie_id, rating, ts, change``.

    Equal times go to the higher rating. ``change`` is ``new`` for a pair without a sound row in
    ``stored``, ``updated`` if the drop changed its rating or time, else ``unchanged``. Both tables meet in
    one aggregate, which combines the rows of a pair before they are shuffled.
    """
    version = F.struct(F.col(config.TS), F.col(config.RATING))
    tagged = (
        sound_ratings(classify_ratings(stored))
        .withColumn("_stored", F.lit(True))
        .unionByName(sound_ratings(classify_ratings(drop)).withColumn("_stored", F.lit(False)))
    )
    merged = tagged.groupBy(config.USER, config.MOVIE).agg(
        F.max(version).alias("_latest"), F.max(F.when(F.col("_stored"), version)).alias("_before")
    )
    change = (
        F.when(F.col("_before").isNull(), F.lit("new"))
        .when(F.col("_before") != F.col("_latest"), F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return merged.select(
        config.USER,
        config.MOVIE,
        F.col("_latest")[config.RATING].alias(config.RATING),
        F.col("_latest")[config.TS].alias(config.TS),
        change.alias("change"),
    )
