"""Genre normalisation and per-user genre profiles.

Genre strings are pipe-separated. Elements are trimmed; empty elements and the sentinel
``(no genres listed)`` are dropped; case is kept. A genre's position is the 1-based place of
its first occurrence among the raw elements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recsmith import config
from recsmith.functions.text import genre_elements, trim_white_space


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per movie and distinct genre: ``movie_id, genre, position``."""
    exploded = movies.where(F.col("genres").isNotNull()).select(
        config.MOVIE, F.posexplode(genre_elements(F.col("genres"))).alias("_pos", "_raw")
    )
    cleaned = exploded.select(config.MOVIE, trim_white_space(F.col("_raw")).alias("genre"), (F.col("_pos") + 1).alias("_pos"))
    kept = cleaned.where((F.col("genre") != "") & (F.col("genre") != config.NO_GENRES))
    return kept.groupBy(config.MOVIE, "genre").agg(F.min("_pos").cast("int").alias("position"))


def genre_profile(
    sources: DataFrame, genres: DataFrame, top: int = config.GENRE_PROFILE_TOP
) -> DataFrame:
    """Top genres per user and source: ``user_id, source, rank, genre, n``.

    ``sources`` holds ``user_id, source, position, movie_id`` (one row per list occurrence).
    Each occurrence adds the movie's genres. Ties in count go to the genre that appears
    first: lower list position, then lower position inside the genre string.
    """
    contributions = sources.join(genres.withColumnRenamed("position", "_gpos"), config.MOVIE, "inner")
    counted = contributions.groupBy(config.USER, "source", "genre").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct(F.col("position").alias("p"), F.col("_gpos").alias("g"))).alias("_first"),
    )
    order = Window.partitionBy(config.USER, "source").orderBy(
        F.desc("n"), F.asc(F.col("_first.p")), F.asc(F.col("_first.g")), F.asc("genre")
    )
    ranked = counted.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= F.lit(top))
    return ranked.select(config.USER, "source", "rank", "genre", "n")


def dominant_genre_mix(users: DataFrame, profile: DataFrame, source: str = "recs") -> DataFrame:
    """Users per leading genre of one source (NULL when the user's movies carry no genre)."""
    lead = profile.where((F.col("source") == source) & (F.col("rank") == 1)).select(config.USER, "genre")
    per_user = users.select(config.USER).distinct().join(lead, config.USER, "left")
    return per_user.groupBy("genre").agg(F.count(F.lit(1)).alias("n_users"))
