"""String and genre expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from recsmith import config


def genre_elements(genres: Column) -> Column:
    """Split a pipe-separated genre string into its raw elements (the pipe is escaped)."""
    return F.split(genres, r"\|")


def trim_white_space(text: Column) -> Column:
    """Remove surrounding white space of any kind: spaces, tabs, line ends, no-break spaces."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def with_metadata_defaults(matched: Column, title: Column, genres: Column) -> tuple[Column, Column]:
    """Placeholders for a movie missing from the catalog; a catalog NULL stays NULL."""
    t = F.when(matched.isNull(), F.lit(config.MISSING_TITLE)).otherwise(title)
    g = F.when(matched.isNull(), F.lit(config.MISSING_GENRES)).otherwise(genres)
    return t, g
