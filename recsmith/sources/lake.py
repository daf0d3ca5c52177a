"""Reading the lake tables and writing result tables.

Lake tables are Parquet folders or files named after the table under one root. Reads only
name the table; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "ratings",
    "movies",
    "rating_lines",
    "movie_lines",
    "user_factors",
    "movie_factors",
    "lookup_requests",
    "rec_lists",
)


ROWS_PER_FILE = 5_000_000


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on the file system its scheme names (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))


def table_path(root: str, name: str, exists: Callable[[str], bool] = os.path.exists) -> str:
    """``<root>/<name>.parquet`` when it exists as such, else ``<root>/<name>``."""
    root = root.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    return candidate if exists(candidate) else f"{root}/{name}"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one lake table."""
    return spark.read.parquet(table_path(root, name, lambda p: path_exists(spark, p)))


def write_parquet(df: DataFrame, path: str, n_files: int | None = None) -> None:
    """Overwrite ``path`` with Snappy Parquet; ``n_files`` fixes the file count with a shuffle."""
    out = df if n_files is None else df.repartition(n_files)
    out.write.mode("overwrite").option("compression", "snappy").parquet(path)


def write_single_file(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with exactly one Parquet file (for small dimension tables).

    Only the write is a single task; what computes ``df`` stays parallel.
    """
    df.repartition(1).write.mode("overwrite").parquet(path)


def write_sorted(df: DataFrame, path: str, key: str, n_files: int | None = None) -> None:
    """Range-partition and sort by ``key`` so that Parquet min/max statistics act as an index.

    Without ``n_files`` their number follows the row count. ``df`` is read several times, so it
    should be stored already.
    """
    parts = n_files if n_files is not None else -(-df.count() // ROWS_PER_FILE) or 1
    df.repartitionByRange(parts, F.col(key)).sortWithinPartitions(key).write.mode("overwrite").parquet(path)


def write_csv_report(df: DataFrame, path: str) -> None:
    """Write a small report table as one CSV file with a header; NULL cells are empty."""
    df.coalesce(1).write.mode("overwrite").option("header", True).option("nullValue", "").option(
        "emptyValue", ""
    ).csv(path)


def files_summary(spark: SparkSession, path: str) -> DataFrame:
    """One row: ``n_files, total_bytes`` of the data files under ``path`` (any file system)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(path)
        .agg(F.count(F.lit(1)).cast("int").alias("n_files"), F.coalesce(F.sum("length"), F.lit(0)).alias("total_bytes"))
    )
