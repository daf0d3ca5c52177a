"""Joins that stay balanced when one key holds much of a table.

The adaptive skew join only acts on joins whose two sides are both shuffled for them, which is
not the case after a window or an aggregate over the same key. Here keys with many rows are
found first and dealt over several tasks, whatever the plan around the join looks like.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS_PER_TASK = 1_000_000


def join_spread(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    max_rows_per_task: int = DEFAULT_MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Join ``rows`` with ``table`` on ``key``; the result of a plain join (``inner`` or ``left``).

    A key with more than ``max_rows_per_task`` of ``rows`` is cut into parts by a hash of the columns
    ``spread_by``, which should differ between its rows, and its rows of ``table`` are repeated for
    each part. ``table`` should therefore hold few rows for each key. ``rows`` is read twice. At most
    ``count(rows) / max_rows_per_task`` keys are hot, which is what makes broadcasting them safe.
    """
    hot = F.broadcast(
        rows.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > F.lit(max_rows_per_task))
        .select(key, F.ceil(F.col("_n") / F.lit(max_rows_per_task)).alias("_parts"))
    )
    parts = F.coalesce(F.col("_parts"), F.lit(1).cast("long"))
    dealt = rows.join(hot, key, "left").withColumn("_part", F.pmod(F.xxhash64(*spread_by), parts)).drop("_parts")
    repeated = (
        table.join(hot, key, "left")
        .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - F.lit(1))))
        .drop("_parts")
    )
    return dealt.join(repeated, [key, "_part"], how).drop("_part")
