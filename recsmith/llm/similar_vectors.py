"""Near-duplicate embeddings through a pivot-permutation index.

A vector is described by its nearest reference points (pivots), in order. Vectors that are
close to each other are close to the same pivots, so only pairs that share several of them are
compared by cosine. An inverted list for each label and pivot brings these pairs together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField

from recsmith.llm.batches import add_columns
from recsmith.llm.links import link_in_tiles, stored, summarize_links

SIMILARITY = 0.93
# Pivots are distinct vectors chosen by a hash; the index is fitted to this sample only.
PIVOTS = 256
NEAREST = 10
SHARED = 3


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors in double precision from a list column without nulls."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def is_usable() -> Column:
    """Whether a row has a label and a vector of finite numbers that aren't all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))


def add_pivots(vectors: DataFrame, pivots: np.ndarray, nearest: int) -> DataFrame:
    """Add ``pivots``: the numbers of the ``nearest`` pivots of each ``embedding``, closest first."""

    def start():
        def order(column: pa.Array) -> list[pa.Array]:
            if not len(column):
                return [pa.array([], pa.list_(pa.int32()))]
            closeness = _matrix(column) @ pivots.T
            first = np.argsort(-closeness, axis=1, kind="stable")[:, :nearest].astype(np.int32)
            return [pa.array(list(first), pa.list_(pa.int32()))]

        return order

    return add_columns(vectors, "embedding", [StructField("pivots", ArrayType(IntegerType()))], start)


def similar_vectors(
    vectors: DataFrame,
    similarity: float = SIMILARITY,
    n_pivots: int = PIVOTS,
    nearest: int = NEAREST,
    shared: int = SHARED,
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Two vectors are linked if their labels are equal and their cosine is at least ``similarity``.
    ``component_id`` is the smallest ``vec_id`` reachable over links, and ``kept`` marks one row that has
    it. Rows that repeat a ``vec_id``, or have none, count as vectors of their own. Rows without a label, and
    vectors that are null, zero, or hold null or non-finite numbers, link with nothing. Vectors of
    different lengths aren't compared. Pairs that share fewer than ``shared`` of their ``nearest``
    pivots are missed; all others are compared exactly. An empty table gives an empty result.
    """
    rows = stored(vectors.select("vec_id", "embedding", "label").withColumn("row", F.monotonically_increasing_id()))
    usable = rows.where(is_usable()).withColumn("size", F.size("embedding"))
    # The first row of a group has its smallest id; rows without an id come last.
    place = F.struct(F.col("vec_id").isNull().alias("unnamed"), "vec_id", "row")
    classes = stored(
        usable.groupBy("label", "size", "embedding")
        .agg(F.min(place).alias("first"), F.count("*").alias("copies"))
        .withColumn("class_id", F.monotonically_increasing_id())
    )
    sizes = [r["size"] for r in classes.select("size").distinct().collect()]
    links = None
    for size in sizes:
        part = classes.where(F.col("size") == size)
        sample = part.orderBy(F.xxhash64("embedding"), "class_id").limit(n_pivots).select("embedding").toArrow()
        found = _links_by_pivots(part, _matrix(sample.column("embedding")), similarity, nearest, shared)
        links = found if links is None else links.unionByName(found)
    alone = F.lit(0).cast("long").alias("n_links")
    if links is None:
        return rows.select("vec_id", alone, F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    summary = summarize_links(classes.select(F.col("class_id").alias("id"), "class_id"), classes.select("class_id", "copies"), links)
    by_class = classes.select("class_id", "label", "size", "embedding", "first").join(summary.drop("id"), "class_id")
    heads = by_class.groupBy("component_id").agg(F.min("first").alias("head"))
    key = ["label", "size", "embedding"]
    found = usable.join(by_class.join(heads, "component_id").select(*key, "n_links", "head"), key)
    return found.select(
        "vec_id", "n_links", F.col("head.vec_id").alias("component_id"), (F.col("row") == F.col("head.row")).alias("kept")
    ).unionByName(
        rows.where(~is_usable()).select("vec_id", alone, F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    )


def _links_by_pivots(classes: DataFrame, pivots: np.ndarray, similarity: float, nearest: int, shared: int) -> DataFrame:
    nearest = min(nearest, len(pivots))
    shared = min(shared, nearest)
    # Two sets that share `shared` pivots share one of the first nearest - shared + 1 in any fixed order.
    lists = F.slice(F.sort_array("pivots"), 1, nearest - shared + 1)
    listed = add_pivots(classes, pivots, nearest).withColumn("pivot", F.explode(lists))

    def linked(table: pa.Table) -> np.ndarray:
        held = np.zeros((table.num_rows, len(pivots)), np.float32)
        chosen = table.column("pivots").combine_chunks().flatten().to_numpy()
        held[np.repeat(np.arange(table.num_rows), nearest), chosen] = 1
        # A pair meets in the list of every pivot it shares; it counts in the first of them only.
        earlier = held[:, : table.column("pivot")[0].as_py()]
        unit = _matrix(table.column("embedding"))
        return (held @ held.T >= shared) & (earlier @ earlier.T == 0) & (unit @ unit.T >= similarity)

    return link_in_tiles(listed, ["label", "pivot"], linked)
