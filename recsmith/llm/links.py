"""Links between similar rows: comparing large groups in tiles, counting links, connected components.

Rows that are equal form a class and are represented by one of them, so a thousand copies are
compared once. Groups of classes that may be similar are cut into blocks, and each pair of
blocks is a tile of its own; a group of any size is thus spread over many tasks, and a task
returns one row for each class in its tile rather than one for each pair.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recsmith.session import checkpoint_root

BLOCK_ROWS = 512
LINKS = "class_id long, links long, root long"


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: the smallest node reachable from each node of ``edges`` (``a, b``).

    Alternately hangs the larger neighbours of every node, then the node and its smaller
    neighbours, onto the smallest one, until nothing changes. Edges from a node to itself
    and nulls are ignored.
    """

    def tidy(pairs: DataFrame) -> DataFrame:
        """Each edge once, from its larger to its smaller node."""
        ends = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        return ends.where("a != b").distinct()

    def to_smallest(pairs: DataFrame) -> DataFrame:
        """Hang the neighbours ``b`` of each ``a`` onto the smallest of them and ``a``."""
        smallest = pairs.groupBy("a").agg(F.min("b").alias("smallest"))
        return pairs.join(smallest, "a").select("a", "b", F.least("a", "smallest").alias("smallest"))

    def fingerprint(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(tidy(edges.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")))
    before, now = None, fingerprint(edges)
    while before != now and now[0]:
        both_ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = tidy(to_smallest(both_ways).where("b > a").select(F.col("b").alias("a"), F.col("smallest").alias("b")))
        stars = to_smallest(larger)
        own = stars.select("a", F.col("smallest").alias("b"))
        edges = stored(tidy(own.unionByName(stars.select(F.col("b").alias("a"), F.col("smallest").alias("b")))))
        before, now = now, fingerprint(edges)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def link_in_tiles(
    members: DataFrame, group: list[str], linked: Callable[[pa.Table], np.ndarray], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Compare all members of each group; ``class_id, links, root`` for each class and tile with links.

    ``members`` holds ``class_id``, ``copies``, the columns of ``group`` and what ``linked`` needs.
    ``linked`` gets the rows of a tile and returns a symmetric boolean matrix. ``links`` counts the
    linked rows, copies included; ``root`` is a class of the tile connected with this one.
    """
    large = members.groupBy(*group).count().where(F.col("count") > block_rows)
    blocks = F.coalesce(F.ceil(F.col("count") / block_rows), F.lit(1)).cast("int")
    tiles = (
        members.join(large, group, "left")
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first", F.least("block", "other"))
        .withColumn("second", F.greatest("block", "other"))
        .drop("count", "blocks", "other")
    )

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("class_id").to_numpy()
        nothing = pa.table({"class_id": ids[:0], "links": ids[:0], "root": ids[:0]})
        if len(ids) < 2:
            return nothing
        found = linked(table)
        block = table.column("block").to_numpy()
        if table.column("first")[0] != table.column("second")[0]:
            found &= block[:, None] != block
        np.fill_diagonal(found, False)
        rows = np.flatnonzero(found.any(axis=1))
        if not len(rows):
            return nothing
        found, ids = found[np.ix_(rows, rows)], ids[rows]
        root = ids
        while True:
            near = np.minimum(root, np.where(found, root, np.iinfo(np.int64).max).min(axis=1))
            if (near == root).all():
                break
            root = near
        links = found @ table.column("copies").to_numpy()[rows]
        return pa.table({"class_id": ids, "links": links.astype(np.int64), "root": root})

    # The rows may already be dealt by group, which would do for the tiles as well; deal them anew.
    return tiles.repartition(*group, "first", "second").groupBy(*group, "first", "second").applyInArrow(compare, LINKS)


def summarize_links(members: DataFrame, classes: DataFrame, links: DataFrame) -> DataFrame:
    """``id, class_id, n_links, component_id`` for each row of ``members`` (``id, class_id``).

    ``classes`` holds ``class_id, copies``; ``links`` is the output of :func:`link_in_tiles`.
    """
    links = stored(links)
    components = connected_components(links.select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    totals = links.groupBy("class_id").agg(F.sum("links").alias("links"))
    by_class = stored(
        classes.join(totals, "class_id", "left")
        .join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select(
            "class_id",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "class_id").alias("component_id"),
        )
    )
    return members.join(by_class, "class_id").select("id", "class_id", "n_links", "component_id")
