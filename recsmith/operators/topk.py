"""Exact blocked top-k by dot product between two factor tables.

Catalyst has no operator for "the k best candidates of every query by a vector score", and
scoring all pairs with a join would materialise ``queries x candidates`` rows. Instead both
sides are hashed into blocks; each query row is replicated to every candidate block and each
candidate row to every query block, so that tile ``(a, b)`` holds query block ``a`` and
candidate block ``b``. One Arrow-batched pandas call per tile scores it with a matrix product
and emits only the k best candidates of each query. When there is more than one candidate
block, a window keeps the k best of the ``B * k`` rows per query; with a single candidate
block the tile's own ranks are final and no merge shuffle is planned.

Ordering is ``score`` descending, then candidate id ascending. A BLAS product selects the
candidates near each query's k-th score; their scores are then recomputed as a left fold in
element order, which is exactly ``recsmith.functions.vectors.dot`` in Spark, so ties and
reported scores do not depend on BLAS rounding.

Memory per task is bounded by the block sizes and by ``max_scores``, the number of doubles
scored at once; neither grows with the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 65536
DEFAULT_MIN_QUERY_BLOCK_ROWS = 2048
DEFAULT_MAX_SCORES = 1 << 19
# Tiles are dealt by hash; with more partitions than tiles, few of them share a task.
PARTITIONS_PER_TILE = 3
MAX_PARTITIONS = 10_000


def _tile_function(k: int, exclude_self: bool, max_scores: int):
    """Build the per-tile function as a closure, so Python workers need no import of this package.

    Candidates are scored in slices, the longest vectors first. What can't reach a query's k-th score so far
    is dropped at once, and a query's search ends at the first slice whose vectors are too short to reach that
    score. A zero vector scores 0 with every candidate, so it takes those with the lowest ids without a search.
    In the same way, only the zero candidates with the lowest ids can be listed, so the others are left out. The
    search compares directions in single precision, with a tolerance for its rounding.
    """

    def places(rows, np):
        """The place, from 0, of each element within its run of equal ``rows``."""
        first = np.r_[True, rows[1:] != rows[:-1]]
        return np.arange(len(rows)) - np.maximum.accumulate(np.where(first, np.arange(len(rows)), 0))

    def tile(_key, qpdf, cpdf):
        import numpy as np
        import pandas as pd

        empty = pd.DataFrame({"qid": pd.Series([], dtype="int64"),
                              "rank": pd.Series([], dtype="int32"),
                              "cid": pd.Series([], dtype="int64"),
                              "score": pd.Series([], dtype="float64")})
        if len(qpdf) == 0 or len(cpdf) == 0:
            return empty
        qids = qpdf["qid"].to_numpy(dtype=np.int64)
        q = np.stack(qpdf["qf"].to_numpy()).astype(np.float64)
        cids = cpdf["cid"].to_numpy(dtype=np.int64)
        c = np.stack(cpdf["cf"].to_numpy()).astype(np.float64)
        r = c.shape[1]
        if q.shape[1] != r:
            raise ValueError("query and candidate vectors differ in length")
        # A vector with a component that isn't finite has no finite score.
        sound = np.isfinite(q).all(axis=1)
        q, qids = q[sound], qids[sound]
        sound = np.isfinite(c).all(axis=1)
        c, cids = c[sound], cids[sound]
        if len(cids) == 0:
            return empty
        c_norms = np.sqrt((c * c).sum(axis=1))
        listed = k + exclude_self
        order = np.lexsort((cids, -c_norms))
        order = order[:np.count_nonzero(c_norms) + listed]
        c, cids, c_norms = c[order], cids[order], c_norms[order]
        m = len(cids)
        q_norms = np.sqrt((q * q).sum(axis=1))
        units = (q / np.where(q_norms > 0, q_norms, 1.0)[:, None]).astype(np.float32)
        longest = c_norms[0] or 1.0
        near, lengths = (c / longest).astype(np.float32), (c_norms / longest).astype(np.float32)
        tol = np.float32(8 * (r + 2) * np.finfo(np.float32).eps)
        width = min(m, max(1024, 4 * k))
        chunk = max(1, max_scores // width)
        lowest = np.argsort(cids, kind="stable")[:listed]
        out_q, out_r, out_c, out_s = [], [], [], []
        for start in range(0, len(qids), chunk):
            rows = slice(start, min(len(qids), start + chunk))
            # The least score worth keeping; excluded pairs score -inf, which is below it from the start.
            least = np.full(rows.stop - start, np.finfo(np.float32).min)
            zero = np.flatnonzero(q_norms[rows] == 0)
            ii, jj = np.repeat(zero, len(lowest)), np.tile(lowest, len(zero))
            if exclude_self:
                other = qids[start + ii] != cids[jj]
                ii, jj = ii[other], jj[other]
            found, tighten_at = [(ii, jj, np.zeros(len(ii), dtype=np.float32))], width
            for at in range(0, m, width):
                live = np.flatnonzero((q_norms[rows] > 0) & (lengths[at] + tol >= least))
                if len(live) == 0:
                    break
                s = units[start + live] @ near[at:at + width].T
                if exclude_self:
                    s[qids[start + live, None] == cids[None, at:at + width]] = -np.inf
                if at == 0 and m > k:
                    kth = np.partition(s, s.shape[1] - k, axis=1)[:, s.shape[1] - k]
                    least[live] = np.fmax(least[live], kth - tol)
                hits = np.flatnonzero(s >= least[live, None])
                found.append((live[hits // s.shape[1]], at + hits % s.shape[1], s.ravel()[hits]))
                if at + width >= min(m, tighten_at):
                    tighten_at = 2 * (at + width)
                    ii, jj, ss = (np.concatenate(part) for part in zip(*found))
                    # Scores lie between -1 and 1 here, so one number sorts by query and then by falling score.
                    srt = np.argsort(4.0 * ii - ss)
                    ii, jj, ss = ii[srt], jj[srt], ss[srt]
                    last = places(ii, np) == k - 1 if len(ii) else np.zeros(0, dtype=bool)
                    least[ii[last]] = np.maximum(least[ii[last]], ss[last] - tol)
                    keep = ss >= least[ii]
                    found = [(ii[keep], jj[keep], ss[keep])]
            ii, jj, ss = (np.concatenate(part) for part in zip(*found))
            keep = (ss >= least[ii]) & np.isfinite(ss)
            ii, jj = ii[keep], jj[keep]
            if len(ii) == 0:
                continue
            exact = np.zeros(len(ii), dtype=np.float64)
            qi = q[start + ii]
            cj = c[jj]
            for d in range(r):
                exact = exact + qi[:, d] * cj[:, d]
            srt = np.lexsort((cids[jj], -exact, ii))
            ii, jj, exact = ii[srt], jj[srt], exact[srt]
            within = places(ii, np)
            keep = within < k
            out_q.append(qids[start + ii[keep]])
            out_r.append((within[keep] + 1).astype(np.int32))
            out_c.append(cids[jj[keep]])
            out_s.append(exact[keep])
        if not out_q:
            return empty
        return pd.DataFrame({"qid": np.concatenate(out_q), "rank": np.concatenate(out_r),
                             "cid": np.concatenate(out_c), "score": np.concatenate(out_s)})

    return tile


def block_counts(n_queries: int, n_candidates: int, parallelism: int,
                 block_rows: int = DEFAULT_BLOCK_ROWS,
                 min_query_block_rows: int = DEFAULT_MIN_QUERY_BLOCK_ROWS) -> tuple[int, int]:
    """Query and candidate block counts: tiles of at most ``block_rows`` per side, and enough
    query blocks to keep ``parallelism`` tasks busy once there are enough queries."""
    a = max(1, math.ceil(n_queries / block_rows),
            min(parallelism, math.ceil(n_queries / min_query_block_rows)))
    b = max(1, math.ceil(n_candidates / block_rows))
    return a, b


def top_k_by_dot(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    query_id: str = "id",
    candidate_id: str = "id",
    features: str = "features",
    query_out: str = "query_id",
    candidate_out: str = "candidate_id",
    exclude_self: bool = False,
    n_queries: int | None = None,
    n_candidates: int | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    max_scores: int = DEFAULT_MAX_SCORES,
) -> DataFrame:
    """The k best candidates per query: ``query_out, rank, candidate_out, score``.

    ``queries`` and ``candidates`` hold a bigint id and a numeric array of equal length.
    Ids are expected to be unique per side. With ``exclude_self`` a candidate never pairs
    with the query of the same id. Row counts may be passed in; otherwise both sides are
    counted (one cheap action each) to size the tiles.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    spark = queries.sparkSession
    q = queries.select(F.col(query_id).cast("long").alias("qid"), F.col(features).alias("qf"))
    c = candidates.select(F.col(candidate_id).cast("long").alias("cid"), F.col(features).alias("cf"))
    nq = q.count() if n_queries is None else n_queries
    nc = c.count() if n_candidates is None else n_candidates
    a_blocks, b_blocks = block_counts(nq, nc, spark.sparkContext.defaultParallelism, block_rows)
    q_tiles = q.withColumn("a", F.pmod(F.xxhash64("qid"), F.lit(a_blocks))).withColumn(
        "b", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(b_blocks - 1).cast("long")))
    )
    c_tiles = c.withColumn("b", F.pmod(F.xxhash64("cid"), F.lit(b_blocks))).withColumn(
        "a", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(a_blocks - 1).cast("long")))
    )
    # A tile has few bytes for its work, so Spark would merge many of them into one task if the number of
    # partitions weren't given.
    partitions = min(MAX_PARTITIONS, PARTITIONS_PER_TILE * a_blocks * b_blocks)
    q_tiles, c_tiles = (tiles.repartition(partitions, "a", "b") for tiles in (q_tiles, c_tiles))
    fn = _tile_function(k, exclude_self, max_scores)
    scored = (
        q_tiles.groupBy("a", "b")
        .cogroup(c_tiles.groupBy("a", "b"))
        .applyInPandas(fn, schema="qid long, rank int, cid long, score double")
    )
    if b_blocks == 1:
        # Every query meets all candidates in one tile, so the tile's ranks are final.
        ranked = scored
    else:
        order = Window.partitionBy("qid").orderBy(F.desc("score"), F.asc("cid"))
        ranked = scored.withColumn("rank", F.row_number().over(order).cast("int")).where(
            F.col("rank") <= F.lit(k)
        )
    return ranked.select(
        F.col("qid").alias(query_out), "rank", F.col("cid").alias(candidate_out), "score"
    )


def top_k_in_groups(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    query_id: str = "id",
    candidate_id: str = "id",
    features: str = "features",
    query_groups: str = "groups",
    candidate_group: str = "group",
    query_out: str = "query_id",
    candidate_out: str = "candidate_id",
    exclude_self: bool = False,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    max_scores: int = DEFAULT_MAX_SCORES,
) -> DataFrame:
    """Top-k restricted to candidates sharing a group with the query.

    Each query lists the groups it probes (``array<bigint>``) and each candidate belongs to one
    group. A query meets only the candidates of its groups, so the work is ``queries x probed
    group sizes`` instead of ``queries x candidates``. Output as :func:`top_k_by_dot`.

    Groups can be very unequal (one cluster may hold a third of all candidates), so each
    group gets its own tile grid: ``ceil(probing queries / block_rows)`` query blocks times
    ``ceil(members / block_rows)`` candidate blocks. The per-group sizes form one row per
    group, which is the bound that makes broadcasting them safe.
    """
    if k <= 0:
        raise ValueError("k must be positive")
    q = queries.select(
        F.col(query_id).cast("long").alias("qid"), F.col(features).alias("qf"),
        F.explode(F.array_distinct(F.col(query_groups).cast("array<bigint>"))).alias("b"),
    )
    c = candidates.select(
        F.col(candidate_id).cast("long").alias("cid"), F.col(features).alias("cf"),
        F.col(candidate_group).cast("long").alias("b"),
    )
    sizes = (
        q.groupBy("b").agg(F.count(F.lit(1)).alias("_nq"))
        .join(c.groupBy("b").agg(F.count(F.lit(1)).alias("_nc")), "b", "inner")
        .select(
            "b",
            F.ceil(F.col("_nq") / F.lit(block_rows)).cast("long").alias("_qa"),
            F.ceil(F.col("_nc") / F.lit(block_rows)).cast("long").alias("_cb"),
        )
    )
    grid = F.broadcast(sizes)
    q_tiles = q.join(grid, "b", "inner").select(
        "qid", "qf", "b",
        F.pmod(F.xxhash64("qid"), F.col("_qa")).alias("a"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("_cb") - F.lit(1))).alias("s"),
    )
    c_tiles = c.join(grid, "b", "inner").select(
        "cid", "cf", "b",
        F.pmod(F.xxhash64("cid"), F.col("_cb")).alias("s"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("_qa") - F.lit(1))).alias("a"),
    )
    fn = _tile_function(k, exclude_self, max_scores)
    scored = (
        q_tiles.groupBy("a", "b", "s")
        .cogroup(c_tiles.groupBy("a", "b", "s"))
        .applyInPandas(fn, schema="qid long, rank int, cid long, score double")
    )
    order = Window.partitionBy("qid").orderBy(F.desc("score"), F.asc("cid"))
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= F.lit(k))
    return ranked.select(
        F.col("qid").alias(query_out), "rank", F.col("cid").alias(candidate_out), "score"
    )
