"""The blocked top-k operator against a brute-force product, with ties and zero vectors."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from recsmith.operators import factors as FX
from recsmith.operators.topk import _tile_function, top_k_by_dot


def _factors(spark, ids, vecs):
    return spark.createDataFrame([(int(i), [float(x) for x in v]) for i, v in zip(ids, vecs)], "id bigint, features array<float>")


def _brute(q_ids, q, c_ids, c, k, exclude_self=False):
    q = np.asarray(q, dtype=np.float32).astype(np.float64)
    c = np.asarray(c, dtype=np.float32).astype(np.float64)
    out = {}
    for qi, qv in zip(q_ids, q):
        scores = []
        for ci, cv in zip(c_ids, c):
            if exclude_self and qi == ci:
                continue
            s = 0.0
            for a, b in zip(qv, cv):
                s = s + a * b
            scores.append((-s, ci, s))
        scores.sort()
        out[qi] = [(ci, s) for _, ci, s in scores[:k]]
    return out


@pytest.mark.parametrize("block_rows", [4096, 7])
def test_matches_brute_force_with_ties_and_zero_vectors(spark, block_rows):
    rng = np.random.default_rng(7)
    q = rng.normal(size=(40, 5)).astype(np.float32)
    c = rng.normal(size=(60, 5)).astype(np.float32)
    c[10] = c[3]
    c[20] = c[3]
    c[5] = 0.0
    q[0] = 0.0
    q_ids = list(range(100, 140))
    c_ids = list(range(60, 0, -1))
    got_df = top_k_by_dot(_factors(spark, q_ids, q), _factors(spark, c_ids, c), 8, block_rows=block_rows)
    got = {}
    for r in got_df.collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["candidate_id"], r["score"]))
    want = _brute(q_ids, q, c_ids, c, 8)
    assert set(got) == set(want)
    for qi, rows in got.items():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, 9))
        assert [r[1] for r in rows] == [w[0] for w in want[qi]]
        assert [r[2] for r in rows] == [w[1] for w in want[qi]]
    assert [r[1] for r in sorted(got[100])] == sorted(c_ids)[:8]


def test_fewer_candidates_than_k(spark):
    q = _factors(spark, [1, 2], [[1.0, 0.0], [0.0, 1.0]])
    c = _factors(spark, [5, 6, 7], [[1.0, 1.0], [2.0, 0.0], [0.0, 3.0]])
    rows = top_k_by_dot(q, c, 10).collect()
    assert sorted((r["query_id"], r["rank"], r["candidate_id"]) for r in rows) == [
        (1, 1, 6), (1, 2, 5), (1, 3, 7), (2, 1, 7), (2, 2, 5), (2, 3, 6)
    ]


@pytest.mark.parametrize("block_rows", [4096, 5])
def test_similar_movies_never_lists_itself(spark, block_rows):
    rng = np.random.default_rng(3)
    v = rng.normal(size=(30, 4)).astype(np.float32)
    v[4] = 0.0
    pool = _factors(spark, range(30), v)
    units = FX.normalize_factors(pool).collect()
    u = {r["id"]: np.array(r["unit"]) for r in units}
    got = FX.similar_movies(pool, 5).collect()
    by = {}
    for r in got:
        assert r["movie_id"] != r["similar_id"]
        by.setdefault(r["movie_id"], []).append((r["rank"], r["similar_id"], r["similarity"]))
    ids = list(range(30))
    want = _brute(ids, [u[i] for i in ids], ids, [u[i] for i in ids], 5, exclude_self=True)
    for m, rows in by.items():
        rows.sort()
        assert [r[1] for r in rows] == [w[0] for w in want[m]]
    assert len(by) == 30 and all(len(r) == 5 for r in by.values())
    zero = [r for r in units if r["id"] == 4][0]
    assert zero["norm"] == 0.0 and list(zero["unit"]) == [0.0] * 4


def test_restricted_candidates_equal_filtering_the_full_ranking(spark):
    rng = np.random.default_rng(11)
    users = _factors(spark, range(20), rng.normal(size=(20, 3)))
    movies = _factors(spark, range(50), rng.normal(size=(50, 3)))
    eligible = spark.createDataFrame([(i,) for i in range(0, 50, 3)], "movie_id bigint")
    restricted = FX.recommend(users, FX.restrict_factors(movies, eligible), 4).collect()
    full = FX.recommend(users, movies, 50).join(eligible, "movie_id", "left_semi").collect()
    want = {}
    for r in sorted(full, key=lambda r: (r["user_id"], r["rank"])):
        want.setdefault(r["user_id"], []).append(r["movie_id"])
    got = {}
    for r in sorted(restricted, key=lambda r: (r["user_id"], r["rank"])):
        got.setdefault(r["user_id"], []).append(r["movie_id"])
    assert got == {u: m[:4] for u, m in want.items()}


@pytest.mark.parametrize("block_rows", [4096, 5])
def test_grouped_top_k_with_one_hot_group_matches_brute_force(spark, block_rows):
    from recsmith.operators.topk import top_k_in_groups

    rng = np.random.default_rng(11)
    c = rng.normal(size=(50, 4)).astype(np.float32)
    q = rng.normal(size=(30, 4)).astype(np.float32)
    # Group 0 holds most candidates; every query probes it, some also probe group 1 or 2.
    groups = [0] * 34 + [1] * 10 + [2] * 6
    c_ids = list(range(1, 51))
    q_ids = list(range(1, 31))
    probes = [[0] if i % 3 == 0 else [0, 1] if i % 3 == 1 else [2, 0, 0] for i in range(30)]
    cands = spark.createDataFrame(
        [(i, [float(x) for x in v], g) for i, v, g in zip(c_ids, c, groups)], "id bigint, features array<float>, group bigint"
    )
    qs = spark.createDataFrame(
        [(i, [float(x) for x in v], p) for i, v, p in zip(q_ids, q, probes)], "id bigint, features array<float>, groups array<bigint>"
    )
    got_df = top_k_in_groups(qs, cands, 6, exclude_self=True, block_rows=block_rows)
    got = {}
    for r in got_df.collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["candidate_id"], r["score"]))
    for qi, qv, p in zip(q_ids, q, probes):
        allowed = [j for j, g in enumerate(groups) if g in p]
        want = _brute([qi], [qv], [c_ids[j] for j in allowed], [c[j] for j in allowed], 6, exclude_self=True)[qi]
        rows = sorted(got[qi])
        assert [r[0] for r in rows] == list(range(1, len(want) + 1))
        assert [(r[1], r[2]) for r in rows] == want


def test_tiles_are_dealt_over_several_tasks(spark):
    """Tiles are small in bytes, so their partitions must not be merged into one."""
    vectors = [[float(i % 7), float(i % 5)] for i in range(400)]
    found = top_k_by_dot(_factors(spark, range(400), vectors), _factors(spark, range(20), vectors[:20]), 3, block_rows=50)
    per_task = found.groupBy(F.spark_partition_id()).count().collect()
    assert len(per_task) >= 4


def test_a_vector_that_is_not_finite_costs_no_other_its_list(spark):
    candidates = _factors(spark, [1, 2, 3], [[1.0, 0.0], [float("nan"), 1.0], [2.0, 0.0]])
    found = top_k_by_dot(_factors(spark, [7], [[1.0, 1.0]]), candidates, 3).orderBy("rank").collect()
    assert [(r["candidate_id"], r["score"]) for r in found] == [(3, 2.0), (1, 1.0)]


def test_zero_vectors_are_not_paired_with_all_candidates():
    """A user without a direction ties with every movie; such users must not hold up the search or fill memory."""
    candidates = pd.DataFrame({"cid": np.arange(20_000)[::-1], "cf": list(np.random.default_rng(5).normal(size=(20_000, 2)))})
    queries = pd.DataFrame({"qid": np.arange(400), "qf": [np.zeros(2)] * 400})
    tile = _tile_function(3, True, 1 << 19)
    tracemalloc.start()
    found = tile(None, queries, candidates)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6
    assert found[found.qid == 1].cid.tolist() == [0, 2, 3] and found[found.qid == 9].cid.tolist() == [0, 1, 2]
    assert len(found) == 1200 and (found.score == 0).all()


def test_zero_candidates_are_not_paired_with_all_queries():
    """Movies without a direction tie for every user; only those with the lowest ids can be listed."""
    vectors = np.zeros((20_000, 2))
    vectors[0] = [1.0, 0.0]
    candidates = pd.DataFrame({"cid": np.arange(20_000)[::-1], "cf": list(vectors)})
    queries = pd.DataFrame({"qid": np.arange(400), "qf": [np.array([1.0, 1.0])] * 400})
    tile = _tile_function(3, True, 1 << 19)
    tracemalloc.start()
    found = tile(None, queries, candidates)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 50e6
    assert found[found.qid == 1].cid.tolist() == [19_999, 0, 2] and found[found.qid == 9].cid.tolist() == [19_999, 0, 1]


@pytest.mark.parametrize("size", [1e-3, 1.0, 1e3])
def test_a_search_over_many_slices_finds_the_best_of_all(size):
    """Long and short vectors alike: the lists are those of a full sort of all scores."""
    random = np.random.default_rng(11)
    q, c = size * random.normal(size=(300, 6)), size * random.normal(size=(9_000, 6))
    found = _tile_function(7, False, 1 << 17)(
        None, pd.DataFrame({"qid": np.arange(300), "qf": list(q)}), pd.DataFrame({"cid": np.arange(9_000), "cf": list(c)})
    )
    best = np.argsort(-(q @ c.T), axis=1)[:, :7]
    assert found.sort_values(["qid", "rank"]).cid.to_numpy().reshape(300, 7).tolist() == best.tolist()
