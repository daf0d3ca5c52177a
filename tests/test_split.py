"""The per-user temporal split: cut points, sparse users, ties and the skew path."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recsmith.operators import split as S
from recsmith.sources.lake import read_table

SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint"


def _counts(spark, n):
    rows = [(1, i, 4.0, 1000 + i) for i in range(n)]
    got = S.temporal_split(spark.createDataFrame(rows, SCHEMA)).groupBy("split").count().collect()
    c = Counter({r["split"]: r["count"] for r in got})
    return c["train"], c["val"], c["test"]


@pytest.mark.parametrize("n,expected", [(10, (7, 1, 2)), (5, (3, 1, 1)), (11, (7, 2, 2)), (21, (14, 3, 4)), (4, (4, 0, 0))])
def test_cut_points(spark, n, expected):
    assert _counts(spark, n) == expected


def test_equal_rows_share_a_label_and_unusable_rows_drop(spark):
    rows = [(1, 5, 3.0, 100)] * 3 + [(1, 10 + i, 3.0, 100 + i) for i in range(1, 8)]
    rows += [(1, 99, float("nan"), 5), (None, 1, 1.0, 1), (1, None, 1.0, 1), (1, 1, None, 1), (1, 1, 1.0, None)]
    out = S.temporal_split(spark.createDataFrame(rows, SCHEMA))
    assert out.count() == 10
    labels = {r["split"] for r in out.where(F.col("movie_id") == 5).collect()}
    assert len(labels) == 1


def test_no_train_row_after_a_later_split(spark, data_root):
    split = S.temporal_split(read_table(spark, os.path.join(data_root, "sf0.001"), "ratings"))
    code = F.when(F.col("split") == "train", 0).when(F.col("split") == "val", 1).otherwise(2)
    per_user = split.groupBy("user_id", "ts", "movie_id").agg(F.min(code).alias("lo"), F.max(code).alias("hi"))
    from pyspark.sql import Window

    w = Window.partitionBy("user_id").orderBy("ts", "movie_id").rowsBetween(Window.unboundedPreceding, -1)
    bad = per_user.withColumn("prev_hi", F.max("hi").over(w)).where(F.col("lo") < F.col("prev_hi")).count()
    assert bad == 0


def test_bucketed_path_for_heavy_users_equals_the_plain_window(spark, data_root):
    root = os.path.join(data_root, "odd")
    if not os.path.isdir(root):
        root = os.path.join(data_root, "sf0.001")
    ratings = read_table(spark, root, "ratings")
    plain = S.temporal_split(ratings)
    bucketed = S.temporal_split(ratings, max_rows_per_task=7)
    assert plain.exceptAll(bucketed).count() == 0
    assert bucketed.exceptAll(plain).count() == 0


def test_heavy_users_are_spread_evenly(spark):
    # One user has an odd timestamp far from all others, another one a single time over many movies.
    rows = [(1, i, 4.0, 1000 + i) for i in range(4000)] + [(1, 1, 4.0, 1_700_000_000_000)]
    rows += [(2, i, 4.0, 5) for i in range(4000)]
    ratings = spark.createDataFrame(rows, SCHEMA)
    largest = S.heavy_user_buckets(ratings, 500).groupBy("user_id", "_bucket").count().agg(F.max("count")).first()[0]
    assert largest < 1200
    plain, bucketed = S.temporal_split(ratings), S.temporal_split(ratings, max_rows_per_task=500)
    assert plain.exceptAll(bucketed).count() == 0 and bucketed.count() == len(rows)


def test_result_does_not_depend_on_input_partitioning(spark, data_root):
    ratings = read_table(spark, os.path.join(data_root, "sf0.001"), "ratings")
    a = S.temporal_split(ratings)
    b = S.temporal_split(ratings.repartition(13))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_excluded_users_are_wholly_train(spark, data_root):
    ratings = read_table(spark, os.path.join(data_root, "sf0.001"), "ratings")
    split = S.temporal_split(ratings)
    sparse = S.usable_ratings(ratings).groupBy("user_id").count().where("count < 5").select("user_id")
    assert split.join(sparse, "user_id", "left_semi").where(F.col("split") != "train").count() == 0
    assert S.excluded_user_count(ratings).first()["excluded_users"] == sparse.count()
