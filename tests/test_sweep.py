"""The support-floor sweep agrees with the filtered recommendation job at the default floor."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from recsmith import config
from recsmith.operators import baselines as B
from recsmith.operators import evaluation as E
from recsmith.plans import analytics, scoring


def test_default_floor_row_equals_the_eligible_recommendations(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    rows = scoring.support_threshold_sweep(spark, root).collect()
    assert [r["min_support"] for r in rows] == list(scoring.SUPPORT_FLOORS)

    split = analytics.split_of(spark, root)
    support = {r[config.MOVIE]: r["n_ratings"] for r in B.movie_support(split).collect()}
    factored = [r["id"] for r in scoring.saved_model(spark, root).movie_factors.select("id").collect()]
    for r in rows:
        assert r["n_candidates"] == sum(1 for m in factored if support.get(m, 0) >= r["min_support"])

    lists = scoring.recommend_eligible(spark, root).select(F.lit("als").alias("model"), "*")
    truth = B.relevant_pairs(split)
    want = E.ranking_metrics(E.per_user_ranking_metrics(lists, truth, config.EVAL_K)).first()
    cov = E.catalog_coverage(lists, truth.select(config.USER).distinct(), E.distinct_movie_count(split)).first()
    at20 = next(r for r in rows if r["min_support"] == config.MIN_ITEM_SUPPORT)
    assert (at20["n_users"], at20["precision_at_k"], at20["recall_at_k"], at20["ndcg_at_k"]) == (
        want["n_users"], want["precision_at_k"], want["recall_at_k"], want["ndcg_at_k"]
    )
    assert at20["coverage"] == cov["coverage"]
