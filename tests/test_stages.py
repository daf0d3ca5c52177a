"""The staged run: every stage writes under one output root and a rerun skips finished stages."""

from __future__ import annotations

import os

from recsmith.operators.factors import FactorModel
from recsmith.operators.split import temporal_split
from recsmith.plans import stages
from recsmith.sources.lake import path_exists, read_table


def test_path_exists_follows_the_file_system(spark, scratch_dir):
    assert path_exists(spark, scratch_dir)
    assert path_exists(spark, f"file://{scratch_dir}")
    assert not path_exists(spark, f"{scratch_dir}/missing")


def test_staged_run_writes_every_stage_and_reruns_only_missing_ones(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "sf0.001")
    lines, catalog = read_table(spark, root, "rating_lines"), read_table(spark, root, "movie_lines")
    out = f"file://{scratch_dir}/run"
    first = stages.run_stages(spark, lines, catalog, out, ranks=(2,), reg_params=(0.1,))
    rows = {r["model"]: r for r in first.collect()}
    assert set(rows) == {"als_unfiltered", "als", "global_mean", "item_mean", "popularity"}
    assert rows["global_mean"]["precision_at_k"] is None and rows["popularity"]["rmse"] is None
    for stage in ("lake/ratings", "lake/movies", "lake/split", "model/movie_factors", "reports/metrics_table",
                  "serving/item_factors", "serving/recommendations"):
        assert path_exists(spark, f"{out}/{stage}/_SUCCESS"), stage

    # What marks a stage as finished is written after its reports, so a crash in between loses none.
    written = lambda path: os.stat(f"{scratch_dir}/run/{path}/_SUCCESS").st_mtime_ns
    assert written("reports/metrics_table") > max(written("reports/metrics"), written("reports/short_lists"))
    assert written("model/movie_factors") > max(written("reports/tuning"), written("reports/best_params"))

    marker = f"{scratch_dir}/run/lake/ratings/_SUCCESS"
    stamp = os.stat(marker).st_mtime_ns
    second = stages.run_stages(spark, lines, catalog, out, ranks=(2,), reg_params=(0.1,))
    assert os.stat(marker).st_mtime_ns == stamp
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, first.collect()))


def test_a_split_without_relevant_movies_still_gives_five_rows(spark):
    ratings = spark.createDataFrame(
        [(u, m, 2.0, 100 * u + m) for u in range(1, 4) for m in range(1, 11)],
        "user_id bigint, movie_id bigint, rating double, ts bigint",
    )
    factors = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(1, 11)], "id bigint, features array<float>")
    table, _ = stages.model_comparison(temporal_split(ratings), FactorModel(factors, factors))
    rows = {r["model"]: r for r in table.collect()}
    assert set(rows) == {"als_unfiltered", "als", "global_mean", "item_mean", "popularity"}
    assert rows["als"]["precision_at_k"] == 0.0 and rows["global_mean"]["rmse"] == 0.0


def test_stages_after_a_rerun_one_run_again(spark, data_root, scratch_dir):
    root = os.path.join(data_root, "sf0.001")
    lines, catalog = read_table(spark, root, "rating_lines"), read_table(spark, root, "movie_lines")
    out = f"{scratch_dir}/run"
    stages.run_stages(spark, lines, catalog, out, ranks=(2,), reg_params=(0.1,))
    before = os.stat(f"{out}/serving/item_factors/_SUCCESS").st_mtime_ns
    os.remove(f"{out}/lake/split/_SUCCESS")
    stages.run_stages(spark, lines, catalog, out, ranks=(2,), reg_params=(0.1,))
    assert os.stat(f"{out}/serving/item_factors/_SUCCESS").st_mtime_ns > before
