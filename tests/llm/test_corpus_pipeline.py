"""The corpus pipeline on made-up documents: every stage takes effect and clean documents stay."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_contaminated_rows_go_whatever_their_id(spark, scratch_dir):
    random = np.random.default_rng(12)
    text = lambda n: " ".join(f"w{k}" for k in random.integers(0, 5000, n))
    item = text(40) + ". " + text(5)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark")
    clean, other = text(80), text(90)
    rows = [(1, clean), (1, f"{text(20)} {item}"), (None, f"{text(9)} {item} end"), (None, other), (2, None), (3, "")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string")
    left = corpus_pipeline.drop_contaminated(spark, docs, scratch_dir)
    assert left.columns == docs.columns
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, [(1, clean, "s"), (None, other, "s"), (2, None, "s"), (3, "", "s")]))


def test_all_stages_in_turn(spark, scratch_dir):
    random = np.random.default_rng(13)
    text = lambda n: " ".join(f"w{k}" for k in random.integers(0, 400, n))
    item = text(40) + ". " + text(5)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark")
    rows = [(i, text(100)) for i in range(300)]
    rows += [(i, text(60) + " slur1 slur2 slur1 " * 3 + text(30)) for i in range(300, 400)]
    copy = text(120)
    # An exact copy, a near copy, a contaminated document, one with a made-up address, and empty ones.
    rows += [(500, copy), (501, copy), (502, copy + " more"), (503, text(50) + " " + item), (504, text(50) + " mail a.b@c.example"), (505, None), (506, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents")
    labels = [(i, int(i >= 300)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert not set(range(300, 400)) & set(found) and set(range(300)) <= set(found)
    assert {i for i in found if i >= 500} == {500, 504, 505, 506}
    assert found[504].text.endswith("mail [EMAIL]") and found[505].text is None
    assert found[505].n_tokens == found[506].n_tokens == 0 and all(r.n_tokens for i, r in found.items() if i < 505)
