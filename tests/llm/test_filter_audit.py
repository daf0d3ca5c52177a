"""The filter audit against applying the filters one after the other in every order."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np

from recsmith.llm.filter_audit import audit_filters


def _fails(rows) -> list[set[str]]:
    firsts: dict[str, int] = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            firsts[text or ""] = min(doc_id, firsts.get(text or "", doc_id))
    failed = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search("[#$%&*|]", text),
            "E": doc_id is not None and firsts[text] < doc_id,
        }
        failed.append({name for name, fails in checks.items() if fails})
    return failed


def test_every_order_equals_applying_the_filters_in_turn(spark):
    random = np.random.default_rng(6)
    texts = [None, "", "   ", "é" * 60, "word " * 60_000]
    for _ in range(60):
        words = [f"w{k}" for k in random.integers(0, random.choice([40, 400]), random.choice([20, 49, 50, 80]))]
        words += ["CAPITALS"] * random.integers(0, 4) + ["a|b"] * random.integers(0, 2)
        texts += [random.choice([" ", "\n", " \t "]).join(words)] * random.choice([1, 1, 3])
    rows = [(i, t, [None, "", "a", "b"][i % 4]) for i, t in enumerate(texts)]
    rows += [(None, texts[-1], "a"), (3, "repeated id", "a"), (3, "repeated id", "a")]
    labels = [(i, int(random.integers(0, 2)), None if i % 7 == 0 else int(i % 3 == 0)) for i in range(0, len(texts), 2)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, failed string")
    marks = spark.createDataFrame(labels + labels[:5], "doc_id long, quality int, toxic int")
    found = {(r.part, r.filter_order, r.step): r for r in audit_filters(docs, marks).collect()}

    failed, good, toxic = _fails(rows), {i for i, q, _ in labels if q}, {i for i, _, t in labels if t}
    assert len(found) == 3 * 120 * 5
    for part in ("", "a", "b"):
        members = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(members)
            for step, name in enumerate(order, 1):
                removed = {i for i in left if name in failed[i]}
                left -= removed
                shapley[name] += len(removed)
                row = found[part, "".join(order), step]
                assert (row.kept, row.removed) == (len(left), len(removed))
                assert row.redundant == sum(name in failed[i] for i in members) - len(removed)
                assert row.unique_fails == sum(failed[i] == {name} for i in members)
                assert row.good_lost == sum(rows[i][0] in good for i in removed)
                assert row.toxic_lost == sum(rows[i][0] in toxic for i in removed)
        for (at, order, step), row in found.items():
            if at == part:
                assert row.shapley == shapley[order[step - 1]]
    assert audit_filters(docs.limit(0), marks).count() == 0
