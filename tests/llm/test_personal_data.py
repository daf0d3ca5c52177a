"""Personal data: strict spans against Python's regular expressions, learned spans, redaction."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from recsmith.llm import personal_data as P

# Made-up addresses and numbers; none belongs to anyone.
TEXTS = [
    None, "", "a@b.c_d@e.f x@y@z.com", "1.2.3.4.5.6.7.8 999.1.1.1 0255.1.1.1 1.2.3",
    "é😀 4111 1111 1111 1111, 4111-1111-1111-1112", "+1 (443) 555-0193 +12345678 +49 1", "(443) 555-0193 call", "9" * 3000, "a.b@" * 500,
]


def _luhn(digits: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _expected(text: str) -> list[tuple[str, int, int]]:
    def spans(kind, pattern, valid):
        return [(kind, *m.span()) for m in re.finditer(pattern, text) if valid(m[0], re.sub(r"\D", "", m[0]))]

    return [
        *spans("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        *spans("ip", r"[0-9]+(\.[0-9]+){3}", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
        *spans("card", r"[0-9]([ -]?[0-9])+", lambda m, d: 16 <= len(d) <= 19 and _luhn(d)),
        *spans("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m, d: 8 <= len(d) <= 15),
    ]


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")


def test_strict_spans_and_redaction(spark):
    model = P.SpanModel([], 2.0)
    docs = _docs(spark, TEXTS)
    for row in P.find_personal_data(docs, model).collect():
        assert [(s.kind, s.start, s.end) for s in row.strict] == _expected(row.text or ""), row.text
        assert [tuple(s) for s in row.spans] == _expected(row.text or "")
    redacted = P.redact(docs, model)
    assert redacted.columns == docs.columns
    texts = [r.text for r in redacted.orderBy("doc_id").collect()]
    assert texts[0] is None and texts[1] == "" and texts[6] == TEXTS[6]
    assert texts[4] == "é😀 [CARD], 4111-1111-1111-1112" and texts[5] == "[PHONE] [PHONE] +49 1"


def test_strict_spans_of_random_marks_and_digits(spark):
    """Runs that start, end or break anywhere give the spans of the plain patterns."""
    random = np.random.default_rng(8)
    texts = ["".join(random.choice(list("01234567...--  +@a("), 80)) for _ in range(300)]
    texts += ["".join(random.choice(list("0123456789 "), 40)) for _ in range(300)]
    for row in P.find_personal_data(_docs(spark, texts), P.SpanModel([], 2.0)).collect():
        assert [(s.kind, s.start, s.end) for s in row.strict] == _expected(row.text), row.text


def test_strict_spans_are_found_once_for_each_document_of_a_fit(spark, monkeypatch):
    """A document full of numbers has many proposals; its text must not be searched again for each of them."""
    docs, plans = _docs(spark, ["call +1 (443) 555-0193 now", None]), []
    persist = type(docs).persist

    def noted(examples, *args):
        plans.append(examples._jdf.queryExecution().optimizedPlan().toString())
        return persist(examples, *args)

    monkeypatch.setattr(type(docs), "persist", noted)
    P.fit_span_model(docs)
    before, _, below = plans[0].partition("Generate explode")
    assert P.OCTETS not in before and P.OCTETS in below


def test_trees_accept_a_number_that_looks_like_confirmed_ones(spark):
    rows = [f"call +1 ({i:03d}) 555-{i * 7:04d} now" for i in range(300)] + [
        f'key="a{i}f{i * 9999991 % 10**9:0{9 + i % 9}d}bc"' for i in range(300)
    ]
    docs = _docs(spark, rows)
    model = P.fit_span_model(docs)
    found = P.find_personal_data(_docs(spark, ["call (443) 555-0193 now", 'key="a1f443555019300bc"']), model)
    spans = [[tuple(s) for s in r.spans] for r in found.orderBy("doc_id").collect()]
    assert spans == [[("phone", 5, 19)], []]


def test_report_on_texts_without_examples(spark):
    rows = P.personal_data_report(_docs(spark, ["nothing", None])).collect()
    assert [r.spans for r in rows] == ["", ""]
    assert P.personal_data_report(_docs(spark, TEXTS).limit(0)).agg(F.count("*")).first()[0] == 0


def test_trees_find_what_the_patterns_miss(spark):
    """Made-up numbers: phones without a plus sign are found; serial numbers, dates and keys are left alone."""
    random = np.random.default_rng(21)
    digits = lambda n: "".join(map(str, random.integers(0, 10, n)))
    phone = lambda: f"{random.integers(20, 99)} {digits(3)} {digits(3)} {digits(4)}"
    decoys = [lambda: digits(17) + "1", lambda: f"20{digits(2)}-11-2{digits(1)}", lambda: f'key="{digits(9)}ab{digits(8)}f"', lambda: digits(8)]
    rows, loose = [], {}
    for i in range(1500):
        kind = i % 3
        value = "+" + phone() if kind == 0 else decoys[i % 4]()
        if i % 50 == 1:
            value = loose[i] = phone()
        rows.append((i, f"some words {value} and more"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.spans for r in P.find_personal_data(docs, P.fit_span_model(docs)).select("doc_id", "strict", "spans").collect() if len(r.spans) > len(r.strict)}
    right = [i for i, spans in found.items() if i in loose and (spans[0].start, spans[0].end) == (11, 11 + len(loose[i]))]
    assert len(right) >= 0.9 * len(loose) and len(right) >= 0.9 * len(found)


def test_trees_learn_from_every_proposal(spark, monkeypatch):
    """However many spans there are, all but the held-back fifth reach the fit."""
    fitted = []

    class Recorder(P.GBTClassifier):
        def fit(self, dataset):
            fitted.append(dataset.count())
            return super().fit(dataset)

    monkeypatch.setattr(P, "GBTClassifier", Recorder)
    # Made-up phone numbers, and order numbers that are none.
    text = "if(id % 2 = 0, concat('call +1 555 ', 1000000 + id), concat('order #', 10000000 + id)) AS text"
    docs = spark.range(30_000).selectExpr("id AS doc_id", text)
    P.fit_span_model(docs)
    assert abs(fitted[0] - 24_000) < 500
