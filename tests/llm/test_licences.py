"""Licence phrases against a search at every word, and licence expressions."""

from __future__ import annotations

import re

import numpy as np
import pytest

from recsmith.llm import licences as L


def _places(text: str) -> tuple[int, list[tuple[int, str]]]:
    """Number of words and every place of a core phrase, tried word by word."""
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = []
    for i in range(len(words)):
        found += [(i, label) for p, label in L.CORE_PHRASES.items() if words[i : i + len(p.split())] == p.split()]
    return len(words), found


def test_core_phrases_equal_a_search_at_every_word(spark):
    # Made-up texts from pieces of notices, so that phrases overlap, repeat and break off.
    random = np.random.default_rng(4)
    pieces = ["under", "the", "MIT", "License", "license", "Apache", "version", "2", "2.0", "CC", "BY-NC", "cc by", "nc sa", "Über", "K", "é", "--"]
    pieces += ["under the MIT license", "Apache License, Version 2.0", "CC-BY-NC"]
    texts = [None, "", "  ", "ＭＩＴ license", "cc by nc " * 20_000]
    texts += [random.choice([" ", "\n", ", ", "-"]).join(random.choice(pieces, 40)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, notices string")
    rows = {r.doc_id: r for r in L.licence_report(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        n_words, found = _places(text or "")
        row, starts = rows[i], [start for start, _ in found]
        assert (row.n_words, row.n_base) == (n_words, len(found))
        assert (row.first_word, row.last_word) == ((min(starts), max(starts)) if starts else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1
    assert L.licence_report(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    "text, expression, labels, restriction",
    [
        ("MIT", "MIT", {"mit"}, "permissive"),
        ("GPL-3.0-only OR MIT */", "GPL-3.0-only OR MIT", {"gpl-3", "mit"}, "permissive"),
        ("MIT OR Apache-2.0 AND GPL-2.0+", "MIT OR Apache-2.0 AND GPL-2.0+", {"mit", "apache-2", "gpl-2"}, "permissive"),
        ("(MIT OR Apache-2.0) AND GPL-2.0+", "(MIT OR Apache-2.0) AND GPL-2.0+", {"mit", "apache-2", "gpl-2"}, "strong copyleft"),
        ("GPL-2.0-or-later WITH Classpath-exception-2.0", None, {"gpl-2"}, "weak copyleft"),
        ("MIT/CC-BY-NC-4.0 see file", "MIT/CC-BY-NC-4.0", {"mit", "cc-by-nc"}, "permissive"),
        ("LicenseRef-own and mit", None, {"licenseref-own", "mit"}, "unknown"),
    ],
)
def test_expressions(text, expression, labels, restriction):
    found, term = L.evaluate_expression(text)
    assert found == (expression or text) and term.labels == labels and L.RESTRICTIONS[term.restriction] == restriction


@pytest.mark.parametrize("text", ["", "AND MIT", "MIT OR", "(MIT", "()", ") MIT", "*"])
def test_malformed_expressions(text):
    assert L.evaluate_expression(text) is None


def test_tags_and_notices_of_one_text():
    text = '// SPDX-License-Identifier: MIT OR GPL-3.0\nLicense-Expression: "ISC"\nGNU General Public License, version 3'
    _, notices, expressions, score = L.scan(text, L.phrase_automaton())
    assert [(n["label"], n["word"]) for n in notices] == [("gpl-3", 11)]
    assert [e["labels"] for e in expressions] == [["gpl-3", "mit"], ["isc"]] and score > 0.99
