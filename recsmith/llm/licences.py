"""Licence notices and identifier tags in texts.

One Aho-Corasick automaton finds all phrases in a single pass over the words of a text. The
expression that follows an identifier tag is read with a shunting-yard parser, which combines
the restrictions of its licences.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recsmith.llm.batches import add_columns

# Phrases that are reported wherever they stand, and their labels.
CORE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Further notice phrases. One that stands within a longer phrase doesn't count.
NOTICE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "apache 2 0 license": "apache-2",
    "bsd license": "bsd",
    "2 clause bsd": "bsd-2-clause",
    "bsd 2 clause": "bsd-2-clause",
    "3 clause bsd": "bsd-3-clause",
    "bsd 3 clause": "bsd-3-clause",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software": "isc",
    "isc license": "isc",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu general public license v2": "gpl-2",
    "gnu general public license v3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu lesser general public license version 2 1": "lgpl-2.1",
    "gnu lesser general public license version 3": "lgpl-3",
    "gnu affero general public license": "agpl",
    "gnu affero general public license version 3": "agpl-3",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "mozilla public license version 2": "mpl-2",
    "eclipse public license": "epl",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "creative commons zero": "cc0",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
# Tags that introduce a licence expression, as words.
TAGS = ("spdx license identifier", "license expression")

# How far a licence restricts reuse, from least to most.
RESTRICTIONS = ("public domain", "permissive", "weak copyleft", "strong copyleft", "restricted", "unknown")
# Restriction of a licence by the first part of its label that is listed, longest first.
RESTRICTION_OF = {
    "cc0": "public domain", "unlicense": "public domain", "public-domain": "public domain", "0bsd": "public domain",
    "mit": "permissive", "apache": "permissive", "bsd": "permissive", "isc": "permissive", "zlib": "permissive",
    "cc-by": "permissive", "bsl": "permissive",
    "lgpl": "weak copyleft", "mpl": "weak copyleft", "epl": "weak copyleft", "cc-by-sa": "weak copyleft",
    "gpl": "strong copyleft", "agpl": "strong copyleft", "gfdl": "strong copyleft",
    "cc-by-nc": "restricted", "cc-by-nd": "restricted", "all-rights-reserved": "restricted",
}

# How sure a finding is that the text stands under a licence.
SURE_EXPRESSION, SURE_CORE, SURE_NOTICE = 0.99, 0.95, 0.7

FOUND = (
    "n_words long, notices array<struct<phrase: string, label: string, word: long>>,"
    " expressions array<struct<expression: string, labels: array<string>, restriction: string>>, licence_score double"
)
ARROW_TYPES = (
    pa.int64(),
    pa.list_(pa.struct({"phrase": pa.string(), "label": pa.string(), "word": pa.int64()})),
    pa.list_(pa.struct({"expression": pa.string(), "labels": pa.list_(pa.string()), "restriction": pa.string()})),
    pa.float64(),
)

# Lower-cases A-Z and turns everything but digits, letters and non-ASCII bytes into spaces.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_TAGGED = re.compile(r"(?:{})[\"'\s]*[:=][ \t\"']*([^\r\n]*)".format("|".join(t.replace(" ", "[^0-9a-z\r\n]") for t in TAGS)), re.I)
_TOKEN = re.compile(r"\s*([()/]|[0-9A-Za-z][0-9A-Za-z.+:-]*)")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


class Term(NamedTuple):
    """A part of a licence expression: the licences it names and how far it restricts."""

    labels: frozenset[str]
    restriction: int


def label_of(identifier: str) -> str:
    """Short label of a licence identifier: without "-only", "-or-later", "+" and a final ".0"."""
    label = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower()).removesuffix(".0")
    return re.sub(r"-\d[\d.]*$", "", label) if label.startswith("cc-by") else label


def restriction_of(label: str) -> int:
    parts = label.split("-")
    prefixes = ("-".join(parts[:n]) for n in range(len(parts), 0, -1))
    return RESTRICTIONS.index(next((RESTRICTION_OF[p] for p in prefixes if p in RESTRICTION_OF), "unknown"))


def evaluate_expression(text: str) -> tuple[str, Term] | None:
    """The licence expression at the start of ``text`` and what it comes to; None if there is none.

    "with" binds closer than "and", and "and" closer than "or"; "/" means "or". All licences joined
    by "and" hold, so the strictest counts; of a choice the freest does. An exception added by
    "with" turns strong copyleft into weak.
    """
    values: list[Term] = []
    waiting: list[str] = []

    def apply(operator: str) -> None:
        right, left = values.pop(), values.pop()
        if operator == "with":
            strong = RESTRICTIONS.index("strong copyleft")
            values.append(left._replace(restriction=left.restriction - (left.restriction == strong)))
        else:
            pick = max if operator == "and" else min
            values.append(Term(left.labels | right.labels, pick(left.restriction, right.restriction)))

    at, end, operand_next = 0, 0, True
    while token := _TOKEN.match(text, at):
        word = token[1]
        operator = {"/": "or"}.get(word, word.lower())
        if operand_next:
            if word == "(":
                waiting.append(word)
            elif operator in _PRECEDENCE or word in ")/":
                break
            else:
                label = label_of(word)
                exception = waiting and waiting[-1] == "with"
                values.append(Term(frozenset() if exception else frozenset([label]), 0 if exception else restriction_of(label)))
                operand_next = False
        elif operator in _PRECEDENCE:
            while waiting and _PRECEDENCE.get(waiting[-1], 0) >= _PRECEDENCE[operator]:
                apply(waiting.pop())
            waiting.append(operator)
            operand_next = True
        elif word == ")" and "(" in waiting:
            while (top := waiting.pop()) != "(":
                apply(top)
        else:
            break
        at = end = token.end()
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply(waiting.pop())
    return text[:end].strip(), values[0]


def phrase_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in (NOTICE_PHRASES | CORE_PHRASES | dict.fromkeys(TAGS)).items():
        automaton.add_word(f" {phrase} ", (phrase, label, phrase.count(" ") + 1))
    automaton.make_automaton()
    return automaton


def scan(text: str, automaton: ahocorasick.Automaton) -> tuple[int, list[dict], list[dict], float]:
    """Number of words, notices by position, evaluated expressions and score of one text."""
    words = text.encode().translate(_FOLD).split()
    # One character for each byte, so that the automaton works on any text.
    joined = f" {b' '.join(words).decode('latin-1')} "
    hits, tagged, seen, spaces = [], False, 0, 0
    for end, (phrase, label, length) in automaton.iter(joined):
        spaces += joined.count(" ", seen, end)
        seen = end
        if label is None:
            tagged = True
        else:
            hits.append((spaces - length, spaces, phrase, label))
    notices, reach = [], -1
    for start, stop, phrase, label in sorted(hits, key=lambda h: (h[0], -h[1])):
        if phrase in CORE_PHRASES or stop > reach:
            notices.append({"phrase": phrase, "label": label, "word": start})
        reach = max(reach, stop)
    expressions = []
    if tagged:
        for following in _TAGGED.findall(text):
            if found := evaluate_expression(following):
                expression, term = found
                names = {"labels": sorted(term.labels), "restriction": RESTRICTIONS[term.restriction]}
                expressions.append({"expression": expression, **names})
    doubt = 1.0
    for phrase in {n["phrase"] for n in notices}:
        doubt *= 1 - (SURE_CORE if phrase in CORE_PHRASES else SURE_NOTICE)
    if expressions:
        doubt *= 1 - SURE_EXPRESSION
    return len(words), notices, expressions, 1 - doubt


def find_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words, notices, expressions, licence_score`` for each whole text.

    Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case. A notice names its
    phrase, licence label and first word, counted from 0. An expression follows an identifier tag
    on the same line; it comes with its licences and the restriction it amounts to. The score, from
    0 to 1, says how likely the text stands under a licence. A null or empty text has no words and
    no findings. Input columns of these names are replaced.
    """

    def start():
        automaton = phrase_automaton()

        def compute(texts: pa.Array) -> list[pa.Array]:
            rows = [scan(t.as_py() or "", automaton) for t in texts]
            return [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(ARROW_TYPES)]

        return compute

    return add_columns(docs, text, StructType.fromDDL(FOUND).fields, start)


def licence_report(docs: DataFrame) -> DataFrame:
    """Words, core phrases and licence labels of every document.

    ``n_base, first_word, last_word, base_labels`` are about the core phrases alone; ``labels`` are all.
    """
    core = F.filter("notices", lambda n: n["phrase"].isin(*CORE_PHRASES))
    named = F.concat(F.col("notices.label"), F.flatten("expressions.labels"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    found = find_licences(docs.select("doc_id", "text")).withColumn("core", core)
    return found.select(
        "doc_id",
        "n_words",
        F.size("core").cast("long").alias("n_base"),
        F.array_min("core.word").alias("first_word"),
        F.array_max("core.word").alias("last_word"),
        joined(F.col("core.label")).alias("base_labels"),
        joined(named).alias("labels"),
        F.col("licence_score").alias("score"),
    )
