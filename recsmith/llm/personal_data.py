"""Finding and redacting personal data with Spark expressions only.

Strict patterns with checks (octet ranges, Luhn digits, digit counts) find e-mail addresses, IP
addresses, payment cards and phone numbers. Looser generators propose further, overlapping
spans that break a strict pattern, say a phone number without its plus sign. Boosted trees
judge these by their format and surroundings. They learn from confirmed spans whose defining marks
were taken away, so they know what the patterns miss, and a threshold calibrated on rows kept out
of the fit decides which proposals to accept.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive quantifiers and the guards before a run keep matching linear on long runs. A digit is tried
# before the guard, because most characters of a text are none and a look behind costs more.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
OCTETS = r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})){3}$"
KINDS = ("email", "ip", "card", "phone")

# Proposals: numbers in groups, and addresses with a written-out or spaced at sign.
LOOSE_NUMBER = r"(?=[0-9(])(?<![0-9])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}(?![0-9])"
LOOSE_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
AT_SIGNS = ("@", "(at)", "[at]")
CONTEXT_CHARS = 12

TREES, DEPTH = 8, 3
LEAST_PRECISION = 0.95

FEATURES = (
    "length",
    "digits",
    "letters",
    "separators",
    "dots",
    "brackets",
    "glued_before",
    "glued_after",
    "quoted",
    "luhn",
    "octets",
    "after_mark",
)


class SpanModel(NamedTuple):
    """Boosted trees as nested ``(feature, threshold, left, right)`` with leaf values, and the least score."""

    trees: list[tuple[float, tuple | float]]
    threshold: float


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn checksum."""

    def value(place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place + 1, F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda sum_, place: sum_ + value(place))
    return total % 10 == 0


def find_spans(text: Column, pattern: str, kind: str, signs: Sequence[str] = ()) -> Column:
    """``array<struct<kind, start, end, match>>`` of all matches, in code points, end exclusive.

    If every match holds one of some ``signs``, texts without them are passed over, which is much faster
    than to try the pattern.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    # What lies between the matches gives their places.
    pieces = F.arrays_zip(F.slice(F.split(text, pattern), F.lit(1), F.size(matches)).alias("gap"), matches.alias("match"))
    empty = F.expr("array()").cast("array<struct<kind:string,start:int,end:int,match:string>>")

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda state: state["spans"])
    found = F.regexp_like(text, F.lit(pattern))
    if signs:
        found = reduce(or_, [F.contains(text, F.lit(sign)) for sign in signs]) & found
    return F.when(found, spans).otherwise(empty)


def strict_spans(text: Column) -> Column:
    """Spans that match a strict pattern and pass its checks, by kind and then place."""

    def count(span: Column) -> Column:
        return F.length(digits_of(span["match"]))

    return F.concat(
        find_spans(text, EMAIL, "email", ["@"]),
        F.filter(find_spans(text, IP, "ip"), lambda s: F.regexp_like(s["match"], F.lit(OCTETS))),
        F.filter(
            find_spans(text, CARD, "card"),
            lambda s: F.when(count(s).between(16, 19), passes_luhn(digits_of(s["match"]))).otherwise(False),
        ),
        F.filter(find_spans(text, PHONE, "phone", ["+"]), lambda s: count(s).between(8, 15)),
    )


def propose_spans(text: Column) -> Column:
    """Loose spans with their features; a number is taken for a card from 16 digits on, else for a phone."""

    def describe(span: Column) -> Column:
        match = span["match"]
        digits = digits_of(match)
        count = F.length(digits)
        before = F.substring(text, F.greatest(span["start"] - CONTEXT_CHARS + 1, F.lit(1)), F.least(span["start"], F.lit(CONTEXT_CHARS)))
        after = F.substring(text, span["end"] + 1, F.lit(1))
        values = {
            "length": F.length(match),
            "digits": count,
            "letters": F.length(F.regexp_replace(match, "[^A-Za-z]", "")),
            "separators": F.length(F.regexp_replace(match, r"[^\x20-]", "")),
            "dots": F.length(F.regexp_replace(match, r"[^.]", "")),
            "brackets": F.length(F.regexp_replace(match, r"[^()\[\]]", "")),
            "glued_before": F.regexp_like(before, F.lit(r"[\p{L}0-9_]$")),
            "glued_after": F.regexp_like(after, F.lit(r"[\p{L}0-9_]")),
            "quoted": F.regexp_like(before, F.lit(r"[\"'=][^\x20]*$")),
            "luhn": F.when(count.between(1, 19), passes_luhn(digits)).otherwise(False),
            "octets": F.regexp_like(match, F.lit(OCTETS)),
            "after_mark": F.regexp_like(before, F.lit(r"[:#]\x20?$")),
        }
        kind = F.when(span["kind"] == "email", F.lit("email")).when(count >= 16, F.lit("card")).otherwise(F.lit("phone"))
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
            *[values[name].cast("double").alias(name) for name in FEATURES],
        )

    spans = F.concat(find_spans(text, LOOSE_EMAIL, "email", AT_SIGNS), find_spans(text, LOOSE_NUMBER, "number"))
    return F.transform(spans, describe)


def of_kind(spans: str, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def add_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``strict`` and ``proposed`` spans of each whole text; a null text counts as empty."""
    value = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("strict", strict_spans(value)).withColumn("proposed", propose_spans(value))


def _read_tree(node) -> tuple | float:
    """A tree of the fitted model as nested tuples."""
    if node.subtreeDepth() == 0:
        return node.prediction()
    return node.split().featureIndex(), node.split().threshold(), _read_tree(node.leftChild()), _read_tree(node.rightChild())


def span_score(span: Column, model: SpanModel) -> Column:
    """The boosted trees as an expression over the features of a span."""

    def value(tree: tuple | float) -> Column:
        if not isinstance(tree, tuple):
            return F.lit(float(tree))
        feature, threshold, left, right = tree
        return F.when(span[FEATURES[feature]] <= threshold, value(left)).otherwise(value(right))

    total = reduce(lambda a, b: a + b, (value(tree) * weight for weight, tree in model.trees), F.lit(0.0))
    return 1 / (1 + F.exp(-2 * total))


def without_marks(text: Column) -> Column:
    """The text with what defines phone numbers and cards changed into something looser of equal length.

    Plus signs before digits become spaces. In every second text, dots take the place of the
    spaces and hyphens between groups of digits.
    """
    unsigned = F.regexp_replace(text, r"\+(?=[0-9])", " ")
    dotted = F.regexp_replace(unsigned, r"(?<=[0-9])[\x20-](?=[0-9])", ".")
    return F.when(F.xxhash64(text) % 2 == 0, unsigned).otherwise(dotted)


def fit_span_model(docs: DataFrame, text: str = "text") -> SpanModel:
    """Fit the trees to confirmed spans without their marks, on the proposals of all documents.

    A proposal is a positive example if it lies where the unchanged text has a strict span of its
    kind; one that meets a span of another kind is no example. A fifth of them, chosen by a hash, is
    held back from the fit. The threshold is the least score above which ``LEAST_PRECISION`` of these
    are positive. Without both kinds of examples no proposal is ever accepted.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    # As columns of their own, these are worked out once for each document and not for each of its proposals.
    texts = docs.select(value.alias("text")).select(
        strict_spans(F.col("text")).alias("strict"),
        F.xxhash64("text").alias("hash"),
        without_marks(F.col("text")).alias("unmarked"),
    )
    span, same = F.col("span"), F.filter("strict", lambda s: s["kind"] == F.col("span.kind"))
    examples = (
        texts.select("strict", "hash", F.explode(propose_spans(F.col("unmarked"))).alias("span"))
        .where(overlaps(span, same) | ~overlaps(span, F.col("strict")))
        .select("span.*", "hash", overlaps(span, same).cast("double").alias("label"))
        .withColumn("place", F.pmod(F.xxhash64("hash", "start"), F.lit(1_000_000)))
        .persist()
    )
    proposals = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(examples)
    fitted, held_back = proposals.where("place % 5 != 0"), proposals.where("place % 5 = 0")
    if fitted.select("label").distinct().count() < 2:
        examples.unpersist()
        return SpanModel([], 2.0)
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=7).fit(fitted)
    model = SpanModel([(w, _read_tree(t._java_obj.rootNode())) for w, t in zip(trees.treeWeights, trees.trees)], 2.0)
    scored = held_back.select(F.struct(*FEATURES).alias("span"), "label").select(
        F.round(span_score(F.col("span"), model), 3).alias("score"), "label"
    )
    by_score = scored.groupBy("score").agg(F.sum("label").alias("right"), F.count("*").alias("all")).orderBy(F.desc("score"))
    threshold, right, total = 2.0, 0.0, 0
    for row in by_score.collect():
        right, total = right + row["right"], total + row["all"]
        if row["score"] >= 0.5 and right >= LEAST_PRECISION * total:
            threshold = row["score"]
    examples.unpersist()
    return model._replace(threshold=threshold)


def find_personal_data(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """Add ``strict`` (confirmed spans) and ``spans`` (these and accepted proposals), each by kind and place.

    A proposal that overlaps a confirmed span is dropped. Columns of these names, and one named
    ``proposed``, are replaced.
    """
    # Scores are rounded as in calibration, so the threshold means the same here.
    accepted = F.filter(
        "proposed",
        lambda s: (F.round(span_score(s, model), 3) >= model.threshold) & ~overlaps(s, F.col("strict")),
    )

    def place(span: Column) -> Column:
        return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"))

    found = add_spans(docs, text)
    every = F.concat(F.transform("strict", place), F.transform(accepted, place) if model.trees else F.expr("array()"))
    by_kind = [F.sort_array(of_kind("spans", kind)) for kind in KINDS]
    return found.withColumn("spans", every).withColumn("spans", F.concat(*by_kind)).drop("proposed")


def redact(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """Replace personal data in ``text`` by its kind in brackets, such as ``[EMAIL]``; other columns stay.

    Of overlapping spans, the text up to the furthest end is replaced once, under the first kind.
    A null text stays null.
    """
    packed = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    found, value = find_personal_data(packed, model), F.col("text")
    ordered = F.array_sort("spans", lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))

    def replace(state: Column, span: Column) -> Column:
        kept = F.substring(value, state["at"] + 1, span["start"] - state["at"])
        mark = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        inside = span["start"] < state["at"]
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(inside, state["parts"]).otherwise(F.concat(state["parts"], F.array(kept, mark))).alias("parts"),
        )

    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))
    redacted = F.aggregate(
        ordered, start, replace, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(value, s["at"] + 1, F.length(value)))
    )
    columns = [
        F.when(F.size("spans") > 0, redacted).otherwise(value).alias(text) if name == text else F.col("row")[name].alias(name)
        for name in docs.columns
    ]
    return found.select(*columns)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` for every document.

    The counts and the digest cover the confirmed spans, written ``kind:start:end`` and joined by
    commas; ``spans`` lists these and the accepted proposals in the same way.
    """
    model = fit_span_model(docs)

    def listed(spans: str) -> Column:
        written = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(written, ",")

    counts = [F.size(of_kind("strict", kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return find_personal_data(docs.select("doc_id", "text"), model).select(
        "doc_id", *counts, F.sha2(listed("strict"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )
