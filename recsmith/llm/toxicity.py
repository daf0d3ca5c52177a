"""Toxic passages as maximum-scoring segments of token log-odds.

Tokens that are significantly more frequent in toxic than in clean labelled documents (or the
other way round) get their log-odds as a score, smoothed by a Dirichlet prior that follows the
overall token frequencies. All other tokens share one slightly negative score. Maximal
segments of a text's scores are its toxic passages; the chance that a clean text of the same
length holds such a segment follows an extreme-value distribution fitted to clean documents,
and a logistic curve turns the evidence beyond chance into a probability.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from recsmith.llm.batches import WordTable, add_columns

# About so many labelled documents are used for training, chosen by a hash of their text.
TRAINING_DOCUMENTS = 20_000
# Weight of the Dirichlet prior, in tokens for each distinct token.
PRIOR_TOKENS = 0.5
# Least log-odds and z-score for a token to get a score of its own.
LEAST_LOG_ODDS = 1.5
LEAST_Z = 5.0
# Documents that a token has to occur in.
LEAST_DOCUMENTS = 5
TOXIC_SCORE = 0.3
# Evidence (natural log) beyond which more of it counts by its logarithm only, so that extreme
# texts don't bend the logistic curve but still rank above others.
FULL_EVIDENCE = 8.0

_WORDS = re.compile(r"[^\W_]+")
SEGMENT = StructType([StructField("start", IntegerType()), StructField("end", IntegerType()), StructField("score", DoubleType())])


class ToxicityModel(NamedTuple):
    """Scores of tokens, the score of all others, the scale of chance segments, and the logistic curve."""

    scores: dict[str, float]
    other: float
    chance: float = 1.0
    slope: float = 0.0
    intercept: float = -20.0


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, score)`` of a sequence, in order, in linear time.

    They are disjoint, each has a positive sum, no part of one has a larger sum, and they can't
    be extended without breaking that.
    """
    total = np.cumsum(scores)
    # Start, end, sum before the start, sum at the end, and the nearest earlier segment with a smaller sum before it.
    found: list[tuple[int, int, float, float, int]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start, low, high = i, float(total[i] - scores[i]), float(total[i])
        # Join earlier segments for as long as starting there gives more than starting here.
        j = len(found) - 1
        while True:
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                break
            start, _, low, _, before = found[j]
            del found[j:]
            j = before
        found.append((start, i + 1, low, high, j))
    return [(start, end, high - low) for start, end, low, high, _ in found]


def token_log_odds(labelled: DataFrame) -> tuple[dict[str, float], float]:
    """Scores of significant tokens and the common score of the others, from ``text, toxic``."""
    words = labelled.select(
        "toxic", F.explode(F.expr(r"filter(split(lower(text), '[^\\p{L}\\p{N}]+'), w -> w != '')")).alias("word"), "doc"
    )
    counts = words.groupBy("word").agg(
        F.count_if("toxic").alias("toxic"),
        F.count_if(~F.col("toxic")).alias("clean"),
        F.approx_count_distinct("doc").alias("documents"),
    )
    sizes = counts.agg(F.sum("toxic"), F.sum("clean"), F.count("*")).first()
    n_toxic, n_clean, n_words = (float(x or 0) for x in sizes)
    if not n_toxic or not n_clean:
        return {}, 0.0
    weight = PRIOR_TOKENS * n_words
    share = (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    # The prior has the same weight for each token of either class, so an unseen token scores 0.
    prior_toxic, prior_clean = share * weight * n_toxic / (n_toxic + n_clean), share * weight * n_clean / (n_toxic + n_clean)
    odds = F.log((F.col("toxic") + prior_toxic) / n_toxic) - F.log((F.col("clean") + prior_clean) / n_clean)
    # How far the toxic occurrences are from what chance gives, in standard deviations.
    total, rate = F.col("toxic") + F.col("clean"), n_toxic / (n_toxic + n_clean)
    deviations = (F.col("toxic") - total * rate) / F.sqrt(total * rate * (1 - rate))
    chosen = (
        counts.withColumn("odds", odds)
        .where((F.abs("odds") >= LEAST_LOG_ODDS) & (F.abs(deviations) >= LEAST_Z))
        .where(F.col("documents") >= LEAST_DOCUMENTS)
        .collect()
    )
    rest_toxic = 1 - sum(r.toxic for r in chosen) / n_toxic
    rest_clean = 1 - sum(r.clean for r in chosen) / n_clean
    other = min(math.log(rest_toxic / rest_clean), -1e-4) if rest_toxic > 0 and rest_clean > 0 else -1e-4
    return {r.word: r.odds for r in chosen}, other


def by_chance(model: ToxicityModel) -> Column:
    """The segment score that a clean text of ``n_words`` words reaches about once by chance."""
    return F.log(F.lit(model.chance) * F.greatest("n_words", F.lit(1)))


def evidence(model: ToxicityModel) -> Column:
    """What the significant segments score beyond chance; without any, how far the best one falls short."""
    beyond = F.transform("segments", lambda s: s["score"] - by_chance(model))
    best = F.coalesce(F.array_max(beyond), -by_chance(model))
    significant = F.filter(beyond, lambda x: x > 0)
    total = F.when(best > 0, F.aggregate(significant, F.lit(0.0), lambda total, x: total + x)).otherwise(best)
    return F.when(total > FULL_EVIDENCE, FULL_EVIDENCE + F.log1p(total - FULL_EVIDENCE)).otherwise(total)


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit a model to ``text, toxic`` rows with ``toxic`` 0 or 1; nulls in either are ignored.

    About ``TRAINING_DOCUMENTS`` rows are used at most, each text once (toxic only if all its copies
    are). Without toxic or without clean rows,
    or without a telling token, the model scores every text next to 0.
    """
    known = labelled.where("text IS NOT NULL AND toxic IS NOT NULL")
    share = min(1.0, TRAINING_DOCUMENTS / max(1, known.count()))
    sample = (
        known.select("text", (F.col("toxic") > 0).alias("toxic"), F.xxhash64("text").alias("doc"))
        .where(F.pmod("doc", F.lit(1_000_000)) < int(share * 1_000_000))
        .groupBy("doc")
        .agg(F.first("text").alias("text"), F.min("toxic").alias("toxic"))
    ).persist()
    model = ToxicityModel(*token_log_odds(sample))
    if not any(score > 0 for score in model.scores.values()):
        sample.unpersist()
        return model
    found = find_segments(sample, model).drop("text").persist()
    # In a clean text of n words the best segment scores s or more with a probability of
    # 1 - exp(-chance * n * exp(-s)). The scale comes from the clean texts that reach the
    # median score of those with any segment.
    best = F.array_max(F.transform("segments", lambda s: s["score"]))
    clean = found.where(~F.col("toxic")).select("n_words", best.alias("best"))
    median, n_words = clean.agg(F.percentile_approx("best", 0.5), F.sum("n_words")).first()
    if median is None:
        chance = 1 / max(1, n_words or 0)
    else:
        chance = clean.where(F.col("best") >= median).count() * math.exp(median) / n_words
    model = model._replace(chance=chance)
    rows = VectorAssembler(inputCols=["evidence"], outputCol="features").transform(
        found.select(evidence(model).alias("evidence"), F.col("toxic").cast("double").alias("label"))
    )
    curve = LogisticRegression(regParam=1e-4, maxIter=20).fit(rows)
    found.unpersist()
    sample.unpersist()
    return model._replace(slope=float(curve.coefficients[0]), intercept=float(curve.intercept))


def find_segments(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``segments`` (word positions, end exclusive, and score) of each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def score(word: str) -> float:
            return sum(model.scores.get(part, model.other) for part in _WORDS.findall(word.lower()))

        table = WordTable(score)

        def scan(texts: pa.Array) -> list[pa.Array]:
            sizes, found = [], []
            for value in texts:
                words = (value.as_py() or "").split()
                sizes.append(len(words))
                found.append([dict(zip(SEGMENT.names, s)) for s in maximal_segments(table.array(words, np.float64))])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            return [pa.array(sizes, pa.int32()), pa.array(found, kind)]

        return scan

    return add_columns(docs, text, [StructField("n_words", IntegerType()), StructField("segments", ArrayType(SEGMENT))], start)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1), the significant ``segments`` it rests on, and ``n_words``.

    A segment is significant if its score exceeds what chance gives in a text of that length.
    An empty or null text has no segment and scores like a text of one harmless word. Input
    columns of the three names are replaced.
    """
    odds = F.lit(model.intercept) + F.lit(model.slope) * evidence(model)
    return (
        find_segments(docs, model, text)
        .withColumn("toxicity", 1 / (1 + F.exp(-odds)))
        .withColumn("segments", F.filter("segments", lambda s: s["score"] > by_chance(model)))
    )


def training_rows(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """``text, toxic`` of labelled documents outside the held-out fold of ``crc32(doc_id)``."""
    fold = F.crc32(F.col("doc_id").cast("string")) % folds
    known = labels.where((fold != held_out) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(known, "doc_id").select("text", "toxic")


def predict_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document, trained outside the held-out fold."""
    model = fit_toxicity(training_rows(docs, labels, folds, held_out))
    rows = docs.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % folds == held_out).alias("held_out"), "text")
    return score_toxicity(rows, model).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted")
    )
