"""How text filters interact: what each removes in every order of applying them.

A text fails a fixed set of filters, whatever their order, so a corpus part is described by at
most 2**n row counts, one for each set of failed filters. What survives any subset of the
filters follows from these counts, and the effect of a filter in any order is the difference of
two subsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recsmith.llm.links import stored

LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
FILTERS = "ABCDE"


def failure_mask(text: str = "text") -> Column:
    """Bits 0 to 3 for the filters A to D that a text fails; a null text is empty.

    A: fewer than ``LEAST_WORDS`` words. B: too few of them distinct. C: too many capitals. D: holds
    one of the characters # $ % & * |.
    """
    whole = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(whole, F.lit(r"([^\x20\x09-\x0D]+)"), F.lit(1))
    capitals = F.length(F.regexp_replace(whole, "[^A-Z]+", ""))
    fails = [
        F.size(words) < LEAST_WORDS,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * LEAST_DISTINCT_PERCENT,
        capitals * 100 > F.length(whole) * MOST_CAPITALS_PERCENT,
        whole.rlike("[#$%&*|]"),
    ]
    return sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, part, failed``: the filters that each row of ``docs`` (``doc_id, text, source``) fails, as bits.

    Filter E, bit 4, fails a text that equals the text of any smaller ``doc_id``. Rows without a
    ``doc_id`` never fail E. The first row of each text is looked up by its id, so a text with very
    many copies is no hot key.
    """
    texts = stored(
        docs.select(
            "doc_id",
            F.coalesce("source", F.lit("")).alias("part"),
            failure_mask().alias("failed"),
            F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        )
    )
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeats = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return texts.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "part", (F.col("failed") + F.when(repeats, 16).otherwise(0)).alias("failed")
    )


def survivors_by_subset(failed: Sequence[int], counts: np.ndarray, n_filters: int) -> np.ndarray:
    """Rows that survive each subset of the filters, by the subset's bits.

    ``counts`` has a row of numbers for each set of failed filters in ``failed``. The walk follows
    the Gray code, so each subset differs from the one before by a single filter, and only the
    cells that fail it change the number of active filters they fail.
    """
    survivors = np.zeros((1 << n_filters, counts.shape[1]), np.int64)
    active = np.zeros(len(failed), np.int64)
    fails = np.array(failed, np.int64)[:, None] >> np.arange(n_filters) & 1 == 1
    running = counts.sum(axis=0)
    survivors[0] = running
    subset = 0
    for step in range(1, 1 << n_filters):
        toggled = (step & -step).bit_length() - 1
        subset ^= 1 << toggled
        cells = fails[:, toggled]
        if subset >> toggled & 1:
            running = running - counts[cells & (active == 0)].sum(axis=0)
            active[cells] += 1
        else:
            active[cells] -= 1
            running = running + counts[cells & (active == 0)].sum(axis=0)
        survivors[subset] = running
    return survivors


def effects_in_every_order(survivors: np.ndarray, filters: str = FILTERS) -> pd.DataFrame:
    """One row for each order of the filters and step, from the output of :func:`survivors_by_subset`.

    The columns of ``survivors`` are all rows, then good and toxic ones.
    """
    everything = len(survivors) - 1
    rows = []
    for order in permutations(range(len(filters))):
        applied = 0
        for step, number in enumerate(order, 1):
            before, applied = survivors[applied], applied | 1 << number
            removed, good, toxic = (before - survivors[applied]).tolist()
            alone = survivors[0][0] - survivors[1 << number][0]
            unique = survivors[everything ^ 1 << number][0] - survivors[everything][0]
            name = "".join(filters[i] for i in order)
            rows.append((name, step, filters[number], survivors[applied][0], removed, alone - removed, unique, good, toxic))
    columns = ["filter_order", "step", "filter", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    found = pd.DataFrame(rows, columns=columns)
    found["shapley"] = found.groupby("filter")["removed"].transform("sum")
    return found


EFFECTS = (
    "part string, filter_order string, step int, filter string, kept long, removed long, redundant long,"
    " unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter removes from each part of ``docs``, at every step of every order.

    ``docs`` holds ``doc_id, text, source`` and ``labels`` holds ``doc_id, quality, toxic``. A part is a
    ``source``; null and empty ones are one part. Columns: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail this filter but were removed earlier), ``unique_fails`` (fail no other filter),
    ``good_lost`` and ``toxic_lost`` (removed here, with that label) and ``shapley`` (removed by this
    filter in all orders together). Rows without labels count as neither good nor toxic; repeated
    labels of a document count once. An empty table gives no rows.
    """
    marks = labels.groupBy("doc_id").agg(
        F.max(F.expr("int(quality <=> 1)")).alias("good"), F.max(F.expr("int(toxic <=> 1)")).alias("toxic")
    )
    cells = (
        failed_filters(docs)
        .join(marks, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(F.count("*").alias("docs"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")))
    )

    def effects(part: pd.DataFrame) -> pd.DataFrame:
        survivors = survivors_by_subset(part["failed"].tolist(), part[["docs", "good", "toxic"]].to_numpy(np.int64), len(FILTERS))
        found = effects_in_every_order(survivors)
        found.insert(0, "part", part["part"].iloc[0])
        return found

    return cells.groupBy("part").applyInPandas(effects, EFFECTS)
