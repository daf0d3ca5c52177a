"""Near-duplicate documents: a join on the Jaccard similarity of word n-grams.

MinHash signatures are cut into bands; documents that agree on a band are candidates. Groups
of candidates are then compared on their full n-gram sets, so every reported link is exact and
only pairs that share no band can be missed, with a probability set by the target recall.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from recsmith.llm.batches import WordTable, add_columns
from recsmith.llm.links import connected_components, link_in_tiles, stored, summarize_links

NGRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MOST_HASHES = 128

_NOT_IN_WORDS = re.compile(r"[\W_]+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def band_layout(similarity: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """``(bands, rows)`` with the most rows per band that reach ``recall`` at ``similarity``.

    More rows per band mean fewer chance candidates.
    """
    for rows in range(most_hashes, 0, -1):
        agree = similarity**rows
        bands = 1 if agree >= recall else math.ceil(math.log(1 - recall) / math.log1p(-agree))
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError(f"{most_hashes} hashes can't reach a recall of {recall} at similarity {similarity}")


def word_hashes() -> WordTable:
    def hashed(chunk: str) -> int:
        word = _NOT_IN_WORDS.sub("", chunk.lower())
        return xxhash.xxh3_64_intdigest(word) or 1 if word else 0

    return WordTable(hashed)


def ngram_set(text: str, words: WordTable, n: int = NGRAM_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams; a text of fewer words is one n-gram.

    Words are compared in lower case and without punctuation.
    """
    hashes = words.array(text.split(), np.uint64)
    hashes = hashes[hashes != 0]
    size = min(n, len(hashes))
    if not size:
        return hashes
    count = len(hashes) - size + 1
    grams = np.zeros(count, np.uint64)
    for k in range(size):
        grams = (grams ^ hashes[k : k + count]) * _MIX
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def minhash_bands(grams: np.ndarray, seeds: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of the MinHash signature of an n-gram set."""
    lowest = np.full(len(seeds), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), 4096):
        np.minimum(lowest, (grams[at : at + 4096, None] * seeds).min(axis=0), out=lowest)
    bands = np.arange(len(seeds) // rows, dtype=np.uint64)
    for k in range(rows):
        bands = (bands ^ lowest[k::rows]) * _MIX
        bands ^= bands >> np.uint64(31)
    return bands.view(np.int64)


def sketch_documents(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """Add ``set_id`` (digest of the n-gram set, null without words) and ``bands``."""
    seeds = np.random.default_rng(20).integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def start():
        words = word_hashes()

        def sketch(texts: pa.Array) -> list[pa.Array]:
            ids, found = [], []
            for text in texts:
                grams = ngram_set(text.as_py() or "", words)
                ids.append(xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None)
                found.append(minhash_bands(grams, seeds, rows) if len(grams) else None)
            return [pa.array(ids, pa.binary()), pa.array(found, pa.list_(pa.int64()))]

        return sketch

    return add_columns(docs, "text", [StructField("set_id", BinaryType()), StructField("bands", ArrayType(LongType()))], start)


def add_ngrams(docs: DataFrame) -> DataFrame:
    """Add ``ngrams``: the sorted n-gram hashes of ``text``, packed."""

    def start():
        words = word_hashes()
        return lambda texts: [pa.array([ngram_set(t.as_py() or "", words).tobytes() for t in texts], pa.binary())]

    return add_columns(docs, "text", [StructField("ngrams", BinaryType())], start)


def similar_sets(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Matrix of which sorted hash sets have at least this Jaccard similarity."""
    sizes = np.array(list(map(len, sets)))
    grams, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    # N-grams of a single set can't add to an intersection.
    shared = count > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 8192
    for low in range(0, int(shared.sum()), width):
        part = slice(*np.searchsorted(column, (low, low + width)))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[part], column[part] - low] = 1
        common += held @ held.T
    return common >= similarity * (sizes[:, None] + sizes - common) - 1e-6


def _grouped(docs: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Columns of :func:`near_duplicates` and ``text_id``, a digest of the text.

    Classes and rows are numbered here, so nothing depends on ``doc_id`` being unique or set.
    """
    bands, rows = band_layout(similarity, recall)
    texts = docs.select("doc_id", "text", F.md5("text").alias("text_id"))
    sketches = stored(sketch_documents(texts, bands, rows).drop("text").withColumn("row", F.monotonically_increasing_id()))
    worded = sketches.where("set_id IS NOT NULL")
    # The first row of a group has its smallest id; rows without an id come last.
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    classes = stored(
        worded.groupBy("set_id")
        .agg(F.min(place).alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands"), F.first("text_id").alias("text_id"))
        .withColumn("class_id", F.monotonically_increasing_id())
    )
    # Every band value links its classes with the smallest of them; what hangs together is compared.
    by_band = classes.select("class_id", F.explode("bands").alias("band"))
    meeting = by_band.groupBy("band").agg(F.min("class_id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    candidates = by_band.join(meeting, "band").select(F.col("class_id").alias("a"), F.col("leader").alias("b"))
    groups = connected_components(candidates).select(F.col("node").alias("class_id"), F.col("component").alias("candidates"))
    members = (
        groups.join(classes.select("class_id", "copies", "text_id"), "class_id")
        .join(texts.select("text_id", "text").dropDuplicates(["text_id"]), "text_id")
        .drop("text_id")
    )

    def linked(table: pa.Table) -> np.ndarray:
        return similar_sets([np.frombuffer(s.as_py(), np.uint64) for s in table.column("ngrams")], similarity)

    links = link_in_tiles(stored(add_ngrams(members).drop("text")), ["candidates"], linked)
    summary = summarize_links(classes.select(F.col("class_id").alias("id"), "class_id"), classes.select("class_id", "copies"), links)
    by_class = classes.select("class_id", "set_id", "first").join(summary.drop("id"), "class_id").drop("class_id")
    heads = by_class.groupBy("component_id").agg(F.min("first").alias("head"))
    found = worded.join(by_class.join(heads, "component_id").drop("component_id"), "set_id").select(
        "doc_id",
        F.col("first.doc_id").alias("class_id"),
        "n_links",
        F.col("head.doc_id").alias("component_id"),
        (F.col("row") == F.col("head.row")).alias("kept"),
        "text_id",
    )
    alone = sketches.where("set_id IS NULL").select(
        "doc_id",
        F.col("doc_id").alias("class_id"),
        F.lit(0).cast("long").alias("n_links"),
        F.col("doc_id").alias("component_id"),
        F.lit(True).alias("kept"),
        "text_id",
    )
    return found.unionByName(alone)


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """``doc_id, class_id, n_links, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Documents with equal n-gram sets share a ``class_id``, their smallest ``doc_id``. ``n_links``
    counts the other documents of at least ``similarity``; ``component_id`` is the smallest
    ``doc_id`` reachable over such links, and ``kept`` marks one row that has it. A text that
    is null or has no word links with nothing. Rows that repeat a ``doc_id``, or have none, count
    as documents of their own; groups that share their smallest ``doc_id`` then carry the same
    ``component_id``, each with a kept row. An empty table gives an empty result.
    """
    return _grouped(docs, similarity, recall).drop("text_id")


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Rows of ``docs`` with a single row, one of the smallest ``doc_id``, left of each near-duplicate group."""
    # Rows of the same id and text lie in one group. Either all of them go, or all but one.
    repeated = stored(
        _grouped(docs, similarity, recall)
        .groupBy(F.col("doc_id").alias("id"), "text_id")
        .agg(F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay"))
        .where("NOT all_stay")
    )
    same = docs["doc_id"].eqNullSafe(repeated["id"]) & (F.md5(docs["text"]) == repeated["text_id"])
    others = docs.join(repeated, same, "left_anti")
    return others.unionByName(docs.join(repeated.where("one_stays"), same, "left_semi").dropDuplicates(["doc_id", "text"]))
