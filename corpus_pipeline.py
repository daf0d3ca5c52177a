"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame; :func:`run` writes it as
Parquet and hands the stored table to the next stage, so a lost executor costs one stage at
most. ``root`` is the folder of the side tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.llm.byte_bpe import encode_documents
from recsmith.llm.decontamination import find_contamination, split_question_answer
from recsmith.llm.near_duplicates import without_near_duplicates
from recsmith.llm.personal_data import fit_span_model, redact
from recsmith.llm.queries import byte_vocabulary
from recsmith.llm.toxicity import TOXIC_SCORE, fit_toxicity, score_toxicity, training_rows
from recsmith.session import fresh_dir
from recsmith.sources.lake import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the threshold."""
    model = fit_toxicity(training_rows(docs, read_table(spark, root, "labels")))
    return score_toxicity(docs, model).where(F.col("toxicity") < TOXIC_SCORE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row, with the smallest id, of each near-duplicate group."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    items = split_question_answer(read_table(spark, root, "benchmark"))
    # Ids may be missing or repeated, so a document is named by its id and text together.
    named = docs.withColumn("_name", F.xxhash64("doc_id", "text"))
    found = find_contamination(named.select(F.col("_name").alias("doc_id"), "text"), items)
    return named.join(found.select(F.col("doc_id").alias("_name")), "_name", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the new text."""
    redacted = redact(docs, fit_span_model(docs))
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the token ids of each text and their number."""
    encoded = encode_documents(docs, byte_vocabulary())
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table of ``root``."""
    docs = read_table(spark, root, "documents")
    out = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
