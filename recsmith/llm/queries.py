"""Jobs that run the corpus operators over the tables of a folder: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from recsmith.llm.byte_bpe import Vocabulary, encoding_digests, read_vocabulary
from recsmith.llm.decontamination import find_contamination, split_question_answer
from recsmith.llm.filter_audit import audit_filters
from recsmith.llm.language_id import predict_languages
from recsmith.llm.licences import licence_report
from recsmith.llm.near_duplicates import near_duplicates
from recsmith.llm.pages import extract_main_text
from recsmith.llm.personal_data import personal_data_report
from recsmith.llm.similar_vectors import similar_vectors
from recsmith.llm.token_counts import read_merges, token_count_report
from recsmith.llm.toxicity import predict_toxicity
from recsmith.llm.whitening import whitening_report
from recsmith.sources.lake import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_vocabulary(folder: str | None = None) -> Vocabulary:
    return read_vocabulary(tokenizer_file("byte_bpe_50k.tiktoken", folder))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the confirmed spans, and all spans."""
    return personal_data_report(read_table(spark, root, "documents"))


def document_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the token ids of every document and of what they decode to."""
    return encoding_digests(read_table(spark, root, "documents"), byte_vocabulary())


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context limit."""
    return token_count_report(read_table(spark, root, "documents"), read_merges(tokenizer_file("byte_bpe_50k.json")))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_contamination(
        read_table(spark, root, "documents"), split_question_answer(read_table(spark, root, "benchmark"))
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    return predict_languages(read_table(spark, root, "documents"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document and the one to keep."""
    return near_duplicates(read_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    return predict_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_table(spark, root, "pages"))


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of near-duplicate embeddings."""
    return similar_vectors(read_table(spark, root, "embeddings"))


def embedding_whitening(spark: SparkSession, root: str) -> DataFrame:
    """Whitened leading components of every embedding."""
    return whitening_report(read_table(spark, root, "embeddings"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices and identifier tags of every document."""
    return licence_report(read_table(spark, root, "documents"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each text filter removes from each source, in every order of applying them."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
