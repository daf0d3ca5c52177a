"""Byte-level BPE and token counts against the tokenizer libraries."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from recsmith.llm import byte_bpe, token_counts
from recsmith.llm.pretokens import SPLIT_PATTERN

# Made-up texts with odd spacing, scripts, repeats and a special string.
TEXTS = [
    None, "", " ", "a", "  two  spaces \n\n and\ttabs ", "it's don't we'll 12345 ?!?! x", "aaaaaaaaaaaaaaaaaaaaaaaa",
    "ababab" * 400, "日本語 é́   　x 😀👩‍👧", "<|endoftext|> between <|endoftext|>", "x" + " " * 300 + "y\r\n",
    "The quick brown fox. " * 50, "The quick brown fox. " * 50,
]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "kept", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string, n_tokens int")


def test_ids_equal_the_library_and_decode_to_the_text(folder, docs):
    vocabulary = byte_bpe.read_vocabulary(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ids, special_tokens={})
    encoded = byte_bpe.encode_documents(docs, vocabulary)
    assert sorted(encoded.columns) == sorted(docs.columns)
    rows = byte_bpe.decode_documents(encoded, vocabulary).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = row.text or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert byte_bpe.encode_documents(docs.limit(0), vocabulary).count() == 0


def test_counts_equal_the_library(folder, docs):
    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = token_counts.token_count_report(docs, token_counts.read_merges(path), limit=100).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        count = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (count, len(text.encode()), count > 100)
