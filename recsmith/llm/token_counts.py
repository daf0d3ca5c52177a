"""Token counts for byte-level BPE tokenizers, without producing token ids.

The symbols of a word form a linked list, and a heap holds its adjacent pairs by merge rank.
Merging the lowest-ranked pair until none is left gives the count: symbols minus merges.
"""

from __future__ import annotations

import json
import re
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from recsmith.llm.batches import WordTable, add_columns
from recsmith.llm.pretokens import chunks, find_pretokens

CONTEXT_LIMIT = 512


class Merges(NamedTuple):
    """First symbol of each byte, (rank, merged symbol) by pair of symbols, and special strings."""

    byte_symbols: list[int]
    pairs: dict[int, tuple[int, int]]
    special: list[str]


def _byte_characters() -> list[str]:
    """The printable character that byte-level tokenizers write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(shifted)) for b in range(256)]


def read_merges(path: str) -> Merges:
    """Read the merges and special strings of a byte-level BPE tokenizer file (JSON)."""
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    if tokenizer["model"]["type"] != "BPE" or tokenizer["normalizer"] or tokenizer["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    ids = tokenizer["model"]["vocab"]
    pairs = {}
    for rank, merge in enumerate(tokenizer["model"]["merges"]):
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        pairs[ids[left] << 32 | ids[right]] = (rank, ids[left + right])
    special = [token["content"] for token in tokenizer["added_tokens"]]
    return Merges([ids[c] for c in _byte_characters()], pairs, special)


def merged_length(word: bytes, merges: Merges) -> int:
    """Number of tokens of one pre-token."""
    symbol = [merges.byte_symbols[b] for b in word]
    n = len(symbol)
    if n < 2:
        return n
    pairs = merges.pairs
    heap = []
    for i in range(n - 1):
        found = pairs.get(symbol[i] << 32 | symbol[i + 1])
        if found:
            heap.append((found[0], i, symbol[i], symbol[i + 1], found[1]))
    heapify(heap)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    count = n
    while heap:
        _, i, left, right, merged = heappop(heap)
        j = after[i]
        # A pair is out of date once either of its symbols was merged.
        if j >= n or symbol[i] != left or symbol[j] != right:
            continue
        symbol[i], symbol[j] = merged, -1
        after[i] = k = after[j]
        count -= 1
        if k < n:
            before[k] = i
            found = pairs.get(merged << 32 | symbol[k])
            if found:
                heappush(heap, (found[0], i, merged, symbol[k], found[1]))
        h = before[i]
        if h >= 0:
            found = pairs.get(symbol[h] << 32 | merged)
            if found:
                heappush(heap, (found[0], h, symbol[h], merged, found[1]))
    return count


def count_tokens(docs: DataFrame, merges: Merges, text: str = "text") -> DataFrame:
    """Add ``n_tokens``, the token count of each whole text.

    Special strings inside a text count as one token each. A null text counts as empty, 0
    tokens. An input column named ``n_tokens`` is replaced; every other column is kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(merges)

    def start():
        merges = shared.value
        words = WordTable(lambda word: merged_length(word.encode(), merges))
        # Looked up by chunk: most chunks are seen again, so few are cut into pre-tokens.
        table = WordTable(lambda chunk: sum(map(words.__getitem__, find_pretokens(chunk))))
        special = re.compile("|".join(map(re.escape, merges.special)) or r"(?!)")

        def count(texts: pa.Array) -> list[pa.Array]:
            totals = []
            for value in texts:
                parts = special.split(value.as_py() or "")
                totals.append(len(parts) - 1 + sum(sum(map(table.__getitem__, chunks(part))) for part in parts))
            return [pa.array(totals, pa.int64())]

        return count

    return add_columns(docs, text, [StructField("n_tokens", LongType())], start)


def token_count_report(docs: DataFrame, merges: Merges, limit: int = CONTEXT_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit``: size of each text and whether it exceeds ``limit`` tokens."""
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return count_tokens(sized, merges).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
