"""Byte-level BPE encoding and decoding by replaying merges over a whole vocabulary of words.

Texts of a batch are cut into words once; every distinct word is encoded once. An inverted
index holds, for each merge rank, the places in the words where that pair of neighbours
stands. Merges are taken from the index lowest ranks first, and only the neighbours of a
merged pair are looked up again and filed under their new ranks.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField

from recsmith.llm.batches import add_columns
from recsmith.llm.pretokens import chunks, find_pretokens, groups_of_texts

# Characters of text encoded together: more means fewer repeated words, and more memory.
GROUP_CHARS = 1_000_000
# The index files 2**10 neighbouring ranks together; within them each word takes its lowest pair first.
BAND_BITS = 10
NO_PAIR = np.int64(1) << 40


class Vocabulary(NamedTuple):
    """Token bytes by id, ids by token bytes, and every pair of tokens that merges into a third."""

    tokens: list[bytes]
    ids: dict[bytes, int]
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ids: np.ndarray


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file: one base64 token and its rank per line; a token's id is its rank."""
    with open(path, "rb") as lines:
        ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens = [b""] * (max(ids.values()) + 1)
    pairs = {}
    for token, rank in ids.items():
        tokens[rank] = token
        for cut in range(1, len(token)):
            left, right = ids.get(token[:cut]), ids.get(token[cut:])
            if left is not None and right is not None:
                pairs[left << 32 | right] = rank
    keys = np.array(sorted(pairs), dtype=np.int64)
    return Vocabulary(
        tokens,
        ids,
        np.array([ids[bytes([b])] for b in range(256)], dtype=np.int64),
        keys,
        np.array([pairs[k] for k in keys.tolist()], dtype=np.int64),
    )


class Ragged(NamedTuple):
    """Arrays of different lengths stored end to end."""

    values: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, lengths: np.ndarray) -> Ragged:
        return cls(values, np.cumsum(lengths) - lengths, lengths)

    def take(self, rows: np.ndarray) -> np.ndarray:
        """The arrays numbered ``rows``, end to end."""
        lengths = self.lengths[rows]
        shift = self.starts[rows] - (np.cumsum(lengths) - lengths)
        return self.values[np.repeat(shift, lengths) + np.arange(lengths.sum())]


def replay_merges(words: list[bytes], vocabulary: Vocabulary) -> Ragged:
    """Encode distinct words together; one array of token ids per word."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    symbols = np.frombuffer(b"".join(words), np.uint8)
    n = len(symbols)
    # One more slot, n, stands for "no neighbour".
    token = np.append(vocabulary.byte_ids[symbols], -1)
    word = np.repeat(np.arange(len(words)), sizes)
    after = np.append(np.arange(1, n + 1), n)
    before = np.arange(-1, n)
    ends = np.cumsum(sizes)
    after[ends[sizes > 0] - 1] = n
    before[(ends - sizes)[sizes > 0]] = n
    rank = np.full(n + 1, NO_PAIR)
    index: dict[int, list[np.ndarray]] = defaultdict(list)
    waiting: list[int] = []

    def file(places: np.ndarray) -> None:
        """Look up the pairs that start at ``places`` and enter them in the index."""
        keys = token[places] << 32 | token[after[places]]
        found = np.minimum(np.searchsorted(vocabulary.pair_keys, keys), len(vocabulary.pair_keys) - 1)
        known = (vocabulary.pair_keys[found] == keys) & (after[places] < n)
        rank[places] = np.where(known, vocabulary.pair_ids[found], NO_PAIR)
        places = places[known]
        bands = rank[places] >> BAND_BITS
        order = np.argsort(bands, kind="stable")
        places, bands = places[order], bands[order]
        cuts = np.flatnonzero(np.diff(bands)) + 1
        for band, part in zip(bands[np.append(0, cuts)].tolist() if len(bands) else (), np.split(places, cuts)):
            if band not in index:
                heapq.heappush(waiting, band)
            index[band].append(part)

    if n:
        file(np.arange(n))
    while waiting:
        band = heapq.heappop(waiting)
        places = np.concatenate(index.pop(band))
        places = np.sort(places[rank[places] >> BAND_BITS == band])
        if not len(places):
            continue
        places = places[np.append(True, places[1:] != places[:-1])]
        # Each word merges its lowest-ranked pair, the leftmost one among equals.
        opens = np.flatnonzero(np.append(True, np.diff(word[places]) > 0))
        order = rank[places] * (n + 1) + places
        lowest = np.minimum.reduceat(order, opens)
        left = lowest % (n + 1)
        rest = places[order != np.repeat(lowest, np.diff(np.append(opens, len(places))))]
        if len(rest):
            heapq.heappush(waiting, band)
            index[band].append(rest)
        right = after[left]
        token[left] = rank[left]
        rank[right] = NO_PAIR
        token[right] = -1
        after[left] = after[right]
        before[after[left]] = left
        touched = np.concatenate([left, before[left]])
        file(touched[touched < n])
    alive = token[:n] >= 0
    return Ragged.of(token[:n][alive], np.bincount(word[alive], minlength=len(words)))


def encode_texts(texts: list[str], vocabulary: Vocabulary) -> list[np.ndarray]:
    """Token ids of each text."""
    chunk_codes: dict[str, int] = {}
    piece_codes: dict[str, int] = {}
    rows = []
    for text in texts:
        found = chunks(text)
        rows.append(np.fromiter((chunk_codes.setdefault(c, len(chunk_codes)) for c in found), np.int64, len(found)))
    pieces = [find_pretokens(chunk) for chunk in chunk_codes]
    codes = [piece_codes.setdefault(p, len(piece_codes)) for found in pieces for p in found]
    words = [piece.encode() for piece in piece_codes]
    # A word that is itself a token is that token, whatever its merges would give.
    whole = np.fromiter((vocabulary.ids.get(w, -1) for w in words), np.int64, len(words))
    merged = replay_merges([b"" if known >= 0 else w for w, known in zip(words, whole.tolist())], vocabulary)
    known = whole >= 0
    lengths = np.where(known, 1, merged.lengths)
    values = np.empty(lengths.sum(), np.int64)
    starts = np.cumsum(lengths) - lengths
    spread = np.repeat(known, lengths)
    values[starts[known]] = whole[known]
    values[~spread] = merged.values
    by_piece = Ragged(values, starts, lengths)
    in_chunk = Ragged.of(np.array(codes, np.int64), np.fromiter(map(len, pieces), np.int64, len(pieces)))
    return [by_piece.take(in_chunk.take(row)) for row in rows]


def encode_batch(texts: pa.Array, vocabulary: Vocabulary) -> Iterator[bytes]:
    """The ids of each text of a batch as little-endian unsigned 32-bit integers."""
    for group in groups_of_texts((t.as_py() for t in texts), GROUP_CHARS):
        for row in encode_texts(group, vocabulary):
            yield row.astype("<u4").tobytes()


def decode_ids(ids: bytes, tokens: list[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add ``token_ids``: the ids of each whole text as little-endian unsigned 32-bit integers.

    No special tokens are added, and their strings in a text are ordinary text. A null text
    counts as empty and gives empty ids. An input column named ``token_ids`` is replaced; every
    other column is kept, and rows neither merge nor move.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        def encode(texts: pa.Array) -> list[pa.Array]:
            return [pa.array(list(encode_batch(texts, shared.value)), pa.binary())]

        return encode

    return add_columns(docs, text, [StructField("token_ids", BinaryType())], start)


def decode_documents(docs: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``: the bytes that the ids of each row stand for; null ids give empty bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def start():
        def decode(rows: pa.Array) -> list[pa.Array]:
            return [pa.array([decode_ids(r.as_py() or b"", shared.value) for r in rows], pa.binary())]

        return decode

    return add_columns(docs, ids, [StructField("decoded", BinaryType())], start)


def encoding_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of an encoding and decoding round trip.

    Texts are encoded and decoded in one pass, so a task holds one worker and one group of texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        def digests(texts: pa.Array) -> list[pa.Array]:
            counts, encoded, decoded = [], [], []
            for ids in encode_batch(texts, shared.value):
                counts.append(len(ids) // 4)
                encoded.append(sha256(ids).hexdigest())
                decoded.append(sha256(decode_ids(ids, shared.value.tokens)).hexdigest())
            return [pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())]

        return digests

    fields = [StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())]
    return add_columns(docs.select("doc_id", "text"), "text", fields, start).drop("text")
