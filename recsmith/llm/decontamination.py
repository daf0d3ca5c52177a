"""Benchmark decontamination: finding documents that hold test items.

Test items form a BM25 inverted index. Every document is read as overlapping passages, each
passage is a query, and block-max WAND retrieves the items whose score reaches the threshold
without scoring the rest. What it retrieves is verified on the word n-grams of the item's
question and answer, and each of the two has to be there but for a few changed words.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recsmith.llm.batches import WordTable
from recsmith.llm.near_duplicates import ngram_set, word_hashes

# BM25 term saturation and length normalisation.
K1, B = 1.2, 0.75
# Share of an item's own BM25 score that a passage has to reach.
LEAST_SCORE = 0.75
# Share of an item's word 5-grams that a passage has to hold, and of the words of its question and of its answer.
LEAST_OVERLAP = 0.8
# Items in one index; a larger benchmark is split into several, each held against all documents.
INDEX_ITEMS = 2_000
BLOCK_ITEMS = 4
# Characters of text searched together.
GROUP_CHARS = 4_000_000

_NOT_IN_WORDS = re.compile(r"[\W_]+")
FOUND = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


# Codes of chunks that are no term of the index: another word, or lone symbols.
OTHER_WORD, NO_WORD = -1, -2


def plain_word(chunk: str) -> str:
    """A chunk between spaces in lower case and without punctuation; empty if nothing is left."""
    low = chunk.lower()
    return low if low.isalnum() else _NOT_IN_WORDS.sub("", low)


def plain_words(text: str) -> list[str]:
    """Lower-case words without punctuation."""
    return [word for word in map(plain_word, text.split()) if word]


class ItemIndex:
    """Postings of test items by term, with the largest impact of each term in each block of items.

    The impacts of an item add up to 1, so scores are shares of the item's own BM25 score.
    """

    def __init__(self, items: list[tuple[int, str, str]]):
        """``items``: id, question and answer of each item; items without a word are left out."""
        words = {item: plain_words(f"{item[1]} {item[2]}") for item in items}
        # Items of similar length have similar impacts, which keeps the bounds of a block tight.
        self.items = sorted((item for item in words if words[item]), key=lambda item: (len(words[item]), item))
        counts = [Counter(words[item]) for item in self.items]
        frequency = Counter(term for count in counts for term in count)
        self.terms = {term: number for number, term in enumerate(sorted(frequency))}
        self.longest = max((len(words[item]) for item in self.items), default=1)
        mean = sum(len(words[item]) for item in self.items) / max(1, len(self.items))
        self.postings: list[list[tuple[int, float]]] = [[] for _ in self.terms]
        self.block_best = np.zeros((-(-len(self.items) // BLOCK_ITEMS), len(self.terms)), np.float32)
        for number, count in enumerate(counts):
            length = sum(count.values())
            impacts = {
                self.terms[term]: math.log(1 + (len(self.items) - frequency[term] + 0.5) / (frequency[term] + 0.5))
                * tf
                * (K1 + 1)
                / (tf + K1 * (1 - B + B * length / mean))
                for term, tf in count.items()
            }
            total = sum(impacts.values())
            for term, impact in impacts.items():
                self.postings[term].append((number, impact / total))
                block = number // BLOCK_ITEMS
                self.block_best[block, term] = max(self.block_best[block, term], impact / total)
        self.best = self.block_best.max(axis=0, initial=0)

    def term_codes(self) -> WordTable:
        """Number of the term that each chunk of a text stands for, or ``OTHER_WORD`` or ``NO_WORD``."""

        def code(chunk: str) -> int:
            word = plain_word(chunk)
            return self.terms.get(word, OTHER_WORD) if word else NO_WORD

        return WordTable(code)

    def search(self, terms: list[int], least: float) -> list[tuple[int, float]]:
        """``(item number, score)`` of all items that score at least ``least``, by block-max WAND."""
        end = len(self.items)
        # A cursor is [item it stands at, place in its postings, term].
        cursors = [[self.postings[t][0][0], 0, t] for t in terms]
        found = []

        def advance(cursor: list[int], item: int) -> None:
            postings, place = self.postings[cursor[2]], cursor[1]
            while place < len(postings) and postings[place][0] < item:
                place += 1
            cursor[0], cursor[1] = (postings[place][0] if place < len(postings) else end), place

        while True:
            cursors = sorted(cursor for cursor in cursors if cursor[0] < end)
            bound, pivot = 0.0, None
            for at, cursor in enumerate(cursors):
                bound += self.best[cursor[2]]
                if bound >= least - 1e-6:
                    pivot = at
                    break
            if pivot is None:
                return found
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            block = item // BLOCK_ITEMS
            ahead = cursors[: pivot + 1]
            if sum(self.block_best[block, c[2]] for c in ahead) < least - 1e-6:
                # No item of this block can do it with these terms; go on where another term joins in.
                following = cursors[pivot + 1][0] if pivot + 1 < len(cursors) else end
                goal = min((block + 1) * BLOCK_ITEMS, following)
            else:
                goal = item
                if cursors[0][0] == item:
                    score = sum(self.postings[c[2]][c[1]][1] for c in ahead)
                    if score >= least:
                        found.append((item, score))
                    goal = item + 1
            for cursor in ahead:
                advance(cursor, goal)


def _overlap(part: np.ndarray, passage: np.ndarray) -> float:
    return float(np.isin(part, passage).mean()) if len(part) else 1.0


def contaminated_passages(
    texts: list[str], index: ItemIndex, terms: WordTable, hashes: WordTable, least_score: float, least_overlap: float
) -> Iterator[tuple]:
    """``(text number, item, score, question overlap, answer overlap)`` for verified passages.

    A passage is two neighbouring stretches of as many words as the longest item has, so every
    occurrence of an item lies in some passage as a whole. Lone symbols count as words on neither side.
    """
    words = [terms.array(text.split(), np.int64) for text in texts]
    words = [codes[codes != NO_WORD] for codes in words]
    starts = np.cumsum([0] + [len(w) // index.longest + 1 for w in words])
    keys = []
    for first, codes in zip(starts.tolist(), words):
        stretch = np.arange(len(codes)) // index.longest
        for earlier in (0, 1):
            passage = first + np.maximum(stretch - earlier, 0)
            keys.append((passage * len(index.terms) + codes)[codes >= 0])
    found = np.sort(np.concatenate(keys))
    if not len(found):
        return
    passage, term = np.divmod(found[np.append(True, found[1:] != found[:-1])], len(index.terms))
    opens = np.flatnonzero(np.append(True, np.diff(passage) > 0))
    ends = np.append(opens[1:], len(term))
    # Only passages whose terms could reach the score in some block of items are searched.
    promising = np.zeros(len(opens), bool)
    for best in index.block_best:
        promising |= np.add.reduceat(best[term], opens) >= least_score - 1e-5
    read, text_words = -1, []
    for low, high in zip(opens[promising].tolist(), ends[promising].tolist()):
        hits = index.search(term[low:high].tolist(), least_score)
        if hits:
            number = int(np.searchsorted(starts, passage[low], side="right")) - 1
            at = int(passage[low] - starts[number]) * index.longest
            if number != read:
                read, text_words = number, plain_words(texts[number])
            passage_words = text_words[at : at + 2 * index.longest]
            held = ngram_sets(" ".join(passage_words), hashes)
            for hit, score in hits:
                item = index.items[hit]
                parts = [plain_words(part) for part in item[1:]]
                sizes = [max(0, len(part) - 4) or min(1, len(part)) for part in parts]
                question, answer = (_part_overlap(part, held, hashes) for part in item[1:])
                if min(question, answer) < least_overlap:
                    lost = (1 - question) * sizes[0] + (1 - answer) * sizes[1]
                    mostly_held = lost <= (1 - least_overlap) * sum(sizes) + 1e-6
                    # One changed word is in five n-grams, which may be most of a short item.
                    if not mostly_held and lost > 5 + 1e-6:
                        continue
                    shares = words_in_place(*parts, passage_words)
                    changed = sum(len(part) * (1 - share) for part, share in zip(parts, shares))
                    if not mostly_held and changed > min(1, (1 - least_overlap) * sum(map(len, parts))) + 1e-6:
                        continue
                    question, answer = max(question, shares[0]), max(answer, shares[1])
                    if not all(_mostly(share, len(part), least_overlap) for share, part in zip((question, answer), parts)):
                        continue
                yield number, item[0], score, question, answer


def _mostly(share: float, size: int, least: float) -> bool:
    """Whether a part of ``size`` words is held up to ``least``; one changed word is always allowed if others remain."""
    return not size or share * size >= max(1, min(size - 1, least * size)) - 1e-6


def words_in_place(question: list[str], answer: list[str], passage: list[str]) -> tuple[float, float]:
    """Shares of the words of question and answer that stand in order where the passage holds the item."""
    item = question + answer
    places: dict[str, list[int]] = {}
    for at, word in enumerate(passage):
        places.setdefault(word, []).append(at)
    # Words of the item that fall into place if it starts at each position of the passage.
    starts = Counter(at - own for own, word in enumerate(item) for at in places.get(word, ()))
    best = (0.0, 0.0)
    for start, count in starts.items():
        if 2 * count < max(starts.values()):
            continue
        shares, at = [], start
        for part in (question, answer):
            there = passage[max(0, at) : max(0, at + len(part))]
            blocks = SequenceMatcher(None, part, there, autojunk=False).get_matching_blocks()
            shares.append(sum(block.size for block in blocks) / len(part) if part else 1.0)
            at += len(part)
        best = max(best, tuple(shares), key=lambda pair: (min(pair), sum(pair)))
    return best


def ngram_sets(text: str, hashes: WordTable) -> dict[int, np.ndarray]:
    """Word n-grams of a passage for each length up to five."""
    return {n: ngram_set(text, hashes, n) for n in range(1, 6)}


def _part_overlap(part: str, passage: dict[int, np.ndarray], hashes: WordTable) -> float:
    length = min(5, len(plain_words(part)))
    return _overlap(ngram_set(part, hashes, length), passage[length]) if length else 1.0


def split_question_answer(items: DataFrame) -> DataFrame:
    """``item_id, question, answer`` from ``item_id, text``: the last sentence is the answer.

    An item of a single sentence is a question without an answer. Null texts count as empty.
    """
    text = F.trim(F.coalesce("text", F.lit("")))
    answer = F.regexp_extract(text, r"(?s)^.*[.!?]\s+(\S.*)$", 1)
    return items.select(
        "item_id", text.alias("text"), answer.alias("answer")
    ).select("item_id", F.substring("text", F.lit(1), F.length("text") - F.length("answer")).alias("question"), "answer")


def find_contamination(
    docs: DataFrame, items: DataFrame, least_score: float = LEAST_SCORE, least_overlap: float = LEAST_OVERLAP
) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap`` for each test item found in a document.

    ``docs`` holds ``doc_id, text`` and ``items`` holds ``item_id, question, answer``. Whole texts are
    searched. An item is found if a passage holds ``least_overlap`` of its word 5-grams and, but for a
    few changed words, both its question and its answer; the overlaps are the shares held of each. One
    changed word never hides an item of five words or more, however many of its 5-grams it breaks.
    Each pair is reported once with its best figures; null and empty texts, and items
    without a word, match nothing. Case and punctuation don't matter.
    """
    spark = docs.sparkSession
    count = items.count()
    parts = max(1, -(-count // INDEX_ITEMS))
    part = F.pmod(F.xxhash64("item_id", "question"), F.lit(parts))
    found = None
    for number in range(parts):
        rows = items.where(part == number).select("item_id", F.coalesce("question", F.lit("")), F.coalesce("answer", F.lit("")))
        shared = spark.sparkContext.broadcast(ItemIndex([tuple(row) for row in rows.collect()]))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value

            terms, hashes = index.term_codes(), word_hashes()
            for batch in batches:
                ids, texts = batch.column(0).to_pylist(), batch.column(1)
                hits, group, start = [], [], 0
                size = 0
                for at, text in enumerate(texts, 1):
                    group.append(text.as_py() or "")
                    size += len(group[-1])
                    if size >= GROUP_CHARS or at == len(ids):
                        for hit in contaminated_passages(group, index, terms, hashes, least_score, least_overlap):
                            hits.append((ids[start + hit[0]], *hit[1:]))
                        group, start, size = [], at, 0
                columns = list(zip(*hits)) or [()] * 5
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        hits = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, FOUND)
        found = hits if found is None else found.unionByName(hits)
    return found.groupBy("doc_id", "item_id").agg(
        F.max("score").alias("score"),
        F.max("question_overlap").alias("question_overlap"),
        F.max("answer_overlap").alias("answer_overlap"),
    )
