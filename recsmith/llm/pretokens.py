"""Splitting text the way byte-level BPE tokenizers do before merging."""

from __future__ import annotations

import re
from collections.abc import Iterator

import regex

# The split pattern of the public byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
find_pretokens = regex.compile(SPLIT_PATTERN).findall

_AFTER_SPACE = re.compile(r"\s ")
_SAFE_SPACE = re.compile(r"(?<=\S) ")


def chunks(text: str) -> list[str]:
    """Cut ``text`` before single spaces, where no pre-token can span the cut.

    A space that follows a non-space character always starts a new pre-token, so the pre-tokens
    of a text are those of its chunks in order. Chunks repeat across texts far more often than
    texts do, which is what makes remembering their tokens worthwhile.
    """
    if not text:
        return []
    if text[0] == " " or _AFTER_SPACE.search(text):
        first, *rest = _SAFE_SPACE.split(text)
    else:
        first, *rest = text.split(" ")
    return [first, *map(" ".__add__, rest)]


def groups_of_texts(texts: Iterator[str | None], most_chars: int) -> Iterator[list[str]]:
    """Lists of consecutive texts of about ``most_chars`` characters in all; null counts as empty."""
    group: list[str] = []
    size = 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= most_chars:
            yield group
            group, size = [], 0
    if group:
        yield group
