"""Word shingles of texts as arrays of hashes, many texts at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd

WORD = re.compile(r"\w+")
WIDTH = 5  # words in a shingle
CHARS = 2_000_000  # text handled at once


def mixed(x: np.ndarray) -> np.ndarray:
    """A hash of 64-bit integers in which each bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pieces_of(batch: pd.DataFrame, column: str = "text") -> Iterator[pd.DataFrame]:
    """Cut a batch into runs of rows with about CHARS characters each."""
    if len(batch):
        run = batch[column].str.len().fillna(0).cumsum() // CHARS
        for _, part in batch.groupby(run, sort=False):
            yield part


def shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
    """Text number and hash of every shingle, and the words of each text.

    A text of fewer words has one shingle of all its words, and none without words.
    """
    words = [WORD.findall((t or "").lower()) for t in texts]
    counts = np.array([len(w) for w in words], int)
    if not counts.sum():
        return np.zeros(0, int), np.zeros(0, np.uint64), words
    flat = np.array([w for own in words for w in own], dtype=object)
    hashes = pd.util.hash_array(flat)
    end = np.repeat(counts.cumsum(), counts)
    at, total = np.arange(len(flat)), np.zeros(len(flat), np.uint64)
    for i in range(WIDTH):
        inside = at + i < end
        own = np.where(inside, hashes[np.minimum(at + i, len(flat) - 1)], np.uint64(0))
        total = mixed(total * np.uint64(31) + own)
    number = np.repeat(np.arange(len(texts)), counts)
    start = np.repeat(counts.cumsum() - counts, counts)
    whole = (at + WIDTH <= end) | (at == start)
    return number[whole], total[whole], words
