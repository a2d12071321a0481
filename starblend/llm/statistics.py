"""Counts that tell running prose from junk, for a block of texts at once."""

from __future__ import annotations

import numpy as np

from starblend.llm.text import NOT_SPACE, Block, byte_set, mix, ngrams

SYMBOLS = byte_set(b"#*$%&|<>")
UPPER = byte_set(bytes(range(65, 91)))
DIGITS = byte_set(b"0123456789")
WINDOW = 8


def per_text(block: Block, marked: np.ndarray) -> np.ndarray:
    """How many bytes of each text are marked."""
    total = np.concatenate(([0], np.cumsum(marked)))
    return total[block.offsets[1:]] - total[block.offsets[:-1]]


def distinct_per_text(values: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    _, first = np.unique(mix(values ^ mix(owner.astype(np.uint64) + np.uint64(1))), return_index=True)
    return np.bincount(owner[first], minlength=texts)


def repeated_words(words: np.ndarray, owner: np.ndarray, texts: int, window: int = WINDOW) -> np.ndarray:
    """Words per text that lie in a run of ``window`` words found twice or more in it."""
    at, grams = ngrams(words, owner, window)
    _, group, count = np.unique(
        mix(grams ^ mix(owner[at].astype(np.uint64) + np.uint64(1))), return_inverse=True, return_counts=True
    )
    at = at[count[group] > 1]
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + window, -1)
    return np.bincount(owner[np.cumsum(edges)[:-1] > 0], minlength=texts)


def lines(block: Block, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of the lines that have a word."""
    start, end, owner = block.spans(block.data != 10)
    total = np.concatenate(([0], np.cumsum(inside)))
    filled = total[end] > total[start]
    return start[filled], end[filled], owner[filled]


def counts(block: Block) -> dict[str, np.ndarray]:
    """The counts of each text.

    Words are longest runs of characters other than ASCII white space, and
    characters are code points. A line counts as a duplicate if it has a word and
    equals an earlier line of its text.
    """
    texts, data = len(block), block.data
    inside = NOT_SPACE[data]
    start, end, owner = block.spans(inside)
    words = block.hashes(start, end)
    line_start, line_end, line_owner = lines(block, inside)
    whole_lines = block.hashes(line_start, line_end)
    return {
        "n_words": np.bincount(owner, minlength=texts),
        "word_chars": per_text(block, inside & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(block, SYMBOLS[data]),
        "n_upper": per_text(block, UPPER[data]),
        "n_digits": per_text(block, DIGITS[data]),
        "n_distinct_words": distinct_per_text(words, owner, texts),
        "n_lines": np.bincount(line_owner, minlength=texts),
        "n_dup_lines": np.bincount(line_owner, minlength=texts) - distinct_per_text(whole_lines, line_owner, texts),
        "n_repeat_words": repeated_words(words, owner, texts),
    }
