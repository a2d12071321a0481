"""Words, their hashes and n-grams of whole Arrow batches of text, in NumPy.

A batch's texts lie end to end in one byte buffer. Word borders come from a
table of 256 byte values, and every word's 64-bit hash from one running sum over
the buffer, so no Python code runs per word. UTF-8 bytes of non-ASCII characters
belong to words unless the table says otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Buffer bytes handled at once; one text longer than this is handled alone.
BLOCK_BYTES = 1 << 20

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x9E6C63D0876A9A55


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_set(members: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


NOT_SPACE = ~byte_set(b" \t\n\v\f\r")

_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            up, down = (np.full(size, b, dtype=np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
            up[0] = down[0] = 1
            self.up, self.down = np.cumprod(up), np.cumprod(down)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


class Block:
    """Consecutive texts of a batch: their bytes and where each one starts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first_row: int) -> None:
        self.data = data
        self.offsets = offsets
        self.rows = slice(first_row, first_row + len(offsets) - 1)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> Block:
        """The same texts with A-Z as a-z; other characters stay."""
        return Block(_LOWER[self.data], self.offsets, self.rows.start)

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of each longest run of bytes marked in
        ``inside``; a run never crosses from one text into the next."""
        if not len(self.data):
            empty = np.zeros(0, dtype=np.int64)
            return empty, empty, empty
        edges = np.zeros(len(self.data) + 1, dtype=bool)
        edges[self.offsets] = True
        before = np.concatenate(([False], inside[:-1]))
        after = np.concatenate((inside[1:], [False]))
        start = np.flatnonzero(inside & (~before | edges[:-1]))
        end = np.flatnonzero(inside & (~after | edges[1:])) + 1
        return start, end, np.searchsorted(self.offsets, start, side="right") - 1

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span, the same wherever it lies. Spans are
        in the order of their starts and do not overlap."""
        # One text may be far longer than a block; its spans are hashed a block at a time.
        cuts = np.searchsorted(start, np.arange(BLOCK_BYTES, len(self.data), BLOCK_BYTES))
        parts = [slice(a, b) for a, b in pairwise([0, *np.unique(cuts).tolist(), len(start)]) if a < b]
        found = [_span_hashes(self.data[start[p][0] : end[p][-1]], start[p] - start[p][0], end[p] - start[p][0]) for p in parts]
        return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    up, down = _POWERS.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def blocks(texts: pa.Array) -> Iterator[Block]:
    """Cut a column of strings into blocks of whole texts; null reads as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        low, high = offsets[row], offsets[stop]
        yield Block(data[low:high], offsets[row : stop + 1] - low, row)
        row = stop


def ngrams(words: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """First-word positions and hashes of all runs of ``n`` words of one text."""
    size = len(words) - n + 1
    if size <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(owner[:size] == owner[n - 1 :])
    total = np.full(len(at), n, dtype=np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + words[at + k]
    return at, mix(total)
