"""Find stretches of a text that repeat with a period, and collapse them.

Crawled texts often hold the same words over and over: a menu, a table row, a looping
generator. A run is a stretch of words in which every word equals the one ``period``
words before it.

Reading a text word by word, a match of a word with an earlier one extends the diagonal
of their distance, its lag. A diagonal that ends is a run if it was long enough. Single
words have too many earlier occurrences for that: one word repeated a million times
would open a million diagonals at each step. So a match is one of the last ``k`` words,
and only their latest earlier occurrence counts. That loses nothing: if ``k`` is not
below a run's smallest period, these words cannot stand closer together inside the run,
for it would then have a smaller period. Each word hence extends one diagonal for each
``k``, which doubles until nothing repeats any more.

Whole batches of texts are read at once in NumPy, and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starblend.llm.text import NOT_SPACE, Block, blocks, mix, ngrams

# A run has this many words at least, and this many periods.
LEAST_WORDS = 24
REPEATS = 3

RUNS = "array<struct<start:long,length:long,period:long>>"


def latest_equal(keys: np.ndarray) -> np.ndarray:
    """For each entry the position of the latest equal one before it, or -1."""
    order = np.argsort(keys, kind="stable")
    same = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    found = np.full(len(keys), -1)
    found[order[same + 1]] = order[same]
    return found


def diagonals(at: np.ndarray, lag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last entry of each stretch of neighbouring positions with one lag."""
    if not len(at):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.flatnonzero((np.diff(at) != 1) | (np.diff(lag) != 0))
    return np.append(0, edge + 1), np.append(edge, len(at) - 1)


def find_runs(words: np.ndarray, owner: np.ndarray, least: int = LEAST_WORDS, repeats: int = REPEATS) -> np.ndarray:
    """All runs of the texts whose word hashes lie end to end in ``words``, as rows of
    (start, length, period), sorted by start and period.

    ``owner`` has each word's text number. ``repeats`` must be 3 or more: then a run
    matches itself over at least ``k`` words for one of the ``k`` tried.
    """
    if repeats < 3 or least < 3:
        raise ValueError("runs need at least 3 periods and 3 words")
    found, shorter, k = [], 0, -(-2 * least // 3)
    at, grams = ngrams(words, owner, k)
    grams = mix(grams ^ mix(owner[at].astype(np.uint64)))
    while len(at):
        before = latest_equal(grams)
        again = np.flatnonzero(before >= 0)
        lag = at[again] - at[before[again]]
        # Smaller periods were found with a smaller k, larger ones will be with a larger.
        near = (lag > shorter) & (lag <= k)
        here, lag = at[again][near], lag[near]
        first, last = diagonals(here, lag)
        period = lag[first]
        start, stop = here[first] - period, here[last] + k
        long = stop - start >= np.maximum(least, repeats * period)
        found.append(np.stack([start, stop - start, period], axis=1)[long])

        # Only words that occur twice can do so together with the k words behind them.
        twice = np.zeros(len(at), dtype=bool)
        twice[again] = twice[before[again]] = True
        at, grams = at[twice], grams[twice]
        behind = np.minimum(np.searchsorted(at, at + k), max(len(at) - 1, 0))
        both = (at[behind] == at + k) & (owner[at[behind]] == owner[at])
        grams = mix(grams[both] + mix(grams[behind[both]]))
        at, shorter, k = at[both], k, 2 * k
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def only_words(block: Block, start: np.ndarray, end: np.ndarray, owner: np.ndarray) -> Block:
    """The given words of each text with one space between them."""
    data = np.append(block.data, np.uint8(32))
    spaced = end < block.offsets[owner + 1]
    # The space character behind a word stands for the one between it and the next. A
    # text's last word needs none.
    spaced[:-1] &= owner[1:] == owner[:-1]
    spaced[-1:] = False
    data[end[spaced]] = 32
    edges = np.zeros(len(data) + 1, dtype=np.int64)
    edges[start] += 1
    np.add.at(edges, end + spaced, -1)
    stay = np.cumsum(edges)[: len(block.data)] > 0
    return Block(data[:-1][stay], np.concatenate(([0], np.cumsum(stay)))[block.offsets], block.rows.start)


def _collapse(least: int, repeats: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                start, end, owner = block.spans(NOT_SPACE[block.data])
                runs = find_runs(block.hashes(start, end), owner, least, repeats)
                edges = np.zeros(len(start) + 1, dtype=np.int64)
                np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
                np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
                stay = np.cumsum(edges)[:-1] == 0
                left = only_words(block, start[stay], end[stay], owner[stay])

                text = owner[runs[:, 0]]
                number = runs[:, 0] - np.searchsorted(owner, text)
                each = pa.StructArray.from_arrays(
                    [pa.array(number), pa.array(runs[:, 1]), pa.array(runs[:, 2])], names=["start", "length", "period"]
                )
                counts = np.searchsorted(text, np.arange(len(block) + 1)).astype(np.int32)
                offsets, data = pa.py_buffer(left.offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(left.data))
                texts = pa.Array.from_buffers(pa.string(), len(left), [None, offsets, data])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[block.rows],
                        pa.ListArray.from_arrays(pa.array(counts), each),
                        pc.if_else(batch.column(1)[block.rows].is_null(), pa.scalar(None, pa.string()), texts),
                    ],
                    names=["id", "runs", "text"],
                )

    return run


def collapse_runs(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: int = LEAST_WORDS, repeats: int = REPEATS
) -> DataFrame:
    """Find all runs of every text and keep one period of each: (id, runs, text).

    Words are what ASCII white space separates, numbered from 0. ``runs`` lists each
    stretch with its smallest period, if it has ``least`` words and ``repeats`` periods
    and cannot be extended, in the order of start and period. ``text`` has the words
    that are in no run or in the first period of each run they are in, with a space
    between them. A null text stays null and has no runs, like an empty one. Ids are
    64-bit integers and may be null or repeated; each row gives one row. Other columns
    are not read.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    found = source.mapInArrow(_collapse(least, repeats), f"id long, runs {RUNS}, text string")
    return found.toDF(id_column, "runs", text_column)
