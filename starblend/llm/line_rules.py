"""Quality rules for documents, and removal of lines that a host repeats.

Menus, licence notes and other boilerplate stand in many documents of one host.
Each line is normalised (A-Z in lower case, digits as 0, white space as one space)
and hashed, and the distinct documents of its host that have it are counted. Lines
in more than a share of the host's documents are taken out of the texts, and a document
that this leaves with too little text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starblend.llm.statistics import DIGITS, counts, lines
from starblend.llm.storage import sized, stored
from starblend.llm.text import NOT_SPACE, Block, blocks, mix

# A line in more than this share of a host's documents is boilerplate there, unless it
# is in no more than this many.
MAX_SHARE = 0.02
MAX_DOCUMENTS = 5
# A document must keep this share of its words, and this many.
LEAST_SHARE = 0.3
LEAST_WORDS = 20

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def line_keys(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the normalised form and text number of each line that has a word."""
    block = block.lowered()
    block.data[DIGITS[block.data]] = 48
    inside = NOT_SPACE[block.data]
    start, end, owner = lines(block, inside)
    word_start, word_end, _ = block.spans(inside)
    words = block.hashes(word_start, word_end)
    first = np.searchsorted(word_start, start)
    n_words = np.diff(np.append(first, len(words)))
    place = np.arange(len(words)) - np.repeat(first, n_words)
    total = np.concatenate(([np.uint64(0)], np.cumsum(mix(words + mix(place.astype(np.uint64))), dtype=np.uint64)))
    return mix(total[first + n_words] - total[first]), owner


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(2)):
            keys, owner = line_keys(block)
            edges = pa.array(np.searchsorted(owner, np.arange(len(block) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0)[block.rows],
                    batch.column(1)[block.rows],
                    pa.ListArray.from_arrays(edges, pa.array(keys.view(np.int64))),
                ],
                names=["row_key", "host_key", "line_keys"],
            )


def without_lines(block: Block, cut: pa.Array) -> Block:
    """The texts less the lines whose keys ``cut`` lists for them. The lines that stay
    are joined as before."""
    if not len(cut.flatten()):
        return block
    keys, owner = line_keys(block)
    start, end, _ = lines(block, NOT_SPACE[block.data])
    text = np.repeat(np.arange(len(block)), cut.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    listed = cut.flatten().to_numpy(zero_copy_only=False).view(np.uint64) ^ mix(text.astype(np.uint64))
    gone = np.isin(keys ^ mix(owner.astype(np.uint64)), listed)
    start, end, owner = start[gone], end[gone], owner[gone]
    # A line goes with the break behind it; a text's last line has none.
    last = end == block.offsets[owner + 1]
    edges = np.zeros(len(block.data) + 2, dtype=np.int64)
    np.add.at(edges, start, 1)
    np.add.at(edges, end + ~last, -1)
    stay = np.cumsum(edges)[: len(block.data)] == 0
    # Where the last line went, the line that is now last loses its break.
    left = np.concatenate(([0], np.cumsum(stay)))[block.offsets]
    ends = owner[last]
    ends = ends[left[ends + 1] > left[ends]]
    stay[np.flatnonzero(stay)[left[ends + 1] - 1]] = False
    return Block(block.data[stay], np.concatenate(([0], np.cumsum(stay)))[block.offsets], block.rows.start)


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            found = counts(block)
            left = without_lines(block, batch.column(2)[block.rows])
            _, _, words = left.spans(NOT_SPACE[left.data])
            offsets, data = pa.py_buffer(left.offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(left.data))
            texts = pa.Array.from_buffers(pa.string(), len(left), [None, offsets, data])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0)[block.rows],
                    *(pa.array(found[c], pa.int64()) for c in COUNTS),
                    pa.array(np.bincount(words, minlength=len(left)), pa.int64()),
                    pc.if_else(batch.column(1)[block.rows].is_null(), pa.scalar(None, pa.string()), texts),
                ],
                names=["id", *COUNTS, "n_left_words", "text"],
            )


def apply_rules(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    max_documents: int = MAX_DOCUMENTS,
    max_share: float = MAX_SHARE,
    least_share: float = LEAST_SHARE,
    least_words: int = LEAST_WORDS,
) -> DataFrame:
    """Judge every document and take the boilerplate of its host out of its text.

    Returns (id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, n_left_words, text). ``text`` is without the lines above the
    limit, and ``n_left_words`` counts its words; the other counts are of the text as it
    was. ``base_failed`` marks texts of under 20 words, or with over 30% of their words
    in repeated runs of eight. A null or empty text has no words and fails. A missing
    host is a host of its own. Every row is a document, whatever its id. Other columns
    are not read.
    """
    source = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(host_column).cast("string").alias("host"), F.col(text_column).alias("text")
    )
    # Equal texts of one host lose the same lines, so a row is known by these.
    source = source.select("id", "text", F.xxhash64("host").alias("host_key"), F.xxhash64("host", "text").alias("row_key"))
    read = stored(
        source.select("row_key", "host_key", "text").mapInArrow(_read, "row_key long, host_key long, line_keys array<long>"), "lines"
    )

    limits = stored(
        read.groupBy("host_key").count().select("host_key", F.greatest(F.lit(max_documents), max_share * F.col("count")).alias("most")),
        "line-limits",
    )
    # A document counts once for a line, so its keys are made distinct before they are spread out.
    every = read.select("row_key", "host_key", F.explode(F.array_distinct("line_keys")).alias("key"))
    frequent = stored(
        every.groupBy("host_key", "key")
        .count()
        .where(F.col("count") > max_documents)
        .join(sized(limits, 32), "host_key")
        .where(F.col("count") > F.col("most"))
        .select(F.xxhash64("host_key", "key").alias("frequent")),
        "frequent-lines",
    )
    cut = stored(
        every.join(sized(frequent, 32), F.xxhash64("host_key", "key") == F.col("frequent"))
        .groupBy(F.col("row_key").alias("cut_key"))
        .agg(F.collect_set("key").alias("cut")),
        "cut-lines",
    )
    lines_each = cut.agg(F.avg(F.size("cut"))).first()[0] or 0
    cleaned = (
        source.join(sized(cut, 64 + 8 * int(lines_each)), F.col("row_key") == F.col("cut_key"), "left")
        .select("id", "text", "cut")
        .mapInArrow(_clean, "id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", n_left_words long, text string")
    )
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    enough = (F.col("n_left_words") >= least_words) & (F.col("n_left_words") >= least_share * F.col("n_words"))
    return cleaned.select(
        F.col("id").alias(id_column),
        *COUNTS,
        base_failed.alias("base_failed"),
        (~base_failed & enough).alias("kept"),
        "n_left_words",
        F.col("text").alias(text_column),
    )
