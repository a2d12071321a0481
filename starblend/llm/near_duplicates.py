"""Groups of near-duplicate documents, by SuperMinHash signatures and an exact
check of every candidate pair.

A document is the set of its runs of five words, lower-cased in A-Z. Two
documents are linked when at least three quarters of their joint runs are common
to both, and a group is everything reachable over links.

1. One pass over the texts gives each document's set size, a digest of its set
   and the keys of its signature's bands.
2. Documents with equal sets form a class, and only its smallest id goes on.
3. Representatives that share a band key form a bucket. Buckets with the same
   members are checked once.
4. The full sets of a bucket's members are compared inside a task. A large bucket
   is split into blocks, and each pair of blocks is a task's work of its own. A
   task returns a spanning forest of the links it found, never all pairs.
5. Union-find joins the forests, and classes get their representative's group.

With 40 bands of 5 slots, a pair at the threshold is missed with a chance of
0.002%, and a pair at 0.85 with one of 10^-10.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starblend.llm.components import Forest, smallest_reachable
from starblend.llm.storage import sized, stored
from starblend.llm.superminhash import band_keys, signatures
from starblend.llm.text import NOT_SPACE, Block, blocks, ngrams

WORDS = 5
PERCENT = 75
BANDS = 40
ROWS = 5

# A block of a bucket holds about this many shingles and documents.
BLOCK_SHINGLES = 1 << 20
BLOCK_DOCUMENTS = 1024


def shingle_sets(block: Block, words: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text. A text of fewer words than
    a shingle has its whole word sequence as one; a text without words has none."""
    block = block.lowered()
    start, end, owner = block.spans(NOT_SPACE[block.data])
    word = block.hashes(start, end)
    at, grams = ngrams(word, owner, words)
    edges = np.searchsorted(owner[at], np.arange(len(block) + 1))
    sets = [np.unique(grams[a:b]) for a, b in zip(edges[:-1], edges[1:])]
    count = np.bincount(owner, minlength=len(block))
    first = np.searchsorted(owner, np.arange(len(block)))
    for text in np.flatnonzero((count > 0) & (count < words)):
        own = slice(first[text], first[text] + count[text])
        sets[text] = ngrams(word[own], owner[own], int(count[text]))[1]
    return sets


def _features(words: int, bands: int, rows: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                sets = shingle_sets(block, words)
                sizes = np.array([len(s) for s in sets])
                owner = np.repeat(np.arange(len(sets)), sizes)
                keys = band_keys(signatures(np.concatenate(sets), owner, len(sets), bands * rows), rows)
                edges = np.arange(len(sets) + 1, dtype=np.int32) * bands
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[block.rows],
                        pa.array(sizes, pa.int64()),
                        pa.array([blake2b(s, digest_size=16).digest() for s in sets]),
                        pa.ListArray.from_arrays(pa.array(edges), pa.array(keys.ravel())),
                    ],
                    names=["id", "n_shingles", "digest", "bands"],
                )

    return run


def _with_sets(words: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                sets = [s.tobytes() for s in shingle_sets(block, words)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[block.rows], batch.column(2)[block.rows], pa.array(sets, pa.binary())],
                    names=["id", "buckets", "shingles"],
                )

    return run


def similar_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of the given sorted sets with a Jaccard similarity of at least
    ``percent`` hundredths, as two arrays of positions."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        common = np.array([[0, np.intersect1d(*sets, assume_unique=True).size], [0, 0]])
    else:
        owner = np.repeat(np.arange(len(sets)), sizes)
        values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = count > 1
        number = np.cumsum(shared) - 1
        keep = shared[column]
        owner, column = owner[keep], number[column[keep]]
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(sets), len(sets)), dtype=np.float32)
        width = 2048
        for low in range(0, int(shared.sum()), width):
            a, b = np.searchsorted(column, (low, low + width))
            held = np.zeros((len(sets), width), dtype=np.float32)
            held[owner[a:b], column[a:b] - low] = 1
            common += held @ held.T
        common = np.triu(common, 1).astype(np.int64)
    joint = sizes[:, None] + sizes[None, :] - common
    return np.nonzero((common > 0) & (100 * common >= percent * joint))


def _forest(ids: list, sets: list[np.ndarray], percent: int) -> list[tuple]:
    tree = Forest(len(ids))
    for x, y in zip(*(p.tolist() for p in similar_pairs(sets, percent))):
        tree.union(x, y)
    return [(ids[x], ids[tree.find(x)]) for x in range(len(ids)) if tree.find(x) != x]


def _links(percent: int) -> Callable:
    """Rows arrive sorted by (bucket, left, right); each such group is one set of
    documents to compare."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets = None, [], []

        def found(links: list[tuple]) -> pa.RecordBatch:
            a, b = zip(*links) if links else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            links: list[tuple] = []
            keys = zip(*(batch.column(k).to_pylist() for k in range(3)))
            for key, own, shingles in zip(keys, batch.column(3).to_pylist(), batch.column(4)):
                if key != group:
                    if len(ids) > 1:
                        links += _forest(ids, sets, percent)
                    group, ids, sets = key, [], []
                ids.append(own)
                sets.append(np.frombuffer(shingles.as_buffer(), dtype=np.uint64).copy())
            yield found(links)
        if len(ids) > 1:
            yield found(_forest(ids, sets, percent))

    return run


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = WORDS,
    percent: int = PERCENT,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Group near-duplicate documents: (id, n_shingles, component_id, kept).

    ``component_id`` is the smallest id of the group and ``kept`` marks its row.
    Ids are 64-bit integers. A document without words (null, empty or white space)
    is alone in its group, and so is a row without an id, whose group is null and
    which is kept. Rows with the same id are one document: their links are joined
    and each of them gets the group. Other columns are not read.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    features = stored(
        source.mapInArrow(
            _features(words, bands, rows), "id long, n_shingles long, digest binary, bands array<long>"
        ),
        "signatures",
    )

    filled = features.where("n_shingles > 0 and id is not null")
    classes = stored(filled.groupBy("digest").agg(F.min("id").alias("rep")), "classes")
    firsts = filled.join(classes, [filled["digest"] == classes["digest"], filled["id"] == classes["rep"]], "left_semi")
    banded = firsts.select("id", "n_shingles", F.explode("bands").alias("key"))
    # If a table repeats rows, an even number of equal hashes cancels out in ``members``,
    # but not in ``weight``. Its terms have 40 bits, so that the sum cannot overflow.
    buckets = (
        banded.groupBy("key")
        .agg(
            F.count("*").alias("n"),
            F.min("id").alias("low"),
            F.max("id").alias("high"),
            F.bit_xor(F.xxhash64("id")).alias("members"),
            F.sum(F.shiftright(F.xxhash64("id"), 24)).alias("weight"),
            F.sum("n_shingles").alias("total"),
        )
        .where("n > 1")
        .groupBy("n", "low", "high", "members", "weight", "total")
        .agg(F.min("key").alias("key"))
        .select(
            "key",
            F.ceil(F.greatest(F.col("total") / BLOCK_SHINGLES, F.col("n") / BLOCK_DOCUMENTS)).cast("int").alias("blocks"),
        )
    )
    members = stored(
        banded.join(buckets, "key").groupBy("id").agg(F.collect_set(F.struct("key", "blocks")).alias("buckets")),
        "buckets",
    )

    # An entry of ``buckets`` takes 16 bytes, and a document has one per band at most.
    compared = source.join(sized(members, 16 * bands + 32), "id").select("id", "text", "buckets")
    compared = compared.mapInArrow(
        _with_sets(words), "id long, buckets array<struct<key:long,blocks:int>>, shingles binary"
    )
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    compared = (
        compared.select("id", "shingles", F.inline("buckets"))
        .select("id", "shingles", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("key", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "id", "shingles")
        .repartition("key", "left", "right")
        .sortWithinPartitions("key", "left", "right")
    )
    roots = smallest_reachable(compared.mapInArrow(_links(percent), "a long, b long"))

    groups = classes.join(roots, classes["rep"] == roots["id"], "left").select(
        "digest", F.coalesce("root", "rep").alias("group")
    )
    # Documents of one id may have different texts, hence the id's own root.
    return (
        features.drop("bands")
        .join(groups, "digest", "left")
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            F.when(F.col("id").isNotNull() & (F.col("n_shingles") > 0), F.col("group"))
            .otherwise(F.col("id"))
            .alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))
    )
