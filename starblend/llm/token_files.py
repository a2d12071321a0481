"""Token ids in flat binary files that can be mapped into memory.

A folder holds one file per partition, in ascending order of document id:

    token ids       unsigned little-endian integers of 16 or 32 bits, document
                    after document, each followed by the id 0
    document table  for each document its id and the offset of its first token in
                    this file, both as 64-bit integers
    two counts      tokens and documents in this file, as 64-bit integers
    one more id 0

A training job maps the file and reads tokens from its first byte on. Offsets over
the whole folder are a file's own plus the tokens of all earlier files.

Spark's text writer makes the files: a row is a document's ids, and the line
separator is the end id 0. So they can be written to any file system that Spark
writes to, and a repeated task replaces its file.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starblend.config import run_dir
from starblend.llm.prefix_sums import partition_bases
from starblend.llm.storage import single_row_batches
from starblend.llm.words_cache import TextEncoder

# Text that goes into one file. Spark reads a file back as one row, of which a task holds
# some copies; a text's ids take up to twice its bytes.
FILE_BYTES = 16 << 20

# Documents whose ids a task holds before it passes them on.
ROWS_AT_ONCE = 500

# Stands for a missing document id.
NO_ID = -(1 << 63)

# Byte-level vocabularies spell each byte as one visible character: itself where it is
# visible in Latin-1, and otherwise the next character from U+0100 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = dict(zip((b for b in range(256) if b not in _VISIBLE), range(256, 512)))
_LETTERS = [chr(BYTE_LETTERS.get(b, b)) for b in range(256)]

_ENCODERS: dict[int, TextEncoder] = {}


class TokenFile(NamedTuple):
    """One file's parts, without copying its tokens."""

    tokens: np.ndarray
    doc_ids: np.ndarray
    offsets: np.ndarray

    def document(self, k: int) -> np.ndarray:
        """The ids of the file's document number ``k``, its end id included."""
        stop = self.offsets[k + 1] if k + 1 < len(self.offsets) else len(self.tokens)
        return self.tokens[self.offsets[k] : stop]


def parse(data: np.ndarray, width: int) -> TokenFile:
    """Read a file's bytes, for example ``np.memmap(path, np.uint8, "r")``."""
    tail = len(data) - width
    n_tokens, n_docs = data[tail - 16 : tail].view("<i8").tolist()
    table = data[tail - 16 - 16 * n_docs : tail - 16].view("<i8")
    return TokenFile(data[: n_tokens * width].view(f"<u{width}"), table[:n_docs], table[n_docs:])


def id_width(tokenizer_json: str) -> int:
    """Bytes per token id that the vocabulary needs."""
    return 2 if Tokenizer.from_str(tokenizer_json).get_vocab_size() <= 1 << 16 else 4


def _encoder(key: int, tokenizer_json: str, width: int) -> TextEncoder:
    if key not in _ENCODERS:
        # Texts come split already, so the parts go straight to the tokenizer's model.
        tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize
        kind, space = {2: "H", 4: "I"}[width], chr(BYTE_LETTERS[32])

        def encode(part: str) -> bytes:
            if part.isascii() and part.isprintable():
                spelled = part.replace(" ", space)  # the only one of these that isn't visible
            else:
                spelled = "".join([_LETTERS[byte] for byte in part.encode()])
            return array(kind, [token.id for token in tokenize(spelled)]).tobytes()

        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(encode, held=350_000)
    return _ENCODERS[key]


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, fewer at once, so that results are passed on before they pile up."""
    for batch in batches:
        yield from (batch.slice(at, ROWS_AT_ONCE) for at in range(0, len(batch), ROWS_AT_ONCE))


def _file_bounds(ids: DataFrame, files: int) -> np.ndarray:
    """The smallest ids of all files but the first, so that files hold about as many rows.
    Only ids are moved for this."""
    firsts = ids.repartitionByRange(files, "id").groupBy(F.spark_partition_id()).agg(F.min("id").alias("id"))
    return np.sort(np.array([row["id"] for row in firsts.collect()], dtype=np.int64))[1:]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    file_bytes: int = FILE_BYTES,
) -> None:
    """Encode all texts and write them to the new folder ``path``.

    ``tokenizer_json`` is the content of a byte-level tokenizer's file. Strings of
    special tokens in a text are ordinary text. A null text is an empty one, and has
    only its end id. Rows without an id come first and are stored as ``NO_ID``; rows
    with the same id stay next to each other. An empty table gives no document. There is
    a file for each ``file_bytes`` of text, and at least one for each task that can run
    at once. Texts are encoded where they are, and only their token ids are put in order.
    """
    width = id_width(tokenizer_json)
    context = docs.sparkSession.sparkContext
    source = docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce(text_column, F.lit("")).alias("text")
    )
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bounds = _file_bounds(source.select("id"), max(context.defaultParallelism, -(-size // file_bytes)))
    shared = context.broadcast((hash(tokenizer_json), tokenizer_json))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(*shared.value, width)
        for batch in slices(batches):
            file = np.searchsorted(bounds, batch.column(0).to_numpy(), side="right")
            encoded = pa.array([encoder(text.as_py()) for text in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(file, pa.int32()), batch.column(0), encoded], names=["file", "id", "ids"])

    def with_table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ids as they are, then where each document starts."""
        doc_ids, sizes = [], []
        for batch in batches:
            doc_ids.append(batch.column(0).to_numpy())
            sizes.append(pc.binary_length(batch.column(1)).to_numpy() // width + 1)
            yield pa.RecordBatch.from_arrays([batch.column(1)], names=["value"])
        if sum(map(len, doc_ids)):
            ends = np.cumsum(np.concatenate(sizes), dtype=np.int64)
            table = np.concatenate([*doc_ids, [0], ends[:-1], [ends[-1], len(ends)]]).astype("<i8")
            yield pa.RecordBatch.from_arrays([pa.array([table.tobytes()], pa.binary())], names=["value"])

    encoded = source.mapInArrow(encode, "file int, id long, ids binary").repartitionById(len(bounds) + 1, "file")
    rows = encoded.select("id", "ids").sortWithinPartitions("id").mapInArrow(with_table, "value binary")
    rows.select(F.col("value").cast("string")).write.option("lineSep", "\0" * width).option("compression", "none").text(path)


def read_token_files(spark: SparkSession, path: str, width: int, id_column: str = "doc_id") -> DataFrame:
    """Read every document back: (id, start, n_tokens, ids_crc32).

    ``start`` counts the tokens of all documents before it in the folder, end ids
    included, and ``n_tokens`` its own with the end id. The checksum is taken over
    its ids as unsigned 32-bit little-endian integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, content in zip(batch.column(0), batch.column(1)):
                file = parse(np.frombuffer(content.as_buffer(), dtype=np.uint8), width)
                lengths = np.diff(np.append(file.offsets, len(file.tokens)))
                sums = [crc32(file.document(k).astype("<u4")) for k in range(len(lengths))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([part.as_py()] * len(lengths), pa.int64()),
                        pa.array(file.doc_ids),
                        pa.array(file.offsets),
                        pa.array(lengths),
                        pa.array(sums, pa.int64()),
                    ],
                    names=["part", "id", "offset", "n_tokens", "ids_crc32"],
                )

    files = single_row_batches(spark).read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0")
    part = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("long")
    found = files.select(part.alias("part"), "content").mapInArrow(
        run, "part long, id long, offset long, n_tokens long, ids_crc32 long"
    )
    index = run_dir(spark, "token-index")
    found.write.parquet(index)
    found = spark.read.schema(found.schema).parquet(index)
    bases = partition_bases(found.groupBy("part").agg(F.sum("n_tokens").alias("tokens")), "part", "tokens")
    return found.join(F.broadcast(bases), "part").select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias(id_column),
        (F.col("offset") + F.col("tokens_before")).alias("start"),
        "n_tokens",
        "ids_crc32",
    )
