"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

Every prefix of a byte string has one encoding, and that encoding has one last
token. It is the token that ends the prefix and fits behind the last token of what
stands before it, where two tokens fit if merging would never have crossed their
border. A table with the last token of each prefix therefore holds the encodings
of all prefixes. Appending bytes only extends it, and after an edit it is computed
anew only up to where it agrees with the old one again.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starblend.llm.words_cache import SPLIT_PATTERN, TextEncoder


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Borders(dict):
    """Whether two tokens fit, by ``left << 32 | right``. At most ``limit`` answers
    are held, and then it starts anew."""

    def __init__(self, fits: Callable[[int, int], bool], limit: int) -> None:
        super().__init__()
        self.fits, self.limit = fits, limit

    def __missing__(self, key: int) -> bool:
        if len(self) >= self.limit:
            self.clear()
        self[key] = result = self.fits(key >> 32, key & 0xFFFFFFFF)
        return result


# Words share their first bytes with many others. The tables of so many of these first
# bytes are held, and words with them only append to a table.
HEAD_BYTES = 6
# Results held by each of the two caches of words; the other caches go with it. All take
# some 350 MB a task, and fewer results take more time.
HELD = 500_000


class BytePairs:
    """Encoder for a vocabulary in which a token's rank is its id, every single
    byte is a token, and any other token joins two tokens of lower rank."""

    def __init__(self, ranks: dict[bytes, int], held: int = HELD) -> None:
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks))
        self.joined: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.borders = Borders(self._fits, 2 * held)
        self.heads: dict[bytes, list[int]] = {}
        self.most_heads = 2 * held // 5
        for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
            if len(token) > 1:
                # Later tokens are not in ``joined`` yet, so this is the state just before the merge.
                self.parts[rank] = left, right = self._two_parts(token)
                self.joined[left, right] = rank

    def _two_parts(self, token: bytes) -> tuple[int, int]:
        pieces = [self.ranks[token[i : i + 1]] for i in range(len(token))]
        while len(pieces) > 2:
            rank, at = min((self.joined.get(pair, 1 << 62), i) for i, pair in enumerate(zip(pieces, pieces[1:])))
            pieces[at : at + 2] = [rank]
        return pieces[0], pieces[1]

    def _fits(self, left: int, right: int) -> bool:
        """Whether the bytes of both tokens together encode to just these two.

        Undo the merges that made them, latest first. The border holds if no two
        pieces that ever met at it would have merged sooner than the step undone
        last; of equal merges the leftmost comes first.
        """
        before = 1 << 62
        while True:
            if self.joined.get((left, right), before) < before:
                return False
            if left > right and left in self.parts:
                before, left = left, self.parts[left][1]
            elif right in self.parts:
                before, right = right + 1, self.parts[right][0]
            elif left in self.parts:
                before, left = left, self.parts[left][1]
            else:
                return True

    def extend(self, data: bytes, last: list[int], stop: int) -> None:
        """Add to ``last``, which has the last tokens of the shorter prefixes of
        ``data``, those of the prefixes up to length ``stop``."""
        find, fits, longest, start = self.ranks.get, self.borders, self.longest, 0
        for end in range(len(last), stop + 1):
            # Only one token is valid, so it may be looked for in any order. Often it is the
            # one before with a byte more.
            token = find(data[start:end])
            if token is not None and (not start or fits[last[start] << 32 | token]):
                last.append(token)
                continue
            for start in range(end - 1, max(0, end - longest) - 1, -1):
                token = find(data[start:end])
                if token is not None and (not start or fits[last[start] << 32 | token]):
                    last.append(token)
                    break
            else:
                raise ValueError("a byte is not in the vocabulary")

    def ids(self, last: list[int], end: int) -> list[int]:
        """Follow the last tokens back from the prefix of length ``end``."""
        found, tokens = [], self.tokens
        while end:
            token = last[end]
            found.append(token)
            end -= len(tokens[token])
        return found[::-1]

    def encode(self, data: bytes) -> list[int]:
        token = self.ranks.get(data)
        if token is not None:
            return [token]
        head = data[:HEAD_BYTES]
        last = self.heads.get(head)
        if last is None:
            last = [-1]
            self.extend(head, last, len(head))
            if len(self.heads) >= self.most_heads:
                self.heads.clear()
            self.heads[head] = last
        last = last.copy()
        self.extend(data, last, len(data))
        return self.ids(last, len(data))

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class Prefixes:
    """The encodings of all prefixes of a byte string that can grow and change."""

    def __init__(self, pairs: BytePairs, data: bytes = b"") -> None:
        self.pairs, self.data, self.last = pairs, b"", [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        self.data += data
        self.pairs.extend(self.data, self.last, len(self.data))

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Put ``data`` in the place of bytes ``start`` to ``stop``; return how many
        prefixes were encoded anew.

        A last token depends only on as many table entries before it as the longest
        token has bytes. Once that many in a row are as before the edit, and lie
        beyond it, so are all that follow.
        """
        old = self.last[stop + 1 :]
        self.data = self.data[:start] + data + self.data[stop:]
        del self.last[start + 1 :]
        edited, same = start + len(data), 0
        for end in range(start + 1, len(self.data) + 1):
            self.pairs.extend(self.data, self.last, end)
            if end > edited:
                same = same + 1 if self.last[end] == old[end - edited - 1] else 0
                if same == self.pairs.longest:
                    self.last += old[end - edited :]
                    return end - start
        return len(self.data) - start

    def ids(self, end: int | None = None) -> list[int]:
        """Token ids of the prefix of length ``end`` (the whole string by default)."""
        return self.pairs.ids(self.last, len(self.data) if end is None else end)


def text_encoder(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, held: int = HELD) -> tuple[BytePairs, TextEncoder]:
    """An encoder of whole texts to 32-bit little-endian ids. Each match of
    ``pattern`` is encoded by itself."""
    pairs = BytePairs(ranks, held)
    return pairs, TextEncoder(lambda part: array("I", pairs.encode(part.encode())).tobytes(), pattern, held)


_ENCODERS: dict[int, tuple[BytePairs, TextEncoder]] = {}


def _per_text(shared, schema: pa.Schema, row: Callable) -> Callable:
    """Apply ``row(pairs, encoder, text)`` to the second column of each batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shared.value[0] not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[shared.value[0]] = text_encoder(*shared.value[1:])
        pairs, encoder = _ENCODERS[shared.value[0]]
        for batch in batches:
            rows = [row(pairs, encoder, text.as_py() or "") for text in batch.column(1)]
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), list(schema)[1:])] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema=schema)

    return run


def _shared(docs: DataFrame, ranks: dict[bytes, int], pattern: str, held: int = HELD):
    """Send the vocabulary to the executors once; its size does not depend on the data."""
    return docs.sparkSession.sparkContext.broadcast((hash((frozenset(ranks.items()), pattern, held)), ranks, pattern, held))


def encode_texts(
    docs: DataFrame,
    ranks: dict[bytes, int],
    id_column: str = "doc_id",
    text_column: str = "text",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Encode every text: (id, ids), ``ids`` being 32-bit little-endian token ids.

    A null text encodes like an empty one, to no ids. Ids are 64-bit integers and
    may be null or repeated; each row gives one row. Other columns are not read.
    """
    schema = pa.schema([("id", pa.int64()), ("ids", pa.binary())])
    run = _per_text(_shared(docs, ranks, pattern), schema, lambda pairs, encoder, text: (encoder(text),))
    source = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    return source.mapInArrow(run, "id long, ids binary").withColumnRenamed("id", id_column)


def round_trip_digests(
    docs: DataFrame,
    ranks: dict[bytes, int],
    id_column: str = "doc_id",
    text_column: str = "text",
    pattern: str = SPLIT_PATTERN,
    held: int = HELD,
) -> DataFrame:
    """Encode and decode every text and return digests of both results:
    (id, n_tokens, ids_sha256, decoded_sha256).

    ``ids_sha256`` is taken over the decimal ids with a space between them, and
    ``decoded_sha256`` over the bytes that decoding gives. Nulls, repeated ids and
    other columns are treated as in ``encode_texts``.
    """
    schema = pa.schema(
        [("id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())]
    )

    decimals: list[str] = []

    def row(pairs: BytePairs, encoder: TextEncoder, text: str) -> tuple:
        if not decimals:
            decimals.extend(map(str, range(len(pairs.tokens))))
        ids = np.frombuffer(encoder(text), dtype="<u4").tolist()
        decimal = " ".join([decimals[i] for i in ids]).encode()
        return len(ids), sha256(decimal).hexdigest(), sha256(pairs.decode(ids)).hexdigest()

    source = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    digests = source.mapInArrow(
        _per_text(_shared(docs, ranks, pattern, held), schema, row),
        "id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
    return digests.withColumnRenamed("id", id_column)
