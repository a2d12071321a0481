"""Count greedy word pieces without building them.

The longest-match-first pieces of a word are found in one pass over its bytes. The
vocabulary is a trie. Each of its nodes also knows where to go on when no child
fits: which pieces can then be cut off at once (only their number is kept), and
which node stands for the bytes left over. The pass never goes back over the text,
so a word takes time in proportion to its length.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COUNTERS: dict[int, PieceCounter] = {}


class PieceCounter(dict):
    """Number of greedy pieces of a word, as a mapping from its bytes.

    ``pieces`` are byte strings. The counter reads ``prefix`` before each word, so
    that pieces beginning with it fit only at a word's start. A word that greedy
    matching cannot cover counts as one unknown piece. Counts of short words are
    kept, at most ``limit`` at a time.
    """

    def __init__(self, pieces: Iterable[bytes], prefix: bytes = b" ", limit: int = 500_000) -> None:
        super().__init__()
        self.prefix, self.limit = prefix, limit
        # children, the node to fail to (-1: none) and pieces cut off on the way there, by node
        self.children: list[dict[int, int]] = [{}]
        self.fail, self.popped = [-1], [0]
        ends = set()
        for piece in pieces:
            node = 0
            for byte in piece:
                node = self.children[node].setdefault(byte, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.fail.append(-1)
                    self.popped.append(0)
            if node:
                ends.add(node)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for byte, node in self.children[parent].items():
                waiting.append(node)
                if node in ends:
                    self.fail[node], self.popped[node] = 0, 1
                    continue
                back, cut = self.fail[parent], self.popped[parent]
                while back >= 0 and byte not in self.children[back]:
                    cut += self.popped[back]
                    back = self.fail[back]
                if back >= 0:
                    self.fail[node], self.popped[node] = self.children[back][byte], cut

    def count(self, data: bytes) -> int:
        """Greedy pieces of ``data``, or 1 if it cannot be covered."""
        children, fail, popped = self.children, self.fail, self.popped
        node = found = 0
        for byte in data:
            while byte not in children[node]:
                found += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = children[node][byte]
        while node:
            found += popped[node]
            node = fail[node]
            if node < 0:
                return 1
        return found

    def __missing__(self, word: bytes) -> int:
        found = self.count(self.prefix + word)
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = found
        return found


def piece_counts(
    docs: DataFrame,
    pieces: Iterable[bytes],
    id_column: str = "doc_id",
    text_column: str = "text",
    prefix: bytes = b" ",
) -> DataFrame:
    """Count the words and greedy word pieces of every text: (id, n_words, n_pieces).

    Words are separated by ASCII white space. A null or empty text has none. Ids are
    64-bit integers and may be null or repeated; each row gives one row. Other
    columns are not read. The vocabulary is sent to every executor.
    """
    pieces = tuple(pieces)
    shared = docs.sparkSession.sparkContext.broadcast((hash((pieces, prefix)), pieces, prefix))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, *vocabulary = shared.value
        if key not in _COUNTERS:
            _COUNTERS.clear()
            _COUNTERS[key] = PieceCounter(*vocabulary)
        lookup = _COUNTERS[key].__getitem__
        for batch in batches:
            words = [text.as_buffer().to_pybytes().split() if text.is_valid else [] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(map(len, words), pa.int64()),
                    pa.array((sum(map(lookup, own)) for own in words), pa.int64()),
                ],
                names=["id", "n_words", "n_pieces"],
            )

    source = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    return source.mapInArrow(run, "id long, n_words long, n_pieces long").withColumnRenamed("id", id_column)
