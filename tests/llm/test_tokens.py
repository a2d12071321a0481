import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from starblend.llm import token_files
from starblend.llm.byte_pairs import SPLIT_PATTERN, BytePairs, Prefixes, encode_texts, read_ranks, round_trip_digests
from starblend.llm.piece_counts import PieceCounter, piece_counts
from starblend.llm.sharding import assign_shards, write_shards
from starblend.llm.storage import single_row_batches
from starblend.llm.words_cache import Cache

FOLDER = os.environ["TOKENIZER_DIR"]

# Made-up texts: borders between words, spaces of all kinds, and a special token's string.
TEXTS = [
    "Hello there, it's 12 o'clock.",
    "  two  spaces\n \n\tand  lines \r\n",
    "naïve Straße 中文字 😀😀 ١٢٣",
    "<|endoftext|> !!! \x1c\x1f\x85　x",
    "",
    None,
    "a" * 3000,
    "word " * 5000,
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 8, t) for i, t in enumerate(TEXTS)] + [(3, "again"), (None, "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1L id", "'v' value", "2 size").repartition(3)


def test_encoding_equals_library_and_decodes(spark, docs, ranks):
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = sorted((r.doc_id or -1, r.text or "") for r in docs.collect())
    got = sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist()) for r in encode_texts(docs, ranks).collect())
    assert got == sorted((i, library.encode_ordinary(t)) for i, t in texts)
    from hashlib import sha256

    digests = {(r.doc_id or -1, r.decoded_sha256) for r in round_trip_digests(docs, ranks).collect()}
    assert digests == {(i, sha256(t.encode()).hexdigest()) for i, t in texts}
    assert encode_texts(docs.limit(0), ranks).count() == 0


def test_prefix_table_follows_appends_and_edits(ranks):
    pairs, rng = BytePairs(ranks), random.Random(5)
    library = tiktoken.Encoding("own", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
    table = Prefixes(pairs)
    for _ in range(200):
        new = "".join(rng.choice("abcdethn ing") for _ in range(rng.randrange(6))).encode()
        if rng.random() < 0.5:
            table.append(new)
        else:
            a, b = sorted(rng.randrange(len(table.data) + 1) for _ in range(2))
            table.replace(a, min(b, a + 9), new)
        assert table.ids() == library.encode_ordinary(table.data.decode())
        assert table.ids(len(table.data) // 2) == library.encode_ordinary(table.data[: len(table.data) // 2].decode())


def test_edit_near_the_start_leaves_the_rest(ranks):
    table = Prefixes(BytePairs(ranks), b"the quick brown fox " * 200)
    assert table.replace(2, 3, b"x") < 400
    assert table.ids() == Prefixes(table.pairs, table.data).ids()


def test_token_files_round_trip(spark, docs, tmp_path):
    with open(os.path.join(FOLDER, "byte_bpe_50k.json")) as f:
        content = f.read()
    library = Tokenizer.from_str(content)
    library.encode_special_tokens = True
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, path, content, file_bytes=2000)
    assert token_files.id_width(content) == 2
    want, start = [], 0
    for i, t in sorted((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect()):
        ids = library.encode(t, add_special_tokens=False).ids + [0]
        want.append((i, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    got = sorted(token_files.read_token_files(spark, path, 2).collect(), key=lambda r: r.start)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == sorted(want)
    for r in got:
        assert r.start == start
        start += r.n_tokens
    assert [r.doc_id for r in got if r.doc_id is not None] == sorted(i for i, *_ in want if i >= 0)
    mapped = [token_files.parse(np.memmap(f, np.uint8, "r"), 2) for f in sorted((tmp_path / "tokens").glob("part-*")) if f.stat().st_size]
    assert sum(len(f.tokens) for f in mapped) == start and len(mapped) > 3
    empty = str(tmp_path / "empty")
    token_files.write_token_files(docs.limit(0), empty, content)
    assert token_files.read_token_files(spark, empty, 2).count() == 0


def greedy(pieces, word):
    found = 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), 0)
        if not size:
            return 1
        word, found = word[size:], found + 1
    return found


def test_piece_counts_equal_greedy_matching(spark):
    rng = random.Random(11)
    for _ in range(150):
        pieces = {bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, 6))) for _ in range(rng.randrange(1, 12))}
        counter = PieceCounter(pieces, b"")
        for _ in range(60):
            word = bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, 12)))
            assert counter[word] == greedy(pieces, word), (pieces, word)
    docs = spark.createDataFrame([(1, "ab  abc\nx"), (2, None), (2, ""), (None, "ab " * 4000)], "doc_id long, text string")
    got = sorted(((r.doc_id or 0, r.n_words, r.n_pieces) for r in piece_counts(docs, [b" ab", b"c", b" a"]).collect()))
    assert got == [(0, 4000, 4000), (1, 3, 4), (2, 0, 0), (2, 0, 0)]
    assert piece_counts(docs.limit(0), [b"a"]).count() == 0


def test_shards_are_contiguous_and_balanced(spark, docs, tmp_path):
    rng = random.Random(2)
    many = spark.createDataFrame([(i * 3, "é" * rng.randrange(50)) for i in range(500)], "doc_id long, text string")
    rows = sorted(assign_shards(many.repartition(7), 8).collect())
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(8)]
    assert max(sizes) - min(sizes) <= 2 * 116
    for s in range(8):
        assert [r.slot for r in rows if r.shard == s] == list(range(sum(r.shard == s for r in rows)))
    texts = {r.doc_id: r.text or "" for r in many.collect()}
    assert all(r["size"] == len(texts[r.doc_id].encode()) + 16 and r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in rows)

    write_shards(many, assign_shards(many, 8), str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert {(r.doc_id, r.shard, r.slot) for r in back.collect()} == {(r.doc_id, r.shard, r.slot) for r in rows}

    assert assign_shards(docs, 3).count() == docs.count()
    assert assign_shards(docs.limit(0), 3).count() == 0


def test_files_read_as_rows_reach_python_one_by_one(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)], pa.int64())], names=["n"])

    session = single_row_batches(spark)
    assert [r["n"] for r in session.range(0, 3, 1, 1).mapInArrow(sizes, "n long").collect()] == [1, 1, 1]
    assert [r["n"] for r in spark.range(0, 3, 1, 1).mapInArrow(sizes, "n long").collect()] == [3]


def test_a_full_cache_keeps_what_is_still_asked_for():
    encoded = []

    def encode(word):
        encoded.append(word)
        return word.encode()

    cache = Cache(encode, 4)
    for k in range(20):
        assert cache["often"] == b"often" and cache[f"once {k}"] == f"once {k}".encode()
        assert len(cache) + len(cache.older) <= 4
    assert encoded.count("often") == 1
