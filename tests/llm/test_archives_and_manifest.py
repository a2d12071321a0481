import random
from base64 import b32encode
from hashlib import sha1, sha256

import pytest
import zstandard as zstd
from pyspark.sql import functions as F

from starblend.llm import web_archives as WA
from starblend.llm.manifest import beside_path, folded, manifest, row_digest


@pytest.fixture(scope="module")
def pages(spark):
    # made-up pages: copies, an address that would break a header, a text that holds the separator
    rng = random.Random(3)
    words = ["<p>", "</p>", "menu", "home", "naïve", "\r\n\r\n", "news", "\n"]
    rows = [(i, f"http://example.org/{i}", " ".join(rng.choice(words) for _ in range(rng.randrange(300)))) for i in range(300)]
    rows += [(1000 + i, "http://example.org/copy", "the same page") for i in range(40)]
    rows += [(2000, "http://example.org/a b\r\nWARC-Type: x", WA.EMPTY_FRAME * 3), (2001, None, None), (2002, "", ""), (-5, "x", "the same page")]
    rows += [(None, "x", "the same page"), (None, "y", "no id"), (None, "z", "no id"), (2003, "r", "twice"), (2003, "r", "twice")]
    return spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 id", "'d' digest", "2 latest").repartition(5)


def test_archives_give_back_every_page(spark, pages, tmp_path):
    path = str(tmp_path / "archives")
    WA.write_archives(pages, path, archive_bytes=20_000, date="2026-01-01T00:00:00Z")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).collect()
    latest = {}
    for r in rows:
        known = latest.setdefault(r.html, r.page_id)
        latest[r.html] = r.page_id if known is None else max(known, r.page_id or known)
    want = []
    for r in rows:
        data, own = r.html.encode(), latest[r.html] == r.page_id
        want.append((r.page_id, len(data), b32encode(sha1(data).digest()).decode(), None if own else latest[r.html], data if own else None))
    found = WA.read_archives(spark, path).where("record_type <> 'warcinfo'")
    assert found.where("problem is not null").count() == 0
    ids = (WA.page_id(F.col(c)).alias(c) for c in ("record_id", "refers_to"))
    got = [(r[0], r.payload_bytes, r.payload_digest, r[1], r.payload and bytes(r.payload)) for r in found.select(*ids, "payload_bytes", "payload_digest", "payload").collect()]
    blank = [(*g[:4], g[4] or None) for g in got]
    assert sorted(blank, key=repr) == sorted(((*w[:4], w[4] or None) for w in want), key=repr)
    assert found.where("target_uri = 'http://example.org/a%20b%0D%0AWARC-Type:%20x'").count() == 1
    assert len(list((tmp_path / "archives").glob("part-*"))) > 5

    empty = str(tmp_path / "none")
    WA.write_archives(pages.limit(0), empty)
    assert WA.read_archives(spark, empty).count() == 0


def test_small_pages_can_stay_as_they_are(spark, pages, tmp_path):
    WA.write_archives(pages, str(tmp_path / "a"), least_revisited=len("the same page") + 1)
    assert WA.read_archives(spark, str(tmp_path / "a"), payloads=False).where("record_type = 'revisit'").count() == 0


def test_other_readers_understand_the_archives(spark, pages, tmp_path):
    WA.write_archives(pages, str(tmp_path / "a"))
    file = max((tmp_path / "a").glob("part-*"), key=lambda f: f.stat().st_size)
    data = file.read_bytes()
    assert int.from_bytes(data[:4], "little") == WA.DICTIONARY
    shared = zstd.ZstdCompressionDict(data[8 : 8 + int.from_bytes(data[4:8], "little")])
    text = zstd.ZstdDecompressor(dict_data=shared).stream_reader(data, read_across_frames=True).read()
    assert text.count(b"WARC/1.1\r\nWARC-Type: ") == len(list(WA.records(data)))


def test_damaged_records_are_reported():
    # deliberately corrupted records
    good = WA.page_record("2026-01-01T00:00:00Z", "urn:x-page:1", None, "u", WA.digest_of(b"page"), b"page")
    assert WA.parse_record(good).problem is None and WA.parse_record(good).payload == b"page"
    cases = {
        good.replace(b"WARC/1.1", b"HTTP/1.1"): "no WARC version",
        good.replace(b"WARC-Date", b"Date"): "header lacks warc-date",
        good.replace(b"WARC-Target-URI:", b"WARC-Target-URI"): "malformed header",
        good[:-1]: "wrong content length",
        good.replace(b"page\r\n", b"pace\r\n"): "wrong payload digest",
        good.replace(b"Length: 4", b"Length: 5"): "wrong payload length",
        b"": "no WARC version",
    }
    assert [WA.parse_record(r).problem for r in cases] == list(cases.values())
    first, second, third = (zstd.compress(good) for _ in range(3))
    found = [r.problem for r in WA.records(first + second[:30] + third)]
    assert found == [None, "damaged frame", None]
    assert [r.problem for r in WA.records(first + second[:-3])] == [None, "damaged frame"]
    compressed = zstd.compress(b"some words that stand in the dictionary")
    shared = zstd.ZstdCompressor(dict_data=zstd.ZstdCompressionDict(b"some words that stand in the dictionary"))
    assert [r.problem for r in WA.records(WA.skippable(WA.DICTIONARY, compressed) + shared.compress(good))] == [None]


def joined(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The top of a tree and the nodes beside each leaf's path, level by level."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[a : a + 8] for a in range(0, len(nodes), 8)]
        for at, run in enumerate(runs):
            for k in range(len(run)):
                for leaf in below[8 * at + k]:
                    paths[leaf].append((run[:k], run[k + 1 :]))
        below = [sum(below[a : a + 8], []) for a in range(0, len(nodes), 8)]
        nodes = [joined(*run) for run in runs]
    return nodes[0], paths


def test_manifest_equals_brute_force(spark):
    sizes = {None: 3, "": 1, "a": 8, "b": 9, "é": 64, "z": 65, "large": 4100}
    rows = [(i * 3, group) for group, n in sizes.items() for i in range(n)]
    rows += [(None, "a"), (3, "b"), (3, "b")]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame(rows, "doc_id long, lang string").repartition(6)
    frame = frame.select("*", row_digest(F.col("doc_id"), F.col("lang")).alias("digest"), F.lit(1).alias("size"), F.lit("t").alias("tree"))

    def leaf(values):
        return joined(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(((row[0] is not None, row[0] or 0), leaf(row)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([d for _, d in sorted(groups[g])]) for g in order}
    root, tops = tree([trees[g][0] for g in order])
    want = []
    for group, top in zip(order, tops):
        for (_, digest), path in zip(sorted(groups[group]), trees[group][1]):
            want.append((digest, trees[group][0], root, "".join(x for a, b in path + top for x in a + b)))

    proofs = manifest(frame)
    assert proofs.columns == [*frame.columns, "subroot", "root", "path"]
    found = proofs.select("digest", "subroot", "root", beside_path(F.col("path")), folded(F.col("digest"), F.col("path")), folded(F.lit("x"), F.col("path"))).collect()
    assert sorted(tuple(r)[:4] for r in found) == sorted(want)
    assert {r[4] for r in found} == {root} and root not in {r[5] for r in found}
    assert manifest(frame.limit(0)).count() == 0
    (alone,) = manifest(frame.where("lang = ''")).collect()
    assert alone.root == alone.subroot == alone.digest and alone.path == []
