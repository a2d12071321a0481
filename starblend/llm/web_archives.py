"""Web pages in compressed WARC archives: writing them from a table, and reading them.

An archive is a file of Zstandard frames, one for each record, so that any record can
be read by itself. Pages are alike, which helps only if the frames share a dictionary;
it stands in the first frame, which readers that do not know it skip. Pages with equal
content are stored once: one record is the response, and the others revisit it.

Spark's text writer makes the files, one row being one archive, and the line separator
an empty frame that readers skip. So archives can be written to any file system that
Spark writes to, and a repeated task replaces its files.
"""

from __future__ import annotations

import re
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from typing import NamedTuple

import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starblend.llm.storage import sized, stored

# Numbers that start a frame; frames of the numbers from SKIPPED on, 16 in all, hold no record.
FRAME, SKIPPED, DICTIONARY = 0xFD2FB528, 0x184D2A50, 0x184D2A5D
EMPTY_FRAME = "P*M\x18\0\0\0\0"

# An archive is closed when it has this many bytes. Readers take one into memory whole.
ARCHIVE_BYTES = 32 << 20
# The dictionary is made from the beginnings of so many pages.
SAMPLE_PAGES = 500
SAMPLE_CHARACTERS = 16_384
DICTIONARY_BYTES = 32_768

VERSION = b"WARC/1.1"
VERSIONS = (b"WARC/1.0", VERSION)
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")
RECORD_ID = "urn:x-page:"


class Record(NamedTuple):
    """One record. ``payload`` is null where the record only refers to it, and
    ``problem`` says what is wrong with a record that is not as it should be."""

    record_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    payload_digest: str | None = None
    payload_bytes: int | None = None
    payload: bytes | None = None
    problem: str | None = None


RECORD_SCHEMA = pa.schema(
    [(name, pa.string()) for name in Record._fields[:5]]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary()), ("problem", pa.string())]
)
RECORD_COLUMNS = (
    "record_type string, record_id string, refers_to string, target_uri string, payload_digest string, "
    "payload_bytes long, payload binary, problem string"
)


def digest_of(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def spelled(kind: str, date: str, fields: list[tuple[str, str | None]], block: bytes) -> bytes:
    """A record's bytes; fields without a value are left out."""
    fields = [("WARC-Type", kind), ("WARC-Date", date), *fields, ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return b"%s\r\n%s\r\n%s\r\n\r\n" % (VERSION, head.encode(), block)


def page_record(date: str, own: str, original: str | None, url: str | None, digest: str, payload: bytes) -> bytes:
    """A response with ``payload``, or if there is an ``original`` record, a revisit
    that has only the headers of the response."""
    # White space and control characters would end a header field.
    uri = own if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    answer = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = [
        ("WARC-Record-ID", f"<{own}>"),
        ("WARC-Refers-To", original and f"<{original}>"),
        ("WARC-Profile", original and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ("WARC-Target-URI", uri),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    return spelled("revisit" if original else "response", date, fields, answer if original else answer + payload)


def parse_record(data: bytes) -> Record:
    """Read one record and check its header, its lengths and its payload's digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    pairs = [line.decode(errors="replace").partition(":") for line in lines]
    fields = {name.strip().lower(): value.strip() for name, _, value in pairs}
    length = fields.get("content-length", "")
    digest = fields.get("warc-payload-digest", "")
    found = Record(
        fields.get("warc-type"),
        fields.get("warc-record-id", "").strip("<>") or None,
        fields.get("warc-refers-to", "").strip("<>") or None,
        fields.get("warc-target-uri"),
        digest.removeprefix("sha1:") or None,
    )
    missing = [name for name in REQUIRED if not fields.get(name)]
    if version not in VERSIONS:
        return found._replace(problem="no WARC version")
    if missing or not all(colon for _, colon, _ in pairs):
        return found._replace(problem=f"header lacks {missing[0]}" if missing else "malformed header")
    if not re.fullmatch("[0-9]+", length) or int(length) != len(rest) - 4 or not rest.endswith(b"\r\n\r\n"):
        return found._replace(problem="wrong content length")

    payload, full = rest[:-4], len(rest) - 4
    if fields.get("content-type", "").startswith("application/http"):
        answer, _, payload = payload.partition(b"\r\n\r\n")
        stated = re.search(rb"(?im)^content-length: *([0-9]+)\r?$", answer)
        full = int(stated[1]) if stated else len(payload)
    if found.record_type == "revisit":
        return found._replace(payload_bytes=full)
    found = found._replace(payload_bytes=len(payload), payload=payload)
    if full != len(payload):
        return found._replace(problem="wrong payload length")
    if digest.startswith("sha1:") and digest_of(payload) != found.payload_digest:
        return found._replace(problem="wrong payload digest")
    return found


def skippable(number: int, content: bytes) -> bytes:
    return number.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content


def records(archive: bytes) -> Iterator[Record]:
    """The records of an archive, decoding one frame at a time. Where a frame is
    damaged, a record with a problem stands for it, and reading goes on at the next."""
    at, reader = 0, zstd.ZstdDecompressor()
    while at < len(archive):
        number = int.from_bytes(archive[at : at + 4], "little")
        if number & ~15 == SKIPPED:
            start, at = at + 8, at + 8 + int.from_bytes(archive[at + 4 : at + 8], "little")
            if number == DICTIONARY and start == 8:
                content = archive[start:at]
                if content[:4] == FRAME.to_bytes(4, "little"):
                    content = zstd.ZstdDecompressor().decompressobj().decompress(content)
                reader = zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(content))
            continue
        frame, pieces, end, step = reader.decompressobj(), [], at, 4096
        try:
            while not frame.eof and end < len(archive):
                pieces.append(frame.decompress(archive[end : end + step]))
                end, step = min(end + step, len(archive)), 2 * step
            damaged = not frame.eof
        except zstd.ZstdError:
            damaged = True
        if damaged:
            yield Record(problem="damaged frame")
            at = archive.find(FRAME.to_bytes(4, "little"), at + 4)
            if at < 0:
                return
        else:
            at = end - len(frame.unused_data)
            yield parse_record(b"".join(pieces))


def train_dictionary(samples: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """A dictionary for texts like ``samples``, or nothing if they are too few."""
    try:
        return zstd.train_dictionary(size, samples, k=256, d=8).as_bytes()
    except zstd.ZstdError:
        return b""


def _archives(dictionary: bytes, date: str, archive_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstd.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstd.ZstdCompressor(level=3, dict_data=shared, write_checksum=True).compress
        about = spelled("warcinfo", date, [("WARC-Record-ID", f"<{RECORD_ID}about>"), ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n")
        head = (skippable(DICTIONARY, dictionary) if dictionary else b"") + compress(about)

        def closed(frames: list[bytes]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([head + b"".join(frames)], pa.binary())], names=["value"])

        frames, size = [], 0
        for batch in batches:
            for own, original, url, digest, payload in zip(*batch.columns):
                digest = b32encode(bytes.fromhex(digest.as_py())).decode()
                frames.append(compress(page_record(date, own.as_py(), original.as_py(), url.as_py(), digest, payload.as_py())))
                size += len(frames[-1])
                if size >= archive_bytes:
                    yield closed(frames)
                    frames, size = [], 0
        if frames:
            yield closed(frames)

    return run


def record_id(page_id: Column) -> Column:
    return F.concat(F.lit(RECORD_ID), F.coalesce(page_id.cast("string"), F.lit("none")))


def page_id(record: Column) -> Column:
    """The page's id in a record id that ``record_id`` made; null for any other."""
    return F.nullif(F.regexp_extract(record, f"^{RECORD_ID}(-?[0-9]+)$", 1), F.lit("")).cast("long")


def write_archives(
    pages: DataFrame,
    path: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    least_revisited: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
    date: str | None = None,
) -> None:
    """Write one record per page to archives in the new folder ``path``.

    Of pages with equal content of at least ``least_revisited`` bytes, the one with the
    largest id is stored and the others refer to it. If several rows have that id, each
    of them is stored; a page without an id is stored only if its equals have none
    either. A null page is an empty one. Ids are 64-bit integers. Other columns are not
    read. ``date`` is the time of all records, by default that of the call.
    """
    html = F.encode(F.coalesce(html_column, F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"), html.alias("html"))
    rows = rows.withColumn("digest", F.sha1("html"))
    latest = (
        rows.where(F.octet_length("html") >= least_revisited)
        .groupBy(F.col("digest").alias("equal"))
        .agg(F.max("id").alias("latest"), F.count("*").alias("n"))
        .where("n > 1 and latest is not null")
    )
    # Only content that occurs twice is looked up, and unless that is very much, the pages stay where they are.
    latest = sized(stored(latest.drop("n"), "equal-pages"), 80)
    original = F.when(~F.col("id").eqNullSafe(F.col("latest")), record_id(F.col("latest")))
    marked = rows.join(latest, F.col("digest") == F.col("equal"), "left").select(
        record_id(F.col("id")).alias("own"), F.when(F.col("latest").isNotNull(), original).alias("original"), "url", "digest", "html"
    )

    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    samples = pages.select(F.substring(html_column, 1, SAMPLE_CHARACTERS)).where(F.col(html_column).isNotNull()).limit(SAMPLE_PAGES)
    dictionary = train_dictionary([row[0].encode() for row in samples.collect()])
    archives = marked.mapInArrow(_archives(dictionary, date, archive_bytes), "value binary").select(F.col("value").cast("string"))
    archives.write.option("maxRecordsPerFile", 1).option("lineSep", EMPTY_FRAME).option("compression", "none").text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in a folder, with the columns of ``Record``.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, also for a
    revisit, which has none itself. Without ``payloads``, that column is null. Damaged
    records are returned with their ``problem``. An archive of other origin can be read
    too, if it has less than 2 GB.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                found, size = [], 0
                for record in records(content.as_py()):
                    found.append(record if payloads else record._replace(payload=None))
                    size += len(record.payload or b"") if payloads else 1000
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), RECORD_SCHEMA)], schema=RECORD_SCHEMA)
                        found, size = [], 0
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), RECORD_SCHEMA)], schema=RECORD_SCHEMA)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").load(path).where("length > 0")
    return files.select("content").mapInArrow(run, RECORD_COLUMNS)
