"""The operators applied to the tables of a corpus folder.

``documents`` has doc_id, text, source, lang and n_chars, ``benchmark`` item_id and
text, ``labels`` doc_id and quality, ``conversations`` conv_id, turn, role and text,
``pages`` page_id, url and html. Each job reads its whole table. Tokenizer files are found in the folder that the
environment variable TOKENIZER_DIR names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starblend.config import run_dir
from starblend.llm import chat
from starblend.llm.byte_pairs import read_ranks, round_trip_digests
from starblend.llm.credentials import PLAIN, linked_spans, plain_spans, spelled
from starblend.llm.decontamination import benchmark_hits, contaminated
from starblend.llm.line_rules import apply_rules
from starblend.llm.manifest import row_digest
from starblend.llm.near_duplicates import near_duplicate_groups
from starblend.llm.periodic_runs import collapse_runs
from starblend.llm.piece_counts import piece_counts
from starblend.llm.quality_classifier import THRESHOLD, RuleModel, fit_rules, score_texts
from starblend.llm.sharding import assign_shards
from starblend.llm.token_files import id_width, read_token_files, write_token_files
from starblend.llm.web_archives import page_id, read_archives, write_archives
from starblend.sources.tables import read_table

SHARDS = 40


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, by checksum, whose labels are kept for testing."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 4 == 2


def find_credentials(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts of the plain kinds, a digest of their
    positions, and the positions of all that were found."""
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = docs.select("doc_id", "text", plain_spans(F.col("text")).alias("plain"))
    found = found.select("doc_id", "plain", linked_spans(F.col("text"), F.col("plain")).alias("spans"))

    def number(kind: str) -> Column:
        return F.size(F.filter("plain", lambda s: s["rank"] == PLAIN.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, PLAIN),
        F.sha2(spelled(F.col("plain")), 256).alias("base_sha256"),
        spelled(F.col("spans")).alias("spans"),
    )


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place all documents in contiguous shards of nearly equal byte size."""
    placed = assign_shards(read_table(spark, root, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def tokenize_to_files(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and read back where each one lies."""
    with open(tokenizer or tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    path = run_dir(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, content)
    return read_token_files(spark, path, id_width(content))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group near-duplicate documents and mark the one of each group to keep."""
    found = near_duplicate_groups(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def apply_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Judge all documents by simple rules and by how much boilerplate they hold."""
    return apply_rules(read_table(spark, root, "documents")).drop("text")


def format_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations stored as one row per turn, read the result back, and
    return digests of its turns and of the text a model is trained on."""
    records = chat.records_of_turns(rows)
    texts = records.select("conv_id", chat.formatted(chat.canonical_turns(F.col("record"))).alias("formatted"))
    read = texts.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_mask(F.col("formatted")).alias("mask"))
    spelled_turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(
        "mask", lambda m: chat.unescaped(F.substring(F.col("formatted"), m["start"] + 1, m["length"]))
    )
    read = read.withColumn("learned", F.array_join(learned, ""))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(spelled_turns, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def quality_model(spark: SparkSession, docs: DataFrame, root: str) -> RuleModel:
    """Fit the quality rules on the labels that are not held out."""
    return fit_rules(docs, read_table(spark, root, "labels").where(~held_out(F.col("doc_id"))))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with quality rules learned from the labelled ones."""
    docs = read_table(spark, root, "documents")
    scores = score_texts(docs, quality_model(spark, docs, root))
    return scores.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def count_word_pieces(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Estimate every document's length in tokens by greedy word pieces."""
    vocabulary = sorted(read_ranks(ranks or tokenizer_file("byte_bpe_50k.tiktoken")))
    return piece_counts(read_table(spark, root, "documents"), vocabulary)


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Measure how much of each document stands in the benchmark."""
    hits = benchmark_hits(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )


def encode_and_decode(spark: SparkSession, root: str, ranks: str | None = None) -> DataFrame:
    """Encode all documents with byte pairs, decode them, and return digests of both."""
    return round_trip_digests(read_table(spark, root, "documents"), read_ranks(ranks or tokenizer_file("byte_bpe_50k.tiktoken")))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives, read these back, and return what each page's
    record says. Fails if a record is damaged."""
    path = run_dir(spark, "page-archives")
    write_archives(read_table(spark, root, "pages"), path)
    found = read_archives(spark, path, payloads=False)
    damaged = F.raise_error(F.concat(F.lit("damaged record: "), F.col("problem")))
    return found.where("record_type <> 'warcinfo' or problem is not null").select(
        page_id(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.when(F.col("problem").isNull(), F.col("record_type")).otherwise(damaged.cast("string")).alias("record_type"),
        page_id(F.col("refers_to")).alias("refers_to"),
    )


def document_digest(text: Column) -> Column:
    """Digest of a row of ``documents`` with ``text`` as its text."""
    return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """Collapse the periodic runs of all documents, and return each document's number of
    runs, the one with the most periods, and digests of its runs and of its new text."""
    found = collapse_runs(docs.select("doc_id", "text"))

    def before(a: Column, b: Column) -> Column:
        more = b["length"] * a["period"] - a["length"] * b["period"]
        return F.coalesce(*(F.nullif(F.signum(x), F.lit(0.0)) for x in (more, a["start"] - b["start"], a["period"] - b["period"])), F.lit(0.0)).cast("int")

    best = F.get(F.array_sort("runs", before), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"), lines.alias("lines"), "text").select(
        "doc_id",
        "n_runs",
        "best.*",
        F.floor(F.expr("1000 * best.length div best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("collapsed_sha256"),
    )
