"""From raw documents to token ids, in five stages.

Each stage is a function of (spark, docs, tables folder) that works on all documents
the stage before it kept. Stages are written to the session's shared folder and read
again, so a lost executor costs part of one stage. All stages but the last return
the columns of ``documents``.

    quality        drops documents that learned quality rules reject
    near_duplicates  keeps one document of each group of near copies
    benchmark      drops documents with too much text from the benchmark
    credentials    masks credentials in the texts
    tokens         encodes the texts and checks that decoding restores them

Null and empty texts pass every stage that does not judge them by their content; an
empty table passes all of them. Quality and benchmark passages are judged row by row, by
id and text, so rows without an id or with a repeated one go only for what they say
themselves. Near duplicates are told by id: rows of one id stay or go together, and rows
without an id stay. Columns besides doc_id and text are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starblend.llm.byte_pairs import read_ranks, round_trip_digests
from starblend.llm.credentials import linked_spans, masked, plain_spans
from starblend.llm.decontamination import benchmark_hits, contaminated
from starblend.llm.jobs import quality_model, tokenizer_file
from starblend.llm.near_duplicates import near_duplicate_groups
from starblend.llm.quality_classifier import THRESHOLD, score_texts
from starblend.llm.storage import sized, stored
from starblend.sources.tables import read_table


# Tells rows apart by id and text, whatever either holds. No table has such a column.
ROW = "__row_of_pipeline"


def keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(ROW, F.xxhash64("doc_id", "text"))


def without(docs: DataFrame, dropped: DataFrame, key: str, name: str) -> DataFrame:
    """``docs`` less the rows whose ``key`` is in ``dropped``."""
    dropped = stored(dropped.select(F.col(key).alias(f"{ROW}_dropped")).distinct(), name)
    return docs.join(sized(dropped, 32), F.col(key) == F.col(f"{ROW}_dropped"), "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    rows = keyed(docs)
    scores = score_texts(rows, quality_model(spark, docs, sf_dir), ROW)
    return without(rows, scores.where(F.col("score") < THRESHOLD), ROW, "low-quality").drop(ROW)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without(docs, near_duplicate_groups(docs).where("not kept"), "doc_id", "near-duplicates")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    rows = keyed(docs)
    hits = benchmark_hits(rows, read_table(spark, sf_dir, "benchmark"), ROW)
    return without(rows, hits.where(contaminated()), ROW, "contaminated").drop(ROW)


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    text = F.col("text")
    spans = docs.select("*", plain_spans(text).alias("__plain")).select("*", linked_spans(text, F.col("__plain")).alias("__spans"))
    return spans.withColumn("text", masked(text, F.col("__spans"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    # Executors still hold memory of the stages before, so caches are smaller than usual.
    return round_trip_digests(docs, read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")), held=200_000)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("credentials", mask_credentials),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the token digests of what is left."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
