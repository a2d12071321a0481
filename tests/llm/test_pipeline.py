"""Stages of the corpus pipeline on small tables with odd rows."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as P
from starblend.llm.quality_classifier import RuleModel, fit_rules, text_features

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
GOOD = "The old harbour town lies between two hills, and most of its people still live from fishing. " * 2


@pytest.fixture(scope="module")
def tables(spark):
    benchmark = spark.read.parquet(f"{ROOT}/benchmark.parquet").where("length(text) > 80").first().text
    # made-up credential
    rows = [(1, GOOD), (1, "#### $$$ ||| " * 40), (None, GOOD + "x"), (None, benchmark), (2, benchmark), (2, "It rained."), (3, None), (4, ""), (5, f"{GOOD} token=abcdefgh12345"), (6, GOOD), (6, GOOD)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' dropped_id", "1 score", "2 id", "3 key")
    return docs, benchmark


def kept(stage, spark, docs):
    found = stage(spark, docs, ROOT)
    assert found.columns == docs.columns
    assert stage(spark, docs.limit(0), ROOT).count() == 0
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=repr)


def test_benchmark_rows_go_one_by_one(spark, tables):
    docs, benchmark = tables
    want = sorted(((r.doc_id, r.text) for r in docs.collect() if r.text != benchmark), key=repr)
    assert kept(P.drop_contaminated, spark, docs) == want


def test_low_quality_rows_go_one_by_one(spark, tables, monkeypatch):
    symbols = (("symbol_share", ">", 0.3),)
    monkeypatch.setattr(P, "quality_model", lambda *_: RuleModel({symbols: -9.0}, 3.0))
    docs, _ = tables
    want = sorted(((r.doc_id, r.text) for r in docs.collect() if "###" not in (r.text or "")), key=repr)
    assert kept(P.keep_good_quality, spark, docs) == want


def test_one_near_duplicate_stays(spark, tables):
    docs, benchmark = tables
    left = kept(P.drop_near_duplicates, spark, docs)
    assert (1, GOOD) in left and (6, GOOD) not in left
    assert {(3, None), (4, ""), (None, GOOD + "x"), (None, benchmark)} <= set(left)


def test_credentials_are_masked_and_tokens_decode(spark, tables):
    docs, _ = tables
    left = kept(P.mask_credentials, spark, docs)
    assert len(left) == docs.count() and (5, f"{GOOD} [credential]") in left and (3, None) in left
    texts = docs.select(F.sha2(F.coalesce("text", F.lit("")), 256)).collect()
    assert sorted(r.decoded_sha256 for r in P.encode(spark, docs, ROOT).collect()) == sorted(r[0] for r in texts)


def test_labels_of_very_large_ids_count(spark):
    rows = [(2**63 - 1 - i, GOOD if i % 2 else "# $ " * 9, i % 2) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_rules(docs, docs.select("doc_id", "quality"))
    scores = {r.id: r.score for r in text_features(docs).select("id", model.score().alias("score")).collect()}
    assert all((scores[i] > 0.5) == bool(label) for i, _, label in rows)
