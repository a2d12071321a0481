"""A quality classifier made of a few weighted rules.

Small decision trees are grown on statistics of labelled texts. Each path from a
tree's root to a node is a rule, a conjunction of thresholds. A logistic regression
with an absolute-value penalty then weighs all rules, and most weights become zero.
What remains is one Spark column expression over the statistics, which can be read,
and scores any number of documents in the scan that reads them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starblend.llm.statistics import counts
from starblend.llm.storage import stored
from starblend.llm.text import blocks

FEATURES = [
    "words",
    "word_length",
    "symbol_share",
    "upper_share",
    "digit_share",
    "distinct_share",
    "repeat_share",
    "dup_line_share",
]

# Labelled texts used for fitting at most, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
THRESHOLD = 0.7

# One condition of a rule: feature, "<=" or ">", threshold.
Rule = tuple[tuple[str, str, float], ...]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            n = counts(block)
            words, chars, lines = (np.maximum(n[c], 1) for c in ("n_words", "word_chars", "n_lines"))
            columns = [
                n["n_words"],
                n["word_chars"] / words,
                n["n_symbols"] / chars,
                n["n_upper"] / chars,
                n["n_digits"] / chars,
                n["n_distinct_words"] / words,
                n["n_repeat_words"] / words,
                n["n_dup_lines"] / lines,
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[block.rows], *(pa.array(c, pa.float64()) for c in columns)], names=["id", *FEATURES]
            )


def text_features(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, the features); a null or empty text has zeros."""
    source = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    return source.mapInArrow(_features, "id long, " + ", ".join(f"{c} double" for c in FEATURES))


def tree_paths(description: str) -> set[Rule]:
    """All paths from the root of the trees that Spark describes, each in a
    canonical form: per feature and direction only the tightest threshold."""
    rules: set[Rule] = set()
    path: list[tuple[int, tuple[str, str, float]]] = []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not found:
            continue
        depth = len(found[1])
        path = [step for step in path if step[0] < depth]
        path.append((depth, (FEATURES[int(found[2])], found[3], float(found[4]))))
        tightest: dict[tuple[str, str], float] = {}
        for _, (feature, side, value) in path:
            keep = min if side == "<=" else max
            tightest[feature, side] = keep(value, tightest.get((feature, side), value))
        rules.add(tuple(sorted((*key, value) for key, value in tightest.items())))
    return rules


def holds(rule: Rule) -> Column:
    return reduce(and_, (F.col(f) <= v if side == "<=" else F.col(f) > v for f, side, v in rule))


class RuleModel:
    """Weighted rules and an intercept; ``score`` is the chance of a good text."""

    def __init__(self, weights: dict[Rule, float], intercept: float) -> None:
        self.weights, self.intercept = weights, intercept

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(holds(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))

    def __str__(self) -> str:
        rows = [f"{w:+.3f}  " + " and ".join(f"{f} {s} {v:g}" for f, s, v in r) for r, w in self.weights.items()]
        return "\n".join([f"{self.intercept:+.3f}", *sorted(rows)])


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    training_rows: int = TRAINING_ROWS,
    trees: int = 12,
    depth: int = 3,
    penalty: float = 0.001,
) -> RuleModel:
    """Fit on the documents that ``labels`` marks with 1 (good) or 0.

    At most ``training_rows`` labels are used, the same ones in every run; that
    bounds the fit whatever the corpus. Rows with another label or no id are left
    out. Without labels of both kinds there is no rule, and every text gets the
    share of good labels, counted with one good label more.
    """
    labels = (
        labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
        .select(F.col(id_column).cast("long").alias("label_id"), F.col(label_column).cast("double").alias("label"))
        .orderBy(F.xxhash64("label_id"), "label_id", "label")
        .limit(training_rows)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    labelled = texts.join(F.broadcast(labels), F.col("id") == F.col("label_id")).select("id", "text", "label")
    # The fit needs no ids, so each text goes by its label.
    rows = text_features(labelled.select(F.col("label").cast("long").alias("doc_id"), "text"))
    rows = stored(rows.withColumn("label", F.col("id").cast("double")), "labelled-statistics")
    n, good = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < good < n:
        share = (good + 1) / (n + 1)
        return RuleModel({}, 50.0 if share == 1 else math.log(share / (1 - share)))

    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=17).fit(vectors)
    rules = sorted(tree_paths(forest.toDebugString))
    if not rules:
        return RuleModel({}, math.log(good / (n - good)))
    hits = rows.select("label", *(holds(rule).cast("double").alias(f"r{k}") for k, rule in enumerate(rules)))
    hits = VectorAssembler(inputCols=[f"r{k}" for k in range(len(rules))], outputCol="features").transform(hits)
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100).fit(hits)
    weights = {rule: float(w) for rule, w in zip(rules, fitted.coefficients) if w}
    return RuleModel(weights, float(fitted.intercept))


def score_texts(docs: DataFrame, model: RuleModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text: (id, score). Null and empty texts are scored by their zero
    statistics; ids may be null or repeated, and each row gives one row."""
    return text_features(docs, id_column, text_column).select(F.col("id").alias(id_column), model.score().alias("score"))
