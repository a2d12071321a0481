"""Merging batches of the rating feed into a stored table keyed by pair.

The table is a folder of Parquet versions ``v=<n>`` and a log ``_log`` of
``(version, kind)`` rows. A merge reduces its batch to one row per pair, writes
it as a *delta* version and logs it. Every ``compact_every`` deltas, a *base*
version folds the last base and the deltas into one row per pair. Reading takes
the last base plus the deltas after it and keeps the latest row per pair.

A merge therefore costs the size of its batch, not of the table. The latest-row
rule is a maximum, so it does not matter in which order batches come, whether
rows of one day come in several batches, or whether a batch is merged again
after a failure. A merge stopped before its log entry is redone under the same
version number.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starblend.operators.feed import latest_rows

TABLE_SCHEMA = "user_id bigint, movie_id bigint, rating double, ts bigint, ingested_at timestamp"
LOG_SCHEMA = "version int, kind string"
COMPACT_EVERY = 8


def _versions(spark: SparkSession, table_dir: str) -> tuple[int, int | None, list[int]]:
    """The next free version, the last base and the deltas after it."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{table_dir}/_log")
    except AnalysisException:  # never written
        return 0, None, []
    last, base = log.agg(F.max("version"), F.max(F.when(F.col("kind") == "base", F.col("version")))).first()
    first_delta = 0 if base is None else base + 1
    return last + 1, base, list(range(first_delta, last + 1))


def _write(spark: SparkSession, table_dir: str, rows: DataFrame, version: int, kind: str) -> None:
    rows.write.mode("overwrite").parquet(f"{table_dir}/v={version}")
    spark.createDataFrame([(version, kind)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{table_dir}/_log")


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table's rows, one per pair; none for a table never written."""
    _, base, deltas = _versions(spark, table_dir)
    parts = ([] if base is None else [base]) + deltas
    if not parts:
        return spark.createDataFrame([], TABLE_SCHEMA)
    frames = [spark.read.schema(TABLE_SCHEMA).parquet(f"{table_dir}/v={v}") for v in parts]
    return frames[0] if len(frames) == 1 else latest_rows(reduce(DataFrame.unionByName, frames))


def merge(spark: SparkSession, table_dir: str, rows: DataFrame, compact_every: int = COMPACT_EVERY) -> None:
    """Merge feed rows into the table, whatever was merged before."""
    version, _, deltas = _versions(spark, table_dir)
    _write(spark, table_dir, latest_rows(rows), version, "delta")
    if len(deltas) + 1 >= compact_every:
        _write(spark, table_dir, read_table(spark, table_dir), version + 1, "base")
