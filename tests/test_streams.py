"""Streaming jobs: final tables against SQL, and restarts without loss or doubling."""

import datetime
import os
import time

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from starblend.operators import upsert as U


def _landing(spark, tmp_path, root, parts=3):
    """Split the feed by arrival time into several files of one landing folder."""
    src = str(tmp_path / "landing" / "movie_ratings.parquet")
    feed = spark.read.parquet(f"{root}/movie_ratings.parquet")
    lo, hi = feed.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    step = (hi - lo) / parts
    for p in range(parts):
        start, stop = lo + step * p, lo + step * (p + 1)
        part = feed.where((F.col("ingested_at") >= start) & ((F.col("ingested_at") < stop) | F.lit(p == parts - 1)))
        part.coalesce(1).write.mode("append").parquet(src)
    return str(tmp_path / "landing")


def test_upsert_batch_twice_changes_nothing(spark, tmp_path):
    feed = spark.read.parquet(f"{sf_dir('odd')}/movie_ratings.parquet").withColumn("day", F.to_date("ingested_at"))
    table = str(tmp_path / "table")
    first_day = feed.where(F.col("day") == feed.agg(F.min("day")).first()[0])
    U.merge(spark, table, first_day)
    before = U.read_table(spark, table).collect()
    assert before
    U.merge(spark, table, first_day)
    assert sorted(U.read_table(spark, table).collect()) == sorted(before)


def _day(text):
    return datetime.datetime.fromisoformat(text + "+00:00")


FEED = "user_id bigint, movie_id bigint, rating double, ts bigint, ingested_at timestamp"


def test_upsert_keeps_rows_that_land_later_on_a_merged_day(spark, tmp_path):
    table = str(tmp_path / "table")
    U.merge(spark, table, spark.createDataFrame([(1, 1, 3.0, 10, _day("2014-01-05T08:00"))], FEED))
    U.merge(spark, table, spark.createDataFrame([(2, 1, 4.0, 20, _day("2014-01-05T20:00"))], FEED))
    assert {r.user_id for r in U.read_table(spark, table).collect()} == {1, 2}
