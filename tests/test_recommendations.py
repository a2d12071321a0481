"""Jobs that recommend movies: published tables, judged lists, users folded in."""

import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from conftest import duck, sf_dir
from starblend.operators import backtest as BT
from starblend.operators import bank as B
from starblend.operators import co_rated as CR
from starblend.plans import recommendations as RC


@pytest.fixture(scope="module")
def nightly(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("nightly"))
    return out, RC.recommend_from_files(spark, sf_dir("sf0.01"), out)


def test_nightly_job_without_lines(spark, tmp_path):
    root = sf_dir("sf0.001")
    for name in ("rating_lines", "movies"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert RC.recommend_from_files(spark, str(tmp_path), str(tmp_path / "out")).count() == 0


def judged(lists, liked, k=10):
    """Mean precision, recall and discounted gain of lists by user."""
    sums = np.zeros(3)
    for user, own in liked.items():
        places = [n + 1 for n, movie in enumerate(lists.get(user, [])) if movie in own]
        best = sum(1 / math.log2(n + 1) for n in range(1, min(k, len(own)) + 1))
        sums += len(places) / k, len(places) / len(own), sum(1 / math.log2(n + 1) for n in places) / best
    return (len(liked), *(sums / len(liked) if liked else (None,) * 3))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_popular_lists_equal_brute_force(spark, scale):
    root = sf_dir(scale)
    rows = duck(root).execute("SELECT user_id, movie_id, rating, epoch_us(ingested_at) < 1388534400000000 FROM movie_ratings").fetchall()
    past = {(u, m) for u, m, _, old in rows if old}
    known = {(u, m) for u, m, r, old in rows if old and r is not None}
    raters, liked = {u for u, _ in known}, {}
    for user, movie, rating, old in rows:
        if not old and (rating or 0) >= 4 and (user, movie) not in past and user in raters:
            liked.setdefault(user, set()).add(movie)
    popular = [m for m, _ in sorted(Counter(m for _, m in known).items(), key=lambda x: (-x[1], x[0]))]
    lists = {u: [m for m in popular if (u, m) not in past][:10] for u in liked}
    got = {r.method: tuple(r)[1:] for r in RC.backtest_recommendations(spark, root).collect()}
    assert got["popular"] == pytest.approx(judged(lists, liked), rel=1e-9)
    assert got["als"][0] == len(liked) and all(0 <= x <= 1 for x in got["als"][1:])


def test_users_who_saw_all_that_is_popular(spark):
    rng = random.Random(5)
    rows = [(u, m, 3.0) for u in range(20) for m in range(30) if rng.random() < u / 19]
    past = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    users = spark.range(21).withColumnRenamed("id", "user_id")
    counts = Counter(m for _, m, _ in rows)
    popular = sorted(counts, key=lambda m: (-counts[m], m))
    want = {(u, n + 1, m) for u in range(21) for n, m in enumerate([m for m in popular if (u, m, 3.0) not in rows][:4])}
    assert {tuple(r) for r in BT.popular_unseen(past, users, 4).collect()} == want


def test_backtest_without_past(spark):
    rows = RC.backtest_recommendations(spark, sf_dir("sf0.001"), cutoff="1990-01-01 00:00:00 UTC").collect()
    assert sorted(tuple(r) for r in rows) == [("als", 0, None, None, None), ("popular", 0, None, None, None)]


def test_co_rated_tasks_grow_with_the_pairs(spark):
    likes = spark.createDataFrame([(u, m) for u in range(4) for m in range(40)], "user_id long, movie_id long")
    pairs = CR.liked_together(likes, summed=100)
    assert pairs.rdd.getNumPartitions() == 32  # 4 * 780 pairs
    assert {tuple(r) for r in pairs.collect()} == {(a, b, 4) for b in range(40) for a in range(b)}


def test_cold_start_shuffles_only_ids_by_movie(spark):
    users = spark.createDataFrame([(0, 1, [1.0])], "model_id int, user_id long, features array<float>")
    bank = B.pack_bank(users, users.withColumnRenamed("user_id", "movie_id"), [0], max_broadcast_bytes=0)
    pairs = spark.createDataFrame([(1, 1), (1, 2), (2, 1), (2, 2)], "user_id long, movie_id long")
    found = B.cold_start(pairs, bank)
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftOuter" in line]
    assert len(joins) == 2 and "user_id" in joins[0] and "movie_id" in joins[1]
    assert {tuple(r) for r in found.collect()} == {(1, 2, 0, "movie"), (2, 1, 0, "user"), (2, 2, 0, "both")}
