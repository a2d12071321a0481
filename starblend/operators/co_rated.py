"""Movies liked by the same users, for lists that need no model.

How many users like two movies is a product of the sparse table of likes with itself.
Tasks count pairs of many users at once and pass on one row per pair of movies, not one
per user and pair. The pairs of a user who likes very many movies are cut into blocks
that different tasks count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starblend.config import sized
from starblend.operators.feed import latest_per_pair

LIKED = 4.0
# Keeps chance matches between rarely liked movies from winning.
DAMPING = 10
# Movies of one user whose pairs are counted in one piece.
BLOCK = 1024
# Pairs that a task counts before it passes them on.
PAIRS = 1 << 22
# Pairs that one task adds up and ranks. They grow with the square of a heavy rater's
# likes and take few bytes when shuffled, so tasks are sized by their number.
SUMMED = 1 << 20


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the pairs of each list's first ``heads`` movies with all movies behind them."""
    for batch in batches:
        lists, heads = batch.column(0), batch.column(1).to_numpy()
        movies, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        sizes = lists.value_lengths().to_numpy()
        ends = np.repeat(np.cumsum(sizes), sizes)
        at = np.arange(len(column))
        first = np.flatnonzero(at - (ends - np.repeat(sizes, sizes)) < np.repeat(heads, sizes))
        behind = ends[first] - first - 1
        total = np.cumsum(behind)
        cuts = np.searchsorted(total, np.arange(PAIRS, total[-1] if len(total) else 0, PAIRS))
        for own, count in zip(np.split(first, cuts), np.split(behind, cuts)):
            left = np.repeat(own, count)
            right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count)
            pair, n = np.unique(column[left] * len(movies) + column[right], return_counts=True)
            a, b = np.divmod(pair, max(1, len(movies)))
            yield pa.RecordBatch.from_arrays([pa.array(movies[a]), pa.array(movies[b]), pa.array(n)], names=["a", "b", "n"])


def liked_together(likes: DataFrame, block: int = BLOCK, summed: int = SUMMED) -> DataFrame:
    """(a, b, n_both) for movies a < b that ``n_both`` users like, from distinct
    ``likes(user_id, movie_id)``."""
    # A user's list is no longer than the movies are many.
    lists = likes.groupBy("user_id").agg(F.sort_array(F.collect_list("movie_id")).alias("movies")).where(F.size("movies") > 1)
    starts = F.sequence(F.lit(0), F.size("movies") - 1, F.lit(block))
    blocks = lists.select("user_id", "movies", F.explode(starts).alias("start")).repartition("user_id", "start")
    rest = F.slice("movies", F.col("start") + 1, F.size("movies"))
    counted = blocks.select(rest.alias("movies"), F.lit(block).alias("heads")).mapInArrow(_pairs, "a long, b long, n long")
    own = F.col("n") * (F.col("n") - 1) / 2
    n_pairs = likes.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).agg(F.coalesce(F.sum(own), F.lit(0.0))).first()[0]
    tasks = max(likes.sparkSession.sparkContext.defaultParallelism, math.ceil(n_pairs / summed))
    return counted.repartition(tasks, "a", "b").groupBy("a", "b").agg(F.sum("n").alias("n_both"))


def co_rated(feed: DataFrame, k: int = 10, liked: float = LIKED, damping: int = DAMPING, block: int = BLOCK) -> DataFrame:
    """Per movie, places 1..k of the movies liked by the same users.

    A user likes a movie if the user's latest rating of it is at least ``liked``. The score
    is the share of users liking both among those liking either, with ``damping`` more
    users in the latter; ties go to the smaller id.
    """
    likes = latest_per_pair(feed).where(F.col("rating") >= liked).select("user_id", "movie_id").checkpoint()
    n_likes = likes.groupBy("movie_id").agg(F.count("*").alias("n"))
    left, right = (n_likes.select(F.col("movie_id").alias(side), F.col("n").alias(f"n_{side}")) for side in ("a", "b"))
    pairs = liked_together(likes, block).join(sized(left, 16), "a").join(sized(right, 16), "b")
    score = F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both") + damping)
    both_ways = F.array(
        *(F.struct(F.col(x).alias("movie_id"), F.col(y).alias("other_id"), "n_both", score.alias("score")) for x, y in ("ab", "ba"))
    )
    place = F.row_number().over(Window.partitionBy("movie_id").orderBy(F.desc("score"), "other_id"))
    ranked = pairs.select(F.inline(both_ways)).withColumn("place", place.cast("int")).where(F.col("place") <= k)
    return ranked.select("movie_id", "place", "other_id", "n_both", "score")
