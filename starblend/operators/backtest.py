"""Judging recommendations by what users liked afterwards.

Ratings are cut at a time. Lists are made from what had arrived before, and a movie in
a list is a hit if its user first rated it later, and well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starblend.config import sized
from starblend.operators.feed import row_index, usable

LIKED = 4.0


def later_liked(past: DataFrame, future: DataFrame, least: float = LIKED) -> DataFrame:
    """Pairs that known users rated at least ``least`` later and not at all before. A user
    is known by a past rating."""
    liked = future.where(F.col("rating") >= least).select("user_id", "movie_id").distinct()
    known = usable(past).select("user_id").distinct()
    return liked.join(known, "user_id", "left_semi").join(past.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")


def popular_unseen(past: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, place, movie_id): per user the k movies with the most past raters among
    those the user has no past row for, ties to the smaller movie_id.

    Movies are numbered by popularity. A user's list is the k smallest numbers missing
    among those of the movies seen, of which only the first ``k`` plus the count of seen
    ones need a look. So no user is paired with movies that are not listed.
    """
    raters = usable(past).select("user_id", "movie_id").distinct().groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    ranked = row_index(raters, [F.desc("n"), F.asc("movie_id")]).select(F.col("row_index").alias("number"), "movie_id")
    seen = past.join(sized(users, 16), "user_id", "left_semi").select("user_id", "movie_id").distinct()
    seen = seen.join(sized(ranked, 32), "movie_id").groupBy("user_id").agg(F.collect_list("number").alias("seen"))
    first = F.sequence(F.lit(0).cast("long"), F.size("seen") + F.lit(k - 1).cast("long"))
    unseen = F.slice(F.array_except(first, F.col("seen")), 1, k)
    listed = users.join(seen, "user_id", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<long>")))
    listed = listed.select("user_id", F.posexplode(unseen).alias("at", "number"))
    return listed.join(sized(ranked, 32), "number").select("user_id", (F.col("at") + 1).alias("place"), "movie_id")


def ranking_quality(lists: DataFrame, liked: DataFrame, k: int = 10) -> DataFrame:
    """One row with the mean precision, recall and discounted gain of ``lists(user_id,
    place, movie_id)`` over the users with a liked movie, and the number of these."""
    gain = 1 / F.log2(F.col("place") + 1)
    hits = lists.join(liked, ["user_id", "movie_id"]).groupBy("user_id").agg(F.count(F.lit(1)).alias("hits"), F.sum(gain).alias("gain"))
    judged = liked.groupBy("user_id").agg(F.count(F.lit(1)).alias("liked")).join(hits, "user_id", "left")
    reachable = F.aggregate(
        F.sequence(F.lit(1), F.least(F.col("liked"), F.lit(k)).cast("int")), F.lit(0.0), lambda total, place: total + 1 / F.log2(place + 1)
    )
    n_hits = F.coalesce("hits", F.lit(0))
    return judged.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg(n_hits / k).alias("precision"),
        F.avg(n_hits / F.col("liked")).alias("recall"),
        F.avg(F.coalesce("gain", F.lit(0.0)) / reachable).alias("ndcg"),
    )
