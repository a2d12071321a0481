"""Vectors for users whom stored members do not know, from their ratings alone.

A member's movie vectors stay as they are. A new user's vector is the one that fits the
user's ratings of these movies best, which is one half-step of the member's own fit. So
nobody has to wait for the next fit to get recommendations, and the vectors of all other
users do not change.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starblend.config import sized
from starblend.operators.als import half_step
from starblend.operators.tuning import Setting


def new_users(ratings: DataFrame, user_factors: DataFrame, member: int) -> DataFrame:
    """Users with a rating but without a vector of the member."""
    known = user_factors.where(F.col("model_id") == member).select("user_id")
    return ratings.where("rating is not null").select("user_id").distinct().join(known, "user_id", "left_anti")


def fold_in(ratings: DataFrame, user_factors: DataFrame, movie_factors: DataFrame, members: dict[int, Setting]) -> DataFrame:
    """(model_id, user_id, features) for each member and user who is new to it.

    ``members`` maps member numbers to their settings. A user none of whose rated movies
    has a usable vector gets none. Each member reads only the ratings of its new users.
    """

    def vectors(member: int, setting: Setting) -> DataFrame:
        rows = ratings.join(sized(new_users(ratings, user_factors, member), 16), "user_id", "left_semi")
        movies = movie_factors.where(F.col("model_id") == member).select("movie_id", "features")
        solved = half_step(rows, movies, "movie_id", "user_id", setting.rank, setting.reg_param)
        return solved.select(F.lit(member).cast("int").alias("model_id"), "user_id", "features")

    return reduce(DataFrame.unionByName, [vectors(m, s) for m, s in sorted(members.items())])
