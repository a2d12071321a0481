"""Rating predictions from plain averages, the yardstick for fitted models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starblend.config import sized


def average_predictors(old: DataFrame, new: DataFrame, shrink: float = 10.0) -> tuple[DataFrame, dict[str, Column]]:
    """Rows of ``new`` with what each average over ``old`` predicts for them.

    'mean' is the mean rating m, 'movie_mean' the movie's mean, and 'offsets' m plus a
    movie's and a user's mean distance from it, both drawn towards 0 as if ``shrink``
    more ratings had none. Without old rows nothing is predicted. Averages are partial
    aggregates, and a movie table of bounded size is broadcast, so no movie's rows
    have to meet in one task.
    """
    mean = F.lit(old.agg(F.avg("rating")).first()[0]).cast("double")
    movies = old.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    movies = movies.select(
        "movie_id",
        (F.col("s") / F.col("n")).alias("movie_mean"),
        ((F.col("s") - F.col("n") * mean) / (F.col("n") + shrink)).alias("a"),
    )
    movies = sized(movies, 64)
    rest = F.sum(F.col("rating") - mean - F.col("a")) / (F.count(F.lit(1)) + shrink)
    users = old.join(movies, "movie_id").groupBy("user_id").agg(rest.alias("b"))
    rows = new.join(movies, "movie_id", "left").join(sized(users, 64), "user_id", "left")
    offsets = mean + F.coalesce("a", F.lit(0.0)) + F.coalesce("b", F.lit(0.0))
    return rows, {"mean": mean, "movie_mean": F.col("movie_mean"), "offsets": offsets}
