"""Ratings by movie genre.

A genre list is free text: capitals, padding, order and repeats in it do not matter,
and null or blank entries do not count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starblend.config import sized
from starblend.operators.feed import latest_per_pair

UNKNOWN = "unknown"


def genre_names(genres: str) -> Column:
    """The distinct clean genres of a list; empty for a null list."""
    clean = F.transform(genres, lambda g: F.lower(F.regexp_replace(g, r"(?U)^\s+|\s+$", "")))
    return F.coalesce(F.array_distinct(F.filter(clean, lambda g: g != "")), F.array().cast("array<string>"))


def per_genre(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Each row once for each ``genre`` of its movie, 'unknown' if it has none."""
    named = movies.select("movie_id", genre_names("genres").alias("genres")).where(F.size("genres") > 0)
    genres = F.coalesce("genres", F.array(F.lit(UNKNOWN)))
    return rows.join(sized(named, 256), "movie_id", "left").select(*rows.columns, F.explode(genres).alias("genre"))


def error_by_genre(scored: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows, scored rows, RMSE and bias per genre of rows with ``rating`` and a
    ``value``, which is null where nothing was predicted.

    Sums are taken per movie first, so only one row per movie is repeated for its genres.
    """
    err = F.col("value") - F.col("rating")
    per_movie = scored.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.count(err).alias("c"), F.sum(err * err).alias("s"), F.sum(err).alias("e")
    )
    scored_rows = F.sum("c")
    return per_genre(per_movie, movies).groupBy("genre").agg(
        F.sum("n").alias("n_rows"),
        scored_rows.alias("n_scored"),
        F.when(scored_rows > 0, F.sqrt(F.sum("s") / scored_rows)).alias("rmse"),
        F.when(scored_rows > 0, F.sum("e") / scored_rows).alias("bias"),
    )


def popularity(feed: DataFrame, movies: DataFrame) -> DataFrame:
    """Latest ratings per genre and UTC calendar year (1 to 9999) of their time."""
    # Seconds at the start of the years 1 and 10000.
    in_range = F.col("ts").between(-62_135_596_800, 253_402_300_799)
    # Days since 1970 and a date, so that the session's time zone plays no part.
    day = F.expr("date_add(DATE'1970-01-01', CAST((ts - pmod(ts, 86400)) div 86400 AS INT))")
    rows = latest_per_pair(feed).where(in_range).select("user_id", "movie_id", "rating", F.year(day).alias("year"))
    per_movie = rows.groupBy("year", "movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s"))
    sums = (
        per_genre(per_movie, movies)
        .groupBy("genre", "year")
        .agg(F.sum("n").alias("n_ratings"), F.count(F.lit(1)).alias("n_movies"), F.sum("s").alias("s"))
    )
    # Distinct users by two plain aggregates: the first leaves one row per user, year and genre.
    users = (
        per_genre(rows.select("user_id", "movie_id", "year"), movies)
        .select("user_id", "year", "genre")
        .distinct()
        .groupBy("genre", "year")
        .agg(F.count(F.lit(1)).alias("n_users"))
    )
    totals = per_movie.groupBy("year").agg(F.sum("n").alias("total"))
    return (
        sums.join(users, ["genre", "year"])
        .join(totals, "year")
        .select(
            "genre",
            "year",
            "n_ratings",
            "n_users",
            "n_movies",
            (F.col("s") / F.col("n_ratings")).alias("mean_rating"),
            (F.col("n_ratings") / F.col("total")).alias("share"),
        )
    )


def top_movies(feed: DataFrame, movies: DataFrame, k: int = 10, prior: float = 10.0) -> DataFrame:
    """The k movies of each genre with the highest mean latest rating, drawn towards
    the mean of all ratings as if ``prior`` more ratings had that value."""
    per_movie = latest_per_pair(feed).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("s")
    )
    mean = per_movie.agg(F.sum("s") / F.sum("n_ratings")).scalar()
    score = (F.col("s") + prior * mean) / (F.col("n_ratings") + prior)
    listed = movies.select("movie_id", "title", "release_year", F.explode(genre_names("genres")).alias("genre"))
    ranked = per_movie.withColumn("score", score).join(listed, "movie_id")
    best_first = Window.partitionBy("genre").orderBy(F.desc("score"), "movie_id")
    # A filter on a row number keeps k rows per genre in each task before the shuffle.
    return (
        ranked.withColumn("place", F.row_number().over(best_first))
        .where(F.col("place") <= k)
        .select("genre", "place", "movie_id", "title", "release_year", "n_ratings", "score")
    )
