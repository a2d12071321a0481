"""Reports by movie genre. Each job takes ``(spark, tables_dir)``; besides the rating
tables it reads ``movies(movie_id, title, release_year, genres)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starblend.functions import vectors as V
from starblend.operators import bank as B
from starblend.operators import feed as FD
from starblend.operators import genres as G
from starblend.plans.ensemble import load_bank, member_predictions_cte, stored_weights
from starblend.sources import tables as T


def genre_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Error and bias of the stored blended ensemble per genre, to show where its
    predictions can be trusted. Rows of movies without a genre count as 'unknown'."""
    bank = load_bank(spark, root)
    weights = stored_weights(spark, root, bank.members)
    rows = FD.usable(T.ratings(spark, root)).select("user_id", "movie_id", "rating")
    vector = F.when(V.is_complete("predictions", bank.size), F.col("predictions"))
    scored = B.score_rows(rows, bank, "left").select("movie_id", "rating", vector.alias("predictions"))
    value = F.when(F.col("predictions").isNotNull(), V.weighted_sum("predictions", weights))
    return G.error_by_genre(scored.select("movie_id", "rating", value.alias("value")), T.movies(spark, root))


def genre_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Ratings, raters, rated movies, mean rating and share of all ratings per genre
    and year, counting each user's latest rating of each movie."""
    return G.popularity(T.ratings(spark, root), T.movies(spark, root))


def top_movies_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-rated movies of each genre, for users whom no model can predict."""
    return G.top_movies(T.ratings(spark, root), T.movies(spark, root))


# -- SQL statements of the same results --------------------------------------

_GENRES_CTE = """
named AS (
  SELECT DISTINCT movie_id, title, release_year, g AS genre
  FROM (SELECT movie_id, title, release_year, lower(trim(unnest(genres))) AS g FROM movies)
  WHERE g <> ''),
latest AS (
  SELECT user_id, movie_id, arg_max(rating, (ts, ingested_at, rating)) AS rating, max(ts) AS ts
  FROM movie_ratings WHERE rating IS NOT NULL AND ts IS NOT NULL
  GROUP BY user_id, movie_id)
"""

GENRE_ACCURACY_SQL = (
    "WITH "
    + member_predictions_cte("SELECT DISTINCT user_id, movie_id FROM movie_ratings")
    + ", "
    + _GENRES_CTE
    + """,
w AS (SELECT list(coalesce(weight, 0) ORDER BY m.model_id) AS ws
      FROM (SELECT DISTINCT model_id FROM member_models) m LEFT JOIN blend_weights USING (model_id)),
err AS (
  SELECT r.movie_id, list_dot_product(v.predictions, w.ws) - r.rating AS e
  FROM movie_ratings r CROSS JOIN w LEFT JOIN vec v USING (user_id, movie_id)
  WHERE r.rating IS NOT NULL)
SELECT coalesce(genre, 'unknown') AS genre, count(*) AS n_rows, count(e) AS n_scored,
  sqrt(avg(e * e)) AS rmse, avg(e) AS bias
FROM err LEFT JOIN named USING (movie_id) GROUP BY 1
"""
)

GENRE_POPULARITY_SQL = (
    "WITH "
    + _GENRES_CTE
    + """,
dated AS (SELECT *, CAST(year(make_timestamp(ts * 1000000)) AS INT) AS year FROM latest
          WHERE ts BETWEEN -62135596800 AND 253402300799),
total AS (SELECT year, count(*) AS n FROM dated GROUP BY year)
SELECT coalesce(genre, 'unknown') AS genre, year, count(*) AS n_ratings,
  count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
  avg(rating) AS mean_rating, count(*) / any_value(total.n) AS share
FROM dated LEFT JOIN named USING (movie_id) JOIN total USING (year) GROUP BY 1, 2
"""
)

TOP_MOVIES_BY_GENRE_SQL = (
    "WITH "
    + _GENRES_CTE
    + """,
scored AS (
  SELECT movie_id, count(*) AS n_ratings,
    (sum(rating) + 10 * (SELECT avg(rating) FROM latest)) / (count(*) + 10) AS score
  FROM latest GROUP BY movie_id)
SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id) AS INT) AS place,
  movie_id, title, release_year, n_ratings, score
FROM scored JOIN named USING (movie_id) QUALIFY place <= 10
"""
)
