"""Jobs over the rating feed: quality checks, samples, snapshots, profiles,
splits and the tuning grid. Each takes ``(spark, tables_dir)``.

The SQL constants state the same results in plain SQL over the tables; the
test suite runs them on DuckDB as an oracle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starblend.config import run_dir, shared_dir
from starblend.operators import feed as FD
from starblend.operators import history as H
from starblend.operators import splits as SP
from starblend.sources import tables as T

DEFAULT_AS_OF = "2013-01-01 00:00:00"


def invalid_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine unusable feed rows with the first rule each breaks: the rows
    are written to a quarantine table and returned as read back."""
    out = run_dir(spark, "rating_quarantine")
    FD.invalid_rows(T.ratings(spark, root)).write.mode("error").parquet(out)
    return spark.read.parquet(out)


def sample_by_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """The small development sample chosen by timestamp."""
    return FD.sample_by_timestamp(T.ratings(spark, root))


def ratings_as_of(spark: SparkSession, root: str, cutoff: str = DEFAULT_AS_OF) -> DataFrame:
    """Latest rating per pair among rows that had arrived before ``cutoff`` (UTC)."""
    from datetime import datetime, timezone

    at = datetime.fromisoformat(cutoff)
    at = at.replace(tzinfo=timezone.utc) if at.tzinfo is None else at
    micros = int(at.timestamp()) * 1_000_000 + at.microsecond
    ts = F.timestamp_micros(F.lit(micros))
    return FD.as_of(T.ratings(spark, root), ts)


def repeated_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs occurring more than once, separating replays from re-ratings."""
    return FD.repeated_pairs(T.ratings(spark, root))


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Rows per rating value and whether it lies on the half-star scale."""
    return FD.rating_histogram(T.ratings(spark, root))


def late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows that arrived more than a day after they were given."""
    return FD.late_rows(T.ratings(spark, root))


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the feed."""
    return FD.profile(T.ratings(spark, root))


def movie_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per movie counts, raters, mean and share of all rows."""
    return FD.movie_stats(T.ratings(spark, root))


def user_activity_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per user counts, movies, mean and rating-time span."""
    return FD.user_stats(T.ratings(spark, root))


def approx_distinct_raters(spark: SparkSession, root: str) -> DataFrame:
    """Sketched distinct raters per movie, exact for small movies."""
    return FD.approx_distinct_raters(T.ratings(spark, root))


def approx_rating_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of each movie's ratings."""
    return FD.approx_rating_quantiles(T.ratings(spark, root))


def rating_history_features(spark: SparkSession, root: str) -> DataFrame:
    """Number and mean of the user's and the movie's ratings that had arrived before each
    rating was made, as training features that do not leak the future."""
    shared_dir(spark)  # the sorted rows are checkpointed there
    return H.rating_history(T.ratings(spark, root))


def row_index(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows numbered gaplessly in arrival order."""
    shared_dir(spark)  # the sorted rows are checkpointed there
    order = [
        F.asc_nulls_first(c) for c in ("ingested_at", "user_id", "movie_id", "ts", "rating")
    ]
    return FD.row_index(T.ratings(spark, root), order)


def weighted_split(spark: SparkSession, root: str, weights=SP.FIVE_WAYS, seed: int = 42) -> DataFrame:
    """Usable rows assigned to the test set (0) or a fold, repeatably."""
    return SP.assign_splits(T.ratings(spark, root), weights, seed)


def training_sets(spark: SparkSession, root: str, weights=SP.FIVE_WAYS, seed: int = 42) -> DataFrame:
    """The fold training sets and the full training set, tagged."""
    rows = SP.assign_splits(T.ratings(spark, root), weights, seed)
    return SP.training_sets(rows, len(weights) - 1)


def param_grid(spark: SparkSession, root: str, ranks=None, reg_params=None, max_iters=None) -> DataFrame:
    """Numbered tuning grid; lists default to the values of the stored grid."""

    def values(column: str, given) -> Column:
        return F.collect_set(column) if given is None else F.array(*map(F.lit, given))

    return SP.param_grid(
        T.als_grid(spark, root).agg(
            values("rank", ranks).alias("ranks"),
            values("reg_param", reg_params).alias("reg_params"),
            values("max_iter", max_iters).alias("max_iters"),
        )
    )


# -- SQL statements of the same results --------------------------------------

INVALID_RATINGS_SQL = """
SELECT * FROM (
  SELECT user_id, movie_id, rating, ts, ingested_at,
    CASE WHEN rating IS NULL THEN 'null_rating'
         WHEN ts IS NULL THEN 'null_ts'
         WHEN NOT (rating BETWEEN 0.5 AND 5) THEN 'rating_range'
         WHEN rating * 2 <> floor(rating * 2) THEN 'rating_grid' END AS reason
  FROM movie_ratings) WHERE reason IS NOT NULL
"""

SAMPLE_BY_TIMESTAMP_SQL = """
SELECT * FROM movie_ratings
WHERE ts IS NOT NULL AND ((ts - ((ts % 47) + 47) % 47) // 47 % 10000 + 10000) % 10000 < 1
"""

RATINGS_AS_OF_SQL = """
SELECT user_id, movie_id, arg_max(rating, (ts, ingested_at, rating)) AS rating, max(ts) AS ts
FROM movie_ratings
WHERE ingested_at < TIMESTAMPTZ '2013-01-01 00:00:00+00' AND rating IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id, movie_id
"""

REPEATED_PAIRS_SQL = """
SELECT user_id, movie_id, count(*) AS n_rows,
  count(DISTINCT (user_id, movie_id, rating, ts, ingested_at)) AS n_distinct_rows,
  count(DISTINCT rating) AS n_values, min(ts) AS first_ts, max(ts) AS last_ts
FROM movie_ratings GROUP BY user_id, movie_id HAVING count(*) >= 2
"""

RATING_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n_rows,
  CASE WHEN rating IS NULL THEN NULL
       ELSE rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2) END AS on_grid
FROM movie_ratings GROUP BY rating
"""

LATE_ROWS_SQL = """
SELECT * FROM (
  SELECT user_id, movie_id, rating, ts, ingested_at,
         CAST(floor(epoch_us(ingested_at) / 1000000) AS BIGINT) - ts AS lag_seconds
  FROM movie_ratings WHERE ts IS NOT NULL) WHERE lag_seconds > 86400
"""

DATASET_PROFILE_SQL = """
SELECT count(*) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM movie_ratings)) AS n_distinct_rows,
  count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
  (SELECT count(*) FROM (SELECT DISTINCT user_id, movie_id FROM movie_ratings)) AS n_pairs,
  count(*) - count(rating) AS n_null_rating, count(*) - count(ts) AS n_null_ts,
  avg(rating) AS mean_rating, stddev_samp(rating) AS stddev_rating,
  min(ts) AS min_ts, max(ts) AS max_ts
FROM movie_ratings
"""

MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_raters,
  avg(rating) AS mean_rating, count(*) / (SELECT count(*) FROM movie_ratings) AS share
FROM movie_ratings GROUP BY movie_id
"""

USER_ACTIVITY_STATS_SQL = """
SELECT user_id, count(*) AS n_rows, count(DISTINCT movie_id) AS n_movies,
  avg(rating) AS mean_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM movie_ratings GROUP BY user_id
"""

PARAM_GRID_SQL = """
SELECT CAST(param_id AS INT) AS param_id, CAST(rank AS INT) AS rank, reg_param,
       CAST(max_iter AS INT) AS max_iter FROM als_grid
"""

RATING_HISTORY_FEATURES_SQL = """
WITH r AS (SELECT DISTINCT * FROM movie_ratings WHERE rating IS NOT NULL),
u AS (
  SELECT q.user_id, q.ts, count(h.rating) AS user_n, avg(h.rating) AS user_mean
  FROM (SELECT DISTINCT user_id, ts FROM r WHERE ts IS NOT NULL) q
  LEFT JOIN r h ON h.user_id = q.user_id AND epoch(h.ingested_at) < q.ts GROUP BY ALL),
m AS (
  SELECT q.movie_id, q.ts, count(h.rating) AS movie_n, avg(h.rating) AS movie_mean
  FROM (SELECT DISTINCT movie_id, ts FROM r WHERE ts IS NOT NULL) q
  LEFT JOIN r h ON h.movie_id = q.movie_id AND epoch(h.ingested_at) < q.ts GROUP BY ALL)
SELECT user_id, movie_id, rating, ts, ingested_at, user_n, user_mean, movie_n, movie_mean
FROM r JOIN u USING (user_id, ts) JOIN m USING (movie_id, ts)
"""
