"""Jobs that bring recommendations to users and judge them. Each takes
``(spark, tables_dir)``; those that write do so under the session's shared folder, or in
the folder given."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starblend.config import run_dir, shared_dir
from starblend.operators import als as A
from starblend.operators import backtest as BT
from starblend.operators import co_rated as CR
from starblend.operators import feed as FD
from starblend.operators import fold_in as FI
from starblend.operators import recommend as R
from starblend.operators import tuning as TU
from starblend.plans.landing import ACCEPTED_SCHEMA, ingest_to
from starblend.plans.training import CUTOFF, SEED, TRAIN_ALS_SETTING
from starblend.sources import storage
from starblend.sources import tables as T

RECOMMENDATIONS = "user_id bigint, place int, movie_id bigint, score double"


def _fresh(out: str, name: str) -> str:
    """A folder in ``out`` that no other run writes to."""
    return f"{out}/{name}-{uuid.uuid4().hex[:12]}"


def _fitted(rows: DataFrame, model_dir: str | None = None) -> tuple[DataFrame, DataFrame] | None:
    """User and movie vectors of a model fitted to the rows, saved first if a folder is
    given; none without rows."""
    if rows.isEmpty():
        return None
    s = TRAIN_ALS_SETTING
    model = A.fit_als(rows, s.rank, s.reg_param, s.max_iter, SEED)
    if model_dir:
        model.write().save(model_dir)
    return A.model_factors(model)


def recommend_from_files(spark: SparkSession, root: str, out: str | None = None, k: int = 10) -> DataFrame:
    """The nightly job: load landed rating files, fit a model to each user's latest
    ratings and publish k titled recommendations per user.

    Everything goes to ``out``: ``ratings`` and ``quarantine`` are renewed file by file,
    each run adds a model, and ``recommendations`` is published in one step, so that
    readers (``storage.read_published``) see the last complete run.
    """
    out = out or run_dir(spark, "nightly")
    ratings_dir, _ = ingest_to(spark, root, out)
    accepted = spark.read.schema(ACCEPTED_SCHEMA).parquet(ratings_dir).select(
        F.col("user_id").cast("long"), F.col("movie_id").cast("long"), "rating", "ts", F.lit(None).cast("timestamp").alias("ingested_at")
    )
    vectors = _fitted(FD.latest_per_pair(accepted), _fresh(out, "model"))
    best = R.top_k(accepted, *vectors, k) if vectors else spark.createDataFrame([], RECOMMENDATIONS)
    titles = T.movies(spark, root).select("movie_id", "title", "release_year")
    titled = best.join(titles, "movie_id", "left").select("user_id", "place", "movie_id", "title", "release_year", "score")
    return storage.publish(titled, f"{out}/recommendations")


def backtest_recommendations(spark: SparkSession, root: str, cutoff: str = CUTOFF, k: int = 10) -> DataFrame:
    """Recommend from ratings that arrived before ``cutoff`` and measure how many of the
    movies users later liked were listed: by a fitted model, and by simply listing what
    is popular, which a model must beat to be worth its cost."""
    feed, old = T.ratings(spark, root), F.col("ingested_at") < F.lit(cutoff).cast("timestamp")
    past, future = feed.where(old), feed.where(~old)
    liked = BT.later_liked(past, future).persist()
    try:
        # Only users with a liked movie are judged, so only they need a list.
        judged = liked.select("user_id").distinct()
        lists = {"als": spark.createDataFrame([], RECOMMENDATIONS), "popular": BT.popular_unseen(past, judged, k)}
        vectors = _fitted(FD.usable(past))
        if vectors:
            users, movies = vectors
            lists["als"] = R.top_k(past, users.join(judged, "user_id", "left_semi"), movies, k)
        rows = [(method, *BT.ranking_quality(found, liked, k).first()) for method, found in lists.items()]
    finally:
        liked.unpersist()
    return spark.createDataFrame(rows, "method string, n_users bigint, precision double, recall double, ndcg double")


def fold_in_new_users(spark: SparkSession, root: str, out: str | None = None, k: int = 10) -> DataFrame:
    """Give users whom a stored member lacks vectors from their ratings, store these with
    the ensemble, and publish k movies for each such user, scored by the blended ensemble.

    Each run adds a complete bank of old and new vectors to ``out``, which later jobs can
    load, and ``out/recommendations`` is published in one step.
    """
    out = out or run_dir(spark, "fold-in")
    feed, movies = T.ratings(spark, root), T.movie_factors(spark, root)
    old = T.user_factors(spark, root).select("model_id", "user_id", F.col("features").cast("array<double>"))
    models = T.member_models(spark, root)
    settings = {s.param_id: s for s in TU.settings_of(T.als_grid(spark, root))}
    members = {int(r["model_id"]): settings[r["param_id"]] for r in models.select("model_id", "param_id").collect()}
    if not members:
        return storage.publish(spark.createDataFrame([], RECOMMENDATIONS), f"{out}/recommendations")

    path = _fresh(out, "new-vectors")
    FI.fold_in(feed, old, movies, members).write.parquet(path)
    new = spark.read.parquet(path)
    ensemble = _fresh(out, "ensemble")
    storage.save_bank(old.unionByName(new), movies, models, ensemble)

    users, movies, _ = storage.load_bank(spark, ensemble)
    users = users.join(new.select("user_id").distinct(), "user_id", "left_semi")
    weights = {int(r["model_id"]): float(r["weight"]) for r in T.blend_weights(spark, root).collect()}
    best = R.recommend_blend(feed, users, movies, {m: s.rank for m, s in members.items()}, weights, k)
    return storage.publish(best, f"{out}/recommendations")


def co_rated_movies(spark: SparkSession, root: str) -> DataFrame:
    """For each movie the ten movies most often liked by the same users: 'people who liked
    this also liked', without any model."""
    shared_dir(spark)  # the likes are checkpointed there
    return CR.co_rated(T.ratings(spark, root))


CO_RATED_MOVIES_SQL = """
WITH latest AS (
  SELECT user_id, movie_id, arg_max(rating, (ts, ingested_at, rating)) AS rating
  FROM movie_ratings WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, movie_id),
likes AS (SELECT user_id, movie_id FROM latest WHERE rating >= 4),
n AS (SELECT movie_id, count(*) AS n FROM likes GROUP BY movie_id),
both_liked AS (
  SELECT a.movie_id, b.movie_id AS other_id, count(*) AS n_both
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL),
scored AS (
  SELECT p.movie_id, other_id, n_both, n_both / (a.n + b.n - n_both + 10) AS score
  FROM both_liked p JOIN n a ON a.movie_id = p.movie_id JOIN n b ON b.movie_id = p.other_id)
SELECT movie_id, CAST(place AS INT) AS place, other_id, n_both, score
FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, other_id) AS place FROM scored)
WHERE place <= 10
"""
