"""Jobs over the stored ensemble: member scoring, prediction vectors, the five
vector combiners, the stored linear blender and the run report.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. The SQL
constants state the same results in plain SQL over the tables (registered as
views under their names); the test suite runs them on DuckDB as an oracle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starblend.config import sized
from starblend.functions import vectors as V
from starblend.functions.batched import COMBINER_NAMES, combine_all
from starblend.operators import bank as B
from starblend.operators import blending as BL
from starblend.sources import tables as T


def load_bank(spark: SparkSession, root: str) -> B.PackedBank:
    members = B.member_ids(T.member_models(spark, root))
    return B.pack_bank(T.user_factors(spark, root), T.movie_factors(spark, root), members)


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return B.rated_pairs(T.ratings(spark, root))


def member_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct rated pair scored by every member that can score it."""
    return B.member_predictions(_pairs(spark, root), load_bank(spark, root))


def ensemble_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct rated pairs with a complete member-ordered prediction vector."""
    return B.ensemble_vectors(_pairs(spark, root), load_bank(spark, root))


def labeled_examples(spark: SparkSession, root: str) -> DataFrame:
    """Stacking rows: rating rows with their complete prediction vector."""
    return B.labeled_examples(T.ratings(spark, root), load_bank(spark, root))


def member_rmse(spark: SparkSession, root: str) -> DataFrame:
    """Per member: rating rows, rows it cannot predict, RMSE over the rest."""
    return B.member_rmse(T.ratings(spark, root), load_bank(spark, root))


def member_rmse_literal(spark: SparkSession, root: str) -> DataFrame:
    """Per member, scored through a pair-to-pair join (a pair rated d times counts d^2 times)."""
    return B.member_rmse_literal(T.ratings(spark, root), load_bank(spark, root))


def ensemble_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows with a complete vector against all rating rows."""
    return B.ensemble_coverage(T.ratings(spark, root), load_bank(spark, root))


def _combine(spark: SparkSession, root: str, value: Column) -> DataFrame:
    return ensemble_vectors(spark, root).select("user_id", "movie_id", value.alias("value"))


def interquartile_mean(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed mean of each complete vector."""
    return _combine(spark, root, V.interquartile_mean("predictions"))


def median_literal(spark: SparkSession, root: str) -> DataFrame:
    """The literal median (one place above the middle) of each vector."""
    return _combine(spark, root, V.median_literal("predictions"))


def median_textbook(spark: SparkSession, root: str) -> DataFrame:
    """Ordinary median of each complete vector."""
    return _combine(spark, root, V.median_textbook("predictions"))


def vote_literal(spark: SparkSession, root: str) -> DataFrame:
    """The literal bucket vote, electing the rarest bucket."""
    return _combine(spark, root, combine_all("predictions")["vote_literal"])


def vote_textbook(spark: SparkSession, root: str) -> DataFrame:
    """Majority vote over nearest half-star buckets."""
    return _combine(spark, root, combine_all("predictions")["vote_textbook"])


def round_to_half(spark: SparkSession, root: str) -> DataFrame:
    """Each complete vector mapped entry by entry to half-star buckets."""
    vecs = ensemble_vectors(spark, root)
    return vecs.select("user_id", "movie_id", V.round_to_half("predictions").alias("buckets"))


def bucket_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Votes per half-star bucket for each complete vector."""
    vecs = ensemble_vectors(spark, root)
    return vecs.select(
        "user_id", "movie_id", V.bucket_histogram("predictions").alias("buckets")
    )


def stored_weights(spark: SparkSession, root: str, members: list[int]) -> list[float]:
    """The stored blender's weights in member order; 0 for a member without one.

    The weight table has one row per member, so it is read to the driver.
    """
    rows = T.blend_weights(spark, root).select("model_id", "weight").collect()
    by_member = {int(r["model_id"]): float(r["weight"]) for r in rows}
    return [by_member.get(m, 0.0) for m in members]


def blend_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The stored linear blender applied to each complete vector."""
    bank = load_bank(spark, root)
    w = stored_weights(spark, root, bank.members)
    vecs = B.ensemble_vectors(_pairs(spark, root), bank)
    return vecs.select("user_id", "movie_id", V.weighted_sum("predictions", w).alias("value"))


def evaluate_blend(spark: SparkSession, root: str) -> DataFrame:
    """RMSE of the stored blender over the stacking rows."""
    bank = load_bank(spark, root)
    w = stored_weights(spark, root, bank.members)
    rows = B.labeled_examples(T.ratings(spark, root), bank)
    err = F.col("rating") - V.weighted_sum("predictions", w)
    return rows.agg(
        F.count(F.lit(1)).alias("n_scored"), F.sqrt(F.avg(err * err)).alias("rmse")
    )


def predictor_values(rows: DataFrame, weights: list[float]) -> DataFrame:
    """Stacking rows with one column per predictor: the stored blender
    ('blend') and the five combiners, computed in one batched pass."""
    blend = V.weighted_sum("predictions", weights).alias("blend")
    staged = rows.select("rating", blend, combine_all("predictions").alias("_c"))
    return staged.select("rating", "blend", *[F.col("_c")[n].alias(n) for n in COMBINER_NAMES])


PREDICTORS = ["blend", *COMBINER_NAMES]


def score_predictors(rows: DataFrame, predictors: dict[str, Column]) -> DataFrame:
    """One row per predictor: n_rows, n_scored (non-null value) and RMSE.

    All predictors are scored in a single aggregate over ``rows``, which must
    carry ``rating``.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    names = list(predictors)
    for i, name in enumerate(names):
        value = predictors[name]
        aggs.append(F.count(value).alias(f"c{i}"))
        aggs.append(F.sum(F.pow(F.col("rating") - value, 2)).alias(f"s{i}"))
    totals = rows.agg(*aggs)
    per = [
        F.struct(
            F.lit(name).alias("predictor"),
            F.col("n_rows").alias("n_rows"),
            F.col(f"c{i}").alias("n_scored"),
            F.when(F.col(f"c{i}") > 0, F.sqrt(F.col(f"s{i}") / F.col(f"c{i}"))).alias("rmse"),
        )
        for i, name in enumerate(names)
    ]
    return totals.select(F.inline(F.array(*per)))


def score_stored_ensemble(spark: SparkSession, root: str) -> DataFrame:
    """Blender and the five combiners compared on all stacking rows."""
    bank = load_bank(spark, root)
    w = stored_weights(spark, root, bank.members)
    rows = B.labeled_examples(T.ratings(spark, root), bank)
    return score_predictors(predictor_values(rows, w), {n: F.col(n) for n in PREDICTORS})


def evaluate_combiner(
    rows: DataFrame, combiner: Callable[[Column], Column], name: str = "custom"
) -> DataFrame:
    """Score any function from prediction vector to rating on stacking rows.

    ``combiner`` maps the ``predictions`` column to a double column: a native
    expression, or a caller's vectorised ``pandas_udf``.
    """
    return score_predictors(rows, {name: combiner(F.col("predictions"))})


def evaluate_custom_combiner(spark: SparkSession, root: str) -> DataFrame:
    """Example of a caller-supplied combiner: the midrange of the vector
    (mean of its smallest and largest prediction), scored on stacking rows."""
    rows = labeled_examples(spark, root)

    def midrange(p: Column) -> Column:
        return (F.array_min(p) + F.array_max(p)) / 2

    return evaluate_combiner(rows, midrange, "midrange")


def blend_error_by_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Stored blender error per movie popularity band.

    A movie's band is floor(log10(its rows in the feed)): band 0 holds movies
    with 1-9 rows, band 1 those with 10-99, and so on. Per band: movies, feed
    rows, stacking rows scored and the blender's RMSE on them. Exposes how the
    ensemble does on rarely rated movies against popular ones.
    """
    ratings = T.ratings(spark, root)
    bank = load_bank(spark, root)
    w = stored_weights(spark, root, bank.members)
    band = F.floor(F.log10(F.col("n_rows"))).cast("int")
    popularity = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "movie_id", "n_rows", band.alias("band")
    )
    per_band = popularity.groupBy("band").agg(
        F.count(F.lit(1)).alias("n_movies"), F.sum("n_rows").alias("n_rows")
    )
    err = F.pow(F.col("rating") - V.weighted_sum("predictions", w), 2)
    scored = (
        B.labeled_examples(ratings, bank)
        .join(sized(popularity.select("movie_id", "band"), 32), "movie_id")
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("n_scored"), F.sqrt(F.avg(err)).alias("rmse"))
    )
    return per_band.join(scored, "band", "left").select(
        "band",
        "n_movies",
        "n_rows",
        F.coalesce("n_scored", F.lit(0)).alias("n_scored"),
        "rmse",
    )


def cold_start_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rated pairs some member cannot predict, with the reason."""
    return B.cold_start(_pairs(spark, root), load_bank(spark, root))


def member_prediction_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per member statistics of its predictions over all rated pairs."""
    bank = load_bank(spark, root)
    prof = B.prediction_profile(_pairs(spark, root), bank)
    members = T.member_models(spark, root).select("model_id", "param_id", "fold")
    grid = T.als_grid(spark, root).select("param_id", "rank", "reg_param")
    return (
        members.join(F.broadcast(prof), "model_id", "left")
        .join(F.broadcast(grid), "param_id", "left")
        .select(
            "model_id",
            "param_id",
            "fold",
            "rank",
            "reg_param",
            F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"),
            F.coalesce("n_near_zero", F.lit(0)).cast("long").alias("n_near_zero"),
            F.coalesce("n_in_range", F.lit(0)).cast("long").alias("n_in_range"),
            "min_prediction",
            "max_prediction",
            "mean_prediction",
            "stddev_prediction",
        )
    )


def validate_factor_bank(spark: SparkSession, root: str) -> DataFrame:
    """Stored vectors that would spoil scoring, with the first broken rule."""
    expected = (
        T.member_models(spark, root)
        .select("model_id", "param_id")
        .join(T.als_grid(spark, root).select("param_id", "rank"), "param_id", "left")
        .select("model_id", F.lit(True).alias("known"), "rank")
    )
    users = T.user_factors(spark, root).select(
        F.lit("user").alias("side"), "model_id", F.col("user_id").alias("id"), "features"
    )
    movies = T.movie_factors(spark, root).select(
        F.lit("movie").alias("side"), "model_id", F.col("movie_id").alias("id"), "features"
    )
    vecs = users.unionByName(movies).join(F.broadcast(expected), "model_id", "left")
    bad_value = F.exists("features", lambda x: ~V.is_finite(x) | x.isNull())
    reason = (
        F.when(F.col("known").isNull(), "unknown_member")
        .when(F.size("features") != F.col("rank"), "length")
        .when(bad_value, "non_finite")
    )
    return (
        vecs.select("side", "model_id", "id", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["side", "model_id", "id"])
    )


def member_scores(spark: SparkSession, root: str) -> DataFrame:
    """member_models joined to each member's RMSE over all rating rows."""
    scores = member_rmse(spark, root)
    return T.member_models(spark, root).join(scores, "model_id", "left")


def mean_cv_score(spark: SparkSession, root: str) -> DataFrame:
    """Per setting: member count and the unweighted mean of member RMSEs."""
    grid = T.als_grid(spark, root)
    per_setting = member_scores(spark, root).groupBy("param_id").agg(
        F.count(F.lit(1)).alias("n_folds"), F.avg("rmse").alias("mean_rmse")
    )
    return grid.join(per_setting, "param_id", "inner").select(
        "param_id", "rank", "reg_param", "max_iter", "n_folds", "mean_rmse"
    )


def best_setting(spark: SparkSession, root: str) -> DataFrame:
    """The setting with the lowest mean score; NULL last, ties to grid order."""
    return (
        mean_cv_score(spark, root)
        .orderBy(F.asc_nulls_last("mean_rmse"), F.asc("param_id"))
        .limit(1)
        .select("param_id", "rank", "reg_param", "max_iter", "mean_rmse")
    )


def ensemble_report_frame(spark: SparkSession, root: str) -> DataFrame:
    """The stored ensemble's run report as (stage, metric, value) rows. The ratings are
    read and scored once, and every metric is a column of one aggregate."""
    bank = load_bank(spark, root)
    weights = stored_weights(spark, root, bank.members)
    rating = F.col("rating")
    scored = B.score_rows(T.ratings(spark, root).select("user_id", "movie_id", "rating"), bank, "left")
    vector = F.when(rating.isNotNull() & V.is_complete("predictions", bank.size), F.col("predictions"))
    values = scored.select("rating", "predictions", vector.alias("vector")).select(
        "*", V.weighted_sum("vector", weights).alias("blend"), combine_all("vector").alias("_c")
    )
    members = {f"member_{m}": F.get("predictions", F.lit(j)) for j, m in enumerate(bank.members)}
    predictors = {"blend": F.col("blend")} | {n: F.col("_c")[n] for n in COMBINER_NAMES}
    counts = {"n_rows": F.count(F.lit(1)), "n_scorable": F.count("rating"), "n_complete": F.count("vector")}
    sums = [c.alias(n) for n, c in counts.items()]
    for name, value in (members | predictors).items():
        error = rating - value
        sums.append(F.struct(F.count(error).alias("c"), F.sum(error * error).alias("s")).alias(name))

    def cell(stage: str, metric: str, value: Column) -> Column:
        return F.struct(F.lit(stage).alias("stage"), F.lit(metric).alias("metric"), value.cast("double").alias("value"))

    cells = [cell("input", n, F.col(n)) for n in ("n_rows", "n_scorable")]
    cells.append(cell("ensemble", "n_complete", F.col("n_complete")))
    for name in members | predictors:
        n = F.col(name)["c"]
        cells.append(cell(name, "n_unpredicted", F.col("n_scorable") - n) if name in members else cell(name, "n_scored", n))
        cells.append(cell(name, "rmse", F.when(n > 0, F.sqrt(F.col(name)["s"] / n))))
    return values.agg(*sums).select(F.inline(F.array(*cells)))


def ensemble_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the run report to a fresh folder under the shared folder and
    return it as read back."""
    from starblend.config import run_dir

    out = run_dir(spark, "ensemble_report")
    ensemble_report_frame(spark, root).coalesce(1).write.mode("error").parquet(out)
    return spark.read.parquet(out)


def _blender_rows(spark: SparkSession, root: str) -> tuple[B.PackedBank, DataFrame]:
    bank = load_bank(spark, root)
    return bank, B.labeled_examples(T.ratings(spark, root), bank)


def train_blender_ridge(spark: SparkSession, root: str) -> DataFrame:
    """Ridge blender (penalty 0.001, no intercept) fitted on stacking rows,
    saved as a blender table and returned as read back."""
    from starblend.config import run_dir
    from starblend.sources import storage

    bank, rows = _blender_rows(spark, root)
    weights = BL.fit_ridge(spark, rows, bank.members, reg=1e-3)
    out = run_dir(spark, "blender")
    storage.save_blender(weights, out)
    return storage.load_blender(spark, out)


RIDGE_PENALTIES = (1e-6, 1e-5, 1e-4, 1e-3, 1e-2, 1e-1, 1.0, 10.0)


def blend_ridge_cv(spark: SparkSession, root: str) -> DataFrame:
    """The ridge blender's penalty chosen by 5-fold cross-validation over the
    stacking rows: per penalty, the pooled held-out RMSE, whether it is the
    chosen one, and the weights it gives when fitted on all rows."""
    bank, rows = _blender_rows(spark, root)
    return BL.ridge_cross_validation(spark, rows, bank.size, RIDGE_PENALTIES, n_folds=5, seed=42)


def member_contribution(spark: SparkSession, root: str) -> DataFrame:
    """The ridge blender's error with all stored members and without each in turn, to
    show which members earn their place."""
    bank, rows = _blender_rows(spark, root)
    return BL.member_contribution(spark, rows, bank.members)


def train_blender_sgd_literal(spark: SparkSession, root: str) -> DataFrame:
    """The literal full-batch gradient descent blender (100 steps of
    size 1/sqrt(t)), exposing its diverged weights."""
    bank, rows = _blender_rows(spark, root)
    return BL.fit_gradient_descent(spark, rows, bank.members, steps=100, step=1.0)


def blender_iterations(spark: SparkSession, root: str) -> DataFrame:
    """Iteration budget max(5, 10000000 div rows + 1) from the stacking rows."""
    _, rows = _blender_rows(spark, root)
    return BL.iteration_budget(rows)


def blender_step_bound(spark: SparkSession, root: str) -> DataFrame:
    """Largest eigenvalue of the Gram matrix and the largest stable step."""
    bank, rows = _blender_rows(spark, root)
    return BL.step_bound(spark, rows, bank.size)


def save_blender(spark: SparkSession, root: str) -> DataFrame:
    """Write the stored blender to a folder and read it back."""
    from starblend.config import run_dir
    from starblend.sources import storage

    out = run_dir(spark, "blender")
    storage.save_blender(T.blend_weights(spark, root), out)
    return storage.load_blender(spark, out)


# -- SQL statements of the same results --------------------------------------

def member_predictions_cte(pairs: str) -> str:
    """CTEs ``pred`` (per pair and member) and ``vec`` (complete vectors) for
    the pairs selected by ``pairs``."""
    return """
uf AS (SELECT DISTINCT model_id, user_id, features FROM user_factors),
mf AS (SELECT DISTINCT model_id, movie_id, features FROM movie_factors),
pairs AS ({pairs}),
raw AS (
  SELECT p.user_id, p.movie_id, m.model_id,
         CASE WHEN len(u.features) = len(v.features) THEN
           list_reduce(list_prepend(0.0::DOUBLE,
             list_transform(list_zip(u.features, v.features),
                            lambda x: x[1]::DOUBLE * x[2]::DOUBLE)), lambda a, b: a + b)
         END AS s
  FROM pairs p
  JOIN uf u ON u.user_id = p.user_id
  JOIN member_models m ON m.model_id = u.model_id
  JOIN mf v ON v.movie_id = p.movie_id AND v.model_id = m.model_id),
pred AS (SELECT user_id, movie_id, model_id, s AS prediction FROM raw
         WHERE s IS NOT NULL AND isfinite(s)),
nm AS (SELECT count(*) AS n FROM member_models),
vec AS (
  SELECT user_id, movie_id,
         list(prediction ORDER BY model_id) AS predictions
  FROM pred GROUP BY user_id, movie_id
  HAVING count(*) = (SELECT n FROM nm))
""".replace("{pairs}", pairs)


_MEMBER_PREDICTIONS_CTE = member_predictions_cte("SELECT DISTINCT user_id, movie_id FROM movie_ratings")

MEMBER_PREDICTIONS_SQL = (
    "WITH " + _MEMBER_PREDICTIONS_CTE
    + "SELECT user_id, movie_id, CAST(model_id AS INT) AS model_id, prediction FROM pred"
)

ENSEMBLE_VECTORS_SQL = "WITH " + _MEMBER_PREDICTIONS_CTE + "SELECT * FROM vec"

LABELED_EXAMPLES_SQL = (
    "WITH " + _MEMBER_PREDICTIONS_CTE
    + """SELECT r.user_id, r.movie_id, r.rating, r.ts, v.predictions
FROM movie_ratings r JOIN vec v USING (user_id, movie_id)
WHERE r.rating IS NOT NULL"""
)

MEMBER_RMSE_SQL = (
    "WITH " + _MEMBER_PREDICTIONS_CTE
    + """, rows AS (SELECT user_id, movie_id, rating FROM movie_ratings WHERE rating IS NOT NULL)
SELECT CAST(m.model_id AS INT) AS model_id,
       (SELECT count(*) FROM rows) AS n_rows,
       (SELECT count(*) FROM rows) - count(p.prediction) AS n_unpredicted,
       sqrt(avg((r.rating - p.prediction) ^ 2)) AS rmse
FROM member_models m
LEFT JOIN (rows r JOIN pred p USING (user_id, movie_id)) ON p.model_id = m.model_id
GROUP BY m.model_id"""
)

MEMBER_RMSE_LITERAL_SQL = (
    "WITH " + _MEMBER_PREDICTIONS_CTE
    + """, rows AS (SELECT user_id, movie_id, rating FROM movie_ratings WHERE rating IS NOT NULL),
dup AS (SELECT r.user_id, r.movie_id, p.model_id, p.prediction
        FROM rows r JOIN pred p USING (user_id, movie_id)),
j AS (SELECT d.model_id, r.rating, d.prediction
      FROM dup d JOIN rows r USING (user_id, movie_id))
SELECT CAST(m.model_id AS INT) AS model_id,
       (SELECT count(*) FROM rows) AS n_rows,
       count(j.prediction) AS n_joined,
       (SELECT count(*) FROM rows) - count(j.prediction) AS n_unpredicted,
       sqrt(avg((j.rating - j.prediction) ^ 2)) AS rmse
FROM member_models m LEFT JOIN j ON j.model_id = m.model_id
GROUP BY m.model_id"""
)

ENSEMBLE_COVERAGE_SQL = (
    "WITH " + _MEMBER_PREDICTIONS_CTE
    + """, rows AS (SELECT r.user_id, r.movie_id, v.predictions FROM movie_ratings r
         LEFT JOIN vec v USING (user_id, movie_id) WHERE r.rating IS NOT NULL)
SELECT count(*) AS n_rows, count(predictions) AS n_complete,
       count(*) - count(predictions) AS n_dropped FROM rows"""
)

_SORTED = "list_sort(predictions)"

INTERQUARTILE_MEAN_SQL = (
    "WITH " + _MEMBER_PREDICTIONS_CTE
    + f"""SELECT user_id, movie_id,
  CASE WHEN (3 * len(predictions)) // 4 > len(predictions) // 4 THEN
    list_avg(list_slice({_SORTED}, len(predictions) // 4 + 1, (3 * len(predictions)) // 4))
  END AS value
FROM vec"""
)

MEDIAN_LITERAL_SQL = (
    "WITH " + _MEMBER_PREDICTIONS_CTE
    + f"""SELECT user_id, movie_id,
  CASE WHEN len(predictions) <= 2 THEN NULL
       WHEN len(predictions) % 2 = 1 THEN {_SORTED}[len(predictions) // 2 + 2]
       ELSE ({_SORTED}[len(predictions) // 2 + 1] + {_SORTED}[len(predictions) // 2 + 2]) / 2
  END AS value
FROM vec"""
)

MEDIAN_TEXTBOOK_SQL = (
    "WITH " + _MEMBER_PREDICTIONS_CTE
    + f"""SELECT user_id, movie_id,
  ({_SORTED}[(len(predictions) - 1) // 2 + 1] + {_SORTED}[len(predictions) // 2 + 1]) / 2 AS value
FROM vec"""
)

_LITERAL_BUCKETS = "list_transform(predictions, lambda d: (trunc(2 * d + 0.5) + 0.0) / 2)"
_TEXTBOOK_BUCKETS = "list_transform(predictions, lambda d: (floor(2 * d + 0.5) + 0.0) / 2)"

ROUND_TO_HALF_SQL = (
    "WITH " + _MEMBER_PREDICTIONS_CTE
    + f"SELECT user_id, movie_id, {_LITERAL_BUCKETS} AS buckets FROM vec"
)


def _votes_cte(buckets: str) -> str:
    return f""", b AS (SELECT user_id, movie_id, unnest({buckets}) AS bucket FROM vec),
h AS (SELECT user_id, movie_id, bucket, CAST(count(*) AS INT) AS votes
      FROM b GROUP BY user_id, movie_id, bucket)
"""


BUCKET_HISTOGRAM_SQL = (
    "WITH " + _MEMBER_PREDICTIONS_CTE + _votes_cte(_LITERAL_BUCKETS)
    + """SELECT user_id, movie_id,
  list({'bucket': bucket, 'votes': votes} ORDER BY votes, bucket) AS buckets
FROM h GROUP BY user_id, movie_id"""
)

VOTE_LITERAL_SQL = (
    "WITH " + _MEMBER_PREDICTIONS_CTE + _votes_cte(_LITERAL_BUCKETS)
    + """SELECT user_id, movie_id, avg(bucket) AS value
FROM h WHERE (user_id, movie_id, votes) IN
  (SELECT (user_id, movie_id, min(votes)) FROM h GROUP BY user_id, movie_id)
GROUP BY user_id, movie_id"""
)

VOTE_TEXTBOOK_SQL = (
    "WITH " + _MEMBER_PREDICTIONS_CTE + _votes_cte(_TEXTBOOK_BUCKETS)
    + """SELECT user_id, movie_id, avg(bucket) AS value
FROM h WHERE (user_id, movie_id, votes) IN
  (SELECT (user_id, movie_id, max(votes)) FROM h GROUP BY user_id, movie_id)
GROUP BY user_id, movie_id"""
)

_BLEND_CTE = """, w AS (SELECT m.model_id, coalesce(b.weight, 0.0) AS weight
        FROM member_models m LEFT JOIN blend_weights b USING (model_id)),
blend AS (SELECT p.user_id, p.movie_id, sum(w.weight * p.prediction) AS value
          FROM pred p JOIN w USING (model_id)
          JOIN vec USING (user_id, movie_id)
          GROUP BY p.user_id, p.movie_id)
"""

BLEND_PREDICTIONS_SQL = "WITH " + _MEMBER_PREDICTIONS_CTE + _BLEND_CTE + "SELECT * FROM blend"

EVALUATE_BLEND_SQL = (
    "WITH " + _MEMBER_PREDICTIONS_CTE + _BLEND_CTE
    + """SELECT count(*) AS n_scored, sqrt(avg((r.rating - b.value) ^ 2)) AS rmse
FROM movie_ratings r JOIN blend b USING (user_id, movie_id)
WHERE r.rating IS NOT NULL"""
)

COLD_START_RATINGS_SQL = """
WITH uf AS (SELECT DISTINCT model_id, user_id, features FROM user_factors),
mf AS (SELECT DISTINCT model_id, movie_id, features FROM movie_factors),
pairs AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings),
x AS (
  SELECT p.user_id, p.movie_id, m.model_id, u.features AS uf, v.features AS vf,
    CASE WHEN len(u.features) = len(v.features) THEN
      list_reduce(list_prepend(0.0::DOUBLE, list_transform(list_zip(u.features, v.features),
                  lambda x: x[1]::DOUBLE * x[2]::DOUBLE)), lambda a, b: a + b) END AS s
  FROM pairs p CROSS JOIN member_models m
  LEFT JOIN uf u ON u.user_id = p.user_id AND u.model_id = m.model_id
  LEFT JOIN mf v ON v.movie_id = p.movie_id AND v.model_id = m.model_id)
SELECT user_id, movie_id, CAST(model_id AS INT) AS model_id,
  CASE WHEN uf IS NULL AND vf IS NULL THEN 'both'
       WHEN uf IS NULL THEN 'user'
       WHEN vf IS NULL THEN 'movie'
       ELSE 'invalid' END AS reason
FROM x WHERE uf IS NULL OR vf IS NULL OR s IS NULL OR NOT isfinite(s)
"""

VALIDATE_FACTOR_BANK_SQL = """
WITH exp AS (SELECT m.model_id, g.rank FROM member_models m LEFT JOIN als_grid g USING (param_id)),
v AS (SELECT DISTINCT 'user' AS side, model_id, user_id AS id, features FROM user_factors
      UNION ALL
      SELECT DISTINCT 'movie' AS side, model_id, movie_id AS id, features FROM movie_factors),
r AS (SELECT v.side, v.model_id, v.id,
        CASE WHEN v.model_id NOT IN (SELECT model_id FROM member_models) THEN 'unknown_member'
             WHEN len(v.features) <> e.rank THEN 'length'
             WHEN list_bool_or(list_transform(v.features, lambda x: x IS NULL OR NOT isfinite(x))) THEN 'non_finite'
        END AS reason
      FROM v LEFT JOIN exp e USING (model_id))
SELECT DISTINCT side, CAST(model_id AS INT) AS model_id, id, reason FROM r WHERE reason IS NOT NULL
"""

MEAN_CV_SCORE_SQL = (
    "WITH " + _MEMBER_PREDICTIONS_CTE
    + """, rows AS (SELECT user_id, movie_id, rating FROM movie_ratings WHERE rating IS NOT NULL),
mr AS (SELECT m.model_id, sqrt(avg((r.rating - p.prediction) ^ 2)) AS rmse
       FROM member_models m
       LEFT JOIN (rows r JOIN pred p USING (user_id, movie_id)) ON p.model_id = m.model_id
       GROUP BY m.model_id)
SELECT g.param_id, g.rank, g.reg_param, g.max_iter, count(*) AS n_folds, avg(mr.rmse) AS mean_rmse
FROM als_grid g JOIN member_models m USING (param_id) JOIN mr USING (model_id)
GROUP BY g.param_id, g.rank, g.reg_param, g.max_iter"""
)

BEST_SETTING_SQL = (
    "WITH s AS (" + MEAN_CV_SCORE_SQL.replace("WITH ", "WITH ", 1) + ")"
    + """ SELECT param_id, rank, reg_param, max_iter, mean_rmse FROM s
ORDER BY mean_rmse ASC NULLS LAST, param_id LIMIT 1"""
)

SAVE_BLENDER_SQL = "SELECT CAST(model_id AS INT) AS model_id, weight FROM blend_weights"


def _named_vote_cte(name: str, buckets: str, pick: str) -> str:
    return f""", {name}_b AS (SELECT user_id, movie_id, unnest({buckets}) AS bucket FROM vec),
{name}_h AS (SELECT user_id, movie_id, bucket, count(*) AS votes FROM {name}_b GROUP BY ALL),
{name} AS (SELECT user_id, movie_id, avg(bucket) AS value FROM {name}_h
  WHERE (user_id, movie_id, votes) IN
    (SELECT (user_id, movie_id, {pick}(votes)) FROM {name}_h GROUP BY user_id, movie_id)
  GROUP BY user_id, movie_id)
"""


_COMBINED_CTE = (
    _MEMBER_PREDICTIONS_CTE
    + _BLEND_CTE
    + _named_vote_cte("vl", _LITERAL_BUCKETS, "min")
    + _named_vote_cte("vt", _TEXTBOOK_BUCKETS, "max")
    + f""", comb AS (
  SELECT user_id, movie_id,
    CASE WHEN (3 * len(predictions)) // 4 > len(predictions) // 4 THEN
      list_avg(list_slice({_SORTED}, len(predictions) // 4 + 1, (3 * len(predictions)) // 4)) END AS interquartile_mean,
    CASE WHEN len(predictions) <= 2 THEN NULL
         WHEN len(predictions) % 2 = 1 THEN {_SORTED}[len(predictions) // 2 + 2]
         ELSE ({_SORTED}[len(predictions) // 2 + 1] + {_SORTED}[len(predictions) // 2 + 2]) / 2 END AS median_literal,
    ({_SORTED}[(len(predictions) - 1) // 2 + 1] + {_SORTED}[len(predictions) // 2 + 1]) / 2 AS median_textbook
  FROM vec),
labeled AS (
  SELECT r.rating, b.value AS blend, c.interquartile_mean, c.median_literal, c.median_textbook,
         vl.value AS vote_literal, vt.value AS vote_textbook
  FROM movie_ratings r JOIN vec v USING (user_id, movie_id)
  JOIN blend b USING (user_id, movie_id) JOIN comb c USING (user_id, movie_id)
  JOIN vl USING (user_id, movie_id) JOIN vt USING (user_id, movie_id)
  WHERE r.rating IS NOT NULL)
"""
)


def _predictor_sql(col: str) -> str:
    return (
        f"SELECT '{col}' AS predictor, count(*) AS n_rows, count({col}) AS n_scored, "
        f"sqrt(avg((rating - {col}) ^ 2)) AS rmse FROM labeled"
    )


SCORE_STORED_ENSEMBLE_SQL = "WITH " + _COMBINED_CTE + "\nUNION ALL\n".join(
    _predictor_sql(c) for c in PREDICTORS
)

MEMBER_PREDICTION_PROFILE_SQL = (
    "WITH " + _MEMBER_PREDICTIONS_CTE
    + """, prof AS (
  SELECT model_id, count(*) AS n_pairs,
    count(*) FILTER (WHERE abs(prediction) < 0.01) AS n_near_zero,
    count(*) FILTER (WHERE prediction BETWEEN 0.5 AND 5) AS n_in_range,
    min(prediction) AS min_prediction, max(prediction) AS max_prediction,
    avg(prediction) AS mean_prediction, stddev_samp(prediction) AS stddev_prediction
  FROM pred GROUP BY model_id)
SELECT CAST(m.model_id AS INT) AS model_id, CAST(m.param_id AS INT) AS param_id, CAST(m.fold AS INT) AS fold,
  CAST(g.rank AS INT) AS rank, g.reg_param,
  coalesce(p.n_pairs, 0) AS n_pairs, coalesce(p.n_near_zero, 0) AS n_near_zero,
  coalesce(p.n_in_range, 0) AS n_in_range, p.min_prediction, p.max_prediction,
  p.mean_prediction, p.stddev_prediction
FROM member_models m LEFT JOIN prof p USING (model_id) LEFT JOIN als_grid g USING (param_id)"""
)

BLENDER_ITERATIONS_SQL = (
    "WITH " + _MEMBER_PREDICTIONS_CTE
    + """, labeled AS (SELECT r.rating FROM movie_ratings r JOIN vec v USING (user_id, movie_id)
                 WHERE r.rating IS NOT NULL)
SELECT count(*) AS n_rows,
  CAST(CASE WHEN count(*) > 0 THEN greatest(5, 10000000 // count(*) + 1) END AS INT) AS iterations
FROM labeled"""
)

BLEND_ERROR_BY_POPULARITY_SQL = (
    "WITH " + _MEMBER_PREDICTIONS_CTE + _BLEND_CTE
    + """, pop AS (SELECT movie_id, count(*) AS n_rows,
               CAST(floor(log10(count(*))) AS INT) AS band
             FROM movie_ratings GROUP BY movie_id),
bands AS (SELECT band, count(*) AS n_movies, sum(n_rows) AS n_rows FROM pop GROUP BY band),
scored AS (
  SELECT p.band, count(*) AS n_scored, sqrt(avg((r.rating - b.value) ^ 2)) AS rmse
  FROM movie_ratings r JOIN blend b USING (user_id, movie_id) JOIN pop p USING (movie_id)
  WHERE r.rating IS NOT NULL GROUP BY p.band)
SELECT bands.band, n_movies, CAST(n_rows AS BIGINT) AS n_rows, coalesce(n_scored, 0) AS n_scored, rmse
FROM bands LEFT JOIN scored USING (band)"""
)
