"""Training jobs: one ALS model, ALS half-steps against stored vectors,
cross-validated tuning, refitting the best setting, the fold-model ensemble
and the whole model comparison. Each takes ``(spark, tables_dir)``.

Split rows, fold models, best model, blender and reports of a tuning run are
written to a folder that its input determines. Jobs over the same ratings and grid
share one run, and a stopped run goes on where it was.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starblend.config import run_dir, stable_dir
from starblend.functions import vectors as V
from starblend.functions.batched import COMBINER_NAMES, combine_all
from starblend.functions.vectors import is_complete
from starblend.operators import als as A
from starblend.operators import baselines as BA
from starblend.operators import bank as B
from starblend.operators import blending as BL
from starblend.operators import feed as FD
from starblend.operators import splits as SP
from starblend.operators import tuning as TU
from starblend.plans.ensemble import score_predictors
from starblend.sources import storage
from starblend.sources import tables as T

SEED = 42
TRAIN_ALS_SETTING = TU.Setting(0, rank=8, reg_param=0.1, max_iter=10)
DEV_SETTING = TU.Setting(0, rank=8, reg_param=1.0, max_iter=1)
DEV_WEIGHTS = (0.2, 0.4, 0.4)
CUTOFF = "2014-01-01 00:00:00 UTC"


def train_als(spark: SparkSession, root: str) -> DataFrame:
    """Fit one model (rank 8, regularisation 0.1, 10 iterations) on all usable
    ratings, save it, and return its vectors as (side, id, features)."""
    s = TRAIN_ALS_SETTING
    model = A.fit_als(FD.usable(T.ratings(spark, root)), s.rank, s.reg_param, s.max_iter, SEED)
    out = run_dir(spark, "als_model")
    model.write().save(out)
    from pyspark.ml.recommendation import ALSModel

    return A.factors_by_side(ALSModel.load(out))


def als_user_half_step(spark: SparkSession, root: str, model_id: int = 0, rank: int = 8, reg: float = 1.0) -> DataFrame:
    """Every user's vector solved against member ``model_id``'s movie vectors."""
    fixed = T.movie_factors(spark, root).where(F.col("model_id") == model_id).select("movie_id", "features")
    return A.half_step(T.ratings(spark, root), fixed, "movie_id", "user_id", rank, reg)


def als_movie_half_step(spark: SparkSession, root: str, model_id: int = 0, rank: int = 8, reg: float = 1.0) -> DataFrame:
    """Every movie's vector solved against member ``model_id``'s user vectors."""
    fixed = T.user_factors(spark, root).where(F.col("model_id") == model_id).select("user_id", "features")
    return A.half_step(T.ratings(spark, root), fixed, "user_id", "movie_id", rank, reg)


def by_arrival(ratings: DataFrame, cutoff: str = CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Usable rows that arrived before ``cutoff`` (with its time zone), and the others."""
    rows, old = FD.usable(ratings), F.col("ingested_at") < F.lit(cutoff).cast("timestamp")
    return rows.where(old), rows.where(~old)


def baseline_error(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """Error of plain averages of old ratings on newly arrived ones, which a tuned model
    must beat to be worth its cost."""
    return score_predictors(*BA.average_predictors(*by_arrival(T.ratings(spark, root), cutoff)))


def write_splits(spark: SparkSession, ratings: DataFrame, weights, seed: int, out: str) -> DataFrame:
    """Assign splits to usable rows once and store them for every fit."""
    return storage.written_once(spark, out, "splits", lambda: SP.assign_splits(FD.usable(ratings), weights, seed))


def run_folder(spark: SparkSession, ratings: DataFrame, settings: list[TU.Setting], weights, seed: int = SEED) -> str:
    """The folder of the tuning run over just these usable rows, whatever their order,
    and these arguments. Jobs that need the same run share it, in later sessions too."""
    row = F.xxhash64(*SP.SPLIT_KEY).cast("decimal(20,0)")
    rows = FD.usable(ratings).agg(F.count(F.lit(1)), F.sum(row)).first()
    key = sha256(repr((tuple(rows), settings, tuple(weights), seed)).encode()).hexdigest()[:16]
    return stable_dir(spark, f"tuning-{key}")


@dataclass
class Run:
    """A tuning run and its folder. Splits, models, scores, blender and reports are each
    stored when they are first asked for, and only read from then on."""

    spark: SparkSession
    folder: str
    split: DataFrame
    settings: list[TU.Setting]
    seed: int
    tuned: TU.TuningRun

    @property
    def train(self) -> DataFrame:
        return self.split.where(F.col("fold").isNotNull())

    @property
    def test(self) -> DataFrame:
        return self.split.where(F.col("split") == 0).select("user_id", "movie_id", "rating")

    def best(self) -> tuple[TU.Setting, float | None]:
        """The setting with the lowest mean fold error, and that error."""
        best_id, mean_rmse = TU.best_of(self.tuned.scores)
        return next(s for s in self.settings if s.param_id == best_id), mean_rmse

    def best_vectors(self) -> tuple[DataFrame, DataFrame]:
        """User and movie vectors of the best setting fitted on all folds; none if these
        are empty."""

        def fit() -> DataFrame:
            if self.train.isEmpty():
                return self.spark.createDataFrame([], A.FACTORS_BY_SIDE)
            s, _ = self.best()
            return A.factors_by_side(A.fit_als(self.train, s.rank, s.reg_param, s.max_iter, self.seed))

        vectors = storage.written_once(self.spark, self.folder, "best_model", fit)
        users, movies = vectors.where("side = 'user'"), vectors.where("side = 'movie'")
        return users.select(F.col("id").alias("user_id"), "features"), movies.select(F.col("id").alias("movie_id"), "features")

    def blender(self) -> list[float] | None:
        """Ridge weights in member order, or None if no training row has a complete vector."""

        def fit() -> DataFrame:
            parts = TU.bank_parts(self.train.select("user_id", "movie_id", "rating"), self.tuned.bank_dir)
            complete = (B.complete_rows(rows, bank) for rows, bank in parts)
            return BL.fit_ridge(self.spark, complete, B.member_ids(self.tuned.members), reg=1e-3).coalesce(1)

        stored = storage.written_once(self.spark, self.folder, "blender", fit)
        weights = {r["model_id"]: r["weight"] for r in stored.collect()}
        return None if None in weights.values() else [weights[m] for m in sorted(weights)]


def tune(
    spark: SparkSession, ratings: DataFrame, settings: list[TU.Setting], weights, out: str, seed: int = SEED, parallelism: int = 4
) -> Run:
    """Split the rows and fit every setting on every fold, or take up the run in ``out``."""
    split = write_splits(spark, ratings, weights, seed, out)
    tuned = TU.cross_validate(spark, split, settings, len(weights) - 1, out, seed, parallelism)
    return Run(spark, out, split, settings, seed, tuned)


def grid_run(spark: SparkSession, root: str, ratings: DataFrame | None = None) -> Run:
    """The run of the stored grid over all ratings, or over those given."""
    rows = T.ratings(spark, root) if ratings is None else ratings
    settings = TU.settings_of(T.als_grid(spark, root))
    return tune(spark, rows, settings, SP.FIVE_WAYS, run_folder(spark, rows, settings, SP.FIVE_WAYS))


def fold_member_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For the tuning split (five equal parts, seed 42): per held-out fold and
    for the test split, the rows the model fitted without them cannot score
    because their user or movie appears only in the held-out rows."""
    split = SP.assign_splits(FD.usable(T.ratings(spark, root)), SP.FIVE_WAYS, SEED)
    return SP.fold_coverage(split)


def cross_validate_als(spark: SparkSession, root: str) -> DataFrame:
    """Fold scores of every setting of the stored grid (test set held out)."""
    return grid_run(spark, root).tuned.scores


def train_ensemble_bank(spark: SparkSession, root: str) -> DataFrame:
    """Keep every fold model as a member; return the member list with the
    number of vectors each holds, as read back from the stored bank."""
    run = grid_run(spark, root).tuned
    users, movies, members = storage.load_bank(spark, run.bank_dir)
    nu = users.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_user_vectors"))
    nm = movies.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_movie_vectors"))
    return (
        members.join(nu, "model_id", "left")
        .join(nm, "model_id", "left")
        .select(
            F.col("model_id").cast("int"),
            F.col("param_id").cast("int"),
            F.col("fold").cast("int"),
            F.coalesce("n_user_vectors", F.lit(0)).alias("n_user_vectors"),
            F.coalesce("n_movie_vectors", F.lit(0)).alias("n_movie_vectors"),
        )
    )


def refit_best_als(spark: SparkSession, root: str) -> DataFrame:
    """Refit the setting with the lowest mean fold RMSE on all folds, save it
    and score it on the test set."""
    run = grid_run(spark, root)
    best, mean_rmse = run.best()
    return TU.score_model(run.test, *run.best_vectors()).select(
        F.lit(best.param_id).cast("int").alias("param_id"),
        F.lit(best.rank).cast("int").alias("rank"),
        F.lit(best.reg_param).cast("double").alias("reg_param"),
        F.lit(best.max_iter).cast("int").alias("max_iter"),
        F.lit(mean_rmse).cast("double").alias("mean_rmse"),
        F.col("n_rows").alias("n_test"),
        "n_unpredicted",
        F.col("rmse").alias("test_rmse"),
    )


def score_run(run: Run) -> DataFrame:
    """The run's best model, blender and five combiners scored on its test rows."""
    best_row = TU.score_model(run.test, *run.best_vectors()).select(
        F.lit("best_als").alias("predictor"),
        "n_rows",
        (F.col("n_rows") - F.col("n_unpredicted")).alias("n_scored"),
        "rmse",
    )
    weights = run.blender()
    blend = F.lit(None).cast("double") if weights is None else V.weighted_sum("vector", weights)
    predictors = {"blend": F.col("blend")} | {n: F.col("_c")[n] for n in COMBINER_NAMES}

    def report(rows: DataFrame, bank: B.PackedBank) -> DataFrame:
        vector = F.when(is_complete("predictions", bank.size), F.col("predictions"))
        values = B.score_rows(rows, bank, "left").select("rating", vector.alias("vector"))
        return score_predictors(values.select("rating", blend.alias("blend"), combine_all("vector").alias("_c")), predictors)

    return best_row.unionByName(B.report_by_parts(TU.bank_parts(run.test, run.tuned.bank_dir), report, "predictor"))


def compare(
    spark: SparkSession,
    ratings: DataFrame,
    settings: list[TU.Setting],
    weights,
    out: str,
    seed: int = SEED,
    parallelism: int = 4,
) -> DataFrame:
    """The whole job: split, tune, refit the best setting, fit a ridge blender
    on training rows with complete vectors, then score the best model, the
    blender and the five combiners on the test set. Writes the report, the
    best model, the ensemble bank and the blender under ``out``, and takes up there
    what an earlier call with the same arguments left. Without training
    rows nothing is predicted."""
    run = tune(spark, ratings, settings, weights, out, seed, parallelism)
    return storage.written_once(spark, out, "report", lambda: score_run(run).coalesce(1))


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """The full comparison on all usable ratings with the stored grid."""
    run = grid_run(spark, root)
    return storage.written_once(spark, run.folder, "report", lambda: score_run(run).coalesce(1))


def tuning_run_report(spark: SparkSession, root: str) -> DataFrame:
    """The whole run as (stage, metric, value) rows: input sizes, every fold's score, the
    best setting, how many training and test rows all members predict, and each
    predictor's test error, null where nothing was scored."""
    run = grid_run(spark, root)
    predictors = compare_models(spark, root)

    def metrics(frame: DataFrame, stage: Column | str, names: dict[str, str]) -> DataFrame:
        stage = F.lit(stage) if isinstance(stage, str) else stage
        cells = [
            F.struct(stage.alias("stage"), F.lit(n).alias("metric"), F.col(c).cast("double").alias("value"))
            for n, c in names.items()
        ]
        return frame.select(F.inline(F.array(*cells)))

    def report() -> DataFrame:
        sizes = run.split.agg(F.count(F.lit(1)).alias("n_rows"), F.count("fold").alias("n_train"))
        sizes = sizes.withColumn("n_test", F.col("n_rows") - F.col("n_train"))
        best, _ = run.best()
        refit = TU.score_model(run.test, *run.best_vectors()).withColumn("param_id", F.lit(best.param_id))

        def coverage(rows: DataFrame) -> DataFrame:
            return B.report_by_parts(TU.bank_parts(rows, run.tuned.bank_dir), B.ensemble_coverage)

        scores = {n: n for n in ("n_rows", "n_unpredicted", "rmse")}
        complete = {n: n for n in ("n_rows", "n_complete")}
        parts = [
            metrics(sizes, "input", {n: n for n in ("n_rows", "n_train", "n_test")}),
            metrics(run.tuned.scores, F.concat_ws("_", F.lit("fold"), "param_id", "fold"), scores),
            metrics(refit, "best", {n: n for n in ("param_id", "n_unpredicted", "rmse")}),
            metrics(coverage(run.train), "ensemble_train", complete),
            metrics(coverage(run.test), "ensemble_test", complete),
            metrics(predictors, F.col("predictor"), {n: n for n in ("n_scored", "rmse")}),
        ]
        return reduce(DataFrame.unionByName, parts).coalesce(1)

    return storage.written_once(spark, run.folder, "run_report", report)


def score_new_ratings(spark: SparkSession, root: str, cutoff: str = CUTOFF) -> DataFrame:
    """Ratings that arrived since ``cutoff``, scored by the best model and the blender of
    the run over the older ones. Only the first call fits anything. A prediction is null
    where the model, or any member of the blend, lacks the user or the movie."""
    old, new = by_arrival(T.ratings(spark, root), cutoff)
    run = grid_run(spark, root, old)
    rows = new.select("user_id", "movie_id", "rating", "ts")
    missing = F.lit(None).cast("double")
    users, movies = (side.withColumn("model_id", F.lit(0)) for side in run.best_vectors())
    best_model, weights = B.pack_bank(users, movies, [0]), run.blender()
    out = run_dir(spark, "new_ratings")
    for part, bank in TU.bank_parts(rows, run.tuned.bank_dir):
        best = B.score_rows(part, best_model, "left")
        best = best.select(*rows.columns, F.get("predictions", F.lit(0)).alias("best_als"))
        vector = F.when(is_complete("predictions", bank.size), F.col("predictions"))
        blend = missing if weights is None else V.weighted_sum(vector, weights)
        B.score_rows(best, bank, "left").select(*best.columns, blend.alias("blend")).write.mode("append").parquet(out)
    return spark.read.parquet(out)


def compare_models_dev(spark: SparkSession, root: str) -> DataFrame:
    """The development run: the timestamp sample, a three-way split and a
    single setting (rank 8, regularisation 1, one iteration)."""
    sample = FD.sample_by_timestamp(T.ratings(spark, root))
    return compare(spark, sample, [DEV_SETTING], DEV_WEIGHTS, run_dir(spark, "compare_dev"))


BASELINE_ERROR_SQL = """
WITH r AS (SELECT *, epoch_us(ingested_at) < 1388534400000000 AS old FROM movie_ratings WHERE rating IS NOT NULL),
m AS (SELECT avg(rating) AS m FROM r WHERE old),
movie AS (SELECT movie_id, avg(rating) AS movie_mean, sum(rating - m) / (count(*) + 10) AS a
          FROM r, m WHERE old GROUP BY movie_id),
person AS (SELECT user_id, sum(rating - m - a) / (count(*) + 10) AS b
           FROM r JOIN movie USING (movie_id), m WHERE old GROUP BY user_id),
p AS (SELECT rating, m AS mean, movie_mean, m + coalesce(a, 0) + coalesce(b, 0) AS offsets
      FROM r CROSS JOIN m LEFT JOIN movie USING (movie_id) LEFT JOIN person USING (user_id) WHERE NOT old)
SELECT 'mean' AS predictor, count(*) AS n_rows, count(mean) AS n_scored, sqrt(avg((mean - rating) ^ 2)) AS rmse FROM p
UNION ALL
SELECT 'movie_mean', count(*), count(movie_mean), sqrt(avg((movie_mean - rating) ^ 2)) FROM p
UNION ALL
SELECT 'offsets', count(*), count(offsets), sqrt(avg((offsets - rating) ^ 2)) FROM p
"""
