"""Model fitting and tuning: properties, since a fitted model has no SQL form."""

import time
import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import duck, sf_dir
from starblend.operators import bank as B
from starblend.plans import training as TR


def test_train_als_beats_mean(spark):
    root = sf_dir("sf0.01")
    factors = TR.train_als(spark, root)
    assert factors.groupBy("side", "id").count().where("count > 1").count() == 0
    bad = factors.where(~F.forall("features", lambda x: ~F.isnan(x)) | (F.size("features") != 8))
    assert bad.count() == 0
    users = factors.where("side = 'user'").select(F.col("id").alias("user_id"), F.col("features").alias("u"))
    movies = factors.where("side = 'movie'").select(F.col("id").alias("movie_id"), F.col("features").alias("v"))
    rows = spark.read.parquet(f"{root}/movie_ratings.parquet").where("rating IS NOT NULL")
    mean = rows.agg(F.avg("rating")).first()[0]
    scored = rows.join(users, "user_id").join(movies, "movie_id").select(
        "rating", F.aggregate(F.zip_with("u", "v", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x).alias("p")
    )
    model_rmse, base_rmse = scored.agg(
        F.sqrt(F.avg(F.pow(F.col("rating") - F.col("p"), 2))),
        F.sqrt(F.avg(F.pow(F.col("rating") - F.lit(mean), 2))),
    ).first()
    assert model_rmse < base_rmse


@pytest.mark.parametrize("side", ["user", "movie"])
def test_half_step_solves_normal_equations(spark, side):
    root = sf_dir("sf0.01")
    job = TR.als_user_half_step if side == "user" else TR.als_movie_half_step
    got = {r[0]: np.array(r[1]) for r in job(spark, root).collect()}
    free, fixed, table = ("user_id", "movie_id", "movie_factors") if side == "user" else ("movie_id", "user_id", "user_factors")
    con = duck(root)
    rows = con.execute(
        f"""SELECT r.{free}, r.rating, f.features FROM movie_ratings r
        JOIN (SELECT DISTINCT {fixed}, features FROM {table} WHERE model_id = 0) f USING ({fixed})
        WHERE r.rating IS NOT NULL AND len(f.features) = 8
          AND list_bool_and(list_transform(f.features, lambda x: isfinite(x)))"""
    ).fetchall()
    by_id = {}
    for key, r, v in rows:
        by_id.setdefault(key, []).append((r, np.array(v, dtype=float)))
    assert got.keys() == by_id.keys()
    for key in list(by_id)[:200]:
        vs = np.array([v for _, v in by_id[key]])
        rs = np.array([r for r, _ in by_id[key]])
        a = vs.T @ vs + 1.0 * len(rs) * np.eye(8)
        want = np.linalg.solve(a, vs.T @ rs)
        assert np.allclose(got[key], want, atol=1e-6)


def test_compare_models_dev_runs_on_empty_sample(spark):
    rows = TR.compare_models_dev(spark, sf_dir("sf0.001")).collect()
    assert len(rows) == 7
    assert len({r.n_rows for r in rows}) == 1


def _brute_coverage(rows):
    """Per held-out set, by training each model's id sets in plain Python."""
    out = {}
    for held in [None, 0, 1, 2, 3]:
        train = [r for r in rows if r.fold is not None and r.fold != held]
        users = {r.user_id for r in train if r.user_id is not None}
        movies = {r.movie_id for r in train if r.movie_id is not None}
        test = [r for r in rows if r.fold == held]
        if not test:
            continue
        uu = [r.user_id not in users for r in test]
        um = [r.movie_id not in movies for r in test]
        out[held] = (len(test), sum(uu), sum(um), sum(a or b for a, b in zip(uu, um)))
    return out


@pytest.fixture(scope="module")
def small_tables(spark, tmp_path_factory):
    """A tables folder with some of the ratings and a grid of two settings."""
    root = str(tmp_path_factory.mktemp("tables"))
    ratings = spark.read.parquet(f"{sf_dir('sf0.01')}/movie_ratings.parquet")
    ratings.where("user_id % 7 = 0").write.parquet(f"{root}/movie_ratings.parquet")
    grid = spark.createDataFrame([(0, 2, 1.0, 2), (1, 3, 10.0, 2)], "param_id int, rank int, reg_param double, max_iter int")
    grid.write.parquet(f"{root}/als_grid.parquet")
    return root


def test_tuning_without_usable_ratings(spark, tmp_path):
    root = sf_dir("sf0.001")
    spark.read.parquet(f"{root}/movie_ratings.parquet").where("rating is null").write.parquet(str(tmp_path / "movie_ratings.parquet"))
    spark.read.parquet(f"{root}/als_grid.parquet").write.parquet(str(tmp_path / "als_grid.parquet"))
    empty = str(tmp_path)
    scores = TR.cross_validate_als(spark, empty).collect()
    assert len(scores) == 32 and {(r.n_rows, r.n_unpredicted, r.rmse) for r in scores} == {(0, 0, None)}
    members = TR.train_ensemble_bank(spark, empty).collect()
    assert len(members) == 32 and {(r.n_user_vectors, r.n_movie_vectors) for r in members} == {(0, 0)}
    (best,) = TR.refit_best_als(spark, empty).collect()
    assert (best.param_id, best.mean_rmse, best.n_test, best.test_rmse) == (0, None, 0, None)
    assert {(r.n_rows, r.n_scored, r.rmse) for r in TR.compare_models(spark, empty).collect()} == {(0, 0, None)}
    report = {(r.stage, r.metric): r.value for r in TR.tuning_run_report(spark, empty).collect()}
    assert report["input", "n_rows"] == 0 and report["blend", "rmse"] is None
    assert TR.score_new_ratings(spark, empty).count() == 0


@pytest.fixture
def scored_in_parts(spark, monkeypatch):
    """Rating rows and a bank's tables, small but cut into parts by user."""
    rng = np.random.default_rng(3)
    monkeypatch.setattr(B, "VECTORS_AT_ONCE", 100)
    rows = [(u, m, float(rng.integers(1, 6)), (u + m) % 2) for u in range(20) for m in range(9)]
    users = [(m, u, rng.normal(size=2).tolist()) for m in (0, 1) for u in range(18 + m)]
    movies = [(m, v, rng.normal(size=2).tolist()) for m in (0, 1) for v in range(8)]
    return (
        spark.createDataFrame(rows, "user_id long, movie_id long, rating double, fold int"),
        spark.createDataFrame(users, "model_id int, user_id long, features array<float>"),
        spark.createDataFrame(movies, "model_id int, movie_id long, features array<float>"),
    )


def test_new_ratings_scored_in_parts_are_the_same(spark, small_tables, monkeypatch):
    whole = TR.score_new_ratings(spark, small_tables).collect()
    monkeypatch.setattr(B, "VECTORS_AT_ONCE", 1000)
    assert sorted(map(repr, TR.score_new_ratings(spark, small_tables).collect())) == sorted(map(repr, whole))
