"""Blenders against NumPy on the collected stacking rows, and the batched
combiners against the native expressions."""

import math

import numpy as np
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import sf_dir
from starblend.functions import vectors as V
from starblend.plans import ensemble as E


@pytest.fixture(scope="module")
def stacking(spark):
    root = sf_dir("sf0.01")
    rows = E.labeled_examples(spark, root).select("rating", "predictions").collect()
    x = np.array([r.predictions for r in rows])
    y = np.array([r.rating for r in rows])
    return root, x, y


def test_ridge_matches_numpy(spark, stacking):
    root, x, y = stacking
    n = len(y)
    want = np.linalg.solve(x.T @ x / n + 1e-3 * np.eye(x.shape[1]), x.T @ y / n)
    got = [r.weight for r in E.train_blender_ridge(spark, root).orderBy("model_id").collect()]
    assert np.allclose(got, want, rtol=1e-8, atol=1e-10)


def test_sgd_literal_matches_row_form(spark, stacking):
    root, x, y = stacking
    w = np.zeros(x.shape[1])
    with np.errstate(all="ignore"):
        for t in range(1, 101):
            w = w - (1 / math.sqrt(t)) * (x * (x @ w - y)[:, None]).mean(axis=0)
    got = [r.weight for r in E.train_blender_sgd_literal(spark, root).orderBy("model_id").collect()]
    for g, e in zip(got, w):
        if math.isfinite(e):
            assert math.isclose(g, e, rel_tol=1e-6)
        else:
            assert (math.isnan(e) and math.isnan(g)) or g == e


def test_step_bound_and_iterations(spark, stacking):
    root, x, y = stacking
    lam = np.linalg.eigvalsh(x.T @ x / len(y)).max()
    row = E.blender_step_bound(spark, root).first()
    assert row.n_rows == len(y)
    assert math.isclose(row.lambda_max, lam, rel_tol=1e-9)
    assert math.isclose(row.max_stable_step, 2 / lam, rel_tol=1e-9)
    it = E.blender_iterations(spark, root).first()
    assert it.n_rows == len(y) and it.iterations == max(5, 10_000_000 // len(y) + 1)


def test_examples_from_the_definitions(spark):
    # made-up vectors whose combined values are worked out by hand
    df = spark.createDataFrame(
        [([1.0, 2.0, 3.0, 4.0],), ([1.0, 2.0, 3.0, 4.0, 5.0],), ([3.0, 3.1, 2.9, 5.0],), ([1.0, 1.0, 2.0, 4.0],),
         ([-0.3, -0.3, -0.8, 0.25],)],
        "p array<double>",
    )
    got = df.select(
        V.median_literal("p"), V.median_textbook("p"), V.vote_literal("p"), V.vote_textbook("p"), V.interquartile_mean("p")
    ).collect()
    assert got[0][0] == 3.5 and got[0][1] == 2.5 and got[0][4] == 2.5
    assert got[1][0] == 4.0 and got[1][4] == 2.5
    assert got[2][2] == 5.0 and got[2][3] == 3.0
    assert got[3][2] == 3.0
    assert got[4][3] == -0.5


vectors = st.lists(
    st.floats(min_value=-3, max_value=8, allow_nan=False, width=32).map(lambda v: round(v * 4) / 4 if v > 6 else v),
    min_size=1,
    max_size=9,
)


def test_caller_supplied_pandas_combiner(spark, stacking):
    import pandas as pd

    root, x, y = stacking

    @F.pandas_udf("double")
    def vector_mean(p: pd.Series) -> pd.Series:
        return p.map(lambda v: float(np.mean(v)))

    rows = E.labeled_examples(spark, root)
    got = E.evaluate_combiner(rows, vector_mean, "mean").first()
    want = math.sqrt(np.mean((y - x.mean(axis=1)) ** 2))
    assert got.n_rows == len(y) and got.n_scored == len(y)
    assert math.isclose(got.rmse, want, rel_tol=1e-9)


def _brute_ridge_cv(x, y, folds, reg):
    sse = 0.0
    scored = 0
    for k in np.unique(folds):
        train, test = folds != k, folds == k
        n = train.sum()
        if n == 0:
            continue
        xt, yt = x[train], y[train]
        w = np.linalg.solve(xt.T @ xt / n + reg * np.eye(x.shape[1]), xt.T @ yt / n)
        sse += float(((y[test] - x[test] @ w) ** 2).sum())
        scored += int(test.sum())
    return math.sqrt(sse / scored)
