"""Features from a rating's past, movies liked together, and how far the blender can be trusted."""

import numpy as np
import pytest

from conftest import assert_same, sf_dir
from starblend.operators import co_rated as CR
from starblend.operators.confidence import times_drawn
from starblend.plans import ensemble as E
from starblend.plans import feed as FP
from starblend.plans import recommendations as RC
from starblend.plans import trust
from starblend.sources import tables as T


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_equals_sql(spark, scale):
    root = sf_dir(scale)
    assert_same(FP.rating_history_features(spark, root), root, FP.RATING_HISTORY_FEATURES_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_co_rated_equals_sql(spark, scale):
    root = sf_dir(scale)
    assert_same(RC.co_rated_movies(spark, root), root, RC.CO_RATED_MOVIES_SQL, key_cols=["movie_id", "place"])


def test_pairs_of_a_heavy_rater_in_blocks(spark):
    likes = spark.range(300).selectExpr("1L user_id", "id * 3 movie_id").union(spark.range(40).selectExpr("2L", "id * 3"))
    found = {(r.a, r.b): r.n_both for r in CR.liked_together(likes, block=7).collect()}
    assert found == {(3 * a, 3 * b): 2 if b < 40 else 1 for a in range(300) for b in range(a + 1, 300)}


def test_empty_feed(spark, tmp_path):
    root = sf_dir("sf0.001")
    for name in ("movie_ratings", "user_factors", "movie_factors", "member_models", "blend_weights"):
        rows = T.read_table(spark, root, name)
        (rows.limit(0) if name == "movie_ratings" else rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (FP.rating_history_features, RC.co_rated_movies, trust.calibrate_blend):
        assert job(spark, str(tmp_path)).count() == 0
    rows = trust.compare_with_confidence(spark, str(tmp_path)).collect()
    assert len(rows) > 5 and {tuple(r)[1:] for r in rows} == {(0, None, None, None)}


def test_users_are_drawn_like_a_poisson_variable():
    times = times_drawn(np.arange(1000, dtype=np.uint64), 999)
    assert times.shape == (1000, 999)
    assert abs(times.mean() - 1) < 0.01 and abs(times.var() - 1) < 0.01
    assert abs(np.corrcoef(times[:, :40].T) - np.eye(40)).max() < 0.2


def test_intervals_equal_repeated_sampling(spark):
    root = sf_dir("sf0.01")
    found = {r.predictor: r for r in trust.compare_with_confidence(spark, root).collect()}
    rows = E.labeled_examples(spark, root).toPandas()
    members = T.member_models(spark, root).toPandas()["model_id"].drop_duplicates().sort_values().tolist()
    assert found.keys() == set(E.PREDICTORS[1:]) | {f"member_{m}" for m in members}
    matrix = np.array(rows["predictions"].tolist())
    user = np.unique(rows["user_id"], return_inverse=True)[1]
    rating = rows["rating"].to_numpy()
    blend = matrix @ np.array(E.stored_weights(spark, root, members))
    rng = np.random.default_rng(5)
    draws = rng.multinomial(user.max() + 1, np.full(user.max() + 1, 1 / (user.max() + 1)), size=4000)
    own, base, n = (draws @ np.bincount(user, w) for w in ((rating - matrix[:, 0]) ** 2, (rating - blend) ** 2, np.ones(len(rating))))
    low, high = np.quantile(np.sqrt(own / n) - np.sqrt(base / n), [0.025, 0.975])
    got = found[f"member_{members[0]}"]
    difference = np.sqrt(np.mean((rating - matrix[:, 0]) ** 2)) - np.sqrt(np.mean((rating - blend) ** 2))
    assert got.n_rows == len(rows) and got.difference == pytest.approx(difference)
    assert abs(got.low - low) < 0.1 * (high - low) and abs(got.high - high) < 0.1 * (high - low)


def rising_fit(totals, counts):
    """Least-squares rising curve on a single machine: merge neighbours that fall."""
    blocks = []
    for total, n in zip(totals, counts):
        blocks.append([total, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.concatenate([np.full(size, total / n) for total, n, size in blocks])


def test_calibration_equals_a_single_machine_fit(spark, tmp_path):
    root = sf_dir("sf0.01")
    found = trust.calibrate_blend(spark, root, str(tmp_path / "out"))
    got = found.toPandas().set_index(["user_id", "movie_id"])
    ratings = T.ratings(spark, root).where("rating is not null").toPandas()
    rows = ratings.merge(E.blend_predictions(spark, root).toPandas(), on=["user_id", "movie_id"])
    levels = rows.groupby("value")["rating"].agg(["sum", "count"])
    curve = dict(zip(levels.index, rising_fit(levels["sum"], levels["count"])))
    assert len(got) == len(rows.drop_duplicates(["user_id", "movie_id"]))
    want = rows.drop_duplicates(["user_id", "movie_id"]).set_index(["user_id", "movie_id"])["value"].map(curve)
    assert np.allclose(got["calibrated"], want.reindex(got.index))
    later = spark.createDataFrame([(float(got["value"].min()) - 9,), (float(got["value"].max()) + 9,)], "value double")
    ends = sorted(r.calibrated for r in trust.calibrated(later, str(tmp_path / "out/curve")).collect())
    assert ends == pytest.approx([got["calibrated"].min(), got["calibrated"].max()])
