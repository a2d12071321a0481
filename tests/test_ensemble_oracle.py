"""Stored-ensemble jobs against plain-SQL statements of the same results."""

import pytest

from conftest import assert_same, sf_dir
from starblend.plans import ensemble as E

CASES = [
    ("member_predictions", E.MEMBER_PREDICTIONS_SQL, ["user_id", "movie_id", "model_id"]),
    ("ensemble_vectors", E.ENSEMBLE_VECTORS_SQL, ["user_id", "movie_id"]),
    ("labeled_examples", E.LABELED_EXAMPLES_SQL, None),
    ("member_rmse", E.MEMBER_RMSE_SQL, ["model_id"]),
    ("member_rmse_literal", E.MEMBER_RMSE_LITERAL_SQL, ["model_id"]),
    ("ensemble_coverage", E.ENSEMBLE_COVERAGE_SQL, None),
    ("interquartile_mean", E.INTERQUARTILE_MEAN_SQL, ["user_id", "movie_id"]),
    ("median_literal", E.MEDIAN_LITERAL_SQL, ["user_id", "movie_id"]),
    ("median_textbook", E.MEDIAN_TEXTBOOK_SQL, ["user_id", "movie_id"]),
    ("round_to_half", E.ROUND_TO_HALF_SQL, ["user_id", "movie_id"]),
    ("bucket_histogram", E.BUCKET_HISTOGRAM_SQL, ["user_id", "movie_id"]),
    ("vote_literal", E.VOTE_LITERAL_SQL, ["user_id", "movie_id"]),
    ("vote_textbook", E.VOTE_TEXTBOOK_SQL, ["user_id", "movie_id"]),
    ("blend_predictions", E.BLEND_PREDICTIONS_SQL, ["user_id", "movie_id"]),
    ("evaluate_blend", E.EVALUATE_BLEND_SQL, None),
    ("cold_start_ratings", E.COLD_START_RATINGS_SQL, ["user_id", "movie_id", "model_id"]),
    ("validate_factor_bank", E.VALIDATE_FACTOR_BANK_SQL, ["side", "model_id", "id"]),
    ("mean_cv_score", E.MEAN_CV_SCORE_SQL, ["param_id"]),
    ("best_setting", E.BEST_SETTING_SQL, None),
    ("save_blender", E.SAVE_BLENDER_SQL, ["model_id"]),
    ("score_stored_ensemble", E.SCORE_STORED_ENSEMBLE_SQL, ["predictor"]),
    ("member_prediction_profile", E.MEMBER_PREDICTION_PROFILE_SQL, ["model_id"]),
    ("blender_iterations", E.BLENDER_ITERATIONS_SQL, None),
    ("blend_error_by_popularity", E.BLEND_ERROR_BY_POPULARITY_SQL, ["band"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, sql, keys):
    root = sf_dir(scale)
    df = getattr(E, name)(spark, root)
    assert_same(df, root, sql, key_cols=keys)
