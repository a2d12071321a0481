"""Genre reports, averages and comparisons of members and movies."""

import numpy as np
import pytest

from conftest import assert_same, sf_dir
from starblend.operators import genres as G
from starblend.plans import genres, training


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (genres.genre_accuracy, genres.GENRE_ACCURACY_SQL),
        (genres.genre_popularity, genres.GENRE_POPULARITY_SQL),
        (genres.top_movies_by_genre, genres.TOP_MOVIES_BY_GENRE_SQL),
        (training.baseline_error, training.BASELINE_ERROR_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_matches_sql(spark, folder, job, sql):
    assert_same(job(spark, sf_dir(folder)), sf_dir(folder), sql)


def test_genre_spelling_does_not_matter(spark):
    lists = [["Drama", " drama\t", None, "", "  "], ["WAR", "drama"], [], None]
    rows = spark.createDataFrame([(lst,) for lst in lists], "genres array<string>")
    assert [r[0] for r in rows.select(G.genre_names("genres")).collect()] == [["drama"], ["war", "drama"], [], []]


def test_baseline_without_old_rows_predicts_nothing(spark):
    rows = spark.sql("SELECT 1L user_id, 2L movie_id, 3D rating, 4L ts")
    from starblend.operators.baselines import average_predictors
    from starblend.plans.ensemble import score_predictors

    report = score_predictors(*average_predictors(rows.limit(0), rows)).collect()
    assert [(r.n_rows, r.n_scored, r.rmse) for r in report] == [(1, 0, None)] * 3
