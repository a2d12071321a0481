"""Rating-feed jobs: SQL oracles, plus properties for the sketches and splits."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck, sf_dir
from starblend.operators import feed as FD
from starblend.plans import feed as P

CASES = [
    ("invalid_ratings", P.INVALID_RATINGS_SQL, None),
    ("sample_by_timestamp", P.SAMPLE_BY_TIMESTAMP_SQL, None),
    ("ratings_as_of", P.RATINGS_AS_OF_SQL, ["user_id", "movie_id"]),
    ("repeated_pairs", P.REPEATED_PAIRS_SQL, ["user_id", "movie_id"]),
    ("rating_histogram", P.RATING_HISTOGRAM_SQL, None),
    ("late_rows", P.LATE_ROWS_SQL, None),
    ("dataset_profile", P.DATASET_PROFILE_SQL, None),
    ("movie_rating_stats", P.MOVIE_RATING_STATS_SQL, ["movie_id"]),
    ("user_activity_stats", P.USER_ACTIVITY_STATS_SQL, ["user_id"]),
    ("param_grid", P.PARAM_GRID_SQL, ["param_id"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, sql, keys):
    root = sf_dir(scale)
    assert_same(getattr(P, name)(spark, root), root, sql, key_cols=keys)


def test_approx_distinct_raters_within_bounds(spark):
    root = sf_dir("sf0.1")
    got = {r[0]: r[1] for r in P.approx_distinct_raters(spark, root).collect()}
    exact = dict(
        duck(root)
        .execute("SELECT movie_id, count(DISTINCT user_id) FROM movie_ratings GROUP BY 1")
        .fetchall()
    )
    assert got.keys() == exact.keys()
    for m, n in exact.items():
        if n < 100:
            assert got[m] == n
        else:
            assert abs(got[m] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark):
    root = sf_dir("sf0.01")
    got = {r[0]: r[1:] for r in P.approx_rating_quantiles(spark, root).collect()}
    rows = (
        duck(root)
        .execute("SELECT movie_id, list(rating) FROM movie_ratings WHERE rating IS NOT NULL GROUP BY 1")
        .fetchall()
    )
    assert len(got) == len(rows)
    for movie, values in rows:
        n = len(values)
        for q, v in zip((0.25, 0.5, 0.75), got[movie]):
            assert v in values
            at_or_below = sum(1 for x in values if x <= v)
            below = sum(1 for x in values if x < v)
            # some rank occupied by v lies within 1% of n of the exact rank
            assert below - 0.01 * n - 1 <= q * n <= at_or_below + 0.01 * n + 1


def test_row_index_is_gapless_and_ordered(spark):
    root = sf_dir("odd")
    df = P.row_index(spark, root).orderBy("row_index").collect()
    assert [r["row_index"] for r in df] == list(range(len(df)))
    keys = [(r["ingested_at"], r["user_id"], r["movie_id"]) for r in df]
    assert keys == sorted(keys)
    n = duck(root).execute("SELECT count(*) FROM movie_ratings").fetchall()[0][0]
    assert len(df) == n


def test_weighted_split_shares_and_repeatability(spark):
    root = sf_dir("sf0.1")
    a = P.weighted_split(spark, root)
    n = a.count()
    shares = {r["split"]: r["count"] / n for r in a.groupBy("split").count().collect()}
    assert sorted(shares) == [0, 1, 2, 3, 4]
    assert all(abs(s - 0.2) < 0.01 for s in shares.values())
    b = P.weighted_split(spark, root).repartition(7)
    diff = a.exceptAll(b).count() + b.exceptAll(a).count()
    assert diff == 0
    # identical rows share a split
    clash = a.groupBy("user_id", "movie_id", "rating", "ts").agg(F.count_distinct("split").alias("k"))
    assert clash.where("k > 1").count() == 0
    bad_fold = a.where("(split = 0 AND fold IS NOT NULL) OR (split > 0 AND fold <> split - 1)")
    assert bad_fold.count() == 0


def test_three_way_split(spark):
    root = sf_dir("sf0.1")
    a = P.weighted_split(spark, root, weights=(0.2, 0.4, 0.4), seed=7)
    n = a.count()
    shares = {r["split"]: r["count"] / n for r in a.groupBy("split").count().collect()}
    assert abs(shares[0] - 0.2) < 0.01 and abs(shares[1] - 0.4) < 0.01 and abs(shares[2] - 0.4) < 0.01


def test_training_sets(spark):
    root = sf_dir("sf0.1")
    splits = P.weighted_split(spark, root)
    sets = P.training_sets(spark, root)
    n = splits.count()
    non_test = splits.where("split > 0").count()
    assert sets.count() == 4 * non_test
    per = {r[0]: r[1] / n for r in sets.groupBy("held_out_fold").count().collect()}
    assert abs(per[None] - 0.8) < 0.01
    for i in range(4):
        assert abs(per[i] - 0.6) < 0.01
    assert sets.where("held_out_fold IS NULL").exceptAll(
        splits.where("split > 0").select(F.lit(None).cast("int").alias("held_out_fold"), "user_id", "movie_id", "rating", "ts")
    ).count() == 0


def test_rating_problem_order(spark):
    # made-up rows covering each rule
    rows = [
        (1, 1, None, None, "2015-01-01 00:00:00"),
        (1, 2, 3.0, None, "2015-01-01 00:00:00"),
        (1, 3, 6.0, 5, "2015-01-01 00:00:00"),
        (1, 4, 3.7, 5, "2015-01-01 00:00:00"),
        (1, 5, 0.0, 5, "2015-01-01 00:00:00"),
        (1, 6, 4.5, 5, "2015-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long, s string").select(
        "user_id", "movie_id", "rating", "ts", F.to_timestamp("s").alias("ingested_at")
    )
    got = {r.movie_id: r.reason for r in FD.with_problem(df).collect()}
    assert got == {1: "null_rating", 2: "null_ts", 3: "rating_range", 4: "rating_grid", 5: "rating_range", 6: None}
