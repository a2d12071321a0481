import datetime
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]

TABLES = [
    "movie_ratings",
    "rating_lines",
    "user_factors",
    "movie_factors",
    "als_grid",
    "member_models",
    "blend_weights",
    "movies",
]


def sf_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("starblend-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="starblend-test-"))
    yield session
    session.stop()


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return sorted((_norm(tuple(r)) for r in df.collect()), key=_key)


def rows_of_duck(root, sql):
    return sorted((_norm(tuple(r)) for r in duck(root).execute(sql).fetchall()), key=_key)


def assert_same(df, root, sql, tol=1e-5, key_cols=None):
    """Compare a Spark result with a DuckDB statement row by row."""
    got = df.collect()
    want = duck(root).execute(sql).fetchall()
    assert len(got) == len(want), (len(got), len(want))
    if key_cols is not None:
        names = df.columns
        idx = [names.index(c) for c in key_cols]
        got_map = {tuple(r[i] for i in idx): _norm(tuple(r)) for r in got}
        want_map = {tuple(r[i] for i in idx): _norm(tuple(r)) for r in want}
        assert got_map.keys() == want_map.keys()
        bad = [k for k in got_map if not _close(got_map[k], want_map[k], tol)]
        assert not bad, [(got_map[k], want_map[k]) for k in bad[:5]]
        return
    g = sorted((_norm(tuple(r)) for r in got), key=_key)
    w = sorted((_norm(tuple(r)) for r in want), key=_key)
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b, tol)]
    assert not bad, bad[:5]
