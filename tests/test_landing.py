"""Landed rating files: parsing rules on hand-made lines, and SQL oracles."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, sf_dir
from starblend.plans import landing as L
from starblend.sources import rating_files as RF

CASES = [
    ("ingest_rating_files", L.INGEST_RATING_FILES_SQL, ["file_path", "line_no"]),
    ("quarantine_rating_lines", L.QUARANTINE_RATING_LINES_SQL, ["file_path", "line_no"]),
    ("file_header_lines", L.FILE_HEADER_LINES_SQL, ["file_path"]),
    ("duplicate_lines", L.DUPLICATE_LINES_SQL, ["file_path", "line"]),
    ("score_landed_files", L.SCORE_LANDED_FILES_SQL, ["file_path"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, scale, name, sql, keys):
    root = sf_dir(scale)
    assert_same(getattr(L, name)(spark, root), root, sql, key_cols=keys)


# Made-up lines exercising each parsing rule.
LINES = [
    ("a.csv", 1, "\ufeffUserId,MovieId,Rating,Timestamp\r"),
    ("a.csv", 2, "1,10,3.5,940000000"),
    ("a.csv", 3, "1,20,5.0,940000046,"),
    ("a.csv", 4, "1,20,5.0"),
    ("a.csv", 5, "1,20,5.0,9,9"),
    ("a.csv", 6, ""),
    ("a.csv", 7, "  \r"),
    ("a.csv", 8, '"1",2,3.5,9'),
    ("a.csv", 9, "1,,3.5,9"),
    ("a.csv", 10, "99999999999,2,3.5,9"),
    ("a.csv", 11, "１２,3,4 ,5\r"),
    ("a.csv", 12, "1,2,abc,5"),
    ("a.csv", 13, "1,2,3, 5"),
    ("a.csv", 14, "1,2,3,1400000000000"),
    ("a.csv", 15, "+7,-8,.5,9"),
    ("a.csv", 16, "1::2::3::4"),
    ("a.csv", 17, "1,2,3,4,,"),
    ("b.dat", 1, "5::6::2.5::100"),
    ("b.dat", 2, "5::::2::100"),
    ("b.dat", 3, "5::6::2.5::100::"),
    ("b.dat", 4, "5,6,2.5,100"),
    ("b.dat", 5, "5::6::2.5::100\r\r"),
    ("b.dat", 6, "5\r::6::2.5::100"),
    ("b.dat", 7, "5::6::2.5\u2028::100"),
    ("b.dat", 8, "5::6::2.5::100\u2028"),
]

EXPECTED = {
    ("a.csv", 2): (1, 10, 3.5, 940000000, None),
    ("a.csv", 3): (1, 20, 5.0, 940000046, None),
    ("a.csv", 4): (None, None, None, None, "field_count"),
    ("a.csv", 5): (None, None, None, None, "field_count"),
    ("a.csv", 6): (None, None, None, None, "blank"),
    ("a.csv", 7): (None, None, None, None, "blank"),
    ("a.csv", 8): (None, None, None, None, "user_id"),
    ("a.csv", 9): (None, None, None, None, "movie_id"),
    ("a.csv", 10): (None, None, None, None, "user_id"),
    ("a.csv", 11): (12, 3, 4.0, 5, None),
    ("a.csv", 12): (None, None, None, None, "rating"),
    ("a.csv", 13): (None, None, None, None, "ts"),
    ("a.csv", 14): (1, 2, 3.0, 1400000000000, None),
    ("a.csv", 15): (7, -8, 0.5, 9, None),
    ("a.csv", 16): (None, None, None, None, "field_count"),
    ("a.csv", 17): (1, 2, 3.0, 4, None),
    ("b.dat", 1): (5, 6, 2.5, 100, None),
    ("b.dat", 2): (None, None, None, None, "movie_id"),
    ("b.dat", 3): (5, 6, 2.5, 100, None),
    ("b.dat", 4): (None, None, None, None, "field_count"),
    ("b.dat", 5): (None, None, None, None, "ts"),
    ("b.dat", 6): (None, None, None, None, "user_id"),
    ("b.dat", 7): (None, None, None, None, "rating"),
    ("b.dat", 8): (None, None, None, None, "ts"),
}


def test_parsing_rules(spark):
    lines = spark.createDataFrame(LINES, "file_path string, line_no long, line string")
    got = {}
    for r in RF.parse_lines(lines).collect():
        ok = r.reason is None
        got[(r.file_path, r.line_no)] = (
            (r.user_id, r.movie_id, r.rating, r.ts, None) if ok else (None, None, None, None, r.reason)
        )
    assert got == EXPECTED
    headers = RF.header_lines(lines).collect()
    assert [(h.file_path, h.standard, h.n_lines) for h in headers] == [("a.csv", True, 17)]


def test_ingest_is_idempotent(spark, tmp_path):
    root = sf_dir("sf0.01")
    out = str(tmp_path / "landing")
    first = L.ingest_to(spark, root, out)
    n1 = spark.read.parquet(first[0]).count()
    q1 = spark.read.parquet(first[1]).count()
    L.ingest_to(spark, root, out)
    assert spark.read.parquet(first[0]).count() == n1
    assert spark.read.parquet(first[1]).count() == q1
    total = spark.read.parquet(f"{root}/rating_lines.parquet").where(
        ~(F.col("file_path").endswith(".csv") & (F.col("line_no") == 1))
    ).count()
    assert n1 + q1 == total


def test_read_lines_numbers_each_file(spark, tmp_path):
    folder = tmp_path / "landed"
    folder.mkdir()
    # made-up rating files, one large enough to be read in several splits
    big = ["userId,movieId,rating,timestamp"] + [f"{i},{i % 97},{(i % 10) / 2 + 0.5},{900000000 + i}" for i in range(60000)]
    (folder / "big.csv").write_text("\n".join(big) + "\n")
    (folder / "small.dat").write_text("1::2::3.5::4\r\n5::6::2.0::7\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        lines = RF.read_lines(spark, str(folder))
        got = {(r.file_path.rsplit("/", 1)[-1], r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {("big.csv", i + 1): text for i, text in enumerate(big)}
    want[("small.dat", 1)] = "1::2::3.5::4\r"
    want[("small.dat", 2)] = "5::6::2.0::7\r"
    assert got == want
    parsed = RF.parse_lines(lines)
    assert parsed.where("reason IS NOT NULL").count() == 0
    assert parsed.count() == 60002


def test_read_ratings_csv(spark, tmp_path):
    p = tmp_path / "r.csv"
    p.write_text("userId,movieId,rating,timestamp\n1,10,3.5,940000000\n2,10,0.5,940000047\n")
    rows = RF.read_ratings_csv(spark, str(p)).collect()
    assert [tuple(r) for r in rows] == [(1, 10, 3.5, 940000000), (2, 10, 0.5, 940000047)]
    q = tmp_path / "r.dat"
    q.write_text("1::10::3.5::940000000\n")
    assert [tuple(r) for r in RF.read_ratings_csv(spark, str(q), sep="::", header=False).collect()] == [(1, 10, 3.5, 940000000)]
