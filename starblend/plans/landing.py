"""Jobs over landed rating files: ingestion with a quarantine, header and
duplicate-line reports, and scoring landed rows with the stored ensemble.
Each takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T_

from starblend.config import run_dir
from starblend.functions import vectors as V
from starblend.functions.vectors import is_complete
from starblend.operators import bank as B
from starblend.plans import ensemble as E
from starblend.plans.ensemble import load_bank, stored_weights
from starblend.sources import rating_files as RF
from starblend.sources import tables as T

ACCEPTED_SCHEMA = T_.StructType(
    [
        T_.StructField("line_no", T_.LongType()),
        T_.StructField("user_id", T_.IntegerType()),
        T_.StructField("movie_id", T_.IntegerType()),
        T_.StructField("rating", T_.DoubleType()),
        T_.StructField("ts", T_.LongType()),
        T_.StructField("file_path", T_.StringType()),
    ]
)

QUARANTINE_SCHEMA = T_.StructType(
    [
        T_.StructField("line_no", T_.LongType()),
        T_.StructField("line", T_.StringType()),
        T_.StructField("reason", T_.StringType()),
        T_.StructField("file_path", T_.StringType()),
    ]
)


def ingest_to(spark: SparkSession, root: str, out: str) -> tuple[str, str]:
    """Parse the landed lines into ``out/ratings`` and ``out/quarantine``."""
    ratings_dir, quarantine_dir = f"{out}/ratings", f"{out}/quarantine"
    RF.ingest(RF.parse_lines(T.rating_lines(spark, root)), ratings_dir, quarantine_dir)
    return ratings_dir, quarantine_dir


def ingest_rating_files(spark: SparkSession, root: str) -> DataFrame:
    """Load landed files into a ratings table and a quarantine table; return
    the accepted rows as read back from the ratings table."""
    ratings_dir, _ = ingest_to(spark, root, run_dir(spark, "landing"))
    return spark.read.schema(ACCEPTED_SCHEMA).parquet(ratings_dir).select(
        "file_path", "line_no", "user_id", "movie_id", "rating", "ts"
    )


def quarantine_rating_lines(spark: SparkSession, root: str) -> DataFrame:
    """Non-header lines that fail parsing, with the first rule each breaks."""
    return RF.rejected(RF.parse_lines(T.rating_lines(spark, root)))


def file_header_lines(spark: SparkSession, root: str) -> DataFrame:
    """The header of each comma-layout file and whether it is standard."""
    return RF.header_lines(T.rating_lines(spark, root))


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines repeated verbatim within a file."""
    return RF.duplicate_lines(T.rating_lines(spark, root))


def score_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: lines, accepted rows, rows the blended ensemble scores
    and its RMSE on them."""
    parsed = RF.parse_lines(T.rating_lines(spark, root)).select(
        "file_path",
        F.col("user_id").cast("long").alias("user_id"),
        F.col("movie_id").cast("long").alias("movie_id"),
        "rating",
        F.col("reason").isNull().alias("ok"),
    )
    bank = load_bank(spark, root)
    w = stored_weights(spark, root, bank.members)
    scored = B.score_rows(parsed, bank, "left")
    value = F.when(
        F.col("ok") & is_complete("predictions", bank.size), V.weighted_sum("predictions", w)
    )
    err2 = F.pow(F.col("rating") - value, 2)
    return scored.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("ok").alias("n_accepted"),
        F.count(value).alias("n_scored"),
        F.sqrt(F.avg(err2)).alias("rmse"),
    )


# -- SQL statements of the same results --------------------------------------

_PARSE_CTE = r"""
digits AS (SELECT '%(src)s' AS src, '%(dst)s' AS dst),
body AS (
  SELECT file_path, line_no, line,
    regexp_replace(line, '\r$', '') AS text
  FROM rating_lines
  WHERE NOT (suffix(file_path, '.csv') AND line_no = 1)),
split AS (
  SELECT *,
    CASE WHEN suffix(file_path, '.csv') THEN string_split(text, ',')
         WHEN suffix(file_path, '.dat') THEN string_split(text, '::') END AS parts
  FROM body),
trimmed AS (
  SELECT *,
    coalesce(list_position(list_transform(list_reverse(parts), lambda x: x <> ''), true), 0) AS last
  FROM split),
fields AS (
  SELECT *, CASE WHEN last = 0 THEN [] ELSE parts[1:len(parts) - last + 1] END AS f
  FROM trimmed),
typed AS (
  SELECT file_path, line_no, line,
    regexp_matches(text, '^\s*$') AS blank,
    coalesce(len(f), -1) AS n,
    CASE WHEN regexp_full_match(f[1], '[+-]?\p{Nd}+')
         THEN try_cast(translate(f[1], (SELECT src FROM digits), (SELECT dst FROM digits)) AS INTEGER) END AS user_id,
    CASE WHEN regexp_full_match(f[2], '[+-]?\p{Nd}+')
         THEN try_cast(translate(f[2], (SELECT src FROM digits), (SELECT dst FROM digits)) AS INTEGER) END AS movie_id,
    CASE WHEN regexp_full_match(f[3], '[\x00-\x20]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\x00-\x20]*')
         THEN try_cast(regexp_extract(f[3], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(f[4], '[+-]?\p{Nd}+')
         THEN try_cast(translate(f[4], (SELECT src FROM digits), (SELECT dst FROM digits)) AS BIGINT) END AS ts
  FROM fields),
parsed AS (
  SELECT *,
    CASE WHEN blank THEN 'blank'
         WHEN n <> 4 THEN 'field_count'
         WHEN user_id IS NULL THEN 'user_id'
         WHEN movie_id IS NULL THEN 'movie_id'
         WHEN rating IS NULL THEN 'rating'
         WHEN ts IS NULL THEN 'ts' END AS reason
  FROM typed)
""" % {"src": RF._DIGITS_FROM, "dst": RF._DIGITS_TO}

INGEST_RATING_FILES_SQL = (
    "WITH " + _PARSE_CTE
    + "SELECT file_path, line_no, user_id, movie_id, rating, ts FROM parsed WHERE reason IS NULL"
)

QUARANTINE_RATING_LINES_SQL = (
    "WITH " + _PARSE_CTE
    + "SELECT file_path, line_no, line, reason FROM parsed WHERE reason IS NOT NULL"
)

FILE_HEADER_LINES_SQL = r"""
SELECT file_path, max(CASE WHEN line_no = 1 THEN line END) AS header,
  coalesce(lower(regexp_replace(regexp_replace(regexp_replace(
      max(CASE WHEN line_no = 1 THEN line END), '^\x{FEFF}', ''), '\r$', ''), '^\s+|\s+$', '', 'g'))
    = 'userid,movieid,rating,timestamp', false) AS standard,
  count(*) AS n_lines
FROM rating_lines WHERE suffix(file_path, '.csv') GROUP BY file_path
"""

DUPLICATE_LINES_SQL = r"""
SELECT file_path, regexp_replace(line, '\r$', '') AS line, count(*) AS n_copies,
  min(line_no) AS first_line_no
FROM rating_lines
WHERE NOT regexp_matches(regexp_replace(line, '\r$', ''), '^\s*$')
GROUP BY file_path, regexp_replace(line, '\r$', '')
HAVING count(*) >= 2
"""

SCORE_LANDED_FILES_SQL = (
    "WITH " + _PARSE_CTE + ", acc AS (SELECT file_path, CAST(user_id AS BIGINT) AS user_id, "
    "CAST(movie_id AS BIGINT) AS movie_id, rating FROM parsed WHERE reason IS NULL), "
    + E.member_predictions_cte("SELECT DISTINCT user_id, movie_id FROM acc")
    + E._BLEND_CTE
    + """SELECT p.file_path, count(*) AS n_lines, count(*) FILTER (WHERE p.reason IS NULL) AS n_accepted,
  count(b.value) AS n_scored, sqrt(avg((p.rating - b.value) ^ 2)) AS rmse
FROM parsed p
LEFT JOIN blend b ON p.reason IS NULL AND b.user_id = p.user_id AND b.movie_id = p.movie_id
GROUP BY p.file_path"""
)
