"""Loading the stored tables of a rating project.

A tables folder holds one Parquet file (or folder) per table, named
``<table>.parquet``: the rating feed ``movie_ratings``, raw landed lines
``rating_lines``, the factor bank ``user_factors`` / ``movie_factors``, the
tuning grid ``als_grid``, the member list ``member_models``, the stored
blender ``blend_weights`` and the catalogue ``movies``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the tables folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movie_ratings")


def rating_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rating_lines")


def user_factors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "user_factors")


def movie_factors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movie_factors")


def als_grid(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "als_grid")


def member_models(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "member_models")


def blend_weights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "blend_weights")


def movies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movies")
