"""Intermediate tables, and joins whose smaller side is broadcast only when its
measured size allows it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starblend.config import DEFAULT_BROADCAST_BYTES, run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    What follows then starts from files that outlive any executor, instead of
    repeating the work behind ``df``.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def single_row_batches(spark: SparkSession) -> SparkSession:
    """A session with the same settings that hands rows to Python one by one. Rows that hold
    whole files would otherwise be gathered first, as many as a task reads."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    return session


def sized(df: DataFrame, row_bytes: int, limit: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark a stored table for broadcast if its rows take at most ``limit`` bytes;
    otherwise leave it to a shuffle join."""
    return F.broadcast(df) if df.count() * row_bytes <= limit else df
