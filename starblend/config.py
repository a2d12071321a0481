"""Session-level helpers: where jobs write, and when a side may be broadcast."""

from __future__ import annotations

import gc
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest estimated size, in bytes, of a join side that is broadcast to every
# executor. Above it the join shuffles and relies on adaptive skew handling.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def sized(table: DataFrame, row_bytes: int, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``table`` marked for broadcast if its counted rows, of about ``row_bytes`` each,
    fit into ``max_bytes``. The other side's rows of a frequent key then stay spread out;
    beyond the bound the join shuffles."""
    return F.broadcast(table) if table.count() * row_bytes <= max_bytes else table


def free_unused(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files and cached blocks of models and tables that
    nothing refers to any more. Otherwise it waits until the driver's memory fills up, and a
    series of jobs fills the disks before that."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder jobs write to: the session's checkpoint folder.

    On a cluster this must be a shared file system named by
    ``spark.checkpoint.dir``. Only in local mode, when nothing is set, a fresh
    temporary folder is created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for this job"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starblend-"))
        path = sc.getCheckpointDir()
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark).rstrip('/')}/starblend/{name}-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, name: str) -> str:
    """The shared folder of job ``name``, the same in every session whose
    ``spark.checkpoint.dir`` is the same, so that a later session finds its results."""
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{root.rstrip('/')}/starblend/{name}"
