"""Running sums over rows in a global order, from each partition's own total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def partition_bases(totals: DataFrame, key: str, *sums: str) -> DataFrame:
    """For a table with one row per partition: what all earlier partitions hold.

    Returns ``key`` and, for each column of ``sums``, its sum over the rows with a
    smaller key as ``<column>_before`` and over all rows as ``<column>_total``. One
    task orders these rows; there are only as many as partitions.
    """
    every = W.orderBy(key)
    earlier = every.rowsBetween(W.unboundedPreceding, -1)
    whole = every.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)

    def total(column: str, window) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0)).cast("long")

    return totals.select(
        key,
        *(total(c, earlier).alias(f"{c}_before") for c in sums),
        *(total(c, whole).alias(f"{c}_total") for c in sums),
    )
