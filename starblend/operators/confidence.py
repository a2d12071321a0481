"""Confidence intervals for differences in error, by drawing users again and again.

Errors of one user are related, so users are drawn, not rows. A user is drawn 0, 1, 2 ...
times with the chances of a Poisson distribution of mean 1, from a hash of the user's id:
tasks need not agree on who is drawn, and the same rows always give the same interval.
All draws are made in one pass: a task multiplies its users' sums of squared errors with
the numbers of times that they are drawn, and passes on one row per draw.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DRAWS = 2000
# Users whose numbers of draws are held at once.
SLICE = 2048

# How often a user is drawn for each value of 16 random bits.
_CHANCES = np.cumsum([exp(-1) / factorial(k) for k in range(12)])
_TIMES = np.searchsorted(_CHANCES, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def times_drawn(seeds: np.ndarray, draws: int) -> np.ndarray:
    """How often the user of each 64-bit seed is drawn in each draw (seeds x draws)."""
    steps = np.arange(1, -(-draws // 4) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = seeds[:, None] + steps
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return _TIMES[x.view(np.uint16)][:, :draws]


def error_differences(rows: DataFrame, predictors: dict[str, Column], baseline: Column, draws: int = DRAWS) -> DataFrame:
    """(predictor, n_rows, difference, low, high): RMSE of each predictor minus that of
    ``baseline`` over the ``n_rows`` rows where both have a value, and its 95% interval.

    ``rows`` has ``user_id`` and ``rating``. Without rows, the last three are null.
    """
    sums = []
    for value in predictors.values():
        both = value.isNotNull() & baseline.isNotNull()
        sums += [F.count_if(both).cast("double")]
        sums += [F.coalesce(F.sum(F.when(both, F.pow(F.col("rating") - v, 2))), F.lit(0.0)) for v in (value, baseline)]
    names = [f"s{i}" for i in range(len(sums))]
    users = rows.groupBy("user_id").agg(F.array(*sums).alias("sums")).select(F.xxhash64("user_id").alias("seed"), "sums")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((draws + 1, len(names)))
        for batch in batches:
            seeds = batch.column(0).to_numpy().view(np.uint64)
            table = batch.column(1).flatten().to_numpy().reshape(len(seeds), len(names))
            total[0] += table.sum(axis=0)
            for low in range(0, len(seeds), SLICE):
                total[1:] += times_drawn(seeds[low : low + SLICE], draws).T.astype(np.float64) @ table[low : low + SLICE]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(draws + 1)), *map(pa.array, total.T)], names=["draw", *names])

    schema = ", ".join(["draw long", *(f"{n} double" for n in names)])
    drawn = users.mapInArrow(run, schema).groupBy("draw").agg(*(F.sum(n).alias(n) for n in names))
    per_predictor = F.array(
        *(
            F.struct(F.lit(name).alias("predictor"), F.col(names[3 * i]).alias("n"), F.col(names[3 * i + 1]).alias("own"), F.col(names[3 * i + 2]).alias("base"))
            for i, name in enumerate(predictors)
        )
    )
    difference = F.when(F.col("n") > 0, F.sqrt(F.col("own") / F.col("n")) - F.sqrt(F.col("base") / F.col("n")))
    rows_of_draws = drawn.select("draw", F.inline(per_predictor)).select("draw", "predictor", "n", difference.alias("difference"))
    all_rows, again = F.col("draw") == 0, F.when(F.col("draw") > 0, F.col("difference"))
    found = rows_of_draws.groupBy("predictor").agg(
        F.max(F.when(all_rows, F.col("n"))).cast("long").alias("n_rows"),
        F.max(F.when(all_rows, F.col("difference"))).alias("difference"),
        F.percentile(again, F.lit(0.025)).alias("low"),
        F.percentile(again, F.lit(0.975)).alias("high"),
    )
    listed = rows.sparkSession.createDataFrame([(n,) for n in predictors], "predictor string")
    return listed.join(F.broadcast(found), "predictor", "left").select(
        "predictor", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"), "difference", "low", "high"
    )
