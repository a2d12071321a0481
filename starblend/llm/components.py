"""Union-find grouping of linked ids: within a task on whole batches, and across
tasks by joins that hang every id under the smallest one it reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starblend.llm.storage import stored


class Forest:
    """Union-find over the numbers below ``size``; a root is its tree's smallest."""

    def __init__(self, size: int) -> None:
        self.parent = list(range(size))

    def find(self, x: int) -> int:
        parent = self.parent
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    def union(self, x: int, y: int) -> None:
        x, y = self.find(x), self.find(y)
        self.parent[max(x, y)] = min(x, y)


def _both_ways(links: DataFrame) -> DataFrame:
    return links.union(links.select("b", "a"))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Map linked ids to the smallest id they reach.

    ``links`` has two columns of ids, one link per row, in any order and direction.
    Returns (id, root) for every id that is not itself the root. Each pass first
    links the larger neighbours of an id to its smallest neighbour, then does the
    same for the smaller ones; the number of passes grows with the logarithm of
    the longest chain. Passes are stored tables, and only two numbers per pass
    (row count and a digest) come to the driver.
    """
    links = links.toDF("a", "b").where("a <> b")
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    seen = None
    while True:
        around = _both_ways(links)
        lowest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = around.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.greatest("b", "low").alias("x"), "low", "a")
        small = small.select(F.explode(F.array(F.struct("x", "low"), F.struct(F.col("a").alias("x"), "low"))).alias("e"))
        small = small.select(F.col("e.x").alias("a"), F.col("e.low").alias("b")).where("a <> b").distinct()
        links = stored(small, "links")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return links.toDF("id", "root")
        seen = state
