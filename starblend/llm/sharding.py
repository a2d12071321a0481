"""Contiguous shards of nearly equal byte size.

Documents are put in the order of their ids by a range partitioning. Every
partition's byte total gives the bytes before it, and a running sum inside it the
bytes before each document. The line of all bytes is cut at equal distances, and a
document belongs to the shard that its middle byte falls into. A shard therefore
differs from the target by at most the size of one document. Only ids and sizes
are moved, not texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starblend.llm.prefix_sums import partition_bases
from starblend.llm.storage import stored

# Bytes that a document takes in a shard besides its text.
OVERHEAD_BYTES = 16


def assign_shards(
    docs: DataFrame,
    shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    overhead: int = OVERHEAD_BYTES,
) -> DataFrame:
    """Place every row: (id, size, text_crc32, shard, slot).

    ``size`` is the text's UTF-8 length plus ``overhead``; a null text is empty.
    ``shard`` counts from 0, and ``slot`` numbers a shard's rows from 0 without gaps.
    Rows are in the order of id (null first), then checksum and size; equal rows
    take neighbouring slots. A table with fewer rows than shards leaves some shards
    empty. Other columns are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    light = docs.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    order = ["id", "text_crc32", "size"]
    light = stored(light.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "sizes")

    bases = partition_bases(light.groupBy("part").agg(F.sum("size").alias("size"), F.count("*").alias("rows")), "part", "size", "rows")
    inside = W.partitionBy("part").orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    placed = stored(
        light.join(F.broadcast(bases.withColumnRenamed("part", "base_part")), F.col("part") == F.col("base_part"))
        .select(
            "id",
            "size",
            "text_crc32",
            "size_total",
            (F.col("size_before") + F.coalesce(F.sum("size").over(inside), F.lit(0))).alias("before"),
            (F.col("rows_before") + F.count("*").over(inside)).alias("position"),
        )
        .selectExpr(
            "id",
            "size",
            "text_crc32",
            "position",
            f"cast(least(floor((before + size / 2) * {int(shards)} / size_total), {int(shards) - 1}) as int) shard",
        ),
        "places",
    )
    firsts = placed.groupBy(F.col("shard").alias("first_shard")).agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(firsts), F.col("shard") == F.col("first_shard")).select(
        F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )


def write_shards(docs: DataFrame, places: DataFrame, path: str, id_column: str = "doc_id") -> None:
    """Write ``docs`` to one folder per shard (``shard=<n>``), in slot order.

    ``places`` is the result of ``assign_shards`` for the same rows, whose ids must
    be unique and not null.
    """
    places = places.select(F.col(id_column).alias("placed_id"), "shard", "slot")
    rows = docs.drop("shard", "slot").join(places, docs[id_column] == F.col("placed_id")).drop("placed_id")
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
