"""Find benchmark passages in training documents by winnowing.

The fingerprints of a text are hashes of runs of ``GRAM`` words, thinned out: of all
runs inside a passage of ``SPAN`` words only the one with the smallest hash is kept.
Two texts that share a passage of that length share its fingerprint, wherever the
passage stands, so no such passage is missed.

1. One pass over the documents stores their fingerprints and word counts.
2. Documents that share a fingerprint with the benchmark are read once more.
3. Their hits are extended: all their passages are compared word by word with the
   benchmark's, and the words inside matching ones are counted.

Every step is a DataFrame operation. A run of words is hashed by joining pairs of
neighbouring hashes, and the smallest of a run is found by pairs in the same way, so
both take a few steps per word and not one per word of the run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starblend.llm.storage import sized, stored

SPAN = 13
GRAM = 6

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Words are runs of ASCII letters, digits and all characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """The words of a text, lower-cased in A-Z; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _paired(df: DataFrame, name: str, left: str, right: str, distance: int, join: Callable) -> DataFrame:
    later = F.slice(right, distance + 1, F.size(right) + 1)
    return df.withColumn(name, F.zip_with(left, later, join))


def combined(df: DataFrame, column: str, length: int, name: str, join: Callable) -> DataFrame:
    """Add ``name``: at each position of an array, ``join`` of the next ``length`` entries.

    Blocks of 1, 2, 4 ... entries are joined to the wanted length. Entries near the
    end cover what is left.
    """
    keep, block, size = df.columns, column, 1
    whole, covered = None, 0
    while length:
        if length & 1:
            if whole is None:
                df = df.withColumn(f"{name}_{size}_whole", F.col(block))
            else:
                df = _paired(df, f"{name}_{size}_whole", whole, block, covered, join)
            whole, covered = f"{name}_{size}_whole", covered + size
        length >>= 1
        if length:
            df = _paired(df, f"{name}_{size}_block", block, block, size, join)
            block, size = f"{name}_{size}_block", 2 * size
    return df.select(*keep, F.col(whole).alias(name))


def fingerprints(df: DataFrame, span: int, name: str, gram: int = GRAM) -> DataFrame:
    """Add ``name``: the distinct fingerprints of all passages of ``span`` words of
    the array ``words``."""
    keep, gram = df.columns, min(gram, span)
    df = combined(df, "words", gram, f"{name}_grams", lambda a, b: F.xxhash64(a, b))
    if gram == 1:
        df = df.withColumn(f"{name}_grams", F.transform("words", lambda w: F.xxhash64(w)))
    df = combined(df, f"{name}_grams", span - gram + 1, f"{name}_least", lambda a, b: F.least(a, b))
    full = F.slice(f"{name}_least", F.lit(1), F.greatest(F.size("words") - span + 1, F.lit(0)))
    return df.select(*keep, F.array_distinct(full).alias(name))


def passages(span: int) -> Column:
    """All passages of ``span`` words with the position of their first word."""
    starts = F.sequence(F.lit(1), F.size("words") - span + 1)
    found = F.transform(
        starts,
        lambda i: F.struct(i.alias("start"), F.lit(span).alias("n"), F.array_join(F.slice("words", i, span), " ").alias("passage")),
    )
    return F.when(F.size("words") >= span, found).otherwise(F.array().cast("array<struct<start:int,n:int,passage:string>>"))


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    span: int = SPAN,
) -> DataFrame:
    """Count the words of each document that stand in a passage of the benchmark.

    Returns (id, n_words, n_hit, items) with one row per document. A passage is any
    run of ``span`` words of an item; an item of fewer words is one passage.
    ``items`` has the ids, as sorted strings, of the items with a passage in the
    document. Null and empty texts have no words and no hits, on either side, and an
    empty benchmark hits nothing. Items without an id count for ``n_hit`` only. Ids
    may be null or repeated: each row is judged by its own text. Other columns are
    not read.
    """
    items = benchmark.select(
        F.col(item_column).cast("string").alias("item"), words_of(F.col(item_text_column)).alias("words")
    ).where(F.size("words") > 0)
    items = stored(items.withColumn("span", F.least(F.size("words"), F.lit(span))), "benchmark-words")
    # Item lengths below ``span`` that occur: at most ``span`` numbers.
    spans = sorted(r["span"] for r in items.select("span").distinct().collect()) or [span]

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).withColumn("digest", F.xxhash64("text"))
    prints = texts.select("id", "digest", words_of(F.col("text")).alias("words"))
    known = []
    for n in spans:
        prints = fingerprints(prints, n, f"prints_{n}")
        known.append(fingerprints(items.where(F.col("span") == n), n, "prints").select(F.explode("prints").alias("print")))
    prints = stored(
        prints.select(
            "id", "digest", F.size("words").cast("long").alias("n_words"), F.flatten(F.array(*(f"prints_{n}" for n in spans))).alias("prints")
        ),
        "fingerprints",
    )
    wanted = known[0]
    for more in known[1:]:
        wanted = wanted.union(more)
    wanted = stored(wanted.distinct(), "benchmark-fingerprints")
    touched = stored(
        prints.select("id", "digest", F.explode("prints").alias("print"))
        .join(sized(wanted, 32), "print", "left_semi")
        .select(F.col("id").alias("hit_id"), F.col("digest").alias("hit_digest"))
        .distinct(),
        "touched-documents",
    )

    same = F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("digest") == F.col("hit_digest"))
    suspects = texts.join(sized(touched, 48), same).select("id", "digest", words_of(F.col("text")).alias("words"))
    known_passages = stored(
        items.select("item", F.inline(F.flatten(F.array(*(F.when(F.col("span") == n, passages(n)).otherwise(F.array().cast("array<struct<start:int,n:int,passage:string>>")) for n in spans)))))
        .groupBy("passage")
        .agg(F.collect_set("item").alias("items")),
        "benchmark-passages",
    )
    hits = (
        suspects.select("id", "digest", F.inline(F.flatten(F.array(*(passages(n) for n in spans)))))
        .join(sized(known_passages, 512), "passage")
        .groupBy(F.col("id").alias("hit_id"), F.col("digest").alias("hit_digest"))
        .agg(
            F.array_sort(F.collect_set(F.struct("start", "n"))).alias("found"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
    )

    def cover(done: Column, hit: Column) -> Column:
        stop = hit["start"] + hit["n"]
        new = F.greatest(stop - F.greatest(done["stop"], hit["start"]), F.lit(0))
        return F.struct(F.greatest(done["stop"], stop).alias("stop"), (done["words"] + new).alias("words"))

    nothing = F.struct(F.lit(0).alias("stop"), F.lit(0).alias("words"))
    hits = hits.select("hit_id", "hit_digest", "items", F.aggregate("found", nothing, cover, lambda d: d["words"]).alias("n_hit"))
    return prints.join(hits, same, "left").select(
        F.col("id").alias(id_column),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def contaminated() -> Column:
    """Whether at least a twentieth of a document's words stand in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
