"""The factor bank: an ensemble of matrix-factorisation members stored as tables.

``user_factors(model_id, user_id, features)`` and
``movie_factors(model_id, movie_id, features)`` hold one latent vector per
member and id. A member predicts a rating as the dot product of its two
vectors.

Scoring every member one by one would mean two joins per member (64 for 32
members). Instead the bank is *packed*: one row per id holding an array of
vectors in member order, NULL where the member lacks the id. Scoring any number
of members is then two joins, and the prediction vector is one ``zip_with``.
The movie side is small and is broadcast behind a counted size bound; the user
side is broadcast under the same bound or joined by shuffle, where adaptive
execution splits a heavy rater's partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starblend.config import DEFAULT_BROADCAST_BYTES, free_unused
from starblend.functions.vectors import dot, is_complete

# Vectors that are shuffled at once when large banks score rows, and the most parts that
# the work is cut into for that: each part reads the bank once.
VECTORS_AT_ONCE = 1 << 23
MOST_PARTS = 16


def member_ids(member_models: DataFrame) -> list[int]:
    """Member numbers in ascending order.

    The member list is a configuration table whose size is the tuning grid
    times the fold count, so it is read to the driver to lay out vectors.
    """
    rows = member_models.select(F.col("model_id").cast("int")).distinct().collect()
    return sorted(r[0] for r in rows)


def _member_vector(entries: str, member: int) -> "F.Column":
    """The features of ``member`` among collected (model_id, features) entries."""
    match = F.filter(entries, lambda x: x["model_id"] == F.lit(member))
    return F.get(match, 0)["features"]


def pack_factors(factors: DataFrame, id_col: str, members: list[int]) -> DataFrame:
    """One row per id: ``(id_col, vecs)`` with ``vecs[j]`` the vector of member j.

    Groups are bounded by the member count, so no group grows with the data.
    """
    lst = (
        factors.where(F.col("model_id").isin(members))
        .groupBy(id_col)
        .agg(F.collect_list(F.struct("model_id", "features")).alias("_v"))
    )
    vecs = F.array(*[_member_vector("_v", m) for m in members])
    return lst.select(F.col(id_col), vecs.alias("vecs"))


@dataclass
class PackedBank:
    """A packed factor bank ready to score pairs."""

    members: list[int]
    users: DataFrame  # user_id, uvecs
    movies: DataFrame  # movie_id, mvecs
    max_rank: int = 0
    movies_broadcast: bool = False

    @property
    def size(self) -> int:
        return len(self.members)


def _side_stats(factors: DataFrame, members: list[int]) -> tuple[int, int]:
    row = (
        factors.where(F.col("model_id").isin(members))
        .agg(F.count(F.lit(1)), F.max(F.size("features")))
        .first()
    )
    return int(row[0]), int(row[1] or 0)


def _fits(rows: int, rank: int, max_bytes: int) -> bool:
    # every stored vector ends up in the packed side once: rows * (rank floats + overhead)
    return rows * (48 + 4 * rank) <= max_bytes


def pack_bank(
    user_factors: DataFrame,
    movie_factors: DataFrame,
    members: list[int],
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> PackedBank:
    """Pack both sides. One small aggregate per side counts its vectors and
    finds the longest; a side whose bytes are under ``max_broadcast_bytes`` is
    marked for broadcast, a larger one is joined by shuffle."""
    n_users, rank_u = _side_stats(user_factors, members)
    n_movies, rank_m = _side_stats(movie_factors, members)
    users = pack_factors(user_factors, "user_id", members).withColumnRenamed("vecs", "uvecs")
    movies = pack_factors(movie_factors, "movie_id", members).withColumnRenamed("vecs", "mvecs")
    few_movies = _fits(n_movies, rank_m, max_broadcast_bytes)
    return PackedBank(
        members,
        F.broadcast(users) if _fits(n_users, rank_u, max_broadcast_bytes) else users,
        F.broadcast(movies) if few_movies else movies,
        max(rank_u, rank_m),
        few_movies,
    )


def part_count(rows: DataFrame, user_factors: DataFrame, members: list[int]) -> int:
    """In how many parts all members should score the rows."""
    n_vectors = rows.count() * len(members) + user_factors.count()
    return min(MOST_PARTS, 1 + n_vectors // VECTORS_AT_ONCE)


def user_parts(
    rows: DataFrame, user_factors: DataFrame, movie_factors: DataFrame, members: list[int]
) -> Iterator[tuple[DataFrame, PackedBank]]:
    """The rows and the packed bank, cut by user. Rows take their vectors along through a
    shuffle, so scoring all of them at once would fill the disks with many times the input.
    The shuffle files of a part are deleted before the next one is given out."""
    parts = part_count(rows, user_factors, members)
    if parts == 1:
        yield rows, pack_bank(user_factors, movie_factors, members)
        return
    for part in range(parts):
        own = F.pmod(F.xxhash64("user_id"), F.lit(parts)) == part
        yield rows.where(own), pack_bank(user_factors.where(own), movie_factors, members)
        free_unused(rows.sparkSession)


def report_by_parts(
    parts: Iterator[tuple[DataFrame, PackedBank]], report: Callable[[DataFrame, PackedBank], DataFrame], key: str | None = None
) -> DataFrame:
    """A report of few rows over all parts: its counts are added up, and its ``rmse``, if it
    has one, is taken over all rows scored (``n_scored``, or all but ``n_unpredicted``)."""
    found = []
    for rows, bank in parts:
        part = report(rows, bank)
        found.append(rows.sparkSession.createDataFrame(part.collect(), part.schema))
    columns = found[0].columns
    scored = F.col("n_scored") if "n_scored" in columns else F.col("n_rows") - F.col("n_unpredicted")
    error = F.sqrt(F.sum(F.pow("rmse", F.lit(2)) * scored) / F.sum(F.when(F.col("rmse").isNotNull(), scored)))
    sums = [(error if c == "rmse" else F.sum(c)).alias(c) for c in columns if c != key]
    return reduce(DataFrame.unionByName, found).groupBy(*([key] if key else [])).agg(*sums).select(columns)


def attach_vectors(df: DataFrame, bank: PackedBank, how: str = "inner") -> DataFrame:
    """Join rows with ``user_id``/``movie_id`` to both packed sides.

    A broadcast movie side is joined last, so that its vectors are not shuffled by user
    with the rows. A larger one is joined first.
    """
    if bank.movies_broadcast:
        return df.join(bank.users, "user_id", how).join(bank.movies, "movie_id", how)
    return df.join(bank.movies, "movie_id", how).join(bank.users, "user_id", how)


def prediction_vector(bank: PackedBank) -> "F.Column":
    """Per-member predictions from attached ``uvecs``/``mvecs``; NULL entries for
    members that cannot score the pair, NULL array when an id is unknown."""
    return F.zip_with("uvecs", "mvecs", lambda u, v: dot(u, v))


def score_rows(df: DataFrame, bank: PackedBank, how: str = "inner") -> DataFrame:
    """Add ``predictions`` (one entry per member) to rows keyed by pair."""
    cols = df.columns
    return attach_vectors(df, bank, how).select(
        *cols, prediction_vector(bank).alias("predictions")
    )


def complete_rows(df: DataFrame, bank: PackedBank) -> DataFrame:
    """Rows whose pair every member predicts, with the ``predictions`` vector.

    The completeness test is applied through a generator over a zero- or
    one-element array instead of a filter, so the optimizer cannot push it
    into the join and evaluate every dot product twice.
    """
    cols = df.columns
    kept = F.filter(
        F.array(prediction_vector(bank)), lambda p: is_complete(p, bank.size)
    )
    return attach_vectors(df, bank, "inner").select(
        *cols, F.explode(kept).alias("predictions")
    )


def rated_pairs(ratings: DataFrame) -> DataFrame:
    """Distinct rated (user_id, movie_id) pairs; a partial aggregate, so a
    heavily repeated pair never lands whole in one task."""
    return ratings.select("user_id", "movie_id").distinct()


def member_predictions(pairs: DataFrame, bank: PackedBank) -> DataFrame:
    """Long form: one row per pair and member that predicts it."""
    ids = F.array(*[F.lit(m) for m in bank.members])
    scored = score_rows(pairs, bank, "inner")
    entries = F.arrays_zip(ids.alias("model_id"), F.col("predictions").alias("p"))
    return (
        scored.select("user_id", "movie_id", F.inline(entries))
        .where(F.col("p").isNotNull())
        .select(
            "user_id",
            "movie_id",
            F.col("model_id").cast("int").alias("model_id"),
            F.col("p").alias("prediction"),
        )
    )


def ensemble_vectors(pairs: DataFrame, bank: PackedBank) -> DataFrame:
    """One row per pair that every member predicts, with its vector."""
    return complete_rows(pairs.select("user_id", "movie_id"), bank)


def labeled_examples(ratings: DataFrame, bank: PackedBank) -> DataFrame:
    """Stacking rows: each rating row with a non-null rating and a complete
    vector, repeats kept. Scoring rows directly (rather than distinct pairs and
    a join back) saves two shuffles; repeats are a small share of rows."""
    rows = ratings.where(F.col("rating").isNotNull()).select(
        "user_id", "movie_id", "rating", "ts"
    )
    return complete_rows(rows, bank)


def _per_member_rows(agg_row_cols: list) -> "F.Column":
    return F.inline(F.array(*agg_row_cols))


def member_rmse(ratings: DataFrame, bank: PackedBank) -> DataFrame:
    """Per member: rows scored, rows it cannot predict, and RMSE over the rest.

    One pass: every member's counters are columns of a single global
    aggregate (partial per task, so skew in ids does not matter).
    """
    rows = ratings.where(F.col("rating").isNotNull()).select(
        "user_id", "movie_id", "rating"
    )
    scored = score_rows(rows, bank, "left")
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for j in range(bank.size):
        p = F.get(F.col("predictions"), j)
        aggs.append(F.count(p).alias(f"c{j}"))
        aggs.append(F.sum(F.pow(F.col("rating") - p, 2)).alias(f"s{j}"))
    totals = scored.agg(*aggs)
    per_member = [
        F.struct(
            F.lit(m).cast("int").alias("model_id"),
            F.col("n_rows").alias("n_rows"),
            (F.col("n_rows") - F.col(f"c{j}")).alias("n_unpredicted"),
            F.when(F.col(f"c{j}") > 0, F.sqrt(F.col(f"s{j}") / F.col(f"c{j}"))).alias(
                "rmse"
            ),
        )
        for j, m in enumerate(bank.members)
    ]
    return totals.select(_per_member_rows(per_member))


def member_rmse_literal(ratings: DataFrame, bank: PackedBank) -> DataFrame:
    """Per member, scored through a pair-to-pair join: a pair rated d
    times gets d predictions, each joined to its d ratings (d*d rows).

    Aggregated per pair first (partial aggregation), then globally: a pair's
    contribution is d^2 joined rows and d times its squared errors.
    """
    rows = ratings.where(F.col("rating").isNotNull()).select(
        "user_id", "movie_id", "rating"
    )
    scored = score_rows(rows, bank, "left")
    per_pair = [F.count(F.lit(1)).alias("d")]
    for j in range(bank.size):
        p = F.get(F.col("predictions"), j)
        per_pair.append(F.max(p.isNotNull().cast("int")).alias(f"ok{j}"))
        per_pair.append(F.sum(F.pow(F.col("rating") - p, 2)).alias(f"e{j}"))
    pairs = scored.groupBy("user_id", "movie_id").agg(*per_pair)
    aggs = [F.sum("d").alias("n_rows")]
    for j in range(bank.size):
        aggs.append(F.sum(F.col("d") * F.col("d") * F.col(f"ok{j}")).alias(f"j{j}"))
        aggs.append(F.sum(F.col("d") * F.col(f"e{j}")).alias(f"s{j}"))
    totals = pairs.agg(*aggs).select(
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        *[F.coalesce(F.col(f"j{j}"), F.lit(0)).cast("long").alias(f"j{j}") for j in range(bank.size)],
        *[F.col(f"s{j}") for j in range(bank.size)],
    )
    per_member = [
        F.struct(
            F.lit(m).cast("int").alias("model_id"),
            F.col("n_rows").alias("n_rows"),
            F.col(f"j{j}").alias("n_joined"),
            (F.col("n_rows") - F.col(f"j{j}")).alias("n_unpredicted"),
            F.when(F.col(f"j{j}") > 0, F.sqrt(F.col(f"s{j}") / F.col(f"j{j}"))).alias(
                "rmse"
            ),
        )
        for j, m in enumerate(bank.members)
    ]
    return totals.select(_per_member_rows(per_member))


def ensemble_coverage(ratings: DataFrame, bank: PackedBank) -> DataFrame:
    """Rating rows with a complete vector against all rows with a rating."""
    rows = ratings.where(F.col("rating").isNotNull()).select("user_id", "movie_id")
    scored = score_rows(rows, bank, "left")
    complete = is_complete("predictions", bank.size)
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(complete, 1)).alias("n_complete"),
    ).select(
        "n_rows",
        "n_complete",
        (F.col("n_rows") - F.col("n_complete")).alias("n_dropped"),
    )


def cold_start(pairs: DataFrame, bank: PackedBank) -> DataFrame:
    """One row per pair and member without a prediction, with the reason:
    'user', 'movie', 'both' (vectors absent) or 'invalid' (lengths differ or
    the dot product is not finite)."""
    joined = attach_vectors(pairs.select("user_id", "movie_id"), bank, "left")
    reasons = []
    for j, m in enumerate(bank.members):
        u = F.get(F.col("uvecs"), j)
        v = F.get(F.col("mvecs"), j)
        reason = (
            F.when(u.isNull() & v.isNull(), "both")
            .when(u.isNull(), "user")
            .when(v.isNull(), "movie")
            .when(dot(u, v).isNull(), "invalid")
        )
        reasons.append(F.struct(F.lit(m).cast("int").alias("model_id"), reason.alias("reason")))
    return (
        joined.select("user_id", "movie_id", F.inline(F.array(*reasons)))
        .where(F.col("reason").isNotNull())
    )


def prediction_profile(pairs: DataFrame, bank: PackedBank) -> DataFrame:
    """Per member statistics of its predictions over the given pairs."""
    scored = score_rows(pairs.select("user_id", "movie_id"), bank, "inner")
    aggs = []
    for j in range(bank.size):
        p = F.get(F.col("predictions"), j)
        aggs += [
            F.count(p).alias(f"n{j}"),
            F.count(F.when(F.abs(p) < 0.01, 1)).alias(f"z{j}"),
            F.count(F.when((p >= 0.5) & (p <= 5.0), 1)).alias(f"r{j}"),
            F.min(p).alias(f"lo{j}"),
            F.max(p).alias(f"hi{j}"),
            F.avg(p).alias(f"mu{j}"),
            F.stddev_samp(p).alias(f"sd{j}"),
        ]
    totals = scored.agg(*aggs)
    per_member = [
        F.struct(
            F.lit(m).cast("int").alias("model_id"),
            F.col(f"n{j}").alias("n_pairs"),
            F.col(f"z{j}").alias("n_near_zero"),
            F.col(f"r{j}").alias("n_in_range"),
            F.col(f"lo{j}").alias("min_prediction"),
            F.col(f"hi{j}").alias("max_prediction"),
            F.col(f"mu{j}").alias("mean_prediction"),
            F.when(F.col(f"n{j}") > 1, F.col(f"sd{j}")).alias("stddev_prediction"),
        )
        for j, m in enumerate(bank.members)
    ]
    return totals.select(_per_member_rows(per_member))
