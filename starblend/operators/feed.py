"""Operators over the rating feed ``movie_ratings(user_id, movie_id, rating, ts,
ingested_at)``: validation, sampling, deduplication, snapshots and profiles.

All of them are declarative DataFrame plans: filters reach the Parquet scan,
per-key statistics use aggregates with map-side partial aggregation (so a hot
movie or a heavy rater never lands whole in one task), and nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEED_COLUMNS = ["user_id", "movie_id", "rating", "ts", "ingested_at"]

# The half-star scale ratings are meant to use.
MIN_RATING = 0.5
MAX_RATING = 5.0


def rating_problem() -> Column:
    """The first rule a feed row breaks, or NULL for a clean row.

    In order: 'null_rating', 'null_ts', 'rating_range' (outside 0.5 to 5),
    'rating_grid' (not a multiple of 0.5).
    """
    r = F.col("rating")
    doubled = r * F.lit(2.0)
    return (
        F.when(r.isNull(), "null_rating")
        .when(F.col("ts").isNull(), "null_ts")
        .when(~r.between(MIN_RATING, MAX_RATING), "rating_range")
        .when(doubled != F.floor(doubled), "rating_grid")
    )


def with_problem(feed: DataFrame) -> DataFrame:
    return feed.select(*FEED_COLUMNS, rating_problem().alias("reason"))


def invalid_rows(feed: DataFrame) -> DataFrame:
    """Rows breaking a rule, each with its reason; repeats kept."""
    return with_problem(feed).where(F.col("reason").isNotNull())


def usable(feed: DataFrame) -> DataFrame:
    """Rows that can train or score a model: a non-null rating."""
    return feed.where(F.col("rating").isNotNull())


def sample_by_timestamp(
    feed: DataFrame, divisor: int = 47, modulus: int = 10000, keep_below: int = 1
) -> DataFrame:
    """The development sample: rows with floor(ts / divisor) mod modulus
    below ``keep_below`` (47 seconds in every 470,000 by default)."""
    ts = F.col("ts")
    # floor division in integer arithmetic: (ts - pmod(ts, d)) is a multiple of d
    floor_q = F.expr(f"(ts - pmod(ts, {int(divisor)})) div {int(divisor)}")
    return feed.where(ts.isNotNull() & (F.pmod(floor_q, F.lit(modulus)) < keep_below))


def latest_rows(feed: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id): the rating with the greatest ts, ties
    to the later ingested_at, then the larger rating. Rows with a NULL rating
    or ts are ignored.

    A maximum over a struct, so each task combines its rows before any shuffle,
    and combining results again changes nothing.
    """
    best = F.max(F.struct("ts", "ingested_at", "rating")).alias("best")
    return (
        feed.where(F.col("rating").isNotNull() & F.col("ts").isNotNull())
        .groupBy("user_id", "movie_id")
        .agg(best)
        .select("user_id", "movie_id", "best.rating", "best.ts", "best.ingested_at")
    )


def latest_per_pair(feed: DataFrame) -> DataFrame:
    """``latest_rows`` without the arrival time."""
    return latest_rows(feed).drop("ingested_at")


def as_of(feed: DataFrame, cutoff: Column) -> DataFrame:
    """The ratings table as it stood when ``cutoff`` (a timestamp) arrived."""
    return latest_per_pair(feed.where(F.col("ingested_at") < cutoff))


def repeated_pairs(feed: DataFrame) -> DataFrame:
    """Pairs with two or more rows: replays (identical rows) against
    re-ratings (distinct values)."""
    row = F.struct(*FEED_COLUMNS)
    return (
        feed.groupBy("user_id", "movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(row).alias("n_distinct_rows"),
            F.count_distinct("rating").alias("n_values"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .where(F.col("n_rows") >= 2)
    )


def on_grid(r: Column) -> Column:
    doubled = r * F.lit(2.0)
    return r.between(MIN_RATING, MAX_RATING) & (doubled == F.floor(doubled))


def rating_histogram(feed: DataFrame) -> DataFrame:
    """Rows per rating value (NULL is its own value) and whether the value is
    on the half-star scale."""
    return feed.groupBy("rating").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "rating", "n_rows", F.when(F.col("rating").isNotNull(), on_grid(F.col("rating"))).alias("on_grid")
    )


def lag_seconds() -> Column:
    """Whole seconds from a rating being given to it arriving, rounded down."""
    micros = F.unix_micros("ingested_at")
    return F.floor(micros / F.lit(1_000_000)).cast("long") - F.col("ts")


def late_rows(feed: DataFrame, limit_seconds: int = 86_400) -> DataFrame:
    """Rows that arrived more than ``limit_seconds`` after they were given."""
    return (
        feed.where(F.col("ts").isNotNull())
        .select(*FEED_COLUMNS, lag_seconds().alias("lag_seconds"))
        .where(F.col("lag_seconds") > limit_seconds)
    )


def profile(feed: DataFrame) -> DataFrame:
    """One-row summary of the feed.

    The four distinct counts share one scan: Spark expands each row once per
    distinct key set and aggregates partially before shuffling.
    """
    return feed.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*FEED_COLUMNS)).alias("n_distinct_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.count_distinct(F.struct("user_id", "movie_id")).alias("n_pairs"),
        F.count_if(F.col("rating").isNull()).alias("n_null_rating"),
        F.count_if(F.col("ts").isNull()).alias("n_null_ts"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("stddev_rating"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def movie_stats(feed: DataFrame) -> DataFrame:
    """Per movie: rows, distinct raters, mean rating and share of all rows."""
    total = feed.agg(F.count(F.lit(1))).scalar()
    return feed.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("user_id").alias("n_raters"),
        F.avg("rating").alias("mean_rating"),
    ).select("movie_id", "n_rows", "n_raters", "mean_rating", (F.col("n_rows") / total).alias("share"))


def user_stats(feed: DataFrame) -> DataFrame:
    """Per user: rows, distinct movies, mean rating and span of rating times."""
    return feed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def approx_distinct_raters(
    feed: DataFrame, rsd: float = 0.01, exact_below: int = 1000
) -> DataFrame:
    """Distinct raters per movie from a HyperLogLog++ sketch (1% relative
    standard deviation), made exact for movies whose estimate is small.

    Sketches merge per task, so the hot movie costs one sketch per task. Only
    the rows of small movies take the exact route, where collisions of the
    sketch's linear counting could be off by one.
    """
    est = feed.groupBy("movie_id").agg(F.approx_count_distinct("user_id", rsd).alias("est"))
    small = est.where(F.col("est") < exact_below).select("movie_id")
    exact = (
        feed.select("movie_id", "user_id")
        .join(small, "movie_id", "left_semi")
        .groupBy("movie_id")
        .agg(F.count_distinct("user_id").alias("exact"))
    )
    return est.join(exact, "movie_id", "left").select(
        "movie_id", F.coalesce("exact", "est").cast("long").alias("n_raters")
    )


def approx_rating_quantiles(feed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of each movie's ratings from mergeable quantile summaries; each
    is an observed rating whose rank is within 1/accuracy of the exact one."""
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75], accuracy)
    return (
        feed.where(F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(q.alias("q"))
        .select("movie_id", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    )


def row_index(feed: DataFrame, order: list[Column]) -> DataFrame:
    """Number rows gaplessly from 0 in the given order, without a global window.

    A distributed range sort, then ids that encode (partition, position); the
    per-partition row counts (one row per partition) give each partition's
    offset. The sorted, tagged rows are checkpointed so both uses see the same
    partitions.
    """
    low_bits = (1 << 33) - 1
    tagged = feed.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    tagged = tagged.select(
        "*",
        F.shiftright("_mid", 33).alias("_part"),
        (F.col("_mid").bitwiseAND(F.lit(low_bits))).alias("_pos"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    cols = [c for c in feed.columns]
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_off") + F.col("_pos")).alias("row_index"), *cols
    )
