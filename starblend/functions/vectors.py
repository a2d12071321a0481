"""Column expressions over factor and prediction vectors.

Everything here is a native Spark expression (higher-order array functions),
so it runs inside the JVM next to the scan and join that feed it; nothing is
shipped to Python.

Prediction vectors are ``array<double>`` with one entry per ensemble member in
ascending member order. Combiners take such a vector and return a double, or
NULL when the vector cannot be combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(x: Column) -> Column:
    """True for a number that is neither NaN nor infinite."""
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def dot(u, v) -> Column:
    """Dot product of two float vectors in double precision.

    NULL when a vector is missing, the lengths differ, an element is NULL or
    the result is not finite: a member cannot score such a pair.
    """
    u, v = _col(u), _col(v)
    total = F.aggregate(
        F.zip_with(u, v, lambda a, b: a.cast("double") * b.cast("double")),
        F.lit(0.0),
        lambda acc, x: acc + x,
        lambda acc: F.when(is_finite(acc), acc),
    )
    usable = u.isNotNull() & v.isNotNull() & (F.size(u) == F.size(v))
    return F.when(usable, total)


def array_mean(arr) -> Column:
    """Mean of a double array summed in array order; NULL when empty."""
    arr = _col(arr)
    total = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(arr) > 0, total / F.size(arr))


def is_complete(preds, n_members: int) -> Column:
    """A prediction vector holding a value for every member."""
    preds = _col(preds)
    return (
        preds.isNotNull()
        & (F.size(preds) == F.lit(n_members))
        & F.forall(preds, lambda x: x.isNotNull())
    )


# -- combiners -------------------------------------------------------------


def interquartile_mean(preds) -> Column:
    """Trimmed mean: the mean of sorted entries n/4 .. 3n/4 - 1 (0-based).

    Four members give the mean of the middle two. Fewer than two members give
    an empty range and so NULL.
    """
    s = F.array_sort(_col(preds))
    n = F.size(s)
    lo = F.floor(n / 4).cast("int")
    hi = F.floor(n * 3 / 4).cast("int")
    kept = F.when(hi > lo, F.slice(s, lo + 1, hi - lo))
    return array_mean(kept)


def median_literal(preds) -> Column:
    """The literal median, one place above the middle.

    Odd n: sorted[n/2 + 1]. Even n: mean of sorted[n/2] and sorted[n/2 + 1].
    n of two or less has no such entries and gives NULL.
    """
    s = F.array_sort(_col(preds))
    n = F.size(s)
    half = F.floor(n / 2).cast("int")
    odd = F.get(s, half + 1)
    even = (F.get(s, half) + F.get(s, half + 1)) / 2
    return F.when(n > 2, F.when(n % 2 == 1, odd).otherwise(even))


def median_textbook(preds) -> Column:
    """Ordinary median: mean of sorted[(n-1)/2] and sorted[n/2]."""
    s = F.array_sort(_col(preds))
    n = F.size(s)
    lo = F.floor((n - 1) / 2).cast("int")
    hi = F.floor(n / 2).cast("int")
    return F.when(n > 0, (F.get(s, lo) + F.get(s, hi)) / 2)


def _trunc(t: Column) -> Column:
    # t - fmod(t, 1) is exact in IEEE arithmetic; + 0.0 turns -0.0 into 0.0
    return (t - t % F.lit(1.0)) + F.lit(0.0)


def _floor(t: Column) -> Column:
    tr = _trunc(t)
    return F.when(tr > t, tr - F.lit(1.0)).otherwise(tr) + F.lit(0.0)


def half_star(d: Column, mode: str = "literal") -> Column:
    """Half-star bucket of a prediction.

    ``literal``: (2d + 0.5) truncated toward zero, halved, so everything in
    (-0.75, 0.25) lands in 0. ``textbook``: floor(2d + 0.5) / 2, the nearest
    half star with halves rounded up.
    """
    t = d * F.lit(2.0) + F.lit(0.5)
    whole = _trunc(t) if mode == "literal" else _floor(t)
    return whole / F.lit(2.0)


def round_to_half(preds, mode: str = "literal") -> Column:
    """Bucket every entry of a prediction vector, keeping member order."""
    return F.transform(_col(preds), lambda d: half_star(d, mode))


def bucket_histogram(preds, mode: str = "literal") -> Column:
    """Votes per distinct bucket: array<struct<bucket, votes>>.

    Ordered by votes ascending, then bucket ascending.
    """
    b = round_to_half(preds, mode)
    hist = F.transform(
        F.array_distinct(b),
        lambda x: F.struct(
            x.alias("bucket"),
            F.size(F.filter(b, lambda y: y == x)).alias("votes"),
        ),
    )
    return F.array_sort(
        hist,
        lambda l, r: F.when(l["votes"] < r["votes"], -1)
        .when(l["votes"] > r["votes"], 1)
        .when(l["bucket"] < r["bucket"], -1)
        .when(l["bucket"] > r["bucket"], 1)
        .otherwise(0),
    )


def _vote(preds, mode: str, pick) -> Column:
    hist = bucket_histogram(preds, mode)
    target = pick(F.transform(hist, lambda h: h["votes"]))
    chosen = F.transform(
        F.filter(hist, lambda h: h["votes"] == target), lambda h: h["bucket"]
    )
    return array_mean(chosen)


def vote_literal(preds) -> Column:
    """The literal vote: mean of the buckets with the *fewest* votes."""
    return _vote(preds, "literal", F.array_min)


def vote_textbook(preds) -> Column:
    """Majority vote: mean of the nearest-half-star buckets with most votes."""
    return _vote(preds, "textbook", F.array_max)


def weighted_sum(preds, weights: list[float]) -> Column:
    """Linear blend without intercept: sum of weight times member prediction."""
    w = F.array(*[F.lit(float(x)) for x in weights])
    return F.aggregate(
        F.zip_with(_col(preds), w, lambda p, x: p * x),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


COMBINERS = {
    "interquartile_mean": interquartile_mean,
    "median_literal": median_literal,
    "median_textbook": median_textbook,
    "vote_literal": vote_literal,
    "vote_textbook": vote_textbook,
}
