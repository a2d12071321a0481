"""Find credentials in texts, also those that only their company gives away.

Some credentials are plain by themselves: a value assigned to a name such as
``token``, an access key id, a long hexadecimal string. Others are weak candidates:
a random-looking string may be a secret or a file name, a web address or a user name
is harmless alone. Together they open an account. So weak candidates are reported
only where complementary parts stand together: a secret with an identifier or an
endpoint, at most ``reach`` characters apart.

The parts of a text are intervals of characters. They are joined by a sweep over
their sorted starts, once forwards and once backwards, that remembers where the
nearest part of the other sort ended. Parts may stand inside one another, as a
password does in a connection string. All of it is a column expression: nothing is
shuffled, and every row of a table is judged by its own text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starblend.llm.scans import bound, piece, running, text_blocks

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
IDENTIFIER = r"""(?i:\b(?:user(?:_?name)?|login|account(?:_?id)?|client_?id|access_?key_?id))["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
ENDPOINT = r"""(?i:\b(?:https?|ftps?|sftp|ssh|s3|redis|amqp|mongodb|mysql|postgres(?:ql)?|jdbc:[a-z]+)://)[^\x00-\x20"'<>]+"""
# A run of 20 or more characters with a digit, a small and a capital letter.
RANDOM = r"(?<![A-Za-z0-9+/_=-])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}"
# Names and paths can make a run look random: user_name=AnnaSmith42, or the title of a
# page in its address. So runs are taken whole only outside identifiers and endpoints,
# and group 1 is empty for what is passed over.
ALONE = rf"{ENDPOINT}|{IDENTIFIER}|((?<![A-Za-z0-9+/_=-])(?![A-Za-z0-9+/_=-]*(?:{IDENTIFIER}|{ENDPOINT})){RANDOM})"
# Anywhere, a value after its separator counts (but not a port with a path), and so do 20
# letters and digits on end.
VALUE = (
    r"""(?<=[:=\x20"'])(?!//|[0-9]{1,5}/)(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}={0,2}"""
    r"|(?<![A-Za-z0-9])(?=[a-z0-9]*[A-Z])(?=[A-Z0-9]*[a-z])(?=[A-Za-z]*[0-9])[A-Za-z0-9]{20,}"
)

# Kinds in the order in which spans with the same start are listed.
PLAIN = ["assign", "access", "hex"]
WEAK = ["secret", "identifier", "endpoint"]
KINDS = PLAIN + WEAK
REACH = 200

SPAN = "struct<start:int,rank:int,stop:int>"
NONE = f"array<{SPAN}>"


def _matches(text: Column, pattern: str, kind: str, value_group: int = 0, least: int = 0) -> Column:
    """Spans of all matches whose group ``value_group`` has ``least`` characters.

    What lies between the matches and the matches themselves make up the text, so
    running sums of their lengths are the positions.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), whole.alias("match"), values.alias("value")
    )
    lengths = F.transform(
        pieces,
        lambda p: F.struct(
            (F.length(p["gap"]) + F.coalesce(F.length(p["match"]), F.lit(0))).alias("both"),
            F.length(p["match"]).alias("match"),
            (F.length(p["value"]) >= least).alias("counts"),
        ),
    )

    def spans(pieces: Column) -> Column:
        stops = running(pieces["both"], lambda a, b: a + b)

        def span(piece: Column, stop: Column) -> Column:
            start = stop - piece["match"]
            return F.when(piece["counts"], F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), stop.alias("stop")))

        return F.array_compact(F.zip_with(pieces, stops, span))

    return F.when(text.rlike(pattern), bound(lengths, spans)).otherwise(F.array().cast(NONE))


def plain_spans(text: Column) -> Column:
    """Spans of the credentials that need no company, sorted."""
    return F.array_sort(
        F.concat(
            _matches(text, ASSIGNMENT, "assign", value_group=2, least=8),
            _matches(text, r"AKIA[A-Z0-9]{12,}", "access"),
            _matches(text, r"[0-9a-f]{32,}", "hex"),
        )
    )


def _is_secret(rank: Column) -> Column:
    return rank.isin(KINDS.index("assign"), KINDS.index("hex"), KINDS.index("secret"))


def _sweep(parts: Column, reach: int, forwards: bool) -> Column:
    """Mark each weak part that has a complementary part within reach on the side
    the sweep comes from, or overlapping it, and drop weak parts that lie within a
    part of their own sort."""
    sign = 1 if forwards else -1
    near, far = ("start", "stop") if forwards else ("stop", "start")
    nowhere = F.lit(-(1 << 30))

    def reached(part: Column) -> Column:
        secret, end = _is_secret(part["rank"]), part[far] * sign
        return F.struct(F.when(secret, end).otherwise(nowhere).alias("secret"), F.when(secret, nowhere).otherwise(end).alias("other"))

    def farther(a: Column, b: Column) -> Column:
        return F.struct(F.greatest(a["secret"], b["secret"]).alias("secret"), F.greatest(a["other"], b["other"]).alias("other"))

    def judged(part: Column, before: Column) -> Column:
        secret = _is_secret(part["rank"])
        same = F.when(secret, before["secret"]).otherwise(before["other"])
        across = F.when(secret, before["other"]).otherwise(before["secret"])
        covered = (part["rank"] >= len(PLAIN)) & (part[far] * sign <= same)
        linked = part["linked"] | (part[near] * sign - across <= reach)
        kept = F.struct(part["start"].alias("start"), part["rank"].alias("rank"), part["stop"].alias("stop"), linked.alias("linked"))
        return F.when(~covered, kept)

    def sweep(parts: Column) -> Column:
        start = F.array(F.struct(nowhere.alias("secret"), nowhere.alias("other")))
        before = F.slice(F.concat(start, running(F.transform(parts, reached), farther)), F.lit(1), F.size(parts))
        return F.array_compact(F.zip_with(parts, before, judged))

    return bound(parts, sweep)


def linked_spans(text: Column, plain: Column, reach: int = REACH) -> Column:
    """``plain`` and the weak candidates of ``text`` that complementary parts confirm."""
    weak = F.concat(
        _matches(text, ALONE, "secret", value_group=1, least=1),
        _matches(text, VALUE, "secret"),
        _matches(text, IDENTIFIER, "identifier"),
        _matches(text, ENDPOINT, "endpoint"),
    )
    parts = F.transform(
        F.array_sort(F.concat(plain, weak)),
        lambda p: F.struct(p["start"].alias("start"), p["rank"].alias("rank"), p["stop"].alias("stop"), F.lit(False).alias("linked")),
    )
    both = F.reverse(_sweep(F.reverse(_sweep(parts, reach, True)), reach, False))
    kept = F.filter(both, lambda p: p["linked"] | (p["rank"] < len(PLAIN)))
    spans = F.transform(kept, lambda p: F.struct(p["start"].alias("start"), p["rank"].alias("rank"), p["stop"].alias("stop")))
    # Without an identifier or an endpoint no secret has company, unless it is an access key id.
    company = text.rlike(f"{IDENTIFIER}|{ENDPOINT}") | F.exists(plain, lambda p: p["rank"] == KINDS.index("access"))
    return F.when(company, F.array_sort(spans)).otherwise(plain)


def spelled(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas; ends are exclusive."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["stop"])), ","
    )


def masked(text: Column, spans: Column, mask: str = "[credential]") -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mask``."""

    def covered(spans: Column) -> Column:
        # Up to where the text before each span, and after the last one, was covered.
        stops = F.concat(F.array(F.lit(0)), running(spans["stop"], lambda a, b: F.greatest(a, b)))
        gaps = F.zip_with(stops, F.concat(spans["start"], F.array(F.length(text))), lambda at, to: F.struct(at.alias("at"), to.alias("to")))
        clear = F.filter(gaps, lambda g: g["to"] >= g["at"])
        return bound(text_blocks(text), lambda blocks: F.array_join(F.transform(clear, lambda g: piece(blocks, g["at"], g["to"])), mask))

    return F.when(F.size(spans) > 0, bound(spans, covered)).otherwise(text)
