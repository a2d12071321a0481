"""Parsing landed rating files.

Raw files arrive as lines: ``rating_lines(file_path, line_no, line)``. A
``.csv`` file separates ``user,movie,rating,timestamp`` by commas and starts
with a header line, which is dropped unread; a ``.dat`` file separates by
``::`` and has no header. The rules are those of Java string splitting and
number parsing, stated as column expressions so that parsing runs next to the
scan:

- one trailing ``\\r`` is removed;
- splitting drops trailing empty fields, so one trailing separator passes;
- user and movie ids are an optional sign and decimal digits (any Unicode
  decimal digit) without spaces, within 32-bit range; the timestamp likewise
  within 64 bits;
- the rating is a decimal number, surrounding white space allowed.

A rejected line gets the first rule it breaks: ``blank``, ``field_count``,
``user_id``, ``movie_id``, ``rating`` or ``ts``.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXPECTED_HEADER = "userid,movieid,rating,timestamp"

REASONS = ["blank", "field_count", "user_id", "movie_id", "rating", "ts"]


def _decimal_digits() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and its ASCII equivalent."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digits()

# \z is the very end of the text; $ would also match before a final line terminator
INTEGER_PATTERN = r"^[+-]?\p{Nd}+\z"
# Java's number parsing trims every character up to U+0020 around the value
DECIMAL_PATTERN = r"^[\x00-\x20]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\x00-\x20]*\z"


def _integer(field: Column, type_name: str) -> Column:
    """An integer field in Java integer syntax, NULL when invalid or
    out of range for ``type_name``."""
    ascii_digits = F.translate(field, _DIGITS_FROM, _DIGITS_TO)
    return F.when(field.rlike(INTEGER_PATTERN), ascii_digits.try_cast(type_name))


def _decimal(field: Column) -> Column:
    number = F.regexp_extract(field, DECIMAL_PATTERN, 1)
    return F.when(field.rlike(DECIMAL_PATTERN), number.try_cast("double"))


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def is_header(file_path: Column, line_no: Column) -> Column:
    return file_path.endswith(".csv") & (line_no == 1)


def split_fields(text: Column, file_path: Column) -> Column:
    """Fields of a line by the file's layout, trailing empty fields dropped;
    NULL for a file of neither layout."""
    parts = F.when(file_path.endswith(".csv"), F.split(text, ",", -1)).when(
        file_path.endswith(".dat"), F.split(text, "::", -1)
    )
    # 1-based position, from the end, of the last non-empty field (0 if none)
    last = F.array_position(F.transform(F.reverse(parts), lambda x: x != F.lit("")), True)
    kept = F.when(last == 0, F.lit(0)).otherwise(F.size(parts) - last + 1)
    return F.slice(parts, 1, kept)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line with its typed fields and ``reason`` (NULL when
    accepted). Columns: file_path, line_no, line, user_id, movie_id, rating,
    ts, reason."""
    path, no = F.col("file_path"), F.col("line_no")
    text = strip_cr(F.col("line"))
    staged = lines.where(~is_header(path, no)).select(
        "file_path",
        "line_no",
        "line",
        text.rlike(r"^\s*\z").alias("_blank"),
        split_fields(text, path).alias("_f"),
    )
    f = F.col("_f")
    typed = staged.select(
        "file_path",
        "line_no",
        "line",
        "_blank",
        F.coalesce(F.size(f), F.lit(-1)).alias("_n"),
        _integer(F.get(f, 0), "int").alias("user_id"),
        _integer(F.get(f, 1), "int").alias("movie_id"),
        _decimal(F.get(f, 2)).alias("rating"),
        _integer(F.get(f, 3), "bigint").alias("ts"),
    )
    reason = (
        F.when(F.col("_blank"), "blank")
        .when(F.col("_n") != 4, "field_count")
        .when(F.col("user_id").isNull(), "user_id")
        .when(F.col("movie_id").isNull(), "movie_id")
        .when(F.col("rating").isNull(), "rating")
        .when(F.col("ts").isNull(), "ts")
    )
    return typed.select(
        "file_path", "line_no", "line", "user_id", "movie_id", "rating", "ts", reason.alias("reason")
    )


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(
        "file_path", "line_no", "user_id", "movie_id", "rating", "ts"
    )


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "line", "reason"
    )


def _strip_space(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def header_lines(lines: DataFrame) -> DataFrame:
    """Per comma-layout file: its first line, whether that is the expected
    header (ignoring a byte-order mark, a trailing CR, surrounding white space
    and case), and the file's line count."""
    first = F.max(F.when(F.col("line_no") == 1, F.col("line")))
    return (
        lines.where(F.col("file_path").endswith(".csv"))
        .groupBy("file_path")
        .agg(first.alias("header"), F.count(F.lit(1)).alias("n_lines"))
        .select(
            "file_path",
            "header",
            (
                F.lower(_strip_space(strip_cr(F.regexp_replace("header", "^\ufeff", ""))))
                == F.lit(EXPECTED_HEADER)
            ).alias("standard"),
            "n_lines",
        )
        .select("file_path", "header", F.coalesce("standard", F.lit(False)).alias("standard"), "n_lines")
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines (compared without one trailing CR) occurring two or
    more times in one file, with their count and first line number."""
    text = strip_cr(F.col("line"))
    return (
        lines.select("file_path", "line_no", text.alias("line"))
        .where(~F.col("line").rlike(r"^\s*\z"))
        .groupBy("file_path", "line")
        .agg(F.count(F.lit(1)).alias("n_copies"), F.min("line_no").alias("first_line_no"))
        .where(F.col("n_copies") >= 2)
    )


def ingest(parsed: DataFrame, ratings_dir: str, quarantine_dir: str) -> None:
    """Write accepted rows and rejected lines, each partitioned by file.

    Partitions are overwritten dynamically, so re-running after a stop
    replaces a file's rows instead of adding them again: each file is loaded
    once. ``parsed`` is persisted for the two writes and released after.
    """
    parsed = parsed.persist()
    try:
        for frame, out in ((accepted(parsed), ratings_dir), (rejected(parsed), quarantine_dir)):
            frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "file_path"
            ).parquet(out)
    finally:
        parsed.unpersist()


def read_lines(spark, path: str) -> DataFrame:
    """Landed files under ``path`` as ``(file_path, line_no, line)`` rows.

    Line numbers are exact per file without gathering a file in one task:
    each input split knows its byte offset in its file, rows keep their order
    within a split, so a row's number is the count of the file's rows in
    earlier splits plus its position in its own split. The per-split counts
    (one row per split) are the only thing combined across tasks. A trailing
    carriage return is kept, as it is part of the stored line.
    """
    from pyspark.sql import Window

    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"),
    )
    blocks = raw.groupBy("file_path", "block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "file_path", "block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    return raw.join(offsets, ["file_path", "block"]).select(
        "file_path",
        (F.col("_before") + F.col("_mid") - F.col("_first") + 1).alias("line_no"),
        "line",
    )


def read_ratings_csv(spark, path: str, sep: str = ",", header: bool = True) -> DataFrame:
    """Strictly typed ratings from clean files: ``user,movie,rating,timestamp``
    with ``sep`` (',' or '::'), failing on the first malformed line. For
    landed files that may hold bad lines, use ``read_lines`` and
    ``parse_lines``, which quarantine instead of failing."""
    schema = "user_id int, movie_id int, rating double, ts bigint"
    df = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", header)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    nulls = F.col("user_id").isNull() | F.col("movie_id").isNull() | F.col("rating").isNull() | F.col("ts").isNull()
    return df.select(
        F.when(nulls, F.raise_error(F.lit("empty field in rating file"))).otherwise(F.col("user_id")).alias("user_id"),
        "movie_id",
        "rating",
        "ts",
    )
