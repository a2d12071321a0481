"""Running totals over arrays, and pieces of long texts, as column expressions.

Spark copies an array each time an entry is appended, and counts characters from the
start of a text for each substring. Over thousands of entries of one row that takes
quadratic time. The functions here take a few steps per entry instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 4096


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """At each position of an array, ``join`` of all entries up to it.

    Each step joins every entry with the one 1, 2, 4 ... places before it, so an array of
    n entries takes log n steps.
    """
    distances = F.array(*(F.lit(1 << k) for k in range(31)))

    def step(done: Column, distance: Column) -> Column:
        return F.transform(done, lambda x, i: F.when(i >= distance, join(F.get(done, i - distance), x)).otherwise(x))

    def scan(entries: Column) -> Column:
        steps = F.ceil(F.log2(F.greatest(F.size(entries), F.lit(1)))).cast("int")
        return F.aggregate(F.slice(distances, F.lit(1), steps), entries, step)

    return bound(values, scan)


def text_blocks(text: Column) -> Column:
    """``text`` cut into blocks of ``BLOCK`` characters, for ``piece``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def piece(blocks: Column, start: Column, stop: Column) -> Column:
    """The characters ``start`` (from 0) to ``stop`` (exclusive) of a text in blocks."""
    first = F.floor(start / BLOCK).cast("int")
    own = F.slice(blocks, first + 1, F.floor(stop / BLOCK).cast("int") - first + 1)
    return F.substring(F.array_join(own, ""), start - first * BLOCK + 1, stop - start)
