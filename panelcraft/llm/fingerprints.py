"""Document fingerprints: bottom-k sketches of word shingles, as built-in expressions.

A text's words (lower case, split at ASCII white space) are taken in shingles of five, all words
together if there are fewer.  The sketch is the ascending list of the ``k`` smallest distinct 64-bit hashes
of the shingles.  Sketches of parts merge into the sketch of the whole, and two sketches estimate
how alike their texts are; with at most ``k`` shingles all estimates are exact.

The sketch of a text without words, null included, is empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE = 5
K = 128


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def sketch(text: str | Column, k: int = K) -> Column:
    """The sketch of each whole text."""
    column = F.col(text) if isinstance(text, str) else text
    spaced = F.translate(F.lower(F.coalesce(column, F.lit(""))), "\t\n\x0b\f\r", "     ")

    def hashes(words: Column) -> Column:
        last = F.greatest(F.size(words) - SHINGLE, F.lit(0))
        # Words past the end are null and leave the hash as it is.
        shingle = lambda i: F.xxhash64(*(F.get(words, i + n) for n in range(SHINGLE)))
        found = F.slice(F.sort_array(F.array_distinct(F.transform(F.sequence(F.lit(0), last), shingle))), 1, k)
        return F.when(F.size(words) > 0, found).otherwise(F.array().cast("array<bigint>"))

    return _let(F.array_remove(F.split(spaced, " "), ""), hashes)


def merged(a: str | Column, b: str | Column, k: int = K) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merge_all(sketches: DataFrame, by: list[str], column: str, k: int = K) -> DataFrame:
    """One sketch for each group of rows, such as all documents of a source.

    The smallest hashes are cut inside each task before the shuffle.
    """
    hashes = sketches.select(*by, F.explode(column).alias("_hash")).distinct()
    smallest = hashes.withColumn("_rank", F.row_number().over(Window.partitionBy(*by).orderBy("_hash"))).where(F.col("_rank") <= k)
    return smallest.groupBy(*by).agg(F.sort_array(F.collect_list("_hash")).alias(column))


def resemblance(a: str | Column, b: str | Column, k: int = K) -> Column:
    """The estimated share of all their shingles that both texts have; 1 if neither has any."""
    both = F.array_intersect(a, b)
    return _let(merged(a, b, k), lambda union: F.when(F.size(union) == 0, 1.0).otherwise(F.size(F.array_intersect(both, union)) / F.size(union)))


def distinct_shingles(a: str | Column, k: int = K) -> Column:
    """The estimated number of distinct shingles."""
    column = F.col(a) if isinstance(a, str) else a
    covered = (F.element_at(column, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(column) < k, F.size(column).cast("double")).otherwise((k - 1) / covered)


def containment(a: str | Column, b: str | Column, k: int = K) -> Column:
    """The estimated share of the first text's shingles that the second has; 1 if the first has none."""
    shared = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_text(a: str | Column) -> Column:
    """The sketch as a string of 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")
