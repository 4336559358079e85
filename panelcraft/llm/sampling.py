"""Bounded, repeatable samples of documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, parts: int) -> Column:
    """The fold of a document: CRC-32 of its id, written as text, modulo ``parts`` (null: fold 0)."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % parts, F.lit(0)).cast("int")


def hash_bound(rows: int, values: int) -> int:
    """A bound that at least ``rows`` of about ``values`` distinct 64-bit hashes keep to, and few more."""
    share = (1.5 * rows + 100) / max(values, 1)
    return int(share * 2**64) - 2**63 if share < 1 else 2**63 - 1


def smallest_hashes(ids: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` distinct keys: those with the smallest hashes, so reruns agree.

    Only about half as many again as asked for are shuffled and sorted.
    """
    known = ids.where(F.col(key).isNotNull()).select(key)
    count = known.agg(F.approx_count_distinct(key, 0.02)).first()[0]
    low = known.where(F.xxhash64(key) <= hash_bound(rows, count))
    return low.distinct().orderBy(F.xxhash64(key), key).limit(rows)
