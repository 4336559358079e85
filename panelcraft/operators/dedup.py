"""Keeping the latest row per key, and setting aside rows without a key.

The latest row is chosen by an aggregation, not a window: ``max`` over a
struct that leads with the ordering columns is computed partially on every
task before the shuffle, so a key holding a third of all rows costs one
partial row per task instead of one giant sorted group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_present(keys: Sequence[str]) -> Column:
    """True when no key column is null."""
    condition = None
    for k in keys:
        term = F.col(k).isNotNull()
        condition = term if condition is None else condition & term
    return condition


def split_keyed(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with every key present, quarantined rows with a null key)."""
    present = all_present(keys)
    return df.where(present), df.where(~present)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest by ``order`` (then by its other columns).

    Null keys group together.  Columns keep their order and values.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    best = df.groupBy(*keys).agg(F.max(packed).alias("__best"))
    return best.select(*[F.col(k) if k in keys else F.col(f"__best.{k}").alias(k) for k in df.columns])
