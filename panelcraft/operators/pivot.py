"""Grouped and pivoted averages.

A pivot turns each value of a column into an output column named by the
value's text (``null`` for a null value), ordered as the values sort by their
own type, nulls first.  Values are discovered from the data unless given;
discovery is one small distinct-values job and is refused beyond
``spark.sql.pivotMaxValues``.  Averages ignore nulls, and an empty cell is
null.  All aggregates run as partial (map-side) plus final hash aggregation,
so a key holding a large share of the rows costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.operators import joins
from panelcraft.schemas import KEYS


def discover_values(df: DataFrame, column: str) -> list:
    """Distinct values of ``column`` in ascending order, null first."""
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues", "10000"))
    rows = (df.select(column).distinct()
            .orderBy(F.col(column).asc_nulls_first())
            .limit(limit + 1).collect())
    if len(rows) > limit:
        raise ValueError(
            f"column {column!r} has more than {limit} distinct values; "
            "pass the pivot values explicitly"
        )
    return [r[0] for r in rows]


def group_avg(df: DataFrame, keys: Sequence[str], value: str, alias: str) -> DataFrame:
    """Mean of the non-null ``value`` per group; null keys form groups of their own."""
    return df.groupBy(*keys).agg(F.avg(value).alias(alias))


def pivot_avg(df: DataFrame, row: str, column: str, value: str, values: Sequence | None = None) -> DataFrame:
    """A row per ``row`` value, a column per ``column`` value, the mean ``value`` in each cell.

    Without ``values`` the pivot values are discovered from the data.  Spark
    plans the pivot in two aggregations: the mean per (row, column) cell, then
    the cells of each row gathered into columns.
    """
    if values is None:
        values = discover_values(df, column)
    return df.groupBy(row).pivot(column, list(values)).agg(F.avg(value))


def joined_pivot_avg(
    base: DataFrame,
    sides: Sequence[tuple[str, DataFrame]],
    row: str,
    column: str,
    value: str,
    keys: Sequence[str] = KEYS,
    values: Sequence | None = None,
) -> DataFrame:
    """Pivot mean of a base column over the base left-joined to every side.

    Left-join semantics: each base row is repeated once per combination of its
    side matches, that is product over sides of max(1, matches), and all base
    rows of one key repeat alike.  The join is therefore carried out on
    pre-aggregated data: the base is reduced to (sum, count) per key and the
    sides to their row counts per key (all sides in one aggregation), the two
    key-level tables are left-joined, and each key's sum and count are
    weighted by its fan-out.
    The cells equal those of the pivot over the fully joined rows, while the
    shuffled volume is bounded by the number of distinct keys, whatever the
    fan-out or the share of a hot key.  ``row`` and ``column`` must be key
    columns.
    """
    if row not in keys or column not in keys:
        raise ValueError("row and column must be key columns")
    key_types = {k: base.schema[k].dataType for k in keys}
    cells = base.groupBy(*keys).agg(
        F.sum(value).alias("__sum"),
        F.count(value).alias("__count"),
    )
    matches = joins.side_match_counts(sides, key_types, keys)
    return pivot_key_cells(cells, matches, len(sides), row, column, base if values is None else None, values)


def pivot_key_cells(cells: DataFrame, matches: DataFrame, sides: int, row: str, column: str,
                    base: DataFrame | None = None, values: Sequence | None = None,
                    keys: Sequence[str] = KEYS) -> DataFrame:
    """Weight per-key (sum, count) cells by their fan-out and pivot their means."""
    joined = cells.join(matches, list(keys), "left")
    weight = joins.fan_out(sides)
    means = joined.select(
        *keys,
        F.try_divide(F.col("__sum") * weight, F.col("__count") * weight).alias("__mean"),
    )
    if values is None:
        # The left join keeps every base key, so the base alone gives the values.
        values = discover_values(base if base is not None else cells, column)
    # One row per cell: the pivot only moves each cell's mean into its column.
    return means.groupBy(row).pivot(column, list(values)).agg(F.max("__mean"))
