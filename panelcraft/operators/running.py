"""Running totals along an order, for groups of any size.

A window over one group puts all of its rows into one task.  Here the rows are dealt out by ranges of
the order instead.  Each range adds up its own rows, and what earlier ranges hold of the same group is
added afterwards: one row for each range and group, and only for groups that go on in another range.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE = "__range"


def running_totals(
    rows: DataFrame,
    order: Sequence[str],
    values: Mapping[str, Column],
    by: Sequence[str] = (),
    total: Callable[[Column], Column] = F.sum,
    add: Callable[[Column, Column], Column] = operator.add,
) -> DataFrame:
    """``rows`` with one column for each of ``values``: its total over the group up to this row.

    Groups are equal in ``by`` (null is a value of its own; all rows are one group without it) and run in
    ``order``, null first.  Rows equal in both stay in one range, so ``order`` should tell most rows
    apart; their own order is arbitrary.  ``total`` aggregates values and ``add`` joins two totals.
    Both must pass over null values, as sums, minima and maxima of columns do; null stands for no value so
    far.  Needs a checkpoint folder.
    """
    valued = rows.select("*", *(value.alias(name) for name, value in values.items()))
    # Written once, so that a range keeps its rows if a task is repeated.
    dealt = valued.repartitionByRange(*by, *order).withColumn(RANGE, F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy(RANGE, *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*by).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy(RANGE, *by).agg(*(total(F.col(name)).alias(name) for name in values))
    carried = sums.select(F.col(RANGE).alias("__in"), *(F.col(b).alias(f"__{b}") for b in by),
                          *(total(F.col(name)).over(earlier).alias(f"__{name}") for name in values))
    carried = carried.where(reduce(operator.or_, (F.col(f"__{name}").isNotNull() for name in values)))
    same = reduce(operator.and_, (F.col(b).eqNullSafe(F.col(f"__{b}")) for b in by), F.col(RANGE) == F.col("__in"))
    # A range continues at most one group of an earlier one, so there are fewer of these rows than ranges.
    joined = dealt.withColumns({name: total(F.col(name)).over(inside) for name in values}).join(F.broadcast(carried), same, "left")
    return joined.select(*rows.columns, *(
        F.coalesce(add(F.col(name), F.col(f"__{name}")), name, f"__{name}").alias(name)
        for name in values))
