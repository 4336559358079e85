"""The place of every element of a very long linked list, with bounded work in each task.

About one element in eight, chosen by a hash, is a stop.  Each element looks ahead until it reaches the next stop,
by taking over the pointer of the element it points to, so that steps double from round to round.  The
stops form a shorter list, which is ranked in the same way, or in one task once it has at most
``ONE_TASK`` elements.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACING = 8
ONE_TASK = 1_000_000


def _is_stop(element: str, level: int) -> Column:
    return F.pmod(F.xxhash64(element, F.lit(level)), F.lit(SPACING)) == 0


def _to_stops(links: DataFrame, level: int) -> DataFrame:
    """Each element's next stop (null: none before the end) and the steps to it."""
    arrived = F.col("next").isNull() | _is_stop("next", level)
    state = links.checkpoint()
    while not (under_way := state.where(~arrived)).isEmpty():
        ahead = state.select(F.col("element").alias("next"), F.col("next").alias("further"), F.col("steps").alias("more"))
        moved = under_way.join(ahead, "next").select("element", F.col("further").alias("next"), (F.col("steps") + F.col("more")).alias("steps"))
        state = state.where(arrived).union(moved).checkpoint()
    return state


def _rank_in_one_task(links: pd.DataFrame) -> pd.DataFrame:
    links = links.sort_values("element")
    element, following = links["element"].to_numpy(), links["next"].to_numpy()
    # The end is a place of its own, zero steps from itself; a last stop is its own successor.
    end = len(element)
    ahead = np.append(np.where(following == element, end, np.searchsorted(element, following)), end)
    rank = np.append(links["steps"].to_numpy(), 0)
    while (ahead != end).any():
        rank += rank[ahead]
        ahead = ahead[ahead]
    return pd.DataFrame({"element": element, "rank": rank[:-1]})


def _ranks(links: DataFrame, level: int) -> DataFrame:
    to_stops = _to_stops(links, level)
    stops = to_stops.where(_is_stop("element", level))
    if stops.count() > ONE_TASK:
        ranked = _ranks(stops, level + 1)
    else:
        # At most ONE_TASK rows of three numbers.
        ended = stops.withColumn("next", F.coalesce("next", "element"))
        ranked = ended.groupBy().applyInPandas(_rank_in_one_task, "element long, rank long")
    ranked = ranked.select(F.col("element").alias("next"), F.col("rank").alias("beyond"))
    last = to_stops.where("next is null").select("element", F.col("steps").alias("rank"))
    return to_stops.join(ranked, "next").select("element", (F.col("steps") + F.col("beyond")).alias("rank")).union(last)


def list_ranks(links: DataFrame) -> DataFrame:
    """``element`` and ``rank`` of every element of a linked list: the last has rank 1, the one before it 2.

    ``links`` has two whole numbers, element (once each) and next, which is null for the last.  It may
    hold several lists, each ranked from its own end, but no ring.  Needs a checkpoint folder.
    """
    numbers = links.select(F.col("element").cast("long").alias("element"), F.col("next").cast("long").alias("next"), F.lit(1).cast("long").alias("steps"))
    return _ranks(numbers, 0)
