"""Working columns that never meet the caller's own."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASIDE = "columns set aside"


def beside_others(docs: DataFrame, used: tuple[str, ...], work: Callable[[DataFrame], DataFrame], added: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` after ``work``, which sees only the columns in ``used`` and may add or drop rows.

    All other columns travel in one struct and come back in their places under their own names, whatever
    names ``work`` gives to its columns.  ``added`` names those that it adds; they replace any others.
    """
    names = [name for name in docs.columns if name not in added]
    others = [name for name in names if name not in used]
    aside = [F.struct(*(F.col(f"`{name}`") for name in others)).alias(ASIDE)] if others else []
    done = work(docs.select(*used, *aside))
    return done.select(*(F.col(f"`{ASIDE}`.`{name}`") if name in others else F.col(name) for name in names), *added)
