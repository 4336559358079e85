"""Column expressions that normalise codes and tags.

White space means any Unicode white space at either end of a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def trimmed(col: Column) -> Column:
    """The value without white space at either end; null stays null."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def normalized_code(col: Column) -> Column:
    """A code trimmed and upper-cased (``' w3'`` and ``'W3 '`` become ``'W3'``)."""
    return F.upper(trimmed(col))


def normalized_tag(col: Column) -> Column:
    """A tag trimmed and lower-cased; null when nothing is left."""
    tag = F.lower(trimmed(col))
    return F.when(tag != F.lit(""), tag)
