"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("panel_sample", "responses", "sampling", "response_docs", "questions", "question_tags",
          "libsvm_lines", "questionnaire_items", "answer_sheets")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over the stored tables registered as views; (column names, rows)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def normalize(value, digits: int = 9):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple((k, normalize(v, digits)) for k, v in value.items())
    if hasattr(value, "asDict"):
        return tuple((k, normalize(v, digits)) for k, v in value.asDict().items())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if hasattr(value, "item"):
        return normalize(value.item(), digits)
    return value


class Bag(Counter):
    """A multiset of normalised rows.  Two bags are equal when their rows pair
    up with every float within a relative 1e-9 (rounding decimal digits
    alone would split values that straddle a rounding boundary)."""

    def __eq__(self, other) -> bool:
        if not isinstance(other, Counter):
            return NotImplemented
        if Counter.__eq__(self, other):
            return True
        left = sorted(self.elements(), key=_sort_key)
        right = sorted(other.elements(), key=_sort_key)
        return len(left) == len(right) and all(_close(a, b) for a, b in zip(left, right))

    __hash__ = None


def _coarse(value):
    if isinstance(value, float):
        return ("f", float(f"{value:.5g}"))
    if isinstance(value, tuple):
        return ("t", tuple(_coarse(v) for v in value))
    return ("n", "") if value is None else (type(value).__name__, value)


def _sort_key(row):
    return repr(_coarse(row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def as_bag(rows, digits: int = 17) -> Bag:
    return Bag(tuple(normalize(v, digits) for v in row) for row in rows)


def diff_bags(actual: Counter, expected: Counter, limit: int = 5) -> str:
    missing = list((Counter(expected) - Counter(actual)).items())[:limit]
    extra = list((Counter(actual) - Counter(expected)).items())[:limit]
    return f"missing {missing}\nextra {extra}"
