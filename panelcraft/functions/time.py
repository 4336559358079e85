"""Calendar parts of instants in UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column) -> Column:
    """A timestamp that renders, in the session time zone, as ``ts`` does in UTC."""
    return F.to_utc_timestamp(ts, F.current_timezone())


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(ts))


def utc_month(ts: Column) -> Column:
    """The UTC year and month of an instant, as text ``YYYY-MM``."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM")
