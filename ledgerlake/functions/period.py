"""The reporting period: the five whole months before the run date's month.

A refresh that runs on any day of July covers February through June.  The
bounds are available both as Python dates, for building requests and naming
runs, and as column expressions, for computing periods of many run dates in
one distributed job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of the reporting period in whole months.
PERIOD_MONTHS = 5


def as_date(value: dt.date | str) -> dt.date:
    """A run date given as a ``date`` or as ``yyyy-MM-dd`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def period_start(as_of: dt.date | str, months: int = PERIOD_MONTHS) -> dt.date:
    """First day of the month ``months`` months before the run date's month."""
    d = as_date(as_of)
    index = d.year * 12 + (d.month - 1) - months
    return dt.date(index // 12, index % 12 + 1, 1)


def period_end(as_of: dt.date | str) -> dt.date:
    """Last day of the month before the run date's month."""
    d = as_date(as_of)
    return d.replace(day=1) - dt.timedelta(days=1)


def period_start_col(as_of: Column | str, months: int = PERIOD_MONTHS) -> Column:
    """Column form of :func:`period_start`."""
    c = F.col(as_of) if isinstance(as_of, str) else as_of
    return F.add_months(F.trunc(c, "month"), -months)


def period_end_col(as_of: Column | str) -> Column:
    """Column form of :func:`period_end`."""
    c = F.col(as_of) if isinstance(as_of, str) else as_of
    return F.date_sub(F.trunc(c, "month"), 1)
