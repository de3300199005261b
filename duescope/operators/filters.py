"""Row filters shared by the reports.

All of them compare against literal bounds derived from an explicit run date
(``as_of``), so Catalyst folds them and pushes them to the Parquet or JDBC scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from duescope.functions.dates import as_date, day_start, lit_date, lit_ts, month_start, next_month_start
from duescope.functions.text import col_of


def after_date(ts: str | Column, cutoff: str | _dt.date) -> Column:
    """The date of ``ts`` is strictly after ``cutoff``; no upper bound. Written
    as a timestamp range so it reaches the scan as a pushed filter."""
    nxt = day_start(as_date(cutoff) + _dt.timedelta(days=1))
    return col_of(ts) >= lit_ts(nxt)


def in_calendar_month(ts: str | Column, as_of: str | _dt.date) -> Column:
    """Within ``as_of``'s calendar month, days after ``as_of`` included."""
    c = col_of(ts)
    return (c >= lit_ts(day_start(month_start(as_of)))) & (c < lit_ts(day_start(next_month_start(as_of))))


def on_day(ts: str | Column, day: str | _dt.date) -> Column:
    """``day 00:00 <= ts < next day 00:00``."""
    c = col_of(ts)
    d = as_date(day)
    return (c >= lit_ts(day_start(d))) & (c < lit_ts(day_start(d + _dt.timedelta(days=1))))


def before_day_end(ts: str | Column, day: str | _dt.date) -> Column:
    """Strictly before the end of ``day``."""
    return col_of(ts) < lit_ts(day_start(as_date(day) + _dt.timedelta(days=1)))


def any_date_in_period(date_cols: list[str | Column], start: str | _dt.date,
                       end: str | _dt.date) -> Column:
    """True when any of the dates lies in ``[start, end]``; false for none."""
    cond = F.lit(False)
    for c in date_cols:
        cond = cond | F.coalesce(col_of(c).between(lit_date(start), lit_date(end)), F.lit(False))
    return cond


def equals_ignore_case(c: str | Column, value: str) -> Column:
    """Upper-cased text equals ``value`` (no trimming); null gives false."""
    return F.coalesce(F.upper(col_of(c)) == F.lit(value.upper()), F.lit(False))
