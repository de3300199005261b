"""Date and time expressions.

Parsing is done with a regular expression per accepted layout and a cast of
the ISO text. That keeps the result a zone-less timestamp that
does not depend on the session time zone, and turns impossible dates
(``2/30/2025``) and junk (``00-00-0000``) into null instead of failing the job.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from duescope.functions.text import col_of, strip_ws

# Accepted layouts: ISO ``yyyy-MM-dd`` with an optional `` HH:mm:ss``, and
# month-first ``M/d/yyyy`` with an optional `` H:mm`` or `` H:mm:ss``. Each
# is checked with one regular expression, then cast as a whole, which is cheaper
# than cutting out each part.
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-5][0-9])?$"
_US = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-5][0-9])?)?$"

# Default layout order for export files: ISO first, then month-first US forms.
DEFAULT_LAYOUTS = ("iso", "us")


def _parse_layout(s: Column, layout: str) -> Column:
    if layout == "iso":
        return F.when(s.rlike(_ISO), s.try_cast("timestamp_ntz"))
    iso = F.regexp_replace(s, "^([0-9]+)/([0-9]+)/([0-9]+)", "$3-$1-$2")
    return F.when(s.rlike(_US), iso.try_cast("timestamp_ntz"))


def parse_timestamp(c: str | Column, layouts: tuple[str, ...] = DEFAULT_LAYOUTS) -> Column:
    """Trimmed text in one of ``layouts`` to ``timestamp_ntz``; else null."""
    s = strip_ws(c)
    return F.coalesce(*[_parse_layout(s, name) for name in layouts])


def parse_date(c: str | Column, layouts: tuple[str, ...] = DEFAULT_LAYOUTS) -> Column:
    """Trimmed text in one of ``layouts`` to its calendar date; else null."""
    return F.to_date(parse_timestamp(c, layouts))


def as_date(d: str | _dt.date) -> _dt.date:
    return d if isinstance(d, _dt.date) else _dt.date.fromisoformat(d)


def month_start(d: str | _dt.date) -> _dt.date:
    d = as_date(d)
    return d.replace(day=1)


def next_month_start(d: str | _dt.date) -> _dt.date:
    d = as_date(d)
    return (d.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)


def day_start(d: str | _dt.date) -> _dt.datetime:
    d = as_date(d)
    return _dt.datetime(d.year, d.month, d.day)


def lit_date(d: str | _dt.date) -> Column:
    return F.lit(as_date(d)).cast("date")


def lit_ts(t: _dt.datetime) -> Column:
    return F.lit(t).cast("timestamp_ntz")


def month_days(as_of: str | _dt.date) -> Column:
    """The days of ``as_of``'s month up to it, as an array."""
    return F.sequence(lit_date(month_start(as_of)), lit_date(as_of))


def month_gap(a: str | Column, b: str | Column) -> Column:
    """Absolute number of calendar-month boundaries between two dates; days
    are ignored (31 Jan to 1 Mar is 2). Null when either is null."""
    a, b = col_of(a), col_of(b)
    return F.abs(12 * (F.year(b) - F.year(a)) + F.month(b) - F.month(a))


RECENCY_BUCKETS = ("<=1 month", "1-3 months", "3-6 months", "6-12 months", ">12 months")


def recency_bucket(gap: str | Column) -> Column:
    """Month gap to its bucket: 0-1, 2-3, 4-6, 7-12, more. Null stays null."""
    g = col_of(gap)
    return (
        F.when(g.isNull(), F.lit(None).cast("string"))
        .when(g <= 1, RECENCY_BUCKETS[0])
        .when(g <= 3, RECENCY_BUCKETS[1])
        .when(g <= 6, RECENCY_BUCKETS[2])
        .when(g <= 12, RECENCY_BUCKETS[3])
        .otherwise(RECENCY_BUCKETS[4])
    )


def week_monday(d: str | Column) -> Column:
    """The Monday on or before a date (null stays null)."""
    d = col_of(d)
    # dayofweek: 1 = Sunday ... 7 = Saturday; days since Monday = (dow + 5) % 7
    return F.date_sub(d, ((F.dayofweek(d) + 5) % 7).cast("int"))


def iso_weekday(ts: str | Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return ((F.dayofweek(col_of(ts)) + 5) % 7 + 1).cast("int")


def greatest_date(*cols: str | Column) -> Column:
    """The later non-null of the given dates; null when all are null."""
    cs = [col_of(c) for c in cols]
    if not cs:
        return F.lit(None).cast("date")
    if len(cs) == 1:
        return cs[0]
    return F.greatest(*cs)
