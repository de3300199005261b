"""Text cleaning expressions for raw export cells.

Every function returns a native ``Column`` so the work stays inside Spark's
generated code; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's ``str.isspace`` defines it: ASCII controls, Unicode
# separators (no-break space included) and the information separators.
WHITESPACE = ("\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove white space at both ends, including tabs and no-break spaces."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def blank_to_null(c: str | Column) -> Column:
    """Keep the text as written, but turn empty or all-blank text into null."""
    c = col_of(c)
    return F.when(strip_ws(c) == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def stripped_or_null(c: str | Column) -> Column:
    """Trimmed text; empty after trimming becomes null."""
    s = strip_ws(c)
    return F.when(s == F.lit(""), F.lit(None).cast("string")).otherwise(s)


def upper_label(c: str | Column) -> Column:
    """Trimmed, upper-cased label; blank becomes null (its own group)."""
    return F.upper(stripped_or_null(c))


def lower_label(c: str | Column, default: str | None = None) -> Column:
    """Trimmed, lower-cased label; blank or null becomes ``default``."""
    s = F.lower(stripped_or_null(c))
    return s if default is None else F.coalesce(s, F.lit(default))


def parse_amount(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Money text to decimal: optional minus, digits, optional point with one
    or two digits. Anything else (blank, ``NA``, ``1,250.00``) is null."""
    s = strip_ws(c)
    ok = s.rlike(r"^-?[0-9]+(\.[0-9]{1,2})?$")
    return F.when(ok, s.try_cast(f"decimal({precision},{scale})"))


def parse_count(c: str | Column) -> Column:
    """Plain non-negative integer text (digits only) to bigint, else null."""
    s = strip_ws(c)
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("bigint"))


def normalize_mobile(c: str | Column) -> Column:
    """Phone number: trimmed, all digits, leading zeros removed; else null."""
    s = strip_ws(c)
    digits = F.regexp_replace(s, r"^0+", "")
    return F.when(s.rlike(r"^[0-9]+$"), digits)
