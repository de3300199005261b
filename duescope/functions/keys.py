"""Customer key normalization.

Keys arrive as integers from the databases and as free text from workbooks
and dialer exports. Every report joins on one canonical text form:

* white space at both ends is removed (spaces, tabs, no-break spaces);
* an integral number written with a zero fraction (``1000000123.0``) loses
  the fraction;
* leading zeros, letters and inner characters are kept as they are;
* empty text becomes null.

Database keys compare by their plain decimal text (``bigint`` cast to string).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from duescope.functions.text import col_of, strip_ws


def normalize_key(c: str | Column) -> Column:
    """Canonical text form of a customer key typed in a sheet or export."""
    s = strip_ws(c)
    s = F.regexp_replace(s, r"^([+-]?[0-9]+)\.0+$", "$1")
    return F.when(s == F.lit(""), F.lit(None).cast("string")).otherwise(s)


def int_key(c: str | Column) -> Column:
    """Database integer key as decimal text (null stays null)."""
    return col_of(c).cast("bigint").cast("string")
