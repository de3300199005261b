"""Per-key aggregations and top-1-per-group selections.

Every "latest row" or "best row" is written as a grouped ``max_by``/``min_by``
over a struct ordering key instead of a ``row_number`` window: the grouped
form aggregates partially before the shuffle, so a key that holds a third of
all rows still leaves the map side as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from duescope.functions.text import col_of


def latest_value(value: Column, *order: str | Column) -> Column:
    """Aggregate: ``value`` of the row with the greatest ``order`` tuple."""
    return F.max_by(value, F.struct(*[col_of(o) for o in order]))


def earliest_value(value: Column, *order: str | Column) -> Column:
    """Aggregate: ``value`` of the row with the least ``order`` tuple."""
    return F.min_by(value, F.struct(*[col_of(o) for o in order]))
