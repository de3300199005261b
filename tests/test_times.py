"""Times of the exports: accepted layouts, and any white space around them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from duescope.functions.dates import parse_timestamp
from duescope.functions.text import WHITESPACE, strip_ws


@pytest.mark.parametrize("text, value", [
    ("2025-02-28 09:01:59", dt.datetime(2025, 2, 28, 9, 1, 59)), ("2/28/2025 9:01", dt.datetime(2025, 2, 28, 9, 1)),
    ("02/28/2025", dt.datetime(2025, 2, 28)), ("2/29/2025", None), ("2025-02-28 24:00:00", None), ("2025-02-28T09:01:59", None), ("00-00-0000", None)])
def test_times_with_any_white_space_around(spark, text, value):
    padded = F.lit(f"{WHITESPACE}{text}{WHITESPACE}")
    assert spark.range(1).select(parse_timestamp(padded), strip_ws(padded)).first()[:] == (value, text)
