"""Column expressions: key, text, date and label functions."""

from duescope.functions.dates import (
    greatest_date,
    iso_weekday,
    month_gap,
    parse_date,
    parse_timestamp,
    recency_bucket,
    week_monday,
)
from duescope.functions.keys import int_key, normalize_key
from duescope.functions.labels import CONTACTABLE, OUTCOME_PRIORITY, flag_label, in_label_set, priority_rank
from duescope.functions.text import (
    blank_to_null,
    lower_label,
    normalize_mobile,
    parse_amount,
    parse_count,
    strip_ws,
    stripped_or_null,
    upper_label,
)

__all__ = [
    "CONTACTABLE",
    "OUTCOME_PRIORITY",
    "blank_to_null",
    "flag_label",
    "greatest_date",
    "in_label_set",
    "int_key",
    "iso_weekday",
    "lower_label",
    "month_gap",
    "normalize_key",
    "normalize_mobile",
    "parse_amount",
    "parse_count",
    "parse_date",
    "parse_timestamp",
    "priority_rank",
    "recency_bucket",
    "strip_ws",
    "stripped_or_null",
    "upper_label",
    "week_monday",
]
