"""Outcome labels of agent notes.

The outcome vocabulary is fixed by the collection team: twenty labels in
priority order, best first. The first ten mean the customer was reached
(contactable). Matching is exact, so ``ptp`` or ``Paid `` (trailing space) are
not in the list and rank last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from duescope.functions.text import col_of

# Outcome labels in priority order, best first (rank = position, from 0).
OUTCOME_PRIORITY = (
    "Paid",
    "Part Payment Collected",
    "Paid on call waiver pending",
    "PTP",
    "Future PTP",
    "Customer seeking Waiver",
    "Dispute",
    "Call Back",
    "RTP",
    "Stop Calling",
    "Dialer Not Connected Calls",
    "Language Barrier",
    "Not Right Party",
    "Phone Not Picked",
    "Call Drop",
    "Home Address",
    "Mode of Tracing",
    "Reference 1",
    "Reference 2",
    "Not Contactable",
)

# The contactable outcomes: exactly the ten best-ranked labels.
CONTACTABLE = OUTCOME_PRIORITY[:10]

UNRANKED = len(OUTCOME_PRIORITY)


def priority_rank(c: str | Column, labels: tuple[str, ...] = OUTCOME_PRIORITY) -> Column:
    """Zero-based position of the label in ``labels``; unknown or null gives
    ``len(labels)``."""
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), col_of(c))
    return F.coalesce(F.nullif(pos, F.lit(0)) - 1, F.lit(len(labels))).cast("int")


def in_label_set(c: str | Column, labels: tuple[str, ...] = CONTACTABLE) -> Column:
    """Case-sensitive membership; null gives false."""
    return F.coalesce(col_of(c).isin(*labels), F.lit(False))


def flag_label(c: str | Column, yes: str, no: str) -> Column:
    """Boolean to a two-valued label; null keeps null."""
    c = col_of(c)
    return F.when(c, F.lit(yes)).when(~c, F.lit(no))
