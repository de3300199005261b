"""Typed, normalized views of the raw sources.

These are the shared inputs of every report: raw text cells become keys,
decimals, dates and flags with one set of rules, so two reports never
disagree about what a row means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duescope.functions.dates import greatest_date, parse_date, parse_timestamp
from duescope.functions.keys import int_key, normalize_key
from duescope.functions.labels import in_label_set, priority_rank
from duescope.functions.text import (
    blank_to_null,
    normalize_mobile,
    parse_amount,
    parse_count,
    stripped_or_null,
)
from duescope.operators.conform import resolve_key_column
from duescope.operators.filters import equals_ignore_case
from duescope.operators.joins import lookup_join

PAYMENT_TEXT_COLUMNS = ("transaction_id", "mode", "presentation_status", "bounce_reason",
                        "payment_channel", "payment_from_customer", "remarks", "file_name")


def allocation_keys(allocation_rows: DataFrame) -> DataFrame:
    """Distinct normalized allocation keys (nulls dropped): the population of
    every report."""
    keys = resolve_key_column(allocation_rows)
    return (keys.select(normalize_key("customer_id").alias("customer_id"))
            .where(F.col("customer_id").isNotNull())
            .distinct())


def normalize_payments(payment_rows: DataFrame) -> DataFrame:
    """One typed row per raw payment row, repeats kept."""
    create = parse_date("create_date")
    received = parse_date("received_date")
    df = payment_rows.select(
        normalize_key("customer_id").alias("customer_id"),
        parse_amount("amt_payment").alias("amount"),
        create.alias("create_date"),
        received.alias("received_date"),
        *[blank_to_null(c).alias(c) for c in PAYMENT_TEXT_COLUMNS],
    )
    df = df.withColumn("latest_date", greatest_date("create_date", "received_date"))
    return df.select("customer_id", "amount", "create_date", "received_date", "latest_date",
                     *PAYMENT_TEXT_COLUMNS)


def normalize_calls(ivr_calls: DataFrame, with_voice_file: bool = False, keep: dict[str, str] | None = None) -> DataFrame:
    """One typed call per raw dialer row, repeats kept. ``with_voice_file``
    adds the recording file name (blank as null) as ``voice_file``; ``keep``
    names further columns to pass on as they are."""
    start = parse_timestamp("startDate")
    extra = [blank_to_null("voiceFileName").alias("voice_file")] if with_voice_file else []
    extra += [F.col(source).alias(name) for name, source in (keep or {}).items()]
    return ivr_calls.select(
        normalize_key("CustomerID").alias("customer_id"),
        normalize_mobile("mobileNumber").alias("mobile"),
        F.upper(stripped_or_null("campaignName")).alias("campaign"),
        start.alias("start_ts"),
        parse_timestamp("answerDate").alias("answer_ts"),
        parse_timestamp("endDate").alias("end_ts"),
        F.to_date(start).alias("call_day"),
        equals_ignore_case("disposition", "ANSWERED").alias("answered"),
        parse_count("callDuration").alias("call_seconds"),
        parse_count("billSeconds").alias("bill_seconds"),
        blank_to_null("disposition").alias("disposition"),
        blank_to_null("hangupCause").alias("hangup_cause"),
        blank_to_null("circle").alias("circle"),
        blank_to_null("operator").alias("operator"),
        blank_to_null("file_name").alias("file_name"),
        *extra,
    )


def label_comments(comments: DataFrame, comment_types: DataFrame, collection_status: DataFrame,
                   disposition_header: DataFrame, disposition: DataFrame,
                   sub_disposition: DataFrame) -> DataFrame:
    """Decode each agent note through the label tables into outcome labels,
    priority rank and contactable flag. The label tables are small and fixed,
    so they are broadcast after a size check and the notes are never shuffled."""
    c = comments
    status_of_type = lookup_join(comment_types.select("id", "status_id"), collection_status,
                                 "status_id", "id", {"name": "__status"}).select("id", "__status")
    c = lookup_join(c, status_of_type, "comment_id", "id", {"__status": "__status_name"})
    c = lookup_join(c, disposition_header, "dis_head", "id", {"header": "__header"})
    c = lookup_join(c, disposition, "dis_body", "id", {"disposition": "sub_disposition"})
    c = lookup_join(c, sub_disposition, "dis_sub", "id", {"sub_disposition": "sub_disposition2"})
    c = c.withColumn("disposition", F.coalesce("__header", "__status_name"))
    c = c.withColumn("candidate", F.coalesce("sub_disposition", "disposition"))
    return c.select(
        F.col("id"),
        int_key("customer_id").alias("customer_id"),
        F.col("create_date").alias("comment_date"),
        "disposition",
        "sub_disposition",
        "sub_disposition2",
        "candidate",
        priority_rank("candidate").alias("priority_rank"),
        in_label_set("sub_disposition").alias("contactable"),
        "ptp_date",
        "callback_date",
    )

