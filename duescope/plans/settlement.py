"""Which contact, promise or wait each payment belongs to.

Payments come from the ledger, so one that was exported several times counts once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duescope.functions.dates import greatest_date, lit_date
from duescope.functions.keys import int_key
from duescope.functions.text import strip_ws
from duescope.plans.activity import allocation_attributes
from duescope.plans.normalize import label_comments, normalize_calls, normalize_payments
from duescope.plans.payments import is_bounced, ledger_winners, promises
from duescope.plans.reports import DEFAULT_AS_OF
from duescope.sources.tables import TableFolder


def money_received(ledger: DataFrame, day: F.Column) -> DataFrame:
    """Ledger rows that brought money: of a known customer and day, with a positive
    amount, and not bounced."""
    return ledger.withColumn("day", day).where(
        F.col("day").isNotNull() & F.col("customer_id").isNotNull() & (F.col("amount") > 0) & ~is_bounced())


# --------------------------------------------------------------------------- contacts
def latest_contacts(calls: DataFrame, labeled: DataFrame) -> DataFrame:
    """Each customer's last contact of each day with one: ``customer_id, contact_day,
    channel, campaign``. At equal times a call comes before a note, then the smallest
    campaign, null last. Grouped by day as well, so no customer meets in one task."""
    called = calls.where("answered").select("customer_id", F.col("start_ts").alias("at"), F.lit("call").alias("channel"), "campaign")
    noted = labeled.where("contactable").select("customer_id", F.col("comment_date").alias("at"), F.lit("note").alias("channel"),
                                                F.lit(None).cast("string").alias("campaign"))
    contacts = called.union(noted).where(F.col("customer_id").isNotNull() & F.col("at").isNotNull())
    left_of_day = F.date_add(F.to_date("at"), 1).cast("timestamp_ntz") - F.col("at")
    order = F.struct(left_of_day, F.col("channel"), F.col("campaign").isNull(), F.col("campaign"))
    return contacts.groupBy("customer_id", F.to_date("at").alias("contact_day")).agg(
        F.min_by(F.struct("channel", "campaign"), order).alias("c")).select("customer_id", "contact_day", "c.*")


def payment_attribution(ledger: DataFrame, calls: DataFrame, labeled: DataFrame, window: int = 7) -> DataFrame:
    """Payments by month, channel and campaign of the customer's last successful
    contact within ``window`` days before them (or on their day).

    Payments are summed by customer and day first. Each such sum looks for a contact on
    every day of the window by an equality join, so neither many payments nor many calls
    of one customer multiply."""
    paid = money_received(ledger, F.coalesce("create_date", "received_date")).groupBy("customer_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    looked = paid.withColumn("contact_day", F.explode(F.sequence(F.date_sub("day", window), F.col("day"))))
    last = looked.join(latest_contacts(calls, labeled), ["customer_id", "contact_day"], "left").groupBy("customer_id", "day").agg(
        F.first("n").alias("n"), F.first("amount").alias("amount"),
        F.max_by(F.struct("contact_day", "channel", "campaign"), F.when(F.col("channel").isNotNull(), F.col("contact_day"))).alias("c"))
    return last.groupBy(F.trunc("day", "MM").alias("month"), F.coalesce("c.channel", F.lit("none")).alias("channel"),
                        F.col("c.campaign").alias("campaign")).agg(
        F.sum("n").alias("payments"), F.count_distinct("customer_id").alias("payers"),
        F.sum("amount").cast("decimal(28,2)").alias("amount"),
        (F.sum(F.datediff("day", "c.contact_day") * F.col("n")) / F.sum("n")).alias("mean_days"))


# --------------------------------------------------------------------------- promises
MATCHED = "id long, customer_id string, promise_day date, transaction_id string, payment_day date, amount decimal(18,2)"


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Promises and payments of each customer in order of their day, promises first. Only
    a customer's open promises are held."""
    schema = pa.schema([("id", pa.int64()), ("customer_id", pa.string()), ("promise_day", pa.date32()),
                        ("transaction_id", pa.string()), ("payment_day", pa.date32()), ("amount", pa.decimal128(18, 2))])
    customer, opened, number = None, [], 0
    out: list[tuple] = []

    def batch() -> pa.RecordBatch:
        found = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 6, schema.types)], schema=schema)
        out.clear()
        return found

    def unsettled(before=None) -> None:
        while opened and (before is None or opened[0][0] < before):
            _, id_, _, promise_day = heapq.heappop(opened)
            out.append((id_, customer, promise_day, None, None, None))

    for rows in batches:
        for start in range(0, rows.num_rows, 5_000):
            for key, day, promise_day, last_day, id_, transaction_id, amount in zip(
                    *(c.to_pylist() for c in rows.slice(start, 5_000).columns)):
                if key != customer:
                    unsettled()
                    customer = key
                if promise_day is not None:
                    number += 1
                    heapq.heappush(opened, (last_day, id_, number, promise_day))
                else:
                    unsettled(before=day)
                    if opened:
                        _, settled, _, due = heapq.heappop(opened)
                        out.append((settled, customer, due, transaction_id, day, amount))
            yield batch()
    unsettled()
    yield batch()


def promise_payment_matching(comments: DataFrame, ledger: DataFrame, grace_days: int = 3) -> DataFrame:
    """Each promise to pay with the one payment that settles it, if any.

    A payment fits a promise from the day it was made to ``grace_days`` after the promised
    day. In order of their days, payments settle the open promise that runs out first; no
    other matching settles more. Promises whose days run backwards fit none."""
    made = promises(comments).select(
        "customer_id", F.col("made_day").alias("day"), "promise_day", F.date_add("promise_day", grace_days).alias("last_day"), "id",
        F.lit(None).cast("string").alias("transaction_id"), F.lit(None).cast("decimal(18,2)").alias("amount"))
    paid = money_received(ledger, greatest_date("create_date", "received_date")).where(strip_ws("transaction_id") != "").select(
        "customer_id", "day", F.lit(None).cast("date").alias("promise_day"), F.lit(None).cast("date").alias("last_day"),
        F.lit(None).cast("long").alias("id"), "transaction_id", F.col("amount").cast("decimal(18,2)").alias("amount"))
    in_order = made.union(paid).repartition("customer_id").sortWithinPartitions(
        "customer_id", "day", F.col("promise_day").isNull(), "transaction_id")
    return in_order.mapInArrow(_settle, MATCHED)


# --------------------------------------------------------------------------- waits
def time_to_payment(attributes: DataFrame, comments: DataFrame, ledger: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Kaplan-Meier curve of the days from a customer's first note to the next payment, for
    each ``dpd_bucket``; customers who have not paid by ``as_of`` count as long as they
    were watched. One row for each day on which someone paid."""
    end = lit_date(as_of)
    entry = comments.where(F.col("customer_id").isNotNull() & F.col("create_date").isNotNull()).groupBy(
        int_key("customer_id").alias("customer_id")).agg(F.to_date(F.min("create_date")).alias("entry")).where(F.col("entry") <= end)
    paid = money_received(ledger, F.coalesce("create_date", "received_date")).where(F.col("day") <= end).select(
        "customer_id", "day").distinct()
    watched = attributes.select("customer_id", "dpd_bucket").join(entry, "customer_id")
    first = watched.join(paid, "customer_id").where("day >= entry").groupBy("customer_id").agg(F.min("day").alias("first_paid"))
    waits = watched.join(first, "customer_id", "left").groupBy(
        "dpd_bucket", F.datediff(F.coalesce("first_paid", end), "entry").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count("first_paid").alias("paid"))
    # one row for each bucket and number of days from here on
    later = Window.partitionBy("dpd_bucket").orderBy(F.desc("day"))
    earlier = Window.partitionBy("dpd_bucket").orderBy("day")
    return waits.withColumn("at_risk", F.sum("n").over(later)).where("paid > 0").select(
        "dpd_bucket", "day", "at_risk", "paid", F.product(1 - F.col("paid") / F.col("at_risk")).over(earlier).alias("unpaid_share"))


# --------------------------------------------------------------------------- runners
def _ledger(t: TableFolder) -> DataFrame:
    return ledger_winners(normalize_payments(t.payment_rows))


def run_payment_attribution(spark: SparkSession, folder: str, window: int = 7) -> DataFrame:
    t = TableFolder(spark, folder)
    return payment_attribution(_ledger(t), normalize_calls(t.ivr_calls), label_comments(t.collection_comments, **t.labels()), window)


def run_promise_payment_matching(spark: SparkSession, folder: str, grace_days: int = 3) -> DataFrame:
    t = TableFolder(spark, folder)
    return promise_payment_matching(t.collection_comments, _ledger(t), grace_days)


def run_time_to_payment(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = TableFolder(spark, folder)
    return time_to_payment(allocation_attributes(t.allocation_rows), t.collection_comments, _ledger(t), as_of)
