"""The daily collection reports and the master table.

Each report turns one activity source into one row per customer and is then
aligned to the allocation (the month's population): allocated customers
without activity get nulls, unallocated customers are dropped.

Every report is a single grouped aggregation on ``customer_id``. Latest and
best rows are chosen with ``max_by``/``min_by`` over struct ordering keys, so
Spark aggregates partially on the map side: even a key holding a third of all
rows is reduced before the shuffle, and no per-customer window sorts it in one
task. All date bounds come from an explicit ``as_of`` and fold into literals
that reach the Parquet or JDBC scan as pushed filters.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duescope.functions.dates import (
    as_date,
    lit_date,
    month_gap,
    month_start,
    next_month_start,
    recency_bucket,
)
from duescope.functions.keys import int_key, normalize_key
from duescope.operators.aggregates import earliest_value, latest_value
from duescope.operators.conform import pick_date_column
from duescope.operators.filters import (
    after_date,
    any_date_in_period,
    equals_ignore_case,
    in_calendar_month,
    on_day,
)
from duescope.operators.joins import align_to_allocation, merge_features
from duescope.plans.normalize import label_comments, normalize_payments
from duescope.sources.stages import stored_once

DEFAULT_AS_OF = _dt.date(2025, 3, 20)
DEFAULT_TICKETS_SINCE = _dt.date(2024, 1, 1)

APP_LOGIN_COLUMNS = ("app_login", "latest_login_date")
TICKETS_COLUMNS = ("latest_ticket_source", "latest_ticket_recency_bucket")
PAYMENTS_COLUMNS = ("latest_payment_date", "sum_paid_this_month", "payment_count_this_month")
COMMENTS_COLUMNS = ("yesterday_comment", "mtd_most_positive_comment", "contactable_vs_nc",
                    "mtd_comment_count", "latest_ptp_date", "latest_callback_date")


# --------------------------------------------------------------------------- login
def login_features(logins: DataFrame, members: DataFrame, as_of=DEFAULT_AS_OF,
                   cutoff: _dt.date | None = None) -> DataFrame:
    """Latest counting login per customer. A login counts when its date is
    strictly after ``cutoff`` (default: the 1st of ``as_of``'s month, so
    logins on the 1st do not count) and the customer is in the collection
    view. Aggregating before the semi join keeps the join one row per key."""
    cutoff = month_start(as_of) if cutoff is None else as_date(cutoff)
    latest = (logins.where(after_date("create_date", cutoff))
              .groupBy("customer_id").agg(F.max("create_date").alias("latest_login_date")))
    latest = latest.join(members.select("customer_id").where(F.col("customer_id").isNotNull()),
                         "customer_id", "left_semi")
    return latest.select(int_key("customer_id").alias("customer_id"), "latest_login_date")


def with_login_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("app_login", F.when(F.col("latest_login_date").isNotNull(), "Yes")
                         .otherwise("No"))


def app_login_report(logins: DataFrame, members: DataFrame, allocation: DataFrame | None,
                     as_of=DEFAULT_AS_OF, cutoff: _dt.date | None = None) -> DataFrame:
    """Whether and when each allocated customer last logged in this month."""
    feats = login_features(logins, members, as_of, cutoff)
    out = with_login_flag(align_to_allocation(feats, allocation))
    return out.select("customer_id", *APP_LOGIN_COLUMNS)


# --------------------------------------------------------------------------- tickets
def ticket_features(tickets: DataFrame, as_of=DEFAULT_AS_OF, since=DEFAULT_TICKETS_SINCE) -> DataFrame:
    """Source and age bucket of each customer's latest ticket after ``since``
    (greatest create_date, then greatest id)."""
    t = tickets.where(F.col("user_id").isNotNull() & F.col("create_date").isNotNull()
                      & after_date("create_date", since))
    latest = t.groupBy("user_id").agg(
        latest_value(F.struct("source", "create_date"), "create_date", "id").alias("r"))
    gap = month_gap(F.to_date("r.create_date"), lit_date(as_of))
    return latest.select(
        int_key("user_id").alias("customer_id"),
        F.col("r.source").alias("latest_ticket_source"),
        recency_bucket(gap).alias("latest_ticket_recency_bucket"),
    )


def tickets_report(tickets: DataFrame, allocation: DataFrame | None, as_of=DEFAULT_AS_OF,
                   since=DEFAULT_TICKETS_SINCE) -> DataFrame:
    """Latest ticket's source and recency bucket per allocated customer."""
    out = align_to_allocation(ticket_features(tickets, as_of, since), allocation)
    return out.select("customer_id", *TICKETS_COLUMNS)


# --------------------------------------------------------------------------- payments
def payment_features(payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All-time latest payment date and month-to-date sum and count per
    customer, from typed payment rows. Nothing is deduplicated: re-exports and
    bounced rows count, as in the export files. One aggregation."""
    p = payments.where(F.col("customer_id").isNotNull())
    in_period = any_date_in_period(["create_date", "received_date"], month_start(as_of), as_of)
    return p.groupBy("customer_id").agg(
        F.max("latest_date").alias("latest_payment_date"),
        F.sum(F.when(in_period, F.col("amount"))).alias("sum_paid_this_month"),
        F.nullif(F.count_if(in_period), F.lit(0)).cast("bigint").alias("payment_count_this_month"),
    )


def payments_report(payment_rows: DataFrame, allocation: DataFrame | None,
                    as_of=DEFAULT_AS_OF, typed: bool = False) -> DataFrame:
    """Latest payment date and MTD payment sum and count per allocated customer.
    ``payment_rows`` is raw export text unless ``typed``."""
    payments = payment_rows if typed else normalize_payments(payment_rows)
    out = align_to_allocation(payment_features(payments, as_of), allocation)
    return out.select("customer_id", *PAYMENTS_COLUMNS)


# --------------------------------------------------------------------------- comments
def comment_features(labeled: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Six features of this month's notes per customer in one aggregation:
    yesterday's outcome, best outcome, contactability, count, and the newest
    note's promise and call-back dates (kept even when null)."""
    c = labeled.where(F.col("customer_id").isNotNull() & in_calendar_month("comment_date", as_of))
    yesterday = as_date(as_of) - _dt.timedelta(days=1)
    y_order = F.when(on_day("comment_date", yesterday), F.struct("comment_date", "id"))
    newest = latest_value(F.struct("ptp_date", "callback_date"), "comment_date", "id")
    agg = c.groupBy("customer_id").agg(
        F.max_by("disposition", y_order).alias("yesterday_comment"),
        earliest_value(F.col("candidate"), "priority_rank", "comment_date", "id")
        .alias("mtd_most_positive_comment"),
        F.bool_or("contactable").alias("__contactable"),
        F.count(F.lit(1)).alias("mtd_comment_count"),
        newest.alias("__newest"),
    )
    return agg.select(
        "customer_id", "yesterday_comment", "mtd_most_positive_comment",
        F.when(F.col("__contactable"), "Contactable").otherwise("NC").alias("contactable_vs_nc"),
        "mtd_comment_count",
        F.col("__newest.ptp_date").alias("latest_ptp_date"),
        F.col("__newest.callback_date").alias("latest_callback_date"),
    )


def month_comments(comments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Raw notes of ``as_of``'s calendar month; the bound reaches the scan."""
    return comments.where(in_calendar_month("create_date", as_of))


def comments_report(comments: DataFrame, labels: dict[str, DataFrame], allocation: DataFrame | None,
                    as_of=DEFAULT_AS_OF) -> DataFrame:
    """This month's note summary per allocated customer. Only the month's notes
    are read from the source."""
    labeled = label_comments(month_comments(comments, as_of), **labels)
    out = align_to_allocation(comment_features(labeled, as_of), allocation)
    return out.select("customer_id", *COMMENTS_COLUMNS)


# --------------------------------------------------------------------------- ivr
def ivr_long(ivr_calls: DataFrame, as_of=DEFAULT_AS_OF, date_column: str | None = None) -> DataFrame:
    """Calls of ``as_of``'s calendar month with their key, day and answered flag.

    The day comes from one date column for the whole table: ``answerDate``
    when the table has it, else ``startDate``, else ``endDate`` (so with
    ``answerDate`` present, unanswered calls carry no day and drop out).
    Pass ``date_column`` to choose another column.
    """
    from duescope.functions.dates import parse_timestamp

    col = date_column or pick_date_column(ivr_calls.columns)
    has_disp = "disposition" in ivr_calls.columns
    answered = equals_ignore_case("disposition", "ANSWERED") if has_disp else F.lit(False)
    ts = parse_timestamp(col)
    return (ivr_calls.select(normalize_key("CustomerID").alias("customer_id"),
                             ts.alias("__ts"), answered.alias("answered"))
            .where(F.col("customer_id").isNotNull() & in_calendar_month("__ts", as_of))
            .select("customer_id", F.to_date("__ts").alias("day"), "answered"))


def stored_calls_of_month(calls: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The same rows as ``ivr_long`` from the stored typed calls, of which only
    the month's day partitions are read."""
    in_month = (F.col("report_day") >= lit_date(month_start(as_of))) & (F.col("report_day") < lit_date(next_month_start(as_of)))
    return calls.where(in_month & F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("report_day").alias("day"), "answered")


def ivr_features(long: DataFrame, dispositions: bool = True) -> DataFrame:
    """Daily attempted (``<day>_AI``) and answered (``<day>_CI``) call counts
    per customer, with month totals ``MTD_AI`` and ``MTD_CI``.

    AI columns exist for each day with any call, CI columns for each day with
    any answered call (without ``dispositions``: for the same days), ascending.
    A customer with calls but none answered has null daily CI and ``MTD_CI`` 0.

    Calls are counted once per customer and day. The day list (31 at most) and
    the columns both come from those stored counts.
    """
    counts = stored_once(long.groupBy("customer_id", "day").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if("answered").alias("answered")), "daily-calls")
    days = counts.groupBy("day").agg(F.sum("answered").alias("answered")).orderBy("day").collect()

    def on(d: _dt.date, count: str) -> F.Column:
        return F.sum(F.when(F.col("day") == F.lit(d), F.col(count)).otherwise(0))

    ai = {f"{r['day']}_AI": on(r["day"], "calls") for r in days}
    ci = {f"{r['day']}_CI": on(r["day"], "answered") for r in days if r["answered"] or not dispositions}
    wide = counts.groupBy("customer_id").agg(
        *[c.alias(name) for name, c in {**ai, **ci}.items()],
        F.sum("calls").alias("MTD_AI"), F.sum("answered").alias("MTD_CI"))
    if dispositions:
        wide = wide.withColumns({c: F.when(F.col("MTD_CI") > 0, F.col(f"`{c}`")) for c in ci})
    return wide


def ivr_report(ivr_calls: DataFrame, allocation: DataFrame | None, as_of=DEFAULT_AS_OF,
               date_column: str | None = None) -> DataFrame:
    """Daily AI/CI columns and month totals per allocated customer. The day
    columns are found from all calls, before alignment."""
    features = ivr_features(ivr_long(ivr_calls, as_of, date_column), "disposition" in ivr_calls.columns)
    return align_to_allocation(features, allocation)


# --------------------------------------------------------------------------- master
def master_from_features(allocation: DataFrame, features: list[DataFrame | None]) -> DataFrame:
    """Left-join feature tables onto the allocation in order, skipping absent
    ones; the first table to supply a column name wins."""
    return merge_features(allocation.select("customer_id"), features)


def master_report(allocation: DataFrame, logins: DataFrame, members: DataFrame, tickets: DataFrame,
                  payment_rows: DataFrame, comments: DataFrame, labels: dict[str, DataFrame],
                  ivr_calls: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One wide row per allocated customer: login, tickets, payments, comments
    and IVR features, joined in that order. Each feature table is aggregated
    to one row per customer first, so every join is key-to-key and aligns
    with the allocation exactly once."""
    if not allocation.take(1):
        raise ValueError("the allocation is empty; the master table needs a population")
    login = login_features(logins, members, as_of).withColumn("app_login", F.lit("Yes"))
    tick = ticket_features(tickets, as_of)
    pay = payment_features(normalize_payments(payment_rows), as_of)
    com = comment_features(label_comments(month_comments(comments, as_of), **labels), as_of)
    ivr = ivr_features(ivr_long(ivr_calls, as_of), "disposition" in ivr_calls.columns)
    out = master_from_features(allocation, [login.select("customer_id", *APP_LOGIN_COLUMNS),
                                            tick, pay, com, ivr])
    return out.withColumn("app_login", F.coalesce("app_login", F.lit("No")))
