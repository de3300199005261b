"""The master table of every day of a past period, from what was known on each day.

Each source is read once and reduced to one small state for each customer and day: the
latest or best row of the day, and sums. A day's master then combines the states up to it,
so no row dated later can reach it, and the sources aren't read again for every day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duescope.functions.dates import as_date, lit_date, month_gap, month_start, parse_timestamp, recency_bucket
from duescope.functions.keys import int_key, normalize_key
from duescope.operators.conform import pick_date_column
from duescope.operators.filters import after_date, equals_ignore_case
from duescope.plans import reports as R
from duescope.plans.normalize import allocation_keys, label_comments, normalize_payments
from duescope.session import scratch_path
from duescope.sources.stages import complete_versions, new_version
from duescope.sources.tables import TableFolder

HISTORY_COLUMNS = ("as_of", "customer_id", *R.APP_LOGIN_COLUMNS, *R.TICKETS_COLUMNS, *R.PAYMENTS_COLUMNS, *R.COMMENTS_COLUMNS,
                   "MTD_AI", "MTD_CI")


def by_day(rows: DataFrame, name: str, first: _dt.date, last: _dt.date, **states: Column) -> DataFrame:
    """``(customer_id, <name>)``: the ``states`` of each customer's days as an array. ``rows`` have
    ``customer_id`` and ``day``; what lies before ``first`` counts as one day, what lies after
    ``last`` is left out, so the array has at most one entry more than the period has days."""
    day = F.greatest("day", lit_date(first - _dt.timedelta(1)))
    daily = rows.where(F.col("customer_id").isNotNull() & (F.col("day") <= lit_date(last))).groupBy(
        "customer_id", day.alias("day")).agg(*[c.alias(n) for n, c in states.items()])
    return daily.groupBy("customer_id").agg(F.collect_list(F.struct("day", *states)).alias(name))


def _total(days: Column, state: str, kind: str) -> Column:
    """The sum of a state over the given days; null if no day has a value."""
    values = F.filter(F.transform(days, lambda d: d[state]), lambda v: v.isNotNull())
    return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0).cast(kind), lambda a, b: (a + b).cast(kind)))


def _latest(days: Column, state: str) -> Column:
    return F.array_max(F.transform(days, lambda d: d[state]))


def master_history(allocation: DataFrame, logins: DataFrame, members: DataFrame, tickets: DataFrame, payments: DataFrame,
                   labeled: DataFrame, ivr_calls: DataFrame, first_day, last_day) -> DataFrame:
    """One row for each day from ``first_day`` to ``last_day`` and allocated customer: the master
    table without its daily call columns, as it could be made at the end of that day."""
    first, last = as_date(first_day), as_date(last_day)
    month = month_start(first)  # months start over, so days from here on are kept apart
    in_view = members.where("customer_id is not null").select(int_key("customer_id").alias("customer_id"))
    login = by_day(logins.select(int_key("customer_id").alias("customer_id"), F.to_date("create_date").alias("day"), "create_date"),
                   "login", month, last, at=F.max("create_date")).join(in_view, "customer_id", "left_semi")
    raised = tickets.where(after_date("create_date", R.DEFAULT_TICKETS_SINCE))
    ticket = by_day(raised.select(int_key("user_id").alias("customer_id"), F.to_date("create_date").alias("day"), "create_date", "id", "source"),
                    "ticket", month, last, newest=F.max(F.struct("create_date", "id", "source")))
    # a payment is known once its later date has come, and counts in the month of that date
    paid = by_day(payments.withColumn("day", F.col("latest_date")), "paid", month, last,
                  latest=F.max("latest_date"), amount=F.sum("amount").cast("decimal(28,2)"), n=F.count(F.lit(1)))
    noted = by_day(labeled.withColumn("day", F.to_date("comment_date")), "noted", month, last,
                   newest=F.max(F.struct("comment_date", "id", "disposition", "ptp_date", "callback_date")),
                   best=F.min(F.struct("priority_rank", "comment_date", "id", "candidate")),
                   reached=F.max(F.col("contactable").cast("int")), n=F.count(F.lit(1)))
    answered = equals_ignore_case("disposition", "ANSWERED") if "disposition" in ivr_calls.columns else F.lit(False)
    called = by_day(ivr_calls.select(normalize_key("CustomerID").alias("customer_id"), answered.alias("answered"),
                                     F.to_date(parse_timestamp(pick_date_column(ivr_calls.columns))).alias("day")),
                    "called", month, last, n=F.count(F.lit(1)), answered=F.count_if("answered"))
    known = allocation.select("customer_id")
    for source in (login, ticket, paid, noted, called):
        known = known.join(source, "customer_id", "left")

    as_of, start = F.col("as_of"), F.trunc("as_of", "MM")
    days = known.withColumn("as_of", F.explode(F.sequence(lit_date(first), lit_date(last)))).select(
        "as_of", "customer_id",
        F.filter("login", lambda d: (d["day"] > start) & (d["day"] <= as_of)).alias("login"),
        F.filter("ticket", lambda d: d["day"] <= as_of).alias("ticket"), F.filter("paid", lambda d: d["day"] <= as_of).alias("paid"),
        F.filter("noted", lambda d: (d["day"] >= start) & (d["day"] <= as_of)).alias("noted"),
        F.filter("called", lambda d: (d["day"] >= start) & (d["day"] <= as_of)).alias("called")).select(
        "*", F.filter("paid", lambda d: d["day"] >= start).alias("paid_now"), _latest(F.col("ticket"), "newest").alias("t"),
        _latest(F.col("noted"), "newest").alias("c"), F.array_min(F.transform("noted", lambda d: d["best"])).alias("best"),
        _latest(F.filter("noted", lambda d: d["day"] == F.date_sub(as_of, 1)), "newest").alias("yesterday"))
    login_at = _latest(F.col("login"), "at")
    return days.select(
        "as_of", "customer_id", F.when(login_at.isNotNull(), "Yes").otherwise("No").alias("app_login"), login_at.alias("latest_login_date"),
        F.col("t.source").alias("latest_ticket_source"),
        recency_bucket(month_gap(F.to_date("t.create_date"), as_of)).alias("latest_ticket_recency_bucket"),
        _latest(F.col("paid"), "latest").alias("latest_payment_date"), _total(F.col("paid_now"), "amount", "decimal(28,2)").alias("sum_paid_this_month"),
        _total(F.col("paid_now"), "n", "long").alias("payment_count_this_month"), F.col("yesterday.disposition").alias("yesterday_comment"),
        F.col("best.candidate").alias("mtd_most_positive_comment"),
        F.when(_latest(F.col("noted"), "reached") == 1, "Contactable").when(F.col("c").isNotNull(), "NC").alias("contactable_vs_nc"),
        _total(F.col("noted"), "n", "long").alias("mtd_comment_count"), F.col("c.ptp_date").alias("latest_ptp_date"),
        F.col("c.callback_date").alias("latest_callback_date"), _total(F.col("called"), "n", "long").alias("MTD_AI"),
        _total(F.col("called"), "answered", "long").alias("MTD_CI"))


def store_history(history: DataFrame, store: str) -> None:
    """Keep each day's master under its ``as_of``. Days that the store has already get these rows
    instead; all other days stay as they are."""
    history.write.partitionBy("as_of").parquet(new_version(history.sparkSession, store, "days"))


def stored_history(spark: SparkSession, store: str) -> DataFrame:
    """Every stored day, as the newest complete run that covers it left it."""
    found, covered = None, set()
    for path in complete_versions(spark, store, "days"):
        run = spark.read.parquet(path)
        days = {r[0] for r in run.select("as_of").distinct().collect()} - covered  # partition names
        if days:
            covered |= days
            part = run.where(F.col("as_of").isin(*days))
            found = part if found is None else found.unionByName(part)
    if found is None:
        raise FileNotFoundError(f"no day is stored under {store}")
    return found.select(*HISTORY_COLUMNS)


def run_master_history_backfill(spark: SparkSession, folder: str, first_day="2025-03-01", last_day="2025-03-20",
                                store: str | None = None) -> DataFrame:
    """Rebuild the days of a period, store them in ``store`` (default: a new one), and return them."""
    t = TableFolder(spark, folder)
    store = store or scratch_path(spark, "master-history")
    store_history(master_history(
        allocation_keys(t.allocation_rows), t.device_logins, t.collection_view, t.tickets, normalize_payments(t.payment_rows),
        label_comments(t.collection_comments, **t.labels()), t.ivr_calls, first_day, last_day), store)
    return stored_history(spark, store).where(F.col("as_of").between(lit_date(first_day), lit_date(last_day)))
