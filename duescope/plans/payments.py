"""Payment analyses over typed payment rows.

All of them aggregate with ``groupBy`` (partial aggregation before the
shuffle), so a customer, mode or transaction id holding a large share of the
rows is reduced on the map side.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from duescope.functions.dates import as_date, lit_date, month_days, month_gap, month_start, recency_bucket, week_monday
from duescope.functions.keys import int_key, normalize_key
from duescope.functions.text import parse_amount, strip_ws, upper_label
from duescope.operators.aggregates import latest_value
from duescope.operators.filters import any_date_in_period
from duescope.plans import duckdb_sql as Q
from duescope.plans.normalize import normalize_payments
from duescope.plans.reports import DEFAULT_AS_OF
from duescope.functions.dates import parse_date
from duescope.session import scratch_path
from duescope.sources.increments import add_rows, not_applied, stored_rows
from duescope.sources.tables import TableFolder

RAW_PAYMENT_COLUMNS = ("customer_id", "amt_payment", "create_date", "transaction_id", "mode", "month_name",
                       "year", "presentation_status", "bounce_reason", "payment_channel",
                       "payment_from_customer", "received_date", "remarks", "file_name")


def in_mtd(as_of) -> F.Column:
    """Either payment date lies in [first of as_of's month, as_of]."""
    return any_date_in_period(["create_date", "received_date"], month_start(as_of), as_of)


def is_bounced(status: str | F.Column = "presentation_status") -> F.Column:
    return F.coalesce(upper_label(status) == F.lit("BOUNCED"), F.lit(False))


# --------------------------------------------------------------------------- quarantine
def payment_rejection_reason(rows: DataFrame) -> F.Column:
    """The first validation rule a raw payment row breaks, else null."""
    def nonblank(c):
        return F.coalesce(strip_ws(c) != F.lit(""), F.lit(False))

    create, received = parse_date("create_date"), parse_date("received_date")
    return (F.when(normalize_key("customer_id").isNull(), "missing_key")
            .when(nonblank("amt_payment") & parse_amount("amt_payment").isNull(), "bad_amount")
            .when(create.isNull() & received.isNull(), "no_date")
            .when((nonblank("create_date") & create.isNull())
                  | (nonblank("received_date") & received.isNull()), "bad_date"))


def with_payment_verdict(rows: DataFrame) -> DataFrame:
    return rows.select(*RAW_PAYMENT_COLUMNS, payment_rejection_reason(rows).alias("reason"))


@contextmanager
def both_files_open(spark: SparkSession) -> Iterator[None]:
    """Lets a task write to two partitions at a time. Otherwise it first sorts its rows by
    partition, and holds them for that."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "2")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def store_verdicts(checked: DataFrame, out_dir: str) -> DataFrame:
    """Write accepted and quarantined rows as two tables in one pass
    (``rows/outcome=accepted`` and ``rows/outcome=quarantined``) and the number
    of rows for each reason as a third (``counts``; null reason: accepted).
    ``out_dir`` must be new. Returns the quarantined rows."""
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined")
    with both_files_open(checked.sparkSession):
        checked.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(f"{out_dir}/rows")
    schema = StructType([*checked.schema.fields, StructField("outcome", StringType())])
    stored = checked.sparkSession.read.schema(schema).parquet(f"{out_dir}/rows")
    stored.groupBy("outcome", "reason").agg(F.count(F.lit(1)).alias("rows")).write.parquet(f"{out_dir}/counts")
    return stored.where(F.col("outcome") == "quarantined").drop("outcome")


# --------------------------------------------------------------------------- breakdowns
def collections_by_mode_channel(payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    p = payments.where(in_mtd(as_of))
    return p.groupBy(upper_label("mode").alias("mode"), upper_label("payment_channel").alias("payment_channel"),
                     upper_label("presentation_status").alias("presentation_status")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").cast("decimal(28,2)").alias("amount_sum"),
        F.count_distinct("customer_id").alias("payers"))


def bounce_summary(payments: DataFrame) -> DataFrame:
    b = payments.where(is_bounced())
    return b.groupBy(week_monday("latest_date").alias("week_start"),
                     upper_label("bounce_reason").alias("bounce_reason")).agg(
        F.count(F.lit(1)).alias("bounces"),
        F.sum("amount").cast("decimal(28,2)").alias("amount_sum"),
        F.count_distinct("customer_id").alias("customers"))


def duplicate_transactions(rows: DataFrame) -> DataFrame:
    """Transaction ids (trimmed, case kept) on two or more raw rows. Exact
    copies are first collapsed with a count, so a heavily repeated payment is
    reduced before the per-id step."""
    tid = strip_ws("transaction_id").alias("tid")
    copies = rows.groupBy(tid, *[F.col(c) for c in RAW_PAYMENT_COLUMNS]).agg(F.count(F.lit(1)).alias("n"))
    per_id = copies.groupBy("tid").agg(
        F.sum("n").alias("row_count"),
        F.count_distinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.array_sort(F.collect_set("presentation_status")).alias("statuses"))
    return (per_id.where(F.col("row_count") >= 2)
            .select(F.col("tid").alias("transaction_id"), "row_count", "files", "distinct_rows", "statuses"))


def mtd_collections_running(spark: SparkSession, payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per day of the month so far: payment count, amount and running total.
    The day calendar has at most 31 rows, so its window runs in one task."""
    start, end = month_start(as_of), as_date(as_of)
    day = F.coalesce("create_date", "received_date")
    daily = (payments.where(day.between(lit_date(start), lit_date(end)))
             .groupBy(day.alias("day"))
             .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amt")))
    cal = spark.range(1).select(F.explode(month_days(as_of)).alias("day"))
    out = cal.join(F.broadcast(daily), "day", "left").select(
        "day", F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("amt", F.lit(0)).cast("decimal(28,2)").alias("day_amount"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.withColumn("cumulative_amount", F.sum("day_amount").over(w).cast("decimal(28,2)"))


def payment_recency_distribution(report: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Allocated customers per month-gap bucket of their latest payment."""
    b = F.coalesce(recency_bucket(month_gap("latest_payment_date", lit_date(as_of))), F.lit("never"))
    return report.groupBy(b.alias("bucket")).agg(F.count(F.lit(1)).alias("customers"))


def approx_payment_quantiles(payments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quartiles and 90th percentile of positive amounts per mode, from a
    mergeable quantile sketch (rank error about 1/accuracy)."""
    p = payments.where(F.col("amount") > 0)
    q = F.percentile_approx(F.col("amount").cast("double"), [0.25, 0.5, 0.75, 0.9], accuracy)
    out = p.groupBy(upper_label("mode").alias("mode")).agg(F.count(F.lit(1)).alias("payments"), q.alias("q"))
    return out.select("mode", "payments", *[F.col("q")[i].alias(n) for i, n in
                                            enumerate(("p25", "p50", "p75", "p90"))])


# --------------------------------------------------------------------------- ledger
LEDGER_COLUMNS = ("transaction_id", "customer_id", "amount", "create_date", "received_date", "mode",
                  "presentation_status", "bounce_reason", "payment_channel", "file_name")
LEDGER_SCHEMA = ("transaction_id string, customer_id string, amount decimal(18,2), create_date date, received_date date, "
                 "mode string, presentation_status string, bounce_reason string, payment_channel string, file_name string")


def _ledger_rows(payments: DataFrame) -> DataFrame:
    return payments.select(strip_ws("transaction_id").alias("transaction_id"),
                           *[c for c in LEDGER_COLUMNS if c != "transaction_id"], "payment_from_customer",
                           "remarks", "latest_date")


def ledger_winners(typed: DataFrame) -> DataFrame:
    """One row per trimmed transaction id: rows of the latest file win; within
    a file the greatest presentation_status, then the greatest remaining
    columns in column order. A grouped ``max_by`` over the ordering struct, so
    a heavily re-exported id is reduced map-side."""
    r = _ledger_rows(typed)
    rest = ["customer_id", "amount", "create_date", "received_date", "latest_date", "mode", "bounce_reason",
            "payment_channel", "payment_from_customer", "remarks"]
    order = F.struct(F.col("file_name"), F.col("presentation_status"), *[F.col(c) for c in rest])
    picked = F.max_by(F.struct(*[F.col(c) for c in LEDGER_COLUMNS if c != "transaction_id"]), order)
    return (r.groupBy("transaction_id").agg(picked.alias("w"))
            .select("transaction_id", *[F.col(f"w.{c}").alias(c) for c in LEDGER_COLUMNS if c != "transaction_id"]))


def add_to_ledger(payments: DataFrame, store: str) -> None:
    """Apply the typed rows of every file that the stored ledger does not hold.
    Only their winning rows are written; a stopped run is taken up again by the
    next one, and applying a file twice changes nothing."""
    new = not_applied(payments, store)
    add_rows(ledger_winners(new), store, new)


def stored_ledger(spark: SparkSession, store: str) -> DataFrame:
    """One row per transaction id: that of the latest file among all applied.
    A file is applied as a whole, so no two runs hold the same id and file."""
    values = [c for c in LEDGER_COLUMNS if c != "transaction_id"]
    rows = stored_rows(spark, store, StructType.fromDDL(LEDGER_SCHEMA))
    latest = rows.groupBy("transaction_id").agg(F.max_by(F.struct(*values), F.struct("file_name")).alias("w"))
    return latest.select("transaction_id", *[F.col(f"w.{c}").alias(c) for c in values])


# --------------------------------------------------------------------------- promises to pay
def promises(comments: DataFrame) -> DataFrame:
    """Agent notes that record a promise to pay."""
    return (comments.where(F.col("customer_id").isNotNull() & F.col("ptp_date").isNotNull()
                           & F.col("create_date").isNotNull())
            .select("id", int_key("customer_id").alias("customer_id"),
                    F.to_date("create_date").alias("made_day"), F.to_date("ptp_date").alias("promise_day"),
                    "create_date", "ptp_date"))


def qualifying_payments(payments: DataFrame) -> DataFrame:
    """Positive, non-bounced payments with a date, summed per customer and day."""
    return (payments.where(F.col("customer_id").isNotNull() & (F.col("amount") > 0)
                           & F.col("latest_date").isNotNull() & ~is_bounced())
            .groupBy("customer_id", F.col("latest_date").alias("day"))
            .agg(F.sum("amount").alias("amt"), F.count(F.lit(1)).alias("n")))


def ptp_outcomes(comments: DataFrame, payments: DataFrame, grace_days: int = 3) -> DataFrame:
    """Whether each promise was kept: a qualifying payment dated from the day
    the promise was made to the promised day plus ``grace_days``.

    Payments are summed per customer and day and gathered into one list of days
    per customer, at most one entry a calendar day. Each promise meets that one
    row and looks up its own window, so promises times payments never arise."""
    pr = promises(comments).withColumn("end_day", F.date_add("promise_day", grace_days))
    paid = qualifying_payments(payments).groupBy("customer_id").agg(F.collect_list(F.struct("day", "amt")).alias("days"))
    in_window = F.filter("days", lambda d: (d["day"] >= F.col("made_day")) & (d["day"] <= F.col("end_day")))
    found = pr.join(paid, "customer_id", "left").select("id", "customer_id", "promise_day", in_window.alias("found"))
    total = F.aggregate("found", F.lit(0).cast("decimal(28,2)"),
                        lambda total, d: (total + d["amt"]).cast("decimal(28,2)"))
    kept = F.coalesce(F.size("found"), F.lit(0)) > 0
    return found.select("id", "customer_id", "promise_day", kept.alias("kept"), F.when(kept, total).alias("paid_amount"),
                        F.array_min("found.day").alias("first_payment_date"))


def ptp_kept_rate(outcomes: DataFrame) -> DataFrame:
    return (outcomes.groupBy(F.trunc("promise_day", "MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("promises"), F.count_if("kept").alias("kept"),
                 F.sum("paid_amount").cast("decimal(28,2)").alias("paid_amount"),
                 F.count_distinct("customer_id").alias("customers"))
            .select("month", "promises", "kept", (F.col("kept") / F.col("promises")).alias("kept_rate"),
                    "paid_amount", "customers"))


def ptp_due_worklist(allocation: DataFrame, comments: DataFrame, payments: DataFrame,
                     as_of=DEFAULT_AS_OF, horizon: int = 3) -> DataFrame:
    """Allocated customers whose latest promise (newest note with a PTP date up
    to the end of as_of) falls due within ``horizon`` days and who have not
    paid since making it."""
    as_of = as_date(as_of)
    end = _dt.datetime(as_of.year, as_of.month, as_of.day) + _dt.timedelta(days=1)
    c = comments.where(F.col("customer_id").isNotNull() & F.col("ptp_date").isNotNull()
                       & F.col("create_date").isNotNull() & (F.col("create_date") < F.lit(end).cast("timestamp_ntz")))
    latest = c.groupBy(int_key("customer_id").alias("customer_id")).agg(
        latest_value(F.struct("id", "ptp_date", "create_date"), "create_date", "id").alias("r"))
    latest = latest.select("customer_id", F.col("r.id").alias("comment_id"), F.col("r.ptp_date").alias("ptp_date"),
                           F.to_date("r.create_date").alias("made_day"))
    due = latest.where(F.to_date("ptp_date").between(lit_date(as_of), lit_date(as_of + _dt.timedelta(days=horizon))))
    due = due.join(allocation.select("customer_id"), "customer_id", "left_semi")
    last_paid = (payments.where(F.col("customer_id").isNotNull() & F.col("amount").isNotNull()
                                & F.col("latest_date").isNotNull())
                 .groupBy("customer_id").agg(F.max("latest_date").alias("last_paid")))
    out = due.join(last_paid, "customer_id", "left").where(
        F.col("last_paid").isNull() | (F.col("last_paid") < F.col("made_day")))
    return out.select("customer_id", "comment_id", "ptp_date",
                      F.datediff(F.to_date("ptp_date"), lit_date(as_of)).cast("int").alias("days_to_due"))


# --------------------------------------------------------------------------- runners
def _typed(spark, folder):
    return normalize_payments(TableFolder(spark, folder).payment_rows)


def run_payments_quarantine(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Check every payment row and store the outcome in ``out_dir`` (default: a
    new folder); returns the quarantined rows."""
    checked = with_payment_verdict(TableFolder(spark, folder).payment_rows)
    return store_verdicts(checked, out_dir or scratch_path(spark, "payments-checked"))


def run_collections_by_mode_channel(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return collections_by_mode_channel(_typed(spark, folder), as_of)


def run_bounce_summary(spark: SparkSession, folder: str) -> DataFrame:
    return bounce_summary(_typed(spark, folder))


def run_duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_transactions(TableFolder(spark, folder).payment_rows)


def run_mtd_collections_running(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return mtd_collections_running(spark, _typed(spark, folder), as_of)


def run_payment_recency_distribution(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    from duescope.plans.daily import run_payments_report
    return payment_recency_distribution(run_payments_report(spark, folder, as_of), as_of)


def run_approx_payment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_payment_quantiles(_typed(spark, folder))


def run_payments_ledger_merge(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Bring the ledger in ``store`` (default: a new one) up to date and return it."""
    store = store or scratch_path(spark, "payments-ledger")
    add_to_ledger(_typed(spark, folder), store)
    return stored_ledger(spark, store)


def run_ptp_outcomes(spark: SparkSession, folder: str, grace_days: int = 3) -> DataFrame:
    t = TableFolder(spark, folder)
    return ptp_outcomes(t.collection_comments, normalize_payments(t.payment_rows), grace_days)


def run_ptp_kept_rate(spark: SparkSession, folder: str, grace_days: int = 3) -> DataFrame:
    return ptp_kept_rate(run_ptp_outcomes(spark, folder, grace_days))


def run_ptp_due_worklist(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, horizon: int = 3) -> DataFrame:
    from duescope.plans.normalize import allocation_keys
    t = TableFolder(spark, folder)
    return ptp_due_worklist(allocation_keys(t.allocation_rows), t.collection_comments,
                            normalize_payments(t.payment_rows), as_of, horizon)


# ----------------------------------------------------------------------------
# Plain-SQL statements of the same results (DuckDB dialect, default parameters).
_TP = Q.PAYMENTS_TYPED_LATEST
_MTD = ("(coalesce(create_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-20', false) "
        "OR coalesce(received_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-20', false))")

PAYMENTS_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN {Q.key('customer_id')} IS NULL THEN 'missing_key'
    WHEN coalesce({Q.strip('amt_payment')} <> '', false) AND {Q.amount('amt_payment')} IS NULL THEN 'bad_amount'
    WHEN {Q.date('create_date')} IS NULL AND {Q.date('received_date')} IS NULL THEN 'no_date'
    WHEN (coalesce({Q.strip('create_date')} <> '', false) AND {Q.date('create_date')} IS NULL)
      OR (coalesce({Q.strip('received_date')} <> '', false) AND {Q.date('received_date')} IS NULL) THEN 'bad_date'
  END AS reason FROM payment_rows) WHERE reason IS NOT NULL"""

COLLECTIONS_BY_MODE_CHANNEL_SQL = f"""
SELECT upper({Q.stripped_null('mode')}) AS mode, upper({Q.stripped_null('payment_channel')}) AS payment_channel,
       upper({Q.stripped_null('presentation_status')}) AS presentation_status, count(*) AS payments,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount_sum, count(DISTINCT customer_id) AS payers
FROM ({_TP}) WHERE {_MTD} GROUP BY 1, 2, 3"""

BOUNCE_SUMMARY_SQL = f"""
SELECT date_trunc('week', latest_date)::DATE AS week_start, upper({Q.stripped_null('bounce_reason')}) AS bounce_reason,
       count(*) AS bounces, CAST(sum(amount) AS DECIMAL(28,2)) AS amount_sum, count(DISTINCT customer_id) AS customers
FROM ({_TP}) WHERE coalesce(upper({Q.stripped_null('presentation_status')}) = 'BOUNCED', false) GROUP BY 1, 2"""

DUPLICATE_TRANSACTIONS_SQL = f"""
SELECT {Q.strip('transaction_id')} AS transaction_id, count(*) AS row_count, count(DISTINCT file_name) AS files,
       count(DISTINCT (customer_id, amt_payment, create_date, transaction_id, mode, month_name, year,
                       presentation_status, bounce_reason, payment_channel, payment_from_customer,
                       received_date, remarks, file_name)) AS distinct_rows,
       list_sort(list_distinct(list(presentation_status) FILTER (WHERE presentation_status IS NOT NULL))) AS statuses
FROM payment_rows GROUP BY 1 HAVING count(*) >= 2"""

MTD_COLLECTIONS_RUNNING_SQL = f"""
WITH cal AS (SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-03-01', DATE '2025-03-20', INTERVAL 1 DAY) t(d)),
p AS (SELECT coalesce(create_date, received_date) AS day, amount FROM ({_TP})),
g AS (SELECT day, count(*) AS payments, sum(amount) AS amt FROM p WHERE day BETWEEN DATE '2025-03-01' AND DATE '2025-03-20' GROUP BY 1)
SELECT cal.day, coalesce(g.payments, 0) AS payments, CAST(coalesce(g.amt, 0) AS DECIMAL(28,2)) AS day_amount,
       CAST(sum(coalesce(g.amt, 0)) OVER (ORDER BY cal.day) AS DECIMAL(28,2)) AS cumulative_amount
FROM cal LEFT JOIN g USING (day)"""

PTP_OUTCOMES_SQL = f"""
WITH pr AS (SELECT id, CAST(customer_id AS VARCHAR) AS customer_id, CAST(create_date AS DATE) AS made_day,
                   CAST(ptp_date AS DATE) AS promise_day
            FROM collection_comments WHERE customer_id IS NOT NULL AND ptp_date IS NOT NULL AND create_date IS NOT NULL),
p AS (SELECT customer_id, latest_date, amount FROM ({_TP})
      WHERE amount > 0 AND latest_date IS NOT NULL AND customer_id IS NOT NULL
        AND coalesce(upper({Q.stripped_null('presentation_status')}) <> 'BOUNCED', true))
SELECT pr.id, pr.customer_id, pr.promise_day, count(p.amount) > 0 AS kept,
       CAST(sum(p.amount) AS DECIMAL(28,2)) AS paid_amount, min(p.latest_date) AS first_payment_date
FROM pr LEFT JOIN p ON p.customer_id = pr.customer_id AND p.latest_date >= pr.made_day
                    AND p.latest_date <= pr.promise_day + INTERVAL 3 DAY
GROUP BY 1, 2, 3"""

PTP_KEPT_RATE_SQL = f"""
SELECT date_trunc('month', promise_day)::DATE AS month, count(*) AS promises, count(*) FILTER (WHERE kept) AS kept,
       (count(*) FILTER (WHERE kept)) / count(*) AS kept_rate, CAST(sum(paid_amount) AS DECIMAL(28,2)) AS paid_amount,
       count(DISTINCT customer_id) AS customers
FROM ({PTP_OUTCOMES_SQL}) GROUP BY 1"""

PTP_DUE_WORKLIST_SQL = f"""
WITH c AS (SELECT CAST(customer_id AS VARCHAR) AS customer_id, id AS comment_id, ptp_date, create_date, row_number() OVER (
             PARTITION BY customer_id ORDER BY create_date DESC, id DESC) AS n
           FROM collection_comments WHERE ptp_date IS NOT NULL AND create_date < TIMESTAMP '2025-03-21')
SELECT customer_id, comment_id, ptp_date, CAST(date_diff('day', DATE '2025-03-20', CAST(ptp_date AS DATE)) AS INTEGER) AS days_to_due
FROM c WHERE n = 1 AND CAST(ptp_date AS DATE) BETWEEN DATE '2025-03-20' AND DATE '2025-03-23'
  AND customer_id IN ({Q.ALLOCATION_KEYS})
  AND NOT EXISTS (SELECT 1 FROM ({_TP}) p WHERE p.customer_id = c.customer_id AND amount IS NOT NULL
                                            AND latest_date >= CAST(c.create_date AS DATE))"""
