"""The daily reporting job over a folder of source tables.

Each ``run_*`` function takes a session and the folder of source tables,
reads only what it needs and returns the report as a DataFrame. With a
``stage_dir`` the report is also stored as a stage, which the master
step (or tomorrow's change log) reads back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duescope.functions.dates import as_date, parse_timestamp
from duescope.operators.conform import pick_date_column
from duescope.operators.joins import align_to_allocation
from duescope.plans import duckdb_sql as Q
from duescope.plans import reports as R
from duescope.plans.normalize import allocation_keys, label_comments, normalize_calls, normalize_payments
from duescope.sources.drops import Drop, read_allocation_workbooks, read_ivr_drop, read_payment_drop
from duescope.sources.increments import add_rows, applied_names, not_applied, stored_rows
from duescope.sources.stages import optional_stage, store_and_reload, write_stage
from duescope.sources.tables import TableFolder, empty_table, schema_of

AS_OF = R.DEFAULT_AS_OF


def run_allocation_extract(spark: SparkSession, folder: str, stage_dir: str | None = None) -> DataFrame:
    """Distinct normalized allocation keys; replaces the allocation stage."""
    keys = allocation_keys(TableFolder(spark, folder).allocation_rows)
    return store_and_reload(keys, stage_dir, "allocation")


def _allocation(spark: SparkSession, folder: str, stage_dir: str | None) -> DataFrame:
    if stage_dir:
        stored = optional_stage(spark, stage_dir, "allocation")
        if stored is not None:
            return stored
    return allocation_keys(TableFolder(spark, folder).allocation_rows)


def run_app_login_report(spark: SparkSession, folder: str, as_of=AS_OF,
                         stage_dir: str | None = None, cutoff=None) -> DataFrame:
    t = TableFolder(spark, folder)
    out = R.app_login_report(t.device_logins, t.collection_view, _allocation(spark, folder, stage_dir), as_of, cutoff)
    return store_and_reload(out, stage_dir, "app_login")


def run_tickets_report(spark: SparkSession, folder: str, as_of=AS_OF, since=R.DEFAULT_TICKETS_SINCE,
                       stage_dir: str | None = None) -> DataFrame:
    t = TableFolder(spark, folder)
    out = R.tickets_report(t.tickets, _allocation(spark, folder, stage_dir), as_of, since)
    return store_and_reload(out, stage_dir, "tickets")


def run_payments_report(spark: SparkSession, folder: str, as_of=AS_OF, stage_dir: str | None = None,
                        typed_payments: DataFrame | None = None) -> DataFrame:
    """MTD payments per allocated customer, from the table of export rows or
    from ``typed_payments`` (see ``add_new_payments``)."""
    payments = typed_payments if typed_payments is not None else run_payments_normalize(spark, folder)
    out = R.payments_report(payments, _allocation(spark, folder, stage_dir), as_of, typed=True)
    return store_and_reload(out, stage_dir, "payments")


def allocation_keys_from_workbooks(spark: SparkSession, workbook_folder: str,
                                   stage_dir: str | None = None) -> Drop:
    """Distinct normalized keys of every allocation workbook in a folder; each
    workbook names its key column its own way. Keyless workbooks are reported
    in ``rejects`` with the headers they have."""
    d = read_allocation_workbooks(spark, workbook_folder)
    keys = allocation_keys(d.rows.select("customer_id"))
    return Drop(store_and_reload(keys, stage_dir, "allocation"), d.rejects)


def run_comments_report(spark: SparkSession, folder: str, as_of=AS_OF,
                        stage_dir: str | None = None) -> DataFrame:
    t = TableFolder(spark, folder)
    out = R.comments_report(t.collection_comments, t.labels(), _allocation(spark, folder, stage_dir), as_of)
    return store_and_reload(out, stage_dir, "comments")


def run_ivr_report(spark: SparkSession, folder: str, as_of=AS_OF, stage_dir: str | None = None,
                   typed_calls: DataFrame | None = None, date_column: str | None = None) -> DataFrame:
    """Daily dialer attempts per allocated customer, from the table of export
    rows or from ``typed_calls`` (see ``add_new_calls``), whose days are fixed."""
    alloc = _allocation(spark, folder, stage_dir)
    if typed_calls is None:
        out = R.ivr_report(TableFolder(spark, folder).ivr_calls, alloc, as_of, date_column)
    else:
        out = align_to_allocation(R.ivr_features(R.stored_calls_of_month(typed_calls, as_of)), alloc)
    return store_and_reload(out, stage_dir, "ivr")


def run_master_report(spark: SparkSession, folder: str, as_of=AS_OF,
                      stage_dir: str | None = None) -> DataFrame:
    """The wide master table in one plan over the source tables."""
    t = TableFolder(spark, folder)
    alloc = _allocation(spark, folder, stage_dir)
    out = R.master_report(alloc, t.device_logins, t.collection_view, t.tickets, t.payment_rows,
                          t.collection_comments, t.labels(), t.ivr_calls, as_of)
    return store_and_reload(out, stage_dir, "master")


def compile_master_from_stages(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Assemble the master from stored stages: login, tickets, payments,
    comments, IVR, in that order, skipping missing, empty or keyless ones.
    Fails when the allocation stage is missing or empty."""
    alloc = optional_stage(spark, stage_dir, "allocation")
    if alloc is None:
        raise FileNotFoundError(f"allocation stage missing or empty under {stage_dir}")
    feats = [optional_stage(spark, stage_dir, n) for n in ("app_login", "tickets", "payments", "comments", "ivr")]
    out = R.master_from_features(alloc, feats)
    write_stage(out, stage_dir, "master")
    return out


def day_dir(stage_dir: str, as_of) -> str:
    """The folder of one day's stages. Each day has its own, so a run replaces
    no earlier day's results."""
    return f"{stage_dir.rstrip('/')}/{as_date(as_of).isoformat()}"


def add_new_payments(rows: DataFrame, store: str) -> DataFrame:
    """Add the payment files that ``store`` lacks; returns all its typed payments."""
    typed = normalize_payments(rows)
    add_rows(not_applied(typed, store), store)
    return stored_payments(rows.sparkSession, store)


def stored_payments(spark: SparkSession, store: str) -> DataFrame:
    """All typed payments that ``add_new_payments`` keeps in ``store``, for any payment analysis."""
    return stored_rows(spark, store, normalize_payments(empty_table(spark, schema_of("payment_rows"))).schema)


def add_new_calls(rows: DataFrame, store: str, date_column: str | None = None) -> DataFrame:
    """Add the dialer files that ``store`` lacks; returns all its typed calls.

    Calls are stored by ``report_day``, the day of the column that the dialer
    report goes by, so a month's report reads that month alone. A call in a late
    file joins its own day."""
    day = F.to_date(parse_timestamp(date_column or pick_date_column(rows.columns)))
    typed = normalize_calls(rows.withColumn("__day", day), keep={"report_day": "__day"})
    add_rows(not_applied(typed, store), store, partition_by=("report_day",))
    return stored_calls(rows.sparkSession, store)


def stored_calls(spark: SparkSession, store: str) -> DataFrame:
    """All typed calls that ``add_new_calls`` keeps in ``store``, for any call analysis: their
    dates are not parsed again, and only the columns in use are read."""
    none = empty_table(spark, schema_of("ivr_calls")).withColumn("__day", F.lit(None).cast("date"))
    return stored_rows(spark, store, normalize_calls(none, keep={"report_day": "__day"}).schema)


@dataclass
class Exports:
    """Folders of the month's export files. A source without a folder is read
    from its table."""
    payments: str | None = None
    calls: str | None = None
    workbooks: str | None = None


def run_daily_job(spark: SparkSession, folder: str, stage_dir: str, as_of=AS_OF,
                  exports: Exports = Exports(), login_cutoff=None, call_date_column: str | None = None) -> DataFrame:
    """Every stage of the day, then the master from the stored stages.

    Payment and dialer files are parsed once: each run adds the new ones to the
    typed tables ``payments`` and ``calls`` under ``stage_dir``."""
    today, t = day_dir(stage_dir, as_of), TableFolder(spark, folder)
    if exports.workbooks:
        allocation_keys_from_workbooks(spark, exports.workbooks, today)
    else:
        run_allocation_extract(spark, folder, today)
    pay_store, call_store = f"{stage_dir.rstrip('/')}/payments", f"{stage_dir.rstrip('/')}/calls"
    pay_rows = (read_payment_drop(spark, exports.payments, applied_names(spark, pay_store)).rows
                if exports.payments else t.payment_rows)
    call_rows = (read_ivr_drop(spark, exports.calls, applied_names(spark, call_store)).rows
                 if exports.calls else t.ivr_calls)
    run_app_login_report(spark, folder, as_of, today, login_cutoff)
    run_tickets_report(spark, folder, as_of, stage_dir=today)
    run_payments_report(spark, folder, as_of, today, add_new_payments(pay_rows, pay_store))
    run_comments_report(spark, folder, as_of, today)
    run_ivr_report(spark, folder, as_of, today, add_new_calls(call_rows, call_store, call_date_column))
    return compile_master_from_stages(spark, today)


def run_comments_labeled(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return label_comments(t.collection_comments, **t.labels())


def run_payments_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_payments(TableFolder(spark, folder).payment_rows)


def run_ivr_calls_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_calls(TableFolder(spark, folder).ivr_calls)


# ----------------------------------------------------------------------------
# Plain-SQL statements of the same results (DuckDB dialect, default as_of).

ALLOCATION_KEYS_SQL = Q.ALLOCATION_KEYS

APP_LOGIN_REPORT_SQL = f"""
WITH a AS ({Q.ALLOCATION_KEYS}),
l AS (SELECT CAST(customer_id AS VARCHAR) AS customer_id, max(create_date) AS latest_login_date
      FROM device_logins
      WHERE CAST(create_date AS DATE) > DATE '2025-03-01'
        AND customer_id IN (SELECT customer_id FROM collection_view WHERE customer_id IS NOT NULL)
      GROUP BY 1)
SELECT a.customer_id, CASE WHEN l.latest_login_date IS NULL THEN 'No' ELSE 'Yes' END AS app_login,
       l.latest_login_date
FROM a LEFT JOIN l USING (customer_id)"""

TICKETS_REPORT_SQL = f"""
WITH a AS ({Q.ALLOCATION_KEYS}),
t AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY create_date DESC, id DESC) AS rn
      FROM tickets
      WHERE user_id IS NOT NULL AND create_date IS NOT NULL AND CAST(create_date AS DATE) > DATE '2024-01-01'),
l AS (SELECT CAST(user_id AS VARCHAR) AS customer_id, source AS latest_ticket_source,
             {Q.bucket(Q.month_gap('CAST(create_date AS DATE)', '2025-03-20'))} AS latest_ticket_recency_bucket
      FROM t WHERE rn = 1)
SELECT a.customer_id, l.latest_ticket_source, l.latest_ticket_recency_bucket
FROM a LEFT JOIN l USING (customer_id)"""

PAYMENTS_REPORT_SQL = f"""
WITH a AS ({Q.ALLOCATION_KEYS}),
p AS (SELECT *, coalesce(create_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-20', false)
                 OR coalesce(received_date BETWEEN DATE '2025-03-01' AND DATE '2025-03-20', false) AS in_period
      FROM ({Q.PAYMENTS_TYPED_LATEST}) WHERE customer_id IS NOT NULL),
g AS (SELECT customer_id, max(latest_date) AS latest_payment_date,
             CAST(sum(CASE WHEN in_period THEN amount END) AS DECIMAL(28,2)) AS sum_paid_this_month,
             nullif(count(*) FILTER (WHERE in_period), 0) AS payment_count_this_month
      FROM p GROUP BY customer_id)
SELECT a.customer_id, g.latest_payment_date, g.sum_paid_this_month, g.payment_count_this_month
FROM a LEFT JOIN g USING (customer_id)"""

COMMENTS_REPORT_SQL = f"""
WITH a AS ({Q.ALLOCATION_KEYS}),
c AS (SELECT * FROM ({Q.COMMENTS_LABELED})
      WHERE customer_id IS NOT NULL AND comment_date >= TIMESTAMP '2025-03-01' AND comment_date < TIMESTAMP '2025-04-01'),
y AS (SELECT customer_id, disposition AS yesterday_comment FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY comment_date DESC, id DESC) rn
        FROM c WHERE comment_date >= TIMESTAMP '2025-03-19' AND comment_date < TIMESTAMP '2025-03-20') WHERE rn = 1),
b AS (SELECT customer_id, candidate AS mtd_most_positive_comment FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY priority_rank, comment_date, id) rn FROM c)
      WHERE rn = 1),
n AS (SELECT customer_id, ptp_date AS latest_ptp_date, callback_date AS latest_callback_date FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY comment_date DESC, id DESC) rn FROM c)
      WHERE rn = 1),
g AS (SELECT customer_id, CASE WHEN bool_or(contactable) THEN 'Contactable' ELSE 'NC' END AS contactable_vs_nc,
             count(*) AS mtd_comment_count FROM c GROUP BY 1)
SELECT a.customer_id, y.yesterday_comment, b.mtd_most_positive_comment, g.contactable_vs_nc,
       g.mtd_comment_count, n.latest_ptp_date, n.latest_callback_date
FROM a LEFT JOIN g USING (customer_id) LEFT JOIN y USING (customer_id) LEFT JOIN b USING (customer_id)
LEFT JOIN n USING (customer_id)"""

COMMENTS_LABELED_SQL = Q.COMMENTS_LABELED
PAYMENTS_NORMALIZED_SQL = f"""
SELECT customer_id, amount, create_date, received_date, latest_date, transaction_id, mode,
       presentation_status, bounce_reason, payment_channel, payment_from_customer, remarks, file_name
FROM ({Q.PAYMENTS_TYPED_LATEST})"""
CALLS_NORMALIZED_SQL = Q.CALLS_TYPED
