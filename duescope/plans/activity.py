"""Cross-source customer activity: timeline, touches, allocation audits and
portfolio breakdowns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duescope.functions.dates import as_date, day_start, lit_date, lit_ts, month_start
from duescope.functions.keys import int_key, normalize_key
from duescope.functions.text import lower_label
from duescope.operators.filters import before_day_end
from duescope.operators.running import sums_before
from duescope.plans import duckdb_sql as Q
from duescope.plans.daily import APP_LOGIN_REPORT_SQL, COMMENTS_REPORT_SQL, PAYMENTS_REPORT_SQL
from duescope.plans.normalize import allocation_keys, label_comments, normalize_calls, normalize_payments
from duescope.plans.reports import DEFAULT_AS_OF
from duescope.session import scratch_path
from duescope.sources.tables import TableFolder

TIMELINE_COLUMNS = ("customer_id", "event_ts", "channel", "detail")
# Channels of the timeline in text order (used to break ties on equal times).
CHANNELS = ("call", "comment", "login", "payment", "ticket")


# --------------------------------------------------------------------------- timeline
def customer_activity_timeline(logins: DataFrame, tickets: DataFrame, labeled: DataFrame,
                               payments: DataFrame, calls: DataFrame) -> DataFrame:
    """One time-ordered event stream per customer from all five sources; rows
    with no key or time are dropped, repeats kept."""
    parts = [
        logins.select(int_key("customer_id").alias("customer_id"), F.col("create_date").alias("event_ts"),
                      F.lit("login").alias("channel"), F.col("source").alias("detail")),
        tickets.select(int_key("user_id").alias("customer_id"), F.col("create_date").alias("event_ts"),
                       F.lit("ticket").alias("channel"), F.col("source").alias("detail")),
        labeled.select("customer_id", F.col("comment_date").alias("event_ts"), F.lit("comment").alias("channel"),
                       F.col("candidate").alias("detail")),
        payments.select("customer_id",
                        F.coalesce("create_date", "received_date").cast("timestamp_ntz").alias("event_ts"),
                        F.lit("payment").alias("channel"), F.col("amount").cast("string").alias("detail")),
        calls.select("customer_id", F.col("start_ts").alias("event_ts"), F.lit("call").alias("channel"),
                     F.col("disposition").alias("detail")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull())


def timeline_bucket(customer_id: F.Column, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(customer_id), F.lit(buckets)).cast("int")


def write_timeline(timeline: DataFrame, path: str, buckets: int = 256) -> None:
    """Store the timeline partitioned by a hash bucket of the customer and
    sorted by customer and time inside each file, so one customer's history
    is read from one partition folder with row-group skipping. Large buckets are
    split among tasks, which may spread a busy customer's history over several
    files. ``path`` must be new."""
    (timeline.withColumn("bucket", timeline_bucket(F.col("customer_id"), buckets))
     .hint("rebalance", "bucket")
     .sortWithinPartitions("bucket", "customer_id", "event_ts")
     .write.partitionBy("bucket").parquet(path))


def read_customer_timeline(spark: SparkSession, path: str, customer_id: str, buckets: int = 256) -> DataFrame:
    """One customer's events, pruned to its bucket folder."""
    df = spark.read.parquet(path)
    b = F.pmod(F.xxhash64(F.lit(customer_id)), F.lit(buckets)).cast("int")
    return (df.where((F.col("bucket") == b) & (F.col("customer_id") == customer_id))
            .select(*TIMELINE_COLUMNS).orderBy("event_ts"))


def last_touch_per_customer(allocation: DataFrame, timeline: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Latest event up to the end of as_of per allocated customer; equal times
    go to the channel first in text order."""
    rank = F.array_position(F.array(*[F.lit(c) for c in CHANNELS]), F.col("channel"))
    e = timeline.where(before_day_end("event_ts", as_of))
    last = e.groupBy("customer_id").agg(F.max_by(F.struct("event_ts", "channel"),
                                                 F.struct(F.col("event_ts"), -rank)).alias("r"))
    out = allocation.select("customer_id").join(last, "customer_id", "left")
    return out.select("customer_id", F.col("r.event_ts").alias("last_event_ts"), F.col("r.channel").alias("last_channel"),
                      F.datediff(lit_date(as_of), F.to_date("r.event_ts")).cast("int").alias("days_since"))


def untouched_allocated_customers(allocation: DataFrame, calls: DataFrame, comments: DataFrame,
                                  as_of=DEFAULT_AS_OF) -> DataFrame:
    """Allocated customers with neither a call nor a note in [1st of month,
    end of as_of], with their latest such touch before the period."""
    start = day_start(month_start(as_of))
    end = day_start(as_of) + _dt.timedelta(days=1)
    touches = (calls.select("customer_id", F.col("start_ts").alias("ts"))
               .unionByName(comments.select(int_key("customer_id").alias("customer_id"),
                                            F.col("create_date").alias("ts")))
               .where(F.col("customer_id").isNotNull() & F.col("ts").isNotNull()))
    per = touches.groupBy("customer_id").agg(
        F.bool_or((F.col("ts") >= lit_ts(start)) & (F.col("ts") < lit_ts(end))).alias("touched"),
        F.max(F.when(F.col("ts") < lit_ts(start), F.col("ts"))).alias("last_touch_ts"))
    out = allocation.select("customer_id").join(per, "customer_id", "left")
    return out.where(~F.coalesce("touched", F.lit(False))).select("customer_id", "last_touch_ts")


def unallocated_activity(allocation: DataFrame, logins: DataFrame, tickets: DataFrame, payment_rows: DataFrame,
                         comments: DataFrame, ivr_calls: DataFrame) -> DataFrame:
    """Activity rows per source of keys missing from the allocation. Rows are
    counted per (source, key) first, so the anti join sees one row per key."""
    keys = [
        logins.select(F.lit("logins").alias("source"), int_key("customer_id").alias("customer_id")),
        tickets.select(F.lit("tickets").alias("source"), int_key("user_id").alias("customer_id")),
        payment_rows.select(F.lit("payments").alias("source"), normalize_key("customer_id").alias("customer_id")),
        comments.select(F.lit("comments").alias("source"), int_key("customer_id").alias("customer_id")),
        ivr_calls.select(F.lit("calls").alias("source"), normalize_key("CustomerID").alias("customer_id")),
    ]
    u = keys[0]
    for k in keys[1:]:
        u = u.unionByName(k)
    counts = (u.where(F.col("customer_id").isNotNull())
              .groupBy("source", "customer_id").agg(F.count(F.lit(1)).alias("activity_rows")))
    return counts.join(allocation.select("customer_id"), "customer_id", "left_anti").select(
        "source", "customer_id", "activity_rows")


# --------------------------------------------------------------------------- allocation views
def allocation_key_audit(allocation_rows: DataFrame) -> DataFrame:
    """How raw allocation keys normalize, and which spellings collide."""
    raw = allocation_rows.groupBy(F.col("customer_id").alias("raw_key")).agg(F.count(F.lit(1)).alias("row_count"))
    raw = raw.withColumn("customer_id", normalize_key("raw_key"))
    spellings = (raw.where(F.col("customer_id").isNotNull())
                 .groupBy("customer_id").agg(F.count(F.lit(1)).alias("spellings")))
    out = raw.join(spellings, "customer_id", "left")
    status = (F.when(F.col("raw_key").isNull(), "null").when(F.col("customer_id").isNull(), "blank")
              .when(F.col("raw_key") == F.col("customer_id"), "clean").otherwise("reformatted"))
    return out.select("raw_key", "customer_id", F.col("row_count").cast("bigint"), status.alias("status"),
                      F.col("spellings").cast("bigint"))


def allocation_attributes(allocation_rows: DataFrame) -> DataFrame:
    """Each allocation key with the agency, bucket and principal of one of its
    rows: the greatest pos_amount (nulls last), then the smallest file name."""
    r = allocation_rows.select(normalize_key("customer_id").alias("customer_id"), "agency", "dpd_bucket",
                               "pos_amount", "file_name").where(F.col("customer_id").isNotNull())
    order = F.struct(F.col("pos_amount").isNull(), -F.col("pos_amount"), F.col("file_name"),
                     F.col("agency"), F.col("dpd_bucket"))
    picked = F.min_by(F.struct("agency", "dpd_bucket", "pos_amount"), order)
    return r.groupBy("customer_id").agg(picked.alias("a")).select(
        "customer_id", F.col("a.agency").alias("agency"), F.col("a.dpd_bucket").alias("dpd_bucket"),
        F.col("a.pos_amount").alias("pos_amount"))


def recovery_by_allocation_segment(attributes: DataFrame, payments_report: DataFrame) -> DataFrame:
    j = attributes.join(payments_report, "customer_id", "left")
    out = j.groupBy("agency", "dpd_bucket").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("pos_amount").alias("pos_total"),
        F.count("payment_count_this_month").alias("payers"),
        F.coalesce(F.sum("sum_paid_this_month"), F.lit(0)).cast("decimal(28,2)").alias("collected"))
    rate = F.when(F.col("pos_total").isNull() | (F.col("pos_total") == 0), F.lit(None).cast("double")) \
        .otherwise(F.col("collected").cast("double") / F.col("pos_total"))
    return out.select("agency", "dpd_bucket", "customers", "pos_total", "payers", "collected",
                      rate.alias("recovery_rate"))


def contactability_by_agency(attributes: DataFrame, comments_report: DataFrame) -> DataFrame:
    j = attributes.join(comments_report.select("customer_id", "contactable_vs_nc"), "customer_id", "left")
    out = j.groupBy("agency").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("contactable_vs_nc") == "Contactable").alias("contactable"),
        F.count_if(F.col("contactable_vs_nc") == "NC").alias("not_contactable"),
        F.count_if(F.col("contactable_vs_nc").isNull()).alias("no_notes"))
    return out.withColumn("contactable_rate", F.col("contactable") / F.col("customers"))


def login_payment_crosstab(login_report: DataFrame, payments_report: DataFrame) -> DataFrame:
    j = login_report.select("customer_id", "app_login").join(
        payments_report.select("customer_id", "payment_count_this_month"), "customer_id", "left")
    return j.groupBy("app_login", F.col("payment_count_this_month").isNotNull().alias("paid")).agg(
        F.count(F.lit(1)).alias("customers"))


# --------------------------------------------------------------------------- logins and tickets
def login_platform_daily(logins: DataFrame) -> DataFrame:
    lg = logins.where(F.col("create_date").isNotNull())
    return lg.groupBy(F.to_date("create_date").alias("day"), lower_label("source", "unknown").alias("platform")).agg(
        F.count(F.lit(1)).alias("logins"), F.count_distinct("customer_id").alias("customers"))


def ticket_source_monthly(tickets: DataFrame) -> DataFrame:
    t = tickets.where(F.col("create_date").isNotNull())
    return t.groupBy(F.trunc("create_date", "MM").alias("month"), lower_label("source", "unknown").alias("source")).agg(
        F.count(F.lit(1)).alias("tickets"), F.count_distinct("user_id").alias("customers"))


def repeat_ticket_customers(tickets: DataFrame, span_days: int = 30, min_tickets: int = 3) -> DataFrame:
    """Customers with ``min_tickets`` or more tickets in some [t, t + span)
    window, with the busiest window. A window's count is the number of tickets
    before its end less that before its start."""
    t = tickets.where(F.col("user_id").isNotNull() & F.col("create_date").isNotNull()).select(
        "user_id", "create_date", F.lit(1).alias("tickets"))
    ends = t.select("user_id", (F.col("create_date") + F.expr(f"INTERVAL {span_days} DAYS")).alias("at"), F.lit(0).alias("tickets"),
                    F.col("create_date").alias("of"))
    points = t.select("user_id", F.col("create_date").alias("at"), "tickets", F.lit(None).cast(ends.schema["of"].dataType).alias("of")).union(ends)
    counted = sums_before(points, "user_id", "at", ["tickets"]).groupBy("user_id", F.coalesce("of", "at").alias("create_date")).agg(
        F.max(F.when(F.col("of").isNotNull(), F.col("before_tickets"))).alias("end"),
        F.max(F.when(F.col("of").isNull(), F.col("before_tickets"))).alias("start"))
    spans = counted.select("user_id", "create_date", (F.col("end") - F.col("start")).alias("n"))
    best = spans.groupBy("user_id").agg(
        F.max("n").alias("max_in_30d"),
        F.min_by("create_date", F.struct(-F.col("n"), F.col("create_date"))).alias("window_start"))
    return best.where(F.col("max_in_30d") >= min_tickets).select(
        "user_id", F.col("max_in_30d").cast("bigint"), "window_start")


def login_bins(logins: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """First and last login and their number for each customer and clock
    interval of ``gap_minutes``. Logins of one interval are closer than the gap,
    so they always share a session, and the table holds at most one row for each
    customer and interval, however busy the customer."""
    lg = logins.where(F.col("create_date").isNotNull() & F.col("customer_id").isNotNull())
    return lg.groupBy("customer_id", F.window("create_date", f"{gap_minutes} minutes")["start"].alias("bin")).agg(
        F.min("create_date").alias("first"), F.max("create_date").alias("last"), F.count(F.lit(1)).alias("n"))


def sessions_of_bins(bins: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions from ``login_bins``: one ends where the next login is
    ``gap_minutes`` or more away."""
    by_time = Window.partitionBy("customer_id").orderBy("bin")
    previous = F.lag("last").over(by_time)
    starts = F.when(previous.isNull() | (F.col("first") >= previous + F.expr(f"INTERVAL {gap_minutes} MINUTES")), F.col("first"))
    placed = bins.withColumn("starts", starts).withColumn("session_start", F.last("starts", ignorenulls=True).over(by_time))
    return placed.groupBy("customer_id", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("n").alias("logins"))


def login_sessions(logins: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of consecutive logins less than ``gap_minutes`` apart."""
    return sessions_of_bins(login_bins(logins, gap_minutes), gap_minutes)


# --------------------------------------------------------------------------- file lateness
def file_day(file_name: F.Column) -> F.Column:
    """The first yyyy-MM-dd date written inside a file name, else null."""
    pattern = r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
    return F.try_make_timestamp_ntz(*[F.regexp_extract(file_name, pattern, i).try_cast("int") for i in (1, 2, 3)],
                                    F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)")).cast("date")


def late_arrivals_report(payments: DataFrame, calls: DataFrame) -> DataFrame:
    """Rows per export file that arrived after the period the file covers."""
    p = payments.select(F.lit("payments").alias("source"), F.col("file_name"),
                        F.coalesce("create_date", "received_date").alias("d"))
    c = calls.select(F.lit("calls").alias("source"), F.col("file_name"), F.to_date("start_ts").alias("d"))
    u = p.unionByName(c).withColumn("file_day", file_day(F.col("file_name")))
    late = F.datediff("file_day", "d")
    out = u.groupBy("source", "file_name").agg(
        F.first("file_day").alias("file_day"), F.count(F.lit(1)).alias("rows"),
        F.count_if(late > 0).alias("late_rows"), F.max(F.when(late > 0, late)).cast("int").alias("max_late_days"))
    return out.select("source", "file_name", "file_day", "rows", "late_rows", "max_late_days")


# --------------------------------------------------------------------------- master change log
CHANGE_LOG_COLUMNS = ("app_login", "latest_login_date", "latest_ticket_source", "latest_ticket_recency_bucket",
                      "latest_payment_date", "sum_paid_this_month", "payment_count_this_month", "yesterday_comment",
                      "mtd_most_positive_comment", "contactable_vs_nc", "mtd_comment_count", "latest_ptp_date",
                      "latest_callback_date", "MTD_AI", "MTD_CI")


def _as_text(df: DataFrame, c: str) -> F.Column:
    t = dict(df.dtypes)[c]
    if t.startswith("timestamp"):
        return F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss")
    if t.startswith("decimal"):
        return F.col(c).cast("decimal(38,2)").cast("string")
    return F.col(c).cast("string")


def master_change_log(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Changed master columns per customer between two days' masters."""
    def values(df: DataFrame, side: str) -> DataFrame:
        return df.select("customer_id", F.struct(*[_as_text(df, c).alias(c) for c in columns]).alias(side))

    columns = [c for c in CHANGE_LOG_COLUMNS if c in previous.columns and c in current.columns]
    both = values(previous, "old").join(values(current, "new"), "customer_id")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"),
                               F.col(f"new.{c}").alias("new_value")) for c in columns])
    changed = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    return both.select("customer_id", F.inline(changed))


# --------------------------------------------------------------------------- runners
def _t(spark, folder):
    return TableFolder(spark, folder)


def timeline_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return customer_activity_timeline(t.device_logins, t.tickets, label_comments(t.collection_comments, **t.labels()),
                                      normalize_payments(t.payment_rows), normalize_calls(t.ivr_calls))


def run_customer_activity_timeline(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Store the timeline in ``out_path`` (default: a new folder) and return it."""
    out_path = out_path or scratch_path(spark, "timeline")
    write_timeline(timeline_from_folder(spark, folder), out_path)
    return spark.read.parquet(out_path).select(*TIMELINE_COLUMNS)


def run_last_touch_per_customer(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return last_touch_per_customer(allocation_keys(_t(spark, folder).allocation_rows),
                                   timeline_from_folder(spark, folder), as_of)


def run_untouched_allocated_customers(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, folder)
    return untouched_allocated_customers(allocation_keys(t.allocation_rows), normalize_calls(t.ivr_calls),
                                         t.collection_comments, as_of)


def run_unallocated_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return unallocated_activity(allocation_keys(t.allocation_rows), t.device_logins, t.tickets, t.payment_rows,
                                t.collection_comments, t.ivr_calls)


def run_allocation_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    return allocation_key_audit(_t(spark, folder).allocation_rows)


def run_recovery_by_allocation_segment(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    from duescope.plans.daily import run_payments_report
    return recovery_by_allocation_segment(allocation_attributes(_t(spark, folder).allocation_rows),
                                          run_payments_report(spark, folder, as_of))


def run_contactability_by_agency(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    from duescope.plans.daily import run_comments_report
    return contactability_by_agency(allocation_attributes(_t(spark, folder).allocation_rows),
                                    run_comments_report(spark, folder, as_of))


def run_login_payment_crosstab(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    from duescope.plans.daily import run_app_login_report, run_payments_report
    return login_payment_crosstab(run_app_login_report(spark, folder, as_of), run_payments_report(spark, folder, as_of))


def run_login_platform_daily(spark: SparkSession, folder: str) -> DataFrame:
    return login_platform_daily(_t(spark, folder).device_logins)


def run_ticket_source_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return ticket_source_monthly(_t(spark, folder).tickets)


def run_repeat_ticket_customers(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_ticket_customers(_t(spark, folder).tickets)


def run_login_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return login_sessions(_t(spark, folder).device_logins)


def run_late_arrivals_report(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return late_arrivals_report(normalize_payments(t.payment_rows), normalize_calls(t.ivr_calls))


def run_master_change_log(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                          stage_dir: str | None = None) -> DataFrame:
    """Compare yesterday's and today's masters as the daily job stored them
    under ``stage_dir``; a master that is not there is computed."""
    from duescope.plans.daily import day_dir, run_master_report
    from duescope.sources.stages import optional_stage

    def master(day: _dt.date) -> DataFrame:
        found = optional_stage(spark, day_dir(stage_dir, day), "master") if stage_dir else None
        return found if found is not None else run_master_report(spark, folder, day)

    as_of = as_date(as_of)
    prev, cur = master(as_of - _dt.timedelta(days=1)), master(as_of)
    return master_change_log(prev, cur)


# ----------------------------------------------------------------------------
# Plain-SQL statements of the same results (DuckDB dialect, default parameters).
ALLOCATION_KEY_AUDIT_SQL = f"""
WITH r AS (SELECT customer_id AS raw_key, count(*) AS row_count FROM allocation_rows GROUP BY 1),
n AS (SELECT raw_key, row_count, {Q.key('raw_key')} AS customer_id FROM r),
s AS (SELECT customer_id, count(*) AS spellings FROM n WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT raw_key, n.customer_id, row_count,
       CASE WHEN raw_key IS NULL THEN 'null' WHEN n.customer_id IS NULL THEN 'blank'
            WHEN raw_key = n.customer_id THEN 'clean' ELSE 'reformatted' END AS status, s.spellings
FROM n LEFT JOIN s USING (customer_id)"""

LOGIN_PLATFORM_DAILY_SQL = f"""
SELECT CAST(create_date AS DATE) AS day, coalesce(lower({Q.stripped_null('source')}), 'unknown') AS platform,
       count(*) AS logins, count(DISTINCT customer_id) AS customers
FROM device_logins WHERE create_date IS NOT NULL GROUP BY 1, 2"""

TICKET_SOURCE_MONTHLY_SQL = f"""
SELECT date_trunc('month', create_date)::DATE AS month, coalesce(lower({Q.stripped_null('source')}), 'unknown') AS source,
       count(*) AS tickets, count(DISTINCT user_id) AS customers
FROM tickets WHERE create_date IS NOT NULL GROUP BY 1, 2"""

REPEAT_TICKET_CUSTOMERS_SQL = """
WITH t AS (SELECT id, user_id, create_date FROM tickets WHERE user_id IS NOT NULL AND create_date IS NOT NULL),
s AS (SELECT a.user_id, a.create_date, count(*) AS n FROM t a JOIN t b ON a.user_id = b.user_id
      AND b.create_date >= a.create_date AND b.create_date < a.create_date + INTERVAL 30 DAY GROUP BY a.id, a.user_id, a.create_date)
SELECT user_id, max(n) AS max_in_30d, arg_min(create_date, (-n, create_date)) AS window_start
FROM s GROUP BY 1 HAVING max(n) >= 3"""

UNALLOCATED_ACTIVITY_SQL = f"""
WITH a AS ({Q.ALLOCATION_KEYS}),
u AS (SELECT 'logins' AS source, CAST(customer_id AS VARCHAR) AS customer_id FROM device_logins
      UNION ALL SELECT 'tickets', CAST(user_id AS VARCHAR) FROM tickets
      UNION ALL SELECT 'payments', {Q.key('customer_id')} FROM payment_rows
      UNION ALL SELECT 'comments', CAST(customer_id AS VARCHAR) FROM collection_comments
      UNION ALL SELECT 'calls', {Q.key('CustomerID')} FROM ivr_calls)
SELECT source, customer_id, count(*) AS activity_rows FROM u
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM a) GROUP BY 1, 2"""

UNTOUCHED_ALLOCATED_CUSTOMERS_SQL = f"""
WITH a AS ({Q.ALLOCATION_KEYS}),
t AS (SELECT customer_id, start_ts AS ts FROM ({Q.CALLS_TYPED})
      UNION ALL SELECT CAST(customer_id AS VARCHAR), create_date FROM collection_comments),
g AS (SELECT customer_id, bool_or(ts >= TIMESTAMP '2025-03-01' AND ts < TIMESTAMP '2025-03-21') AS touched,
             max(ts) FILTER (WHERE ts < TIMESTAMP '2025-03-01') AS last_touch_ts
      FROM t WHERE customer_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1)
SELECT a.customer_id, g.last_touch_ts FROM a LEFT JOIN g USING (customer_id) WHERE NOT coalesce(g.touched, false)"""

LOGIN_SESSIONS_SQL = """
WITH l AS (SELECT customer_id, create_date,
                  lag(create_date) OVER (PARTITION BY customer_id ORDER BY create_date) AS prev
           FROM device_logins WHERE create_date IS NOT NULL AND customer_id IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR create_date >= prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                OVER (PARTITION BY customer_id ORDER BY create_date ROWS UNBOUNDED PRECEDING) AS sid FROM l)
SELECT customer_id, min(create_date) AS session_start, max(create_date) AS session_end, count(*) AS logins
FROM s GROUP BY customer_id, sid"""

CUSTOMER_ACTIVITY_TIMELINE_SQL = f"""
SELECT * FROM (
  SELECT CAST(customer_id AS VARCHAR) AS customer_id, create_date AS event_ts, 'login' AS channel, source AS detail FROM device_logins
  UNION ALL SELECT CAST(user_id AS VARCHAR), create_date, 'ticket', source FROM tickets
  UNION ALL SELECT customer_id, comment_date, 'comment', candidate FROM ({Q.COMMENTS_LABELED})
  UNION ALL SELECT customer_id, CAST(coalesce(create_date, received_date) AS TIMESTAMP), 'payment', CAST(amount AS VARCHAR)
            FROM ({Q.PAYMENTS_TYPED_LATEST})
  UNION ALL SELECT customer_id, start_ts, 'call', disposition FROM ({Q.CALLS_TYPED}))
WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL"""

CONTACTABILITY_BY_AGENCY_SQL = f"""
WITH a AS (SELECT {Q.key('customer_id')} AS customer_id, agency, row_number() OVER (
             PARTITION BY {Q.key('customer_id')} ORDER BY pos_amount DESC NULLS LAST, file_name, agency NULLS FIRST) AS n
           FROM allocation_rows WHERE {Q.key('customer_id')} IS NOT NULL)
SELECT agency, count(*) AS customers, count(*) FILTER (WHERE contactable_vs_nc = 'Contactable') AS contactable,
       count(*) FILTER (WHERE contactable_vs_nc = 'NC') AS not_contactable, count(*) FILTER (WHERE contactable_vs_nc IS NULL) AS no_notes,
       count(*) FILTER (WHERE contactable_vs_nc = 'Contactable') / count(*) AS contactable_rate
FROM a LEFT JOIN ({COMMENTS_REPORT_SQL}) USING (customer_id) WHERE n = 1 GROUP BY agency"""

LOGIN_PAYMENT_CROSSTAB_SQL = f"""
SELECT app_login, payment_count_this_month IS NOT NULL AS paid, count(*) AS customers
FROM ({APP_LOGIN_REPORT_SQL}) JOIN ({PAYMENTS_REPORT_SQL}) USING (customer_id) GROUP BY 1, 2"""
