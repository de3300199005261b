"""Compliance: calls against a customer's wish, and copies of the data without identities."""

from __future__ import annotations

import secrets
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duescope.functions.keys import int_key
from duescope.functions.text import col_of
from duescope.plans import duckdb_sql as Q
from duescope.plans.calls import ivr_calls_dedup
from duescope.plans.normalize import label_comments, normalize_calls, normalize_payments
from duescope.session import scratch_path
from duescope.sources.tables import TableFolder

STOP = "Stop Calling"


# --------------------------------------------------------------------------- unwanted calls
def calls_after_stop_request(labeled: DataFrame, calls: DataFrame) -> DataFrame:
    """Customers who were called after the first note that they want no more calls. Later
    notes don't lift the request."""
    stop = labeled.where((F.col("candidate") == STOP) & F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("comment_date").alias("stop_ts"))
    after = calls.join(stop, "customer_id").where("start_ts > stop_ts")
    return after.groupBy("customer_id", "stop_ts").agg(
        F.count(F.lit(1)).alias("calls_after"), F.count_if("answered").alias("answered_after"),
        F.count_distinct("campaign").alias("campaigns"), F.min("start_ts").alias("first_call_after"), F.max("start_ts").alias("last_call_after"))


# --------------------------------------------------------------------------- copies without identities
def stand_in(value: str | Column, kind: str, secret: str) -> Column:
    """A text that stands for ``value`` (null stays null): its HMAC-SHA256 under a key made from the
    secret and the ``kind`` of value. Equal values have equal stand-ins; without the secret, trying
    all values finds none."""
    key = sha256(f"{kind}\0{secret}".encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    first = F.unhex(F.sha2(F.concat(inner, F.encode(col_of(value), "UTF-8")), 256))
    return F.sha2(F.concat(outer, first), 256)


def deidentified(logins: DataFrame, tickets: DataFrame, labeled: DataFrame, payments: DataFrame, calls: DataFrame,
                 secret: str) -> dict[str, DataFrame]:
    """A copy of each activity table with ``customer_ref`` for the customer and ``mobile_ref`` for the
    phone. Only columns named here are copied: no keys, numbers, names, transactions or free text."""
    def customer(key: str | Column) -> Column:
        return stand_in(key, "customer", secret).alias("customer_ref")

    return {
        "logins": logins.select(customer(int_key("customer_id")), "create_date", "source", "app_type"),
        "tickets": tickets.select(customer(int_key("user_id")), "create_date", "source"),
        "notes": labeled.select(customer("customer_id"), "comment_date", "disposition", "sub_disposition", "sub_disposition2", "candidate",
                                "priority_rank", "contactable", "ptp_date", "callback_date"),
        "payments": payments.select(customer("customer_id"), "amount", "create_date", "received_date", "mode", "presentation_status",
                                    "bounce_reason", "payment_channel"),
        "calls": calls.select(customer("customer_id"), stand_in("mobile", "mobile", secret).alias("mobile_ref"), "campaign", "start_ts",
                              "answered", "call_seconds", "bill_seconds", "hangup_cause", "circle", "operator")}


# --------------------------------------------------------------------------- runners
def run_calls_after_stop_request(spark: SparkSession, folder: str) -> DataFrame:
    t = TableFolder(spark, folder)
    return calls_after_stop_request(label_comments(t.collection_comments, **t.labels()), normalize_calls(ivr_calls_dedup(t.ivr_calls)))


def run_deidentified_extract(spark: SparkSession, folder: str, secret: str | None = None, store: str | None = None) -> DataFrame:
    """Store the copies in ``store`` (default: a new folder), one table each, and return that of the
    calls. Copies made with one ``secret`` can be linked; by default each run has its own."""
    t = TableFolder(spark, folder)
    store = store or scratch_path(spark, "deidentified")
    copies = deidentified(t.device_logins, t.tickets, label_comments(t.collection_comments, **t.labels()), normalize_payments(t.payment_rows),
                          normalize_calls(t.ivr_calls), secret or secrets.token_hex())
    for name, copy in copies.items():
        copy.write.parquet(f"{store}/{name}")
    return spark.read.parquet(f"{store}/calls")


# ----------------------------------------------------------------------------
# Plain-SQL statement of the same result (DuckDB dialect).
CALLS_AFTER_STOP_REQUEST_SQL = f"""
WITH s AS (SELECT customer_id, min(comment_date) AS stop_ts FROM ({Q.COMMENTS_LABELED})
           WHERE candidate = '{STOP}' AND customer_id IS NOT NULL AND comment_date IS NOT NULL GROUP BY 1),
distinct_calls AS (SELECT DISTINCT * EXCLUDE (file_name), '' AS file_name FROM ivr_calls),
c AS ({Q.CALLS_TYPED.replace("FROM ivr_calls", "FROM distinct_calls")})
SELECT c.customer_id, s.stop_ts, count(*) AS calls_after, count(*) FILTER (WHERE answered) AS answered_after,
       count(DISTINCT campaign) AS campaigns, min(start_ts) AS first_call_after, max(start_ts) AS last_call_after
FROM c JOIN s USING (customer_id) WHERE c.start_ts > s.stop_ts GROUP BY 1, 2"""
