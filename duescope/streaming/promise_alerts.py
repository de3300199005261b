"""Alerts for promises to pay that ran out of their grace period unpaid.

Notes and payments stream in and are reduced to promises and paid days, kept in tables that
hold each row once over any restart. ``advance`` moves the clock: it compares the promises that
are broken by a day with the alerts standing so far, and adds what changed to a log. So an
alert is raised when its grace ends, whether or not its customer sends another row; it is
raised once; and a payment in time withdraws it, however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duescope.functions.dates import lit_date
from duescope.plans.normalize import normalize_payments
from duescope.plans.payments import is_bounced, promises
from duescope.plans.reports import DEFAULT_AS_OF
from duescope.sources.stages import complete_versions, new_version
from duescope.sources.tables import empty_table, schema_of
from duescope.streaming.incremental import file_stream, run_appends

ALERT = "id long, customer_id string, promise_day date, alert_day date"
LOG = f"{ALERT}, raised boolean, run int"


def take_in(spark: SparkSession, notes_dir: str, payments_dir: str, store: str, files_per_trigger: int = 1) -> None:
    """Add the promises and paid days of all files that have arrived since the last call."""
    notes = file_stream(spark, notes_dir, schema_of("collection_comments"), files_per_trigger)
    made = promises(notes).where("promise_day >= made_day").select("id", "customer_id", "made_day", "promise_day")
    run_appends(made, f"{store}/promises", f"{store}/promises-progress")
    rows = normalize_payments(file_stream(spark, payments_dir, schema_of("payment_rows"), files_per_trigger))
    paid = rows.where(F.col("customer_id").isNotNull() & (F.col("amount") > 0) & F.col("latest_date").isNotNull() & ~is_bounced())
    run_appends(paid.select("customer_id", F.col("latest_date").alias("day")), f"{store}/paid", f"{store}/paid-progress")


def broken_promises(made: DataFrame, paid: DataFrame, as_of, grace_days: int) -> DataFrame:
    """Promises whose grace ended before ``as_of`` without a payment since they were made. Paid
    days are gathered once for each customer, at most one a calendar day."""
    last = F.date_add("promise_day", grace_days)
    days = paid.groupBy("customer_id").agg(F.collect_set("day").alias("days"))
    kept = F.exists("days", lambda d: (d >= F.col("made_day")) & (d <= last))
    return made.where(last < lit_date(as_of)).join(days, "customer_id", "left").where(~F.coalesce(kept, F.lit(False))).select(
        "id", "customer_id", "promise_day", F.date_add(last, 1).alias("alert_day"))


def standing_alerts(spark: SparkSession, store: str) -> DataFrame:
    """The alerts raised and not withdrawn."""
    runs = complete_versions(spark, store, "alerts")
    log = spark.read.schema(LOG).parquet(*runs) if runs else empty_table(spark, LOG)
    newest = log.groupBy("id").agg(F.max_by(F.struct("customer_id", "promise_day", "alert_day", "raised"), "run").alias("a"))
    return newest.where("a.raised").select("id", "a.customer_id", "a.promise_day", "a.alert_day")


def advance(spark: SparkSession, store: str, as_of=DEFAULT_AS_OF, grace_days: int = 3) -> DataFrame:
    """Let the streams reach ``as_of``: log the alerts to raise and to withdraw, and return these
    changes. A run that stopped before its log was complete leaves nothing behind."""
    broken = broken_promises(spark.read.parquet(f"{store}/promises"), spark.read.parquet(f"{store}/paid"), as_of, grace_days)
    standing = standing_alerts(spark, store)
    changes = broken.join(standing, "id", "left_anti").withColumn("raised", F.lit(True)).union(
        standing.join(broken, "id", "left_anti").withColumn("raised", F.lit(False)))
    path = new_version(spark, store, "alerts")
    changes.withColumn("run", F.lit(int(path.rpartition("-")[2]))).write.parquet(path)
    return spark.read.schema(LOG).parquet(path).drop("run")
