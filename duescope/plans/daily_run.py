"""The whole daily run: from drop folders and database tables to the stored master.

A bad file is reported and passed over. A source that is missing leaves its report out, with
a note in the run's log; only the allocation is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duescope.functions.dates import as_date
from duescope.operators.joins import align_to_allocation
from duescope.plans import reports as R
from duescope.plans.daily import add_new_calls, add_new_payments, allocation_keys_from_workbooks, day_dir
from duescope.sources.drops import REJECT_SCHEMA, Drop, read_ivr_drop, read_payment_drop
from duescope.sources.increments import applied_names
from duescope.sources.stages import read_stage, write_stage

REPORTS = ("app_login", "tickets", "payments", "comments", "ivr")
LOG = "stage string, rows long, skipped string"


@dataclass
class Sources:
    """Where the day's rows come from: folders of export files, and tables as the databases (see
    ``duescope.sources.jdbc``) or Parquet deliver them. None: the source is missing."""
    workbooks: str
    payments: str | None = None
    calls: str | None = None
    logins: DataFrame | None = None
    members: DataFrame | None = None
    tickets: DataFrame | None = None
    comments: DataFrame | None = None
    labels: dict[str, DataFrame] | None = None


def run_day(spark: SparkSession, sources: Sources, stage_dir: str, as_of=R.DEFAULT_AS_OF) -> DataFrame:
    """Store the allocation, the reports and the master of a day, the rejected files (``rejects``)
    and each stage's rows or why it was skipped (``log``); return the master.

    Reports filter their tables before anything else, so a database sends only what they need."""
    as_of, today, root = as_date(as_of), day_dir(stage_dir, as_of), stage_dir.rstrip("/")
    rejects, log = [], []

    def keep(name: str, rows: DataFrame) -> DataFrame:
        write_stage(rows, today, name)
        stored = read_stage(spark, today, name)
        log.append((name, stored.count(), None))
        return stored

    def drop(name: str, found: Drop) -> DataFrame:
        rejects.append(found.rejects.select(F.lit(name).alias("source"), "*"))
        return found.rows

    allocation = keep("allocation", drop("workbooks", allocation_keys_from_workbooks(spark, sources.workbooks)))
    if not log[-1][1]:
        raise ValueError(f"no workbook of {sources.workbooks} names a customer; the master table needs a population")

    def payments() -> DataFrame:
        store = f"{root}/payments"
        rows = drop("payments", read_payment_drop(spark, sources.payments, applied_names(spark, store)))
        return R.payments_report(add_new_payments(rows, store), allocation, as_of, typed=True)

    def calls() -> DataFrame:
        store = f"{root}/calls"
        rows = drop("calls", read_ivr_drop(spark, sources.calls, applied_names(spark, store)))
        return align_to_allocation(R.ivr_features(R.stored_calls_of_month(add_new_calls(rows, store), as_of)), allocation)

    jobs = {
        "app_login": ((sources.logins, sources.members), lambda: R.app_login_report(sources.logins, sources.members, allocation, as_of)),
        "tickets": ((sources.tickets,), lambda: R.tickets_report(sources.tickets, allocation, as_of)),
        "payments": ((sources.payments,), payments),
        "comments": ((sources.comments, sources.labels), lambda: R.comments_report(sources.comments, sources.labels, allocation, as_of)),
        "ivr": ((sources.calls,), calls)}
    features = []
    for name in REPORTS:
        needed, report = jobs[name]
        if any(source is None for source in needed):
            log.append((name, None, "source missing"))
            continue
        try:
            rows = report()
        except FileNotFoundError as missing:  # a drop folder that isn't there
            log.append((name, None, f"source missing: {missing}"))
            continue
        features.append(keep(name, rows))
    master = keep("master", R.master_from_features(allocation, features))
    found = spark.createDataFrame([], f"source string, {REJECT_SCHEMA}")
    for part in rejects:
        found = found.unionByName(part)
    write_stage(found, today, "rejects")
    write_stage(spark.createDataFrame(log, LOG), today, "log")
    return master
