"""Tables that grow by export files, and the daily job run from such files."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from duescope.plans import calls, daily, payments
from duescope.plans.normalize import normalize_payments
from duescope.sources.drops import read_payment_drop
from duescope.sources.excel import write_workbook
from duescope.sources.increments import applied_names
from duescope.sources.tables import SCHEMAS, TableFolder
from tests.compare import assert_same, duck, rows_of
from tests.conftest import sf_dir


def write_exports(rows: pd.DataFrame, folder: str) -> list[str]:
    """One CSV file for each file name in ``rows``, columns in turning order."""
    os.makedirs(folder, exist_ok=True)
    names = []
    for i, (name, part) in enumerate(rows.groupby("file_name")):
        columns = [c for c in rows.columns if c != "file_name"]
        turned = columns[i % 5:] + columns[:i % 5]
        names.append(f"{os.path.splitext(name)[0]}.csv")
        part[turned].to_csv(f"{folder}/{names[-1]}", index=False)
    return names


def payment(spark, *rows):
    """Typed payments from (transaction, status, file) triples made up for the test."""
    full = [("7", "10", "2025-03-05", t, status, f) for t, status, f in rows]
    frame = spark.createDataFrame(full, "customer_id string, amt_payment string, create_date string, "
                                        "transaction_id string, presentation_status string, file_name string")
    missing = [c.split()[0] for c in SCHEMAS["payment_rows"].split(", ") if c.split()[0] not in frame.columns]
    return normalize_payments(frame.withColumns({c: F.lit(None).cast("string") for c in missing}))


def ledger(spark, store):
    return {r["transaction_id"]: (r["presentation_status"], r["file_name"])
            for r in payments.stored_ledger(spark, store).collect()}


def test_ledger_takes_each_file_once_and_resumes(spark, scratch, monkeypatch):
    week1 = [("a", "PENDING", "w1"), ("b", "SUCCESS", "w1"), ("b", "PENDING", "w1")]
    week2 = [("a", "BOUNCED", "w2"), ("c", "SUCCESS", "w2")]
    payments.add_to_ledger(payment(spark, *week1), scratch)
    before = {"a": ("PENDING", "w1"), "b": ("SUCCESS", "w1")}
    assert ledger(spark, scratch) == before

    with monkeypatch.context() as m:  # stop between the rows and the list of files
        m.setattr(type(spark.range(1)), "coalesce", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            payments.add_to_ledger(payment(spark, *week1, *week2), scratch)
    assert ledger(spark, scratch) == before

    after = {"a": ("BOUNCED", "w2"), "b": ("SUCCESS", "w1"), "c": ("SUCCESS", "w2")}
    for _ in range(2):
        payments.add_to_ledger(payment(spark, *week1, *week2), scratch)
        assert ledger(spark, scratch) == after
    payments.add_to_ledger(payment(spark, ("a", "SUCCESS", "w0"), ("d", "SUCCESS", "w0")), scratch)  # a late file
    assert ledger(spark, scratch) == {**after, "d": ("SUCCESS", "w0")}
    assert applied_names(spark, scratch) == {"w0", "w1", "w2"}


def test_daily_job_from_export_files(spark, scratch):
    folder, raw = sf_dir("sf0.001"), f"{scratch}/raw"
    t = TableFolder(spark, folder)
    pay, call = t.payment_rows.toPandas(), t.ivr_calls.toPandas()
    first = sorted(call["file_name"].unique())[::2]
    write_exports(pay, f"{raw}/payments")
    write_exports(call[call["file_name"].isin(first)], f"{raw}/calls")
    os.makedirs(f"{raw}/books")
    for i, (name, part) in enumerate(t.allocation_rows.toPandas().groupby("file_name")):
        keys = part["customer_id"].astype(object).where(part["customer_id"].notna(), None)
        with open(f"{raw}/books/{name}", "wb") as file:
            file.write(write_workbook(["Agency", ("Customer Id", "customerID")[i % 2]], [["x", k] for k in keys]))
    exports = daily.Exports(f"{raw}/payments", f"{raw}/calls", f"{raw}/books")
    daily.run_daily_job(spark, folder, f"{scratch}/stages", "2025-03-19", exports)

    write_exports(call[~call["file_name"].isin(first)], f"{raw}/calls")  # the rest arrives late
    staged = daily.run_daily_job(spark, folder, f"{scratch}/stages", "2025-03-20", exports)
    direct = daily.run_master_report(spark, folder)
    assert staged.columns == direct.columns
    assert rows_of(staged.collect()) == rows_of(direct.collect())
    assert len(applied_names(spark, f"{scratch}/stages/calls")) == call["file_name"].nunique()


def test_a_month_of_stored_calls_reads_its_own_days(spark, scratch, capsys):
    from duescope.plans.reports import stored_calls_of_month
    stored = daily.add_new_calls(TableFolder(spark, sf_dir("sf0.001")).ivr_calls, scratch)
    stored_calls_of_month(stored).explain("formatted")
    filters = next(line for line in capsys.readouterr().out.splitlines() if line.startswith("PartitionFilters"))
    assert "report_day" in filters and "2025-03-01" in filters


def test_analyses_of_stored_rows_equal_those_of_raw_ones(spark, scratch):
    t, con = TableFolder(spark, sf_dir("odd")), duck(sf_dir("odd"))
    daily.add_new_calls(t.ivr_calls, f"{scratch}/calls")
    daily.add_new_payments(t.payment_rows, f"{scratch}/payments")
    typed = daily.stored_calls(spark, f"{scratch}/calls")
    assert assert_same(calls.ivr_daily_long(typed), con, calls.IVR_DAILY_LONG_SQL) > 0
    assert assert_same(calls.ivr_campaign_daily(typed), con, calls.IVR_CAMPAIGN_DAILY_SQL) > 0
    paid = daily.stored_payments(spark, f"{scratch}/payments")
    assert assert_same(payments.bounce_summary(paid), con, payments.BOUNCE_SUMMARY_SQL) > 0
    assert daily.stored_calls(spark, f"{scratch}/none").count() == 0


def test_file_names_with_spaces_and_signs(spark, scratch):
    names = ["week 1.csv", "50% (é)+a.csv", "Upper.CSV"]
    for i, name in enumerate(names):
        with open(f"{scratch}/{name}", "w", encoding="utf-8") as file:
            file.write(("remarks,customer_id\nx,1\n", "customer_id,own,remarks\n1,y,x\n")[i % 2])
    found = read_payment_drop(spark, scratch).rows
    assert {(r["file_name"], r["customer_id"], r["remarks"], r["own"]) for r in found.collect()} == {
        (name, "1", "x", (None, "y")[i % 2]) for i, name in enumerate(names)}


@pytest.mark.parametrize("job, sql, table", [
    (payments.run_payments_quarantine, payments.PAYMENTS_QUARANTINE_SQL, "payment_rows"),
    (calls.run_ivr_quarantine, calls.IVR_QUARANTINE_SQL, "ivr_calls")])
def test_verdicts_are_stored_with_their_counts(spark, scratch, job, sql, table):
    folder = sf_dir("odd")
    quarantined = assert_same(job(spark, folder, f"{scratch}/out"), duck(folder), sql)
    counts = spark.read.parquet(f"{scratch}/out/counts").collect()
    assert sum(r["rows"] for r in counts if r["reason"]) == quarantined > 0
    assert sum(r["rows"] for r in counts) == TableFolder(spark, folder).table(table).count()
