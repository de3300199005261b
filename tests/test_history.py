"""Each rebuilt day equals a master made from the rows known on that day alone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from duescope.functions.dates import parse_date
from duescope.plans import history
from duescope.plans import reports as R
from duescope.plans.normalize import allocation_keys
from duescope.sources.tables import TableFolder
from tests.compare import rows_of
from tests.conftest import sf_dir


def master_of_day(t, day):
    """The plain master over tables from which everything dated later is taken out."""
    def known(df, *columns, text=False):
        for c in columns:
            df = df.where(F.coalesce((parse_date(c) if text else F.to_date(c)) <= F.lit(day), F.lit(True)))
        return df

    return R.master_report(
        allocation_keys(t.allocation_rows), known(t.device_logins, "create_date"), t.collection_view, known(t.tickets, "create_date"),
        known(t.payment_rows, "create_date", "received_date", text=True), known(t.collection_comments, "create_date"), t.labels(),
        known(t.ivr_calls, "answerDate", text=True), day).select(*history.HISTORY_COLUMNS[1:])


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_days_equal_masters_without_hindsight(spark, scratch, sf):
    folder = sf_dir(sf)
    built = history.run_master_history_backfill(spark, folder, "2025-02-26", "2025-03-20", scratch).cache()
    for day in (dt.date(2025, 2, 26), dt.date(2025, 2, 28), dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 3, 20)):
        found = built.where(F.col("as_of") == F.lit(day)).drop("as_of")
        assert rows_of(found.collect()) == rows_of(master_of_day(TableFolder(spark, folder), day).collect()), day
    first = built.where("as_of = DATE '2025-03-01'")
    assert first.where("app_login <> 'No' or yesterday_comment is not null").count() == 0


def test_a_rebuilt_period_leaves_other_days(spark, scratch):
    schema = ", ".join(["as_of date", *(f"{c} string" for c in history.HISTORY_COLUMNS[1:])])

    def store(days, value):
        history.store_history(spark.createDataFrame(
            [(dt.date(2025, 3, d), value, *[None] * (len(history.HISTORY_COLUMNS) - 2)) for d in days], schema), scratch)

    store([1, 2, 3], "old")
    store([2], "new")
    store([5], "later")
    assert {(r["as_of"].day, r["customer_id"]) for r in history.stored_history(spark, scratch).collect()} == {
        (1, "old"), (2, "new"), (3, "old"), (5, "later")}
