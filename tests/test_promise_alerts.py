"""Alerts over restarts, late payments and late promises, and against all rows at once."""

import datetime as dt
import os

from duescope.plans.payments import run_ptp_outcomes
from duescope.sources.tables import TableFolder, schema_of
from duescope.streaming import promise_alerts as alerts
from tests.compare import rows_of
from tests.conftest import sf_dir


def arrive(spark, folder, table, rows):
    """Write made-up ``rows``, given as dicts, as one more file of a source folder."""
    schema = schema_of(table)
    spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema).coalesce(1).write.mode("append").parquet(folder)


def note(id_, customer, made, promised):
    return {"id": id_, "customer_id": customer, "create_date": dt.datetime(2025, 3, made, 9), "ptp_date": dt.datetime(2025, 3, promised)}


def payment(customer, day, status="SUCCESS"):
    return {"customer_id": str(customer), "amt_payment": "5", "create_date": f"2025-03-{day:02}", "transaction_id": "t",
            "presentation_status": status, "file_name": "f.csv"}


def test_each_alert_is_raised_once_and_withdrawn_by_a_late_payment(spark, scratch):
    notes, payments, store = (os.path.join(scratch, d) for d in ("notes", "payments", "store"))

    def changes(day):
        alerts.take_in(spark, notes, payments, store)
        return {(r["id"], r["alert_day"].day, r["raised"]) for r in alerts.advance(spark, store, dt.date(2025, 3, day)).collect()}

    arrive(spark, notes, "collection_comments", [note(1, 1, 1, 3), note(2, 2, 1, 3), note(3, 3, 1, 9), note(4, 4, 5, 2)])
    arrive(spark, payments, "payment_rows", [payment(2, 6), payment(1, 7), payment(1, 3, "BOUNCED")])
    assert changes(6) == set()  # the grace of the first promise lasts to the end of this day
    assert changes(7) == {(1, 7, True)}
    assert changes(7) == set()  # a restart repeats nothing
    assert changes(13) == {(3, 13, True)}  # without any further row
    arrive(spark, payments, "payment_rows", [payment(1, 2), payment(1, 2)])
    arrive(spark, notes, "collection_comments", [note(5, 5, 1, 2), note(6, 2, 2, 4)])
    assert changes(13) == {(1, 7, False), (5, 6, True)}
    assert {r["id"] for r in alerts.standing_alerts(spark, store).collect()} == {3, 5}


def test_alerts_of_the_tables_are_the_promises_not_kept(spark, scratch):
    folder, day = sf_dir("sf0.001"), dt.date(2025, 3, 20)
    t = TableFolder(spark, folder)
    notes, payments, store = (os.path.join(scratch, d) for d in ("notes", "payments", "store"))
    t.collection_comments.repartition(3).write.parquet(notes)
    t.payment_rows.repartition(3).write.parquet(payments)
    alerts.take_in(spark, notes, payments, store)
    alerts.advance(spark, store, day)
    made = {r["id"]: r["create_date"].date() for r in t.collection_comments.where("create_date is not null").collect()}
    expected = [(r["id"], r["customer_id"], r["promise_day"], r["promise_day"] + dt.timedelta(4)) for r in run_ptp_outcomes(spark, folder).collect()
                if not r["kept"] and made[r["id"]] <= r["promise_day"] < day - dt.timedelta(3)]
    assert rows_of(alerts.standing_alerts(spark, store).collect()) == rows_of(expected) and expected
