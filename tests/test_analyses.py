"""Analyses on a few rows each, with the expected rows written out."""

import datetime as dt
from decimal import Decimal

from duescope.plans import activity, calls, extracts, notes, payments
from duescope.plans.normalize import normalize_calls
from duescope.sources.tables import TableFolder
from tests.compare import duck, rows_of
from tests.conftest import sf_dir

DAY = dt.date(2025, 3, 20)


def result(df):
    return {tuple(r) for r in df.collect()}


def test_change_log_lists_each_changed_column(spark):
    schema = "customer_id string, app_login string, latest_payment_date date, sum_paid_this_month decimal(28,2), MTD_AI long"
    old = spark.createDataFrame([("1", "No", None, Decimal(5), 3), ("2", "No", DAY, None, 1), ("3", "No", DAY, None, 1)], schema)
    new = spark.createDataFrame([("1", "Yes", DAY, Decimal(5), 3), ("2", "No", DAY, Decimal("7.5"), 1), ("4", "No", DAY, None, 1)], schema)
    assert result(activity.master_change_log(old, new)) == {
        ("1", "app_login", "No", "Yes"), ("1", "latest_payment_date", None, "2025-03-20"),
        ("2", "sum_paid_this_month", None, "7.50")}


def test_heavy_hitters_stay_within_their_error(spark):
    table = TableFolder(spark, sf_dir("sf0.01")).ivr_calls
    typed = normalize_calls(table).where("mobile IS NOT NULL")
    exact = {r["mobile"]: r["count"] for r in typed.groupBy("mobile").count().collect()}
    total, phi, eps = sum(exact.values()), 0.001, 0.0002
    found = {r["mobile"]: r for r in calls.heavy_hitter_numbers(typed, phi, eps).collect()}
    assert {m for m, n in exact.items() if n >= phi * total} <= set(found)
    for mobile, row in found.items():
        assert exact[mobile] >= (phi - eps) * total
        assert abs(row["calls_est"] - exact[mobile]) <= eps * total
        assert abs(row["share_est"] - row["calls_est"] / total) < 1e-12


def test_last_touch_prefers_the_first_channel_at_equal_times(spark):
    at = dt.datetime(2025, 3, 18, 9)
    events = [("1", at, c, None) for c in ("payment", "call", "comment")] + [("1", dt.datetime(2025, 3, 21), "login", None)]
    timeline = spark.createDataFrame(events, "customer_id string, event_ts timestamp_ntz, channel string, detail string")
    allocation = spark.createDataFrame([("1",), ("2",)], "customer_id string")
    assert result(activity.last_touch_per_customer(allocation, timeline, DAY)) == {("1", at, "call", 2), ("2", None, None, None)}


def test_recovery_by_segment(spark):
    who = spark.createDataFrame([("1", "A", "B1", 100.0), ("2", "A", "B1", 300.0), ("3", "A", "B2", None)],
                                "customer_id string, agency string, dpd_bucket string, pos_amount double")
    paid = spark.createDataFrame([("1", Decimal(40), 2), ("2", None, None)],
                                 "customer_id string, sum_paid_this_month decimal(28,2), payment_count_this_month long")
    assert result(activity.recovery_by_allocation_segment(who, paid)) == {
        ("A", "B1", 2, 400.0, 1, Decimal("40.00"), 0.1), ("A", "B2", 1, None, 0, Decimal("0.00"), None)}


def test_late_arrivals(spark):
    pay = spark.createDataFrame([("w_2025-03-10.csv", dt.date(2025, 3, 7), None), ("w_2025-03-10.csv", None, dt.date(2025, 3, 10))],
                                "file_name string, create_date date, received_date date")
    call = spark.createDataFrame([("undated.csv", dt.datetime(2025, 3, 1))], "file_name string, start_ts timestamp_ntz")
    assert result(activity.late_arrivals_report(pay, call)) == {
        ("payments", "w_2025-03-10.csv", dt.date(2025, 3, 10), 2, 1, 3), ("calls", "undated.csv", None, 1, 0, None)}


def test_payment_recency_buckets_cover_every_customer(spark):
    report = spark.createDataFrame([("1", DAY), ("2", dt.date(2025, 3, 1)), ("3", None)], "customer_id string, latest_payment_date date")
    found = dict(result(payments.payment_recency_distribution(report, DAY)))
    assert found.pop("never") == 1 and list(found.values()) == [2]


def test_absorption_follows_the_chain(spark):
    seen = spark.createDataFrame([("a", "Paid", 1), ("a", "b", 1), ("b", "a", 1), ("b", "c", 1)],
                                 "from_label string, to_label string, transitions long")
    found = {r["state"]: round(r["p_paid"], 9) for r in notes.disposition_absorption(spark, seen).collect()}
    assert found == {"a": round(2 / 3, 9), "b": round(1 / 3, 9), "c": 0.0, "Paid": 1.0}


def test_note_extract_keeps_repeated_ids_apart(spark):
    folder = sf_dir("odd")
    month = "create_date >= TIMESTAMP '2025-03-01' AND create_date < TIMESTAMP '2025-04-01'"
    found = extracts.run_comments_extract(spark, folder).select("id", "customer_id")
    expected = duck(folder).execute(f"SELECT id, customer_id FROM collection_comments WHERE {month}").fetchall()
    assert rows_of(found.collect()) == rows_of(expected)
