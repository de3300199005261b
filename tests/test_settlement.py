"""Attribution, matching and waiting times against plain loops over the same rows."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from duescope.plans import settlement
from duescope.plans.activity import allocation_attributes
from duescope.plans.normalize import label_comments, normalize_calls, normalize_payments
from duescope.plans.payments import ledger_winners
from duescope.sources.tables import TableFolder
from tests.compare import rows_of
from tests.conftest import sf_dir

LEDGER = ("transaction_id string, customer_id string, amount decimal(18,2), create_date date, received_date date, "
          "presentation_status string")
NOTES = "id long, customer_id long, create_date timestamp_ntz, ptp_date timestamp_ntz"


def day(n):
    return dt.date(2025, 3, 1) + dt.timedelta(n - 1)


def at(n, hour=9):
    return dt.datetime(2025, 3, 1, hour) + dt.timedelta(n - 1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, request):
    t = TableFolder(spark, sf_dir(request.param))
    return t, ledger_winners(normalize_payments(t.payment_rows)).cache()


def received(ledger, day_of):
    for r in ledger.collect():
        d = day_of(r["create_date"], r["received_date"])
        bounced = (r["presentation_status"] or "").strip().upper() == "BOUNCED"
        if d and r["customer_id"] is not None and r["amount"] and r["amount"] > 0 and not bounced:
            yield r, d


def test_attribution_equals_a_search_for_each_payment(tables):
    t, ledger = tables
    calls = normalize_calls(t.ivr_calls)
    notes = label_comments(t.collection_comments, **t.labels())
    contacts = defaultdict(set)
    for r in calls.where("answered and start_ts is not null").collect():
        contacts[r["customer_id"]].add((r["start_ts"], "call", r["campaign"]))
    for r in notes.where("contactable and comment_date is not null").collect():
        contacts[r["customer_id"]].add((r["comment_date"], "note", None))
    groups = defaultdict(list)
    for r, d in received(ledger, lambda a, b: a or b):
        near = [c for c in contacts[r["customer_id"]] if 0 <= (d - c[0].date()).days <= 7]
        last = max((c[0] for c in near), default=None)
        found = min((c for c in near if c[0] == last), key=lambda c: (c[1], c[2] is None, c[2] or ""), default=(None, "none", None))
        groups[d.replace(day=1), found[1], found[2]].append((r["customer_id"], r["amount"], last and (d - last.date()).days))
    expected = [(*k, len(v), len({c for c, _, _ in v}), sum(a for _, a, _ in v),
                 None if k[1] == "none" else sum(n for _, _, n in v) / len(v)) for k, v in groups.items()]
    found = settlement.payment_attribution(ledger, calls.union(calls), notes)  # repeated calls change nothing
    assert rows_of(found.collect()) == rows_of(expected) and len(expected) > 3


def test_matching_equals_a_plain_assignment(tables):
    t, ledger = tables
    paid = defaultdict(list)
    for r, d in received(ledger, lambda a, b: max(x for x in (a, b) if x) if a or b else None):
        if r["transaction_id"] and r["transaction_id"].strip():
            paid[r["customer_id"]].append((d, r["transaction_id"].encode(), r["amount"]))
    promised = defaultdict(list)
    for r in t.collection_comments.where("customer_id is not null and ptp_date is not null and create_date is not null").collect():
        promised[str(r["customer_id"])].append([r["ptp_date"].date() + dt.timedelta(3), r["id"], r["create_date"].date(), None])
    for customer, open_ in promised.items():
        for p in sorted(paid[customer]):
            fits = [x for x in open_ if x[3] is None and x[2] <= p[0] <= x[0]]
            if fits:
                min(fits, key=lambda x: x[:2])[3] = p
    expected = [(i, c, end - dt.timedelta(3), p and p[1].decode(), p and p[0], p and p[2])
                for c, rows in promised.items() for end, i, _, p in rows]
    found = settlement.promise_payment_matching(t.collection_comments, ledger).collect()
    assert rows_of(found) == rows_of(expected)
    used = [r["transaction_id"] for r in found if r["transaction_id"]]
    assert len(used) == len(set(used)) > 0


def test_a_payment_settles_the_promise_that_runs_out_first(spark):
    notes = spark.createDataFrame([(1, 7, at(1), at(20)), (2, 7, at(2), at(5)), (3, 7, at(9), at(4)), (4, 8, at(1), at(2))], NOTES)
    ledger = spark.createDataFrame([("b", "7", Decimal(5), day(6), None, None), ("a", "7", Decimal(6), day(6), None, " bounced "),
                                    ("c", "7", Decimal(7), None, day(23), "SUCCESS"), ("d", "8", Decimal(8), day(6), None, None)], LEDGER)
    found = {r["id"]: r["transaction_id"] for r in settlement.promise_payment_matching(notes, ledger).collect()}
    assert found == {1: "c", 2: "b", 3: None, 4: None}


def test_curve_of_waiting_times(spark):
    """Six customers: paid after 2, 2 and 5 days; three watched for 3, 5 and 9 days without paying."""
    who = spark.createDataFrame([(str(i), "B1") for i in range(1, 7)] + [("8", None), ("9", "B1")], "customer_id string, dpd_bucket string")
    notes = spark.createDataFrame([(i, i, at(n), None) for i, n in enumerate([1, 1, 4, 7, 5, 1], 1)]
                                  + [(7, 1, at(3), None), (8, 8, at(10), None), (9, 9, at(11), None)], NOTES)
    ledger = spark.createDataFrame([("a", "1", Decimal(1), day(3), None, None), ("b", "2", Decimal(1), day(3), None, None),
                                    ("c", "3", Decimal(1), day(9), None, None), ("d", "6", Decimal(1), day(11), None, None),
                                    ("e", "8", Decimal(1), day(10), None, None)], LEDGER)
    found = settlement.time_to_payment(who, notes, ledger, day(10)).collect()
    assert rows_of(found) == rows_of([("B1", 2, 6, 2, 4 / 6), ("B1", 5, 3, 1, 4 / 6 * 2 / 3), (None, 0, 1, 1, 0.0)])


def test_curves_cover_every_bucket(tables):
    t, ledger = tables
    who = allocation_attributes(t.allocation_rows)
    rows = settlement.time_to_payment(who, t.collection_comments, ledger).collect()
    assert rows and all(0 <= r["unpaid_share"] <= 1 and r["paid"] <= r["at_risk"] for r in rows)
