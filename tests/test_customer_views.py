"""Customer views against plain SQL, sketches against exact ranks, and clusters against a plain search."""

import numpy as np
import pytest

from duescope.plans import activity, calls, payments
from duescope.plans.normalize import normalize_calls, normalize_payments
from duescope.sources.tables import TableFolder
from tests.compare import assert_same, duck
from tests.conftest import sf_dir


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (activity.run_customer_activity_timeline, activity.CUSTOMER_ACTIVITY_TIMELINE_SQL),
    (activity.run_contactability_by_agency, activity.CONTACTABILITY_BY_AGENCY_SQL),
    (activity.run_login_payment_crosstab, activity.LOGIN_PAYMENT_CROSSTAB_SQL),
    (payments.run_ptp_due_worklist, payments.PTP_DUE_WORKLIST_SQL)], ids=["timeline", "agencies", "crosstab", "due"])
def test_view_matches_sql(spark, sf, job, sql):
    assert assert_same(job(spark, sf_dir(sf)), duck(sf_dir(sf)), sql) > 0


def assert_ranks(found, values: np.ndarray, quantiles: dict[str, float]) -> None:
    """Each estimate stands within a hundredth of its rank."""
    for name, q in quantiles.items():
        assert (values <= found[name]).mean() >= q - 0.01 and (values < found[name]).mean() <= q + 0.01


def test_quantiles_stand_at_their_rank(spark):
    t = TableFolder(spark, sf_dir("odd"))
    paid = normalize_payments(t.payment_rows).where("amount > 0").selectExpr("upper(trim(mode)) AS mode", "double(amount) AS x").toPandas()
    found = calls_found = 0
    for row in payments.run_approx_payment_quantiles(spark, sf_dir("odd")).collect():
        own = paid[paid["mode"].isna() | (paid["mode"] == "") if row["mode"] is None else paid["mode"] == row["mode"]]["x"].to_numpy()
        assert len(own) == row["payments"]
        assert_ranks(row, own, {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9})
        found += len(own)
    assert found == len(paid) > 0
    talked = normalize_calls(t.ivr_calls).where("answered AND bill_seconds IS NOT NULL").select("campaign", "bill_seconds").toPandas()
    for row in calls.run_approx_talk_time_quantiles(spark, sf_dir("odd")).collect():
        own = talked[talked["campaign"].isna() if row["campaign"] is None else talked["campaign"] == row["campaign"]]["bill_seconds"].to_numpy()
        assert len(own) == row["answered_calls"]
        assert_ranks(row, own, {"p50": 0.5, "p90": 0.9, "p99": 0.99})
        calls_found += len(own)
    assert calls_found == len(talked) > 0


def test_clusters_equal_a_plain_search(spark):
    typed = normalize_calls(TableFolder(spark, sf_dir("odd")).ivr_calls)
    links = {tuple(r) for r in typed.select("customer_id", "mobile").dropna().collect()}
    near: dict[tuple, set] = {}
    for customer, mobile in links:
        near.setdefault(("c", customer), set()).add(("m", mobile))
        near.setdefault(("m", mobile), set()).add(("c", customer))
    expected, seen = set(), set()
    for start in near:
        if start in seen:
            continue
        group, todo = {start}, [start]
        while todo:
            more = near[todo.pop()] - group
            group |= more
            todo += more
        seen |= group
        customers = [key for kind, key in group if kind == "c"]
        expected |= {(c, min(customers), len(customers), len(group) - len(customers)) for c in customers}
    assert {tuple(r) for r in calls.phone_identity_clusters(typed).collect()} == expected
    assert max(size for _, _, size, _ in expected) > 1
