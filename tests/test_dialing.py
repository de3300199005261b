"""The hour plan, reach, note pairs and rate breaks against exact versions."""

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from duescope.plans import dialing
from duescope.plans.calls import answers_by_hour
from duescope.plans.normalize import allocation_keys, label_comments, normalize_calls
from duescope.sources.tables import TableFolder
from tests.compare import rows_of
from tests.conftest import sf_dir


# ---------------------------------------------------------------- hour plan
def test_best_plan_is_the_best_of_all():
    pick = np.random.default_rng(1)
    for _ in range(60):
        n, hours = pick.integers(1, 7), pick.integers(1, 4)
        scores = np.round(pick.random((n, hours)), pick.integers(1, 4))  # with ties
        room = pick.integers(0, n + 1, hours)
        room[0] += max(0, n - room.sum())
        plan = dialing.best_plan(scores, room.tolist())
        assert (np.bincount(plan, minlength=hours) <= room).all()
        best = max(sum(scores[i, h] for i, h in enumerate(p)) for p in itertools.product(range(hours), repeat=int(n))
                   if all(p.count(h) <= room[h] for h in range(hours)))
        assert scores[np.arange(n), plan].sum() == pytest.approx(best)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_plan_for_all_customers(spark, sf):
    t = TableFolder(spark, sf_dir(sf))
    who, calls = allocation_keys(t.allocation_rows), normalize_calls(t.ivr_calls).cache()
    n, hours = who.count(), sorted(answers_by_hour(calls)[1])
    whole = dialing.call_hour_plan(who, calls).collect()
    assert sorted(r["customer_id"] for r in whole) == sorted(r[0] for r in who.collect())
    assert max(Counter(r["hour"] for r in whole).values()) <= -(-n // len(hours))
    parts = dialing.call_hour_plan(who, calls, together=150).collect()  # planned in several blocks
    assert max(Counter(r["hour"] for r in parts).values()) <= -(-n // len(hours))
    assert sum(r["score"] for r in parts) >= (0.98 if sf == "odd" else 0.985) * sum(r["score"] for r in whole)
    free = {r["customer_id"]: r["score"] for r in dialing.call_hour_plan(who, calls, capacity=n).collect()}
    assert all(r["score"] <= free[r["customer_id"]] for r in whole)
    with pytest.raises(ValueError):
        dialing.call_hour_plan(who, calls, capacity=n // len(hours) - 1)


# ---------------------------------------------------------------- reach
def test_reach_from_stored_summaries(spark, scratch):
    calls = normalize_calls(TableFolder(spark, sf_dir("sf0.01")).ivr_calls).cache()
    files = sorted(r[0] for r in calls.select("file_name").distinct().collect())
    schema = spark.createDataFrame([], dialing.REACH_COLUMNS).schema
    late = calls["file_name"].isin(files[::5])
    for part in (calls.where(~late), calls, calls):  # the second run brings late files, the third none
        dialing.add_to_reach(part, scratch)
    periods = [(dt.date(2025, 3, 1), dt.date(2025, 3, 31)), (dt.date(2025, 2, 27), dt.date(2025, 3, 2)), (dt.date(2031, 1, 1),) * 2]
    found = dialing.reach_over_periods(dialing.stored_rows(spark, scratch, schema), periods).collect()
    exact = defaultdict(list)
    for r in calls.where("answered and customer_id is not null and start_ts is not null").collect():
        for a, b in periods:
            if a <= r["start_ts"].date() <= b:
                exact[a, b, False, r["campaign"]].append(r["customer_id"])
                exact[a, b, True, None].append(r["customer_id"])
    assert {tuple(r)[:4]: r["answered_calls"] for r in found} == {k: len(v) for k, v in exact.items()}
    assert all(abs(r["customers_est"] / len(set(exact[tuple(r)[:4]])) - 1) < 0.05 for r in found)


# ---------------------------------------------------------------- notes and calls
CALLS = "customer_id string, campaign string, start_ts timestamp_ntz, answered boolean, call_seconds long, disposition string"


def test_notes_pair_with_every_call_around_them(spark):
    """Made-up calls of one busy customer and a quiet one, one call lasting days."""
    start = dt.datetime(2025, 3, 1)
    calls = [(["1", "1", "2"][i % 3], "C", start + dt.timedelta(minutes=13 * i), i % 2 == 0, [None, 0, 50, 3_700][i % 4], "x") for i in range(300)]
    calls += [("1", None, start, True, 200_000, "long"), ("1", None, start, True, 9 * 10 ** 18, "broken"), calls[0], (None, "C", start, True, 1, "x"),
              ("1", "C", None, True, 1, "x")]
    notes = [(i, ["1", "2"][i % 2], start + dt.timedelta(minutes=7 * i, microseconds=i % 3), "PTP") for i in range(-3, 400)]
    notes += [(999, None, start, None), (998, "1", None, None)]
    labeled = spark.createDataFrame(notes, "id long, customer_id string, comment_date timestamp_ntz, candidate string")
    expected = [(i, who, at, label, campaign, begun, answered, said) for i, who, at, label in notes for key, campaign, begun, answered, lasts, said in calls
                if who and key == who and at and begun and dt.timedelta(0) <= at - begun <= dt.timedelta(seconds=min(lasts or 0, 10 ** 10) + 600)]
    found = dialing.notes_during_calls(labeled, spark.createDataFrame(calls, CALLS)).collect()
    assert rows_of(found) == rows_of(expected) and len(expected) > 500


def test_exporting_a_call_again_pairs_nothing_new(spark, scratch):
    t = TableFolder(spark, sf_dir("odd"))
    found = dialing.run_notes_during_calls(spark, sf_dir("odd")).collect()
    again = dialing.ivr_calls_dedup(t.ivr_calls.union(t.ivr_calls))
    twice = dialing.notes_during_calls(label_comments(t.collection_comments, **t.labels()), normalize_calls(again))
    assert rows_of(found) == rows_of(twice.collect())


# ---------------------------------------------------------------- answer rates
def likelihood(n, a):
    return sum(k * math.log(k / n) for k in (a, n - a) if k)


def test_runs_are_the_likeliest_of_all():
    pick = np.random.default_rng(4)
    for _ in range(80):
        days = int(pick.integers(1, 9))
        n = pick.integers(1, 40, days)
        a = (n * pick.choice([0, 0.2, 0.9, 1], days)).astype(int)
        options = []
        for k in range(days):
            for cuts in itertools.combinations(range(1, days), k):
                edges = [0, *cuts, days]
                total = sum(likelihood(n[x:y].sum(), a[x:y].sum()) - 3 for x, y in itertools.pairwise(edges))
                options.append((-round(total, 8), k, [0, *cuts]))
        assert dialing.steady_runs(n, a, 3.0) == min(options)[2]


def test_breaks_are_found_and_few_others(spark):
    """Made-up calls: one line fails for a week, one is steady, one has no name."""
    rows = []
    for day in range(40):
        for i in range(60):
            for line, rate in (("fails", 0 if 20 <= day < 27 else 0.4), ("steady ", 0.4), (None, 0.7)):
                rows.append(("North", line, dt.datetime(2025, 3, 1) + dt.timedelta(day), (i * 37 + day * 11) % 100 < 100 * rate))
    calls = spark.createDataFrame(rows, "circle string, operator string, start_ts timestamp_ntz, answered boolean")
    found = defaultdict(list)
    for r in dialing.answer_rate_breaks(calls).orderBy("first_day").collect():
        found[r["operator"]].append((r["first_day"] - dt.date(2025, 3, 1)).days)
        assert r["answer_rate"] == r["answered"] / r["attempts"]
    assert found == {"fails": [0, 20, 27], "steady": [0], None: [0]}
