"""Planted effects are recovered where a plain comparison misses them."""

import random

from duescope.plans import uplift
from tests.conftest import sf_dir

SCHEMA = "customer_id string, campaign string, label int, habit double, noise double"


def made_up(effect: float, n: int = 12_000) -> list[tuple]:
    """Made-up customers: good payers answer more often, so every campaign looks effective;
    only REMIND raises the chance of payment."""
    pick = random.Random(2)
    rows = []
    for i in range(n):
        habit = pick.random()
        answers = pick.random() < 0.1 + 0.6 * habit
        campaign = pick.choice(["REMIND", "SURVEY"]) if answers else None
        chance = 0.1 + 0.5 * habit + (effect if campaign == "REMIND" else 0)
        rows.append((str(i), campaign, int(pick.random() < chance), habit, pick.random()))
    return rows


def test_planted_effect_is_recovered(spark):
    found = {r["campaign"]: r for r in uplift.treatment_effects(spark.createDataFrame(made_up(0.12), SCHEMA), ["habit", "noise"]).collect()}
    assert abs(found["REMIND"]["uplift"] - 0.12) < 0.04 and abs(found["SURVEY"]["uplift"]) < 0.04
    assert found["SURVEY"]["plain_difference"] > 0.06  # what a plain comparison would credit it with
    for r in found.values():
        assert 0.005 < r["std_error"] < 0.03 and abs(r["paid_share"] - r["expected_share"] - r["uplift"]) < 1e-9


def test_what_cannot_be_compared_has_no_estimate(spark):
    rows = [r for r in made_up(0.1, 300) if r[1]]
    assert {(r["campaign"], r["uplift"]) for r in uplift.treatment_effects(spark.createDataFrame(rows, SCHEMA), ["habit"]).collect()} == {
        ("REMIND", None), ("SURVEY", None)}
    assert uplift.treatment_effects(spark.createDataFrame([], SCHEMA), ["habit"]).collect() == []


def test_uplift_of_the_campaigns(spark):
    rows = uplift.run_campaign_uplift(spark, sf_dir("sf0.01")).collect()
    assert len(rows) > 2 and all(-1 <= r["uplift"] <= 1 and 0 <= r["paid_share"] <= 1 for r in rows)
