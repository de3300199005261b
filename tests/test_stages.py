"""The staged daily job gives the same master as the one-plan master report."""

import os

from duescope.plans import activity, daily
from duescope.sources.stages import read_stage
from tests.compare import rows_of
from tests.conftest import sf_dir


def test_daily_job_matches_master(spark, scratch):
    folder = sf_dir("sf0.001")
    stages = os.path.join(scratch, "stages")
    staged = daily.run_daily_job(spark, folder, stages)
    direct = daily.run_master_report(spark, folder)
    assert staged.columns == direct.columns
    assert rows_of(staged.collect()) == rows_of(direct.collect())
    keys = [r[0] for r in staged.select("customer_id").collect()]
    assert len(keys) == len(set(keys)) == daily.run_allocation_extract(spark, folder).count()


def test_a_later_day_keeps_the_master_of_the_day_before(spark, scratch):
    folder = sf_dir("sf0.001")
    before = rows_of(daily.run_daily_job(spark, folder, scratch, "2025-03-19").collect())
    daily.run_daily_job(spark, folder, scratch, "2025-03-20")
    assert rows_of(read_stage(spark, daily.day_dir(scratch, "2025-03-19"), "master").collect()) == before
    stored = activity.run_master_change_log(spark, folder, "2025-03-20", scratch)
    assert rows_of(stored.collect()) == rows_of(activity.run_master_change_log(spark, folder, "2025-03-20").collect())
