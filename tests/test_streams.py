"""Streams that stop, start again and meet late rows."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from duescope.plans import activity
from duescope.plans.calls import IVR_DAILY_LONG_SQL
from tests.compare import assert_same, duck
from tests.conftest import sf_dir


def at(clock: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2025-03-05 {clock}")


def deliver(folder: str, name: str, *logins: tuple[int, str]) -> None:
    os.makedirs(folder, exist_ok=True)
    rows = [{"customer_id": c, "create_date": at(t), "source": "web", "app_type": "x"} for c, t in logins]
    pq.write_table(pa.Table.from_pylist(rows), f"{folder}/{name}.parquet")


def test_login_sessions_match_sql(spark):
    for folder in (sf_dir("sf0.01"), sf_dir("odd")):
        assert assert_same(activity.run_login_sessions(spark, folder), duck(folder), activity.LOGIN_SESSIONS_SQL) > 0
