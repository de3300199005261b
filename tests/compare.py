"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import re

import duckdb

TABLES = ("allocation_rows", "collection_view", "device_logins", "tickets", "collection_comments",
          "comment_types", "collection_status", "disposition_header", "disposition", "sub_disposition",
          "payment_rows", "ivr_calls")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return f"{v:.2f}"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=lambda r: repr(r))


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None) -> int:
    cols = columns or spark_df.columns
    got = rows_of([tuple(r[c] for c in cols) for r in spark_df.collect()])
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    exp_raw = res.fetchall()
    idx = [names.index(c) for c in cols]
    exp = rows_of([tuple(r[i] for i in idx) for r in exp_raw])
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    diffs = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not diffs, f"{len(diffs)} differing rows, e.g. {diffs[:3]}"
    return len(got)


def quote_cols(names):
    return [n if re.match(r"^[A-Za-z_][A-Za-z0-9_]*$", n) else f'"{n}"' for n in names]
