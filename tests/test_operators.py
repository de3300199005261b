"""Unit checks of the column functions and operators on small built rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from duescope.functions.dates import month_gap, parse_timestamp, recency_bucket
from duescope.functions.keys import normalize_key
from duescope.functions.labels import priority_rank
from duescope.functions.text import parse_amount
from duescope.plans.notes import absorption_probabilities
from duescope.sources.drops import read_ivr_drop, read_payment_drop
from duescope.sources.excel import read_rows, write_workbook


def test_normalize_key(spark):
    cases = [(" 2 ", "2"), ("7.0", "7"), ("007", "007"), ("\t12\t", "12"), (" 9", "9"), ("", None),
             ("   ", None), (None, None), ("1000000123.00", "1000000123"), ("A12.0x", "A12.0x"), ("1.5", "1.5")]
    df = spark.createDataFrame([(a,) for a, _ in cases], "k string")
    got = [r[0] for r in df.select(normalize_key("k")).collect()]
    assert got == [b for _, b in cases]
    # normalizing twice changes nothing
    again = [r[0] for r in df.select(normalize_key(normalize_key("k"))).collect()]
    assert again == got


def test_parse_timestamp(spark):
    cases = [("2025-03-05", dt.datetime(2025, 3, 5)), ("2025-03-05 09:01:09", dt.datetime(2025, 3, 5, 9, 1, 9)),
             ("3/5/2025", dt.datetime(2025, 3, 5)), ("3/5/2025 9:01", dt.datetime(2025, 3, 5, 9, 1)),
             ("12/31/2024 23:59:58", dt.datetime(2024, 12, 31, 23, 59, 58)), (" 3/5/2025 ", dt.datetime(2025, 3, 5)),
             ("2/30/2025", None), ("2025-02-30", None), ("00-00-0000", None), ("", None), (None, None),
             ("2024-02-29", dt.datetime(2024, 2, 29)), ("13/5/2025", None), ("2025-3-5", None)]
    df = spark.createDataFrame([(a,) for a, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_timestamp("s")).collect()]
    assert got == [b for _, b in cases]


def test_amount_and_rank(spark):
    df = spark.createDataFrame([("1500",), ("1465.9",), ("1,250.00",), ("NA",), ("-5",), ("",), (" 12.34 ",)], "a string")
    got = [r[0] for r in df.select(parse_amount("a")).collect()]
    assert [None if g is None else str(g) for g in got] == ["1500.00", "1465.90", None, None, "-5.00", None, "12.34"]
    lab = spark.createDataFrame([("Paid",), ("ptp",), ("Paid ",), (None,), ("Not Contactable",)], "c string")
    assert [r[0] for r in lab.select(priority_rank("c")).collect()] == [0, 20, 20, 20, 19]


def test_month_gap_buckets(spark):
    pairs = [("2025-01-31", "2025-03-01", 2, "1-3 months"), ("2025-03-20", "2025-03-01", 0, "<=1 month"),
             ("2024-03-20", "2025-03-20", 12, "6-12 months"), ("2024-02-01", "2025-03-20", 13, ">12 months"),
             ("2025-07-01", "2025-03-20", 4, "3-6 months")]
    df = spark.createDataFrame([(a, b) for a, b, _, _ in pairs], "a string, b string").select(
        F.to_date("a").alias("a"), F.to_date("b").alias("b"))
    rows = df.select(month_gap("a", "b").alias("g"), recency_bucket(month_gap("a", "b")).alias("k")).collect()
    assert [(r["g"], r["k"]) for r in rows] == [(g, k) for _, _, g, k in pairs]


def test_workbook_round_trip():
    header = ["customer_id", "note"]
    rows = [["1000000123", "a, \"quoted\"\nline"], [None, "x"], ["7.5", None]]
    data = write_workbook(header, rows, numeric_columns={0})
    back = read_rows(data)
    assert back[0] == header
    assert [(r + [None, None])[:2] for r in back[1:]] == rows


def test_drop_ingest_rejects(spark, scratch):
    folder = os.path.join(scratch, "drop")
    os.makedirs(os.path.join(folder, "sub"))
    # made-up payment rows for the test
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write('Customer_ID,AMT_PAYMENT,DATE(op.create_date),remarks\n" 7 ",1500,3/5/2025,"late, paid\nin cash"\n')
    with open(os.path.join(folder, "b.xlsx"), "wb") as f:
        f.write(write_workbook(["amt_payment", "customer_id", "create_date"], [["10", "8", "2025-03-01"]], {1}))
    with open(os.path.join(folder, ".hidden.csv"), "w") as f:
        f.write("customer_id\n1\n")
    with open(os.path.join(folder, "sub", "c.csv"), "w") as f:
        f.write("customer_id\n1\n")
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("x")
    with open(os.path.join(folder, "bad.xlsx"), "wb") as f:
        f.write(b"not a zip")
    with open(os.path.join(folder, "nokey.csv"), "w") as f:
        f.write("amt_payment\n5\n")
    d = read_payment_drop(spark, folder)
    rows = sorted((r["customer_id"], r["amt_payment"], r["create_date"], r["remarks"], r["file_name"])
                  for r in d.rows.collect())
    assert rows == [(" 7 ", "1500", "3/5/2025", "late, paid\nin cash", "a.csv"), ("8", "10", "2025-03-01", None, "b.xlsx")]
    rej = {r["file_name"]: r["reason"] for r in d.rejects.collect()}
    assert rej == {"notes.txt": "unsupported", "bad.xlsx": "unreadable", "nokey.csv": "no_key"}
    with pytest.raises(ValueError):
        read_ivr_drop(spark, folder)


def test_absorption_probabilities():
    counts = {("A", "Paid"): 1, ("A", "B"): 1, ("B", "A"): 1, ("B", "C"): 1, ("C", "C"): 2, ("Paid", "A"): 3}
    p = absorption_probabilities(["A", "B", "C", "Paid"], counts)
    # A = 1/2 + B/2, B = A/2 + 0 (C never reaches Paid) -> A = 2/3, B = 1/3
    assert p["Paid"] == 1.0 and p["C"] == 0.0
    assert abs(p["A"] - 2 / 3) < 1e-9 and abs(p["B"] - 1 / 3) < 1e-9
