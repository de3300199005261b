"""File drops with awkward content, and results that rows beside nulls, copies
or missing campaigns could bend."""

import datetime as dt
import io
import re
import zipfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from duescope.functions.dates import parse_timestamp
from duescope.plans import calls
from duescope.plans.normalize import normalize_calls
from duescope.sources.drops import read_drop, read_payment_drop
from duescope.sources.excel import _date_text, read_rows, write_workbook
from duescope.sources.tables import TableFolder
from tests.conftest import sf_dir


def test_csv_with_a_wide_character_anywhere(spark, scratch):
    for shift in range(3):  # one of them lies across the end of the first 64 KiB
        body = "customer_id,remarks\n" + "1," + "x" * (65_500 + shift) + " " * 40 + "\n2,b\n"
        with open(f"{scratch}/a{shift}.csv", "w", encoding="utf-8") as file:
            file.write(body)
    drop = read_payment_drop(spark, scratch)
    assert drop.rejects.collect() == [] and drop.rows.count() == 6


def test_every_file_gives_rows_or_a_reason(spark, scratch):
    book = bytearray(write_workbook(["customer_id"], [["1"]] * 500))
    with zipfile.ZipFile(io.BytesIO(bytes(book))) as z:
        at = z.getinfo("xl/worksheets/sheet1.xml").header_offset + 80
    book[at:at + 60] = b"\xff" * 60  # deliberately damaged for the test
    for name, data in {"_hidden.csv": b"customer_id\n1\n", "bad.xlsx": bytes(book), "latin.csv": b"customer_id,\xe9\n1,2\n",
                       "good.csv": b"customer_id\n1\n"}.items():
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(data)
    drop = read_drop(spark, scratch, list, "customer_id", ("customer_id",))
    assert [r["file_name"] for r in drop.rows.collect()] == ["good.csv"]
    assert {r["file_name"]: r["reason"] for r in drop.rejects.collect()} == {
        "_hidden.csv": "unsupported", "bad.xlsx": "unreadable", "latin.csv": "unreadable"}


def test_date_cells_are_dates():
    styles = ('<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><numFmts>'
              '<numFmt numFmtId="170" formatCode="yyyy\\-mm\\-dd"/><numFmt numFmtId="171" formatCode="0.0 &quot;days&quot;"/>'
              '</numFmts><cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs></styleSheet>')
    plain = zipfile.ZipFile(io.BytesIO(write_workbook(["a"], [["45721", "45721.5", "45721", "45721"]], {0, 1, 2, 3})))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name in plain.namelist():
            text = plain.read(name).decode()
            for i, cell in enumerate(("A2", "B2", "C2", "D2")):
                text = text.replace(f'<c r="{cell}">', f'<c r="{cell}" s="{(1, 2, 0, 3)[i]}">')
            z.writestr(name, text)
        z.writestr("xl/styles.xml", styles)
    assert read_rows(out.getvalue())[1] == ["2025-03-05", "2025-03-05 12:00:00", "45721", "45721"]


@pytest.mark.parametrize("text, valid", [("2025-03-05 09:01:59", True), ("2025-03-05 09:01:60", False), ("3/5/2025 9:01:60", False)])
def test_seconds_end_at_59(spark, text, valid):
    assert (spark.range(1).select(parse_timestamp(F.lit(text))).first()[0] is not None) == valid


@pytest.mark.parametrize("cell, text", [("5000000", "5000000"), ("-9e99", "-9e99"), ("nan", "nan"), ("soon", "soon")])
def test_a_date_cell_that_is_no_date_stays_text(cell, text):
    assert _date_text(cell, dt.datetime(1899, 12, 30)) == text


def test_a_damaged_workbook_is_rejected_alone(spark, tmp_path):
    """The made-up second workbook points at a shared text that it doesn't have."""
    good = write_workbook(["customer_id", "amt_payment", "create_date"], [["7", "5", "2025-03-01"]])
    (tmp_path / "a.xlsx").write_bytes(good)
    out = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(good)) as plain, zipfile.ZipFile(out, "w") as z:
        for name in plain.namelist():
            text = plain.read(name).decode()
            z.writestr(name, re.sub(r'<c r="A2".*?</c>', '<c r="A2" t="s"><v>99999</v></c>', text))
    (tmp_path / "b.xlsx").write_bytes(out.getvalue())
    found = read_payment_drop(spark, str(tmp_path))
    assert [r["customer_id"] for r in found.rows.collect()] == ["7"]
    assert [(r["file_name"], r["reason"]) for r in found.rejects.collect()] == [("b.xlsx", "unreadable")]


def test_distinct_callers_are_exact_in_small_groups(spark):
    table = normalize_calls(TableFolder(spark, sf_dir("odd")).ivr_calls).where("start_ts is not null").cache()
    exact = {(r[0], r[1]): r[2] for r in table.groupBy("campaign", "call_day").agg(F.count_distinct("customer_id")).collect()}
    for r in calls.approx_distinct_callers(table).collect():
        assert abs(r["customers_est"] - exact[r["campaign"], r["call_day"]]) <= 0.05 * exact[r["campaign"], r["call_day"]]


def test_equal_calls_are_drawn_apart(spark):
    start = dt.datetime(2025, 3, 5, 9)
    one = [(f"c{g}", dt.date(2025, 3, 5), m, "1", start, 5, "v", True) for g in range(3000) for m in (1, 1, 2)]
    table = spark.createDataFrame(one, "campaign string, call_day date, customer_id int, mobile string, "
                                       "start_ts timestamp_ntz, bill_seconds int, voice_file string, answered boolean")
    picked = Counter(r["customer_id"] for r in calls.call_audit_sample(table, k=1).collect())
    assert sum(picked.values()) == 3000 and 900 < picked[2] < 1100
