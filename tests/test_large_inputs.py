"""Jobs read and write their rows in parts, so that a task's memory doesn't grow with its files."""

import datetime as dt
import io
import os
import tracemalloc

import pytest
from pyspark.sql import functions as F
from duescope.plans import activity, calls, payments
from duescope.sources.drops import _a_task_each
from duescope.sources.excel import WorkbookError, each_row, save_workbook, write_workbook
from duescope.sources.increments import add_rows, applied_names, stored_rows


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_workbook_is_written_and_read_row_by_row():
    def peak(rows: int) -> int:
        tracemalloc.start()
        file = io.BytesIO()
        save_workbook(file, ["customer_id"] * 10, (["7"] * 10 for _ in range(rows)))
        assert sum(row[9] == "7" for row in each_row(file.getvalue())) == rows
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most - 2 * len(file.getvalue())

    peak(10)
    assert peak(8_000) < 2 * peak(1_000)


def test_a_workbook_is_read_from_its_file_as_rows_are_taken(tmp_path):
    path = tmp_path / "book.xlsx"
    with open(path, "wb") as file:
        save_workbook(file, ["customer_id"], ([os.urandom(500).hex()] for _ in range(4_000)))
    tracemalloc.start()
    with open(path, "rb") as file:
        assert sum(1 for _ in each_row(file)) == 4_001
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < path.stat().st_size / 2


def test_a_workbook_without_its_beginning_is_unreadable(tmp_path):
    path = tmp_path / "book.xlsx"
    path.write_bytes(write_workbook(["customer_id"], [["7"]])[100:])  # damage made up for the test
    with open(path, "rb") as file, pytest.raises(WorkbookError):
        list(each_row(file))


def test_attempts_before_the_first_answer_take_one_look_at_the_calls(spark):
    def at(day: int, hour: int) -> dt.datetime:
        return dt.datetime(2025, 3, day, hour)

    rows = spark.createDataFrame([("a", at(1, 9), False), ("a", at(2, 8), False), ("a", at(2, 9), True), ("a", at(2, 9), False), ("a", at(3, 9), True),
                                  ("b", at(1, 9), False), ("b", at(1, 9), None)], "customer_id string, start_ts timestamp_ntz, answered boolean")
    found = calls.ivr_attempts_to_first_answer(rows)
    assert plan_of(found).count("Scan") == 1
    assert {r["customer_id"]: (r["attempts_before_answer"], r["attempts"]) for r in found.collect()} == {"a": (2, 5), "b": (2, 2)}


def test_verdicts_are_stored_without_a_sort(spark, scratch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    with payments.both_files_open(spark):
        assert spark.conf.get(setting) == "2"
    assert spark.conf.get(setting) == before
    rows = spark.range(100).select("id", F.when(F.col("id") % 2 == 0, "even").alias("reason"))
    assert payments.store_verdicts(rows, f"{scratch}/checked").count() == 50


def test_timeline_is_computed_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def look(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(1_000).select(F.col("id").cast("string").alias("customer_id"), F.lit(dt.datetime(2025, 3, 1)).cast("timestamp_ntz").alias("event_ts"),
                                     F.lit("call").alias("channel"), F.lit("x").alias("detail"))
    activity.write_timeline(rows.mapInArrow(look, rows.schema), f"{scratch}/timeline", buckets=4)
    assert seen.value == 1_000 and activity.read_customer_timeline(spark, f"{scratch}/timeline", "7", buckets=4).count() == 1


def test_new_exports_are_read_once(spark, scratch):
    seen = spark.sparkContext.accumulator(0)

    def look(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(100).select("id", F.when(F.col("id") % 4 > 0, F.concat(F.lit("f"), F.col("id") % 4)).alias("file_name"))
    add_rows(rows.mapInArrow(look, rows.schema), scratch)
    assert seen.value == 100 and applied_names(spark, scratch) == {None, "f1", "f2", "f3"}
    add_rows(rows.where("false"), scratch)
    assert stored_rows(spark, scratch, rows.schema).count() == 100


def test_each_listed_file_has_its_own_task(spark):
    dealt = _a_task_each(spark, [(f"{i}.xlsx",) for i in range(40)], "path string")
    assert dealt.groupBy(F.spark_partition_id()).count().where("count = 1").count() == 40
