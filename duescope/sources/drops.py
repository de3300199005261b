"""File drops: folders of CSV and Excel exports whose headers differ.

Reading a drop is three steps, none of which moves rows through the driver:

1. **List** the folder's regular, non-dot files, without recursing (file
   metadata only).
2. **Discover headers** in a Spark job: each task opens its files and reads
   only the header row, reporting unsupported and unreadable files.
3. **Scan** all CSV files at once with Spark's CSV reader and all workbooks in
   one decoding job. Cells are placed by position, as each file's header says,
   so the plan is the same for any number of files and layouts.

Files whose layout lacks the key column are rejected with a reason, one row
per rejected file, next to the rows of the accepted files.
"""

from __future__ import annotations

import csv
import io
import json
import os
import re
from collections import deque
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from duescope.operators.conform import (
    IVR_COLUMNS,
    PAYMENT_COLUMNS,
    find_key_header,
    payment_names,
    standard_names,
)
from duescope.sources.excel import WorkbookError, each_row

SUPPORTED = (".csv", ".xlsx")
ROWS_AT_ONCE = 10_000  # of a workbook, in a task's memory
READ_AT_ONCE = 1 << 20  # bytes of a file, as a request to remote storage takes long
REJECT_SCHEMA = "file_name string, reason string, headers array<string>"


@dataclass
class Drop:
    """Rows of the accepted files and one row per rejected file."""
    rows: DataFrame
    rejects: DataFrame


def _open(path: str) -> BinaryIO:
    """A file, open for reading at any place."""
    if "://" in path and not path.startswith("file:"):
        from pyarrow import fs
        filesystem, p = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
        return io.BufferedReader(filesystem.open_input_file(p), READ_AT_ONCE)
    local = path[5:] if path.startswith("file:") else path
    while local.startswith("//"):
        local = local[1:]
    return open(local, "rb", READ_AT_ONCE)


def _workbook_rows(path: str) -> Iterator[list[str | None]]:
    """The rows of a workbook, read from storage as they are taken."""
    with _open(path) as file:
        yield from each_row(file)


def list_drop(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(path, file name) of the regular, non-dot files directly in ``folder``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        raise FileNotFoundError(folder)
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith("."):
            out.append((st.getPath().toString(), name))
    return sorted(out, key=lambda x: x[1])


def _csv_header(data: bytes, whole: bool) -> list[str] | None:
    """The first record of a CSV file, or None if ``data``, a file's beginning
    unless ``whole``, may end within it. Only the header must be valid UTF-8."""
    records = csv.reader(io.StringIO(data.decode("utf-8-sig", errors="surrogateescape"), newline=""))
    row = next(records, None)
    if row is None:
        raise ValueError("empty file")
    if not whole and next(records, None) is None:
        return None
    "".join(row).encode("utf-8")  # fails on bytes that were no text
    return row


def _read_header(path: str, name: str) -> tuple[list[str] | None, str | None]:
    ext = os.path.splitext(name)[1].lower()
    if ext not in SUPPORTED or name.startswith("_"):  # Spark's scans pass over such names
        return None, "unsupported"
    try:
        if ext == ".csv":
            size = 1 << 16
            while True:
                with _open(path) as file:
                    data = file.read(size)
                head = _csv_header(data, whole=len(data) < size)
                if head is not None:
                    return head, None
                size *= 4
        rows = _workbook_rows(path)
        head = next(rows, None)
        deque(rows, maxlen=0)  # damage further down makes the file unreadable as well
        if head is None:
            return None, "unreadable"
        return [c if c is not None else "" for c in head], None
    except (WorkbookError, csv.Error, ValueError):  # bad content; a failed read fails the job
        return None, "unreadable"


def _a_task_each(spark: SparkSession, files: list[tuple], schema: str) -> DataFrame:
    """The listed files, each dealt to a task of its own: they differ in size, and a workbook cannot be split."""
    listed = spark.createDataFrame([(i, *file) for i, file in enumerate(files)], f"place int, {schema}")
    return listed.repartitionById(max(1, len(files)), "place")


def discover_headers(spark: SparkSession, files: list[tuple[str, str]]) -> list[tuple[str, str, list | None, str | None]]:
    """Header row of every file, read in parallel tasks. Returns (path, name,
    headers, reject reason) per file; only header text reaches the driver."""
    if not files:
        return []
    listing = _a_task_each(spark, files, "path string, name string")

    def headers(batches):
        for pdf in batches:
            out = []
            for path, name in zip(pdf["path"], pdf["name"]):
                h, reason = _read_header(path, name)
                out.append((path, name, json.dumps(h) if h is not None else None, reason))
            yield pd.DataFrame(out, columns=["path", "name", "headers", "reason"])

    rows = listing.mapInPandas(headers, "path string, name string, headers string, reason string").collect()
    return [(r["path"], r["name"], json.loads(r["headers"]) if r["headers"] else None, r["reason"]) for r in rows]


def _scan_csv(spark: SparkSession, places: dict[str, list[int]], width: int) -> DataFrame:
    """``file_name`` and ``cells`` of all rows of CSV files, in one scan. A file's
    ``places`` tell which of its cells belongs in each output column."""
    cells = [f"_c{i}" for i in range(width)]
    df = (spark.read.schema(StructType([StructField(c, StringType()) for c in cells]))
          .option("header", True).option("enforceSchema", True).option("multiLine", True)
          .option("escape", '"').option("quote", '"').option("mode", "PERMISSIVE")
          .csv(list(places)))
    by_file = spark.createDataFrame([(_name(p), at) for p, at in places.items()], "file_name string, at array<int>")
    # Spark gives the name as in an address; there a plus sign is itself, not a space
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    rows = df.select(F.array(*cells).alias("row"), name.alias("file_name"))
    return rows.join(by_file, "file_name").select(
        "file_name", F.transform("at", lambda i: F.get("row", i)).alias("cells"))


def _scan_xlsx(spark: SparkSession, places: dict[str, list[int]]) -> DataFrame:
    """The same for workbooks, decoded by tasks."""
    listing = _a_task_each(spark, list(places.items()), "path string, at array<int>")

    def decode(batches):
        for pdf in batches:
            for path, at in zip(pdf["path"], pdf["at"]):
                rows = islice(_workbook_rows(path), 1, None)
                while part := list(islice(rows, ROWS_AT_ONCE)):
                    cells = [[(r[i] or None) if 0 <= i < len(r) else None for i in at] for r in part]
                    yield pd.DataFrame({"file_name": [_name(path)] * len(cells), "cells": cells}, columns=["file_name", "cells"])

    return listing.mapInPandas(decode, "file_name string, cells array<string>")


def _name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def read_drop(spark: SparkSession, folder: str, conform: Callable[[list[str]], list[str]], key: str,
              columns: tuple[str, ...], require_any_key: bool = False, skip: Collection[str] = ()) -> Drop:
    """Read a drop folder into ``columns`` (text) plus ``file_name``.

    ``conform`` maps a file's headers to clean names; files whose clean names
    lack ``key`` are rejected. Unknown columns pass through after
    ``columns``; missing ones are null. Files named in ``skip`` are left out."""
    files = [(path, name) for path, name in list_drop(spark, folder) if name not in skip]
    rejects, accepted = [], {}
    for path, name, headers, reason in discover_headers(spark, files):
        names = conform(headers) if headers is not None else []
        if reason or key not in names:
            rejects.append((name, reason or "no_key", headers))
        else:
            accepted[path] = _dedupe(list(names))
    if require_any_key and not accepted and not skip:
        raise ValueError(f"no file in {folder} has a {key} column")
    wanted = [*columns, *sorted({n for names in accepted.values() for n in names if n not in columns})]
    places = {path: [names.index(c) if c in names else -1 for c in wanted] for path, names in accepted.items()}
    csvs = {path: at for path, at in places.items() if path.lower().endswith(".csv")}
    books = {path: at for path, at in places.items() if path not in csvs}
    found = spark.createDataFrame([], "file_name string, cells array<string>")
    if csvs:
        found = found.unionByName(_scan_csv(spark, csvs, max(len(accepted[path]) for path in csvs)))
    if books:
        found = found.unionByName(_scan_xlsx(spark, books))
    rows = found.select(*[F.col("cells")[i].alias(c) for i, c in enumerate(wanted)], "file_name")
    return Drop(rows, spark.createDataFrame(rejects, REJECT_SCHEMA))


def _dedupe(names: list[str]) -> list[str]:
    """Make repeated column names unique by suffixing later ones."""
    seen: dict[str, int] = {}
    out = []
    for n in names:
        k = n.lower()
        if k in seen:
            seen[k] += 1
            out.append(f"{n}__{seen[k]}")
        else:
            seen[k] = 0
            out.append(n)
    return out


def read_payment_drop(spark: SparkSession, folder: str, skip: Collection[str] = ()) -> Drop:
    """Payment export files with raw or clean headers, as the 13 clean columns."""
    return read_drop(spark, folder, payment_names, "customer_id", PAYMENT_COLUMNS, skip=skip)


def read_ivr_drop(spark: SparkSession, folder: str, skip: Collection[str] = ()) -> Drop:
    """Dialer export files as the 22 standard columns; fails when no file has
    a CustomerID column."""
    return read_drop(spark, folder, standard_names, "CustomerID", IVR_COLUMNS, require_any_key=True, skip=skip)


def read_allocation_workbooks(spark: SparkSession, folder: str) -> Drop:
    """Allocation workbooks, each with its own key header, as ``customer_id``
    text (raw cell text; normalize before use)."""
    def conform(headers: list[str]) -> list[str]:
        found = find_key_header(headers)
        return ["customer_id" if h == found and i == headers.index(found) else f"__col{i}"
                for i, h in enumerate(headers)]
    d = read_drop(spark, folder, conform, "customer_id", ("customer_id",))
    return Drop(d.rows.select("customer_id", "file_name"), d.rejects)
