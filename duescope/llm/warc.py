"""Web archives: pages written as WARC files, and read back.

Records are sorted by page and cut into shards of about equal size, whatever the
page numbers are; each shard is one or more files, a new one begun where the
compressed size would pass the limit. Every record's
headers and digests are made anew from its payload. The same pages give the
same files, byte for byte, in every run and every attempt of a task.

A file is written under a temporary name and renamed when complete. The
manifest, a table that Spark commits after all tasks, lists the files that
count; readers follow it, so what a lost executor leaves behind is never read.

Of pages with equal payloads of ``REVISIT_BYTES`` or more the first is a
``response``, the others are ``revisit`` records that name it.

Rows: a null page is an empty payload. A null address leaves its header out. A
row without ``page_id`` is always written in full and read back without one. Of
repeated rows all but the first revisit their own page. Extra columns are not
read. An empty table gives a manifest without files.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from gzip import GzipFile
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duescope.llm.common import TYPES, stored

REVISIT_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _whole_address(spark: SparkSession, folder: str) -> str:
    """``folder`` with its scheme, as Spark reads it: a plain path may lie in HDFS."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder that all executors share."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", re.sub("^file:/+", "file:///", folder)))


def _record(kind: str, name: str, date: str, block: bytes, more: list[tuple[str, str]]) -> bytes:
    """One record, compressed by itself so that it can be read from its offset."""
    head = [("WARC-Type", kind), ("WARC-Record-ID", f"<{name}>"), ("WARC-Date", date), *more,
            ("WARC-Block-Digest", f"sha256:{sha256(block).hexdigest()}"), ("Content-Length", str(len(block)))]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(text.encode() + block + b"\r\n\r\n") + packer.flush()


def page_record(page_id: int | None, copy: int, url: str | None, payload: bytes, refers_to: int | None,
                date: str) -> bytes:
    """The record of a page: its payload, or a reference to an equal one."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n")
    more = [("WARC-Payload-Digest", f"sha256:{sha256(payload).hexdigest()}"),
            ("Content-Type", "application/http; msgtype=response")]
    if url is not None:
        safe = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
        more.insert(0, ("WARC-Target-URI", safe))
    if refers_to is not None:
        more += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}:0>")]
    name = f"urn:page:{'' if page_id is None else page_id}:{copy}"
    return _record("response" if refers_to is None else "revisit", name, date,
                   http.encode() + (payload if refers_to is None else b""), more)


class _Shard:
    """The open file of a shard, begun anew where it would grow too large."""

    def __init__(self, folder: str, number: int, limit: int, date: str):
        self.store, self.path = _store(folder)
        self.number, self.limit, self.date, self.count = number, limit, date, 0
        self.done: list[dict] = []
        self.out = None

    def add(self, record: bytes) -> None:
        if self.out and self.size + len(record) > self.limit:
            self.close()
        if not self.out:
            self.name = f"pages-{self.number:06d}-{self.count:04d}.warc.gz"
            self.part = f"{self.path}/.{self.name}.{uuid.uuid4().hex}"
            self.out, self.size, self.records, self.hash = self.store.open_output_stream(
                self.part, compression=None), 0, 0, sha256()
            self._write(_record("warcinfo", f"urn:file:{self.name}", self.date, b"format: WARC File Format 1.1\r\n",
                                [("WARC-Filename", self.name), ("Content-Type", "application/warc-fields")]))
        self._write(record)
        self.records += 1

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.hash.update(data)
        self.size += len(data)

    def close(self) -> None:
        if self.out:
            self.out.close()
            self.store.move(self.part, f"{self.path}/{self.name}")
            self.done.append({"file": self.name, "records": self.records, "bytes": self.size,
                              "sha256": self.hash.hexdigest()})
            self.out, self.count = None, self.count + 1


def shard_edges(known: DataFrame, shard_bytes: int) -> list[int]:
    """The first page number of each shard: a new one begins with every ``shard_bytes`` of
    payloads in the order of the pages. The edges don't depend on how Spark cuts that order."""
    size = known.where("page_id is not null").groupBy("page_id").agg(F.sum("bytes").alias("bytes"))
    in_order = stored(size.repartitionByRange("page_id").withColumn("part", F.spark_partition_id()), "page-sizes")
    before, total = {}, 0
    for part, size_of_part in in_order.groupBy("part").agg(F.sum("bytes")).orderBy("part").collect():  # one row a task
        before[part], total = total, total + size_of_part
    if not before:
        return [0]
    offset = F.element_at(F.create_map(*[F.lit(x) for item in before.items() for x in item]), F.col("part"))
    running = F.sum("bytes").over(Window.partitionBy("part").orderBy("page_id")) - F.col("bytes")
    shard = F.floor((offset + running) / shard_bytes)
    return [r[0] for r in in_order.select(shard.alias("shard"), "page_id").groupBy("shard").agg(F.min("page_id").alias("first"))
            .select("first").orderBy("first").collect()]  # one number a shard


def write_warc(pages: DataFrame, folder: str, file_bytes: int = 1 << 30, shard_bytes: int = 64 << 20,
               date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` to WARC files in ``folder``, a new
    one on storage that all executors share, and return the manifest.

    ``file_bytes`` bounds a file's compressed size, ``shard_bytes`` is about
    what one task writes, and ``date`` stands in all records.
    """
    folder = _whole_address(pages.sparkSession, folder)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    known = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.length(payload).alias("bytes"))
    firsts = (known.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"))
    copies = known.join(firsts, "digest").where("page_id >= refers_to").select("page_id", "digest", "refers_to").distinct()
    edges = np.array(shard_edges(known, shard_bytes))
    shard = F.pandas_udf(lambda ids: pd.Series(np.maximum(np.searchsorted(edges, ids, side="right") - 1, 0)), "long")(
        F.coalesce("page_id", F.lit(int(edges[0]))))
    # Which pages are copies travels in rows of their own, sorted to just before
    # the pages: joining it to the pages would move all payloads once more.
    rows = pages.select("page_id", F.sha2(payload, 256).alias("digest"), "url", payload.alias("payload"),
                        F.lit(None).cast("long").alias("refers_to")).unionByName(copies, allowMissingColumns=True)
    dealt = (rows.select(shard.alias("shard"), "page_id", "digest", F.col("payload").isNotNull().alias("is_page"),
                         "url", "payload", "refers_to")
             .repartitionById(len(edges), F.col("shard").cast("int"))
             .sortWithinPartitions("shard", "page_id", "digest", "is_page", "url"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, page, copy, first = None, None, 0, None
        done: list[dict] = []
        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                for row in batch.slice(start, 100).to_pylist():
                    if out is None or out.number != row["shard"]:
                        if out:
                            out.close()
                        out, page = _Shard(folder, row["shard"], file_bytes, date), None
                        done.append(out.done)
                    if not row["is_page"]:
                        first = (row["page_id"], row["digest"], row["refers_to"])
                        continue
                    copy = copy + 1 if page == (row["page_id"],) else 0
                    repeated = page == (row["page_id"],) and digest == row["digest"]
                    page, digest = (row["page_id"],), row["digest"]
                    refers_to = first[2] if first and first[:2] == (row["page_id"], digest) else None
                    if refers_to == row["page_id"] and not repeated:
                        refers_to = None  # the first of its kind
                    out.add(page_record(row["page_id"], copy, row["url"], row["payload"], refers_to, date))
        if out:
            out.close()
        files = [f for part in done for f in part]
        yield pa.RecordBatch.from_pylist(files, pa.schema([("file", pa.string()), ("records", pa.int64()),
                                                           ("bytes", pa.int64()), ("sha256", pa.string())]))

    store, path = _store(folder)
    store.create_dir(path, recursive=True)
    dealt.mapInArrow(run, "file string, records long, bytes long, sha256 string").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an unpacked archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        head = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            key, _, value = line.decode("utf-8", "replace").partition(":")
            head[key.strip()] = value.strip()
        block = stream.read(int(head["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("a WARC record ends early")
        yield head, block


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The page records of the archives in the manifest of ``folder``:
    ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and, if asked for, ``payload`` (null for revisits).

    The payload of each response is hashed again; a damaged one fails the job.
    """
    schema = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string, payload binary")

    def page(head: dict[str, str], block: bytes) -> dict:
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = head["WARC-Payload-Digest"].partition(":")[2]
        whole = head["WARC-Type"] == "response"
        if whole and sha256(payload).hexdigest() != digest:
            raise ValueError(f"the payload of {head['WARC-Record-ID']} is damaged")
        number = head["WARC-Record-ID"].split(":")[2]
        return {"page_id": int(number) if number else None, "url": head.get("WARC-Target-URI"),
                "record_type": head["WARC-Type"],
                "refers_to": None if whole else int(head["WARC-Refers-To"].split(":")[2]),
                "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
                "payload": payload if whole and with_payload else None}

    folder = _whole_address(spark, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        fields = pa.schema([(n, TYPES[t]) for n, t in (part.split() for part in schema.split(", "))])
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None, buffer_size=1 << 20) as file:
                    found: list[dict] = []
                    for head, block in records(GzipFile(fileobj=file)):
                        if head["WARC-Type"] != "warcinfo":
                            found.append(page(head, block))
                        if len(found) == 100:
                            yield pa.RecordBatch.from_pylist(found, fields)
                            found = []
                    yield pa.RecordBatch.from_pylist(found, fields)

    manifest = spark.read.parquet(f"{folder}/manifest").select("file")
    read = manifest.repartition(max(manifest.count(), 1), "file").mapInArrow(run, schema)
    return read if with_payload else read.drop("payload")
