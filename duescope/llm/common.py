"""Shared pieces of the corpus operators: folds, bounded samples, stored steps
and Arrow loops over texts.

Texts cross into Python as UTF-8 bytes. ``bytes.split`` without an argument
splits at exactly the six ASCII white-space characters ``[\\x20\\x09-\\x0D]`` and
``bytes.lower`` changes A-Z alone, which is what the operators define as words
and as lower case.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duescope.session import scratch_path

#: Rows that Python holds as objects at a time.
SLICE = 500
WHITE_SPACE = "[\\x20\\x09-\\x0D]"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Cuts the lineage in one pass over the plan, and survives lost executors.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents that no model learns from (and for
    rows without an id, which no label can reach)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` at most, the same ones in every run.

    A row is in by the hash of its key, so equal keys go together and nothing
    is sorted or gathered.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int((1 << 30) * rows / total))


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of a text column."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def map_batches(df: DataFrame, rows: Callable[[pa.RecordBatch], dict[str, list]], schema: str) -> DataFrame:
    """Run ``rows`` over the rows of ``df``, ``SLICE`` at a time; it returns the
    columns of ``schema`` for them."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                columns = rows(batch.slice(start, SLICE))
                yield pa.RecordBatch.from_arrays(
                    [x if isinstance(x, (pa.Array, pa.ChunkedArray)) else pa.array(x, TYPES[t])
                     for x, t in ((columns[n], t) for n, t in zip(names, types))], names)

    types = [part.split()[1] for part in schema.split(", ")]
    return df.mapInArrow(run, schema)


TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64(),
         "boolean": pa.bool_(), "binary": pa.binary(), "array<int>": pa.list_(pa.int32()),
         "array<long>": pa.list_(pa.int64()), "array<binary>": pa.list_(pa.binary())}
