"""Lines that several documents share are kept in one of them.

Every line is filed under the hash of its normalised form, the distinct
documents of each hash are counted, and a line found in enough documents stays
only in the one with the smallest id. The rest of each text is put together
again by line position.

A line's key is the line without ASCII white space at its ends and with A-Z
lower-cased; keys under ten code points are never dropped.

Rows: a null or empty text is one empty line. Rows with the same ``doc_id`` are
one document. Rows without ``doc_id`` own no line and lose none.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duescope.llm.common import as_bytes, map_batches, stored

MIN_CHARS = 10


def _code_points(line: bytes) -> int:
    return len(line) if line.isascii() else len(line.decode("utf-8", "replace"))


def hashed_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, content, position, hi, lo)``: the 128-bit hash of each line
    that is long enough. ``content`` tells apart texts that share an id."""

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {k: [] for k in ("doc_id", "content", "position", "hi", "lo")}
        for doc_id, text, content in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)),
                                         batch.column(2).to_pylist()):
            for position, line in enumerate(text.split(b"\n")):
                key = line.strip().lower()
                if len(key) >= MIN_CHARS and _code_points(key) >= MIN_CHARS:
                    digest = xxhash.xxh3_128_intdigest(key)
                    out["doc_id"].append(doc_id)
                    out["content"].append(content)
                    out["position"].append(position)
                    out["hi"].append((digest >> 64) - (1 << 63))
                    out["lo"].append((digest & ((1 << 64) - 1)) - (1 << 63))
        return out

    owned = docs.where("doc_id is not null and text is not null")
    return map_batches(owned.select("doc_id", "text", F.xxhash64("text")), rows,
                       "doc_id long, content long, position int, hi long, lo long")


def dropped_positions(docs: DataFrame, min_docs: int = 2) -> DataFrame:
    """``(doc_id, content, dropped)``: the line positions each text loses."""
    lines = stored(hashed_lines(docs), "lines")
    by_hash = lines.groupBy("hi", "lo")
    if min_docs == 2:  # two documents: the least id differs from the greatest
        shared = by_hash.agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("other")).where("keeper < other")
    else:
        shared = (lines.select("hi", "lo", "doc_id").distinct().groupBy("hi", "lo")
                  .agg(F.min("doc_id").alias("keeper"), F.count("*").alias("n")).where(F.col("n") >= min_docs))
    lost = lines.join(shared.select("hi", "lo", "keeper"), ["hi", "lo"]).where("doc_id <> keeper")
    return lost.groupBy("doc_id", "content").agg(F.collect_set("position").alias("dropped"))


def _without(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    def kept(text: str | None, positions) -> str | None:
        if text is None:
            return None
        gone = set(positions)
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([kept(t, p) for t, p in zip(texts, dropped)], dtype=object)


def without_shared_lines(docs: DataFrame, min_docs: int = 2) -> DataFrame:
    """``row`` (a struct of all columns of ``docs``), ``kept_text``, ``n_lines``
    before and ``n_dropped``, for every row of ``docs``."""
    lost = dropped_positions(docs, min_docs).toDF("lost_id", "lost_content", "dropped")
    joined = docs.select(F.struct("*").alias("row")).join(
        lost, (F.col("row.doc_id") == F.col("lost_id")) & (F.xxhash64("row.text") == F.col("lost_content")), "left")
    text = F.coalesce("row.text", F.lit(""))
    # only texts that lose lines cross into Python
    shortened = F.pandas_udf(_without, "string")(F.when(F.col("dropped").isNotNull(), text), F.col("dropped"))
    return joined.select("row", F.coalesce(shortened, text).alias("kept_text"),
                         F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
                         F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def with_shared_lines_removed(docs: DataFrame, min_docs: int = 2) -> DataFrame:
    """``docs`` with the shared lines taken out of ``text`` and ``n_chars``, where
    there is one, counted anew. Texts that lose nothing stay as they are."""
    found = without_shared_lines(docs, min_docs)
    text = F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(F.col("row.text"))
    changed = {"text": text, "n_chars": F.when(F.col("n_dropped") > 0, F.length("kept_text")).otherwise(
        F.col("row.n_chars")) if "n_chars" in docs.columns else None}
    return found.select(*[(changed.get(c) if changed.get(c) is not None else F.col("row")[c]).cast(t).alias(c)
                          for c, t in docs.dtypes])
