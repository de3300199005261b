"""Documents that hold benchmark passages, whole or with their parts reordered.

Documents and benchmark items are compared by greedy string tiling. Windows of
``window`` words are hashed by Karp-Rabin; a join on the distinct hashes finds the
items that a document may hold. Shared windows in a row are a match. The longest
match is marked, then the longest of what is left, and so on, no word twice. A
document is contaminated if its tiles cover enough of the item's words, in
whatever order they come.

Each document travels as one row with the places of its shared windows, never as
pairs of places, so a text that repeats itself needs no more than any other.

A bit map of the benchmark's hashes, of fixed size, spares the join the windows
that occur in no item; what passes it by chance is dropped by the join.

Words are compared without ASCII punctuation and with A-Z in lower case.

Rows: null and empty texts hold nothing. An item with fewer words than a window
occurs in any text by chance, so only a document with the same words and no others
holds it. Items with equal texts are reported each; repeated documents and rows
without an id are reported by their id.
"""

from __future__ import annotations

import heapq
import string
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duescope.llm.common import as_bytes, map_batches, stored

LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
PUNCTUATION = string.punctuation.encode()
BASE = np.uint64(0x9E3779B97F4A7C15)
MAP_BITS = 22


def window_hashes(text: bytes | None, window: int) -> np.ndarray:
    """The hash of each run of ``window`` words, in order. Fewer words make one
    run, which equals no run of another length."""
    words = (text or b"").translate(LOWER, PUNCTUATION).split()
    if not words:
        return np.empty(0, np.int64)
    size = min(window, len(words))
    codes = np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))
    n = len(words) - size + 1
    total = np.full(n, window - size, np.uint64)
    for i in range(size):
        total = total * BASE + codes[i:i + n] + np.uint64(1)
    total ^= total >> np.uint64(29)
    return (total * BASE).view(np.int64)


def _slot(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.uint64) >> np.uint64(64 - MAP_BITS)


def matches(places: np.ndarray, hashes: np.ndarray, item: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(document position, item position, windows)`` of every longest run of
    windows that a document and an item share. ``hashes`` are those of the document
    at ``places``, ascending. Of equal runs that overlap in the document, only ones
    that don't are given."""
    at = defaultdict(list)
    for i, h in enumerate(item.tolist()):
        at[h].append(i)
    where = {h: np.array(i) for h, i in at.items()}
    length = np.zeros(len(item) + 1, np.int64)  # of the run that ends at each item position
    given: dict[tuple[int, int], int] = {}
    before = -2

    def ended(last: int, runs: np.ndarray) -> Iterator[tuple[int, int, int]]:
        for i in np.flatnonzero(runs).tolist():
            n = int(runs[i])
            first = last - n + 1
            if given.get((i, n), -1) < first:
                given[i, n] = last
                yield first, i - n + 1, n

    for place, h in zip(places.tolist(), hashes.tolist()):
        found = where.get(h)
        if found is None:
            continue
        if place != before + 1:
            yield from ended(before, length)
            length[:] = 0
        longer = np.zeros_like(length)
        longer[found] = length[found - 1] + 1  # the last entry is always 0, so position 0 begins a run
        length[found - 1] = 0
        if length.any():
            yield from ended(before, length)
        longer[-1] = 0
        length, before = longer, place
    yield from ended(before, length)


def tile(places: np.ndarray, hashes: np.ndarray, item: np.ndarray, window: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: tiles ``(document position, item position, words)``,
    longest first and, at equal length, first in the document. See ``matches``."""
    runs = [(-(n + window - 1), d, i) for d, i, n in matches(places, hashes, item)]
    heapq.heapify(runs)
    in_doc = bytearray(int(places[-1]) + window if len(places) else 0)
    in_item = bytearray(len(item) + window - 1)
    tiles = []
    while runs:
        n, d, i = heapq.heappop(runs)
        n = -n
        if 1 not in in_doc[d:d + n] and 1 not in in_item[i:i + n]:
            tiles.append((d, i, n))
            in_doc[d:d + n] = in_item[i:i + n] = b"\1" * n
            continue
        start = 0  # what earlier tiles have left of this match
        for k in range(n + 1):
            if k == n or in_doc[d + k] or in_item[i + k]:
                if k - start >= window:
                    heapq.heappush(runs, (start - k, d + start, i + start))
                start = k + 1
    return tiles


def benchmark_items(benchmark: DataFrame, window: int) -> DataFrame:
    """``(item_id, item, words, windows)`` for each item with a word: ``item`` tells
    texts apart, ``windows`` are the hashes in order."""
    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        texts = as_bytes(batch.column(1))
        return {"item_id": batch.column(0), "item": batch.column(2), "windows": [window_hashes(t, window) for t in texts],
                "words": [len((t or b"").translate(LOWER, PUNCTUATION).split()) for t in texts]}

    return map_batches(benchmark.select("item_id", "text", F.xxhash64("item_id", "text")).distinct(), rows,
                       "item_id long, item long, words int, windows array<long>").where("words > 0")


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 5, min_coverage: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, n_tiles, coverage, content)`` for each document and each
    item of whose words its tiles cover ``min_coverage`` or more. ``content`` is the
    hash of the document's text, which tells rows of one id, or of none, apart."""
    items = stored(benchmark_items(benchmark, window), "benchmark-items")
    seeds = items.select("item", "words", F.explode("windows").alias("hash")).groupBy("hash", "item", "words").agg(
        F.count("*").alias("times"))
    slots = seeds.select(F.shiftrightunsigned("hash", 64 - MAP_BITS).alias("slot")).distinct().toPandas()["slot"]
    known = np.zeros(1 << MAP_BITS, dtype=bool)
    known[slots.to_numpy(dtype=np.int64)] = True
    shared_map = docs.sparkSession.sparkContext.broadcast(np.packbits(known).tobytes())

    def hits(batch: pa.RecordBatch) -> dict[str, list]:
        known = np.unpackbits(np.frombuffer(shared_map.value, np.uint8)).view(bool)
        hashes = [window_hashes(t, window) for t in as_bytes(batch.column(1))]
        places = [np.flatnonzero(known[_slot(h)]) for h in hashes]
        return {"doc_id": batch.column(0), "content": batch.column(2), "places": [p.astype(np.int32) for p in places],
                "hashes": [h[p] for h, p in zip(hashes, places)]}

    def covered(batch: pa.RecordBatch) -> dict[str, list]:
        places, hashes, windows = ([x.values.to_numpy() for x in c] for c in batch.columns[4:])
        words = batch.column(3).to_pylist()
        tiles = [tile(p, h, i, min(window, n)) for p, h, i, n in zip(places, hashes, windows, words)]
        return {"doc_id": batch.column(0), "item_id": batch.column(2), "n_tiles": [len(t) for t in tiles],
                "coverage": [sum(n for _, _, n in t) / w for t, w in zip(tiles, words)], "content": batch.column(1)}

    in_docs = stored(map_batches(docs.select("doc_id", "text", F.xxhash64("text")), hits,
                                 "doc_id long, content long, places array<int>, hashes array<long>")
                     .where(F.size("places") > 0).dropDuplicates(["doc_id", "content"]), "benchmark-hits")
    # a tile of n words has n - window + 1 windows, a fifth of what it covers at the least for five words
    likely = (in_docs.select("doc_id", "content", F.explode(F.array_distinct("hashes")).alias("hash")).join(seeds, "hash")
              .groupBy(F.col("doc_id").alias("id"), F.col("content").alias("of"), "item")
              .agg(F.sum("times").alias("times"), F.first("words").alias("words"))
              .where(F.col("times") * window >= min_coverage * F.col("words")).select("id", "of", "item"))
    both = in_docs.join(likely, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("content") == F.col("of"))).join(items, "item")
    return (map_batches(both.select("doc_id", "content", "item_id", "words", "places", "hashes", "windows"), covered,
                        "doc_id long, item_id long, n_tiles int, coverage double, content long")
            .where(F.col("coverage") >= min_coverage))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 5, min_coverage: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    found = contaminated(docs, benchmark, window, min_coverage).select(
        F.col("doc_id").alias("leaked_id"), F.col("content").alias("leaked_content")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["leaked_id"])
                     & (F.xxhash64(docs["text"]) == found["leaked_content"]), "left_anti")
