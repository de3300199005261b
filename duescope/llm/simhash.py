"""SimHash near-duplicates: fingerprints over word shingles, linked where few
bits differ.

Two fingerprints of 64 bits that differ in at most ``d`` bits, cut into ``d + 3``
blocks, agree on at least three whole blocks. So every distinct fingerprint is filed once
under each choice of three blocks (about 32 bits for d = 3), only fingerprints
of one file are compared, and the Hamming distance decides. A file reports a
spanning forest of its links instead of all its pairs: groups of thousands of
near copies stay linear in size, and no link between groups is lost.

Rows: a text without words (null, empty) has fingerprint zero and is linked
like any other. Repeated rows get equal results. A row without ``doc_id`` is
fingerprinted and gets the component of its group, null if no member has an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duescope.llm.common import as_bytes, map_batches, stored
from duescope.operators.graph import connected_components

SEED = 42
#: Fingerprints that one task compares with each other. Fuller files are dealt
#: into tiles, and every pair of tiles is compared, so that none is too large.
TILE = 20_000


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The SimHash of a text: bit i is set if it is set in over half the hashes
    of its word shingles, repeats included."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) > shingle:
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    else:
        parts = [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(p, SEED) for p in parts], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, bits)``: the fingerprint of each text as a signed long."""
    return map_batches(
        docs.select("doc_id", "text"),
        lambda b: {"doc_id": b.column(0), "bits": [fingerprint(t, shingle) for t in as_bytes(b.column(1))]},
        "doc_id long, bits long")


def block_masks(distance: int) -> list[int]:
    """Bit masks of three out of ``distance + 3`` blocks of a fingerprint."""
    edges = [round(64 * i / (distance + 3)) for i in range(distance + 4)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(blocks, 3)]


def forest(bits: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what is connected at ``distance`` bits, one fewer
    than each component has members."""
    links, left = [], bits.astype(np.uint64)
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= distance
            if near.any():
                found, left = left[near], left[~near]
                links += [(int(at), int(x)) for x in found]
                reached.extend(found)
    return links


def _links_of_files(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by file; a file may span batches."""
        rest = [np.empty(0, np.int64)] * 4
        for batch in batches:
            new = [np.concatenate([r, c.to_numpy()]) for r, c in zip(rest, batch.columns)]
            changes = np.flatnonzero((np.diff(new[0]) != 0) | (np.diff(new[1]) != 0) | (np.diff(new[2]) != 0)) + 1
            last = changes[-1] if len(changes) else 0
            rest = [c[last:] for c in new]
            if last:
                yield linked(new[3][:last], np.concatenate([[0], changes]))
        if len(rest[0]):
            yield linked(rest[3], np.array([0, len(rest[0])]))

    def linked(bits: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
        links: list[tuple[int, int]] = []
        sizes = np.diff(bounds)
        starts = bounds[:-1][sizes == 2]  # most files that matter hold two
        a, b = bits[starts].astype(np.uint64), bits[starts + 1].astype(np.uint64)
        near = np.bitwise_count(a ^ b) <= distance
        links += zip(a[near].tolist(), b[near].tolist())
        for k in np.flatnonzero(sizes > 2):
            links += forest(bits[bounds[k]:bounds[k + 1]], distance)
        pairs = np.array(links, dtype=np.uint64).reshape(-1, 2).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])

    return run


def near_links(distinct: DataFrame, distance: int = 3, tile: int = TILE) -> DataFrame:
    """``(src, dst)``: links between distinct fingerprints (column ``bits``)
    that join all that lie within ``distance`` bits of each other."""
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in block_masks(distance)])
    filed = distinct.select("bits", F.posexplode(masks).alias("choice", "mask")).select(
        F.col("choice").cast("long").alias("choice"), F.col("bits").bitwiseAND(F.col("mask")).alias("file"), "bits")
    sizes = filed.groupBy("choice", "file").agg(F.count("*").alias("n")).where("n > 1")
    # a file of n fingerprints has t tiles; pair (i, j) of tiles is compared under the number i * t + j
    shared = filed.join(sizes, ["choice", "file"]).withColumn("t", F.ceil(F.col("n") / tile))
    own = F.pmod(F.xxhash64("bits"), F.col("t"))
    other = F.explode(F.sequence(F.lit(0), F.col("t") - 1))
    tiled = shared.select("choice", "file", "t", own.alias("own"), other.alias("other"), "bits").select(
        "choice", "file", (F.least("own", "other") * F.col("t") + F.greatest("own", "other")).alias("pair"), "bits")
    return (tiled.repartition("choice", "file", "pair").sortWithinPartitions("choice", "file", "pair")
            .mapInArrow(_links_of_files(distance), "src long, dst long"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the smallest ``doc_id`` that links reach."""
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_links(distinct.select("bits"), distance))
    labelled = distinct.join(groups, distinct.bits == groups.node, "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component"))
    least = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_bits = labelled.join(least, "component").select("bits", "component_id")
    return prints.join(of_bits, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """The rows of ``docs`` but for near copies: of each group the document with
    the smallest ``doc_id`` stays. Rows without an id stay."""
    found = near_duplicates(docs, shingle, distance)
    copies = found.where("doc_id <> component_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")
