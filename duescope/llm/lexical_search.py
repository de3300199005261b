"""Ranked search of a query set over all documents, by term weights.

Terms are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
A document's score for an item sums, over the item's distinct terms,
``weight * impact``; both are whole numbers:

* ``weight = floor(1000 ln((2 N + 2) / (2 df + 1)))`` for a term in ``df`` of N documents;
* ``impact = 10^9 tf div (1000 tf + 8 m)``, where ``m = 10 + (90 n N) div L`` grows
  with the document's length n against the mean length L / N.

Only terms of the items matter, so each document is kept as its counts of those.
A block of items becomes a dense matrix of weights, a tile of documents one of
impacts, and their product (in doubles) holds the scores. The terms of a block are
cut into tiles whose sums stay below 2^53, where doubles are exact; the tiles'
sums are added as integers. Each task keeps the best documents of each item, equal
scores by smallest ``doc_id``, so few rows leave it.

Rows: a document without terms (null, empty) counts nowhere and is never found; one
without ``doc_id`` counts in the statistics, but can't be named as a result. Repeated
documents are results of their own. Items with the same ``item_id`` are one item with
the terms of all; an item without terms has no results.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duescope.llm.common import as_bytes, map_batches, stored

#: Lower-cases A-Z and blanks all other ASCII characters but digits and a-z.
TERM_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
#: Items scored in one pass over the documents' counts, and documents in a tile.
ITEM_BLOCK, DOC_TILE = 2_000, 500
#: Entries of one dense matrix at most (16 MB).
DENSE = 2_000_000
EXACT = 1 << 53
IMPACT_LIMIT = 10 ** 6


def terms(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(TERM_BYTES).split()


def _item_terms(items: DataFrame) -> DataFrame:
    """``(item_id, term)``, once each."""
    found = map_batches(items.select(F.col("item_id").cast("long").alias("item_id"), "text"), lambda b: {
        "item_id": b.column(0), "terms": [sorted(set(terms(t))) for t in as_bytes(b.column(1))]},
        "item_id long, terms array<binary>")
    return found.select("item_id", F.explode("terms").alias("term")).distinct()


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with a term: ``doc_id``, its number of ``terms``, and ``at`` and
    ``tf``, the numbers in ``vocabulary`` of the terms that it holds with their counts."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        number = shared.value.get
        length, at, tf = [], [], []
        for text in as_bytes(batch.column(1)):
            words = terms(text)
            held = Counter(map(number, words))
            held.pop(None, None)
            length.append(len(words))
            at.append(list(held))
            tf.append(list(held.values()))
        return {"doc_id": batch.column(0), "terms": length, "at": at, "tf": tf}

    return map_batches(docs.select("doc_id", "text"), rows,
                       "doc_id long, terms long, at array<int>, tf array<int>").where("terms > 0")


class _Best:
    """The best ``k`` documents of each item so far."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.ids = [np.empty(0, np.int64)] * items
        self.scores = [np.empty(0, np.int64)] * items
        self.least = np.ones(items, np.int64)  # a score must be above 0

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` holds a row for each item. A score equal to the least one kept
        stays in the running: its document may have the smaller id."""
        hit = scores >= self.least[:, None]
        for i in np.flatnonzero(hit.any(axis=1)):
            all_ids = np.concatenate([self.ids[i], ids[hit[i]]])
            all_scores = np.concatenate([self.scores[i], scores[i, hit[i]]])
            first = np.lexsort((all_ids, -all_scores))[:self.k]
            self.ids[i], self.scores[i] = all_ids[first], all_scores[first]
            if len(first) == self.k:
                self.least[i] = self.scores[i][-1]


def term_tiles(weights: np.ndarray, docs: int) -> list[slice]:
    """Tiles of the columns of ``weights`` (items x terms): in each, the sums of any
    item stay below 2^53, and both dense matrices stay small."""
    widest = max(1, DENSE // max(len(weights), docs))
    heaviest = max(1, int(weights.max(initial=1)))
    width = min(widest, (EXACT - 1) // (heaviest * IMPACT_LIMIT))
    return [slice(a, a + width) for a in range(0, weights.shape[1], width)]


def best_in_block(counts: DataFrame, block: list[tuple[int, list[int]]], weight: dict[int, int],
                  n_docs: int, n_terms: int, k: int) -> DataFrame:
    """``(item_id, doc_id, score)``: each task's best documents for the items of a
    block, given as ``(item_id, term numbers)``."""
    column = {t: c for c, t in enumerate(sorted({t for _, ts in block for t in ts}))}
    used = np.array(sorted(column), dtype=np.int64)
    entries = [(i, column[t]) for i, (_, ts) in enumerate(block) for t in ts]
    row, col = np.array(entries, dtype=np.int64).T
    value = np.array([weight[t] for t in used.tolist()], dtype=np.int64)
    item_ids = [i for i, _ in block]

    def tile_scores(batch: pa.RecordBatch) -> np.ndarray:
        length = batch.column(1).to_numpy()
        at, tf = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(len(length)), np.diff(batch.column(2).offsets.to_numpy()))
        place = np.searchsorted(used, at)
        place[place == len(used)] = 0
        known = used[place] == at
        doc, place, tf = doc[known], place[known], tf[known]
        m = 10 + (90 * length * n_docs) // n_terms
        impact = (10 ** 9 * tf) // (1000 * tf + 8 * m[doc])
        # only terms that some document of the tile holds take part
        present, place = np.unique(place, return_inverse=True)
        compact = np.full(len(used), -1)
        compact[present] = np.arange(len(present))
        own = compact[col] >= 0
        out = np.zeros((len(item_ids), len(length)), dtype=np.int64)
        for terms_of in term_tiles(np.broadcast_to(value[present], (len(item_ids), len(present))), len(length)):
            a, b = terms_of.start, min(terms_of.stop, len(present))
            weights, impacts = np.zeros((len(item_ids), b - a)), np.zeros((b - a, len(length)))
            here = own & (compact[col] >= a) & (compact[col] < b)
            weights[row[here], compact[col[here]] - a] = value[col[here]]
            here = (place >= a) & (place < b)
            impacts[place[here] - a, doc[here]] = impact[here]
            out += (weights @ impacts).astype(np.int64)
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(item_ids), k)
        for batch in batches:
            for start in range(0, batch.num_rows, DOC_TILE):
                tile = batch.slice(start, DOC_TILE)
                best.add(tile.column(0).to_numpy(), tile_scores(tile))
        n = [len(x) for x in best.ids]
        yield pa.RecordBatch.from_arrays(
            [pa.array([i for i, times in zip(item_ids, n) for _ in range(times)], pa.int64()),
             pa.array(np.concatenate(best.ids)), pa.array(np.concatenate(best.scores))], ["item_id", "doc_id", "score"])

    return counts.where("doc_id is not null").mapInArrow(run, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10, item_block: int = ITEM_BLOCK) -> DataFrame:
    """The ``k`` best documents (``doc_id``, ``text``) for each item (``item_id``,
    ``text``): ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    The items are a stated query set: their terms must fit the memory of the driver
    and of each task. Beyond ``item_block`` items they are scored in several passes."""
    wanted: dict[int | None, list[int]] = {}
    vocabulary: dict[bytes, int] = {}
    for item_id, term in _item_terms(items).orderBy("item_id", "term").toLocalIterator():
        wanted.setdefault(item_id, []).append(vocabulary.setdefault(bytes(term), len(vocabulary)))
    counts = stored(term_counts(docs, vocabulary), "term-counts")
    n_docs, n_terms = counts.agg(F.count("*"), F.sum("terms")).first()
    if not wanted or not n_docs:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    df = dict(counts.select(F.explode("at").alias("at")).groupBy("at").count().collect())
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df.get(t, 0) + 1))) for t in vocabulary.values()}
    blocks = list(wanted.items())
    found = None
    for a in range(0, len(blocks), item_block):
        part = best_in_block(counts, blocks[a:a + item_block], weight, n_docs, n_terms, k)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
