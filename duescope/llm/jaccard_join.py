"""Documents that share most of their word shingles, found by prefix filtering.

Two documents link when ``100 |A & B| >= percent |A | B|`` for their sets of distinct
shingles. Equal sets are one set from the start. For the others:

1. *Rare first.* A shingle that no other set holds is missing from every partner, and a
   partner may miss only a few. Counting a quarter of all shingles, chosen by hash,
   already rules most sets out; the rest are counted in full.
2. *Prefix.* Linked sets share one of their rarest shingles, the prefix, whose length
   follows from the threshold. Sets are joined on those.
3. *Length, position, suffix.* A pair of one prefix shingle goes on only if its sizes, the
   shingle's places in both, and a lower bound on what differs allow a link. For that
   bound each set carries 256 parities, one for each part of the hash space.
4. *Verification.* What remains falls into groups, mostly pairs. A group's sets meet once,
   and each pair is compared at most once, none that is connected already.

No step lists the pairs of a group: each reports only links that connect it. Groups too
large for a task are dealt into tiles.

Rows: a text without words (null, empty) has no shingle and links with nothing; with fewer
words than a shingle, all of them are one. Repeated rows get equal results. A row without
``doc_id`` gets the smallest id that it reaches, null if there is none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duescope.llm.common import as_bytes, map_batches, stored
from duescope.operators.graph import connected_components

#: Share of the hash space whose shingles are counted first: one in so many.
FIRST_COUNTED = 4
#: Sets that one task compares by their filters; a shingle in more links them all.
MOST_FILTERED = 20_000
#: Shingles of the sets that one task verifies together (32 MB).
TILE_SHINGLES = 4_000_000
PARITIES = 256


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """The hashes of a text's distinct word shingles, ascending."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.int64)
    if len(words) > size:
        parts = map(b" ".join, zip(*(words[i:] for i in range(size))))
    else:
        parts = [b" ".join(words)]
    return np.unique(np.fromiter(map(xxhash.xxh64_intdigest, parts), np.uint64).view(np.int64))


def parities(shingles: np.ndarray) -> bytes:
    """Whether the number of shingles in each part of the hash space is odd. Sets that
    differ in d shingles differ in at most d of these bits."""
    return np.packbits(np.bincount(shingles & (PARITIES - 1), minlength=PARITIES) & 1 == 1).tobytes()


def least_common(n: Column | np.ndarray | int, percent: int) -> Column | np.ndarray | int:
    """How many of its ``n`` shingles a set shares with any partner at least."""
    whole = n * percent + 99
    return F.floor(whole / 100) if isinstance(n, Column) else whole // 100


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per document: ``doc_id``, ``set_id`` (a digest of its set, null if that is empty),
    its size ``n``, and the shingles that are counted first."""
    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        sets = [shingle_set(t, size) for t in as_bytes(batch.column(1))]
        return {"doc_id": batch.column(0), "n": [len(s) for s in sets],
                "set_id": [xxhash.xxh128_digest(s.tobytes()) if len(s) else None for s in sets],
                "first": [s[s % FIRST_COUNTED == 0] for s in sets]}

    return map_batches(docs.select("doc_id", "text"), rows, "doc_id long, n long, set_id binary, first array<long>")


def may_have_partner(sets: DataFrame, percent: int) -> DataFrame:
    """``(set_id, doc_id)`` of the sets not ruled out by shingles that they alone hold,
    with one document of each."""
    large = sets.where(least_common(F.col("n") + 1, percent) <= F.col("n"))  # else only equal sets link
    own = F.xxhash64("set_id")
    alone = (large.select(F.explode("first").alias("shingle"), own.alias("own"))
             .groupBy("shingle").agg(F.min("own").alias("own"), F.max("own").alias("other"))
             .where("own = other").groupBy("own").agg(F.count("*").alias("alone")))
    one = large.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n")).withColumn("own", own)
    few = F.coalesce("alone", F.lit(0)) <= F.col("n") - least_common(F.col("n"), percent)
    return one.join(alone, "own", "left").where(few).select("set_id", "doc_id")


def full_sets(docs: DataFrame, chosen: DataFrame, size: int) -> DataFrame:
    """``(set_id, n, shingles, parity)`` of the ``chosen`` sets, hashed again from their texts."""
    texts = docs.select("doc_id", "text").join(chosen.select(F.col("doc_id").alias("id")).distinct(),
                                               F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        sets = [shingle_set(t, size) for t in as_bytes(batch.column(1))]
        return {"set_id": [xxhash.xxh128_digest(s.tobytes()) for s in sets], "n": [len(s) for s in sets],
                "shingles": sets, "parity": [parities(s) for s in sets]}

    found = map_batches(texts, rows, "set_id binary, n long, shingles array<long>, parity binary")
    return found.join(chosen.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"])


def prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``(shingle, holders, set_id, n, place)``: the prefix shingles of each set that others
    hold too. ``place`` counts the set's shingles before it, rarest first."""
    each = sets.select("set_id", "n", F.explode("shingles").alias("shingle"))
    held = each.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = each.join(held, "shingle").groupBy("set_id", "n").agg(
        F.array_sort(F.collect_list(F.struct("holders", "shingle"))).alias("s"))
    alone = F.col("n") - F.size("s")  # the rarest, so they come first
    length = F.col("n") - least_common(F.col("n"), percent) + 1 - alone
    return shared.where(length > 0).select(
        "set_id", "n", alone.alias("alone"), F.posexplode(F.slice("s", F.lit(1), length.cast("int")))).select(
        "col.shingle", "col.holders", "set_id", "n", (F.col("alone") + F.col("pos")).alias("place"))


def filtered_links(n: np.ndarray, place: np.ndarray, parity: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets of one prefix shingle that connect all pairs the filters pass."""
    links, left = [], np.arange(len(n))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            x = reached.pop()
            both = n[left] + n[x]
            common = -(-percent * both // (100 + percent))  # what a link takes
            near = np.minimum(n[left], n[x]) >= common
            ahead = np.minimum(place[left], place[x]) + np.minimum(n[left] - place[left], n[x] - place[x])
            near &= ahead >= common
            near &= np.bitwise_count(parity[left] ^ parity[x]).sum(axis=1, dtype=np.int64) <= both - 2 * common
            if near.any():
                links += [(int(x), int(y)) for y in left[near]]
                reached += left[near].tolist()
                left = left[~near]
    return links


def candidate_links(found: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(src, dst)``: links that connect every pair of sets with a common prefix shingle
    that the filters pass."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by shingle; those of one may span batches."""
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            edges = np.flatnonzero(np.diff(table.column("shingle").to_numpy())) + 1
            last = int(edges[-1]) if len(edges) else 0
            rest = table.slice(last)
            if last:
                yield linked(table.slice(0, last), edges)
        if rest is not None and rest.num_rows:
            yield linked(rest, np.array([rest.num_rows]))

    def linked(table: pa.Table, ends: np.ndarray) -> pa.RecordBatch:
        ids = table.column("set_id").to_pylist()
        n, place = table.column("n").to_numpy(), table.column("place").to_numpy()
        parity = np.frombuffer(b"".join(table.column("parity").to_pylist()), np.uint64).reshape(len(n), -1)
        pairs: dict[tuple[bytes, bytes], None] = {}
        for a, b in zip([0, *ends[:-1]], ends):
            if b - a > 1:
                for x, y in filtered_links(n[a:b], place[a:b], parity[a:b], percent):
                    pairs[ids[a + x], ids[a + y]] = None
        return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.binary()) for i in (0, 1)], ["src", "dst"])

    few = found.where(F.col("holders") <= MOST_FILTERED).join(sets.select("set_id", "parity"), "set_id")
    compared = (few.repartition("shingle").sortWithinPartitions("shingle")
                .select("shingle", "set_id", "n", "place", "parity").mapInArrow(run, "src binary, dst binary"))
    # what so many sets share tells little: they go on together, each linked to the least of them
    many = found.where(F.col("holders") > MOST_FILTERED)
    least = many.groupBy("shingle").agg(F.min("set_id").alias("src"))
    together = many.join(least, "shingle").where("src <> set_id").select("src", F.col("set_id").alias("dst"))
    return compared.union(together).distinct()


def verified_links(sets: list[np.ndarray], known: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect what the threshold connects. Sets with equal ``known`` are
    connected already."""
    n = np.array([len(s) for s in sets])
    links, left = [], np.argsort(-n, kind="stable")
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            x = reached.pop()
            near = known[left] == known[x]
            close = np.flatnonzero(~near & (100 * np.minimum(n[left], n[x]) >= percent * np.maximum(n[left], n[x])))
            if len(close):
                others = left[close]
                starts = np.concatenate([[0], np.cumsum(n[others])[:-1]])
                at = np.concatenate([sets[y] for y in others])
                place = np.searchsorted(sets[x], at)
                place[place == n[x]] = 0
                common = np.add.reduceat((sets[x][place] == at).astype(np.int64), starts)
                linked = 100 * common >= percent * (n[others] + n[x] - common)
                links += [(x, int(y)) for y in others[linked]]
                near[close[linked]] = True
            reached += left[near].tolist()
            left = left[~near]
    return links


def links_in_groups(grouped: DataFrame, percent: int) -> DataFrame:
    """``(src, dst)`` within each ``(group, tile)`` of sets with their ``known`` component."""
    def run(rows: pa.Table) -> pa.Table:
        ids = rows.column("set_id").to_pylist()
        _, known = np.unique(np.array(rows.column("known").to_pylist(), dtype=object), return_inverse=True)
        sets = [s.values.to_numpy() for s in rows.column("shingles")]
        links = verified_links(sets, known, percent)
        return pa.table([pa.array([ids[p[i]] for p in links], pa.binary()) for i in (0, 1)], ["src", "dst"])

    return grouped.groupBy("group", "tile").applyInArrow(run, "src binary, dst binary")


def true_links(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """``(src, dst)``: links that connect all linked sets, looked for within ``groups``
    (``node``, ``component``). Each set is read once, unless its group fills several tiles
    and these alone don't connect it; then each pair of tiles is compared."""
    placed = sets.select("set_id", "n", "shingles").join(
        groups.select(F.col("node").alias("set_id"), F.col("component").alias("group")), "set_id")
    size = placed.groupBy("group").agg(F.ceil(F.sum("n") / TILE_SHINGLES).alias("tiles"))
    placed = stored(placed.join(size, "group").withColumn("own", F.pmod(F.xxhash64("set_id"), "tiles")), "shingle-groups")
    links = stored(links_in_groups(placed.select("group", F.col("own").alias("tile"), "set_id", F.col("set_id").alias("known"),
                                                 "shingles"), percent), "links-in-tiles")
    tiled = placed.where("tiles > 1")
    if not tiled.take(1):
        return links
    parts = connected_components(links)
    labelled = tiled.join(parts, F.col("set_id") == F.col("node"), "left").withColumn("known", F.coalesce("component", "set_id"))
    open_groups = labelled.groupBy("group").agg(F.min("known").alias("a"), F.max("known").alias("b")).where("a <> b")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    crossed = labelled.join(open_groups.select("group"), "group", "left_semi").withColumn("other", other).select(
        "group", (F.least("own", "other") * F.col("tiles") + F.greatest("own", "other")).alias("tile"), "set_id", "known", "shingles")
    return links.union(links_in_groups(crossed, percent))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` that links of at least ``percent`` reach."""
    sets = stored(shingle_sets(docs, size), "shingle-sets")
    chosen = stored(may_have_partner(sets, percent), "sets-with-partners")
    full = stored(full_sets(docs, chosen, size), "full-shingle-sets")
    groups = connected_components(candidate_links(stored(prefixes(full, percent), "prefix-shingles"), full, percent))
    linked = connected_components(true_links(full, groups, percent))
    first = sets.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id")).join(
        linked, F.col("set_id") == F.col("node"), "left").select("set_id", "first_id", F.coalesce("component", "set_id").alias("component"))
    least = first.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_set = first.join(least, "component").select("set_id", "component_id")
    return sets.join(of_set, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
