"""Phrases whose words occur together more often than apart, for each language.

All phrases of up to ``longest`` words are counted in a suffix tree cut at that
depth: each word of a text starts a suffix, a node's count is the sum of its leaves.
The tree of a corpus fits no memory, so it is partitioned by its upper edges: every
first word belongs to one of many groups, sized so that a group's suffixes fit a
memory budget. A first word with more suffixes than that is split by its second word,
and so on. Texts are read once to find such words and once to deal their suffixes to
the groups; each group then builds its subtrees without the others, and only nodes
that occur often enough leave it.

Words are runs without space and tab, A-Z lower-cased; the marks ``.,;:!?`` and line
ends stop a phrase.

Rows: a null or empty text has no words. Documents without a language share the
language ``und``. Repeated documents count as often as they occur.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duescope.llm.common import as_bytes, stored

#: Lower-cases A-Z and turns every mark that stops a phrase into a line end.
PIECE_BYTES = bytes(0x0A if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256)).lower()
#: Text whose suffixes one group holds, and the most groups there are: their number
#: bounds the table of split words.
GROUP_BYTES, MOST_GROUPS = 8 << 20, 1_000_000
#: Text that a task turns into suffixes at a time.
CHUNK_BYTES = 4 << 20
NODES = "lang string, phrase string, words int, n long"


def padded_words(text: bytes, pad: list[bytes]) -> list[bytes]:
    """The words of a text, with empty ones where a phrase can't go on."""
    words: list[bytes] = []
    for piece in text.translate(PIECE_BYTES).split(b"\n"):
        if found := piece.split():
            words += found
            words += pad
    return words


def _chunks(batches: Iterator[pa.RecordBatch], pad: list[bytes]) -> Iterator[dict[str, list[bytes]]]:
    """``{lang: padded words}`` of about ``CHUNK_BYTES`` of text at a time."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            part = batch.slice(start, 200)
            for lang, text in zip(part.column(0).to_pylist(), as_bytes(part.column(1))):
                held[lang] += padded_words(text, pad)
                size += len(text)
                if size >= CHUNK_BYTES:
                    yield held
                    held, size = defaultdict(list), 0
    yield held


def _suffixes(words: list[bytes], longest: int) -> Iterator[tuple[bytes, bytes]]:
    """Each word with the ``longest - 1`` words after it, joined by spaces."""
    after = [words[i:] for i in range(1, longest)]
    return zip(words, map(b" ".join, zip(*after)))


def heavy_prefixes(texts: DataFrame, share: float, longest: int) -> set[tuple[str, bytes]]:
    """``(lang, prefix)`` of all prefixes with over about ``share`` of the suffixes.

    Each chunk reports those that hold a quarter of that share in it, so at most
    four times as many as there are groups, and no prefix above the share is missed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, [b""] * (longest - 1)):
            least = share / 4 * sum(map(len, chunk.values()))
            for lang, words in chunk.items():
                level = {w: n for w, n in Counter(words).items() if w and n >= least}
                found = dict(level)
                for depth in range(2, longest):
                    ahead = map(b" ".join, zip(*(words[i:] for i in range(depth - 1))))
                    longer = Counter((a, b) for a, b in zip(ahead, words[depth - 1:]) if a in level)
                    level = {a + b" " + b: n for (a, b), n in longer.items() if b and n >= least}
                    found |= level
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array(list(found), pa.binary()),
                     pa.array(list(found.values()), pa.int64())], ["lang", "prefix", "n"])

    found = texts.mapInArrow(run, "lang string, prefix binary, n long")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # at six bytes a word, half the share: languages of longer words are split no later
    rows = found.groupBy("lang", "prefix").agg(F.sum("n").alias("n")).where(F.col("n") >= share * total / 12).collect()
    return {(r["lang"], bytes(r["prefix"])) for r in rows}


def suffix_groups(texts: DataFrame, groups: int, heavy: set[tuple[str, bytes]], longest: int) -> DataFrame:
    """``(part, lang, suffixes)``: the suffixes of the texts, dealt to groups by their
    first word, or by more words where those before are ``heavy``. ``suffixes`` holds
    a line for each first word, and in it the rests of its suffixes between tabs."""
    shared = texts.sparkSession.sparkContext.broadcast(heavy)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = shared.value

        def deal(lang: str, first: bytes, rests: list[bytes], known: int) -> Iterator[tuple[int, list[bytes]]]:
            """The rests share their first ``known`` words."""
            prefix = b" ".join([first, *rests[0].split(b" ")[:known]])
            if known == longest - 1 or (lang, prefix) not in split:
                yield crc32(prefix, crc32(lang.encode())) % groups, rests
                return
            by_next = defaultdict(list)
            for rest in rests:
                by_next[rest.split(b" ", known + 1)[known]].append(rest)
            for part in by_next.values():
                yield from deal(lang, first, part, known + 1)

        for chunk in _chunks(batches, [b""] * (longest - 1)):
            for lang in list(chunk):
                after = defaultdict(list)
                for first, rest in _suffixes(chunk.pop(lang), longest):
                    after[first].append(rest)
                after.pop(b"", None)
                lines = defaultdict(list)
                for first, rests in after.items():
                    for group, part in deal(lang, first, rests, 0):
                        lines[group].append(b"\t".join([first, *part]))
                after.clear()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(lines), pa.int32()), pa.array([lang] * len(lines), pa.string()),
                     pa.array([b"\n".join(x) for x in lines.values()], pa.binary())], ["part", "lang", "suffixes"])

    return texts.mapInArrow(run, "part int, lang string, suffixes binary")


def subtree(first: bytes, rests: list[bytes]) -> Iterator[tuple[bytes, int, int]]:
    """The nodes below and at a first word: phrase, number of words, count."""
    level = Counter(rests)
    for words in range(rests[0].count(b" ") + 2, 1, -1):
        for rest, n in level.items():
            if rest and rest[-1] != 0x20:  # else the text ended before
                yield first + b" " + rest, words, n
        shorter: dict[bytes, int] = defaultdict(int)
        for rest, n in level.items():
            shorter[rest.rpartition(b" ")[0]] += n
        level = shorter
    yield first, 1, len(rests)


def phrase_counts(docs: DataFrame, longest: int = 3, min_count: int = 10, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``(lang, phrase, words, n)``: every phrase of up to ``longest`` words that
    occurs ``min_count`` times in a language. The row of a language without a phrase
    has the number of all its words."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").where("text is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = min(-(-size // group_bytes), MOST_GROUPS) or 1
    heavy = heavy_prefixes(texts, 1 / groups, longest) if groups > 1 else set()
    shared = docs.sparkSession.sparkContext.broadcast(heavy)

    def count(group: pa.Table) -> pa.Table:
        split = shared.value
        after: dict[tuple[str, bytes], list[bytes]] = defaultdict(list)
        for lang, lines in zip(group.column("lang").to_pylist(), group.column("suffixes").to_pylist()):
            for line in lines.split(b"\n"):
                first, _, rests = line.partition(b"\t")
                after[lang, first].append(rests)
        total: Counter[str] = Counter()
        nodes: list[tuple[str, bytes | None, int, int]] = []
        for (lang, first), parts in after.items():
            rests = b"\t".join(parts).split(b"\t")
            total[lang] += len(rests)
            partial = (lang, first) in split  # other groups hold more of these nodes
            if partial or len(rests) >= min_count:
                nodes += [(lang, phrase, words, n) for phrase, words, n in subtree(first, rests)
                          if n >= min_count or partial and (lang, phrase) in split]
        nodes += [(lang, None, 0, n) for lang, n in total.items()]
        lang, phrase, words, n = zip(*nodes)
        return pa.table([pa.array(lang, pa.string()), pa.array(phrase, pa.binary()).cast(pa.string()),
                         pa.array(words, pa.int32()), pa.array(n, pa.int64())], ["lang", "phrase", "words", "n"])

    parts = suffix_groups(texts, groups, heavy, longest).groupBy("part").applyInArrow(count, NODES)
    return parts.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | F.col("phrase").isNull())


def collocations(docs: DataFrame, longest: int = 3, min_count: int = 10, cover: int = 50, top: int = 2000,
                 group_bytes: int = GROUP_BYTES) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words hold together:
    ``lang, rank, phrase, a, l, r, n, score``.

    A phrase found ``a`` times is cut in two where ``10^6 a a div (l r)`` is least,
    ``l`` and ``r`` being the counts of the parts. A phrase is left out when a longer
    one that holds it makes up ``cover`` percent of its occurrences."""
    counts = stored(phrase_counts(docs, longest, min_count, group_bytes), "phrase-counts")
    nodes = counts.where("phrase is not null")
    words = F.split("phrase", " ")
    longer = nodes.where("words > 1").select("lang", "phrase", F.col("n").alias("a"), words.alias("w"), "words")

    cuts = longer.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("w", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("w", F.col("k") + 1, F.col("words")), " ").alias("rest"))
    left = nodes.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = nodes.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    # products may pass 64 bits; a score can't pass 10^6, as no part is rarer than the phrase
    score = F.expr("(1000000 * cast(a as decimal(15)) * cast(a as decimal(15))) div (cast(l as decimal(15)) * cast(r as decimal(15)))")
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a").agg(
        F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    # every phrase of two words or more inside a longer one, with the count of the longest-lived
    part = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice("w", at, size), " ")))))
    inside = longer.where("words > 2").select("lang", part.alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("covered"))
    kept = weakest.join(inside, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("covered") < cover * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    totals = counts.where("phrase is null").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
