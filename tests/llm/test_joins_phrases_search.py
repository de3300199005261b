"""The shingle join, phrase mining and ranked search against brute-force versions."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from duescope.llm import jaccard_join, lexical_search, phrases
from tests.llm.conftest import SCHEMA, invented


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def edited_docs(spark, odd_docs):
    """Made-up texts and edited copies of them, in chains and around one original."""
    pick = random.Random(7)
    rows = []
    for base in range(12):
        words = invented(100 + base, pick.choice([9, 12, 40, 150])).split()
        for _ in range(8):
            rows.append((1000 + len(rows), " ".join(words), ["en", "fr"][base % 2], "a", 0, "x", "y", 0, 1))
            words = list(words)
            words[pick.randrange(len(words))] = pick.choice(["neu", "new", "nova"])
    return spark.createDataFrame(rows, SCHEMA).union(odd_docs)


# ---------------------------------------------------------------- shingle join
def linked_groups(docs: list, size: int, percent: int) -> list[tuple]:
    sets = []
    for r in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(r["text"]))
        sets.append(frozenset([tuple(words)] if 0 < len(words) < size else zip(*(words[k:] for k in range(size)))))
    group = list(range(len(docs)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = defaultdict(list)
    for r, g in zip(docs, group):
        least[g] += [r["doc_id"]] * (r["doc_id"] is not None)
    return [(r["doc_id"], len(s), min(least[g], default=None)) for r, s, g in zip(docs, sets, group)]


@pytest.mark.parametrize("size, percent, one_task", [(3, 90, True), (5, 80, True), (2, 60, False)])
def test_groups_equal_all_pairs(edited_docs, monkeypatch, size, percent, one_task):
    if not one_task:  # groups go over several tiles, and common shingles link all their sets
        monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 200)
        monkeypatch.setattr(jaccard_join, "MOST_FILTERED", 3)
    found = [tuple(r) for r in jaccard_join.similar_groups(edited_docs, size, percent).collect()]
    expected = linked_groups(edited_docs.collect(), size, percent)
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert sum(a != c for a, _, c in expected) > 20


def test_filters_pass_every_link():
    """Made-up sets: no pair within the threshold is lost to a filter."""
    pick = np.random.default_rng(3)
    sets = [np.unique(pick.integers(0, 10_000, 60)) for _ in range(5)]
    sets += [np.unique(np.concatenate([s[k:], pick.integers(0, 10_000, k)])) for s in sets for k in (1, 3, 6)]
    parity = np.array([np.frombuffer(jaccard_join.parities(s), np.uint64) for s in sets])
    n = np.array([len(s) for s in sets])
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            common = np.intersect1d(a, b)
            if 100 * len(common) >= 80 * (len(a) + len(b) - len(common)):
                for x in common:
                    place = np.array([np.searchsorted(a, x), np.searchsorted(b, x)])
                    assert jaccard_join.filtered_links(n[[i, j]], place, parity[[i, j]], 80) == [(0, 1)]


def test_groups_of_an_empty_table(no_docs):
    assert jaccard_join.similar_groups(no_docs).collect() == []


# ---------------------------------------------------------------- phrases
def best_phrases(docs: list, longest: int, min_count: int, cover: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for r in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(r["text"])):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[r["lang"] or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[r["lang"] or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, of in counts.items():
        frequent = {p: n for p, n in of.items() if len(p) > 1 and n >= min_count}
        inside = {p[i:j] for p, n in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * n >= cover * of[p[i:j]]}
        ranked = []
        for p, a in frequent.items():
            score, k = min((10 ** 6 * a * a // (of[p[:k]] * of[p[k:]]), k) for k in range(1, len(p)))
            if p not in inside:
                ranked.append((-score, -a, " ".join(p).encode(), of[p[:k]], of[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest, group_bytes", [(3, 1 << 20), (3, 3_000), (4, 3_000)])
def test_phrases_equal_plain_counts(spark, odd_docs, longest, group_bytes):
    """The small groups split frequent first words by the words after them."""
    pick = random.Random(5)
    words = ["Of", "the", "of", "a", "new", "york", "times", "paid", "É"]
    rows = [(i, " ".join(pick.choices(words, weights=[9, 9, 5, 5, 2, 2, 2, 1, 1], k=60)) + pick.choice([". new york", "\tnew york times", ","]),
             ["en", None, "fr"][i % 3], "a", 0, "x", "y", 0, 1) for i in range(150)]
    docs = spark.createDataFrame(rows, SCHEMA).union(odd_docs).repartition(3)
    found = phrases.collocations(docs, longest, 10, 50, 40, group_bytes)
    assert sorted(tuple(r) for r in found.collect()) == best_phrases(docs.collect(), longest, 10, 50, 40)
    assert found.count() > 60


def test_phrases_of_an_empty_table(no_docs):
    assert phrases.collocations(no_docs).collect() == []


# ---------------------------------------------------------------- search
def best_documents(docs: list, items: list, k: int) -> list[tuple]:
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered(text))

    held = [(r["doc_id"], Counter(terms(r["text"]))) for r in docs]
    held = [(i, c) for i, c in held if c]
    n_docs, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    wanted = defaultdict(set)
    for r in items:
        wanted[r["item_id"]] |= set(terms(r["text"]))
    out = []
    for item, own in wanted.items():
        scored = []
        for i, c in held:
            m = 100 - 90 + (90 * sum(c.values()) * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in own if c[t])
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("dense, block", [(lexical_search.DENSE, 2_000), (60, 3)])
def test_ranks_equal_every_score(spark, edited_docs, monkeypatch, dense, block):
    """The small limits spread terms over tiles and items over passes."""
    monkeypatch.setattr(lexical_search, "DENSE", dense)
    items = spark.createDataFrame(
        [(1, invented(100, 9)), (2, "ka lo, KA-lo new"), (3, None), (4, ""), (5, "unheard"), (6, "neu"), (6, "nova neu"),
         (7, invented(1, 3000)), (None, "mi tu"), (8, "12 Ünïcode")], "item_id long, text string")
    found = sorted((tuple(r) for r in lexical_search.search(edited_docs, items, 10, block).collect()), key=repr)
    assert found == best_documents(edited_docs.collect(), items.collect(), 10)
    assert len(found) > 40


def test_search_without_items_or_documents(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert lexical_search.search(odd_docs, items.limit(0)).collect() == []
    assert lexical_search.search(no_docs, items).collect() == []


def test_term_tiles_keep_sums_exact():
    weights = np.full((2, 10), lexical_search.EXACT // lexical_search.IMPACT_LIMIT // 3)
    tiles = [weights[:, t] for t in lexical_search.term_tiles(weights, 5)]
    assert sum(t.shape[1] for t in tiles) == 10 and len(tiles) > 3
    assert all(t.sum(axis=1).max() * lexical_search.IMPACT_LIMIT < 2 ** 53 for t in tiles)
