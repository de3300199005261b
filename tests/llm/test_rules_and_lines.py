"""Quality rules, shared lines and near copies against plain Python."""

import re
from collections import Counter, defaultdict

import xxhash

from duescope.llm import line_dedup, quality_rules, simhash
from duescope.operators.graph import connected_components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    words = WORDS.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORDS.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_measures_match_plain_counts(spark, odd_docs):
    extra = [(100, "a b c a b c a b c d\nx\nx\n \nx"), (101, "b a a a a a"), (102, "p q r s p q r")]
    docs = odd_docs.select("doc_id", "text", "source").union(
        spark.createDataFrame([(i, t, "host") for i, t in extra], "doc_id long, text string, source string"))
    got = sorted((repr(r["doc_id"]), *list(r)[2:7]) for r in quality_rules.measured(docs).select(
        "doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect())
    assert got == sorted((repr(r["doc_id"]), *measures(r["text"])) for r in docs.collect())


def test_host_of_failing_documents_takes_its_good_ones_along(spark):
    good, bad = " ".join(f"w{i}" for i in range(60)), "too short"
    rows = [(i, good, f"fine{i % 9}") for i in range(270)]
    rows += [(1000 + i, good if i < 3 else bad, "poor") for i in range(60)]
    rows += [(2000, bad, "small"), (2001, good, "small"), (2002, good, None), (2003, bad, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.quality_verdicts(docs).collect()}
    assert all(kept[i] for i in range(270)) and not any(kept[1000 + i] for i in range(60))
    assert [kept[i] for i in range(2000, 2004)] == [False, True, True, False]  # one failure condemns no small host


def test_quality_verdicts_of_empty_table(no_docs):
    assert quality_rules.quality_verdicts(no_docs).collect() == []


def test_shared_lines_stay_in_the_first_document(odd_docs):
    rows = [r.asDict() for r in odd_docs.collect()]
    holders = defaultdict(set)

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))

    for r in rows:
        for line in (r["text"] or "").split("\n"):
            if r["doc_id"] is not None and len(key(line)) >= 10:
                holders[key(line)].add(r["doc_id"])
    expected = []
    for r in rows:
        lines = (r["text"] or "").split("\n")
        kept = [x for x in lines if r["doc_id"] is None or len(holders[key(x)]) < 2 or min(holders[key(x)]) == r["doc_id"]]
        expected.append((repr(r["doc_id"]), "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = [(repr(r["row"]["doc_id"]), r["kept_text"], r["n_lines"], r["n_dropped"])
           for r in line_dedup.without_shared_lines(odd_docs).collect()]
    assert sorted(got) == sorted(expected)
    assert sum(r[3] for r in got) >= 3


def test_line_dedup_keeps_rows_and_columns(odd_docs, no_docs):
    cleaned = line_dedup.with_shared_lines_removed(odd_docs)
    assert cleaned.dtypes == odd_docs.dtypes and cleaned.count() == odd_docs.count()
    assert line_dedup.with_shared_lines_removed(no_docs).collect() == []


def test_more_documents_may_be_asked_for(spark):
    docs = spark.createDataFrame([(1, "held by two docs\nheld by three"), (2, "held by two docs\nheld by three"),
                                  (3, "held by three")], "doc_id long, text string")
    found = line_dedup.without_shared_lines(docs, min_docs=3)
    assert {r["row"]["doc_id"]: r["n_dropped"] for r in found.collect()} == {1: 0, 2: 1, 3: 1}


def plain_fingerprint(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, odd_docs, monkeypatch):
    base = " ".join(f"word{i}" for i in range(400)).split()
    near = [(500 + i, " ".join(base[:i * 3] + ["CHANGED"] + base[i * 3 + 1:])) for i in range(60)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(near, "doc_id long, text string"))
    rows = docs.collect()
    prints = [plain_fingerprint(r["text"]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if bin(prints[i] ^ prints[j]).count("1") <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = defaultdict(lambda: None)
    for g, r in zip(group, rows):
        if r["doc_id"] is not None:
            least[g] = r["doc_id"] if least[g] is None else min(least[g], r["doc_id"])
    expected = sorted(repr((r["doc_id"], f"{p:016x}", least[g])) for r, p, g in zip(rows, prints, group))
    assert sorted(repr(tuple(r)) for r in simhash.near_duplicates(docs).collect()) == expected
    # tiles of three: every pair of tiles is still compared
    distinct = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in set(prints)], "bits long")

    def groups(tile):
        return sorted(map(tuple, connected_components(simhash.near_links(distinct, 3, tile)).collect()))

    assert groups(3) == groups(20_000) and groups(3)


def test_one_document_of_a_group_stays(odd_docs, no_docs):
    kept = simhash.without_near_duplicates(odd_docs)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == odd_docs.columns and {3, 4, 5, 7} <= set(ids) and not {6, 8} & set(ids) and ids.count(None) == 2
    assert simhash.without_near_duplicates(no_docs).collect() == []


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 300)] + [(5000, 5000), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()))
    assert found == {i: 0 for i in range(301)} | {1000 + i: 1000 for i in range(300)} | {5000: 5000}
