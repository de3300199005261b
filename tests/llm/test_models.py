"""Held-out accuracy of the trained operators, benchmark leaks, and addresses."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from duescope.llm import decontamination, language_id, quality_classifier, url_filter
from duescope.llm.common import held_out
from tests.llm.conftest import invented

SYLLABLES = {"aa": ["ba", "da", "ga", "la"], "oo": ["bo", "do", "go", "lo"], "ee": ["be", "de", "ge", "le"]}


def spoken(lang: str, seed: int, n: int) -> str:
    """Made-up text in a made-up language."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def languages(spark):
    rows = [(i, spoken(lang, i, 5 + i % 60), lang) for i, lang in enumerate(list(SYLLABLES) * 60)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages_of_held_out_documents(languages):
    found = language_id.identify_languages(languages, language_id.learn_languages(languages))
    right = found.where("held_out").join(languages, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right[0] > 0.97 and right[1] > 10


def test_shares_of_a_text_in_two_languages(languages):
    model = language_id.learn_languages(languages)
    mixed = model.mixture(spoken("aa", 900, 300) + " " + spoken("oo", 901, 100))
    assert set(mixed) == {"aa", "oo"} and 0.65 < mixed["aa"] < 0.85
    assert set(model.mixture(spoken("ee", 902, 200) + " ba")) == {"ee"}  # one odd word is no second language


def test_language_of_odd_rows(languages, odd_docs, no_docs):
    model = language_id.learn_languages(languages)
    found = {r["doc_id"]: r for r in language_id.identify_languages(odd_docs, model).collect()}
    assert len(found) == 15 and all(found[i]["lang_pred"] == "und" for i in (0, 1, 2, 13))
    assert all(0 <= r["score"] <= 1 for r in found.values())
    untaught = language_id.learn_languages(no_docs)
    assert language_id.in_known_language(odd_docs, untaught).count() == odd_docs.count()  # nothing tells them apart
    assert {r["lang_pred"] for r in language_id.identify_languages(odd_docs, untaught).collect()} == {"und"}
    assert language_id.in_known_language(odd_docs, model).where("text is null or trim(text) = ''").count() == 0
    assert language_id.in_known_language(no_docs, model).collect() == []


def test_languages_of_one_document_among_many_are_learned(spark):
    """Made-up languages: ten have one document each among 150,000."""
    lang = F.when(F.col("id") % 15_000 == 7, F.concat(F.lit("rare"), F.col("id"))).otherwise("common")
    docs = spark.range(150_000).select(F.col("id").alias("doc_id"), F.lit("ba da ga").alias("text"), lang.alias("lang"))
    rare = {r["lang"] for r in docs.where(~held_out(F.col("doc_id")) & (F.col("lang") != "common")).collect()}
    assert len(rare) > 5 and set(language_id.learn_languages(docs).languages) == {"common", *rare}


def test_only_texts_in_a_known_language_stay(spark, languages):
    """Made-up languages and texts, besides one Russian sentence."""
    russian = "Все люди рождаются свободными и равными в своём достоинстве и правах. "
    pick = random.Random(5)
    letters = " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(80))
    texts = [russian, russian * 40, letters, spoken("aa", 903, 200), spoken("oo", 904, 3), "key 4f9a71c0d2e8 ba da",
             spoken("aa", 905, 300) + " " + spoken("ee", 906, 300), spoken("oo", 907, 300) + " " + russian * 10]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = language_id.learn_languages(languages)
    assert {r["doc_id"] for r in language_id.in_known_language(docs, model).collect()} == {3, 4, 5, 6, 7}
    assert language_id.in_known_language(languages, model).count() == languages.count()


def test_quality_of_held_out_documents(spark, odd_docs, no_docs):
    def text(i):  # every fourth is made-up junk
        return invented(i, 60) if i % 4 else " ".join(f"{w} ###" for w in invented(i, 60).split())

    docs = spark.createDataFrame([(i, text(i), 5) for i in range(400)], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    model = quality_classifier.learn_quality(docs, labels)
    judged = quality_classifier.score_quality(docs, model).where("held_out").collect()
    assert len(judged) > 40 and all(r["predicted"] == (r["doc_id"] % 4 > 0) for r in judged)
    odd = quality_classifier.score_quality(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in odd)
    unlabelled = quality_classifier.learn_quality(docs, labels.where("false"))
    assert quality_classifier.score_quality(docs.limit(1), unlabelled).first()["score"] == pytest.approx(0.5)
    assert quality_classifier.score_quality(no_docs, model).collect() == []


def all_common_runs(a, b, least):
    return max((n for i in range(len(a)) for j in range(len(b))
                for n in range(least, min(len(a) - i, len(b) - j) + 1) if a[i:i + n] == b[j:j + n]), default=0)


def test_tiles_are_the_longest_matches_without_overlap():
    for seed in range(60):
        pick = random.Random(seed)
        a, b = ([pick.choice("xyz") for _ in range(n)] for n in (40, 25))
        in_a, in_b = (decontamination.window_hashes(" ".join(x).encode(), 3) for x in (a, b))
        tiles = decontamination.tile(np.arange(38), in_a, in_b, 3)
        assert all(a[d:d + n] == b[i:i + n] for d, i, n in tiles)
        for side in (0, 1):
            taken = [t[side] + k for t in tiles for k in range(t[2])]
            assert len(taken) == len(set(taken))
        assert max((t[2] for t in tiles), default=0) == all_common_runs(a, b, 3)
        for d, i, n in tiles:
            a[d:d + n], b[i:i + n] = [f"a{d}{k}" for k in range(n)], [f"b{i}{k}" for k in range(n)]
        assert all_common_runs(a, b, 3) == 0  # nothing is left to tile


def test_leaks_whole_reordered_and_partial(spark, odd_docs, no_docs):
    item = [f"w{i}" for i in range(40)]
    texts = {1: ["before", *item, "after"], 2: [*item[20:], "between", *item[:20]], 3: item[:25],
             4: [w.upper() + "," for w in item], 5: item[::-1]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()] + [(None, " ".join(item)), (7, None)],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, "too short"), (7, None)], "item_id long, text string")
    found = decontamination.contaminated(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["n_tiles"]) for r in found} == {(1, 9, 1), (2, 9, 2), (4, 9, 1), (None, 9, 1)}
    assert {r["doc_id"] for r in decontamination.without_contaminated(docs, benchmark).collect()} == {3, 5, 7}
    assert decontamination.without_contaminated(odd_docs, benchmark).count() == odd_docs.count()
    assert decontamination.contaminated(no_docs, benchmark).collect() == []
    assert decontamination.contaminated(docs, benchmark.where("false")).collect() == []


def test_a_text_that_repeats_itself_is_tiled_like_any_other(spark):
    """Made-up texts: every window of the first one equals every window of the first item."""
    docs = spark.createDataFrame([(1, "ba " * 100_000), (2, "ba " * 150 + "do"), (3, "Short, item"), (4, "a short item"), (5, "do")],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "ba " * 200), (2, "short item"), (3, "item")], "item_id long, text string")
    began = time.time()
    found = decontamination.contaminated(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["n_tiles"], r["coverage"]) for r in found} == {(1, 1, 1, 1.0), (3, 2, 1, 1.0)}
    assert time.time() - began < 60


def test_a_leak_without_an_id_removes_no_other_row(spark):
    item = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(None, item), (None, "clean"), (None, None), (1, item), (1, "clean too")],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item)], "item_id long, text string")
    kept = decontamination.without_contaminated(docs, benchmark).collect()
    assert {tuple(r) for r in kept} == {(None, "clean"), (None, None), (1, "clean too")}


def test_addresses_follow_the_longest_rule_then_the_models(spark):
    urls = [f"https://w{i}.good.org/read/{i}" for i in range(150)] + [f"http://x{i}.bad.com/win/casino{i}" for i in range(150)]
    urls += ["https://good.org/read/secret/1", "HTTP://Good.ORG/a?b", "https://notgood.org/read/7", "no address", None, "",
             "https://new.net/win/casino99", "https://new.net/read/5", "https://bad.com?x/win/", "s://a\nb.good.org/\n"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rows = url_filter.judge_urls(pages, ["good.org/"], ["bad.com/win/", "good.org/read/secret"]).collect()
    found = {urls[r["page_id"]]: (r["rule"], r["verdict"]) for r in rows}
    assert len(rows) == len(urls)
    assert found["https://good.org/read/secret/1"] == ("good.org/read/secret", "block")
    assert found["HTTP://Good.ORG/a?b"] == ("good.org/", "allow") == found["s://a\nb.good.org/\n"]
    assert found["https://notgood.org/read/7"][0] is None and found["https://bad.com?x/win/"][0] is None
    assert found["https://new.net/win/casino99"] == (None, "block")
    assert found["https://new.net/read/5"] == (None, "allow") == found[None]
    assert url_filter.judge_urls(pages.where("false"), ["good.org/"], []).collect() == []


def test_addresses_that_differ_in_a_digit_or_sign_alone(spark):
    """Made-up addresses: rejected ones start with 1, or have a plus, and are else like the accepted."""
    urls = [f"https://w.good.org/en/{i}" for i in range(2000, 2400)] + [f"https://w.good.org/fr/a-{i}" for i in range(400)]
    urls += [f"https://w.good.org/en/{i}" for i in range(1000, 1400)] + [f"https://w.bad.org/fr/a+{i}" for i in range(400)]
    new = {"https://w.new.org/en/1777": "block", "https://w.new.org/en/2777": "allow",
           "https://w.new.org/fr/a+777": "block", "https://w.new.org/fr/a-777": "allow"}
    pages = spark.createDataFrame(list(enumerate([*urls, *new])), "page_id long, url string")
    rows = url_filter.judge_urls(pages, ["good.org/"], ["good.org/en/1", "bad.org/"]).where("rule is null").collect()
    assert {[*urls, *new][r["page_id"]]: r["verdict"] for r in rows} == new
