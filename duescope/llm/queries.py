"""Corpus jobs over a folder of tables: ``documents``, ``pages``, ``labels`` and
``benchmark``. Each takes the session and the folder, applies one operator to
every row of its table, and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duescope.llm import (bpe, decontamination, html_extraction, jaccard_join, language_id, lexical_search,
                          line_dedup, phrases, quality_classifier, quality_rules, simhash, url_filter, warc)
from duescope.session import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str = WORD_TOKENIZER) -> str:
    """A file in the folder that the environment names for tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of each document, and whether it and its host pass."""
    return quality_rules.quality_verdicts(table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts, and digests of the ids and of the decoded text."""
    found = bpe.encode_and_decode(table(spark, folder, "documents"), tokenizer or tokenizer_file())
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives in the shared folder, and read them back."""
    archive = scratch_path(spark, "archive")
    warc.write_warc(table(spark, folder, "pages"), archive)
    return warc.read_warc(spark, archive, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to others, and a digest of the rest."""
    found = line_dedup.without_shared_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from ``labels``."""
    docs = table(spark, folder, "documents")
    return quality_classifier.score_quality(docs, quality_classifier.learn_quality(docs, table(spark, folder, "labels")))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to crawl, by host rules and by likeness to what they accept."""
    found = url_filter.judge_urls(table(spark, folder, "pages"), allow=["org/", "com/fr/"],
                                  block=["example.org/es/", "example.org/en/1", "com/de/"])
    return found.select("page_id", "host", "path", "rule", "verdict", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the group of near copies it is in."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, distance=3)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of it they hold."""
    found = decontamination.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.drop("content")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document and its share of the text."""
    docs = table(spark, folder, "documents")
    return language_id.identify_languages(docs, language_id.learn_languages(docs, bounds=False))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each page, without what stands around it."""
    pages = table(spark, folder, "pages")
    return html_extraction.extract_text(pages, html_extraction.learn_content(pages))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that come closest to each benchmark item."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=10)


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two or three words that hold together best, by language."""
    return phrases.collocations(table(spark, folder, "documents"), longest=3, min_count=10, cover=50, top=2000)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.similar_groups(table(spark, folder, "documents"), size=3, percent=90)
