"""Quality rules for documents, with a verdict on their hosts.

Each document is measured and judged by fixed rules. Failures are then counted
per host, the rate of each host is shrunk towards the rate of all hosts by a
beta prior fitted to them, and documents of a host whose shrunk rate is too
high go with it. A host with few documents is therefore judged mildly.

Rows: a null text has no words, and so fails. A document without a host is
judged by its own measures alone. Repeated rows count as often as they occur.

Everything here is a DataFrame expression. Repeats inside a text are found by
sorting the text's own window hashes, so texts are never exploded or shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duescope.llm.common import WHITE_SPACE, stored

WINDOW = 3


def _tail(array: Column, start: int, size: Column) -> Column:
    return F.slice(array, start, F.greatest(size, F.lit(0)))


def measured(docs: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id``, ``host`` and the measures of each text.

    ``n_repeat_words`` counts the words that lie in a three-word window which
    the text holds twice or more.
    """
    # An array that a lambda reads is always a column of the step before, and
    # used more than once: the optimizer would otherwise evaluate it per element.
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id", F.col(host).alias("host"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.array_remove(F.split(text, WHITE_SPACE + "+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]")).alias("lines"))
    counted = split.select(
        "doc_id", "host", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("h"))
    n = F.col("n_words").cast("int") - (WINDOW - 1)
    first_two = F.zip_with(_tail(F.col("h"), 1, n), _tail(F.col("h"), 2, n), lambda a, b: F.xxhash64(a, b))
    windows = counted.withColumn("w", F.zip_with(first_two, _tail(F.col("h"), 3, n), lambda a, b: F.xxhash64(a, b)))
    # only texts with a repeated window sort them: neighbours with equal hashes are repeats
    by_hash = windows.withColumn("s", F.when(
        F.size(F.array_distinct("w")) < F.size("w"),
        F.sort_array(F.transform("w", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))))
    pairs = F.zip_with(_tail(F.col("s"), 1, F.size("s") - 1), _tail(F.col("s"), 2, F.size("s") - 1),
                       lambda a, b: F.when(a["w"] == b["w"], F.array(a["i"], b["i"])))
    starts = by_hash.withColumn("starts", F.sort_array(F.array_distinct(
        F.flatten(F.filter(pairs, lambda p: p.isNotNull())))))
    # a window adds the words up to the next repeated window, three at most
    added = F.zip_with("starts", _tail(F.col("starts"), 2, F.size("starts") - 1),
                       lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)).cast("long"))
    repeated = F.coalesce(F.aggregate(added, F.lit(0).cast("long"), lambda total, x: total + x), F.lit(0).cast("long"))
    return starts.select("doc_id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         repeated.alias("n_repeat_words"))


def fails(min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """The rule on one document's measures."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def host_verdicts(judged: DataFrame, max_fail_rate: float = 0.5) -> DataFrame:
    """``host``, ``host_fail_rate`` (shrunk) and ``host_failed`` from rows with
    ``host`` and ``base_failed``.

    The beta prior has the mean and the variance of the hosts' own rates, less
    what chance alone adds to the variance.
    """
    hosts = judged.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("f"))
    rate = F.col("f") / F.col("n")
    row = hosts.agg(F.sum("f") / F.sum("n"), F.var_pop(rate), F.avg(1 / F.col("n"))).first()
    mean = min(max(row[0] or 0.0, 1e-6), 1 - 1e-6)
    by_chance = mean * (1 - mean) * (row[2] or 0.0)
    between = min(max((row[1] or 0.0) - by_chance, 1e-6), 0.99 * mean * (1 - mean))
    weight = mean * (1 - mean) / between - 1
    shrunk = (F.col("f") + mean * weight) / (F.col("n") + weight)
    return hosts.select(F.col("host"), shrunk.alias("host_fail_rate"), (shrunk > max_fail_rate).alias("host_failed"))


def quality_verdicts(docs: DataFrame, host: str = "source", max_fail_rate: float = 0.5) -> DataFrame:
    """Measures, ``base_failed``, the host's shrunk rate and ``kept`` for every
    row of ``docs`` (``doc_id``, ``text`` and the host's column)."""
    judged = stored(measured(docs, host).withColumn("base_failed", fails()), "quality-measures")
    verdicts = host_verdicts(judged, max_fail_rate)
    kept = ~F.col("base_failed") & ~F.coalesce("host_failed", F.lit(False))
    return judged.join(verdicts, "host", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "host_fail_rate", kept.alias("kept"))
