"""URL filtering by rules and, where none fits, by two character models.

Addresses that the rules accept and those that they reject each train a
smoothed variable-order Markov model of characters. The difference of the two
log-likelihoods, per character, judges all other addresses; the cut is set on
rule-judged addresses that the models have not seen.

Letters in either case, digits and the signs that part addresses are a symbol
each, all other bytes are one, and a context has three symbols at most. So a
model has at most 48^4 counts, however many addresses there are.

Rows: a null address, or one without ``://``, has an empty host and path, fits
no rule and is allowed unless its characters say otherwise. Without addresses
of both verdicts to learn from, what no rule blocks is allowed.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duescope.llm.common import as_bytes, map_batches

ALLOW, BLOCK = "allow", "block"
#: Letters in either case, digits and the signs that part addresses. Anything else is the last symbol.
ALPHABET = string.ascii_lowercase + string.digits + "./-_?&=#%+:"
SYMBOLS, ORDER = len(ALPHABET) + 1, 4
SYMBOL_OF_BYTE = bytes(ALPHABET.find(chr(b).lower()) % SYMBOLS if b < 128 else SYMBOLS - 1 for b in range(256))
BEFORE = bytes([ALPHABET.index("/")]) * (ORDER - 1)


def grams(url: bytes | None) -> np.ndarray:
    """For each character after the scheme, its symbol and the three before it as
    one number. Slashes stand before the first character."""
    text = (url or b"").partition(b"://")
    codes = np.frombuffer(BEFORE + (text[2] or text[0]).translate(SYMBOL_OF_BYTE), np.uint8).astype(np.int32)
    return ((codes[:-3] * SYMBOLS + codes[1:-2]) * SYMBOLS + codes[2:-1]) * SYMBOLS + codes[3:]


def log_probabilities(counts: np.ndarray, weight: float = 4.0) -> np.ndarray:
    """log P(character | three before it) for each gram. Each order leans on the
    one below with the weight of ``weight`` observations."""
    table = counts.reshape([SYMBOLS] * ORDER)
    p: np.ndarray = np.full(SYMBOLS, 1 / SYMBOLS, np.float32)
    for length in range(1, ORDER + 1):
        seen = table.sum(axis=tuple(range(ORDER - length)))
        p = (seen + weight * p) / (seen.sum(axis=-1, keepdims=True) + weight)
    return np.log(p).reshape(-1)


@dataclass
class UrlModel:
    """``ratios``: log-likelihood difference by gram, positive for accepted;
    addresses below ``cut`` per character are blocked."""

    ratios: np.ndarray
    cut: float

    def score(self, url: bytes | None) -> float:
        found = grams(url)
        return float(self.ratios[found].mean()) if len(found) else 0.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of an address; both empty if it
    is null or has no ``://``."""
    parts = "(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits, or null. A rule fits
    its host and all subdomains where the path starts with the rule's."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        of_host, slash, of_path = rule.partition("/")
        fits.append(F.when(((host == of_host) | host.endswith("." + of_host)) & path.startswith(slash + of_path),
                           F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def learn_urls(ruled: DataFrame) -> UrlModel:
    """Fit both models and the cut to rows with ``url`` and ``accepted``."""
    part = F.pmod(F.xxhash64("url"), F.lit(5))
    ruled = ruled.where("url is not null")

    def counted(batch: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {"accepted": [], "gram": [], "n": []}
        accepted = np.array(batch.column(1).to_pylist(), dtype=bool)
        found = [grams(u) for u in as_bytes(batch.column(0))]
        for side in (True, False):
            own = [f for f, a in zip(found, accepted) if a == side]
            gram, n = np.unique(np.concatenate(own), return_counts=True) if own else (np.empty(0), np.empty(0))
            out["accepted"] += [side] * len(gram)
            out["gram"] += gram.tolist()
            out["n"] += n.tolist()
        return out

    grouped = (map_batches(ruled.where(part != 0).select("url", "accepted"), counted,
                           "accepted boolean, gram int, n long")
               .groupBy("accepted", "gram").agg(F.sum("n").alias("n")).toPandas())  # 2 * 48^4 rows at most
    if grouped["accepted"].nunique() < 2:
        return UrlModel(np.zeros(SYMBOLS ** ORDER, np.float32), -np.inf)
    tables = []
    for side in (True, False):
        own = grouped[grouped["accepted"].astype(bool) == side]
        counts = np.zeros(SYMBOLS ** ORDER, np.float32)
        counts[own["gram"].astype(int)] = own["n"]
        tables.append(log_probabilities(counts))
    model = UrlModel(tables[0] - tables[1], 0.0)
    # scores in steps of 1/100 per side: at most 2 * 4001 rows
    bins = (scored(ruled.where(part == 0).select(F.lit(0).cast("long"), "url", "accepted"), model)
            .groupBy("extra", F.round(F.greatest(F.least("score", F.lit(20.0)), F.lit(-20.0)), 2).alias("at"))
            .count().toPandas())
    if bins["extra"].nunique() == 2:
        model.cut = _best_cut(bins)
    return model


def _best_cut(bins: pd.DataFrame) -> float:
    """The score that tells both sides apart best, each side weighing the same.
    It is never above zero: what is likelier an accepted address is allowed."""
    sides = [bins[bins["extra"].astype(bool) == side] for side in (True, False)]
    kept = [lambda cut, s=s: s.loc[s["at"] >= cut, "count"].sum() / s["count"].sum() for s in sides]
    cuts = sorted({float(x) for x in bins["at"]})
    return min(max(cuts, key=lambda cut: kept[0](cut) - kept[1](cut)) - 0.005, 0.0)


def scored(rows: DataFrame, model: UrlModel) -> DataFrame:
    """``id``, ``extra`` (the third column of ``rows``, a boolean) and ``score``
    for rows of an id, an address and a boolean."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        return {"id": batch.column(0), "extra": batch.column(2),
                "score": [shared.value.score(u) for u in as_bytes(batch.column(1))]}

    return map_batches(rows, run, "id long, extra boolean, score double")


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``score`` (per character,
    positive for what resembles accepted addresses) and ``verdict``."""
    host, path = host_and_path(F.col("url"))
    ruled = pages.select("page_id", "url", host.alias("host"), path.alias("path")).select(
        "*", fitting_rule(F.col("host"), F.col("path"), [*allow, *block]).alias("rule"))
    accepted = F.col("rule").isin(list(allow))
    model = learn_urls(ruled.where("rule is not null").select("url", accepted.alias("accepted")))
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def score(urls: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(u.encode() if u else None) for u in urls], dtype=float)

    likely = F.when(F.col("score") >= float(model.cut), ALLOW).otherwise(BLOCK)
    return ruled.withColumn("score", F.pandas_udf(score, "double")("url")).select(
        "page_id", "host", "path", "rule", "score",
        F.when(F.col("rule").isNull(), likely).when(accepted, ALLOW).otherwise(BLOCK).alias("verdict"))
