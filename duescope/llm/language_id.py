"""Language identification as a mixture: how much of a text is in each language.

A language is a distribution over hashed character trigrams, learned from
labelled documents. For one text, expectation-maximisation finds the shares of
the languages that make its trigrams likeliest. A further language is accepted
only if the likelihood gained outweighs a penalty for it, so that names and
loan words don't count as a second language.

The shares only compare the learned languages, so a text in any other one has
them too. What tells it apart is that its trigrams are unlikely in all of them:
each language has a bound below which a passage is not taken to be in it, set on
labelled documents that the distributions were not learned from.

Rows: null texts and texts without a letter are ``und`` with score 0. With no
labelled document to learn from, every text is ``und``. Extra columns are not
read. Repeated rows get equal results.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duescope.llm.common import held_out, map_batches

UNKNOWN = "und"
BUCKETS = 1 << 14
LETTER = re.compile(r"[^\W\d_]")
#: Numbers, keys and addresses: ASCII with a digit, up to the next space or other character.
WITH_DIGIT = re.compile(r"(?<![!-~])[!-/:-~]*+[0-9][!-~]*+")
#: Trigrams of a passage, some fifty words; and how many usual ones are added to it, so that a few odd words weigh little.
PASSAGE, USUAL = 300, 30


def buckets(text: str) -> np.ndarray:
    """The bucket of each trigram of a text, in lower case. A space is added at
    both ends, so that one letter makes a trigram too."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA6B) + codes[2:]
    return (mixed * np.uint32(0xC2B2AE35)) >> np.uint32(18)


def trigrams(text: str) -> np.ndarray:
    """How often each trigram bucket occurs in a text."""
    return np.bincount(buckets(text), minlength=BUCKETS)


@dataclass
class LanguageModel:
    """Trigram probabilities, one row a language, and the ``lowest`` score of a
    passage in each language that has such a bound."""

    languages: list[str]
    probabilities: np.ndarray
    lowest: dict[str, float] = field(default_factory=dict)

    def mixture(self, text: str, penalty: float = 3.0, rounds: int = 30) -> dict[str, float]:
        """The languages of a text with their shares, which add up to 1.

        ``penalty`` is what one more language costs, in units of the logarithm
        of the text's length.
        """
        counts = trigrams(text)
        used = np.flatnonzero(counts)
        counts, given = counts[used], self.probabilities[:, used]
        total = counts.sum()
        alone = np.log(given) @ counts
        chosen = [int(alone.argmax())]
        shares, best = np.ones(1), alone.max()
        if len(self.languages) > 1:
            order = np.argsort(-self._shares(given, counts, rounds)[0], kind="stable").tolist()
            order.remove(chosen[0])
            for more in order:
                tried, likelihood = self._shares(given[chosen + [more]], counts, rounds)
                # trigrams overlap: three of them tell as much as one alone
                if (likelihood - best) / 3 <= penalty * np.log(total + 1):
                    break
                chosen, shares, best = chosen + [more], tried, likelihood
        return {self.languages[k]: float(s) for k, s in zip(chosen, shares)}

    @staticmethod
    def _shares(given: np.ndarray, counts: np.ndarray, rounds: int) -> tuple[np.ndarray, float]:
        shares = np.full(len(given), 1 / len(given))
        for _ in range(rounds):
            mixed = shares @ given
            new = shares * (given @ (counts / mixed)) / counts.sum()
            done = np.abs(new - shares).max() < 1e-3
            shares = new
            if done:
                break
        return shares, float(np.log(shares @ given) @ counts)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the largest share, and that share."""
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0
        mixture = self.mixture(text)
        language = max(mixture, key=mixture.get)
        return language, min(mixture[language], 1.0)

    @cached_property
    def scales(self) -> dict[str, tuple[np.ndarray, float]]:
        """By language, the log-likelihood of each trigram and the usual one."""
        return {k: (np.log(p), float(p @ np.log(p))) for k, p in zip(self.languages, self.probabilities)}

    def passages(self, text: str, language: str) -> tuple[np.ndarray, np.ndarray]:
        """The log-likelihood per trigram of each passage of a text in a language,
        and the trigrams of each. Numbers, keys and addresses are in no language
        and don't count, unless there is nothing else."""
        words = WITH_DIGIT.sub(" ", text)
        found = buckets(words if LETTER.search(words) else text)
        logs, usual = self.scales[language]
        starts = np.arange(0, len(found), PASSAGE)
        sizes = np.diff(starts, append=len(found))
        return (np.add.reduceat(logs[found], starts) + USUAL * usual) / (sizes + USUAL), sizes

    def known_share(self, text: str | None) -> float:
        """The share of the main language of a text, or of its passages that are
        likely in one of its languages if that is less."""
        if not text or not self.languages or not LETTER.search(text):
            return 0.0
        mixture = self.mixture(text)
        likely = False
        for language in mixture:
            scores, sizes = self.passages(text, language)
            likely |= scores >= self.lowest.get(language, -np.inf)
        return min(max(mixture.values()), float(sizes @ likely / sizes.sum()))


def learn_languages(docs: DataFrame, smoothing: float = 0.5, bounds: bool = True) -> LanguageModel:
    """Fit trigram distributions to all labelled documents outside the held-out
    fold, so that rare languages are learned too. ``bounds`` adds what tells texts
    in none of them: half of these documents is scored by what the others teach."""
    learned = docs.where("lang is not null and text is not null").where(~held_out(F.col("doc_id"))).select(
        "text", "lang", (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("aside"))

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        counts: dict[tuple[str, bool], np.ndarray] = {}
        for text, *kind in zip(*(c.to_pylist() for c in batch.columns)):
            counts[tuple(kind)] = counts.get(tuple(kind), 0) + trigrams(text)
        used = {k: np.flatnonzero(n) for k, n in counts.items()}
        return {"lang": [k[0] for k, at in used.items() for _ in at], "aside": [k[1] for k, at in used.items() for _ in at],
                "bucket": [x for at in used.values() for x in at.tolist()],
                "n": [x for k, at in used.items() for x in counts[k][at].tolist()]}

    # languages x buckets rows at most, twice
    counted = (map_batches(learned, rows, "lang string, aside boolean, bucket int, n long")
               .groupBy("lang", "aside", "bucket").agg(F.sum("n").alias("n")).toPandas())

    def fitted(part: pd.DataFrame) -> LanguageModel:
        languages = sorted(part["lang"].unique())
        table = np.full((len(languages), BUCKETS), smoothing)
        np.add.at(table, (np.searchsorted(languages, part["lang"]) if languages else [], part["bucket"].astype(int)), part["n"])
        return LanguageModel(languages, table / table.sum(axis=1, keepdims=True))

    model = fitted(counted)
    if bounds:
        model.lowest = _lowest_scores(learned.where("aside"), fitted(counted[~counted["aside"].astype(bool)]))
    return model


def _lowest_scores(labelled: DataFrame, model: LanguageModel) -> dict[str, float]:
    """For each language, a bound three times as far below the median of its
    passages as their lowest hundredth is: clean passages stay, and a few wrong
    labels don't move it."""
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {"lang": [], "score": []}
        for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if LETTER.search(text):
                scores = shared.value.passages(text, lang)[0].tolist()
                out["lang"] += [lang] * len(scores)
                out["score"] += scores
        return out

    found = (map_batches(labelled.where(F.col("lang").isin(model.languages)).select("text", "lang"), rows,
                         "lang string, score double")
             .groupBy("lang").agg(F.percentile_approx("score", [0.01, 0.5]).alias("at")).collect())  # one row a language
    return {r["lang"]: 3 * r["at"][0] - 2 * r["at"][1] for r in found}


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        found = [shared.value.predict(t) for t in batch.column(2).to_pylist()]
        return {"doc_id": batch.column(0), "held_out": batch.column(1),
                "lang_pred": [x[0] for x in found], "score": [x[1] for x in found]}

    return map_batches(docs.select("doc_id", held_out(F.col("doc_id")), "text"), rows,
                       "doc_id long, held_out boolean, lang_pred string, score double")


def in_known_language(docs: DataFrame, model: LanguageModel, min_share: float = 0.3) -> DataFrame:
    """The rows of ``docs`` of which one known language makes up ``min_share``
    or more. Texts in two or three languages stay; texts without words go, and
    so do texts in a language that is not known or in none. A model without
    languages can't tell any of that, so all rows stay."""
    if not model.languages:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def known(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shared.value.known_share(t) >= min_share)

    return docs.where(F.pandas_udf(known, "boolean")("text"))
