"""A quality classifier: naive Bayes support vectors over n-gram indicators.

Single tokens and pairs of neighbours are hashed to indicators. Each indicator
is scaled by the logarithm of how much more often good documents have it than
poor ones, and a linear hinge-loss model is fitted to the scaled indicators by
dual coordinate descent. A logistic curve, fitted to documents that the model
has not seen, turns its margin into a probability.

Rows: null and empty texts are scored by the model's constant alone. With no
labelled document, or with one class only, all scores are that class's share
(0.5 if there is none). Repeated labels count as often as they occur.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duescope.llm.common import as_bytes, bounded_sample, held_out, map_batches

BUCKETS = 1 << 18
#: Runs of letters and digits, and runs of other signs; bytes over 127 are letters here.
TOKENS = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff\s]+")


def indicators(text: bytes | None) -> np.ndarray:
    """The sorted buckets of a text's tokens and token pairs. All pairs of a
    token with itself are one indicator, as what repeats hardly matters."""
    tokens = TOKENS.findall(text or b"")
    codes = np.fromiter(map(crc32, tokens), dtype=np.uint32, count=len(tokens))
    pairs = (codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]) * np.uint32(0x85EBCA6B) >> np.uint32(3)
    pairs[codes[:-1] == codes[1:]] = 1
    return np.unique(np.concatenate([codes, pairs]) & np.uint32(BUCKETS - 1)).astype(np.int32)


@dataclass
class QualityModel:
    """Weights by bucket, and the curve from margin to probability."""

    weights: np.ndarray
    constant: float
    slope: float
    shift: float

    def margin(self, found: np.ndarray) -> float:
        """A text's indicators have unit length together, so that long texts
        don't outweigh short ones."""
        return self.constant + (float(self.weights[found].sum()) / np.sqrt(len(found)) if len(found) else 0.0)

    def score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(found) + self.shift, -30, 30))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """For each bucket, log(share of it among good rows / among poor ones)."""
    counts = [np.full(BUCKETS, smoothing), np.full(BUCKETS, smoothing)]
    for row, label in zip(rows, good):
        counts[int(label)][row] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def dual_coordinate_descent(rows: list[np.ndarray], good: np.ndarray, ratios: np.ndarray, c: float = 1.0,
                            passes: int = 8, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and constant of the squared-norm hinge-loss model on rows whose
    indicators are scaled by ``ratios`` and the row's length."""
    sign = np.where(good, 1.0, -1.0)
    limit = c * len(good) / (2 * np.maximum(np.where(good, good.sum(), (~good).sum()), 1))  # classes weigh the same
    scaled = [ratios[r] / np.sqrt(max(len(r), 1)) for r in rows]
    norm = np.array([x @ x + 1 for x in scaled])
    alpha, weights, constant = np.zeros(len(rows)), np.zeros(BUCKETS), 0.0
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            gradient = sign[i] * (weights[rows[i]] @ scaled[i] + constant) - 1
            new = min(max(alpha[i] - gradient / norm[i], 0.0), limit[i])
            if step := (new - alpha[i]) * sign[i]:
                weights[rows[i]] += step * scaled[i]
                constant += step
                alpha[i] = new
    return weights * ratios, constant


def logistic_curve(margins: np.ndarray, good: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and shift of the likeliest logistic curve, by Newton's method with
    the targets drawn in by one row a class."""
    n1, n0 = good.sum(), (~good).sum()
    target = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, at = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (p - target))
        at = at - np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(at[0]), 1e-3), float(at[1])


def learn_quality(docs: DataFrame, labels: DataFrame, max_docs: int = 15_000) -> QualityModel:
    """Fit the model to labelled documents outside the held-out fold, a sample of
    about ``max_docs`` of them at most."""
    known = labels.where("quality is not null").where(~held_out(F.col("doc_id")))
    sample = bounded_sample(known.select(F.col("doc_id").alias("labelled_id"), "quality"), "labelled_id", max_docs)

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        return {"good": [q >= 1 for q in batch.column(1).to_pylist()],
                "found": [indicators(t) for t in as_bytes(batch.column(0))]}

    # the sample is bounded by max_docs, so it is small enough to be sent to every task and back
    texts = docs.select("doc_id", "text")
    chosen = texts.join(F.broadcast(sample), texts["doc_id"] == sample["labelled_id"]).select("text", "quality")
    table = map_batches(chosen, rows, "good boolean, found array<int>").toArrow().to_pandas()
    found, good = list(table["found"]), table["good"].to_numpy(dtype=bool)
    if good.all() or not good.any():
        share = float(good.mean()) if len(good) else 0.5
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0, 1.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    apart = np.array([crc32(r.tobytes()) % 5 == 0 for r in found])  # for the curve
    if len(set(good[apart])) < 2 or len(set(good[~apart])) < 2:
        apart = np.zeros(len(good), dtype=bool)
    fit = [r for r, a in zip(found, apart) if not a]
    weights, constant = dual_coordinate_descent(fit, good[~apart], log_count_ratios(fit, good[~apart]))
    model = QualityModel(weights.astype(np.float32), constant, 1.0, 0.0)
    judged = apart if apart.any() else ~apart
    margins = np.array([model.margin(r) for r, a in zip(found, judged) if a])
    model.slope, model.shift = logistic_curve(margins, good[judged])
    return model


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        scores = [shared.value.score(indicators(t)) for t in as_bytes(batch.column(2))]
        return {"doc_id": batch.column(0), "held_out": batch.column(1), "score": scores,
                "predicted": [int(s >= threshold) for s in scores]}

    return map_batches(docs.select("doc_id", held_out(F.col("doc_id")), "text"), rows,
                       "doc_id long, held_out boolean, score double, predicted int")
