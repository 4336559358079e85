"""Quality of documents, learned from labelled ones by a naive Bayes support vector machine.

A text's features say which hashed runs of five bytes it holds, not how often.  Each is scaled by
the logarithm of how much more common it is in good documents than in poor ones, and the whole
vector to length one, so that long texts weigh no more than short ones.  A linear model is then fitted
to the hinge loss by dual coordinate descent.  Before that, a word that only repeats the one before
it is written as one sign, so that stammering text looks alike whatever its words are.

Spark draws the sample, finds its features and scores every whole text inside the tasks; the driver
fits the model in numpy.  The score is a probability, calibrated on sampled documents that the
model was not fitted on.  Null and empty texts get the score of a text without features.  Labels that
are null count as missing; a document with several labels is good if one says so.  With one kind of label only,
every score is that label; without any it is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.llm import ngrams
from panelcraft.llm.sampling import smallest_hashes

GRAM = 5
BITS = 18
REPEATED = "\x01"
#: Added to each feature's count of documents.
SMOOTH = 1.0
#: A longer text is sampled with an even choice of this many features; it is scored with all of them.
MOST_SAMPLED_FEATURES = 4096
FOLDS = 5


def features(text: str | None) -> np.ndarray:
    """The distinct slots that a whole text fills."""
    words = (text or "").lower().split()
    signs = [REPEATED if word == before else word for before, word in zip([None, *words], words)]
    found = []
    for data, _, starts in ngrams.pieces([" ".join(signs)], GRAM):
        for start, end in zip(starts[:-1], starts[1:], strict=True):
            slots = ngrams.slots(data[start:end], GRAM, BITS)
            places, last = np.arange(len(slots)), np.empty(1 << BITS, np.int64)
            last[slots] = places
            # Of equal slots, only the last finds its own place again.
            found.append(slots[last[slots] == places])
    return found[0] if len(found) == 1 else np.unique(np.concatenate(found))


def log_count_ratios(documents: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each slot, the logarithm of its share among good documents over that among poor ones."""
    counts = np.full((2, 1 << BITS), SMOOTH)
    for slots, is_good in zip(documents, good, strict=True):
        counts[int(is_good), slots] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_hinge(documents: list[np.ndarray], scale: np.ndarray, good: np.ndarray, penalty: float = 1.0, most_rounds: int = 30, tolerance: float = 0.01) -> np.ndarray:
    """Weights that minimise ``|w|^2 / 2`` plus ``penalty`` times the squared hinge loss of each document.

    Each step solves the dual problem for one document exactly.  Both kinds of documents weigh the same in total.
    """
    sign = np.where(good, 1.0, -1.0)
    costs = penalty * len(good) / 2 / np.where(good, max(good.sum(), 1), max((~good).sum(), 1))
    rows = [_unit(scale[slots]) for slots in documents]
    weights, dual = np.zeros(len(scale)), np.zeros(len(good))
    rng = np.random.default_rng(0)
    for _ in range(most_rounds):
        largest = 0.0
        for i in rng.permutation(len(good)):
            if not len(rows[i]):
                continue
            gradient = sign[i] * (weights[documents[i]] @ rows[i]) - 1 + dual[i] / (2 * costs[i])
            moved = max(dual[i] - gradient / (1 + 1 / (2 * costs[i])), 0.0)
            if (step := moved - dual[i]) != 0:
                weights[documents[i]] += step * sign[i] * rows[i]
                dual[i] = moved
                largest = max(largest, abs(step))
        if largest < tolerance:
            break
    return weights


def _unit(values: np.ndarray) -> np.ndarray:
    return values / max(np.sqrt(values @ values), 1e-9)


@dataclass(frozen=True)
class Model:
    """``scale`` holds the log-count ratios, ``weights`` the linear model over the scaled features."""

    scale: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    bias: float = 0.0

    def margin(self, slots: np.ndarray) -> float:
        return float(_unit(self.scale[slots]) @ self.weights[slots]) if len(slots) else 0.0

    def score(self, slots: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(slots) + self.bias, -40, 40))))


def _calibrated(margins: np.ndarray, good: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and bias of the logistic that fits the margins, by Newton steps."""
    # Targets a little inside 0 and 1 keep the slope finite when the kinds are fully apart.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.column_stack([margins, np.ones(len(margins))])
    found = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -40, 40)))
        slope = x.T @ (weights * (p - target)) + 1e-3 * found
        found = found - np.linalg.solve((x.T * (weights * p * (1 - p))) @ x + 1e-3 * np.eye(2), slope)
    return float(found[0]), float(found[1])


def fit(docs: DataFrame, labels: DataFrame, rows: int = 3000) -> Model | float:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality), or the only score there is.

    It learns from at most ``rows`` documents of each kind: those with the smallest hashes of their ids.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.max("quality") > 0).alias("good")).persist()
    try:
        sizes = dict(known.groupBy("good").count().collect())
        if len(sizes) < 2:
            return float(next(iter(sizes), 0.0))
        chosen = [smallest_hashes(known.where(F.col("good") == good), "doc_id", rows).withColumn("good", F.lit(good)) for good in (False, True)]
        slots = F.pandas_udf(lambda texts: pd.Series([_sampled(text) for text in texts]), "array<int>")
        # At most two times ``rows`` pairs of an id and a flag, so they fit any executor.
        sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
        found = sample.select("doc_id", "good", slots("text").alias("slots")).toPandas().sort_values("doc_id")
    finally:
        known.unpersist()
    documents, good = [np.array(slots, np.int32) for slots in found["slots"]], found["good"].to_numpy(bool)
    if len(set(good)) < 2:
        return float(good.any())
    fifth = np.arange(len(good)) % FOLDS == 0
    learned, judged = np.flatnonzero(~fifth), np.flatnonzero(fifth)
    if min(len(set(good[learned])), len(set(good[judged]))) < 2:
        learned = judged = np.arange(len(good))
    scale = log_count_ratios([documents[i] for i in learned], good[learned])
    fitted = Model(scale, fit_hinge([documents[i] for i in learned], scale, good[learned]))
    margins = np.array([fitted.margin(documents[i]) for i in judged])
    # Each kind counts as often as among all labelled documents.
    shares = np.where(good[judged], sizes[True] / good.sum(), sizes[False] / (~good).sum())
    slope, bias = _calibrated(margins, good[judged], shares / shares.mean())
    return Model(scale.astype(np.float32), fitted.weights.astype(np.float32), slope, bias)


def _sampled(text: str | None) -> np.ndarray:
    slots = features(text)
    return np.sort(slots)[:: -(-len(slots) // MOST_SAMPLED_FEATURES) or 1].astype(np.int32)


def scores(model: Model | float, text: str = "text") -> Column:
    """How likely each whole text is a good one, from 0 to 1."""
    if isinstance(model, float):
        return F.lit(model)
    return F.pandas_udf(lambda texts: pd.Series([model.score(features(t)) for t in texts], dtype=float), "double")(text)
