"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Only some toxic documents are confirmed as such; everything else is unlabelled, toxic ones
included.  Non-negative positive-unlabelled learning fits a classifier to that: with class prior
``p``, the risk of calling a text clean is estimated as ``U - p * P``, the mean loss over unlabelled
texts less the toxic ones' share in it, and kept from falling below zero.

A text's evidence is the mean of its n-grams' squared weights, one for each hashed run of five bytes; a
logistic of its logarithm is the probability.  Spark counts in how many sampled documents each n-gram
occurs.  Those more common in toxic ones start with the logarithm of how much more, and all weights and the
logistic are then trained by the non-negative risk, in numpy on the driver.  There are two such classifiers.
Each counts its n-grams in one half of the sample and is trained on the other, so none is judged on the
documents that its n-grams were chosen by.  Every whole text is then scored inside the tasks; the score is
the mean of both probabilities.

Null and empty texts have no evidence and get the score of a text without any.  Labels that are
null count as missing; a document with several labels is toxic if one says so.  Without confirmed toxic
documents in both halves of the sample every score is 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.llm import ngrams
from panelcraft.llm.sampling import smallest_hashes

GRAM = 5
BITS = 18
#: Evidence below this log-ratio is taken for chance.
CHANCE = 0.3
#: Documents that an n-gram must exceed its expected number by before its log-ratio counts fully.
SHRINK = 5.0
#: Evidence this small makes no difference.
LEAST_EVIDENCE = 1e-3
#: A longer text is learned from with an even choice of this many n-grams; it is scored with all of them.
MOST_SAMPLED_SLOTS = 1024


@dataclass(frozen=True)
class Model:
    """Two classifiers: squared weight of each slot by column, slope and bias of the logistic."""

    evidence: np.ndarray
    slope: np.ndarray
    bias: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        means, _ = ngrams.mean_of_weights(texts, self.evidence, GRAM)
        return _logistic(self.slope * _feature(means) + self.bias).mean(axis=1)


def _feature(mean: np.ndarray) -> np.ndarray:
    return np.log(mean + LEAST_EVIDENCE) - np.log(LEAST_EVIDENCE)


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit(docs: DataFrame, labels: DataFrame, confirmed_rows: int = 8000, unlabelled_rows: int = 20000) -> Model | None:
    """A model from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    It learns from at most ``confirmed_rows`` confirmed toxic documents and, as unlabelled text,
    ``unlabelled_rows`` of all documents: those with the smallest hashes of their ids.  The class prior is the share of toxic ones among
    all labelled documents.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = known.agg(F.avg((F.col("toxic") > 0).cast("double"))).first()[0]
    if not prior:
        return None
    confirmed = smallest_hashes(known.where("toxic > 0"), "doc_id", confirmed_rows)
    unlabelled = smallest_hashes(docs, "doc_id", unlabelled_rows)
    chosen = confirmed.withColumn("confirmed", F.lit(1)).union(unlabelled.withColumn("confirmed", F.lit(0)))
    # At most confirmed_rows + unlabelled_rows pairs of an id and a flag, so they fit any executor.
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("text", (F.col("confirmed") * 2 + F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))).cast("int").alias("part"))
        .persist()
    )
    try:
        counts = sample.mapInArrow(_slot_documents, "slot int, part0 long, part1 long, part2 long, part3 long")
        counts = counts.groupBy("slot").agg(*(F.sum(f"part{p}").alias(f"part{p}") for p in range(4))).toPandas()
        sizes = {row["part"]: row["count"] for row in sample.groupBy("part").count().collect()}
        if len(sizes) < 4:
            return None
        weights = np.zeros((1 << BITS, 2), np.float32)
        for half in range(2):
            toxic, other = counts[f"part{2 + half}"], counts[f"part{half}"]
            ratio = np.log((toxic + SHRINK) / (other * sizes[2 + half] / sizes[half] + SHRINK))
            weights[counts["slot"], half] = np.maximum(ratio - CHANCE, 0)
        found = sample.select("part", _weighted_slots(weights > 0)("text", "part").alias("found")).select("part", "found.*").toArrow()
    finally:
        sample.unpersist()
    part, slots, shares = (found[name].combine_chunks() for name in ("part", "slots", "shares"))
    lengths = np.diff(slots.offsets.to_numpy())
    part, slots, shares = part.to_numpy(), slots.flatten().to_numpy(), shares.flatten().to_numpy()
    fitted = []
    for half in range(2):
        # Judged on the other half of the sample.
        judged = part % 2 != half
        entries = np.repeat(judged, lengths)
        rows = np.repeat(np.arange(judged.sum()), lengths[judged])
        weights[:, half], slope, bias = train(rows, slots[entries], shares[entries], part[judged] >= 2, weights[:, half], prior)
        fitted.append((slope, bias))
    slope, bias = np.array(fitted).T
    return Model(weights**2, slope, bias)


def _weighted_slots(weighted: np.ndarray) -> Callable[..., Column]:
    """Per text, the slots that have a weight in the classifier trained on it, and their shares of its n-grams."""

    def found(text: str | None, half: int) -> tuple[np.ndarray, np.ndarray]:
        slots, counts = ngrams.slot_counts(text, GRAM, BITS)
        chosen = np.flatnonzero(weighted[slots, 1 - half])
        step = -(-len(chosen) // MOST_SAMPLED_SLOTS) or 1
        return slots[chosen[::step]], counts[chosen[::step]] * np.float32(step / max(counts.sum(), 1))

    def every(texts: pd.Series, parts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([found(text, part % 2) for text, part in zip(texts, parts, strict=True)], columns=["slots", "shares"])

    return F.pandas_udf(every, "slots array<int>, shares array<float>")


def _slot_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each slot, the number of this task's documents with an n-gram in it, by part of the sample."""
    seen = np.zeros((4, 1 << BITS), np.int64)
    for batch in batches:
        for text, part in zip(batch.column("text"), batch.column("part").to_pylist(), strict=True):
            seen[part, ngrams.slot_counts(text.as_py(), GRAM, BITS)[0]] += 1
    filled = np.flatnonzero(seen.any(axis=0))
    yield pa.RecordBatch.from_pydict({"slot": filled.astype(np.int32)} | {f"part{p}": seen[p, filled] for p in range(4)})


def risk_slope(margins: np.ndarray, confirmed: np.ndarray, prior: float) -> np.ndarray:
    """How the non-negative risk changes with the margin of each document.

    Documents that are not ``confirmed`` are a sample of all texts, toxic ones included.  Where the risk of
    calling texts clean has fallen below zero, its own slope is followed back up instead.
    """
    toxic = np.where(confirmed, prior / max(confirmed.sum(), 1), 0.0)
    whole = np.where(confirmed, 0.0, 1 / max((~confirmed).sum(), 1))
    p = _logistic(margins)
    clean_risk = (whole - toxic) @ np.logaddexp(0, margins)
    clean = (whole - toxic) * p
    return clean + toxic * (p - 1) if clean_risk >= 0 else -clean


def fit_non_negative(seen: np.ndarray, confirmed: np.ndarray, prior: float, steps: int = 3000) -> tuple[float, float]:
    """Slope and bias of a logistic in one feature that minimise the non-negative risk."""
    centre, scale = seen[~confirmed].mean(), max(seen[~confirmed].std(), 1e-3)
    x = (seen - centre) / scale
    slope, bias = 1.0, -1.0
    moved = np.full(2, 1e-8)
    for _ in range(steps):
        by_margin = risk_slope(slope * x + bias, confirmed, prior)
        step = np.array([by_margin @ x, by_margin.sum()])
        moved += step**2
        slope, bias = np.array([slope, bias]) - 0.3 * step / np.sqrt(moved)
    return slope / scale, bias - slope * centre / scale


def train(
    rows: np.ndarray, slots: np.ndarray, shares: np.ndarray, confirmed: np.ndarray, weights: np.ndarray, prior: float, steps: int = 200
) -> tuple[np.ndarray, float, float]:
    """Weights of all slots, slope and bias that minimise the non-negative risk, from given weights.

    Document ``rows[i]`` has the share ``shares[i]`` of its n-grams in ``slots[i]``.
    """
    used, at = np.unique(slots, return_inverse=True)
    learned = weights[used].astype(float)

    def evidence() -> np.ndarray:
        return np.bincount(rows, learned[at] ** 2 * shares, len(confirmed))

    slope, bias = fit_non_negative(_feature(evidence()), confirmed, prior)
    moved, moved_logistic = np.full(len(used), 1e-12), np.full(2, 1e-8)
    for _ in range(steps):
        mean = evidence()
        seen = _feature(mean)
        by_margin = risk_slope(slope * seen + bias, confirmed, prior)
        by_evidence = by_margin * slope / (mean + LEAST_EVIDENCE)
        step = 2 * learned * np.bincount(at, by_evidence[rows] * shares, len(used))
        moved += step**2
        learned = np.maximum(learned - 0.1 * step / np.sqrt(moved), 0)
        step = np.array([by_margin @ seen, by_margin.sum()])
        moved_logistic += step**2
        slope, bias = np.array([slope, bias]) - 0.05 * step / np.sqrt(moved_logistic)
    # A slot that no text of this half holds keeps its weight.
    trained = weights.copy()
    trained[used] = learned
    return trained, slope, bias


def scores(model: Model | None, text: str = "text") -> Column:
    """The toxicity of each whole text, from 0 to 1."""
    if model is None:
        return F.lit(0.0)

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(list(texts)))

    return F.pandas_udf(score, "double")(text)
