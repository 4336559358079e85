"""Language identification by averaged subword embeddings and a linear softmax.

A text is the mean of the embeddings of its hashed runs of three bytes; a linear softmax turns that
mean into one probability per language.  Both are trained together by stochastic gradient descent
in numpy, on a bounded sample that Spark draws evenly from the languages.  A part of the sample is
kept back to calibrate the model: one temperature for all scores, and the score below which a
prediction counts as rejected, the lowest that leaves the accepted ones as accurate as asked.

Texts that are null or have no letter are ``und`` with score 0, and rejected.  Documents without a
language teach nothing; without any language in the sample every text is ``und``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.llm import ngrams
from panelcraft.llm.sampling import hash_bound

GRAM = 3
BITS = 16
WIDTH = 8
UNDETERMINED = "und"
#: A long text may fill every slot, so the sample has room for fewer of them.
LONG_TEXTS = 2000
LETTER = re.compile(r"[^\W\d_]")


@dataclass(frozen=True)
class Model:
    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        means, _ = ngrams.mean_of_weights(texts, self.embeddings, GRAM)
        return _softmax((means @ self.weights + self.bias) / self.temperature)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def fit(docs: DataFrame, sample_rows: int = 8000, sample_bytes: int = 20_000, accuracy: float = 0.99) -> Model | None:
    """A model from ``docs`` (text, lang).

    It learns from at most ``sample_rows`` documents, the same number from every language and 1,000 at
    most; of a language, those whose texts have the smallest hashes.  Texts of more than ``sample_bytes``
    bytes are taken, as a whole, where a language has too few shorter ones.
    """
    known = docs.where("lang is not null and text is not null").withColumn("long", F.octet_length("text") > sample_bytes)
    order = F.xxhash64("text")
    sizes = known.groupBy("lang", "long").agg(F.approx_count_distinct(order, 0.02).alias("texts")).limit(2 * sample_rows).collect()
    if not sizes:
        return None
    languages = sorted({row["lang"] for row in sizes})
    each = min(1000, max(1, sample_rows // len(languages)))
    short = {row["lang"]: row["texts"] for row in sizes if not row["long"]}
    most_long = max(1, LONG_TEXTS // len(languages))
    wanted = [min(each - short.get(row["lang"], 0), most_long) if row["long"] else each for row in sizes]
    # Only texts with hashes below their language's bound are shuffled: about half as many again as are
    # chosen, however many there are.  Two bounds at most for each language, so they fit any executor.
    bounds = [(row["lang"], row["long"], rows, hash_bound(rows, row["texts"])) for row, rows in zip(sizes, wanted, strict=True) if rows > 0]
    bounds = docs.sparkSession.createDataFrame(bounds, "lang string, long boolean, wanted int, bound long")
    low = known.select("lang", "long", "text", order.alias("order")).join(F.broadcast(bounds), ["lang", "long"]).where("order <= bound")
    first = Window.partitionBy("lang", "long").orderBy("order")
    sample = low.dropDuplicates(["lang", "order"]).withColumn("rank", F.row_number().over(first)).where("rank <= wanted")

    def features(texts: pd.Series) -> pd.DataFrame:
        counts = [ngrams.slot_counts(text, GRAM, BITS) for text in texts]
        return pd.DataFrame({"slots": [slots for slots, _ in counts], "shares": [n / max(n.sum(), 1) for _, n in counts]})

    counted = F.pandas_udf(features, "slots array<int>, shares array<float>")("text").alias("counted")
    rows = sample.select("lang", "order", counted).select("lang", "order", "counted.*").toPandas()
    rows = rows.sort_values(["order", "lang"], ignore_index=True)
    target = np.searchsorted(languages, rows["lang"].to_numpy(str))
    kept_back = np.arange(len(rows)) % 5 == 4
    model = _train(rows[~kept_back], target[~kept_back], languages)
    return _calibrate(model, rows[kept_back], target[kept_back], accuracy) if kept_back.any() else model


def _flat(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All slots, their shares and the row each belongs to."""
    lengths = rows["slots"].map(len).to_numpy()
    if not lengths.sum():
        return np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
    return np.concatenate(rows["slots"].to_list()), np.concatenate(rows["shares"].to_list()), np.repeat(np.arange(len(rows)), lengths)


def _mean_embedding(flat: tuple[np.ndarray, np.ndarray, np.ndarray], embeddings: np.ndarray, rows: int) -> np.ndarray:
    slots, shares, row = flat
    return np.column_stack([np.bincount(row, shares * embeddings[slots, k], rows) for k in range(embeddings.shape[1])])


def _train(rows: pd.DataFrame, target: np.ndarray, languages: list[str], epochs: int = 6, batch: int = 64, rate: float = 0.5) -> Model:
    """Stochastic gradient descent on the cross-entropy, the rate falling to zero."""
    rng = np.random.default_rng(0)
    embeddings = rng.normal(0, 0.1, (1 << BITS, WIDTH)).astype(np.float32)
    weights, bias = rng.normal(0, 1, (WIDTH, len(languages))), np.zeros(len(languages))
    steps, done = epochs * -(-len(rows) // batch), 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            slots, shares, row = flat = _flat(rows.iloc[chosen])
            mean = _mean_embedding(flat, embeddings, len(chosen))
            error = _softmax(mean @ weights + bias)
            error[np.arange(len(chosen)), target[chosen]] -= 1
            error /= len(chosen)
            pull = error @ weights.T
            step = rate * (1 - done / steps)
            weights -= step * mean.T @ error
            bias -= step * error.sum(axis=0)
            # A slot's share in a text is about a thousandth, so embeddings take larger steps.
            filled, place = np.unique(slots, return_inverse=True)
            for k in range(WIDTH):
                embeddings[filled, k] -= 100 * step * np.bincount(place, shares * pull[row, k], len(filled))
            done += 1
    return Model(languages, embeddings, weights, bias)


def _calibrate(model: Model, rows: pd.DataFrame, target: np.ndarray, accuracy: float) -> Model:
    """The temperature of the highest likelihood, and the least score that keeps ``accuracy``."""
    logits = _mean_embedding(_flat(rows), model.embeddings, len(rows)) @ model.weights + model.bias
    likelihood = lambda t: np.log(np.maximum(_softmax(logits / t)[np.arange(len(rows)), target], 1e-12)).mean()
    temperature = float(max(np.geomspace(0.1, 10, 41), key=likelihood))
    probability = _softmax(logits / temperature)
    score, right = probability.max(axis=1), probability.argmax(axis=1) == target
    order = np.argsort(-score, kind="stable")
    accurate = np.flatnonzero(np.cumsum(right[order]) >= accuracy * np.arange(1, len(order) + 1))
    least = float(score[order[accurate[-1]]]) if len(accurate) else 1.0
    return Model(model.languages, model.embeddings, model.weights, model.bias, temperature, least)


def predictions(model: Model | None, text: str = "text") -> Column:
    """A struct for each whole text: ``lang`` (the likeliest language), ``score`` and ``rejected``."""

    def predict(texts: pd.Series) -> pd.DataFrame:
        lettered = np.array([bool(text and LETTER.search(text)) for text in texts], bool)
        lang, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        if model is not None and lettered.any():
            probability = model.probabilities([text for text, has in zip(texts, lettered, strict=True) if has])
            lang[lettered] = np.array(model.languages, object)[probability.argmax(axis=1)]
            score[lettered] = probability.max(axis=1)
        rejected = ~lettered | (score < (model.least_score if model else 1))
        return pd.DataFrame({"lang": lang, "score": score, "rejected": rejected})

    return F.pandas_udf(predict, "lang string, score double, rejected boolean")(text)
