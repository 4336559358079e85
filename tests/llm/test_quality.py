"""The quality classifier on held-out texts and its fit against a plain solver.  All texts are made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from panelcraft.llm import ngrams, quality
from panelcraft.session import ensure_checkpoint_dir

SYLLABLES = "ka lo mi tu re sa no pi va de".split()


@pytest.fixture(autouse=True)
def _checkpoints(spark):
    ensure_checkpoint_dir(spark)


def text(rng, good, kind):
    words = ["".join(rng.choices(SYLLABLES, k=3)) for _ in range(30)]
    if good:
        return " ".join(words)
    return " ".join(f"{word}%%" for word in words) if kind else " ".join(f"{word} {word} {word}" for word in words[:10])


def test_held_out_texts(spark):
    rng = random.Random(1)
    good = [rng.random() < 0.8 for _ in range(900)]
    docs = spark.createDataFrame([(i, text(rng, g, i % 2), i) for i, g in enumerate(good)], "doc_id long, text string, good int")
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good) if i < 600] + [(None, 1), (3, None), (10**9, 0)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    rows = docs.where("doc_id >= 600").select("doc_id", quality.scores(model).alias("s")).collect()
    assert sum((row.s >= 0.5) == good[row.doc_id] for row in rows) >= 0.98 * len(rows)
    odd = spark.createDataFrame([(None,), ("",), (" \n",), ("x",), ("long " * 300_000,)], "text string").select(quality.scores(model).alias("s")).collect()
    assert all(0 <= row.s <= 1 for row in odd) and odd[0].s == odd[1].s == odd[2].s


def test_one_kind_of_label(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    for values, score in (([], 0.0), ([(1, 1)], 1.0), ([(1, 0), (2, 0)], 0.0), ([(1, 1), (7, 0)], 1.0)):
        model = quality.fit(docs, spark.createDataFrame(values, "doc_id long, quality int"))
        assert [row[0] for row in docs.select(quality.scores(model)).collect()] == [score, score]


def test_features_are_distinct_slots(monkeypatch):
    one = "Word word WORD other word " + "".join(chr(97 + i * i % 26) for i in range(500))
    whole = set(quality.features(one).tolist())
    assert len(whole) == len(quality.features(one))
    assert whole == set(ngrams.slot_counts("word \x01 \x01 other word " + one.split()[-1], quality.GRAM, quality.BITS)[0].tolist())
    monkeypatch.setattr(ngrams, "PIECE_BYTES", 50)
    assert set(quality.features(one).tolist()) == whole


def test_dual_descent_finds_the_least_loss():
    """At the minimum, the gradient of the loss that was promised vanishes."""
    rng = np.random.default_rng(2)
    good = np.arange(60) % 3 > 0
    documents = [np.flatnonzero(rng.random(20) < (0.5 if g else 0.35)) for g in good]
    scale = quality.log_count_ratios(documents, good)
    weights = quality.fit_hinge(documents, scale, good, most_rounds=5000, tolerance=1e-9)
    gradient = weights.copy()
    for slots, is_good in zip(documents, good, strict=True):
        x, sign = scale[slots] / max(np.linalg.norm(scale[slots]), 1e-9), 1 if is_good else -1
        cost = len(good) / 2 / (good.sum() if is_good else (~good).sum())
        gradient[slots] -= 2 * cost * max(0, 1 - sign * (weights[slots] @ x)) * sign * x
    assert np.abs(gradient).max() < 1e-5
