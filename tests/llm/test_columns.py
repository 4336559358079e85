"""Callers' columns survive every text operator whatever they are called, and repeated words stay cheap."""

from __future__ import annotations

import re
from pathlib import Path

import numpy as np
import pytest
from panelcraft import llm
from panelcraft.llm import decontamination, lines, mixing, pseudonyms, sharding, simhash
from panelcraft.session import ensure_checkpoint_dir, new_work_dir
from pyspark.sql import functions as F


def test_columns_named_like_working_ones(spark):
    ensure_checkpoint_dir(spark)
    source = "".join(path.read_text() for path in Path(llm.__path__[0]).glob("*.py"))
    names = sorted(set(re.findall(r'"(_[a-z]+(?:_[a-z]+)*)"', source)) | {"party", "order", "start", "row", "a.b"})
    assert {"_hash", "_shards", "_copy", "_stripped", "_found"} <= set(names)
    rows = [(i, f"text number {i} of all", "s") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs = docs.select("doc_id", *(F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in names), "text", "source")
    weights = spark.createDataFrame([("s", 1)], "source string, weight int")
    items = spark.createDataFrame([(1, "none of these")], "item_id long, text string")
    index = lines.LineIndex(spark, new_work_dir(spark, "lines"))
    for kept in (sharding.assign_shards(docs, 1000), mixing.take(docs, weights), index.insert(docs), pseudonyms.pseudonymise(docs, "made-up key"),
                 simhash.keep_first(docs, 3, 0), decontamination.without_benchmark(docs, items)):
        assert kept.columns[: len(docs.columns)] == docs.columns
        found = kept.collect()
        assert found and all(row[name] == f"{name}{row.doc_id}" for row in found for name in names)


def test_an_empty_line_index(spark):
    ensure_checkpoint_dir(spark)
    index = lines.LineIndex(spark, new_work_dir(spark, "lines"))
    docs = spark.createDataFrame([(1, "some line of text"), (2, "some line of text")], "doc_id long, text string")
    index.delete(docs)
    assert [row.n_dropped for row in index.apply(docs).collect()] == [0, 0]
    assert sorted(row.n_dropped for row in index.insert(docs).collect()) == [0, 1]


@pytest.mark.parametrize("seed", range(4))
def test_starts_equal_all_pairs_of_equal_seeds(monkeypatch, seed):
    monkeypatch.setattr(decontamination, "PAIRS_AT_ONCE", 50)
    rng = np.random.default_rng(seed)
    texts = [" ".join(rng.choice(["a", "b"], n, p=[0.95, 0.05])) for n in (60, 20, 25, 300)]
    benchmark = decontamination.Benchmark([{"item_id": i, "text": text} for i, text in enumerate(texts[:3])], 13, 0.8)
    words = decontamination.word_hashes(texts[3])
    expected = {(at - place, item)
                for mask in decontamination.MASKS for item, own in enumerate(benchmark.words)
                for place, seed in enumerate(decontamination._seeds(own, mask)) for at in np.flatnonzero(decontamination._seeds(words, mask) == seed)}
    assert {tuple(row) for row in benchmark.hits(words).tolist()} == expected


def test_half_a_million_equal_words():
    import time

    benchmark = decontamination.Benchmark([{"item_id": 5, "text": "zero " * 400}, {"item_id": 6, "text": "zero " * 20 + "one two three " * 9}], 13, 0.8)
    began = time.perf_counter()
    found = benchmark._overlaps([decontamination.word_hashes("zero " * 500_000)])
    assert sorted(found[0]) == [(5, 400, 400, 499_600, 0), (6, 20, 20, 499_980, 0)]
    assert time.perf_counter() - began < 30
