"""Alignment of two tokenizers against plain loops over bytes."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from panelcraft.llm import alignment
from panelcraft.session import ensure_checkpoint_dir
from pyspark.sql import functions as F

TEXTS = ["The cat sat.", None, "", " ", "a  b\n\tc", "Ünïcode 漢字 \U0001f600!", "<|endoftext|> <s>", "a ▁ b", "word " * 1500, "The cat sat.", "1234567 == 7654321"]


def test_products_equal_dense_ones(monkeypatch):
    monkeypatch.setattr(alignment, "SLICE", 7)
    rng = np.random.default_rng(0)
    for _ in range(30):
        dense = [rng.random((rng.integers(1, 9), 6)) < 0.4, rng.random((6, 5)) < 0.4]
        a, b = (alignment.Incidence(np.append(0, np.cumsum(m.sum(axis=1))), np.nonzero(m)[1], m.shape[1]) for m in dense)
        whole = np.zeros((len(dense[0]), 5), int)
        rows, columns, values = alignment.product(a, b)
        whole[rows, columns] = values
        assert (whole == dense[0].astype(int) @ dense[1].astype(int)).all() and (values > 0).all()
        assert all((x == y).all() for x, y in zip(alignment.transposed(alignment.transposed(a))[:2], a[:2]))


def test_overlaps_count_common_bytes():
    rng = random.Random(1)
    a, b = (sorted({*rng.sample(range(1, 40), 9), 40}) for _ in range(2))
    spans = [[set(range(low, high)) for low, high in zip([0, *ends], ends)] for ends in (a, b)]
    expected = [(i, j, len(x & y)) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if x & y]
    assert [tuple(map(int, row)) for row in zip(*alignment.overlaps(np.array(a), np.array(b)))] == expected


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def brute_force(paths, text):
    """Groups as text, links and pairs within groups, from the ends of the tokens."""
    with open(paths[0], encoding="utf-8") as a, open(paths[1], "rb") as b:
        both = alignment.Tokenizers(a.read(), b.read())
    ids = [one[0] for one in both.encode([text or ""])]
    ends = [np.cumsum([len(sizes[t]) for t in own]).tolist() for own, sizes in zip(ids, (both.a_bytes, both.b_bytes))]
    groups, low = [], 0
    for cut in sorted(set(ends[0]) & set(ends[1])):
        groups.append([[t for t, end in zip(own, at) if low < end <= cut] for own, at in zip(ids, ends)])
        low = cut
    written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
    links = Counter((a[-1], b[-1]) for a, b in groups)
    return written, links, Counter((x, y) for a, b in groups for x in a for y in b)


def test_texts_equal_brute_force(spark, tokenizers, monkeypatch):
    ensure_checkpoint_dir(spark)
    monkeypatch.setattr(alignment, "BLOCK_CHARS", 30)
    docs = spark.createDataFrame([(i, text, i) for i, text in enumerate(TEXTS)], "doc_id int, text string, alignment int")
    aligned = alignment.align(docs, *tokenizers, shared=True).checkpoint()
    rows = {row.doc_id: row.alignment for row in aligned.collect()}
    expected = [brute_force(tokenizers, text) for text in TEXTS]
    total = sum((links for _, links, _ in expected), Counter())
    best = {b: max(n for (_, other), n in total.items() if other == b) for _, b in total}
    for i, (written, links, shared) in enumerate(expected):
        assert rows[i].groups == written and rows[i].n_groups == links.total()
        assert {(p.a, p.b): p.n for p in rows[i].links} == links
        assert {(p.a, p.b): p.n for p in rows[i].shared} == shared
    assert [rows[i].n_a for i in (1, 2, 7)] == [0] * 3 and rows[6].n_a > 3
    supported = aligned.select("doc_id", alignment.support(alignment.link_counts(aligned)).alias("s")).collect()
    for row in supported:
        links = expected[row.doc_id][1]
        assert row.s.count_sum == sum(n * total[pair] for pair, n in links.items())
        assert row.s.n_best == sum(n for pair, n in links.items() if total[pair] == best[pair[1]])


def test_no_texts(spark, tokenizers):
    aligned = alignment.align(spark.createDataFrame([], "text string, extra int"), *tokenizers)
    assert aligned.columns == ["text", "extra", "alignment"]
    assert aligned.select(alignment.support(alignment.link_counts(aligned))).collect() == []
    unlinked = alignment.align(spark.createDataFrame([(None,)], "text string"), *tokenizers)
    assert unlinked.select(F.col("alignment.n_a"), alignment.support(alignment.link_counts(unlinked)).alias("s")).first() == (0, (0, 0))


def test_the_quick_encoder_gives_the_same_ids(tokenizers):
    with open(tokenizers[0], encoding="utf-8") as a, open(tokenizers[1], "rb") as b:
        both = alignment.Tokenizers(a.read(), b.read())
    assert both.quick is not None
    rng = random.Random(3)
    signs = [*"aaaeebt  \n\t'.,!19", "'re", "ing", "é", "漢", "\u0301", "\u00a0", "\u3000", "\U0001f600", "²", "Ⅷ", "<|endoftext|>"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(3000)] + [" " * 1_200_000 + "x", "a" * 100_000]
    for text in texts:
        assert both._encode_a(text) == both.a.encode(" " + text, add_special_tokens=False).ids
