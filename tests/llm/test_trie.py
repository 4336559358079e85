"""The trie of conversation beginnings against a plain dictionary of prefixes.  All turns are made up here."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from panelcraft.llm import listranks, trie
from panelcraft.session import ensure_checkpoint_dir
from pyspark.sql import functions as F

TURNS = "conv_id long, turn long, role string, text string"


@pytest.fixture(autouse=True)
def _checkpoints(spark):
    ensure_checkpoint_dir(spark)


def brute_force(rows, conversations):
    turns = {c: [] for c in conversations}
    for c, turn, role, text in rows:
        turns.setdefault(c, []).append(((turn is not None, turn or 0), role or "", text or ""))
    turns = {c: tuple(t[1:] for t in sorted(own)) for c, own in turns.items()}
    members, children = defaultdict(list), defaultdict(list)
    for c, own in turns.items():
        for depth in range(len(own) + 1):
            members[own[:depth]].append(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in children[node]) or 1
        size = len(node[-1][1].encode()) if node else 0
        saved[node] = sum(saved[child] for child in children[node]) + (len(members[node]) - 1) * size
        if node:
            children[node[:-1]].append(node)
    return sorted(
        (min(own), len(node), min(members[node[:-1]]) if node else -1, len(own), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(own) if len(turns[c]) == len(node)).encode()).hexdigest())
        for node, own in members.items())


def found(spark, rows, conversations):
    table = spark.createDataFrame(rows, TURNS).withColumn("position", F.lit("another column"))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(tuple(row) for row in trie.prefix_trie(trie.number_turns(table), ids).fillna(-1, ["parent_conv_id"]).collect())


def test_trie_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(trie, "IDS_PER_CHUNK", 4)
    rng = random.Random(5)
    rows = [(c, turn, rng.choice(["user", None]), rng.choice(["a", "ä\n", ""])) for c in range(60) for turn in range(rng.randrange(6))]
    rows += [(c, turn, "user", "copied") for c in range(100, 160) for turn in range(3)]
    rows += [(7, None, None, None), (7, None, None, None), (8, 0, "user", "x" * 100_000)] + rows[:9]
    rows += [(200, turn, "user", f"{turn}") for turn in range(150)]
    rng.shuffle(rows)
    assert found(spark, rows, range(70)) == brute_force(rows, range(70))


def test_no_turns(spark):
    assert found(spark, [], []) == []
    assert found(spark, [], [3, 4, 4]) == brute_force([], [3, 4])


@pytest.mark.parametrize("in_one_task", [1000, 5])
def test_list_ranks(spark, monkeypatch, in_one_task):
    monkeypatch.setattr(listranks, "ONE_TASK", in_one_task)
    order = random.Random(6).sample(range(10**15, 10**15 + 9000), 700)
    lists = order[:500], order[500:699], order[699:]
    links = [(a, b) for one in lists for a, b in zip(one, [*one[1:], None])]
    ranked = listranks.list_ranks(spark.createDataFrame(links, "element long, next long")).collect()
    assert {row.element: row.rank for row in ranked} == {e: len(one) - i for one in lists for i, e in enumerate(one)} and len(ranked) == 700
