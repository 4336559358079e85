"""The trie of conversation beginnings: what a cache of shared prefixes would save.

Every distinct sequence of first turns is a node; its members are the conversations that start with it.
A model that serves or trains on these conversations needs to read a shared beginning only once.

A node's identity is the XOR of 128-bit hashes of its turns and their positions, a running total that
needs no conversation in one place.  Sums over subtrees come from an Euler tour: each node has an arc
that enters it and one that leaves it, from child to child in a fixed order.  Ranking that list gives
every arc its position, and running totals along the positions give each subtree's sum as the
difference between its two arcs.  Deep chains and nodes with very many children cost no more than others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.listranks import list_ranks
from panelcraft.operators.running import running_totals

IDS_PER_CHUNK = 4096
NODE = ["depth", "key1", "key2"]


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (1, 2, ...), ``role`` and ``text`` of every turn.

    Turns run in the order of ``turn`` (null first), then of role and text; repeated rows are turns of
    their own.  A null role or text is an empty one.  Other columns are left out.
    """
    filled = turns.select("conv_id", "turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
    return running_totals(filled, ["turn", "role", "text"], {"position": F.lit(1)}, by=["conv_id"]).drop("turn")


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conversation and each of its beginnings, the empty one included.

    ``key1`` and ``key2`` identify the beginning, ``up1`` and ``up2`` the one without its last turn.
    """
    hashes = (F.xxhash64(F.lit(i), "position", "role", "text").alias(f"turn{i}") for i in (1, 2))
    narrow = turns.select("conv_id", F.col("position").alias("depth"), F.octet_length("text").cast("long").alias("size"), *hashes)
    keyed = running_totals(narrow, ["depth"], {"key1": F.col("turn1"), "key2": F.col("turn2")}, by=["conv_id"], total=F.bit_xor, add=_xor)
    below = keyed.select("conv_id", *NODE, _xor(F.col("key1"), F.col("turn1")).alias("up1"), _xor(F.col("key2"), F.col("turn2")).alias("up2"), "size")
    none = F.lit(0).cast("long")
    root = conversations.select("conv_id").union(turns.select("conv_id")).distinct().select(
        "conv_id", F.lit(0).alias("depth"), none.alias("key1"), none.alias("key2"),
        *(F.lit(None).cast("long").alias(up) for up in ("up1", "up2")), none.alias("size"))
    return below.union(root).checkpoint()


def _family(prefixes: DataFrame) -> DataFrame:
    """The nodes, numbered so that children of one parent follow each other, with their parents."""
    nodes = prefixes.groupBy(*NODE).agg(
        F.min("up1").alias("up1"), F.min("up2").alias("up2"), F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"), F.max("size").alias("size"))
    nodes = running_totals(nodes, ["depth", "up1", "up2", "conv_id"], {"id": F.lit(1).cast("long")})
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up1").alias("key1"), F.col("up2").alias("key2")).agg(
        F.count(F.lit(1)).alias("n_children"), F.min("id").alias("first"), F.max("id").alias("last"))
    nodes = nodes.join(children, NODE, "left").fillna(0, ["n_children"]).checkpoint()
    parents = nodes.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("key1").alias("up1"), F.col("key2").alias("up2"),
        F.col("conv_id").alias("parent_conv_id"), F.col("id").alias("parent"), F.col("last").alias("last_sibling"))
    return nodes.join(parents, ["depth", "up1", "up2"], "left").checkpoint()


def _subtree_sums(nodes: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """For each node ``id``, the sums of values over its subtree, itself included."""
    enter, leave = F.col("id") * 2, F.col("id") * 2 + 1
    after_enter = F.coalesce(F.col("first") * 2, leave)
    after_leave = F.when(F.col("id") == F.col("last_sibling"), F.col("parent") * 2 + 1).when(F.col("parent").isNotNull(), enter + 2)
    arcs = nodes.select(enter.alias("element"), after_enter.alias("next")).union(nodes.select(leave, after_leave))
    # Ranks count from the end, so a node is left before it is entered.
    values = nodes.select(enter.alias("element"), *(value.cast("long").alias(f"of_{name}") for name, value in sums.items()))
    ranked = list_ranks(arcs).join(values, "element", "left").fillna(0)
    totals = running_totals(ranked, ["rank"], {name: F.col(f"of_{name}") for name in sums})
    return totals.groupBy(F.floor(F.col("element") / 2).alias("id")).agg(*((F.max(name) - F.min(name)).alias(name) for name in sums))


def _joined_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The SHA-256 of each node's ids, from chunks that arrive in order, one at a time."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *at, ids in zip(*(batch[name] for name in (*NODE, "ids")), strict=True):
            if at == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = at, hashlib.sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])


def _end_digests(prefixes: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids in ascending order."""
    ends = prefixes.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*")
    chunk = F.floor(F.col("conv_id") / IDS_PER_CHUNK).alias("chunk")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")
    chunks = ends.groupBy(*NODE, chunk).agg(ids)
    in_order = chunks.repartition(*NODE).sortWithinPartitions(*NODE, "chunk")
    return in_order.mapInPandas(_joined_digests, "depth int, key1 long, key2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The nodes of the trie over ``turns``, as ``number_turns`` returns them.

    ``conversations`` (conv_id) also names those without turns; they belong to the root alone.  A node is known by
    its smallest member ``conv_id`` and its ``depth``, so its text is that conversation's first turns.
    Further columns: parent_conv_id (null for the root), n_convs (members), n_children, n_leaves (of the
    subtree), saved_tokens (over the subtree, each node's last text in UTF-8 bytes, once for every member
    but one), and ends_sha256 (of the ids of the members that end here, in ascending order, joined by commas).

    Turns with a null conv_id form one conversation, which names a node only if it is the sole member and has no
    part in the digests.  Without conversations there are no nodes.
    """
    prefixes = _prefixes(turns, conversations)
    nodes = _family(prefixes)
    sums = _subtree_sums(nodes, {"n_leaves": F.col("n_children") == 0, "saved_tokens": (F.col("n_convs") - 1) * F.col("size")})
    nodes = nodes.join(sums, "id").join(_end_digests(prefixes), NODE, "left")
    return nodes.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
