"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprint: the text's ASCII letters are lower-cased and its words, runs without ASCII white space,
taken in shingles, repeats included (all words together if they are fewer than a shingle).  A bit is
set if it is set in more than half of the shingles' 64-bit XXH64 hashes.  A text without words,
null included, has fingerprint zero.

Links: two fingerprints at most ``bits`` apart are cut into ``bits // 2 + 1`` segments, so in one
of these they differ by at most one bit.  Each fingerprint is indexed once for every bit of every
segment, with that bit as a wildcard.  Fingerprints that share an entry are compared in full.  Equal
fingerprints are one entry throughout, so exact copies cost nothing.

An entry of two fingerprints is compared directly.  Comparing all pairs of a larger entry would
grow with its square; its members are instead joined on variants of the whole fingerprint with
``bits // 2`` bits flipped.  Fingerprints meet there exactly if they are at most twice as many bits
apart, which needs no further comparison, and each variant has few members however large the entry.
For that, the number of bits must be even.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.columns import beside_others
from panelcraft.llm.components import connected_components

SEED = 42
BLOCK = 1 << 16


def fingerprint_of(text: str | None, words_each: int) -> int:
    """The fingerprint of one text as an unsigned 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(words_each, len(words))
    set_bits, count = np.zeros(64, np.int64), len(words) - size + 1
    for at in range(0, count, BLOCK):
        part = words[at : at + BLOCK + size - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(size)), strict=False))
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED)))
        set_bits += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * set_bits > count).tobytes(), "big")


def fingerprint(words_each: int, text: str = "text") -> Column:
    """The fingerprint of each whole text, its 64 bits as a signed long."""

    def fingerprints(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint_of(value, words_each) for value in texts], np.uint64)
        return pd.Series(values.view(np.int64))

    return F.pandas_udf(fingerprints, "long")(text)


def _segment_masks(bits: int) -> list[int]:
    """For each bit of each segment, the other bits of the segment as a signed mask."""
    edges = [64 * k // (bits // 2 + 1) for k in range(bits // 2 + 2)]
    segments = [sum(1 << b for b in range(low, high)) for low, high in zip(edges, edges[1:], strict=False)]
    return [_signed(segment & ~(1 << b)) for segment in segments for b in range(64) if segment >> b & 1]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def links(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Links (a, b) that connect the same fingerprints as all pairs at most ``bits`` apart do.

    ``fingerprints`` has distinct values in column fingerprint; ``bits`` is even.
    """
    if bits % 2:
        raise ValueError("the number of bits must be even")
    masks = F.array(*(F.lit(mask) for mask in _segment_masks(bits)))
    # Fingerprints are few bytes but many entries: spread them before they multiply.  By their hash,
    # since Spark leaves out a repartition by the column that they were grouped by.
    partitions = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = fingerprints.repartition(partitions, F.xxhash64("fingerprint")).select("fingerprint", F.posexplode(masks).alias("wildcard", "mask"))
    entries = entries.select("fingerprint", F.col("wildcard").cast("short").alias("wildcard"), F.expr("fingerprint & mask").alias("rest"))
    shared = entries.groupBy("wildcard", "rest").agg(
        F.count("*").alias("members"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")
    ).where("members > 1").checkpoint()
    pairs = shared.where("members = 2").select("a", "b").distinct().where(F.bit_count(F.expr("a ^ b")) <= bits)
    # Each large entry's members once: those whose distances the pairs above do not settle.
    crowded = entries.join(shared.where("members > 2").select("wildcard", "rest"), ["wildcard", "rest"], "left_semi")
    flips = F.array(*(F.lit(_signed(sum(1 << b for b in flip))) for n in range(bits // 2 + 1) for flip in combinations(range(64), n)))
    variants = crowded.select("fingerprint").distinct().select("fingerprint", F.explode(flips).alias("flip"))
    variants = variants.select("fingerprint", F.expr("fingerprint ^ flip").alias("variant"))
    least = variants.groupBy("variant").agg(F.min("fingerprint").alias("a"), F.collect_set("fingerprint").alias("near"))
    near = least.where(F.size("near") > 1).select("a", F.explode("near").alias("b")).where("a <> b")
    return pairs.union(near.distinct())


def groups(docs: DataFrame, words_each: int, bits: int) -> DataFrame:
    """Each row's id, text hash and fingerprint, and ``first``, the same id and hash of its group.

    The first of a group has the smallest id, then the smallest text hash; rows without an id come last.
    """
    marked = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(words_each).alias("fingerprint")).checkpoint()
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash"))
    distinct = marked.groupBy("fingerprint").agg(first.alias("first"))
    linked = connected_components(links(distinct.select("fingerprint"), bits)).withColumnRenamed("node", "fingerprint")
    grouped = distinct.join(linked, "fingerprint", "left").withColumn("group", F.coalesce("component", "fingerprint"))
    firsts = grouped.groupBy("group").agg(F.min("first").alias("first"))
    named = grouped.select("fingerprint", "group").join(firsts, "group").select("fingerprint", "first")
    return marked.join(named, "fingerprint")


def near_duplicates(docs: DataFrame, words_each: int, bits: int) -> DataFrame:
    """Every row's fingerprint and group: (doc_id, fingerprint, component_id).

    The group is the smallest id that can be reached over links between fingerprints, the row's own
    included; it is null only if no row of the group has an id.
    """
    return groups(docs, words_each, bits).select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def keep_first(docs: DataFrame, words_each: int, bits: int) -> DataFrame:
    """``docs`` with the first row of each group, whole and with all its columns; see ``groups``."""
    firsts = groups(docs, words_each, bits).select(F.col("first.doc_id").alias("_id"), F.col("first.text_hash").alias("_hash")).distinct()

    def kept(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("_text_hash", F.xxhash64("text"))
        matches = rows["doc_id"].eqNullSafe(firsts["_id"]) & (rows["_text_hash"] == firsts["_hash"])
        return rows.join(firsts, matches, "left_semi").dropDuplicates(["doc_id", "_text_hash"])

    return beside_others(docs, ("doc_id", "text"), kept)
