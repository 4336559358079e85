"""Shards of a limited size by extendible hashing.

A directory maps the leading bits of a document's hash to a shard.  It starts with as many bits as
an even split needs; a shard over its limit, and no other, is split on its next bit until every
shard fits.  Only hashes and byte counts take part in that, and only those of shards still too large.

A shard holds the UTF-8 bytes of its texts; a null or empty text counts as none.  Rows equal in id and
text share a hash, so they stay together; a shard that they or one text alone make too large keeps its size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.columns import beside_others

HASH = F.xxhash64


def _prefix(bits: int) -> Column:
    """The leading ``bits`` bits of column _hash as a number."""
    return F.shiftrightunsigned("_hash", 64 - bits) if bits else F.lit(0).cast("long")


def directory(docs: DataFrame, most_bytes: int) -> tuple[int, DataFrame]:
    """The first number of bits, and the shards (bits, prefix, bytes)."""
    sizes = docs.select(HASH("doc_id", "text").alias("_hash"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"))
    sizes = sizes.groupBy("_hash").agg(F.sum("bytes").alias("bytes")).checkpoint()
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    first = max(0, (total // most_bytes).bit_length() - 1)
    levels, left = [], sizes
    for bits in range(first, 65):
        level = left.groupBy(_prefix(bits).alias("prefix")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("hashes"))
        level = level.withColumn("fits", (F.col("bytes") <= most_bytes) | (F.col("hashes") == 1)).checkpoint()
        levels.append(level.where("fits").select(F.lit(bits).alias("bits"), "prefix", "bytes"))
        if level.where("not fits").isEmpty():
            break
        too_large = level.where("not fits").select("prefix")
        left = left.withColumn("prefix", _prefix(bits)).join(too_large, "prefix", "left_semi").drop("prefix").checkpoint()
    return first, reduce(DataFrame.union, levels)


def assign_shards(docs: DataFrame, most_bytes: int) -> DataFrame:
    """``docs`` with ``shard``, the leading hash bits after a ``b``, and ``shard_bytes``.

    Columns of these names are replaced.
    """
    first, shards = directory(docs, most_bytes)
    # One directory entry for each value of the first bits, with the few shards below it.
    start = F.expr(f"shiftright(prefix, bits - {first})")
    entries = shards.groupBy(start.alias("_entry")).agg(F.collect_list(F.struct("bits", "prefix", "bytes")).alias("_shards"))
    own = F.expr("filter(_shards, s -> s.bits = 0 or shiftrightunsigned(_hash, 64 - s.bits) = s.prefix)[0]")
    name = F.when(F.col("_shard.bits") == 0, "b").otherwise(F.concat(F.lit("b"), F.expr("lpad(bin(_shard.prefix), _shard.bits, '0')")))

    def assigned(rows: DataFrame) -> DataFrame:
        placed = rows.withColumn("_hash", HASH("doc_id", "text")).withColumn("_entry", _prefix(first)).join(entries, "_entry")
        return placed.withColumn("_shard", own).withColumns({"shard": name, "shard_bytes": F.col("_shard.bytes")})

    return beside_others(docs, ("doc_id", "text"), assigned, ("shard", "shard_bytes"))


def write_shards(docs: DataFrame, most_bytes: int, path: str) -> None:
    """Writes each shard as one Parquet file below ``path``, in a folder with the shard's name."""
    assign_shards(docs, most_bytes).repartition("shard").write.partitionBy("shard").parquet(path)
