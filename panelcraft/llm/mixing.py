"""Mixing the sources of a corpus to target weights.

Sizes are in words (runs without ASCII white space).  The mix is as large as the corpus.  Its words are
shared out by the sources' weights; a source gives at most ``most_repeats`` times its own size, and what
it cannot give is shared out among the others by weight.

The mix is made of blocks of equal numbers of words.  Sainte-Lague apportionment deals the blocks
to the sources: each next block goes to the source with the highest quotient ``target / (2 * blocks + 1)``.
A large source is split into shards of about ``SHARD_WORDS`` words, and the same rule deals the
source's blocks to its shards.  Inside a shard the documents are shuffled by a seeded hash and laid end
to end; the shard's quota is filled by whole passes over it and by a run of blocks that starts at a
seeded place.  Reruns agree.

Documents without words are never taken.  Documents without a source form a source of their own.
A source without a weight, or with a weight of zero or less, is not taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.llm.columns import beside_others

SHARD_WORDS = 1_000_000
BLOCK_WORDS = 20
WORD = r"[^\x20\x09-\x0D]+"


def apportion(rows: DataFrame, share: str, seats: Column, within: list[str]) -> DataFrame:
    """``rows`` with ``quota``: their parts of ``seats`` by Sainte-Lague, shared out within groups.

    ``rows`` has one row for each party, with a ``party`` column that tells them apart; ``seats`` is the
    same for all rows of a group.  With n parties, everyone's seats are known up to its part of n
    seats, so only about three quotients a party are ranked, however many seats there are.
    """
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    parties, total = F.count("*").over(group), F.sum(share).over(group)
    rows = rows.withColumn("_seats", seats.cast("long")).withColumn("_parties", parties).withColumn("_total", total)
    part = F.when(F.col("_total") > 0, F.col(share) / F.col("_total")).otherwise(0.0)
    sure = F.greatest(F.lit(0), F.floor(part * (F.col("_seats") - F.col("_parties") / 2) - 0.5)).cast("long")
    most = F.ceil(part * (F.col("_seats") + F.col("_parties") / 2) + 0.5).cast("long")
    rows = rows.withColumn("_sure", sure).withColumn("_most", F.greatest(most, F.col("_sure") + 1))
    rows = rows.withColumn("_left", F.col("_seats") - F.sum("_sure").over(group))
    claims = rows.select("party", *within, "_left", "_sure", F.col(share).alias("_share"), F.explode(F.expr("sequence(_sure, _most)")).alias("_held"))
    ranked = group.orderBy((F.col("_share") / (2 * F.col("_held") + 1)).desc(), "party")
    won = F.when((F.row_number().over(ranked) <= F.col("_left")) & (F.col("_share") > 0), 1).otherwise(0)
    quotas = claims.withColumn("_won", won).groupBy("party", *within).agg((F.first("_sure") + F.sum("_won")).alias("quota"))
    return rows.drop("_seats", "_parties", "_total", "_sure", "_most", "_left").join(quotas, ["party", *within])


def targets(sources: DataFrame, most_repeats: int) -> DataFrame:
    """``sources`` (party, weight, source_size) with ``target``, the words that the mix takes of each.

    Sources that reach their limit are those with the smallest limits for their weight.  With the
    sources in that order, what is left after the limits of the first few, shared out among the rest,
    rises as long as these reach their limits and falls afterwards: the highest level is the right one.
    """
    weighed = sources.withColumn("weight", F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(0.0))
    limit = F.col("source_size") * F.lit(float(most_repeats))
    rows = weighed.withColumn("_limit", F.when(F.col("weight") > 0, limit).otherwise(0.0))
    every = Window.partitionBy(F.lit(0))
    rows = rows.withColumn("_reach", F.when(F.col("weight") > 0, F.col("_limit") / F.col("weight")).otherwise(0.0))
    before = every.orderBy("_reach", "party").rowsBetween(Window.unboundedPreceding, -1)
    rest = every.orderBy("_reach", "party").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    room = F.sum("source_size").over(every) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    rows = rows.withColumn("_level", F.when(F.sum("weight").over(rest) > 0, room / F.sum("weight").over(rest)))
    rows = rows.withColumn("target", F.least("_limit", F.max("_level").over(every) * F.col("weight")))
    rows = rows.withColumn("target", F.coalesce("target", F.lit(0.0)))
    return rows.drop("_limit", "_reach", "_level")


def mix(docs: DataFrame, weights: DataFrame, most_repeats: int = 3, seed: int = 0) -> DataFrame:
    """What the mix takes of each row of ``docs`` (doc_id, text, source).

    ``weights`` has one row for each source: (source, weight).  Returns doc_id, text_hash, source,
    size, source_size, target (the last two of the source) and taken, the words that the mix takes of
    the document, repeats counted: never more than ``most_repeats`` times its size.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", size.alias("size")).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    same = totals["source"].eqNullSafe(weights["source"])
    sources = totals.join(weights, same, "left").select(totals["source"], "source_size", "weight")
    sources = targets(sources.withColumn("party", F.struct(F.isnull("source").alias("last"), "source")), most_repeats)
    blocks = F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / BLOCK_WORDS)
    sources = apportion(sources, "target", blocks, []).withColumn("shards", F.ceil(F.col("source_size") / SHARD_WORDS))
    sources = sources.select(F.col("source").alias("_source"), "source_size", "target", F.col("quota").alias("source_quota"), "shards").checkpoint()

    order = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    placed = sized.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    placed = placed.withColumn("order", order).withColumn("shard", F.pmod(F.xxhash64("order"), F.greatest("shards", F.lit(1))))
    # Shards are told apart by hash: a missing source would be lost in a plain join on its name.
    placed = placed.withColumn("source_key", F.xxhash64(F.isnull("source"), "source")).drop("shards")
    shards = placed.groupBy("source_key", "shard").agg(F.sum("size").alias("shard_size"), F.first("source_quota").alias("source_quota"))
    shards = apportion(shards.withColumn("party", F.col("shard")), "shard_size", F.col("source_quota"), ["source_key"])
    shards = shards.select("source_key", "shard", "shard_size", "quota")

    in_order = Window.partitionBy("source_key", "shard").orderBy("order", "doc_id", "text_hash")
    start = F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    rows = placed.withColumn("start", start).join(shards, ["source_key", "shard"])
    wanted = F.least(F.col("quota") * BLOCK_WORDS, F.col("shard_size") * most_repeats)
    rows = rows.withColumn("passes", F.when(F.col("shard_size") > 0, F.floor(wanted / F.col("shard_size"))).otherwise(0))
    first_block = F.pmod(F.xxhash64(F.lit(seed), "source_key", "shard"), F.greatest(F.ceil(F.col("shard_size") / BLOCK_WORDS), F.lit(1)))
    rows = rows.withColumn("run_start", first_block * BLOCK_WORDS).withColumn("run_end", F.col("run_start") + wanted - F.col("passes") * F.col("shard_size"))
    end = F.col("start") + F.col("size")
    in_run = F.greatest(F.lit(0), F.least(end, "run_end") - F.greatest("start", "run_start"))
    # A run that passes the shard's end goes on at its start.
    wrapped = F.greatest(F.lit(0), F.least(end, F.col("run_end") - F.col("shard_size")) - F.col("start"))
    taken = F.col("passes") * F.col("size") + in_run + wrapped
    return rows.select("doc_id", "text_hash", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def take(docs: DataFrame, weights: DataFrame, most_repeats: int = 3, seed: int = 0) -> DataFrame:
    """The mix itself: whole rows of ``docs``, each as often as the mix takes it.

    A document of which the mix takes a part counts as taken if that is half of it or more; in a
    shard there are two of those at most.  Rows equal in id, text and source are numbered together.
    """
    taken = mix(docs, weights, most_repeats, seed).where("taken > 0")
    key = lambda text_hash: F.xxhash64(F.isnull("doc_id"), "doc_id", F.isnull("source"), "source", text_hash)
    copies = taken.groupBy(key("text_hash").alias("_row")).agg(F.sum(F.round(F.col("taken") / F.col("size"))).cast("int").alias("_copies"))

    def repeated(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("_row", key(F.xxhash64("text"))).dropDuplicates(["_row"]).join(copies.where("_copies > 0"), "_row")
        return rows.withColumn("_copy", F.explode(F.expr("sequence(1, _copies)")))

    return beside_others(docs, ("doc_id", "text", "source"), repeated)
