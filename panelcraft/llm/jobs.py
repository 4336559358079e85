"""The text jobs over stored tables: each takes the session and the folder that holds the tables."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.llm import alignment, decontamination, language, lines, mixing, pseudonyms, quality, sharding, simhash, toxicity
from panelcraft.llm.sampling import fold
from panelcraft.session import ensure_checkpoint_dir, new_work_dir

SHINGLE_WORDS = 3
FINGERPRINT_BITS = 2
LEAST_LINE_CHARS = 10
LINE_PARTS = 3
MOST_REPEATS = 3
SHARD_BYTES = 64 << 20
#: For trials only: set spark.panelcraft.pseudonyms.key to a secret of your own.
TRIAL_KEY = "trial key"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of them; the rest are marked as held out."""
    docs = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    learned = fold("doc_id", 5) != 0
    model = toxicity.fit(docs.where(learned), labels.where(learned))
    scored = docs.select("doc_id", (~learned).alias("held_out"), toxicity.scores(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the rest are marked as held out."""
    docs = _documents(spark, folder)
    held_out = fold("doc_id", 4) == 2
    found = language.predictions(language.fit(docs.where(~held_out))).alias("found")
    predicted = docs.select("doc_id", held_out.alias("held_out"), found)
    return predicted.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 5, 2 and 1 in turn for the sources by code point, a missing source last."""
    order = Window.partitionBy(F.lit(0)).orderBy(F.isnull("source"), "source")
    turn = (F.row_number().over(order) - 1) % 3
    return docs.select("source").distinct().select("source", F.when(turn == 0, 5).when(turn == 1, 2).otherwise(1).alias("weight"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all documents, as large as they are, takes of each."""
    docs = _documents(spark, folder)
    return mixing.mix(docs, source_weights(docs), MOST_REPEATS).select("doc_id", "source", "size", "source_size", "target", "taken")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each document because one with a smaller id holds them, and a digest of the rest."""
    docs = _documents(spark, folder).select("doc_id", "text")
    index = lines.LineIndex(spark, new_work_dir(spark, "lines"), LEAST_LINE_CHARS)
    # Documents arrive in ascending parts, as they would in production: the filters spare later parts most look-ups.
    cuts = sorted(set(docs.approxQuantile("doc_id", [part / LINE_PARTS for part in range(1, LINE_PARTS)], 0.01)))
    part = sum(((F.col("doc_id") > cut).cast("int") for cut in cuts), F.lit(0))
    kept = reduce(DataFrame.union, [index.insert(docs.where(F.coalesce(part, F.lit(0)) == i)) for i in range(len(cuts) + 1)])
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest document it is linked to."""
    found = simhash.near_duplicates(_documents(spark, folder), SHINGLE_WORDS, FINGERPRINT_BITS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document; no shard holds more than 64 MB of text."""
    return sharding.assign_shards(_documents(spark, folder).select("doc_id", "text"), SHARD_BYTES).drop("text")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, word for word or with some words replaced."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return decontamination.overlaps(_documents(spark, folder), items)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms for personal numbers, dates and addresses."""
    key = spark.conf.get("spark.panelcraft.pseudonyms.key", TRIAL_KEY)
    return pseudonyms.pseudonymise(_documents(spark, folder), key)


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How two tokenizers cut every document: groups, links, and how common these links are in all documents.

    ``tokenizers`` is the folder of the two files, by default the one that TOKENIZER_DIR names.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = _documents(spark, folder).select("doc_id", "text")
    aligned = alignment.align(docs, f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")
    groups = F.when(F.col("alignment.n_groups") > 0, F.sha2("alignment.groups", 256)).otherwise("").alias("groups_sha256")
    # Written once: the counts of all links are needed before any document is finished.
    written = new_work_dir(spark, "alignment")
    aligned.select("doc_id", "alignment.n_a", "alignment.n_b", "alignment.n_groups", "alignment.links", groups).write.parquet(written)
    stored = spark.read.parquet(written)
    n_links = F.aggregate("links", F.lit(0).cast("long"), lambda total, link: total + link["n"]).alias("n_links")
    found = stored.select("*", n_links, alignment.support(alignment.link_counts(stored, "links"), "links").alias("support"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "support.n_best", "support.count_sum", "groups_sha256")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of them; the rest are marked as held out."""
    docs = _documents(spark, folder)
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    held_out = fold("doc_id", 3) == 1
    model = quality.fit(docs.where(~held_out), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.scores(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
