"""From raw documents to shards of training text, in five stages.

``run`` applies them one after the other.  Each stage is written as Parquet below the checkpoint folder
and read again, so a later stage that fails or loses an executor never repeats an earlier one.  A stage
takes (spark, docs, folder): the documents its predecessor kept, and the folder of the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcraft.llm import decontamination, jobs, mixing, sharding, simhash, toxicity
from panelcraft.session import ensure_checkpoint_dir, new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a model of all labels."""
    ensure_checkpoint_dir(spark)
    model = toxicity.fit(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
    return docs.where(toxicity.scores(model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    ensure_checkpoint_dir(spark)
    return simhash.keep_first(docs, jobs.SHINGLE_WORDS, jobs.FINGERPRINT_BITS)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources take them."""
    ensure_checkpoint_dir(spark)
    return mixing.take(docs, jobs.source_weights(docs), jobs.MOST_REPEATS)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with the shard they belong to."""
    ensure_checkpoint_dir(spark)
    return sharding.assign_shards(docs, jobs.SHARD_BYTES)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages over the documents in ``folder``."""
    ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    written = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{written}/{name}")
        docs = spark.read.parquet(f"{written}/{name}")
    return docs
