"""Jobs over response documents: collection scans, the panel record assembled
from collections, answers flattened to rows, and answer statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.operators import joins
from panelcraft.plans.views import load_table
from panelcraft.schemas import (
    BASE_VIEW,
    KEYS,
    NINE_SIDES,
    PANEL_SAMPLE,
    RESPONSE_DOC_BLOCK,
    RESPONSE_DOCS,
    SAMPLING,
    SAMPLING_VIEW,
)
from panelcraft.sources.documents import read_collection

# A numeric answer: optional minus, digits, optional dot with digits.
NUMERIC_ANSWER = r"^-?[0-9]+(\.[0-9]+)?$"


def scan_default_collection(spark: SparkSession) -> DataFrame:
    """The session's default collection as response documents, nested fields kept."""
    return read_collection(spark, None, RESPONSE_DOCS)


def scan_block_collection(spark: SparkSession, collection: str, options: dict | None = None) -> DataFrame:
    """One response-block collection by name; per-read options win over session defaults."""
    return read_collection(spark, {**(options or {}), "collection": collection}, RESPONSE_DOC_BLOCK)


def join_from_collections(spark: SparkSession, sides: Sequence[str] = NINE_SIDES,
                          base_collection: str = BASE_VIEW, options: dict | None = None) -> DataFrame:
    """The panel record from collections: base documents left-joined to each side
    collection, side fields prefixed ``<side>__`` (nested fields stay nested)."""
    base = read_collection(spark, {**(options or {}), "collection": base_collection}, PANEL_SAMPLE, infer=False)
    side_frames = []
    for side in sides:
        schema = SAMPLING if side == SAMPLING_VIEW else RESPONSE_DOC_BLOCK
        side_frames.append((side, read_collection(spark, {**(options or {}), "collection": side}, schema,
                                                  infer=False)))
    return joins.assemble(base, side_frames, KEYS, layout="prefixed")


def answers_long(response_docs: DataFrame) -> DataFrame:
    """One row per answered question: document id, keys, Block, 1-based position, code, value."""
    exploded = response_docs.select(
        F.col("_id.oid").alias("oid"), "PanelistId", "ProjectId", "Block",
        F.posexplode("answers").alias("__pos", "__answer"))
    return exploded.select(
        "oid", "PanelistId", "ProjectId", "Block",
        (F.col("__pos") + 1).cast("int").alias("position"),
        F.col("__answer.code").alias("code"),
        F.col("__answer.value").alias("value"))


def document_answers_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response documents flattened to one row per answered question."""
    return answers_long(load_table(spark, data_dir, "response_docs"))


def answer_stats(response_docs: DataFrame) -> DataFrame:
    """Per project and question code: answers, numeric answers, their mean, and text answers."""
    answers = answers_long(response_docs)
    value = F.regexp_replace(F.col("value"), r"(?U)^\s+|\s+$", "")
    numeric = value.rlike(NUMERIC_ANSWER)
    return (answers.select("ProjectId", "code",
                           F.when(numeric, value.try_cast("double")).alias("__number"),
                           (F.col("value").isNotNull() & ~F.coalesce(numeric, F.lit(False))).alias("__text"))
            .groupBy("ProjectId", "code").agg(
                F.count(F.lit(1)).alias("answers"),
                F.count("__number").alias("numeric"),
                F.avg("__number").alias("mean_numeric"),
                F.count(F.when(F.col("__text"), 1)).alias("text")))


def document_answer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project and question code: answers, numeric answers and their mean, text answers."""
    return answer_stats(load_table(spark, data_dir, "response_docs"))
