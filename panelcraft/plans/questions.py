"""Question and tag jobs: typed loads of the CSV exports, tag counts,
per-question tag sets, monthly activity and tag co-occurrence."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.functions.text import normalized_tag
from panelcraft.functions.time import utc_month
from panelcraft.operators.tables import rename_all
from panelcraft.plans.views import load_table
from panelcraft.schemas import QUESTIONS_TYPED
from panelcraft.sources.csv import DIALECT, PLAIN_DIALECT, read_csv

log = logging.getLogger(__name__)

# The text that marks a missing value in question exports.
MISSING = "NA"


def scan_questions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Questions CSV with header and inferred types; no text counts as null,
    so a column holding ``NA`` stays text."""
    return read_csv(spark, path, infer=True, dialect=PLAIN_DIALECT)


def load_questions_typed(spark: SparkSession, path: str) -> DataFrame:
    """Questions CSV with a given schema: ``NA`` is null and ISO-8601 dates are instants."""
    return read_csv(spark, path, schema=QUESTIONS_TYPED, null_value=MISSING, dialect=PLAIN_DIALECT)


def load_question_tags(spark: SparkSession, path: str, preview_rows: int = 5) -> DataFrame:
    """Question-tag CSV with header and inferred types, columns renamed to id and tag."""
    tags = rename_all(read_csv(spark, path, infer=True, dialect=DIALECT), ["id", "tag"])
    for row in tags.take(preview_rows):
        log.info("question tag: %s", row.asDict())
    return tags


def renamed_question_tags(spark: SparkSession, data_dir: str, names=("id", "tag")) -> DataFrame:
    """The question-tag table with its columns renamed by position."""
    return rename_all(load_table(spark, data_dir, "question_tags"), list(names))


def question_tag_pairs(question_tags: DataFrame) -> DataFrame:
    """Distinct (Id, normalised tag) pairs; null and empty tags dropped."""
    return (question_tags.select("Id", normalized_tag(F.col("Tag")).alias("tag"))
            .where(F.col("tag").isNotNull()).distinct())


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct questions per normalised tag."""
    pairs = question_tag_pairs(load_table(spark, data_dir, "question_tags"))
    return pairs.groupBy("tag").agg(F.count(F.lit(1)).alias("questions"))


def questions_with_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question with the sorted set of its normalised tags (empty when none)."""
    questions = load_table(spark, data_dir, "questions").select("Id", "Score")
    tag_sets = (question_tag_pairs(load_table(spark, data_dir, "question_tags"))
                .groupBy("Id").agg(F.sort_array(F.collect_list("tag")).alias("tags")))
    joined = questions.join(tag_sets, "Id", "left")
    return joined.select("Id", "Score", F.coalesce(F.col("tags"), F.array().cast("array<string>")).alias("tags"))


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month of creation: questions created, closed, deleted, mean score, total answers."""
    questions = load_table(spark, data_dir, "questions")
    created = F.to_timestamp(F.col("CreationDate"))
    return (questions.select(
                utc_month(created).alias("month"),
                (F.col("ClosedDate") != F.lit(MISSING)).alias("closed"),
                (F.col("DeletionDate") != F.lit(MISSING)).alias("deleted"),
                "Score", "AnswerCount")
            .groupBy("month").agg(
                F.count(F.lit(1)).alias("created"),
                F.count(F.when(F.col("closed"), 1)).alias("closed"),
                F.count(F.when(F.col("deleted"), 1)).alias("deleted"),
                F.avg("Score").alias("mean_score"),
                F.sum("AnswerCount").cast("long").alias("answers")))


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions carrying both tags, for every pair of distinct normalised tags.

    The pairs of one question are its tag set joined with itself on Id; every
    emitted pair is one of the (question, pair) incidences being counted, and
    the counts are partially aggregated before the shuffle by pair.  Adaptive
    execution splits an Id whose tag set is unusually large.
    """
    pairs = question_tag_pairs(load_table(spark, data_dir, "question_tags"))
    a = pairs.select("Id", F.col("tag").alias("tag_a"))
    b = pairs.select("Id", F.col("tag").alias("tag_b"))
    return (a.join(b, "Id").where(F.col("tag_a") < F.col("tag_b"))
            .groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("questions")))
