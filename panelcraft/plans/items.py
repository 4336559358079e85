"""Item analysis: how the answers to a questionnaire's questions go together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.functions.text import trimmed
from panelcraft.plans.documents import NUMERIC_ANSWER
from panelcraft.plans.views import load_table

#: Means of equal numbers may differ by rounding; a spread below this share of their size is none.
ROUNDING = 1e-12


def sheet_numbers(answer_sheets: DataFrame) -> DataFrame:
    """Per sheet its VersionId and ``numbers``, one (code, value) for each code with a numeric answer, by code.

    Of several numbers for one code the mean counts.  They are added up in order of size, so the order of
    the answers has no influence.
    """
    value = trimmed(F.col("answer.value"))
    answers = answer_sheets.where("VersionId is not null").select("SheetId", "VersionId", F.explode("answers").alias("answer"))
    numeric = answers.where(F.col("answer.code").isNotNull() & value.rlike(NUMERIC_ANSWER))
    given = numeric.groupBy("SheetId", "VersionId").agg(
        F.array_sort(F.collect_list(F.struct(F.col("answer.code").alias("code"), value.cast("double").alias("value")))).alias("given"))

    def mean(code: Column) -> Column:
        values = F.transform(F.filter("given", lambda answer: answer["code"] == code), lambda answer: answer["value"])
        return F.aggregate(values, F.lit(0.0), lambda total, one: total + one) / F.size(values)

    codes = F.array_distinct(F.col("given.code"))
    return given.select("VersionId", F.transform(codes, lambda code: F.struct(code.alias("code"), mean(code).alias("value"))).alias("numbers"))


def item_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per questionnaire version and pair of questions, the correlation of their numeric answers.

    A pair counts from two sheets on.  Each sheet's pairs are added up within the task that reads them, so
    what is shuffled is a row for each version and pair, however many sheets a version has.
    """
    numbers = sheet_numbers(load_table(spark, data_dir, "answer_sheets"))
    first = numbers.select("VersionId", "numbers", F.posexplode("numbers").alias("at", "a"))
    pairs = first.select("VersionId", "a", F.explode(F.slice("numbers", F.col("at") + 2, F.size("numbers"))).alias("b"))
    a, b = F.col("a.value"), F.col("b.value")
    spread = lambda value: F.max(value) - F.min(value) > ROUNDING * F.greatest(F.abs(F.max(value)), F.abs(F.min(value)))
    correlation = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    found = pairs.groupBy("VersionId", F.col("a.code").alias("code_a"), F.col("b.code").alias("code_b")).agg(
        F.count(F.lit(1)).alias("sheets"), F.when(spread(a) & spread(b), F.round(correlation, 6)).alias("correlation"))
    return found.where("sheets > 1")
