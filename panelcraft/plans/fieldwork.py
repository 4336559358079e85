"""Fieldwork reports over sampling, responses, documents and answer sheets.

Who was selected, who answered and how well: completion of quota cells, weighted estimates, design weights
raked to the selected population, sessions of activity, checks of answer sheets, and a comparison
of the two stores that hold the responses.
"""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.functions.text import normalized_code, trimmed
from panelcraft.operators import dedup
from panelcraft.plans.panel import dedup_base
from panelcraft.plans.views import load_table
from panelcraft.schemas import KEYS
from panelcraft.session import ensure_checkpoint_dir

COMPLETE = "complete"
NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"
SESSION_GAP = timedelta(days=30)


def key_completion(responses: DataFrame) -> DataFrame:
    """One row per key with a response: whether any of its responses is complete."""
    keyed, _ = dedup.split_keyed(responses, KEYS)
    complete = F.coalesce(F.max(F.col("Status") == COMPLETE), F.lit(False))
    return keyed.groupBy(*KEYS).agg(complete.alias("completed"))


# ---------------------------------------------------------------- reports

def quota_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project and quota cell: keys selected, responded and completed, and the completion rate.

    A key belongs to the quota cell it was last selected for.
    """
    cell = F.max(F.struct("SelectedAt", "Quota"))["Quota"]
    selected = load_table(spark, data_dir, "sampling").groupBy(*KEYS).agg(cell.alias("Quota"))
    answered = key_completion(load_table(spark, data_dir, "responses"))
    cells = selected.join(answered, list(KEYS), "left").groupBy("ProjectId", "Quota").agg(
        F.count(F.lit(1)).alias("selected"),
        F.count("completed").alias("responded"),
        F.count_if(F.coalesce("completed", F.lit(False))).alias("completed"),
    )
    return cells.withColumn("completion_rate", F.col("completed") / F.col("selected"))


def response_base_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project, block and status: latest submissions, and how many belong to a key of the base sample."""
    keyed, _ = dedup.split_keyed(load_table(spark, data_dir, "responses"), KEYS)
    latest = keyed.groupBy(*KEYS, "Block").agg(
        F.max(F.struct("SubmittedAt", "LoadedAt", "Status"))["Status"].alias("Status"))
    base_keys = load_table(spark, data_dir, "panel_sample").select(*KEYS).distinct().withColumn("in_base", F.lit(1))
    shares = latest.join(base_keys, list(KEYS), "left").groupBy("ProjectId", "Block", "Status").agg(
        F.count(F.lit(1)).alias("submissions"), F.count("in_base").alias("in_base"))
    return shares.withColumn("base_share", F.col("in_base") / F.col("submissions"))


def weighted_project_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project and wave, the design-weighted mean of L4 over the cleaned base sample.

    A key's weight and wave come from its last selection with a positive weight, so several sampling
    rows never multiply a base row.  Base rows are summed up per key before they meet their weights.
    """
    base = dedup_base(load_table(spark, data_dir, "panel_sample").select("SampleId", "ExportedAt", *KEYS, "L4"))
    keyed, _ = dedup.split_keyed(base.where(F.col("L4").isNotNull()), KEYS)
    sums = keyed.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"), F.sum("L4").alias("total"))
    sampling = load_table(spark, data_dir, "sampling").where(F.col("Weight") > 0)
    last = F.min(F.struct((-F.unix_micros("SelectedAt")).alias("age"), (-F.col("Weight")).alias("minus_weight"),
                          normalized_code(F.col("Wave")).alias("Wave")))
    design = sampling.groupBy(*KEYS).agg(last.alias("last")).select(
        *KEYS, F.col("last.Wave").alias("Wave"), (-F.col("last.minus_weight")).alias("Weight"))
    weight_sum = F.sum(F.col("Weight") * F.col("n"))
    return sums.join(design, list(KEYS)).groupBy("ProjectId", "Wave").agg(
        F.sum("n").alias("base_rows"),
        weight_sum.alias("weight_sum"),
        (F.sum(F.col("Weight") * F.col("total")) / weight_sum).alias("weighted_mean"),
    )


def activity_sessions(spark: SparkSession, data_dir: str, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Each panelist's submissions in sessions: a new one starts more than ``gap`` after the last submission.

    Submissions are first summed up per stretch of time as long as the gap.  Those of one stretch always
    share a session, so only a panelist's stretches are put in order, however many submissions they hold.
    """
    gap_micros = gap // timedelta(microseconds=1)
    responses = load_table(spark, data_dir, "responses").where(F.col("PanelistId").isNotNull()).distinct()
    micros = F.unix_micros("SubmittedAt")
    stretch = micros - F.pmod(micros, F.lit(gap_micros))
    stretches = responses.groupBy("PanelistId", stretch.alias("stretch")).agg(
        F.min("SubmittedAt").alias("started"), F.max("SubmittedAt").alias("ended"),
        F.count(F.lit(1)).alias("submissions"), F.collect_set("Block").alias("blocks"))
    in_order = Window.partitionBy("PanelistId").orderBy("stretch")
    pause = F.unix_micros("started") - F.unix_micros(F.lag("ended").over(in_order))
    opens = F.when(pause <= gap_micros, 0).otherwise(1)
    numbered = stretches.withColumn("opens", opens).withColumn("session", F.sum("opens").over(in_order).cast("int"))
    sessions = numbered.groupBy("PanelistId", "session").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("submissions").alias("submissions"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("blocks")))).alias("blocks"))
    seconds = (F.unix_micros("ended") - F.unix_micros("started")) / F.lit(1e6)
    return sessions.select("PanelistId", "session", "started", "ended", seconds.alias("length_seconds"),
                           "submissions", "blocks")


# ---------------------------------------------------------------- raking

def rake(cells: list[tuple[str, str, float, float]], tolerance: float = 1e-6,
         most_rounds: int = 100_000) -> dict[tuple[str, str], float]:
    """Factors per (row, column) that fit completed weights to the margins of the selected ones.

    ``cells`` has (row, column, selected weight, completed weight).  Rows and columns without completed
    weight are left out.  Each factor is a product of one number for its row and one for its column,
    found by scaling rows and columns in turn.  Raises ValueError if the margins cannot be met.
    """
    rows = {r for r, _, _, done in cells if done > 0}
    columns = {c for _, c, _, done in cells if done > 0}
    cells = [cell for cell in cells if cell[0] in rows and cell[1] in columns]
    if not cells:
        return {}
    row_names, row = np.unique([c[0] for c in cells], return_inverse=True)
    column_names, column = np.unique([c[1] for c in cells], return_inverse=True)
    selected, completed = np.array([c[2:] for c in cells], float).T
    row_target, column_target = np.bincount(row, selected), np.bincount(column, selected)
    f, g = np.ones(len(row_names)), np.ones(len(column_names))
    for _ in range(most_rounds):
        f = row_target / np.bincount(row, completed * g[column])
        g = column_target / np.bincount(column, completed * f[row])
        # Columns are exact after each round; what is left shows in the rows.
        off = np.abs(f * np.bincount(row, completed * g[column]) / row_target - 1).max()
        if off <= tolerance:
            return {(r, c): float(x) for (r, c, _, done), x in zip(cells, f[row] * g[column], strict=True) if done > 0}
        if max(f.max(), g.max()) > 1e100:
            break
    raise ValueError("no weights of the completed panelists add up to the selected ones by both sex and age group")


def raked_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Design weights of completed keys, adjusted so that they match all selected keys by sex and by age group.

    Only one row per quota cell, its sums of weights, reaches the driver.
    """
    ensure_checkpoint_dir(spark)
    usable = load_table(spark, data_dir, "sampling").where((F.col("Weight") > 0) & F.contains("Quota", F.lit(":")))
    last = usable.groupBy(*KEYS).agg(F.max(F.struct("SelectedAt", "Weight", "Quota")).alias("last"))
    done = key_completion(load_table(spark, data_dir, "responses")).where("completed")
    parts = F.split("last.Quota", ":", 2)
    selected = last.join(done, list(KEYS), "left").select(
        *KEYS, parts[0].alias("sex"), parts[1].alias("age_group"), F.col("last.Weight").alias("weight"),
        F.col("completed").isNotNull().alias("completed")).checkpoint()
    completed_weight = F.sum(F.when(F.col("completed"), F.col("weight")).otherwise(0.0))
    cells = selected.groupBy("sex", "age_group").agg(F.sum("weight"), completed_weight).collect()
    factors = [(sex, age, factor) for (sex, age), factor in rake([tuple(cell) for cell in cells]).items()]
    factors = spark.createDataFrame(factors, "sex string, age_group string, factor double")
    # As many factors as quota cells, which the driver held already.
    return selected.where("completed").join(F.broadcast(factors), ["sex", "age_group"]).select(
        *KEYS, "sex", "age_group", "weight", (F.col("weight") * F.col("factor")).alias("raked_weight"))


# ---------------------------------------------------------------- checks

def _sheet_problems(answers: str, questions: str) -> Column:
    """The distinct problems (Code, problem) of one sheet, from its answers and its version's questions."""

    def problem(code: Column | None, name: str) -> Column:
        return F.struct((F.lit(None).cast("string") if code is None else code).alias("Code"), F.lit(name).alias("problem"))

    def values(answer: Column) -> Column:
        return F.struct(answer["code"].alias("code"), trimmed(answer["value"]).alias("value"))

    def with_question(answer: Column) -> Column:
        asked = F.get(F.filter(questions, lambda q: q["Code"] == answer["code"]), F.lit(0))
        return F.struct(answer["code"].alias("code"), answer["value"].alias("value"), asked.alias("asked"))

    def check(answer: Column) -> Column:
        asked, number = answer["asked"], answer["value"].try_cast("double")
        numeric = asked["Low"].isNotNull() | asked["High"].isNotNull()
        return (F.when(asked.isNull(), problem(answer["code"], "not_asked"))
                .when(numeric & ~answer["value"].rlike(NUMBER), problem(answer["code"], "not_number"))
                .when(numeric & ((number < asked["Low"]) | (number > asked["High"])), problem(answer["code"], "out_of_range")))

    def check_all(given: Column) -> Column:
        wrong = F.filter(F.transform(F.transform(given, with_question), check), lambda p: p.isNotNull())
        unanswered = F.filter(questions, lambda q: q["Required"] & ~F.exists(given, lambda a: a["code"].eqNullSafe(q["Code"])))
        return F.array_distinct(F.concat(wrong, F.transform(unanswered, lambda q: problem(q["Code"], "missing"))))

    every = F.coalesce(F.col(answers), F.array().cast("array<struct<code:string,value:string>>"))
    given = F.filter(F.transform(every, values), lambda a: a["value"] != "")
    checked = F.transform(F.array(given), check_all)[0]
    return F.when(F.col(questions).isNull(), F.array(problem(None, "unknown_version"))).otherwise(checked)


def answer_sheet_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every way in which an answer sheet departs from the questions of its questionnaire version.

    A version's questions travel as one row, so each sheet is checked where it lies and its answers
    are never shuffled one by one.  Sheets without a version stay out of the join.
    """
    items = load_table(spark, data_dir, "questionnaire_items").where(F.col("VersionId").isNotNull())
    versions = items.groupBy("VersionId").agg(F.collect_set(F.struct("Code", "Low", "High", "Required")).alias("questions"))
    sheets = load_table(spark, data_dir, "answer_sheets")
    known = sheets.where(F.col("VersionId").isNotNull()).select("SheetId", "VersionId", "answers").join(versions, "VersionId", "left")
    found = known.select("SheetId", F.inline(_sheet_problems("answers", "questions")))
    unversioned = sheets.where(F.col("VersionId").isNull()).select(
        "SheetId", F.lit(None).cast("string").alias("Code"), F.lit("unknown_version").alias("problem"))
    return found.union(unversioned)


def store_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and blocks whose number of distinct responses differs from their number of documents.

    A missing key part counts as a value of its own.
    """
    key = (*KEYS, "Block")
    zero, one = F.lit(0), F.lit(1)
    rows = load_table(spark, data_dir, "responses").distinct().select(*key, one.alias("submission"), zero.alias("document"))
    documents = load_table(spark, data_dir, "response_docs").select(*key, zero.alias("submission"), one.alias("document"))
    counted = rows.union(documents).groupBy(*key).agg(
        F.sum("submission").alias("submissions"), F.sum("document").alias("documents"))
    return counted.where("submissions <> documents")
