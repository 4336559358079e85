"""How things stood over time: versions of the base sample, open questions, levels of the scores, and retention."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.functions.time import utc_month, utc_wall_clock
from panelcraft.operators.running import running_totals
from panelcraft.plans.questions import MISSING
from panelcraft.plans.views import load_table
from panelcraft.session import ensure_checkpoint_dir

# ---------------------------------------------------------------- base sample

def versions(panel_sample: DataFrame) -> DataFrame:
    """Every version of each base row with the period in which it was valid (``valid_to`` is excluded).

    Rows equal in SampleId and ExportedAt are copies.  The sample is shuffled once, by SampleId.
    """
    distinct = panel_sample.repartition("SampleId").dropDuplicates(["SampleId", "ExportedAt"])
    exports = Window.partitionBy("SampleId").orderBy("ExportedAt")
    return distinct.select(
        "SampleId", F.row_number().over(exports).alias("version"), "PanelistId", "ProjectId", "L1", "L2", "L4",
        F.col("ExportedAt").alias("valid_from"), F.lead("ExportedAt").over(exports).alias("valid_to"))


def sample_as_of(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """The base sample as it stood at ``instant``: each row exported by then, in its version of that time."""
    at = F.lit(instant)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def base_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the stored base sample's rows."""
    return versions(load_table(spark, data_dir, "panel_sample"))


# ---------------------------------------------------------------- questions

def open_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each change, how many questions were open.

    Changes are added up per instant and then along the time, range by range, so that no task sees them all.
    """
    ensure_checkpoint_dir(spark)
    created, closed, deleted = (F.nullif(name, F.lit(MISSING)).cast("timestamp") for name in ("CreationDate", "ClosedDate", "DeletionDate"))
    periods = load_table(spark, data_dir, "questions").select(created.alias("start"), F.least(closed, deleted).alias("end"))
    was_open = periods.where("start is not null and (end is null or end > start)")
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    changes = was_open.select(F.col("start").alias("changed_at"), one.alias("opened"), zero.alias("ended")).union(
        was_open.where("end is not null").select("end", zero, one))
    per_instant = changes.groupBy("changed_at").agg(F.sum("opened").alias("opened"), F.sum("ended").alias("ended"))
    return running_totals(per_instant, ["changed_at"], {"open_questions": F.col("opened") - F.col("ended")})


# ---------------------------------------------------------------- scores

def divide_levels(scores: list[int], sums: list[float], squares: list[float]) -> list[int]:
    """The first month of each level, given the number, sum and sum of squares of every month's scores.

    The division has the least squared distance from the levels' means plus, for each level, twice the
    variance of all scores times the logarithm of the number of months.  Of equal ones it has the fewest levels.
    """
    months = len(scores)
    n, s, q = ([0, *pd.Series(values).cumsum()] for values in (scores, sums, squares))

    def distance(low: int, high: int) -> float:
        return max(0.0, float(q[high] - q[low] - (s[high] - s[low]) ** 2 / (n[high] - n[low])))

    whole = distance(0, months)
    penalty = 2 * whole / n[-1] * math.log(months)
    best = [(0.0, 0, 0)]  # cost, levels and start of the last level, for the months before each one
    for high in range(1, months + 1):
        options = [(best[low][0] + distance(low, high) + penalty, best[low][1] + 1, low) for low in range(high)]
        # Costs this close are equal: they differ by rounding only.
        near = min(options)[0] + 1e-9 * whole
        best.append(min((option for option in options if option[0] <= near), key=lambda option: option[1]))
    starts, at = [], months
    while at:
        at = best[at][2]
        starts.append(at)
    return starts[::-1]


def _levels(months: pd.DataFrame) -> pd.DataFrame:
    """The levels of one project, from one row for each month."""
    months = months.sort_values("month", ignore_index=True)
    starts = divide_levels(*(months[name].tolist() for name in ("n", "total", "squares")))
    level = pd.Series(months.index.isin(starts)).cumsum()
    found = months.groupby(level).agg(ProjectId=("ProjectId", "first"), from_month=("month", "first"), to_month=("month", "last"),
                                      scores=("n", "sum"), total=("total", "sum"))
    found["mean_score"] = found["total"] / found["scores"]
    found["shift"] = found["mean_score"].diff()
    return found.drop(columns="total")


def score_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project, the spans of months in which the mean response score stayed at one level.

    Only a row for each project and month is brought together to find the levels.
    """
    responses = load_table(spark, data_dir, "responses").where("ProjectId is not null and Score is not null").distinct()
    score = F.col("Score").cast("long")
    monthly = responses.groupBy("ProjectId", utc_month(F.col("SubmittedAt")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(score).alias("total"), F.sum(score * score).alias("squares"))
    return monthly.groupBy("ProjectId").applyInPandas(
        _levels, "ProjectId int, from_month string, to_month string, scores long, mean_score double, shift double")


# ---------------------------------------------------------------- panelists

def retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the panelists who first responded in a month, how many responded in each later month.

    Every cohort runs to the last month with a response; months in which none of it responded count 0.
    A panelist is one row with its months, and a cohort one row with its counts.
    """
    day = utc_wall_clock(F.col("SubmittedAt"))
    responses = load_table(spark, data_dir, "responses").where("PanelistId is not null")
    months = responses.groupBy("PanelistId").agg(F.collect_set(F.year(day) * 12 + F.month(day) - 1).alias("months"))
    active = months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    counts = active.groupBy("first", "month").agg(F.count(F.lit(1)).alias("active"))
    # From here on there is a row for each month at most.
    cohorts = counts.groupBy("first").agg(F.map_from_entries(F.collect_list(F.struct("month", "active"))).alias("by_month"))
    last = F.max(F.array_max(F.map_keys("by_month"))).over(Window.partitionBy(F.lit(0)))
    cohorts = cohorts.withColumn("last", last).withColumn("cohort_size", F.col("by_month")[F.col("first")])
    rows = cohorts.select("*", F.explode(F.sequence("first", "last")).alias("month"))
    seen = F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0).cast("long"))
    return rows.select(
        F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1).alias("cohort"),
        (F.col("month") - F.col("first")).alias("months_later"), "cohort_size", seen.alias("active"),
        (seen / F.col("cohort_size")).alias("retention"))
