"""Estimates that respect the sampling design: weights in force at a moment, medians and intervals.

A selection is a sampling row with a positive weight.  A key (panelist and project) may be selected several
times; the last selection counts, of equal ones that with the greatest weight, then the first wave.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.functions.text import normalized_code
from panelcraft.operators import dedup
from panelcraft.operators.running import running_totals
from panelcraft.plans.panel import dedup_base
from panelcraft.plans.views import load_table
from panelcraft.schemas import KEYS
from panelcraft.session import ensure_checkpoint_dir

#: Resampled means behind an interval.  Their 2.5% quantile lies between the true 0.5% and 5% ones except
#: once in some hundred million intervals.
REPLICATES = 2000
#: Shares of the weight that differ by less are equal.
SHARE_TOLERANCE = 1e-9

_SELECTION = "struct<age:long,minus_weight:double,Wave:string>"


def _selection() -> Column:
    """A selection as a value that is the smaller the sooner it counts."""
    return F.struct((-F.unix_micros("SelectedAt")).alias("age"), (-F.col("Weight")).alias("minus_weight"),
                    normalized_code(F.col("Wave")).alias("Wave"))


def _design_columns(selection: str) -> list[Column]:
    return [F.col(f"{selection}.Wave").alias("Wave"), (-F.col(f"{selection}.minus_weight")).alias("Weight"),
            F.timestamp_micros(-F.col(f"{selection}.age")).alias("SelectedAt")]


def key_design(sampling: DataFrame) -> DataFrame:
    """The Wave, Weight and SelectedAt of each key's last selection."""
    last = sampling.where(F.col("Weight") > 0).groupBy(*KEYS).agg(F.min(_selection()).alias("last"))
    return last.select(*KEYS, *_design_columns("last"))


def _measured_keys(base: DataFrame, *values: str) -> DataFrame:
    """The cleaned base sample's rows with a full key and an L4, counted per key and ``values``."""
    latest = dedup_base(base.select("SampleId", "ExportedAt", *KEYS, "L4"))
    keyed, _ = dedup.split_keyed(latest.where(F.col("L4").isNotNull()), KEYS)
    return keyed.groupBy(*KEYS, *values).agg(F.count(F.lit(1)).alias("n"), F.sum("L4").alias("total"))


def design_in_force(responses: DataFrame, sampling: DataFrame) -> DataFrame:
    """Each response with the selection that was the last one when it was submitted.

    Selections and responses of a key are put in order of time and the last selection is carried
    forward.  A key with very many responses spans several tasks.
    """
    fields = ["Block", "Status", "Score"]
    keyed, unkeyed = dedup.split_keyed(responses.select(*KEYS, *fields, "SubmittedAt"), KEYS)
    no_selection = F.lit(None).cast(_SELECTION).alias("selection")
    submitted = keyed.select(*KEYS, F.col("SubmittedAt").alias("at"), F.lit(True).alias("submitted"), no_selection, *fields)
    selected = sampling.where(F.col("Weight") > 0).select(
        *KEYS, F.col("SelectedAt").alias("at"), F.lit(False).alias("submitted"), _selection().alias("selection"),
        *(F.lit(None).cast(responses.schema[name].dataType).alias(name) for name in fields))
    # A selection at the very moment of the submission comes first.
    carried = running_totals(submitted.union(selected), ["at", "submitted"], {"last": F.col("selection")}, by=KEYS, total=F.min, add=F.least)
    unknown = unkeyed.select(*KEYS, F.col("SubmittedAt").alias("at"), *fields, no_selection.alias("last"))
    found = carried.where("submitted").select(*KEYS, "at", *fields, "last").union(unknown)
    return found.select(*KEYS, *fields, F.col("at").alias("SubmittedAt"), *_design_columns("last"))


def response_design(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every response with the wave and design weight that applied when it was submitted."""
    ensure_checkpoint_dir(spark)
    return design_in_force(load_table(spark, data_dir, "responses"), load_table(spark, data_dir, "sampling"))


def weighted_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project, the exact design-weighted median of L4 over the cleaned base sample.

    The weight of each value is added up first.  Values then run in order across tasks, and the median is the
    first at which half of the project's weight is reached.
    """
    ensure_checkpoint_dir(spark)
    rows = _measured_keys(load_table(spark, data_dir, "panel_sample"), "L4")
    weighted = rows.join(key_design(load_table(spark, data_dir, "sampling")), list(KEYS))
    values = weighted.groupBy("ProjectId", "L4").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("Weight")).alias("weight"))
    running = running_totals(values, ["L4"], {"so_far": F.col("weight")}, by=["ProjectId"])
    totals = running.groupBy("ProjectId").agg(F.sum("n").alias("base_rows"), F.sum("weight").alias("weight_sum"))
    half = F.col("so_far") / F.col("weight_sum") > 0.5 - SHARE_TOLERANCE
    reached = running.join(totals, "ProjectId").where(half)
    return reached.groupBy("ProjectId", "base_rows", "weight_sum").agg(F.min("L4").alias("weighted_median"))


# ---------------------------------------------------------------- intervals

def _poisson_table() -> np.ndarray:
    """The Poisson(1) quantile of each 16-bit share."""
    below = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 12)]))
    return np.searchsorted(below, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def poisson_draws(seeds: np.ndarray, table: np.ndarray) -> np.ndarray:
    """For each 64-bit seed, how often it counts in every replicate; equal seeds draw alike."""
    x = seeds.view(np.uint64)[:, None] + np.arange(1, REPLICATES // 4 + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return table[(x ^ (x >> np.uint64(31))).view(np.uint16)]


GROUP = ["ProjectId", "Wave"]
GROUPS_HELD = 500


def _resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """This task's part of every replicate's weighted sums, one row for each group.

    Before all replicates comes one in which every key counts once.
    """
    table, held = _poisson_table(), {}
    for batch in batches:
        for low in range(0, len(batch), 1000):
            part = batch.iloc[low : low + 1000]
            counts = np.column_stack([np.ones(len(part), np.uint8), poisson_draws(part["seed"].to_numpy(), table)])
            values = part[["weight", "weighted"]].to_numpy()
            for group, at in part.groupby(GROUP, dropna=False).indices.items():
                held[group] = held.get(group, 0) + values[at].T @ counts[at].astype(float)
            if len(held) > GROUPS_HELD:
                yield _packed(held)
                held = {}
    yield _packed(held)


def _packed(held: dict) -> pd.DataFrame:
    return pd.DataFrame([(*group, sums.tobytes()) for group, sums in held.items()], columns=[*GROUP, "sums"])


def _intervals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Mean and quantiles of each group, whose parts follow one another."""
    group, sums = None, 0
    for batch in batches:
        done = []
        for *this, part in batch.itertuples(index=False):
            if group is not None and this != group:
                done.append((*group, *_summary(sums)))
                sums = 0
            group, sums = this, sums + np.frombuffer(part).reshape(2, -1)
        yield pd.DataFrame(done, columns=[*GROUP, "weighted_mean", "lower", "upper"])
    if group is not None:
        yield pd.DataFrame([(*group, *_summary(sums))], columns=[*GROUP, "weighted_mean", "lower", "upper"])


def _summary(sums: np.ndarray) -> list[float]:
    weight, weighted = sums
    means = weighted[1:][weight[1:] > 0] / weight[1:][weight[1:] > 0]
    ends = np.quantile(means, [0.025, 0.975], method="inverted_cdf") if len(means) else [np.nan] * 2
    # Twelve digits: the last ones depend on the order of addition.
    return [float(f"{value:.12g}") for value in (weighted[0] / weight[0], *ends)]


def mean_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project and wave, the design-weighted mean of L4 and its 95% confidence interval.

    A Poisson bootstrap over keys: in each replicate a key counts k times, k drawn from its own hash, so that
    all replicates are added up in one pass and equal input gives equal intervals.
    """
    keys = _measured_keys(load_table(spark, data_dir, "panel_sample")).join(key_design(load_table(spark, data_dir, "sampling")), list(KEYS))
    seeded = keys.select(*GROUP, F.xxhash64(*KEYS).alias("seed"), (F.col("Weight") * F.col("n")).alias("weight"),
                         (F.col("Weight") * F.col("total")).alias("weighted"))
    sums = seeded.mapInPandas(_resample, "ProjectId int, Wave string, sums binary")
    in_order = sums.repartition(*GROUP).sortWithinPartitions(*GROUP)
    return in_order.mapInPandas(_intervals, "ProjectId int, Wave string, weighted_mean double, lower double, upper double")
