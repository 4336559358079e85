"""Design-weighted estimates on small tables built here, and intervals against a plain bootstrap."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from panelcraft.plans import design

DAY = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
SAMPLING = "PanelistId long, ProjectId int, Wave string, Weight double, SelectedAt timestamp"


def write_tables(spark, folder, base, sampling):
    """``base`` holds (PanelistId, ProjectId, L4)."""
    rows = [(i, *row, DAY) for i, row in enumerate(base)]
    spark.createDataFrame(rows, "SampleId long, PanelistId long, ProjectId int, L4 double, ExportedAt timestamp").write.parquet(f"{folder}/panel_sample.parquet")
    spark.createDataFrame(sampling, SAMPLING).write.parquet(f"{folder}/sampling.parquet")


def test_the_last_selection_is_carried_forward_for_a_busy_panelist(spark):
    day = dt.timedelta(days=1)
    responses = [(1, 1, "v1", "complete", n, DAY + n * day) for n in range(2000)] + [(None, 1, "v1", None, None, DAY), (2, 1, "v2", "partial", 1, DAY)]
    sampling = [(1, 1, " w2 ", 2.0, DAY + 500 * day), (1, 1, "W1", 1.5, DAY + 500 * day), (1, 1, "w1", 2.0, DAY + 500 * day),
                (1, 1, "W3", 3.0, DAY + 1500 * day), (1, 1, "W4", None, DAY), (1, 1, "W5", -1.0, DAY), (2, 1, "W1", 1.0, DAY + day)]
    found = design.design_in_force(
        spark.createDataFrame(responses, "PanelistId long, ProjectId int, Block string, Status string, Score int, SubmittedAt timestamp"),
        spark.createDataFrame(sampling, SAMPLING)).toPandas()
    assert len(found) == len(responses)
    busy = found[found["PanelistId"] == 1].sort_values("Score")
    assert busy["Wave"].isna().tolist() == [n < 500 for n in range(2000)]
    assert set(busy[500:1500][["Wave", "Weight"]].itertuples(index=False, name=None)) == {("W1", 2.0)}
    assert set(busy["Wave"][1500:]) == {"W3"}
    assert found[found["PanelistId"] != 1]["Weight"].isna().all()


def test_median_reaches_exactly_half_of_the_weight(spark, tmp_path):
    base = [(1, 1, 10.0), (2, 1, 20.0), (3, 1, 1e12), (1, 2, 5.0), (1, 2, 7.0), (9, 1, 0.0), (1, None, 3.0)]
    write_tables(spark, tmp_path, base, [(1, 1, "W1", 0.1, DAY), (2, 1, "W1", 0.2, DAY), (3, 1, "W1", 0.3, DAY), (1, 2, "W1", 4.0, DAY)])
    found = {row.ProjectId: row for row in design.weighted_medians(spark, str(tmp_path)).collect()}
    assert {project: row.weighted_median for project, row in found.items()} == {1: 20.0, 2: 5.0}
    assert found[1].base_rows == 3 and found[2].weight_sum == 8.0


def test_intervals_agree_with_a_plain_bootstrap(spark, tmp_path):
    rng = np.random.default_rng(1)
    weights, sizes = rng.uniform(0.5, 3, 80), rng.integers(1, 4, 80)
    values = [rng.normal(50, 20, size) for size in sizes]
    base = [(i, 1, float(v)) for i, own in enumerate(values) for v in own] + [(500, 1, 7.25), (500, 1, 9.0)]
    write_tables(spark, tmp_path, base, [(i, 1, "W1", float(w), DAY) for i, w in enumerate(weights)] + [(500, 1, "w2", 0.3, DAY)])
    found = {row.Wave: row for row in design.mean_intervals(spark, str(tmp_path)).collect()}
    assert found["W2"].lower == found["W2"].upper == found["W2"].weighted_mean == 8.125
    counts = rng.poisson(1, (40_000, 80))
    means = counts @ (weights * [own.sum() for own in values]) / (counts @ (weights * sizes))
    lowest, low, high, highest = np.quantile(means, [0.005, 0.05, 0.95, 0.995])
    assert lowest < found["W1"].lower < low and high < found["W1"].upper < highest
    assert found["W1"].weighted_mean == pytest.approx((weights * [own.sum() for own in values]).sum() / (weights * sizes).sum())
    again = {row.Wave: row for row in design.mean_intervals(spark, str(tmp_path)).collect()}
    assert again == found


def test_replicates_follow_the_poisson_distribution():
    draws = design.poisson_draws(np.arange(2000), design._poisson_table())
    assert draws.shape == (2000, design.REPLICATES)
    assert np.bincount(draws.ravel(), minlength=4)[:4] / draws.size == pytest.approx([0.3679, 0.3679, 0.1839, 0.0613], abs=1e-3)
    assert abs(np.corrcoef(draws[:, 0], draws[:, 1])[0, 1]) < 0.1 and abs(np.corrcoef(draws[0], draws[1])[0, 1]) < 0.1
