"""Periods, levels, donors and field profiles on small tables built here."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter

import pytest

from panelcraft.plans import history, profiles
from panelcraft.session import ensure_checkpoint_dir

DAY = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
BASE = "SampleId long, PanelistId long, ProjectId int, L1 string, L2 int, L4 double, ExportedAt timestamp"


def test_the_sample_as_of_a_date(spark):
    day = dt.timedelta(days=1)
    rows = [(1, 5, 1, "A", 2024, 1.0, DAY), (1, 5, 1, "A", 2024, 1.0, DAY), (1, 5, 1, "A", 2024, 2.0, DAY + 2 * day), (2, 6, 1, "B", 2024, 3.0, DAY + day)]
    every = history.versions(spark.createDataFrame(rows, BASE))
    assert sorted((r.SampleId, r.version, r.valid_to is None) for r in every.collect()) == [(1, 1, False), (1, 2, True), (2, 1, True)]
    for days, expected in ((-1, {}), (0, {1: 1.0}), (1, {1: 1.0, 2: 3.0}), (2, {1: 2.0, 2: 3.0}), (9, {1: 2.0, 2: 3.0})):
        assert {r.SampleId: r.L4 for r in history.sample_as_of(every, DAY + days * day).collect()} == expected


def cost(scores, cuts):
    """Squared distances from each level's mean and the penalty per level, from single scores."""
    every = [s for month in scores for s in month]
    mean = sum(every) / len(every)
    total = 2 * sum((s - mean) ** 2 for s in every) / len(every) * math.log(len(scores)) * len(cuts)
    for low, high in zip(cuts, [*cuts[1:], len(scores)]):
        level = [s for month in scores[low:high] for s in month]
        total += sum((s - sum(level) / len(level)) ** 2 for s in level)
    return total


def test_levels_cost_least_of_all_divisions():
    rng = random.Random(1)
    for _ in range(40):
        months = rng.randrange(1, 9)
        scores = [[rng.choice([0, 50]) + rng.randrange(rng.choice([1, 30])) for _ in range(rng.randrange(1, 5))] for _ in range(months)]
        found = history.divide_levels([len(m) for m in scores], [sum(m) for m in scores], [sum(s * s for s in m) for m in scores])
        options = [[0, *cuts] for k in range(months) for cuts in itertools.combinations(range(1, months), k)]
        least = min(cost(scores, cuts) for cuts in options)
        assert cost(scores, found) == pytest.approx(least, abs=1e-6)
        assert len(found) == min(len(cuts) for cuts in options if cost(scores, cuts) <= least + 1e-9)


def test_score_levels(spark, tmp_path):
    rows = [(1, 10 if month < 7 else 90, dt.datetime(2024, month, 2, day)) for month in range(1, 13) if month != 3 for day in (1, 2)]
    rows += [rows[0], (2, 5, dt.datetime(2024, 1, 1)), (None, 5, DAY), (3, None, DAY)]
    spark.createDataFrame(rows, "ProjectId int, Score int, SubmittedAt timestamp").write.parquet(f"{tmp_path}/responses.parquet")
    found = sorted(tuple(row) for row in history.score_levels(spark, str(tmp_path)).collect())
    assert found == [(1, "2024-01", "2024-06", 10, 10.0, None), (1, "2024-07", "2024-12", 12, 90.0, 80.0), (2, "2024-01", "2024-01", 1, 5.0, None)]


def test_donors_are_similar_and_evenly_used(spark):
    ensure_checkpoint_dir(spark)
    rng = random.Random(2)
    cells = [(1, 2024)] * 6 + [(1, None), (None, 2024), (2, 2025)]
    rows = [(i, 0, *cell[:1], "A", cell[1], None if cell == (2, 2025) or rng.random() < 0.6 else float(i), DAY) for i, cell in enumerate(rng.choices(cells, k=900))]
    found = profiles.fill_from_donors(spark.createDataFrame(rows, BASE)).collect()
    by_id = {row[0]: (row[2], row[4], row[5]) for row in rows}
    missing, given = Counter(), Counter()
    used = Counter(row.donor_id for row in found if row.donor_id is not None)
    for row in found:
        project, year, value = by_id[row.SampleId]
        assert (row.ProjectId, row.L2, row.L4) == (project, year, value)
        (given if value is not None else missing)[project, year] += 1
        if value is not None:
            assert row.filled_l4 == value and row.donor_id is None
        elif (project, year) == (2, 2025):
            assert row.filled_l4 is None and row.donor_id is None
        else:
            assert by_id[row.donor_id] == (project, year, row.filled_l4)
    assert len(found) == 900
    for donor, times in used.items():
        cell = by_id[donor][:2]
        assert times <= -(-missing[cell] // given[cell])
    again = profiles.fill_from_donors(spark.createDataFrame(rows[::-1], BASE).repartition(7)).collect()
    assert sorted(again, key=str) == sorted(found, key=str)


def test_field_profile(spark):
    docs = [((1, [("a", " -1.5 "), ("b", None), None]), DAY, None), ((2, None), None, [[1], [], None]), (None, DAY, [])]
    found = profiles.field_profile(spark.createDataFrame(
        docs, "`a.b` struct<id:int,answers:array<struct<code:string,value:string>>>, at timestamp, deep array<array<int>>")).collect()
    assert {(row.path, row.type): row.occurrences for row in found} == {
        ("a.b", "object"): 2, ("a.b", "null"): 1, ("a.b.id", "number"): 2, ("a.b.answers", "list"): 1, ("a.b.answers", "null"): 1,
        ("a.b.answers[]", "object"): 2, ("a.b.answers[]", "null"): 1, ("a.b.answers[].code", "text"): 2,
        ("a.b.answers[].value", "number"): 1, ("a.b.answers[].value", "null"): 1, ("at", "time"): 2, ("at", "null"): 1,
        ("deep", "list"): 2, ("deep", "null"): 1, ("deep[]", "list"): 2, ("deep[]", "null"): 1, ("deep[][]", "number"): 1}
    assert sum(row.share for row in found if row.path == "deep[]") == pytest.approx(1)
