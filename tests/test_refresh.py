"""Exports taken in one by one, on small tables built here."""

from __future__ import annotations

import datetime as dt
import random

from panelcraft.plans import refresh

START = dt.datetime(2024, 1, 31, tzinfo=dt.timezone.utc)
BASE = "SampleId long, PanelistId long, ProjectId int, L4 double, ExportedAt timestamp"


def expected(rows):
    last = {}
    for row in rows:
        if row[0] not in last or row[4] > last[row[0]][4]:
            last[row[0]] = row
    groups = {}
    for _, panelist, project, value, _ in last.values():
        groups.setdefault((panelist, project), []).append(value)
    result = {}
    for key, values in groups.items():
        known = [value for value in values if value is not None]
        result[key] = (len(values), len(known), round(sum(known) / len(known), 6) if known else None)
    return result


def found(spark, folder):
    return {(r.PanelistId, r.ProjectId): (r.sample_rows, r.measured, None if r.mean_l4 is None else round(r.mean_l4, 6))
            for r in refresh.means(spark, folder).collect()}


def test_exports_in_any_order_and_twice(spark, tmp_path):
    rng = random.Random(3)
    exports = [[(rng.randrange(30), rng.choice([None, 1, 2]), rng.choice([None, 7]), rng.choice([None, 0.1, 2.5, 1e15]), START + dt.timedelta(days=30 * month, hours=i))
                for i in range(20)] for month in range(4)]
    folder, taken = str(tmp_path), []
    assert found(spark, folder) == {}
    for export in (exports[0], exports[2], exports[1], exports[2], [], exports[3]):
        taken += export
        refresh.take_in(spark, spark.createDataFrame(export + export[:3], BASE), folder)
        assert found(spark, folder) == expected(taken)


def test_a_run_that_ended_before_its_means_were_written(spark, tmp_path, monkeypatch):
    rows = [(1, 1, 1, 2.0, START), (2, 1, 1, 4.0, START)]
    moved = [(1, 2, 1, 6.0, START + dt.timedelta(days=1))]
    folder = str(tmp_path)
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "_add_changes", lambda *_: None)
        refresh.take_in(spark, spark.createDataFrame(rows, BASE), folder)
    assert found(spark, folder) == {}
    refresh.take_in(spark, spark.createDataFrame(moved, BASE), folder)
    assert found(spark, folder) == {(1, 1): (1, 1, 4.0), (2, 1): (1, 1, 6.0)}


def test_only_rows_with_keys_in_common_are_looked_up(spark):
    rows = spark.range(20_000).selectExpr("if(id = 7, null, id) AS a", "cast(id % 5 AS int) AS b", "id AS value")
    others = rows.where("value % 1000 = 7").select("b", "a")
    shared, rest = refresh.split_by_keys(rows, others.union(others), ["a", "b"])
    found, left = ([row.value for row in part.collect()] for part in (shared, rest))
    assert sorted(found + left) == list(range(20_000))
    assert set(range(7, 20_000, 1000)) <= set(found)
    assert len(found) < 100
    assert shared.columns == rest.columns == rows.columns
