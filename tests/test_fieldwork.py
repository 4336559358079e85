"""Raked weights against their margins, sheet checks and sessions on small tables built here."""

from __future__ import annotations

import datetime as dt

import pytest

from panelcraft.plans import fieldwork

DAY = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def test_raked_weights_meet_both_margins(spark, sf):
    raked = fieldwork.raked_weights(spark, sf).toPandas()
    assert len(raked) == len(raked.drop_duplicates(["PanelistId", "ProjectId"])) > 0
    sampling = spark.read.parquet(f"{sf}/sampling.parquet").toPandas()
    usable = sampling[(sampling["Weight"] > 0) & sampling["Quota"].notna()]
    usable = usable.sort_values(["SelectedAt", "Weight", "Quota"]).groupby(["PanelistId", "ProjectId"]).tail(1)
    usable[["sex", "age_group"]] = usable["Quota"].str.split(":", n=1, expand=True).to_numpy()
    usable = usable[usable["sex"].isin(raked["sex"]) & usable["age_group"].isin(raked["age_group"])]
    for margin in ("sex", "age_group"):
        wanted = usable.groupby(margin)["Weight"].sum()
        got = raked.groupby(margin)["raked_weight"].sum()
        assert got.to_dict() == pytest.approx(wanted.to_dict(), rel=1e-4)
    responses = spark.read.parquet(f"{sf}/responses.parquet").where("Status = 'complete'").toPandas()
    complete = set(zip(responses["PanelistId"], responses["ProjectId"], strict=True))
    chosen = {key for key in zip(usable["PanelistId"], usable["ProjectId"], strict=True) if key in complete}
    assert chosen == set(zip(raked["PanelistId"], raked["ProjectId"], strict=True))


def test_raking_factors_are_products():
    cells = [("F", "18", 30.0, 10.0), ("F", "55", 20.0, 15.0), ("M", "18", 25.0, 5.0), ("M", "55", 25.0, 20.0),
             ("X", "18", 4.0, 0.0)]
    f = fieldwork.rake(cells)
    assert ("X", "18") not in f
    assert f["F", "18"] * f["M", "55"] == pytest.approx(f["F", "55"] * f["M", "18"])
    assert 10 * f["F", "18"] + 15 * f["F", "55"] == pytest.approx(50, rel=1e-4)
    assert fieldwork.rake([]) == {}


def test_impossible_margins_fail():
    """All completed weight lies on the diagonal, so its cells cannot meet unequal margins."""
    with pytest.raises(ValueError, match="add up"):
        fieldwork.rake([("F", "18", 10.0, 1.0), ("F", "55", 20.0, 0.0), ("M", "55", 5.0, 1.0)], most_rounds=1000)


def test_sheet_checks(spark, tmp_path):
    """Answers made up for the test: each breaks one rule, in some value or code."""
    items = [(1, "Q1", 0.0, 10.0, True), (1, "Q1", 0.0, 10.0, True), (1, "Q2", 0.0, None, None), (1, "Q3", None, None, True)]
    spark.createDataFrame(items, "VersionId long, Code string, Low double, High double, Required boolean").write.parquet(
        f"{tmp_path}/questionnaire_items.parquet")
    sheets = [
        (1, 1, [("Q1", " 10 "), ("Q3", "x")]),
        (2, 1, [("Q1", "11"), ("Q1", "12"), ("Q1", "ten"), ("Q2", "-0.5"), ("Q3", "  ")]),
        (3, 1, [(None, "1"), ("q1", "1"), ("Q1", None), ("Q2", "1e3"), ("Q3", "y")]),
        (4, 1, None),
        (5, 2, [("Q1", "1")]),
        (6, None, [("Q1", "1")]),
    ]
    spark.createDataFrame(sheets, "SheetId long, VersionId long, answers array<struct<code:string,value:string>>").write.parquet(
        f"{tmp_path}/answer_sheets.parquet")
    found = [tuple(row) for row in fieldwork.answer_sheet_problems(spark, str(tmp_path)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {
        (2, "Q1", "out_of_range"), (2, "Q1", "not_number"), (2, "Q2", "out_of_range"), (2, "Q3", "missing"),
        (3, None, "not_asked"), (3, "q1", "not_asked"), (3, "Q1", "missing"), (3, "Q2", "not_number"),
        (4, "Q1", "missing"), (4, "Q3", "missing"), (5, None, "unknown_version"), (6, None, "unknown_version"),
    }


def test_a_pause_as_long_as_the_gap_stays_in_the_session(spark, tmp_path):
    gap, tick = dt.timedelta(days=30), dt.timedelta(microseconds=1)
    times = [DAY, DAY, DAY + gap, DAY + 2 * gap + tick, DAY + 3 * gap]
    rows = [(7, n, "v1" if n % 2 else "v2", at) for n, at in enumerate(times)] + [(7, 0, "v2", DAY), (None, 0, "v1", DAY)]
    spark.createDataFrame(rows, "PanelistId long, ProjectId int, Block string, SubmittedAt timestamp").write.parquet(
        f"{tmp_path}/responses.parquet")
    found = fieldwork.activity_sessions(spark, str(tmp_path)).orderBy("session").collect()
    assert [(row.session, row.submissions, row.blocks) for row in found] == [(1, 3, ["v1", "v2"]), (2, 2, ["v1", "v2"])]
    assert found[0].length_seconds == gap.total_seconds()
