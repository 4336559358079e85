"""Correlations of answers on small sheets made up for the test."""

from __future__ import annotations

from panelcraft.plans import items


def test_item_correlations(spark, tmp_path):
    sheets = [
        (1, 5, [("B", " 1 "), ("A", "2"), ("C", "0.3"), ("C", "0.1"), ("C", "0.2")]),
        (2, 5, [("A", "4.0"), ("B", "-3"), ("C", "0.2"), (None, "9"), ("D", "1e3")]),
        (3, 5, [("A", "x"), ("B", "7"), ("C", None), None]),
        (4, 6, [("A", "1"), ("B", "2")]),
        (5, None, [("A", "1"), ("B", "2")]),
        (6, 5, None), (7, 5, []),
    ]
    spark.createDataFrame(sheets, "SheetId long, VersionId long, answers array<struct<code:string,value:string>>").write.parquet(f"{tmp_path}/answer_sheets.parquet")
    found = sorted(tuple(row) for row in items.item_correlations(spark, str(tmp_path)).collect())
    assert found == [(5, "A", "B", 2, -1.0), (5, "A", "C", 2, None), (5, "B", "C", 2, None)]
