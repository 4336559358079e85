"""Distinct-count and quantile estimates within their stated error bounds."""

from __future__ import annotations

import math

from compare import duckdb_rows
from panelcraft.plans import panel


def test_distinct_panelists_within_five_percent(spark, sf):
    estimates = {r.ProjectId: r.panelists_est for r in panel.approx_panelists_per_project(spark, sf).collect()}
    _, exact = duckdb_rows(sf, "SELECT ProjectId, count(DISTINCT PanelistId) FROM panel_sample GROUP BY 1")
    assert set(estimates) == {r[0] for r in exact}
    for project, count in exact:
        if count == 0:
            assert estimates[project] == 0
        else:
            assert abs(estimates[project] - count) <= 0.05 * count


def test_quartiles_within_rank_error(spark, sf):
    got = {r.ProjectId: (r.q25, r.q50, r.q75) for r in panel.approx_l4_quartiles(spark, sf).collect()}
    _, rows = duckdb_rows(sf, "SELECT ProjectId, list(L4 ORDER BY L4) FILTER (WHERE L4 IS NOT NULL) "
                              "FROM panel_sample GROUP BY 1")
    assert set(got) == {r[0] for r in rows}
    for project, values in rows:
        values = values or []
        n = len(values)
        if n == 0:
            assert got[project] == (None, None, None)
            continue
        for q, estimate in zip((0.25, 0.5, 0.75), got[project]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == estimate]
            assert ranks, f"{estimate} is not a value of project {project}"
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9
