"""SQL statements of the design-weighted estimates, over the stored tables registered as views."""

from __future__ import annotations

from panelcraft.plans.fieldwork_sql import _SPACE

_SELECTIONS = rf"""
SELECT DISTINCT PanelistId, ProjectId, upper(regexp_replace(Wave, '{_SPACE}', '', 'g')) AS Wave, Weight, SelectedAt
FROM sampling WHERE Weight > 0
"""

RESPONSE_DESIGN_SQL = f"""
WITH selections AS ({_SELECTIONS}),
numbered AS (SELECT *, row_number() OVER () AS n FROM responses)
SELECT r.PanelistId, r.ProjectId, r.Block, r.Status, r.Score, r.SubmittedAt, s.Wave, s.Weight, s.SelectedAt
FROM numbered r LEFT JOIN selections s
  ON r.PanelistId = s.PanelistId AND r.ProjectId = s.ProjectId AND s.SelectedAt <= r.SubmittedAt
QUALIFY row_number() OVER (PARTITION BY n ORDER BY s.SelectedAt DESC NULLS LAST, s.Weight DESC, s.Wave) = 1
"""

WEIGHTED_MEDIANS_SQL = f"""
WITH selections AS ({_SELECTIONS}),
design AS (
  SELECT * FROM selections
  QUALIFY row_number() OVER (PARTITION BY PanelistId, ProjectId ORDER BY SelectedAt DESC, Weight DESC, Wave) = 1),
base AS (
  SELECT * FROM panel_sample QUALIFY row_number() OVER (PARTITION BY SampleId ORDER BY ExportedAt DESC) = 1),
running AS (
  SELECT b.ProjectId, b.L4, d.Weight,
         sum(d.Weight) OVER (PARTITION BY b.ProjectId ORDER BY b.L4) AS so_far,
         sum(d.Weight) OVER (PARTITION BY b.ProjectId) AS total
  FROM base b JOIN design d ON b.PanelistId = d.PanelistId AND b.ProjectId = d.ProjectId WHERE b.L4 IS NOT NULL)
SELECT ProjectId, count(*) AS base_rows, sum(Weight) AS weight_sum,
       min(L4) FILTER (WHERE so_far / total > 0.5 - 1e-9) AS weighted_median
FROM running GROUP BY ProjectId
"""
