"""SQL statement of the refreshed means, over the stored base sample registered as a view."""

from __future__ import annotations

CURRENT_MEANS_SQL = """
WITH counting AS (
  SELECT * FROM panel_sample QUALIFY row_number() OVER (PARTITION BY SampleId ORDER BY ExportedAt DESC) = 1)
SELECT PanelistId, ProjectId, count(*) AS sample_rows, count(L4) AS measured, avg(L4) AS mean_l4
FROM counting GROUP BY PanelistId, ProjectId
"""
