"""SQL statements of the profiles, over the stored tables registered as views."""

from __future__ import annotations

RESPONSE_CUBE_SQL = """
SELECT ProjectId, Block, Status, grouping(ProjectId) = 1 AS all_projects, grouping(Block) = 1 AS all_blocks,
       grouping(Status) = 1 AS all_statuses, count(*) AS submissions, count(DISTINCT PanelistId) AS panelists
FROM (SELECT DISTINCT * FROM responses) GROUP BY CUBE (ProjectId, Block, Status)
"""
