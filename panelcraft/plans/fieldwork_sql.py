"""SQL statements of the fieldwork reports, over the stored tables registered as views."""

from __future__ import annotations

# White space at either end of a value, any script's.
_SPACE = r"^[\s\p{Z}\x0B\x85]+|[\s\p{Z}\x0B\x85]+$"

QUOTA_COMPLETION_SQL = """
WITH cells AS (
  SELECT PanelistId, ProjectId, Quota FROM sampling
  QUALIFY row_number() OVER (PARTITION BY PanelistId, ProjectId ORDER BY SelectedAt DESC, Quota DESC NULLS LAST) = 1),
keys AS (
  SELECT ProjectId, Quota,
    EXISTS (SELECT 1 FROM responses r WHERE r.PanelistId = c.PanelistId AND r.ProjectId = c.ProjectId) AS responded,
    EXISTS (SELECT 1 FROM responses r WHERE r.PanelistId = c.PanelistId AND r.ProjectId = c.ProjectId
            AND r.Status = 'complete') AS completed
  FROM cells c)
SELECT ProjectId, Quota, count(*) AS selected, count(*) FILTER (WHERE responded) AS responded,
       count(*) FILTER (WHERE completed) AS completed, count(*) FILTER (WHERE completed) / count(*) AS completion_rate
FROM keys GROUP BY ALL
"""

RESPONSE_BASE_SHARE_SQL = """
WITH latest AS (
  SELECT * FROM responses WHERE PanelistId IS NOT NULL AND ProjectId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY PanelistId, ProjectId, Block
                             ORDER BY SubmittedAt DESC, LoadedAt DESC, Status DESC) = 1),
placed AS (
  SELECT *, EXISTS (SELECT 1 FROM panel_sample p WHERE p.PanelistId = l.PanelistId AND p.ProjectId = l.ProjectId) AS known
  FROM latest l)
SELECT ProjectId, Block, Status, count(*) AS submissions, count(*) FILTER (WHERE known) AS in_base,
       count(*) FILTER (WHERE known) / count(*) AS base_share
FROM placed GROUP BY ALL
"""

WEIGHTED_PROJECT_MEANS_SQL = rf"""
WITH base AS (
  SELECT * FROM panel_sample QUALIFY row_number() OVER (PARTITION BY SampleId ORDER BY ExportedAt DESC) = 1),
waves AS (SELECT * REPLACE (upper(regexp_replace(Wave, '{_SPACE}', '', 'g')) AS Wave) FROM sampling WHERE Weight > 0),
design AS (
  SELECT * FROM waves
  QUALIFY row_number() OVER (PARTITION BY PanelistId, ProjectId ORDER BY SelectedAt DESC, Weight DESC, Wave) = 1)
SELECT b.ProjectId, d.Wave, count(*) AS base_rows, sum(d.Weight) AS weight_sum,
       sum(d.Weight * b.L4) / sum(d.Weight) AS weighted_mean
FROM base b JOIN design d ON b.PanelistId = d.PanelistId AND b.ProjectId = d.ProjectId
WHERE b.L4 IS NOT NULL GROUP BY ALL
"""

ACTIVITY_SESSIONS_SQL = """
WITH submissions AS (SELECT DISTINCT * FROM responses WHERE PanelistId IS NOT NULL),
marked AS (
  SELECT *, coalesce(epoch_us(SubmittedAt) - epoch_us(lag(SubmittedAt) OVER w) > 30 * 86400000000, true) AS opens
  FROM submissions WINDOW w AS (PARTITION BY PanelistId ORDER BY SubmittedAt)),
numbered AS (
  SELECT *, CAST(count(*) FILTER (WHERE opens) OVER (PARTITION BY PanelistId ORDER BY SubmittedAt
                 ROWS UNBOUNDED PRECEDING) AS INT) AS session
  FROM marked)
SELECT PanelistId, session, min(SubmittedAt) AS started, max(SubmittedAt) AS ended,
       (epoch_us(max(SubmittedAt)) - epoch_us(min(SubmittedAt))) / 1e6 AS length_seconds,
       count(*) AS submissions, list_sort(list(DISTINCT Block)) AS blocks
FROM numbered GROUP BY PanelistId, session
"""

ANSWER_SHEET_PROBLEMS_SQL = rf"""
WITH items AS (SELECT DISTINCT VersionId, Code, Low, High, Required FROM questionnaire_items),
sheets AS (SELECT *, VersionId IN (SELECT VersionId FROM items) AS known FROM answer_sheets),
given AS (
  SELECT SheetId, VersionId, a.code AS Code, regexp_replace(a.value, '{_SPACE}', '', 'g') AS value
  FROM (SELECT SheetId, VersionId, unnest(answers) AS a FROM sheets WHERE known)
  WHERE regexp_replace(a.value, '{_SPACE}', '', 'g') <> ''),
checked AS (
  SELECT g.*, i.Code IS NOT NULL AS asked, Low, High, i.Low IS NOT NULL OR i.High IS NOT NULL AS is_numeric,
         regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') AS is_number, try_cast(value AS DOUBLE) AS number
  FROM given g LEFT JOIN items i ON g.VersionId = i.VersionId AND g.Code = i.Code)
SELECT SheetId, NULL AS Code, 'unknown_version' AS problem FROM sheets WHERE known IS NOT TRUE
UNION SELECT SheetId, Code, 'not_asked' FROM checked WHERE NOT asked
UNION SELECT SheetId, Code, 'not_number' FROM checked WHERE is_numeric AND NOT is_number
UNION SELECT SheetId, Code, 'out_of_range' FROM checked WHERE is_numeric AND is_number AND (number < Low OR number > High)
UNION SELECT SheetId, Code, 'missing' FROM sheets s JOIN items i USING (VersionId)
  WHERE i.Required AND NOT EXISTS (SELECT 1 FROM given g WHERE g.SheetId = s.SheetId AND g.Code = i.Code)
"""

STORE_DIFFERENCES_SQL = """
WITH rows_of AS (
  SELECT PanelistId, ProjectId, Block, 1 AS s, 0 AS d FROM (SELECT DISTINCT * FROM responses)
  UNION ALL SELECT PanelistId, ProjectId, Block, 0, 1 FROM response_docs)
SELECT PanelistId, ProjectId, Block, CAST(sum(s) AS BIGINT) AS submissions, CAST(sum(d) AS BIGINT) AS documents
FROM rows_of GROUP BY ALL HAVING sum(s) <> sum(d)
"""
