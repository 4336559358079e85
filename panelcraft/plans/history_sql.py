"""SQL statements of the reports over time, over the stored tables registered as views."""

from __future__ import annotations

BASE_HISTORY_SQL = """
WITH distinct_rows AS (
  SELECT * FROM panel_sample QUALIFY row_number() OVER (PARTITION BY SampleId, ExportedAt) = 1)
SELECT SampleId, CAST(row_number() OVER w AS INT) AS version, PanelistId, ProjectId, L1, L2, L4,
       ExportedAt AS valid_from, lead(ExportedAt) OVER w AS valid_to
FROM distinct_rows WINDOW w AS (PARTITION BY SampleId ORDER BY ExportedAt)
"""

OPEN_QUESTIONS_SQL = """
WITH periods AS (
  SELECT CAST(CreationDate AS TIMESTAMPTZ) AS start,
         least(CAST(nullif(ClosedDate, 'NA') AS TIMESTAMPTZ), CAST(nullif(DeletionDate, 'NA') AS TIMESTAMPTZ)) AS finish
  FROM questions),
was_open AS (SELECT * FROM periods WHERE finish IS NULL OR finish > start),
changes AS (
  SELECT start AS changed_at, 1 AS opened, 0 AS ended FROM was_open
  UNION ALL SELECT finish, 0, 1 FROM was_open WHERE finish IS NOT NULL)
SELECT changed_at, CAST(sum(opened) AS BIGINT) AS opened, CAST(sum(ended) AS BIGINT) AS ended,
       CAST(sum(sum(opened) - sum(ended)) OVER (ORDER BY changed_at) AS BIGINT) AS open_questions
FROM changes GROUP BY changed_at
"""

RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT PanelistId, date_trunc('month', timezone('UTC', SubmittedAt)) AS month
  FROM responses WHERE PanelistId IS NOT NULL),
first AS (SELECT PanelistId, min(month) AS cohort FROM active GROUP BY PanelistId),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort),
grid AS (
  SELECT cohort, cohort_size, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM active)) + 1)) AS months_later
  FROM sizes),
counts AS (
  SELECT cohort, date_diff('month', cohort, month) AS months_later, count(*) AS active
  FROM active JOIN first USING (PanelistId) GROUP BY ALL)
SELECT strftime(cohort, '%Y-%m') AS cohort, CAST(months_later AS INT) AS months_later, cohort_size,
       coalesce(active, 0) AS active, coalesce(active, 0) / cohort_size AS retention
FROM grid LEFT JOIN counts USING (cohort, months_later)
"""
