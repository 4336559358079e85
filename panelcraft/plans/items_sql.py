"""SQL statements of the item analysis, over the stored tables registered as views."""

from __future__ import annotations

ITEM_CORRELATIONS_SQL = r"""
WITH answers AS (SELECT SheetId, VersionId, unnest(answers) AS answer FROM answer_sheets WHERE VersionId IS NOT NULL),
trimmed AS (
  SELECT SheetId, VersionId, answer.code AS code, regexp_replace(answer.value, '^\s+|\s+$', '', 'g') AS value FROM answers),
numbers AS (
  SELECT SheetId, VersionId, code, avg(CAST(value AS DOUBLE)) AS value FROM trimmed
  WHERE code IS NOT NULL AND regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') GROUP BY ALL)
SELECT a.VersionId, a.code AS code_a, b.code AS code_b, count(*) AS sheets,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN round(corr(a.value, b.value), 6) END AS correlation
FROM numbers a JOIN numbers b ON a.SheetId = b.SheetId AND a.code < b.code
GROUP BY ALL HAVING count(*) > 1
"""
