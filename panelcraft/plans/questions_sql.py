"""SQL statements of what the question jobs compute, over the stored tables as
views named questions and question_tags (DuckDB dialect); test oracles only."""

from __future__ import annotations

# Leading or trailing white space, as a DuckDB regular expression.
EDGE_SPACE = r"'^\s+|\s+$'"

_TAG_PAIRS = f"""
SELECT DISTINCT Id, lower(regexp_replace(Tag, {EDGE_SPACE}, '', 'g')) AS tag FROM question_tags
WHERE Tag IS NOT NULL AND lower(regexp_replace(Tag, {EDGE_SPACE}, '', 'g')) <> ''
"""

TAG_COUNTS_SQL = f"SELECT tag, count(DISTINCT Id) AS questions FROM ({_TAG_PAIRS}) GROUP BY tag"

QUESTIONS_WITH_TAGS_SQL = f"""
SELECT q.Id, q.Score, coalesce(list_sort(t.tags), []::VARCHAR[]) AS tags
FROM questions q LEFT JOIN (SELECT Id, list(tag) AS tags FROM ({_TAG_PAIRS}) GROUP BY Id) t ON q.Id = t.Id
"""

MONTHLY_ACTIVITY_SQL = """
SELECT substr(CreationDate, 1, 7) AS month, count(*) AS created,
       count(*) FILTER (WHERE ClosedDate <> 'NA') AS closed,
       count(*) FILTER (WHERE DeletionDate <> 'NA') AS deleted,
       avg(Score) AS mean_score, sum(AnswerCount) AS answers
FROM questions GROUP BY 1
"""

TAG_COOCCURRENCE_SQL = f"""
WITH p AS ({_TAG_PAIRS})
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS questions
FROM p a JOIN p b ON a.Id = b.Id AND a.tag < b.tag GROUP BY 1, 2
"""

RENAMED_TAGS_SQL = "SELECT Id AS id, Tag AS tag FROM question_tags"
