"""SQL statements of what the document jobs compute, over the stored
response_docs table as a view (DuckDB dialect); test oracles only."""

ANSWERS_LONG_SQL = """
SELECT _id.oid AS oid, PanelistId, ProjectId, Block, i AS position, answers[i].code AS code,
       answers[i].value AS value
FROM (SELECT *, unnest(range(1, len(answers) + 1)) AS i FROM response_docs)
"""

ANSWER_STATS_SQL = f"""
WITH a AS ({ANSWERS_LONG_SQL}),
t AS (SELECT ProjectId, code, value,
             regexp_full_match(regexp_replace(value, '^\\s+|\\s+$', '', 'g'), '-?[0-9]+(\\.[0-9]+)?') AS num,
             regexp_replace(value, '^\\s+|\\s+$', '', 'g') AS trimmed
      FROM a)
SELECT ProjectId, code, count(*) AS answers, count(*) FILTER (WHERE num) AS numeric,
       avg(TRY_CAST(trimmed AS DOUBLE)) FILTER (WHERE num) AS mean_numeric,
       count(*) FILTER (WHERE value IS NOT NULL AND NOT num) AS text
FROM t GROUP BY ProjectId, code
"""
