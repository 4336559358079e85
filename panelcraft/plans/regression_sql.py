"""SQL statements of the LIBSVM parse and quarantine, over the stored
libsvm_lines table as a view (DuckDB dialect); test oracles only."""

# A number and an integer, as in the parser.
NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
INTEGER = r"[+-]?[0-9]+"

_TOKENS = r"""
SELECT line_id,
       CASE WHEN regexp_replace(line, '^\s+|\s+$', '', 'g') = '' THEN []::VARCHAR[]
            ELSE regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '[ \t]+') END AS tokens
FROM libsvm_lines
"""

_ANALYSED = f"""
WITH t AS ({_TOKENS}),
p AS (SELECT line_id, tokens, tokens[2:] AS pairs FROM t),
q AS (SELECT line_id, tokens, pairs,
             list_transform(pairs, lambda x: TRY_CAST(split_part(x, ':', 1) AS BIGINT)) AS idx,
             list_transform(pairs, lambda x: TRY_CAST(split_part(x, ':', 2) AS DOUBLE)) AS vals
      FROM p)
SELECT line_id, tokens, idx, vals,
  CASE WHEN len(tokens) = 0 THEN 'empty'
       WHEN starts_with(tokens[1], '#') THEN 'comment'
       WHEN NOT regexp_full_match(tokens[1], '{NUMBER}') THEN 'bad_label'
       WHEN NOT list_bool_and(list_transform(pairs, lambda x: regexp_full_match(x, '{INTEGER}:{NUMBER}')))
            AND len(pairs) > 0 THEN 'bad_pair'
       WHEN list_bool_or(list_transform(idx, lambda i: i < 1)) THEN 'bad_index'
       WHEN len(idx) >= 2 AND list_bool_or(list_transform(range(2, len(idx) + 1), lambda k: idx[k] <= idx[k - 1]))
            THEN 'unordered'
  END AS reason
FROM q
"""

INVALID_LINES_SQL = f"SELECT line_id, reason FROM ({_ANALYSED}) WHERE reason IS NOT NULL"

PARSED_LINES_SQL = f"""
SELECT line_id, CAST(tokens[1] AS DOUBLE) AS label, CAST(idx AS INTEGER[]) AS indices, vals AS "values"
FROM ({_ANALYSED}) WHERE reason IS NULL
"""
