"""SQL statements of what the panel jobs compute, over the stored tables as
views named panel_sample, responses and sampling (DuckDB dialect).

They state each result independently of the Spark plans and serve as test
oracles; they are not used by the jobs.
"""

from __future__ import annotations

from panelcraft.schemas import NINE_SIDES, RESPONSE_BLOCKS

# The project values of the panel: 1 to 25 and eleven larger project numbers.
PROJECTS = tuple(range(1, 26)) + (50, 101, 117, 150, 205, 333, 1001, 1050, 2002, 2019, 3100)

RESPONSE_COLUMNS = ("PanelistId", "ProjectId", "Status", "Answers", "Score", "Q1", "Q2", "Comment",
                    "SubmittedAt", "LoadedAt")
SAMPLING_COLUMNS = ("PanelistId", "ProjectId", "Wave", "Quota", "Weight", "SelectedAt")

# Leading or trailing white space, as a DuckDB regular expression.
EDGE_SPACE = r"'^\s+|\s+$'"


def _side_source(side: str) -> str:
    if side == "sd":
        return "sampling"
    return f"(SELECT * EXCLUDE (Block) FROM responses WHERE Block = '{side}')"


def _pivot_cells(values) -> str:
    cells = []
    for v in values:
        condition = "ProjectId IS NULL" if v is None else f"ProjectId = {v}"
        cells.append(f'avg(L4) FILTER (WHERE {condition}) AS "{"null" if v is None else v}"')
    return ", ".join(cells)


SELECT_ALL_SQL = "SELECT * FROM panel_sample"

SELECT_COLUMNS_SQL = "SELECT PanelistId, ProjectId, L1, L2 FROM panel_sample"

BASE_PREVIEW_SQL = "SELECT * FROM panel_sample ORDER BY SampleId, ExportedAt LIMIT 20"

BASE_SCHEMA_SQL = """
SELECT * FROM (VALUES
  (1, 'SampleId', 'bigint', true), (2, 'PanelistId', 'bigint', true), (3, 'ProjectId', 'int', true),
  (4, 'L1', 'string', true), (5, 'L2', 'int', true), (6, 'L4', 'double', true),
  (7, 'ExportedAt', 'timestamp', true)
) AS t(position, name, type, nullable)
"""

GROUP_AVG_SQL = "SELECT PanelistId, ProjectId, avg(L4) AS avg_L4 FROM panel_sample GROUP BY PanelistId, ProjectId"

MEAN_L4_PIVOT_SQL = (f"SELECT PanelistId, {_pivot_cells((None,) + PROJECTS)} "
                     "FROM panel_sample GROUP BY PanelistId")

MEAN_L4_PIVOT_BATCH_SQL = (f"SELECT 1 AS run, p.* FROM ({MEAN_L4_PIVOT_SQL}) p "
                           f"UNION ALL SELECT 2 AS run, p.* FROM ({MEAN_L4_PIVOT_SQL}) p")

FIXED_PROJECT_PIVOT_SQL = (f"SELECT PanelistId, {_pivot_cells((17, 50, 1, 2, 3))} "
                           "FROM panel_sample GROUP BY PanelistId")

ROWS_PER_PROJECT_SQL = "SELECT ProjectId, count(*) AS row_count FROM panel_sample GROUP BY ProjectId"

PROJECT_L4_SUMMARY_SQL = """
SELECT ProjectId, count(*) AS "rows", count(DISTINCT PanelistId) AS panelists, count(L4) AS l4_count,
       avg(L4) AS l4_mean, min(L4) AS l4_min, max(L4) AS l4_max
FROM panel_sample GROUP BY ProjectId
"""

PROJECT_STATUS_COUNTS_SQL = f"""
SELECT ProjectId, upper(regexp_replace(L1, {EDGE_SPACE}, '', 'g')) AS status, count(*) AS row_count
FROM panel_sample GROUP BY ALL
"""

BASE_DEDUP_SQL = """
SELECT * FROM panel_sample
QUALIFY row_number() OVER (PARTITION BY SampleId ORDER BY ExportedAt DESC) = 1
"""

RESPONSE_LATEST_SQL = """
SELECT * FROM responses WHERE PanelistId IS NOT NULL AND ProjectId IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY PanelistId, ProjectId, Block
  ORDER BY SubmittedAt DESC, LoadedAt DESC, Status DESC NULLS LAST, Answers DESC NULLS LAST,
           Score DESC NULLS LAST, Q1 DESC NULLS LAST, Q2 DESC NULLS LAST, Comment DESC NULLS LAST) = 1
"""

SAMPLING_CLEAN_SQL = f"""
SELECT DISTINCT PanelistId, ProjectId, upper(regexp_replace(Wave, {EDGE_SPACE}, '', 'g')) AS Wave,
       Quota, Weight, SelectedAt
FROM sampling
"""

RESPONSE_BLOCK_PIVOT_SQL = f"""
WITH latest AS (
  SELECT * FROM responses WHERE PanelistId IS NOT NULL AND ProjectId IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY PanelistId, ProjectId, Block
                             ORDER BY SubmittedAt DESC, LoadedAt DESC, Score DESC NULLS LAST) = 1)
SELECT PanelistId, ProjectId,
       {", ".join(f"max(Score) FILTER (WHERE Block = '{b}') AS {b}" for b in RESPONSE_BLOCKS)}
FROM latest GROUP BY PanelistId, ProjectId
"""

LEFT_JOIN_V1_SQL = f"""
SELECT ps.*, {", ".join(f"v1.{c} AS v1__{c}" for c in RESPONSE_COLUMNS)}
FROM panel_sample ps LEFT JOIN {_side_source("v1")} v1
  ON ps.PanelistId = v1.PanelistId AND ps.ProjectId = v1.ProjectId
"""

KEY_PAIRS_V1_SQL = f"""
SELECT ps.SampleId, ps.PanelistId, ps.ProjectId, v1.Score AS v1__Score, v1.SubmittedAt AS v1__SubmittedAt
FROM panel_sample ps JOIN {_side_source("v1")} v1
  ON ps.PanelistId = v1.PanelistId AND ps.ProjectId = v1.ProjectId
"""

BASE_WITH_V1_SCORE_SQL = f"""
SELECT ps.SampleId, ps.PanelistId, ps.ProjectId, v1.Score
FROM panel_sample ps LEFT JOIN {_side_source("v1")} v1
  ON ps.PanelistId = v1.PanelistId AND ps.ProjectId = v1.ProjectId
"""

JOINED_ROW_COUNT_SQL = (
    "SELECT count(*) AS row_count FROM panel_sample ps "
    + " ".join(f"LEFT JOIN {_side_source(s)} {s} ON ps.PanelistId = {s}.PanelistId "
               f"AND ps.ProjectId = {s}.ProjectId" for s in NINE_SIDES)
)

SIDE_MATCH_RATES_SQL = " UNION ALL ".join(f"""
SELECT '{s}' AS side,
  (SELECT count(*) FROM {_side_source(s)}) AS side_rows,
  (SELECT count(*) FROM panel_sample ps WHERE (SELECT count(*) FROM {_side_source(s)} x
     WHERE x.PanelistId = ps.PanelistId AND x.ProjectId = ps.ProjectId) >= 1) AS base_matched,
  (SELECT count(*) FROM panel_sample ps WHERE (SELECT count(*) FROM {_side_source(s)} x
     WHERE x.PanelistId = ps.PanelistId AND x.ProjectId = ps.ProjectId) >= 2) AS base_fanned,
  (SELECT coalesce(max((SELECT count(*) FROM {_side_source(s)} x
     WHERE x.PanelistId = ps.PanelistId AND x.ProjectId = ps.ProjectId)), 0) FROM panel_sample ps) AS max_matches,
  (SELECT count(*) FROM {_side_source(s)} x WHERE NOT EXISTS (SELECT 1 FROM panel_sample ps
     WHERE x.PanelistId = ps.PanelistId AND x.ProjectId = ps.ProjectId)) AS side_orphans
""" for s in NINE_SIDES)


def _side_columns(side: str) -> tuple[str, ...]:
    return SAMPLING_COLUMNS if side == "sd" else RESPONSE_COLUMNS


SIDE_KEY_DUPLICATES_SQL = " UNION ALL ".join(f"""
SELECT '{s}' AS side, PanelistId, ProjectId, sum(n) AS copies,
       sum(CASE WHEN n >= 2 THEN n ELSE 0 END) AS exact_copies
FROM (SELECT {", ".join(_side_columns(s))}, count(*) AS n FROM {_side_source(s)} GROUP BY ALL) g
GROUP BY PanelistId, ProjectId HAVING sum(n) >= 2
""" for s in NINE_SIDES)


def _struct_of(alias: str, columns) -> str:
    fields = ", ".join(f"{c} := {alias}.{c}" for c in columns)
    return f"CASE WHEN {alias}.__matched THEN struct_pack({fields}) END AS {alias}"


def wide_record_sql(sides=NINE_SIDES, sources: dict | None = None) -> str:
    """The base left-joined to each side, one struct column per side."""
    sources = sources or {}
    selects = ", ".join(_struct_of(s, _side_columns(s)) for s in sides)
    joins = " ".join(
        f"LEFT JOIN (SELECT *, true AS __matched FROM {sources.get(s, _side_source(s))}) {s} "
        f"ON ps.PanelistId = {s}.PanelistId AND ps.ProjectId = {s}.ProjectId" for s in sides)
    base = sources.get("ps", "panel_sample")
    return f"SELECT ps.*, {selects} FROM {base} ps {joins}"


WIDE_RECORD_SQL = wide_record_sql(NINE_SIDES)

WIDE_RECORD_SIX_SIDES_SQL = wide_record_sql(("v1", "v2", "v3", "v4", "v5", "sd"))

_LATEST_RESPONSES = RESPONSE_LATEST_SQL

WIDE_RECORD_CLEANED_SQL = wide_record_sql(NINE_SIDES, {
    "ps": f"({BASE_DEDUP_SQL})",
    **{b: f"(SELECT * EXCLUDE (Block) FROM ({_LATEST_RESPONSES}) WHERE Block = '{b}')" for b in RESPONSE_BLOCKS},
    "sd": f"({SAMPLING_CLEAN_SQL})",
})

RESPONSE_STATUS_FUNNEL_SQL = f"""
SELECT ProjectId, Block, Status, count(*) AS submissions
FROM ({RESPONSE_LATEST_SQL}) GROUP BY ALL
"""

RESPONSE_LOAD_DELAYS_SQL = """
SELECT ProjectId, Block, count(*) AS "rows",
       count(*) FILTER (WHERE (epoch_us(LoadedAt) - epoch_us(SubmittedAt)) / 3600000000.0 > 24) AS late_rows,
       max((epoch_us(LoadedAt) - epoch_us(SubmittedAt)) / 3600000000.0) AS max_delay_hours
FROM responses GROUP BY ALL
"""
