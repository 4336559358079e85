"""Every panel, question, document and LIBSVM job over the stored tables
equals its SQL statement run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from compare import as_bag, diff_bags, duckdb_rows
from panelcraft.plans import (
    design,
    design_sql,
    documents,
    documents_sql,
    exports,
    fieldwork,
    fieldwork_sql,
    history,
    history_sql,
    items,
    items_sql,
    panel,
    panel_sql,
    profiles,
    profiles_sql,
    questions,
    questions_sql,
    refresh,
    refresh_sql,
    regression,
    regression_sql,
)

CASES = [
    (design.response_design, design_sql.RESPONSE_DESIGN_SQL),
    (design.weighted_medians, design_sql.WEIGHTED_MEDIANS_SQL),
    (history.base_history, history_sql.BASE_HISTORY_SQL),
    (history.open_questions, history_sql.OPEN_QUESTIONS_SQL),
    (history.retention, history_sql.RETENTION_SQL),
    (items.item_correlations, items_sql.ITEM_CORRELATIONS_SQL),
    (refresh.monthly_means, refresh_sql.CURRENT_MEANS_SQL),
    (profiles.response_cube, profiles_sql.RESPONSE_CUBE_SQL),
    (panel.base_pivot_avg, panel_sql.MEAN_L4_PIVOT_SQL),
    (panel.pivot_batch, panel_sql.MEAN_L4_PIVOT_BATCH_SQL),
    (panel.fixed_project_pivot, panel_sql.FIXED_PROJECT_PIVOT_SQL),
    (panel.base_group_avg, panel_sql.GROUP_AVG_SQL),
    (panel.joined_row_count, panel_sql.JOINED_ROW_COUNT_SQL),
    (panel.left_join_v1, panel_sql.LEFT_JOIN_V1_SQL),
    (panel.key_pairs_v1, panel_sql.KEY_PAIRS_V1_SQL),
    (panel.base_with_v1_score, panel_sql.BASE_WITH_V1_SCORE_SQL),
    (panel.select_all, panel_sql.SELECT_ALL_SQL),
    (panel.select_columns, panel_sql.SELECT_COLUMNS_SQL),
    (panel.rebind_view, panel_sql.SELECT_ALL_SQL),
    (panel.base_schema, panel_sql.BASE_SCHEMA_SQL),
    (panel.base_preview, panel_sql.BASE_PREVIEW_SQL),
    (panel.distribute_base, panel_sql.SELECT_ALL_SQL),
    (panel.rows_per_project, panel_sql.ROWS_PER_PROJECT_SQL),
    (panel.project_l4_summary, panel_sql.PROJECT_L4_SUMMARY_SQL),
    (panel.project_status_counts, panel_sql.PROJECT_STATUS_COUNTS_SQL),
    (panel.base_dedup, panel_sql.BASE_DEDUP_SQL),
    (panel.response_latest, panel_sql.RESPONSE_LATEST_SQL),
    (panel.sampling_clean, panel_sql.SAMPLING_CLEAN_SQL),
    (panel.panel_join_latest, panel_sql.WIDE_RECORD_CLEANED_SQL),
    (panel.response_block_pivot, panel_sql.RESPONSE_BLOCK_PIVOT_SQL),
    (panel.panel_side_match_rates, panel_sql.SIDE_MATCH_RATES_SQL),
    (panel.side_key_duplicates, panel_sql.SIDE_KEY_DUPLICATES_SQL),
    (panel.response_status_funnel, panel_sql.RESPONSE_STATUS_FUNNEL_SQL),
    (panel.response_load_delays, panel_sql.RESPONSE_LOAD_DELAYS_SQL),
    (questions.renamed_question_tags, questions_sql.RENAMED_TAGS_SQL),
    (questions.tag_counts, questions_sql.TAG_COUNTS_SQL),
    (questions.questions_with_tags, questions_sql.QUESTIONS_WITH_TAGS_SQL),
    (questions.monthly_activity, questions_sql.MONTHLY_ACTIVITY_SQL),
    (questions.tag_cooccurrence, questions_sql.TAG_COOCCURRENCE_SQL),
    (documents.document_answers_long, documents_sql.ANSWERS_LONG_SQL),
    (documents.document_answer_stats, documents_sql.ANSWER_STATS_SQL),
    (regression.parsed_rows, regression_sql.PARSED_LINES_SQL),
    (regression.quarantine, regression_sql.INVALID_LINES_SQL),
    (fieldwork.quota_completion, fieldwork_sql.QUOTA_COMPLETION_SQL),
    (fieldwork.response_base_share, fieldwork_sql.RESPONSE_BASE_SHARE_SQL),
    (fieldwork.weighted_project_means, fieldwork_sql.WEIGHTED_PROJECT_MEANS_SQL),
    (fieldwork.activity_sessions, fieldwork_sql.ACTIVITY_SESSIONS_SQL),
    (fieldwork.answer_sheet_problems, fieldwork_sql.ANSWER_SHEET_PROBLEMS_SQL),
    (fieldwork.store_differences, fieldwork_sql.STORE_DIFFERENCES_SQL),
]


FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, data_root, folder, job, sql):
    """On the regular tables and on the small copy with nulls, repeats and repeated keys."""
    sf = os.path.join(data_root, folder)
    if not os.path.isdir(sf):
        pytest.skip(f"no {folder} tables")
    result = job(spark, sf)
    actual = result.collect()
    names, expected = duckdb_rows(sf, sql)
    assert [c.lower() for c in result.columns] == [n.lower() for n in names]
    a, b = as_bag(actual), as_bag(expected)
    assert a == b, diff_bags(a, b)


@pytest.mark.parametrize("hot_key_rows", [None, 200])
def test_wide_record_equals_sql(spark, sf, hot_key_rows):
    """With and without spreading the keys that hold 200 or more base rows."""
    from panelcraft.plans.views import load_panel_views

    result = panel.wide_record(load_panel_views(spark, sf), hot_key_rows=hot_key_rows)
    names, expected = duckdb_rows(sf, panel_sql.WIDE_RECORD_SQL)
    assert result.columns == names
    a, b = as_bag(result.collect()), as_bag(expected)
    assert a == b, diff_bags(a, b)


@pytest.mark.parametrize("job", [exports.csv_sink, exports.single_file_export])
def test_exports_read_back_every_row(spark, sf, job):
    names, expected = duckdb_rows(sf, panel_sql.SELECT_ALL_SQL)
    result = job(spark, sf)
    assert result.columns == names
    assert as_bag(result.collect()) == as_bag(expected)


def test_wide_record_export_reads_back_the_record(spark, sf):
    names, expected = duckdb_rows(sf, panel_sql.WIDE_RECORD_SQL)
    result = exports.wide_record_export(spark, sf)
    assert result.columns == names
    assert as_bag(result.collect()) == as_bag(expected)
