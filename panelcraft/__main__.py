"""Run one job over a folder of stored tables and write its result as Parquet.

    spark-submit --py-files panelcraft.zip panelcraft/__main__.py JOB DATA_DIR OUTPUT_DIR
    python -m panelcraft JOB DATA_DIR OUTPUT_DIR

``python -m panelcraft --list`` names the jobs.  The output folder must not
exist.  Jobs over CSV exports read each export from the folder of its name below
DATA_DIR, or from where ``--input NAME=PATH`` says.  Jobs over databases,
collections and the response feed take their inputs as arguments of their
functions and are run from Python.
"""

from __future__ import annotations

import argparse
import sys

from panelcraft.plans import design, documents, exports, fieldwork, history, items, panel, profiles, questions, refresh, regression
from panelcraft.schemas import BASE_VIEW, RESPONSE_BLOCKS, SAMPLING_VIEW

JOBS = {
    "panel-record-latest": panel.panel_join_latest,
    "panel-pivot-batch": panel.pivot_batch,
    "panel-row-count": panel.joined_row_count,
    "side-match-rates": panel.panel_side_match_rates,
    "side-key-duplicates": panel.side_key_duplicates,
    "base-dedup": panel.base_dedup,
    "response-latest": panel.response_latest,
    "response-block-pivot": panel.response_block_pivot,
    "response-status-funnel": panel.response_status_funnel,
    "response-load-delays": panel.response_load_delays,
    "sampling-clean": panel.sampling_clean,
    "pivot-mean-l4": panel.base_pivot_avg,
    "group-mean-l4": panel.base_group_avg,
    "project-l4-summary": panel.project_l4_summary,
    "project-status-counts": panel.project_status_counts,
    "project-panelists-estimate": panel.approx_panelists_per_project,
    "project-l4-quartiles": panel.approx_l4_quartiles,
    "wide-record-export": exports.wide_record_export,
    "answers-long": documents.document_answers_long,
    "answer-stats": documents.document_answer_stats,
    "tag-counts": questions.tag_counts,
    "questions-with-tags": questions.questions_with_tags,
    "monthly-activity": questions.monthly_activity,
    "tag-cooccurrence": questions.tag_cooccurrence,
    "libsvm-quarantine": regression.quarantine,
    "regression-report": regression.training_report,
    "regression-residuals": regression.residuals,
    "regression-penalties": regression.tuned_penalties,
    "quota-completion": fieldwork.quota_completion,
    "response-base-share": fieldwork.response_base_share,
    "weighted-project-means": fieldwork.weighted_project_means,
    "activity-sessions": fieldwork.activity_sessions,
    "raked-weights": fieldwork.raked_weights,
    "answer-sheet-problems": fieldwork.answer_sheet_problems,
    "store-differences": fieldwork.store_differences,
    "response-design": design.response_design,
    "weighted-medians": design.weighted_medians,
    "mean-intervals": design.mean_intervals,
    "base-history": history.base_history,
    "open-questions": history.open_questions,
    "score-levels": history.score_levels,
    "retention": history.retention,
    "item-correlations": items.item_correlations,
    "monthly-means": refresh.monthly_means,
    "response-cube": profiles.response_cube,
    "document-fields": profiles.document_field_profile,
    "imputed-base": profiles.imputed_base,
}

CSV_JOBS = {
    "pivot-from-csv": exports.pivot_from_csv,
    "record-from-csv": exports.join_from_csv,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="panelcraft", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(JOBS | CSV_JOBS))
    parser.add_argument("data_dir", nargs="?", help="folder holding the stored tables")
    parser.add_argument("output_dir", nargs="?", help="folder to write the result to (must not exist)")
    parser.add_argument("--input", action="append", default=[], metavar="NAME=PATH", help="location of one CSV export")
    parser.add_argument("--list", action="store_true", help="name the jobs and stop")
    args = parser.parse_args(argv)
    if args.list:
        for name, job in sorted((JOBS | CSV_JOBS).items()):
            summary = (job.__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return 0
    if not (args.job and args.data_dir and args.output_dir):
        parser.error("JOB, DATA_DIR and OUTPUT_DIR are required")

    from pyspark.sql import SparkSession

    from panelcraft.session import apply_recommended_conf

    spark = SparkSession.builder.appName(f"panelcraft {args.job}").getOrCreate()
    apply_recommended_conf(spark)
    source = args.data_dir
    if args.job in CSV_JOBS:
        source = {view: f"{source.rstrip('/')}/{view}" for view in (BASE_VIEW, *RESPONSE_BLOCKS, SAMPLING_VIEW)}
        source |= dict(item.split("=", 1) for item in args.input)
    (JOBS | CSV_JOBS)[args.job](spark, source).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
