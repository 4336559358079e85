"""The command-line runner writes a job's full result as Parquet."""

from __future__ import annotations

from compare import as_bag, duckdb_rows
from panelcraft.__main__ import main
from panelcraft.plans import panel_sql
from panelcraft.session import new_work_dir


def test_cli_writes_the_job_result(spark, sf):
    out = new_work_dir(spark, "cli")
    assert main(["project-l4-summary", sf, out]) == 0
    written = spark.read.parquet(out)
    names, expected = duckdb_rows(sf, panel_sql.PROJECT_L4_SUMMARY_SQL)
    assert written.columns == names
    assert as_bag(written.collect()) == as_bag(expected)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
