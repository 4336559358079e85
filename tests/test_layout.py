"""A responses table stored partitioned by Block: every block view reads only
its own partition, and results are unchanged."""

from __future__ import annotations

from compare import as_bag
from panelcraft.plans import panel
from panelcraft.plans.views import load_table
from panelcraft.session import new_work_dir


def test_block_partitioned_responses_are_pruned(spark, sf):
    root = new_work_dir(spark, "layout")
    for name in ("panel_sample", "sampling"):
        load_table(spark, sf, name).write.parquet(f"{root}/{name}.parquet")
    load_table(spark, sf, "responses").write.partitionBy("Block").parquet(f"{root}/responses.parquet")

    joined = panel.left_join_v1(spark, root)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Block" in plan and "(Block" in plan
    assert as_bag(joined.collect()) == as_bag(panel.left_join_v1(spark, sf).collect())
    assert as_bag(panel.response_block_pivot(spark, root).collect()) == as_bag(
        panel.response_block_pivot(spark, sf).collect())
