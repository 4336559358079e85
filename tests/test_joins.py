"""Left joins, panel assembly and pivots on small hand-made rows with null,
repeated, half-matching and unmatched keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import as_bag
from panelcraft.operators import pivot

BASE_ROWS = [(1, 10, 2.0), (1, 10, 4.0), (1, 2, None), (2, None, 7.0), (None, 10, 5.0), (3, 2, 9.0)]
SIDE_ROWS = [(1, 10, 100), (1, 10, 200), (2, None, 300), (3, 10, 400), (9, 9, 500)]


@pytest.fixture
def base(spark):
    return spark.createDataFrame(BASE_ROWS, "PanelistId bigint, ProjectId int, L4 double")


@pytest.fixture
def side(spark):
    return spark.createDataFrame(SIDE_ROWS, "PanelistId bigint, ProjectId int, Score int")


def test_pivot_with_given_values_keeps_their_order(base):
    out = pivot.pivot_avg(base, "PanelistId", "ProjectId", "L4", [10, 2])
    assert out.columns == ["PanelistId", "10", "2"]
    assert out.count() == 4


def test_pivot_values_sort_as_integers(spark):
    df = spark.createDataFrame([(1, 10, 1.0), (1, 2, 3.0)], "PanelistId bigint, ProjectId int, L4 double")
    assert pivot.pivot_avg(df, "PanelistId", "ProjectId", "L4").columns == ["PanelistId", "2", "10"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_assembly_plan_shuffles_each_input_once(spark, sf):
    from panelcraft.plans.panel import wide_record
    from panelcraft.plans.views import load_panel_views

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(wide_record(load_panel_views(spark, sf), hot_key_rows=None))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 10
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cleaned_record_equals_the_general_assembly(spark, sf):
    from panelcraft.plans import panel

    general = panel.wide_record(panel.cleaned_views(spark, sf), hot_key_rows=None)
    fused = panel.panel_join_latest(spark, sf)
    assert fused.columns == general.columns
    assert as_bag(fused.collect()) == as_bag(general.collect())


def test_equal_keys_share_one_of_five_partitions(spark, sf):
    from panelcraft.plans import panel

    parts = panel.distribute_base(spark, sf).withColumn("part", F.spark_partition_id())
    assert parts.rdd.getNumPartitions() == 5
    assert parts.groupBy("PanelistId", "ProjectId").agg(F.count_distinct("part").alias("n")).where("n > 1").isEmpty()
    assert parts.select("part").distinct().count() == 5
