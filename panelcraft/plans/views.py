"""The ten panel views and how they are derived from the stored tables.

``ps`` is the base sample, ``v1`` ... ``v5`` are the response blocks (the rows
of the stacked responses table whose Block names the view, without Block) and
``sd`` is the sampling table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.operators.joins import stacked_source
from panelcraft.schemas import BASE_VIEW, NINE_SIDES, RESPONSE_BLOCKS, SAMPLING_VIEW


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def response_block(responses: DataFrame, block: str) -> DataFrame:
    """The responses rows of one block, without the Block column.

    The equality filter reaches the Parquet scan, so row groups whose Block
    statistics exclude the block are skipped.
    """
    return responses.where(F.col("Block") == F.lit(block)).drop("Block")


def panel_views(panel_sample: DataFrame, responses: DataFrame, sampling: DataFrame) -> dict[str, DataFrame]:
    """All ten views by name: ps, the eight response blocks, sd."""
    views = {BASE_VIEW: panel_sample}
    for block in RESPONSE_BLOCKS:
        views[block] = response_block(responses, block)
    views[SAMPLING_VIEW] = sampling
    return views


def load_panel_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The ten views over the stored panel_sample, responses and sampling tables."""
    return panel_views(
        load_table(spark, data_dir, "panel_sample"),
        load_table(spark, data_dir, "responses"),
        load_table(spark, data_dir, "sampling"),
    )


def stored_side_sources(spark: SparkSession, data_dir: str) -> list[tuple[DataFrame, Column]]:
    """The nine sides as two tagged sources: the stacked responses (read once,
    tagged by Block) and the sampling table, for jobs that only count keys."""
    responses = load_table(spark, data_dir, "responses")
    return [
        stacked_source(responses, "Block", RESPONSE_BLOCKS, 0),
        (load_table(spark, data_dir, "sampling"), F.lit(len(RESPONSE_BLOCKS))),
    ]


def register_views(views: Mapping[str, DataFrame]) -> None:
    """Register each view under its name, replacing any earlier binding."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def sides_of(views: Mapping[str, DataFrame], names: Sequence[str] = NINE_SIDES) -> list[tuple[str, DataFrame]]:
    """The named side views, in order, as (name, DataFrame) pairs."""
    return [(name, views[name]) for name in names]
