"""Profiles of responses and documents, and donor values for missing measures."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcraft.functions.text import trimmed
from panelcraft.operators.running import running_totals
from panelcraft.plans.fieldwork import NUMBER
from panelcraft.plans.panel import dedup_base
from panelcraft.plans.views import load_table
from panelcraft.session import ensure_checkpoint_dir

# ---------------------------------------------------------------- cube

CUBE = {"ProjectId": "all_projects", "Block": "all_blocks", "Status": "all_statuses"}


def response_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions and distinct panelists for every combination of project, block and status, with all subtotals.

    Submissions are counted per panelist and combination first, so that the cube multiplies these counts and not
    the responses.
    """
    responses = load_table(spark, data_dir, "responses").distinct()
    counted = responses.groupBy(*CUBE, "PanelistId").agg(F.count(F.lit(1)).alias("n"))
    whole = [(F.grouping(column) == 1).alias(flag) for column, flag in CUBE.items()]
    cube = counted.cube(*CUBE).agg(*whole, F.sum("n").alias("submissions"), F.count_distinct("PanelistId").alias("panelists"))
    return cube.select(*CUBE, *CUBE.values(), "submissions", "panelists")


# ---------------------------------------------------------------- document fields

def _kind(value: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.StringType):
        known = F.when(trimmed(value).rlike(NUMBER), "number").otherwise("text")
    elif isinstance(data_type, T.StructType):
        known = F.lit("object")
    elif isinstance(data_type, T.ArrayType):
        known = F.lit("list")
    elif isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        known = F.lit("time")
    elif isinstance(data_type, T.NumericType):
        known = F.lit("number")
    else:
        known = F.lit("text")
    return F.when(value.isNull(), "null").otherwise(known)


def _fields(path: str, data_type: T.DataType, values: Column) -> Iterator[tuple[str, T.DataType, Column]]:
    """Every path from ``path`` down, with the array of its values in one document."""
    yield path, data_type, values
    present = F.filter(values, lambda v: v.isNotNull())
    if isinstance(data_type, T.StructType):
        for field in data_type:
            yield from _fields(f"{path}.{field.name}", field.dataType, F.transform(present, lambda v: v[field.name]))
    elif isinstance(data_type, T.ArrayType):
        yield from _fields(f"{path}[]", data_type.elementType, F.flatten(present))


def field_profile(documents: DataFrame) -> DataFrame:
    """Every field path of ``documents``, the types of its values and how often each occurs.

    The paths come from the schema.  Documents stay where they are; only counts are shuffled.
    """
    found = (entry for field in documents.schema for entry in _fields(field.name, field.dataType, F.array(F.col(f"`{field.name}`"))))
    every = [F.transform(values, lambda v: F.struct(F.lit(path).alias("path"), _kind(v, data_type).alias("type"))) for path, data_type, values in found]
    counts = documents.select(F.inline(F.concat(*every))).groupBy("path", "type").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.withColumn("share", F.col("occurrences") / F.sum("occurrences").over(Window.partitionBy("path")))


def document_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields of the stored response documents."""
    return field_profile(load_table(spark, data_dir, "response_docs"))


# ---------------------------------------------------------------- donors

CELL = ["ProjectId", "L2"]


def fill_from_donors(base: DataFrame, seed: int = 0) -> DataFrame:
    """Each missing L4 of the cleaned base sample, filled from a random row of the same project and year.

    Missing and reported rows of a cell are numbered in random orders that depend on their ids alone.
    The missing ones then take the reported ones in turn, so that none gives its value more often than needed.
    """
    latest = dedup_base(base.select("SampleId", "ExportedAt", *CELL, "L4")).drop("ExportedAt")
    rows = latest.select("*", F.col("L4").isNull().alias("missing"), F.xxhash64("SampleId", F.lit(seed)).alias("draw"))
    numbered = running_totals(rows, ["draw", "SampleId"], {"place": F.lit(1).cast("long")}, by=[*CELL, "missing"])
    # The cell as one value that can be null in parts and still be joined by.
    numbered = numbered.withColumn("cell", F.struct(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in CELL)))
    donors = numbered.where("not missing").select("cell", (F.col("place") - 1).alias("turn"), F.col("SampleId").alias("donor_id"), F.col("L4").alias("donated"))
    sizes = donors.groupBy("cell").agg(F.count(F.lit(1)).alias("donors"))
    waiting = numbered.where("missing").join(sizes, "cell", "left").withColumn("turn", (F.col("place") - 1) % F.col("donors"))
    filled = waiting.join(donors, ["cell", "turn"], "left").select("SampleId", *CELL, "L4", F.col("donated").alias("filled_l4"), "donor_id")
    reported = numbered.where("not missing").select("SampleId", *CELL, "L4", F.col("L4").alias("filled_l4"), F.lit(None).cast("long").alias("donor_id"))
    return reported.union(filled)


def imputed_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored base sample with every missing L4 that a similar row can give filled."""
    ensure_checkpoint_dir(spark)
    return fill_from_donors(load_table(spark, data_dir, "panel_sample"))
