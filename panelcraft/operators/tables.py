"""Table-level operators: schema rows, previews, counts, layout and batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCHEMA_ROWS = T.StructType([
    T.StructField("position", T.IntegerType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("type", T.StringType(), False),
    T.StructField("nullable", T.BooleanType(), False),
])


def schema_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """A table's schema as rows: 1-based position, name, SQL type name, nullability.

    Built from the plan's metadata alone; no data is read.
    """
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields, start=1)]
    return spark.createDataFrame(rows, SCHEMA_ROWS)


def preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in a repeatable order (a bounded top-k, no full sort)."""
    return df.orderBy(*[F.col(c).asc() for c in order_by]).limit(n)


def row_count(df: DataFrame, alias: str = "row_count") -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def distribute(df: DataFrame, partitions: int, keys: Sequence[str]) -> DataFrame:
    """Hash-partition ``df`` into ``partitions`` by ``keys``; equal keys, nulls included, share a partition."""
    return df.repartition(partitions, *[F.col(k) for k in keys])


def count_by(df: DataFrame, keys: Sequence[str], alias: str = "row_count") -> DataFrame:
    """Rows per group; null keys form groups of their own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def tag_runs(results: Sequence[DataFrame], column: str = "run") -> DataFrame:
    """Combine same-schema results, each under a leading int column numbering its run from 1."""
    tagged = [r.select(F.lit(i).cast("int").alias(column), *r.columns) for i, r in enumerate(results, start=1)]
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t)
    return out


def rename_all(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename every column by position; a list of the wrong length is an error."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)
