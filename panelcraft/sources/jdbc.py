"""JDBC databases: whole-table reads (optionally in parallel ranges), table
loads, and CSV snapshots of a table.

Connection settings come from the job's configuration: the session settings
``spark.panelcraft.jdbc.url``, ``.driver``, ``.user`` and ``.password``, which
a deployment passes with ``--conf`` instead of writing credentials into code.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from panelcraft.sources.csv import read_csv, write_csv

CONF_PREFIX = "spark.panelcraft.jdbc."


def connection_from_conf(spark: SparkSession, prefix: str = CONF_PREFIX) -> tuple[str, dict[str, str]]:
    """(url, connection properties) from the session configuration."""
    url = spark.conf.get(prefix + "url", None)
    if not url:
        raise RuntimeError(f"no database address: set {prefix}url")
    properties = {}
    for key in ("driver", "user", "password"):
        value = spark.conf.get(prefix + key, None)
        if value:
            properties[key] = value
    return url, properties


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a whole table, with column names and types from the database metadata.

    Given a numeric ``partition_column`` with bounds and a partition count,
    the table is read in that many parallel range queries.  The bounds only
    shape the ranges: the first range also takes values below the lower bound
    and nulls, the last takes values above the upper bound, so every row is
    read exactly once.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None or not num_partitions:
        raise ValueError("a partition column needs lower_bound, upper_bound and num_partitions")
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=num_partitions, properties=props)


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: Mapping[str, str] | None = None) -> tuple[int, int] | None:
    """(minimum, maximum) of a numeric column, asked of the database in one
    small query (the column is quoted the ANSI way); None for an empty table."""
    quoted = '"' + column.replace('"', '""') + '"'
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {table}) bounds",
        properties=dict(properties or {})).first()
    if bounds is None or bounds[0] is None:
        return None
    return int(bounds[0]), int(bounds[1])


def read_table_in_ranges(spark: SparkSession, url: str, table: str, column: str, partitions: int,
                         properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a whole table in ``partitions`` parallel ranges of a numeric column
    whose bounds are looked up first; every row is read exactly once."""
    bounds = column_bounds(spark, url, table, column, properties)
    if bounds is None:
        return read_table(spark, url, table, properties)
    lower, upper = bounds
    return read_table(spark, url, table, properties, partition_column=column, lower_bound=lower,
                      upper_bound=max(upper, lower + 1), num_partitions=partitions)


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    mode: str = "errorifexists",
    batch_size: int = 10_000,
) -> None:
    """Load ``df`` into a database table (created from the DataFrame's schema)."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.mode(mode).jdbc(url, table, properties=props)


def snapshot(
    spark: SparkSession,
    url: str,
    table: str,
    path: str,
    properties: Mapping[str, str] | None = None,
    view: str | None = None,
    ranges: tuple[str, int] | None = None,
) -> DataFrame:
    """Stage a database table as a headered CSV folder and serve queries from the copy.

    With ``ranges``, a numeric column and a number of ranges, the table is read
    and the folder written in parallel.  The folder must not exist.  The copy is read from the committed folder
    with the source's schema (no inference), and registered as ``view`` when
    given.
    """
    source = read_table_in_ranges(spark, url, table, *ranges, properties) if ranges else read_table(spark, url, table, properties)
    write_csv(source, path)
    copy = read_csv(spark, path, schema=source.schema)
    if view is not None:
        copy.createOrReplaceTempView(view)
    return copy
