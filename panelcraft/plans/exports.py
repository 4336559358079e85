"""Panel jobs over CSV exports, and the jobs that write exports.

The CSV jobs take the location of each export as an argument (a mapping from
view name to folder), read each with a header and inferred types, cast the
columns to the panel table types and register the ten views.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcraft import session
from panelcraft.operators import tables
from panelcraft.plans.panel import log_schemas, panel_pivot_of, wide_record
from panelcraft.plans.views import load_panel_views, load_table
from panelcraft.schemas import BASE_VIEW, NINE_SIDES, PANEL_SAMPLE, side_schema
from panelcraft.sources.csv import DIALECT, LINE_DIALECT, read_csv, register_csv_views, spans_lines, write_csv

log = logging.getLogger(__name__)


def panel_schemas(views: Sequence[str]) -> dict[str, T.StructType]:
    """Table schema of each named panel view."""
    return {v: (PANEL_SAMPLE if v == BASE_VIEW else side_schema(v)) for v in views}


def csv_views(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Read and register the panel CSV exports; each view's schema goes to the log."""
    views = register_csv_views(spark, paths, panel_schemas(list(paths)))
    log_schemas(views)
    return views


def view_row_counts(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Register every export under its view name and count the rows each view returns."""
    views = csv_views(spark, paths)
    counts = [tables.row_count(spark.table(name)).selectExpr(f"'{name}' AS view", "row_count")
              for name in views]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def pivot_from_csv(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Flagship: ten CSV exports, nine left joins, mean L4 by panelist and project."""
    return panel_pivot_of(csv_views(spark, paths))


def join_from_csv(spark: SparkSession, paths: Mapping[str, str], sides: Sequence[str] = NINE_SIDES) -> DataFrame:
    """The wide panel record over CSV exports: every joined row, one struct per side."""
    return wide_record(csv_views(spark, paths), sides)


def export_csv(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a folder with one headered CSV part (failing if the folder
    exists) and return the rows read back with the source schema.

    A file whose values may span lines is read by one task.  The write finds out
    whether any does; if not, many tasks share the file.
    """
    written = Observation()
    write_csv(df.observe(written, F.max(spans_lines(df)).alias("spans")), path, single_file=True)
    return read_csv(spark, path, schema=df.schema, dialect=DIALECT if written.get.get("spans", True) else LINE_DIALECT)


def export_single_file(spark: SparkSession, df: DataFrame, path: str, files: int = 1) -> DataFrame:
    """Write ``df`` as Parquet in exactly ``files`` data files and read it back.

    ``repartition`` (not ``coalesce``) does the merge, so the work before the
    merge keeps all of its parallelism.
    """
    df.repartition(files).write.mode("errorifexists").parquet(path)
    written = session.list_data_files(spark, path)
    if len(written) > files:
        raise RuntimeError(f"expected at most {files} data files in {path}, found {len(written)}")
    return spark.read.schema(df.schema).parquet(path)


def export_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet, replacing an earlier export only once
    the new one is complete; return the rows read back.

    The new export is written to a sibling folder first.  Only after its
    commit is the earlier export (if any) renamed aside, kept under a dated
    name, and the new folder renamed into place.
    """
    staging = f"{path.rstrip('/')}.incoming-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    if session.path_exists(spark, path):
        aside = f"{path.rstrip('/')}.replaced-{uuid.uuid4().hex}"
        if not session.rename_path(spark, path, aside):
            raise RuntimeError(f"could not move the earlier export {path} aside")
    if not session.rename_path(spark, staging, path):
        raise RuntimeError(f"could not move the new export into {path}")
    return spark.read.schema(df.schema).parquet(path)


# Jobs over the stored tables that export a result and return the rows read
# back; each writes a fresh folder below the shared checkpoint folder.

def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base sample exported as one headered CSV part and read back."""
    return export_csv(spark, load_table(spark, data_dir, "panel_sample"), session.new_work_dir(spark, "csv-sink"))


def single_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base sample exported as exactly one Parquet file and read back."""
    return export_single_file(spark, load_table(spark, data_dir, "panel_sample"),
                              session.new_work_dir(spark, "single-file"), files=1)


def wide_record_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine-side panel record exported as Parquet and read back."""
    return export_table(spark, wide_record(load_panel_views(spark, data_dir)), session.new_work_dir(spark, "wide-export"))
