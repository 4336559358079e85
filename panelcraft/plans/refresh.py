"""Mean L4 per panelist and project, kept up to date as exports of the base sample arrive.

An export may restate rows of any earlier one: of equal SampleIds the one exported last counts.  Two
tables are kept below one folder:

* ``changes/<n>``: what the n-th export changed.  Each row holds a sample row as it now counts, and the
  version it replaced, if any.  Together they tell how every sample row stands.
* ``means/<n>``: per panelist and project the number of rows, of measured rows, and their total.

Taking in an export looks up its own sample rows among the changes, writes what differs, and adds that to the
last means.  Earlier exports aren't read again, and of both tables only the rows that the export may touch are
shuffled: a filter of bounded size tells most others apart.  An export taken in twice differs in nothing, and a late one
replaces only what was exported before it.  Totals are decimals with ten places, so a row that is taken back
leaves no trace, however large it was.

Only folders with Spark's mark of success count.  If a run ends between both writes, the next one first
adds the changes that the means lack.  One run at a time may write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.functions.time import utc_month
from panelcraft.operators.dedup import latest_per_key
from panelcraft.plans.views import load_table
from panelcraft.session import ensure_checkpoint_dir, list_folders, new_work_dir, path_exists

KEYS = ("PanelistId", "ProjectId")
VERSION = "ExportedAt timestamp, PanelistId long, ProjectId int, L4 double"
CHANGES = f"SampleId long, now struct<{VERSION}>, before struct<{VERSION}>"
MEANS = "PanelistId long, ProjectId int, sample_rows long, measured long, total decimal(38,10)"
#: Keys are hashed to one of so many bits, 64 to a row: at most a million short rows reach every task.
FILTER_BITS = 1 << 26


def _written(spark: SparkSession, folder: str) -> list[int]:
    """The numbers of the completely written tables in a folder, ascending."""
    return sorted(int(name) for name in list_folders(spark, folder) if path_exists(spark, f"{folder}/{name}/_SUCCESS"))


def _totals(spark: SparkSession, folder: str) -> DataFrame:
    """The last written totals; none before the first export."""
    written = _written(spark, f"{folder}/means")
    return spark.read.schema(MEANS).parquet(f"{folder}/means/{written[-1]}") if written else spark.createDataFrame([], MEANS)


def split_by_keys(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows whose keys may occur in ``others``, rows whose keys certainly don't), without a shuffle of ``rows``.

    Two keys can share a bit, so the first part may hold a few rows too many.  Null keys count as equal.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS))
    word, bit = F.shiftright(place, 6).alias("__word"), (place % 64).cast("int").alias("__bit")
    taken = others.select(word, bit).groupBy("__word").agg(F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__bits"))
    marked = rows.select("*", word, bit).join(F.broadcast(taken), "__word", "left")
    found = F.coalesce(F.getbit("__bits", "__bit"), F.lit(0)) == 1
    return marked.where(found).select(*rows.columns), marked.where(~found).select(*rows.columns)


def _add_changes(spark: SparkSession, folder: str) -> None:
    """Writes new means for every table of changes that the last means lack."""
    last = max(_written(spark, f"{folder}/means"), default=-1)
    for number in _written(spark, f"{folder}/changes"):
        if number > last:
            changes = spark.read.schema(CHANGES).parquet(f"{folder}/changes/{number}")
            sides = [F.struct(F.lit(sign).alias("sign"), F.col(row).alias("row")) for sign, row in ((1, "now"), (-1, "before"))]
            signed = changes.select(F.explode(F.array(*sides)).alias("side")).select("side.sign", "side.row.*").where("ExportedAt is not null")
            moved = signed.select(
                *KEYS, F.col("sign").cast("long").alias("sample_rows"), F.when(F.col("L4").isNotNull(), F.col("sign")).otherwise(0).cast("long").alias("measured"),
                (F.coalesce(F.col("L4").try_cast("decimal(27,10)"), F.lit(0)) * F.col("sign")).cast("decimal(38,10)").alias("total"))
            touched, untouched = split_by_keys(_totals(spark, folder), moved, KEYS)
            sums = touched.union(moved).groupBy(*KEYS).agg(*(F.sum(name).alias(name) for name in ("sample_rows", "measured", "total")))
            sums.where("sample_rows > 0").union(untouched).write.mode("overwrite").parquet(f"{folder}/means/{number}")


def take_in(spark: SparkSession, export: DataFrame, folder: str) -> None:
    """Brings the tables in ``folder`` up to date with one more export of the base sample."""
    _add_changes(spark, folder)
    rows = latest_per_key(export.select("SampleId", "ExportedAt", *KEYS, "L4"), ["SampleId"], ["ExportedAt"])
    new = rows.select("SampleId", F.struct("ExportedAt", *KEYS, "L4").alias("now"))
    written = _written(spark, f"{folder}/changes")
    if written:
        known = spark.read.schema(CHANGES).parquet(*(f"{folder}/changes/{number}" for number in written))
        known, _ = split_by_keys(known.select("SampleId", F.col("now").alias("before")), export, ["SampleId"])
        # A row restated before has several versions; the last one is replaced.
        new = new.join(known, "SampleId", "left").groupBy("SampleId").agg(F.first("now").alias("now"), F.max("before").alias("before"))
        new = new.where("before is null or before.ExportedAt < now.ExportedAt")
    else:
        new = new.withColumn("before", F.lit(None).cast(f"struct<{VERSION}>"))
    # A folder with this number can only be left from a run that ended while writing it.
    new.write.mode("overwrite").parquet(f"{folder}/changes/{max(written, default=-1) + 1}")
    _add_changes(spark, folder)


def means(spark: SparkSession, folder: str) -> DataFrame:
    """The means as of the last export taken in."""
    mean = F.when(F.col("measured") > 0, F.col("total").cast("double") / F.col("measured"))
    return _totals(spark, folder).select(*KEYS, "sample_rows", "measured", mean.alias("mean_l4"))


def monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean L4 per panelist and project, from the stored base sample taken in month by month."""
    ensure_checkpoint_dir(spark)
    sample = load_table(spark, data_dir, "panel_sample").select("SampleId", "ExportedAt", *KEYS, "L4").where("ExportedAt is not null")
    exports, folder = new_work_dir(spark, "panel-exports"), new_work_dir(spark, "panel-means")
    # Every month becomes a folder of its own, as exports arrive, so that taking one in reads no other.
    sample.withColumn("month", utc_month(F.col("ExportedAt"))).write.partitionBy("month").parquet(exports)
    for month in list_folders(spark, exports):
        take_in(spark, spark.read.schema(sample.schema).parquet(f"{exports}/{month}"), folder)
    return means(spark, folder)
