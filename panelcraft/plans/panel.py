"""Panel jobs over the stored tables: assembly, pivots, cleaning and profiling.

Every job takes the session and the folder holding the tables, and returns
the full result as a DataFrame; nothing is collected except pivot values and
a bounded list of hot keys.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.functions.text import normalized_code
from panelcraft.operators import dedup, joins, pivot, tables
from panelcraft.plans.views import (
    load_panel_views,
    load_table,
    register_views,
    response_block,
    sides_of,
    stored_side_sources,
)
from panelcraft.schemas import BASE_VIEW, KEYS, NINE_SIDES, RESPONSE_BLOCKS, SAMPLING_VIEW

log = logging.getLogger(__name__)

# Project values of the fixed-project pivot, in output order.
FIXED_PROJECTS = (17, 50, 1, 2, 3)

# SQL text of the score lookup: each base row with the Score of its v1 responses.
BASE_WITH_V1_SCORE_SQL = """
SELECT ps.SampleId, ps.PanelistId, ps.ProjectId, v1.Score
FROM ps LEFT JOIN v1
  ON ps.PanelistId = v1.PanelistId AND ps.ProjectId = v1.ProjectId
"""


def log_schemas(views: Mapping[str, DataFrame]) -> None:
    """Report each input's schema in the job log."""
    for name, df in views.items():
        log.info("view %s: %s", name, df.schema.simpleString())


# ---------------------------------------------------------------- assembly

def wide_record(views: Mapping[str, DataFrame], sides: Sequence[str] = NINE_SIDES,
                layout: str = "struct", hot_key_rows: int | None = joins.PARTITION_SHARE) -> DataFrame:
    """The base left-joined to the given sides, one struct (or prefixed columns) per side."""
    return joins.assemble(views[BASE_VIEW], sides_of(views, sides), KEYS, layout=layout,
                          hot_key_rows=hot_key_rows)


def panel_pivot_of(views: Mapping[str, DataFrame], values: Sequence | None = None) -> DataFrame:
    """Mean L4 per panelist (rows) and project (columns) over the nine-side record."""
    return pivot.joined_pivot_avg(views[BASE_VIEW], sides_of(views, NINE_SIDES),
                                  row="PanelistId", column="ProjectId", value="L4", values=values)


def pivot_batch(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """The flagship pivot evaluated ``runs`` times over views registered once.

    Each run reads the shared session views by name; the runs are combined
    into one plan tagged by run number, so one action waits for all of them.
    The project values are discovered once, from the shared base view.
    """
    register_views(load_panel_views(spark, data_dir))
    values = pivot.discover_values(spark.table(BASE_VIEW), "ProjectId")
    results = []
    for _ in range(runs):
        shared = {name: spark.table(name) for name in (BASE_VIEW, *NINE_SIDES)}
        results.append(panel_pivot_of(shared, values))
    return tables.tag_runs(results)


def joined_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the nine-side record: sum over base rows of the product of max(1, matches).

    Counted at key level (base rows and side matches per key), which equals
    counting the joined rows without materialising the fan-out.
    """
    base = load_table(spark, data_dir, "panel_sample")
    key_types = {k: base.schema[k].dataType for k in KEYS}
    rows = base.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("__rows"))
    matches = joins.tagged_match_counts(stored_side_sources(spark, data_dir), len(NINE_SIDES), key_types)
    joined = rows.join(matches, list(KEYS), "left")
    total = F.sum(F.col("__rows") * joins.fan_out(len(NINE_SIDES)))
    return joined.agg(F.coalesce(total, F.lit(0)).cast("long").alias("row_count"))


# ---------------------------------------------------------------- single joins and SQL

def left_join_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base left-joined to block v1, v1 columns prefixed ``v1__``."""
    views = load_panel_views(spark, data_dir)
    return joins.left_join(views[BASE_VIEW], "v1", views["v1"], KEYS, layout="prefixed")


def key_pairs_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of base rows and v1 rows with equal, non-null keys."""
    views = load_panel_views(spark, data_dir)
    paired = joins.inner_key_join(views[BASE_VIEW], "v1", views["v1"], KEYS)
    return paired.select("SampleId", "PanelistId", "ProjectId", "v1__Score", "v1__SubmittedAt")


def base_with_v1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL over registered views: each base row with the Score of its matching v1 rows."""
    views = load_panel_views(spark, data_dir)
    register_views({BASE_VIEW: views[BASE_VIEW], "v1": views["v1"]})
    return spark.sql(BASE_WITH_V1_SCORE_SQL)


def select_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """``select * from ps``: every row and column of the base."""
    load_table(spark, data_dir, "panel_sample").createOrReplaceTempView(BASE_VIEW)
    return spark.sql("SELECT * FROM ps")


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base's panelist, project and status columns (the scan reads only these)."""
    return load_table(spark, data_dir, "panel_sample").select("PanelistId", "ProjectId", "L1", "L2")


def rebind_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bind ``ps`` to sampling, then rebind it to the base: the later binding wins."""
    load_table(spark, data_dir, "sampling").createOrReplaceTempView(BASE_VIEW)
    load_table(spark, data_dir, "panel_sample").createOrReplaceTempView(BASE_VIEW)
    return spark.table(BASE_VIEW)


def base_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base table's schema as rows."""
    return tables.schema_table(spark, load_table(spark, data_dir, "panel_sample"))


def base_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` base rows by SampleId, then ExportedAt."""
    return tables.preview(load_table(spark, data_dir, "panel_sample"), n, ["SampleId", "ExportedAt"])


def distribute_base(spark: SparkSession, data_dir: str, partitions: int = 5) -> DataFrame:
    """The base hash-partitioned by the join key into ``partitions`` partitions."""
    return tables.distribute(load_table(spark, data_dir, "panel_sample"), partitions, KEYS)


# ---------------------------------------------------------------- aggregates

def base_group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean non-null L4 per (PanelistId, ProjectId)."""
    return pivot.group_avg(load_table(spark, data_dir, "panel_sample"), KEYS, "L4", "avg_L4")


def base_pivot_avg(spark: SparkSession, data_dir: str, values: Sequence | None = None) -> DataFrame:
    """Mean L4 by panelist and project over the base alone; values discovered unless given."""
    return pivot.pivot_avg(load_table(spark, data_dir, "panel_sample"), "PanelistId", "ProjectId", "L4", values)


def fixed_project_pivot(spark: SparkSession, data_dir: str, projects: Sequence[int] = FIXED_PROJECTS) -> DataFrame:
    """Mean L4 per panelist for a given list of projects; no value discovery."""
    return base_pivot_avg(spark, data_dir, list(projects))


def rows_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per project of the base, projected to its panelist, project and status columns."""
    projected = load_table(spark, data_dir, "panel_sample").select("PanelistId", "ProjectId", "L1", "L2")
    return tables.count_by(projected, ["ProjectId"])


def project_l4_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project: rows, distinct panelists, and count, mean, min and max of L4.

    One scan, two aggregations: first per (project, panelist), which makes
    the panelists distinct and pre-sums the measures, then per project.  No
    task ever holds a whole project's panelists.
    """
    base = load_table(spark, data_dir, "panel_sample")
    pairs = base.groupBy("ProjectId", "PanelistId").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count("L4").alias("__n"),
        F.sum("L4").alias("__sum"),
        F.min("L4").alias("__min"),
        F.max("L4").alias("__max"),
    )
    return pairs.groupBy("ProjectId").agg(
        F.sum("__rows").cast("long").alias("rows"),
        F.count("PanelistId").alias("panelists"),
        F.sum("__n").cast("long").alias("l4_count"),
        F.try_divide(F.sum("__sum"), F.sum("__n")).alias("l4_mean"),
        F.min("__min").alias("l4_min"),
        F.max("__max").alias("l4_max"),
    )


def project_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per project and normalised status code (L1 trimmed and upper-cased)."""
    base = load_table(spark, data_dir, "panel_sample")
    return (base.select("ProjectId", normalized_code(F.col("L1")).alias("status"))
            .groupBy("ProjectId", "status").agg(F.count(F.lit(1)).alias("row_count")))


def approx_panelists_per_project(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct panelists per project (HyperLogLog++, relative error ``rsd``)."""
    base = load_table(spark, data_dir, "panel_sample")
    return base.groupBy("ProjectId").agg(
        F.approx_count_distinct("PanelistId", rsd).cast("long").alias("panelists_est"))


def approx_l4_quartiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated quartiles of L4 per project (mergeable quantile sketches, rank error 1/accuracy)."""
    base = load_table(spark, data_dir, "panel_sample")
    q = F.percentile_approx("L4", [0.25, 0.5, 0.75], accuracy)
    return (base.groupBy("ProjectId").agg(q.alias("__q"))
            .select("ProjectId",
                    F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("q50"), F.col("__q")[2].alias("q75")))


# ---------------------------------------------------------------- cleaning

def dedup_base(panel_sample: DataFrame) -> DataFrame:
    """Per SampleId the row with the greatest ExportedAt (copies and older restatements dropped)."""
    return dedup.latest_per_key(panel_sample, ["SampleId"], ["ExportedAt"])


def dedup_base_report(panel_sample: DataFrame) -> DataFrame:
    """How many base rows the clean-up drops as copies and as superseded restatements."""
    versions = panel_sample.groupBy("SampleId", "ExportedAt").agg(F.count(F.lit(1)).alias("n"))
    per_sample = versions.groupBy("SampleId").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return per_sample.agg(
        F.sum("rows").cast("long").alias("rows"),
        (F.sum("rows") - F.sum("versions")).cast("long").alias("copies_dropped"),
        (F.sum("versions") - F.count(F.lit(1))).cast("long").alias("superseded_dropped"),
        F.count(F.lit(1)).alias("rows_kept"),
    )


def base_dedup(spark: SparkSession, data_dir: str, report: bool = True) -> DataFrame:
    """The cleaned base sample; logs the counts of dropped rows."""
    base = load_table(spark, data_dir, "panel_sample")
    if report:
        log.info("base clean-up: %s", dedup_base_report(base).first().asDict())
    return dedup_base(base)


def latest_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(latest submission per panelist, project and block; quarantined rows with a null key)."""
    keyed, quarantine = dedup.split_keyed(responses, KEYS)
    latest = dedup.latest_per_key(keyed, ["PanelistId", "ProjectId", "Block"], ["SubmittedAt", "LoadedAt"])
    return latest, quarantine


def response_latest(spark: SparkSession, data_dir: str, report: bool = True) -> DataFrame:
    """The latest submission per (PanelistId, ProjectId, Block); logs how many
    rows were quarantined for a null key."""
    latest, quarantine = latest_responses(load_table(spark, data_dir, "responses"))
    if report:
        log.info("responses quarantined for a null key: %d", quarantine.count())
    return latest


def clean_sampling(sampling: DataFrame) -> DataFrame:
    """Sampling rows with canonical wave codes, each distinct row once."""
    return sampling.withColumn("Wave", normalized_code(F.col("Wave"))).distinct()


def sampling_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling attributes with canonical wave codes and no repeated rows."""
    return clean_sampling(load_table(spark, data_dir, "sampling"))


def latest_blocks_by_key(responses: DataFrame, blocks: Sequence[str] = RESPONSE_BLOCKS) -> DataFrame:
    """One row per non-null (PanelistId, ProjectId): for each block a struct
    holding that block's latest submission (its columns without Block), null
    when the key has none.

    A single aggregation over the stacked responses picks every block's
    latest row at once: the table is read and shuffled once, instead of once
    per block.
    """
    keyed, _ = dedup.split_keyed(responses, KEYS)
    order = ["SubmittedAt", "LoadedAt"]
    rest = [c for c in responses.columns if c not in KEYS and c not in order and c != "Block"]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    best = keyed.groupBy(*KEYS).agg(
        *[F.max(F.when(F.col("Block") == F.lit(b), packed)).alias(f"__{b}") for b in blocks])
    view_columns = [c for c in responses.columns if c != "Block"]
    return best.select(*KEYS, *[
        F.when(F.col(f"__{b}").isNotNull(),
               F.struct(*[F.col(k) if k in KEYS else F.col(f"__{b}.{k}") for k in view_columns]))
        .alias(b)
        for b in blocks
    ])


def cleaned_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The ten views over cleaned inputs."""
    responses = load_table(spark, data_dir, "responses")
    latest, _ = latest_responses(responses)
    views = {BASE_VIEW: dedup_base(load_table(spark, data_dir, "panel_sample"))}
    for block in RESPONSE_BLOCKS:
        views[block] = response_block(latest, block)
    views[SAMPLING_VIEW] = clean_sampling(load_table(spark, data_dir, "sampling"))
    return views


def panel_join_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine-side record over the cleaned inputs.

    After cleaning, each response block holds at most one row per key, so the
    eight blocks arrive as one row per key (one scan and one aggregation of
    the responses) and join the base once; sampling, which may still hold
    several rows per key, joins as its own side.
    """
    stored = load_table(spark, data_dir, "panel_sample")
    base = dedup_base(stored)
    blocks = latest_blocks_by_key(load_table(spark, data_dir, "responses"))
    sampling = clean_sampling(load_table(spark, data_dir, "sampling"))
    return joins.assemble(base, [("__blocks", blocks, "columns"), (SAMPLING_VIEW, sampling, "struct")], KEYS,
                          counted=stored)


def response_block_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (PanelistId, ProjectId), the latest Score of each response block side by side.

    One aggregation: for every block, the greatest (SubmittedAt, LoadedAt,
    Score) among the key's rows of that block.
    """
    responses = load_table(spark, data_dir, "responses")
    keyed, _ = dedup.split_keyed(responses, KEYS)
    latest = [F.max(F.when(F.col("Block") == F.lit(b), F.struct("SubmittedAt", "LoadedAt", "Score"))).alias(b)
              for b in RESPONSE_BLOCKS]
    best = keyed.groupBy(*KEYS).agg(*latest)
    return best.select(*KEYS, *[F.col(f"{b}.Score").alias(b) for b in RESPONSE_BLOCKS])


# ---------------------------------------------------------------- profiling

def side_match_rates(base: DataFrame, matches: DataFrame, sides: Sequence[str] = NINE_SIDES) -> DataFrame:
    """Per side: rows, base rows matched, base rows fanned out, largest match count, orphans.

    Computed from per-key counts of the base and of each side, so the work is
    bounded by the number of distinct keys rather than by the fan-out.
    """
    base_keys = base.where(dedup.all_present(KEYS)).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("base_rows"))
    both = base_keys.join(matches, list(KEYS), "full")
    metrics = []
    for i, name in enumerate(sides):
        m = F.coalesce(F.col(f"__m{i}"), F.lit(0))
        in_base = F.col("base_rows").isNotNull()
        metrics.append(F.struct(
            F.lit(name).alias("side"),
            F.coalesce(F.sum(m), F.lit(0)).cast("long").alias("side_rows"),
            F.coalesce(F.sum(F.when(m >= 1, F.col("base_rows"))), F.lit(0)).cast("long").alias("base_matched"),
            F.coalesce(F.sum(F.when(m >= 2, F.col("base_rows"))), F.lit(0)).cast("long").alias("base_fanned"),
            F.coalesce(F.max(F.when(in_base, m)), F.lit(0)).cast("long").alias("max_matches"),
            F.coalesce(F.sum(F.when(~in_base, m)), F.lit(0)).cast("long").alias("side_orphans"),
        ))
    return both.agg(F.array(*metrics).alias("__sides")).select(F.inline("__sides"))


def panel_side_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rates of the nine sides; all sides' keys are counted in one
    aggregation, with null side keys kept as groups of their own (they match
    no base row and so count as orphans)."""
    base = load_table(spark, data_dir, "panel_sample")
    key_types = {k: base.schema[k].dataType for k in KEYS}
    matches = joins.tagged_match_counts(stored_side_sources(spark, data_dir), len(NINE_SIDES), key_types,
                                        keep_null_keys=True)
    return side_match_rates(base, matches)


def key_duplicates(side: DataFrame, side_name, columns: Sequence[str]) -> DataFrame:
    """Keys (nulls grouped together) held by two or more rows of a side.

    ``side_name`` is a literal name or a column naming the side of each row
    (for several sides stacked in one table).  ``copies`` counts the key's
    rows; ``exact_copies`` counts its rows equal in every column to another
    of its rows.  Rows are first counted per distinct row, partially
    aggregated, so repeated rows never travel one by one.
    """
    name = F.lit(side_name) if isinstance(side_name, str) else side_name
    exact = side.select(name.alias("side"), *columns).groupBy("side", *columns).agg(
        F.count(F.lit(1)).alias("__n"))
    per_key = exact.groupBy("side", *KEYS).agg(
        F.sum("__n").cast("long").alias("copies"),
        F.sum(F.when(F.col("__n") >= 2, F.col("__n")).otherwise(0)).cast("long").alias("exact_copies"),
    )
    return per_key.where(F.col("copies") >= 2).select("side", *KEYS, "copies", "exact_copies")


def side_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys of the nine sides: the eight response blocks in one pass
    over the stacked responses (the block names the side), then sampling."""
    responses = load_table(spark, data_dir, "responses").where(F.col("Block").isin(*RESPONSE_BLOCKS))
    block_columns = [c for c in responses.columns if c != "Block"]
    sampling = load_table(spark, data_dir, "sampling")
    return key_duplicates(responses, F.col("Block"), block_columns).unionByName(
        key_duplicates(sampling, SAMPLING_VIEW, sampling.columns))


# ---------------------------------------------------------------- response quality

def response_status_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per project, block and status, the latest submissions in that status.

    Built on the latest submission per (PanelistId, ProjectId, Block), so a
    resubmission moves a panelist from one status to another instead of
    counting twice; rows without a key are left out.
    """
    latest, _ = latest_responses(load_table(spark, data_dir, "responses"))
    return latest.groupBy("ProjectId", "Block", "Status").agg(F.count(F.lit(1)).alias("submissions"))


def response_load_delays(spark: SparkSession, data_dir: str, late_after_hours: int = 24) -> DataFrame:
    """Per project and block: rows, rows loaded more than ``late_after_hours``
    after submission, and the largest load delay in hours.

    Sizes the lateness a streaming consumer of the feed must tolerate.
    """
    responses = load_table(spark, data_dir, "responses")
    delay_hours = (F.unix_micros(F.col("LoadedAt")) - F.unix_micros(F.col("SubmittedAt"))) / F.lit(3_600_000_000)
    return (responses.select("ProjectId", "Block", delay_hours.alias("__delay"))
            .groupBy("ProjectId", "Block").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(F.col("__delay") > late_after_hours, 1)).alias("late_rows"),
                F.max("__delay").alias("max_delay_hours")))
