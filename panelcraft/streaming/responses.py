"""Structured Streaming jobs over the response feed.

The feed is a folder of Parquet files that land in arrival (LoadedAt) order.
Each job keeps its state in Spark's state store, checkpoints its progress in a
shared folder, and writes every micro-batch's updated rows to a change table
partitioned by batch id.  A batch replayed after a failure overwrites its own
partition, so the table holds each batch exactly once; restarting with the
same checkpoint resumes where the last committed batch ended.  Once the changes
amount to a quarter of the last written state, the current state, one row per key,
is written beside them; later reads merge only the changes made since.  So all
states together stay within a few times the size of the changes.  Only the newest
complete folder below ``state`` is read (its name begins with the last batch it
covers), and no changes of batches up to that one: a retention job may remove the rest.

* Latest submission: per (PanelistId, ProjectId, Block), the greatest row by
  (SubmittedAt, LoadedAt, other columns), kept in state until the stream ends,
  so a submission loaded weeks late still replaces an earlier one.
* Submissions per project, block and submission day: exact resends are
  dropped first, by a digest of the whole row that stays in the state; the
  counts are keyed by day, a bounded domain, and take late submissions in
  their day.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from panelcraft.functions.time import utc_date
from panelcraft.schemas import RESPONSES
from panelcraft.session import list_folders, path_exists

BATCH_ID = "batch_id"
STATE = "state"

# Timestamps rendered to the microsecond, so rows differing only there stay apart.
MICROS_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large state off the JVM heap (unless a provider is configured already).

    Counting the state's rows, which only reports use, would cost a look-up for every write.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    count_rows = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    if spark.conf.get(count_rows, None) is None:
        spark.conf.set(count_rows, "false")


def response_feed(spark: SparkSession, landing_dir: str, schema: T.StructType = RESPONSES,
                  bytes_per_batch: int = 4 << 30) -> DataFrame:
    """The feed as a stream: files are taken oldest first, up to ``bytes_per_batch``
    per micro-batch, so a run after a long pause still proceeds in bounded steps,
    and many small files do not make many small batches."""
    return (spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(landing_dir))


def latest_submissions(feed: DataFrame) -> DataFrame:
    """Streaming: the greatest row per (PanelistId, ProjectId, Block); null keys left out."""
    keys = ["PanelistId", "ProjectId", "Block"]
    order = ["SubmittedAt", "LoadedAt"]
    rest = [c for c in feed.columns if c not in keys and c not in order]
    keyed = feed.where(F.col("PanelistId").isNotNull() & F.col("ProjectId").isNotNull())
    best = keyed.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("__best"))
    return best.select(*[F.col(c) if c in keys else F.col(f"__best.{c}").alias(c) for c in feed.columns])


def block_day_counts(feed: DataFrame) -> DataFrame:
    """Streaming: distinct submissions per (ProjectId, Block, UTC day of SubmittedAt).

    A row is identified by the SHA-256 digest of its JSON rendering (every
    column, nulls included), so the de-duplication state holds a 32-byte
    digest per row instead of the row's free text.  Nothing bounds how late a
    row or its resend may arrive, so no watermark drops rows or digests.
    """
    rendering = F.to_json(F.struct(*[F.col(c) for c in feed.columns]),
                          {"ignoreNullFields": "false", "timestampFormat": MICROS_TIMESTAMP})
    digest = F.sha2(rendering, 256)
    distinct = (feed.withColumn("__row", digest)
                .dropDuplicates(["__row"]))
    return (distinct.groupBy("ProjectId", "Block", utc_date(F.col("SubmittedAt")).alias("day"))
            .agg(F.count(F.lit(1)).alias("submissions")))


def run_to_table(updates: DataFrame, table_dir: str, checkpoint_dir: str,
                 available_now: bool = True, state_partitions: int | None = None, mode: str = "update") -> StreamingQuery:
    """Write each micro-batch's updated rows to ``table_dir/batch_id=<n>`` (idempotently).

    With ``available_now`` the query processes everything that has landed and
    stops; otherwise it keeps running.  ``state_partitions`` sets how many
    partitions the state is split into when the checkpoint is first created
    (size it to the state, like shuffle partitions); a restarted query keeps
    the count recorded in its checkpoint.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/{BATCH_ID}={batch_id}"))

    writer = (updates.writeStream.outputMode(mode)
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    if state_partitions is None:
        return writer.start()
    # The query takes a copy of the session settings when it starts.
    spark = updates.sparkSession
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _written_state(spark: SparkSession, table_dir: str) -> tuple[int, str | None]:
    """The last batch that a completely written state covers, and that state's folder."""
    root = f"{table_dir.rstrip('/')}/{STATE}"
    complete = [(int(name.split("-")[0]), f"{root}/{name}") for name in list_folders(spark, root)
                if path_exists(spark, f"{root}/{name}/_SUCCESS")]
    return max(complete, default=(-1, None))


def current_state(spark: SparkSession, table_dir: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The newest version of every key: the last written state and the changes made since.

    An empty result when nothing was written.
    """
    table_dir = table_dir.rstrip("/")
    through, path = _written_state(spark, table_dir)
    held = spark.createDataFrame([], schema) if path is None else spark.read.schema(schema).parquet(path)
    batches = [name for name in list_folders(spark, table_dir)
               if name.startswith(f"{BATCH_ID}=") and int(name.split("=")[1]) > through]
    if not batches:
        return held
    full = T.StructType(schema.fields + [T.StructField(BATCH_ID, T.LongType())])
    changes = spark.read.schema(full).option("basePath", table_dir).parquet(*[f"{table_dir}/{name}" for name in batches])
    versions = changes.unionByName(held.withColumn(BATCH_ID, F.lit(through).cast("long")))
    rest = [c for c in schema.fieldNames() if c not in keys]
    newest = versions.groupBy(*keys).agg(F.max(F.struct(BATCH_ID, *rest)).alias("__v"))
    return newest.select(*[F.col(c) if c in keys else F.col(f"__v.{c}").alias(c) for c in schema.fieldNames()])


# Changes are merged into a new written state once there is one for so many rows of the last.
ROWS_PER_CHANGE = 4


def write_state(spark: SparkSession, table_dir: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The current state, one row per key, written as a new folder beside the changes if these have become many.

    To be called between runs: every batch in the table must be complete.
    """
    table_dir = table_dir.rstrip("/")
    through, path = _written_state(spark, table_dir)
    since = {int(name.split("=")[1]): f"{table_dir}/{name}" for name in list_folders(spark, table_dir) if name.startswith(f"{BATCH_ID}=")}
    since = {batch: folder for batch, folder in since.items() if batch > through}
    latest = max(since, default=through)
    # Parquet files know their number of rows, so counting reads no data.
    if since and (path is None or ROWS_PER_CHANGE * spark.read.schema(schema).parquet(*since.values()).count()
                  >= spark.read.schema(schema).parquet(path).count()):
        state = current_state(spark, table_dir, schema, keys)
        state.write.parquet(f"{table_dir}/{STATE}/{latest}-{uuid.uuid4().hex}")
    return current_state(spark, table_dir, schema, keys)


LATEST_SCHEMA = RESPONSES
COUNTS_SCHEMA = T.StructType([
    T.StructField("ProjectId", T.IntegerType()),
    T.StructField("Block", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("submissions", T.LongType()),
])


def maintain_latest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                    state_partitions: int | None = None) -> DataFrame:
    """Bring the latest-submission table up to date with the landed feed and return it."""
    use_rocksdb_state(spark)
    query = run_to_table(latest_submissions(response_feed(spark, landing_dir)), table_dir, checkpoint_dir,
                         state_partitions=state_partitions)
    query.awaitTermination()
    return write_state(spark, table_dir, LATEST_SCHEMA, ["PanelistId", "ProjectId", "Block"])


def maintain_block_counts(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                          state_partitions: int | None = None) -> DataFrame:
    """Bring the per-day submission counts up to date with the landed feed and return them."""
    use_rocksdb_state(spark)
    query = run_to_table(block_day_counts(response_feed(spark, landing_dir)), table_dir, checkpoint_dir,
                         state_partitions=state_partitions)
    query.awaitTermination()
    return write_state(spark, table_dir, COUNTS_SCHEMA, ["ProjectId", "Block", "day"])
