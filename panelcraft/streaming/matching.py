"""Submissions paired with their documents as both arrive.

Both feeds are folders of Parquet files that land in order of arrival.  A submission and a document of the
same key and block pair when they lie at most ``window`` apart.  Each side waits in the state only until
nothing can arrive any more that would pair with it: watermarks on the times of both sides, held back
by how late a row may land, tell Spark when to forget it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcraft.schemas import KEYS, RESPONSE_DOCS, RESPONSES
from panelcraft.session import list_folders
from panelcraft.streaming.responses import BATCH_ID, response_feed, run_to_table, use_rocksdb_state

WINDOW = timedelta(days=90)
#: A submission lands up to 60 days after it was made; one landing may span a month.
SUBMISSION_DELAY = timedelta(days=60 + 31)
DOCUMENT_DELAY = timedelta(days=31)

MATCHES = T.StructType([
    T.StructField("document_id", T.StringType()),
    T.StructField("PanelistId", T.LongType()),
    T.StructField("ProjectId", T.IntegerType()),
    T.StructField("Block", T.StringType()),
    T.StructField("SubmittedAt", T.TimestampType()),
    T.StructField("received", T.TimestampType()),
])


def _interval(span: timedelta) -> str:
    return f"{span // timedelta(microseconds=1)} microseconds"


def matched_documents(submissions: DataFrame, documents: DataFrame, window: timedelta = WINDOW) -> DataFrame:
    """Streaming: pairs of a submission and a document with equal keys and blocks, at most ``window`` apart.

    Rows without a full key and documents without a time of receipt never pair, so they are not kept.
    """
    key = [*KEYS, "Block"]
    made = submissions.select(*key, "SubmittedAt").dropna().withWatermark("SubmittedAt", _interval(SUBMISSION_DELAY))
    captured = documents.select(*(F.col(k).alias(f"doc_{k}") for k in key), F.col("_id.oid").alias("document_id"),
                                F.col("meta.received").alias("received")).dropna().withWatermark("received", _interval(DOCUMENT_DELAY))
    span = F.expr(f"INTERVAL {_interval(window)}")
    same = [F.col(k) == F.col(f"doc_{k}") for k in key]
    near = (F.col("received") >= F.col("SubmittedAt") - span) & (F.col("received") <= F.col("SubmittedAt") + span)
    return made.join(captured, same[0] & same[1] & same[2] & near).select(*MATCHES.fieldNames())


def maintain_matches(spark: SparkSession, submissions_dir: str, documents_dir: str, table_dir: str, checkpoint_dir: str,
                     window: timedelta = WINDOW, bytes_per_batch: int = 4 << 30, state_partitions: int | None = None) -> DataFrame:
    """Bring the table of pairs up to date with both feeds and return its distinct pairs.

    Each micro-batch has a folder of its own, which a repeated batch overwrites, so a restart neither
    loses nor repeats pairs.  Rows sent again pair again; they are dropped here.
    """
    use_rocksdb_state(spark)
    pairs = matched_documents(response_feed(spark, submissions_dir, RESPONSES, bytes_per_batch),
                              response_feed(spark, documents_dir, RESPONSE_DOCS, bytes_per_batch), window)
    run_to_table(pairs, table_dir, checkpoint_dir, state_partitions=state_partitions, mode="append").awaitTermination()
    batches = [f"{table_dir}/{name}" for name in list_folders(spark, table_dir) if name.startswith(f"{BATCH_ID}=")]
    written = spark.read.schema(MATCHES).parquet(*batches) if batches else spark.createDataFrame([], MATCHES)
    return written.dropDuplicates(["document_id", "SubmittedAt"])
