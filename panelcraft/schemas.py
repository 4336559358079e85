"""Schemas of the panel tables and the names of the panel views.

The base sample ``ps`` is joined to eight response blocks and the sampling
table ``sd`` on the composite key (PanelistId, ProjectId).  Response blocks
arrive stacked in one table with a ``Block`` column naming the block.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEYS = ("PanelistId", "ProjectId")

# Names of the eight response blocks, in side order.
RESPONSE_BLOCKS = ("v1", "v1_1", "v1_2", "v1_3", "v2", "v3", "v4", "v5")

# The nine sides of the full panel record, in join order.
NINE_SIDES = RESPONSE_BLOCKS + ("sd",)

# The six sides of the narrower panel record, in join order.
SIX_SIDES = ("v1", "v2", "v3", "v4", "v5", "sd")

BASE_VIEW = "ps"
SAMPLING_VIEW = "sd"

PANEL_SAMPLE = T.StructType([
    T.StructField("SampleId", T.LongType()),
    T.StructField("PanelistId", T.LongType()),
    T.StructField("ProjectId", T.IntegerType()),
    T.StructField("L1", T.StringType()),
    T.StructField("L2", T.IntegerType()),
    T.StructField("L4", T.DoubleType()),
    T.StructField("ExportedAt", T.TimestampType()),
])

RESPONSES = T.StructType([
    T.StructField("PanelistId", T.LongType()),
    T.StructField("ProjectId", T.IntegerType()),
    T.StructField("Block", T.StringType()),
    T.StructField("Status", T.StringType()),
    T.StructField("Answers", T.IntegerType()),
    T.StructField("Score", T.IntegerType()),
    T.StructField("Q1", T.IntegerType()),
    T.StructField("Q2", T.DoubleType()),
    T.StructField("Comment", T.StringType()),
    T.StructField("SubmittedAt", T.TimestampType()),
    T.StructField("LoadedAt", T.TimestampType()),
])

# One response block: the responses columns without Block.
RESPONSE_BLOCK = T.StructType([f for f in RESPONSES.fields if f.name != "Block"])

SAMPLING = T.StructType([
    T.StructField("PanelistId", T.LongType()),
    T.StructField("ProjectId", T.IntegerType()),
    T.StructField("Wave", T.StringType()),
    T.StructField("Quota", T.StringType()),
    T.StructField("Weight", T.DoubleType()),
    T.StructField("SelectedAt", T.TimestampType()),
])

RESPONSE_DOCS = T.StructType([
    T.StructField("_id", T.StructType([T.StructField("oid", T.StringType())])),
    T.StructField("PanelistId", T.LongType()),
    T.StructField("ProjectId", T.IntegerType()),
    T.StructField("Block", T.StringType()),
    T.StructField("answers", T.ArrayType(T.StructType([
        T.StructField("code", T.StringType()),
        T.StructField("value", T.StringType()),
    ]))),
    T.StructField("meta", T.StructType([
        T.StructField("channel", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("received", T.TimestampType()),
    ])),
])

RESPONSE_DOC_BLOCK = T.StructType([f for f in RESPONSE_DOCS.fields if f.name != "Block"])

QUESTIONS_TYPED = T.StructType([
    T.StructField("Id", T.LongType()),
    T.StructField("CreationDate", T.TimestampType()),
    T.StructField("ClosedDate", T.TimestampType()),
    T.StructField("DeletionDate", T.TimestampType()),
    T.StructField("Score", T.IntegerType()),
    T.StructField("OwnerUserId", T.LongType()),
    T.StructField("AnswerCount", T.IntegerType()),
])

QUESTION_TAGS = T.StructType([
    T.StructField("Id", T.LongType()),
    T.StructField("Tag", T.StringType()),
])


def side_schema(view: str) -> T.StructType:
    """Schema of one side view of the panel record."""
    return SAMPLING if view == SAMPLING_VIEW else RESPONSE_BLOCK
