"""The panel record assembled from a CSV base with database sides, and from
document collections, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F
from panelcraft.plans import documents
from panelcraft.schemas import PANEL_SAMPLE, RESPONSE_DOC_BLOCK, SAMPLING
from panelcraft.session import new_work_dir
from panelcraft.sources import jdbc
from panelcraft.sources.documents import write_collection

AT = dt.datetime(2024, 5, 1, 8, 30, 0, 250)

# Made-up base rows: a repeated row, a null key, a key with no sides.
BASE = [
    (1, 10, 1, "C", 2024, 1.5, AT),
    (1, 10, 1, "C", 2024, 1.5, AT),
    (2, 11, 2, " p", 2025, None, AT),
    (3, None, 1, "c", 2024, 3.0, AT),
    (4, 12, 3, "C", 2024, 4.0, AT),
]
V1 = [
    (10, 1, "complete", 5, 70, 4, 2.5, "fine", AT, AT),
    (10, 1, "partial", 2, 10, 1, None, "", AT, AT),
    (11, 2, "speeder", 1, 0, 1, 0.0, None, AT, AT),
]
SD = [(10, 1, "W1", "F:18-34", 1.2, AT), (12, 3, "W2", None, None, AT)]


def test_record_from_collections(spark):
    root = new_work_dir(spark, "docs")
    options = {"connection.uri": root, "database": "panel"}
    docs = [({"oid": "0" * 24}, 10, 1, [{"code": "Q1", "value": "4"}], {"channel": "web", "device": None,
                                                                        "received": AT}),
            ({"oid": "1" * 24}, 10, 1, None, None)]
    write_collection(spark.createDataFrame(BASE, PANEL_SAMPLE), {**options, "collection": "ps"})
    write_collection(spark.createDataFrame(docs, RESPONSE_DOC_BLOCK), {**options, "collection": "v1"})
    write_collection(spark.createDataFrame(SD, SAMPLING), {**options, "collection": "sd"})
    spark.conf.set("spark.panelcraft.documents.format", "json")
    out = documents.join_from_collections(spark, sides=("v1", "sd"), options=options)
    assert out.columns[:7] == PANEL_SAMPLE.fieldNames()
    assert out.columns[7:] == ["v1___id", "v1__PanelistId", "v1__ProjectId", "v1__answers", "v1__meta",
                               "sd__PanelistId", "sd__ProjectId", "sd__Wave", "sd__Quota", "sd__Weight",
                               "sd__SelectedAt"]
    # Two base copies of key (10, 1), each with two documents and one sampling row.
    assert out.where((F.col("PanelistId") == 10) & (F.col("ProjectId") == 1)).count() == 4
    assert out.count() == 4 + 3
    assert out.where(F.col("v1__meta").isNotNull()).first().v1__meta.received == AT
