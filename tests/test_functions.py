"""Column expressions: normalisation and UTC calendar parts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelcraft.functions.text import normalized_code, normalized_tag
from panelcraft.functions.time import utc_date, utc_month


def test_codes_and_tags(spark):
    df = spark.createDataFrame([(" w3 ",), ("W3\t",), (" c# ",), ("   ",), (None,)], "v string")
    out = df.select(normalized_code(F.col("v")).alias("code"), normalized_tag(F.col("v")).alias("tag")).collect()
    assert [r.code for r in out] == ["W3", "W3", "C#", "", None]
    assert [r.tag for r in out] == ["w3", "w3", "c#", None, None]


def test_utc_parts_ignore_the_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31, 23, 30),)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        instant = df.select(F.to_timestamp(F.lit("2024-02-01T02:30:00Z")).alias("ts"))
        row = instant.select(utc_date(F.col("ts")).alias("d"), utc_month(F.col("ts")).alias("m")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.d == dt.date(2024, 2, 1) and row.m == "2024-02"


def test_rename_needs_one_name_per_column(spark):
    import pytest

    from panelcraft.operators.tables import rename_all

    df = spark.createDataFrame([(1, "a")], "Id bigint, Tag string")
    assert rename_all(df, ["id", "tag"]).columns == ["id", "tag"]
    with pytest.raises(ValueError):
        rename_all(df, ["id"])
