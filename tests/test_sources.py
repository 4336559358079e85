"""CSV, JDBC, document and LIBSVM sources: exact round trips and edge rows."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from compare import as_bag
from panelcraft.session import list_data_files, new_work_dir
from panelcraft.sources import documents, jdbc, libsvm

# Made-up rows for the test: padding, quotes, separators, line breaks,
# empty strings and nulls, non-Latin scripts, microsecond timestamps.
ODD_TEXT_ROWS = [
    (1, "  padded  ", 1.25, dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
    (2, 'say "hi", then\nleave', -0.5, dt.datetime(2025, 12, 31, 23, 59, 59, 999999)),
    (3, "", None, None),
    (4, None, 1e300, dt.datetime(2024, 6, 1)),
    (5, "Ünïcødé 回答 😀\ttab", 0.0, dt.datetime(2024, 6, 1, 0, 0, 0, 1)),
    (5, "Ünïcødé 回答 😀\ttab", 0.0, dt.datetime(2024, 6, 1, 0, 0, 0, 1)),
]
ODD_SCHEMA = "id bigint, text string, x double, at timestamp"


def _derby():
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"
    return url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_jdbc_partitioned_read_returns_every_row_once(spark):
    rows = [(i if i % 7 else None, f"r{i}") for i in range(-20, 200)]
    df = spark.createDataFrame(rows, "k int, name string")
    url, props = _derby()
    jdbc.write_table(df, url, "t", props)
    whole = jdbc.read_table(spark, url, "t", props)
    ranged = jdbc.read_table(spark, url, "t", props, partition_column="k", lower_bound=0, upper_bound=100,
                             num_partitions=4)
    assert ranged.rdd.getNumPartitions() == 4
    assert as_bag(whole.collect()) == as_bag(df.collect())
    assert as_bag(ranged.collect()) == as_bag(df.collect())


def test_jdbc_read_in_looked_up_ranges(spark):
    rows = [(i if i % 5 else None, f"r{i}") for i in range(-50, 300)]
    df = spark.createDataFrame(rows, "k bigint, name string")
    url, props = _derby()
    jdbc.write_table(df, url, "t", props)
    assert jdbc.column_bounds(spark, url, "t", "k", props) == (-49, 299)
    ranged = jdbc.read_table_in_ranges(spark, url, "t", "k", 3, props)
    assert ranged.rdd.getNumPartitions() == 3
    assert as_bag(ranged.collect()) == as_bag(df.collect())


def test_jdbc_snapshot_reads_the_committed_copy(spark):
    df = spark.createDataFrame(ODD_TEXT_ROWS, ODD_SCHEMA)
    url, props = _derby()
    jdbc.write_table(df, url, "s", props)
    path = new_work_dir(spark, "snapshot")
    copy = jdbc.snapshot(spark, url, "s", path, props, view="ps_copy")
    assert copy.schema == jdbc.read_table(spark, url, "s", props).schema
    assert as_bag(spark.table("ps_copy").collect(), 17) == as_bag(df.collect(), 17)
    with pytest.raises(Exception):
        jdbc.snapshot(spark, url, "s", path, props)


def test_connection_settings_come_from_the_session(spark):
    # A made-up address and user name, for the test only.
    spark.conf.set(jdbc.CONF_PREFIX + "url", "jdbc:derby:memory:x")
    spark.conf.set(jdbc.CONF_PREFIX + "user", "reader")
    try:
        url, props = jdbc.connection_from_conf(spark)
    finally:
        spark.conf.unset(jdbc.CONF_PREFIX + "url")
        spark.conf.unset(jdbc.CONF_PREFIX + "user")
    assert url == "jdbc:derby:memory:x" and props == {"user": "reader"}


def test_read_options_override_session_defaults(spark):
    spark.conf.set(documents.READ_PREFIX + "connection.uri", "file:/store")
    spark.conf.set(documents.READ_PREFIX + "database", "panel")
    spark.conf.set(documents.READ_PREFIX + "collection", "v1")
    try:
        merged = documents.read_options(spark, {"collection": "v1_2", "database": None})
    finally:
        for key in documents.CONNECTION_KEYS:
            spark.conf.unset(documents.READ_PREFIX + key)
    assert merged == {"connection.uri": "file:/store", "database": "panel", "collection": "v1_2"}


def test_collection_round_trip_conforms_nested_fields(spark):
    from panelcraft.schemas import RESPONSE_DOC_BLOCK

    rows = [
        ({"oid": "a" * 24}, 5, 1, [{"code": "Q1", "value": "3"}, {"code": "Q2", "value": None}],
         {"channel": "web", "device": None, "received": dt.datetime(2024, 1, 1, 0, 0, 0, 5)}),
        ({"oid": "b" * 24}, None, None, None, None),
        ({"oid": "c" * 24}, 6, 2, [], {"channel": None, "device": None, "received": None}),
    ]
    df = spark.createDataFrame(rows, RESPONSE_DOC_BLOCK)
    root = new_work_dir(spark, "docs")
    options = {"connection.uri": root, "database": "d", "collection": "c"}
    documents.write_collection(df, options)
    back = documents.read_collection(spark, options, RESPONSE_DOC_BLOCK, store="json")
    assert back.schema == RESPONSE_DOC_BLOCK
    assert as_bag(back.collect()) == as_bag(df.collect())


# Made-up LIBSVM lines, one per quarantine reason, and valid ones with tabs
# and trailing spaces.
LINES = [
    (1, "1.5 1:2 3:-0.5"),
    (2, "  -2\t2:1e-3\t10:4 "),
    (3, "7"),
    (4, ""),
    (5, "   "),
    (6, "# header"),
    (7, "abc 1:2"),
    (8, "1 1:2 x"),
    (9, "1 0:2"),
    (10, "1 3:1 2:1"),
    (11, "1 2:1 2:3"),
    (12, "1 2:n/a"),
    (13, "1 1.5:2"),
]


def test_libsvm_parse_and_quarantine(spark):
    lines = spark.createDataFrame(LINES, "line_id bigint, line string")
    bad = {r.line_id: r.reason for r in libsvm.invalid_lines(lines).collect()}
    assert bad == {4: "empty", 5: "empty", 6: "comment", 7: "bad_label", 8: "bad_pair", 9: "bad_index",
                   10: "unordered", 11: "unordered", 12: "bad_pair", 13: "bad_pair"}
    good = {r.line_id: (r.label, r.indices, r["values"]) for r in libsvm.parse_lines(lines).collect()}
    assert good == {1: (1.5, [1, 3], [2.0, -0.5]), 2: (-2.0, [2, 10], [0.001, 4.0]), 3: (7.0, [], [])}
    assert libsvm.feature_width(libsvm.parse_lines(lines)) == 10


def test_sparse_vectors_keep_values_exactly(spark, tmp_path):
    lines = spark.createDataFrame([(1, "1 2:5\t4:-0.1"), (2, "-2e-3")], "line_id bigint, line string")
    vectors = libsvm.sparse_vectors(libsvm.parse_lines(lines), 4, str(tmp_path / "vectors"))
    found = {row.label: row.features for row in vectors.collect()}
    assert found[1.0].toArray().tolist() == [0.0, 5.0, 0.0, -0.1] and len(found[1.0].indices) == 2
    assert found[-0.002].toArray().tolist() == [0.0] * 4



def test_libsvm_long_lines_and_large_indices(spark):
    # Made-up lines: one with 20,000 pairs, two with indices that fit no integer.
    long_line = "1.5 " + " ".join(f"{i}:1" for i in range(1, 20_001))
    rows = [(1, long_line), (2, "1 3000000000:1"), (3, "1 12345678901234567890:1"), (4, "1 2147483647:1")]
    lines = spark.createDataFrame(rows, "line_id bigint, line string")
    assert {r.line_id: r.reason for r in libsvm.invalid_lines(lines).collect()} == {2: "bad_pair", 3: "bad_pair"}
    assert {r.line_id: len(r.indices) for r in libsvm.parse_lines(lines).collect()} == {1: 20_000, 4: 1}
