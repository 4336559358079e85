"""Exports: one file when asked, and replacement only after the new copy is complete."""

from __future__ import annotations

from compare import as_bag
from panelcraft.plans import exports
from panelcraft.session import list_data_files, new_work_dir, path_exists


def test_single_file_export_writes_one_file_from_many_partitions(spark):
    df = spark.range(1000).repartition(7).selectExpr("id", "id % 3 AS k")
    path = new_work_dir(spark, "single")
    back = exports.export_single_file(spark, df, path, files=1)
    assert len(list_data_files(spark, path)) == 1
    assert as_bag(back.collect()) == as_bag(df.collect())


def test_table_export_replaces_an_earlier_export(spark):
    path = new_work_dir(spark, "export")
    first = spark.range(5).selectExpr("id", "'old' AS v")
    second = spark.range(3).selectExpr("id", "'new' AS v")
    exports.export_table(spark, first, path)
    back = exports.export_table(spark, second, path)
    assert sorted(r.id for r in back.collect()) == [0, 1, 2]
    assert {r.v for r in back.collect()} == {"new"}
    # The earlier export is kept aside under a dated name, not deleted.
    parent = path.rsplit("/", 1)[0]
    jvm = spark.sparkContext._jvm
    fs_path = jvm.org.apache.hadoop.fs.Path(parent)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(fs_path)]
    base_name = path.rsplit("/", 1)[1]
    assert any(n.startswith(base_name + ".replaced-") for n in names)
    assert path_exists(spark, path)


def test_one_csv_file_is_read_by_many_tasks_unless_values_span_lines(spark):
    rows = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, null, concat(' \\\\N \"', id, '\", ')) AS text", "repeat(' ', int(id % 3)) AS blank")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        for extra, several in (("x", True), ("a\nb", False), ("a\rb", False)):
            df = rows.union(spark.createDataFrame([(-1, extra, None)], rows.schema))
            path = new_work_dir(spark, "lines")
            back = exports.export_csv(spark, df, path)
            assert len(list_data_files(spark, path)) == 1
            assert (back.rdd.getNumPartitions() > 1) == several
            assert as_bag(back.collect()) == as_bag(df.collect())
        assert exports.export_csv(spark, rows.where("id < 0"), new_work_dir(spark, "none")).count() == 0
        blanks = rows.select("blank").limit(30)
        assert as_bag(exports.export_csv(spark, blanks, new_work_dir(spark, "blank")).collect()) == as_bag(blanks.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
