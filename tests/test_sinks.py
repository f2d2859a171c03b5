"""Sinks: dated reports, byte-order marks and typed tables (rows made up for the tests)."""

from __future__ import annotations

import glob
import os
from ledgerlake.sinks.reports import read_report, read_reports, write_report, write_reports
from ledgerlake.sinks.tables import create_table, load_table

SCHEMA = "account string, total decimal(38,2)"


def test_rerunning_a_date_replaces_only_that_date(spark, tmp_path):
    root = str(tmp_path / "reports")
    day1 = spark.createDataFrame([("A ", 1), ("B", 2)], "account string, total int").selectExpr(
        "account", "cast(total as decimal(38,2)) total")
    write_report(day1, root, "2020-06-01")
    write_report(day1.limit(1), root, "2020-06-02")
    rerun = spark.createDataFrame([("C", 9)], "account string, total int").selectExpr(
        "account", "cast(total as decimal(38,2)) total")
    write_report(rerun, root, "2020-06-02")
    first = sorted((r.account, int(r.total)) for r in read_report(spark, root, "2020-06-01", SCHEMA).collect())
    second = sorted((r.account, int(r.total)) for r in read_report(spark, root, "2020-06-02", SCHEMA).collect())
    assert first == [("A ", 1), ("B", 2)] and second == [("C", 9)]
    assert read_report(spark, root, "2020-06-03", SCHEMA).count() == 0


def test_empty_rerun_leaves_an_empty_report(spark, tmp_path):
    root = str(tmp_path / "reports")
    rows = spark.createDataFrame([("A", 1)], "account string, total int").selectExpr("account", "cast(total as decimal(38,2)) total")
    for day in ("2020-06-01", "2020-06-02"):
        write_report(rows, root, day)
    write_report(rows.limit(0), root, "2020-06-02")
    assert [(str(r.report_date), r.account) for r in read_reports(spark, root, SCHEMA).collect()] == [("2020-06-01", "A")]
    assert "account,total\n" in [open(p).read() for p in glob.glob(f"{root}/report_date=2020-06-02/part-*")]


def test_texts_come_back_as_stored(spark, tmp_path):
    names = ["two\nlines", "", " blank ", 'quo"te, "x"', "a\r\nb", "back\\slash", None, "null", '""', "#1"]
    rows = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "account string, total int")
    write_report(rows.coalesce(1), str(tmp_path), "2020-06-01")
    got = {r.total: r.account for r in read_report(spark, str(tmp_path), "2020-06-01", "account string, total int").collect()}
    assert got == dict(enumerate(names))


def test_multi_date_write_overwrites_only_its_dates(spark, tmp_path):
    root = str(tmp_path / "history")
    rows = spark.createDataFrame([("2020-01-01", "A", 1), ("2020-01-02", "A", 2)],
                                 "d string, account string, total int").selectExpr(
        "cast(d as date) report_date", "account", "cast(total as decimal(38,2)) total")
    write_reports(rows, root)
    write_reports(rows.filter("report_date = date'2020-01-02'").selectExpr(
        "report_date", "'B' account", "total"), root)
    got = sorted((str(r.report_date), r.account) for r in read_reports(spark, root, SCHEMA).collect())
    assert got == [("2020-01-01", "A"), ("2020-01-02", "B")]


def test_typed_table_created_once_and_appended(spark, tmp_path):
    name = "ledgerlake_test.snapshots"
    create_table(spark, name, "item string, cost double", str(tmp_path / "t"))
    create_table(spark, name, "item string, cost double", str(tmp_path / "t"))
    load_table(spark.createDataFrame([("a", "1.5"), ("b", "n/a")], "item string, cost string"), name)
    load_table(spark.createDataFrame([("c", "2")], "item string, cost string"), name)
    got = sorted(tuple(r) for r in spark.table(name).collect())
    assert got == [("a", 1.5), ("b", None), ("c", 2.0)]
    assert [f.nullable for f in spark.table(name).schema.fields] == [True, True]


def test_inventory_snapshot_table_and_csv(spark, sf_small, tmp_path):
    from ledgerlake.plans import inventory
    from pyspark.sql.types import StructType

    name = "ledgerlake_aging_test.inventory_aging"
    first = inventory.run_inventory_aging(spark, sf_small, str(tmp_path / "a"), table=name)
    n = first.count()
    inventory.run_inventory_aging(spark, sf_small, str(tmp_path / "b"), table=name)
    table = spark.table(name)
    declared = StructType.fromDDL(inventory.AGING_TABLE_SCHEMA)
    assert [(f.name, f.dataType, f.nullable) for f in table.schema.fields] == [
        (f.name, f.dataType, True) for f in declared.fields]
    assert table.count() == 2 * n  # each run appends its snapshot
    csv = spark.read.option("header", "true").csv(str(tmp_path / "a" / "csv"))
    assert csv.columns == declared.fieldNames() and csv.count() == n
