"""Incremental maintenance: batch splits, restarts and streams give the batch result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from comparisons import assert_same_rows
from ledgerlake.plans import discounts, discounts_sql, inventory, inventory_sql, maintenance, maintenance_sql
from ledgerlake.sinks.batches import read_batches, store_batch
from ledgerlake.sinks.reports import read_report
from ledgerlake.sources.tables import SCHEMAS, read_table, schema_of
from ledgerlake.streaming import erp as streams


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_same_for_any_split_and_restart(spark, sf_small, tmp_path):
    extract = read_table(spark, sf_small, "erp_transactions")
    quarterly = maintenance.period_batches(extract, period="quarter")
    a, b = str(tmp_path / "a"), str(tmp_path / "b")
    assert maintenance.upsert(spark, a, quarterly[:3]) == [name for name, _ in quarterly[:3]]
    # a stop after three batches; the restart sees all batches and applies only the rest
    assert maintenance.upsert(spark, a, quarterly) == [name for name, _ in quarterly[3:]]
    maintenance.upsert(spark, b, maintenance.period_batches(extract, period="year"))
    by_quarter, by_year = [maintenance.merge_transactions(maintenance.stored_transactions(spark, root)) for root in (a, b)]
    assert _sorted(by_quarter) == _sorted(by_year)
    assert_same_rows(by_year, sf_small, maintenance_sql.ERP_TRANSACTIONS_UPSERT_SQL)


def test_later_extracts_extend_periods_already_applied(spark, sf_small, tmp_path):
    for name in ("erp_transactions", "erp_lines"):
        whole = read_table(spark, sf_small, name)
        early = F.pmod(F.xxhash64("transaction_id"), F.lit(3)) > 0
        run = maintenance.run_erp_transactions_upsert if name == "erp_transactions" else maintenance.run_erp_lines_upsert
        for part, rows in (("first", whole.filter(early)), ("second", whole.filter(~early))):
            rows.write.parquet(str(tmp_path / part / f"{name}.parquet"))
            run(spark, str(tmp_path / part), str(tmp_path / name))
        assert _sorted(run(spark, sf_small, str(tmp_path / name))) == _sorted(run(spark, sf_small, str(tmp_path / f"{name}-once")))


def test_older_version_never_replaces_newer(spark, tmp_path):
    schema = SCHEMAS["erp_transactions"]
    new = spark.createDataFrame([(1, "INV1", 7, "Invoice", "Paid In Full", None, None, None)], schema) \
        .withColumn("last_modified", F.lit("2020-05-02 00:00:00").cast("timestamp_ntz"))
    old = new.withColumn("status", F.lit("Open")).withColumn(
        "last_modified", F.lit("2020-05-01 00:00:00").cast("timestamp_ntz"))
    maintenance.upsert(spark, str(tmp_path / "t"), [("new", new), ("old", old)])
    state = maintenance.merge_transactions(maintenance.stored_transactions(spark, str(tmp_path / "t")))
    assert [r.status for r in state.collect()] == ["Paid In Full"]


def test_a_batch_stored_again_replaces_only_itself(spark, tmp_path):
    root, rows = str(tmp_path / "t"), spark.range(6)
    assert read_batches(spark, root, rows.schema).count() == 0
    store_batch(rows.where("id < 4"), root, "a-1")  # stopped and repeated with all of its rows
    store_batch(rows.where("id = 5"), root, "b-1")
    store_batch(rows.where("id < 5"), root, "a-1")
    assert _sorted(read_batches(spark, root, rows.schema)) == [(i, "a-1") for i in range(5)] + [(5, "b-1")]


def _split_by_quarter(spark, sf_dir, name, column, folder):
    """The stored table rewritten as one Parquet file per quarter, oldest first."""
    df = read_table(spark, sf_dir, name)
    quarter = F.date_format(F.date_trunc("quarter", column), "yyyyMM")
    for i, (q,) in enumerate(sorted(df.select(quarter).distinct().collect(), key=lambda r: r[0])):
        part = df.filter(quarter == q).coalesce(1)
        part.write.parquet(os.path.join(folder, name, f"batch={i:03d}"))


def test_streams_over_many_micro_batches(spark, sf_small, tmp_path):
    folder = str(tmp_path / "landing")
    _split_by_quarter(spark, sf_small, "erp_transactions", F.col("last_modified"), folder)
    lines = read_table(spark, sf_small, "erp_lines")
    lines.repartition(5, "transaction_id").write.parquet(os.path.join(folder, "erp_lines"))
    for static in ("erp_entities", "erp_items", "erp_item_prices", "erp_lists"):
        read_table(spark, sf_small, static).write.parquet(os.path.join(folder, f"{static}.parquet"))
    history = streams.run_discount_history_stream(spark, folder, str(tmp_path / "history"), files_per_trigger=1)
    stored = read_batches(spark, str(tmp_path / "history" / "erp_transactions"), schema_of("erp_transactions"))
    assert stored.select("batch").distinct().count() > 5
    assert_same_rows(history, sf_small, discounts_sql.DISCOUNT_HISTORY_SQL)
    shipped = streams.run_last_fulfilment_stream(spark, folder, str(tmp_path / "shipped"), files_per_trigger=1)
    assert_same_rows(shipped, sf_small, inventory_sql.LAST_FULFILMENT_SQL)


def test_stream_restart_does_not_double_apply(spark, sf_small, tmp_path):
    root = str(tmp_path / "current")
    first = streams.run_erp_transactions_stream(spark, sf_small, root)
    again = streams.run_erp_transactions_stream(spark, sf_small, root)
    assert _sorted(first) == _sorted(again)
    assert_same_rows(again, sf_small, maintenance_sql.ERP_TRANSACTIONS_UPSERT_SQL)


def test_stream_resumes_when_more_files_land(spark, sf_small, tmp_path):
    folder = str(tmp_path / "landing")
    _split_by_quarter(spark, sf_small, "erp_transactions", F.col("last_modified"), folder)
    lines = read_table(spark, sf_small, "erp_lines")
    for static in ("erp_entities", "erp_items", "erp_item_prices", "erp_lists"):
        read_table(spark, sf_small, static).write.parquet(os.path.join(folder, f"{static}.parquet"))
    # first run: headers of every quarter, but only half of the lines have landed
    half_a, half_b = lines.randomSplit([0.5, 0.5], seed=3)
    half_a.write.parquet(os.path.join(folder, "erp_lines", "part=a"))
    root = str(tmp_path / "history")
    streams.run_discount_history_stream(spark, folder, root, files_per_trigger=2)
    # the rest lands; the restarted stream picks up only the new files
    half_b.write.parquet(os.path.join(folder, "erp_lines", "part=b"))
    history = streams.run_discount_history_stream(spark, folder, root, files_per_trigger=2)
    assert_same_rows(history, sf_small, discounts_sql.DISCOUNT_HISTORY_SQL)


def test_stream_stopped_before_its_result_is_finished_on_restart(spark, sf_small, tmp_path, monkeypatch):
    def stop(*args):
        raise RuntimeError("stopped")

    for run, sql, module, step in ((streams.run_discount_history_stream, discounts_sql.DISCOUNT_HISTORY_SQL, streams, "write_reports"),
                                   (streams.run_last_fulfilment_stream, inventory_sql.LAST_FULFILMENT_SQL, inventory, "last_fulfilment")):
        root = str(tmp_path / run.__name__)
        with monkeypatch.context() as patched, pytest.raises(Exception, match="stopped"):
            patched.setattr(module, step, stop)
            run(spark, sf_small, root)
        assert_same_rows(run(spark, sf_small, root), sf_small, sql)


def test_voided_day_loses_its_stored_report_and_folders_are_streamed(spark, sf_small, tmp_path):
    folder = tmp_path / "landing"
    for name in ("erp_transactions", "erp_lines", "erp_entities", "erp_items", "erp_item_prices", "erp_lists"):
        read_table(spark, sf_small, name).write.parquet(str(folder / f"{name}.parquet"))
    root = str(tmp_path / "history")
    history = streams.run_discount_history_stream(spark, str(folder), root)
    assert_same_rows(history, sf_small, discounts_sql.DISCOUNT_HISTORY_SQL)
    day = history.agg(F.min("report_date")).first()[0]
    voided = (read_table(spark, sf_small, "erp_transactions").filter(F.to_date("trandate") == F.lit(day))
              .withColumn("status", F.lit("Voided")).withColumn("last_modified", F.lit("2030-01-01 00:00:00").cast("timestamp_ntz")))
    voided.write.mode("append").parquet(str(folder / "erp_transactions.parquet"))
    later = streams.run_discount_history_stream(spark, str(folder), root)
    assert later.filter(F.col("report_date") == F.lit(day)).count() == 0
    assert later.count() == history.filter(F.col("report_date") != F.lit(day)).count() > 0
    assert read_report(spark, f"{root}/reports", str(day), discounts.REPORT_SCHEMA).count() == 0
