"""Structured Streaming jobs that keep ERP-derived tables current as extracts arrive.

Each source is read with ``readStream`` (Parquet files landing in a folder) and handled in
``foreachBatch``: the micro-batch is stored as a partition named after it.

Derived results (daily discount reports, last shipment per item) are then recomputed, only
for the keys that any stored version of the micro-batch's transactions has.  A restarted
query repeats an unfinished micro-batch, which replaces whatever it had stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.operators.rows import latest_per_key
from ledgerlake.plans import discounts, inventory, maintenance
from ledgerlake.session import computed_once, new_output_dir
from ledgerlake.sinks.batches import path_exists, read_batches, store_batch
from ledgerlake.sinks.reports import clear_reports, read_reports, write_reports
from ledgerlake.sources.tables import Tables, schema_of

# ``present`` is null for an item that has no latest shipment any more; the last update of an item counts.
LAST_FULFILMENT_UPDATES = "item_id bigint, item_name string, status string, last_date date, present boolean, updated timestamp"


def table_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of a stored table: a file or folder ``name.parquet``, or a folder ``name``."""
    reader = spark.readStream.schema(schema_of(name))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    jvm = spark.sparkContext._jvm
    for path in (f"{folder}/{name}.parquet", f"{folder}/{name}"):
        place = jvm.org.apache.hadoop.fs.Path(path)
        fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(place) and fs.getFileStatus(place).isDirectory():
            return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str) -> StreamingQuery:
    """Process everything available now, checkpointing progress, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


class CurrentErp:
    """Transaction headers and lines, stored micro-batch by micro-batch under ``root``."""

    def __init__(self, spark: SparkSession, root: str, files_per_trigger: int | None = None):
        self.spark = spark
        self.root = root
        self.files_per_trigger = files_per_trigger

    def versions(self) -> DataFrame:
        return maintenance.stored_transactions(self.spark, f"{self.root}/erp_transactions")

    def headers(self) -> DataFrame:
        return maintenance.merge_transactions(self.versions())

    def lines(self) -> DataFrame:
        return maintenance.merge_lines(maintenance.stored_lines(self.spark, f"{self.root}/erp_lines"))

    def follow(self, tables_dir: str, name: str, then: Callable[[str, DataFrame], None] | None = None) -> None:
        """Store the stream of one table until caught up; ``then`` gets each micro-batch's name and transaction ids."""
        def handle(batch: DataFrame, epoch: int) -> None:
            store_batch(batch, f"{self.root}/{name}", f"{name}-{epoch}")
            if then:
                then(f"{name}-{epoch}", batch.select("transaction_id").distinct())

        run_until_caught_up(table_stream(self.spark, tables_dir, name, self.files_per_trigger), handle,
                            f"{self.root}/_checkpoints/{name}")


def run_erp_transactions_stream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Keep the current-state header table up to date from the header stream."""
    current = CurrentErp(spark, root or new_output_dir(spark, "erp_stream"))
    current.follow(tables_dir, "erp_transactions")
    return current.headers()


def run_discount_history_stream(spark: SparkSession, tables_dir: str, root: str | None = None,
                                files_per_trigger: int | None = None) -> DataFrame:
    """Daily discount reports maintained from header and line streams.

    After each micro-batch the affected days are recomputed from the current tables with
    the batch rules of ``discount_history`` and their reports rewritten; a day that has no
    rows left gets an empty report.  Other days are untouched.  Returns all stored reports.
    """
    root = root or new_output_dir(spark, "discount_history_stream")
    reports = f"{root}/reports"
    current = CurrentErp(spark, root, files_per_trigger)
    t = Tables(spark, tables_dir)

    def rewrite(name: str, ids: DataFrame) -> None:
        days = computed_once(current.versions().join(ids, "transaction_id", "left_semi")
                             .select(F.to_date("trandate").alias("report_date")).distinct())
        invoiced = discounts.invoiced_lines(current.headers(), current.lines(), t.erp_lists, None, None)
        invoiced = invoiced.join(days, F.to_date(invoiced["trandate"]) == days["report_date"], "left_semi")
        groups = discounts.classify_totals(discounts.line_totals(invoiced, F.to_date("trandate")),
                                           t.erp_entities, t.erp_items, t.erp_item_prices, t.erp_lists)
        rows = computed_once(discounts.sum_totals(groups, ["grain", "account"]).withColumnRenamed("grain", "report_date"))
        write_reports(rows, reports)
        clear_reports(read_reports(spark, reports, discounts.REPORT_SCHEMA), days.join(rows, "report_date", "left_anti"), reports)

    current.follow(tables_dir, "erp_transactions", rewrite)
    current.follow(tables_dir, "erp_lines", rewrite)
    if not path_exists(spark, reports):
        return spark.createDataFrame([], f"report_date date, {discounts.REPORT_SCHEMA}")
    return read_reports(spark, reports, discounts.REPORT_SCHEMA).select("report_date", "account", "event_promotion", "close_out_discount")


def run_last_fulfilment_stream(spark: SparkSession, tables_dir: str, root: str | None = None,
                               as_of: str = inventory.AS_OF, files_per_trigger: int | None = None) -> DataFrame:
    """Each item's latest shipment date, maintained from header and line streams.

    A micro-batch affects the items on the lines of its transactions; only those are
    recomputed.
    """
    root = root or new_output_dir(spark, "last_fulfilment_stream")
    results = f"{root}/last_fulfilment"
    current = CurrentErp(spark, root, files_per_trigger)
    t = Tables(spark, tables_dir)

    def update(name: str, ids: DataFrame) -> None:
        items = computed_once(current.lines().join(ids, "transaction_id", "left_semi").select("item_id").distinct())
        lines = current.lines().join(items, "item_id", "left_semi")
        found = inventory.last_fulfilment(current.headers(), lines, t.erp_items, t.erp_lists, as_of).withColumn("present", F.lit(True))
        store_batch(items.join(found, "item_id", "left").withColumn("updated", F.current_timestamp()), results, name)

    current.follow(tables_dir, "erp_transactions", update)
    current.follow(tables_dir, "erp_lines", update)
    latest = latest_per_key(read_batches(spark, results, LAST_FULFILMENT_UPDATES), ["item_id"], "updated")
    return latest.where("present").select("item_id", "item_name", "status", "last_date")
