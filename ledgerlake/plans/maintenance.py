"""ERP table maintenance: current-state tables from incremental extracts, point-in-time
views, reference checks and column profiles.

- ``transactions_as_of``      headers as they stood at a past moment.
- ``upsert``                merge extracts into a current-state table; a header
                              never replaces a newer version, lines are keyed by
                              (transaction_id, transaction_line_id).
- ``validate_lines``          first failed reference check of each line; clean
                              and quarantined lines stored apart.
- ``distinct_counts_approx``  approximate distinct values per column.

Batches are stored as they come and merged on read, so neither their order nor a repeat
matters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.rows import latest_per_key
from ledgerlake.plans import erp
from ledgerlake.session import new_output_dir
from ledgerlake.sinks.batches import has_batch, read_batches, store_batch
from ledgerlake.sources.tables import Tables, schema_of

TRANSACTION_KEY = ["transaction_id"]
SHIPPING_ACCOUNT_ID = 123
AS_OF_MOMENT = "2020-07-01 00:00:00"
# Lines for each partition when orders are reconciled.
TASK_LINES = 250_000
# Reasons a line fails validation, in the order they are checked.
LINE_CHECKS = ("no_header", "unknown_item", "unknown_location", "null_count")


def transactions_as_of(transactions: DataFrame, moment: str) -> DataFrame:
    """Per transaction, its latest version with last_modified at or before ``moment``."""
    known = transactions.filter(F.col("last_modified") <= erp.ts(moment))
    return latest_per_key(known, TRANSACTION_KEY, "last_modified").select(*transactions.columns)


def merge_transactions(rows: DataFrame) -> DataFrame:
    """One row per transaction: the greatest last_modified wins (equal versions are identical)."""
    return latest_per_key(rows, TRANSACTION_KEY, "last_modified").select(*rows.columns)


def merge_lines(rows: DataFrame) -> DataFrame:
    """One row per (transaction_id, transaction_line_id); repeats are identical."""
    return rows.dropDuplicates(erp.LINE_KEYS)


def stored_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every stored version of the headers kept under ``root``."""
    return read_batches(spark, root, schema_of("erp_transactions")).drop("batch")


def stored_lines(spark: SparkSession, root: str) -> DataFrame:
    """All stored lines kept under ``root``, repeats included."""
    return read_batches(spark, root, schema_of("erp_lines")).drop("batch")


def upsert(spark: SparkSession, root: str, batches: Iterable[tuple[str, DataFrame]]) -> list[str]:
    """Store named batches under ``root``, skipping those stored already; returns the names of the new ones."""
    new = []
    for name, batch in batches:
        if not has_batch(spark, root, name):
            store_batch(batch, root, name)
            new.append(name)
    return new


def extract_name(extract: DataFrame) -> tuple[Column, Column]:
    """Aggregates that tell the content of an extract: its row count and a sum of row hashes."""
    return F.count("*").alias("rows"), F.sum(F.pmod(F.xxhash64(*extract.columns), F.lit(1 << 31))).alias("sum")


def period_batches(extract: DataFrame, column: str = "last_modified", period: str = "quarter") -> list[tuple[str, DataFrame]]:
    """Split an extract into batches by calendar period of ``column``, oldest first.

    A batch is named by its period and content, so a later extract that adds rows to a
    period is a new batch.  Rows without a date are a batch too.  One aggregate lists the
    periods; each batch is a filter.
    """
    start = F.date_format(F.date_trunc(period, F.col(column)), "yyyyMM")
    found = extract.groupBy(start.alias("period")).agg(*extract_name(extract)).orderBy("period").collect()
    return [(f"{r['period'] or 'undated'}-{r['rows']}-{r['sum']}", extract.filter(start.eqNullSafe(r["period"]))) for r in found]


def validate_lines(lines: DataFrame, transactions: DataFrame, items: DataFrame,
                   lists: DataFrame) -> DataFrame:
    """Distinct lines with ``reason`` = the first failed check, or NULL when all pass."""
    headers = transactions.select("transaction_id").distinct().withColumn("__h", F.lit(True))
    # Few items are unknown, so their join gathers no popular item's lines in one task.
    unknown_items = (lines.select("item_id").distinct().join(items.select("item_id"), "item_id", "left_anti")
                     .withColumn("__unknown", F.lit(True)))
    places = erp.locations(lists).select("location_id").withColumn("__l", F.lit(True))
    # Repeats go after the header join, whose partitioning serves both.
    checked = (lines.join(headers, "transaction_id", "left").dropDuplicates(erp.LINE_KEYS)
               .join(unknown_items, "item_id", "left")
               .join(places, "location_id", "left"))
    reason = (F.when(F.col("__h").isNull(), "no_header")
              .when(F.col("item_id").isNull() | F.col("__unknown").isNotNull(), "unknown_item")
              .when(F.col("location_id").isNotNull() & F.col("__l").isNull(), "unknown_location")
              .when(F.col("item_count").isNull(), "null_count"))
    return checked.select(*lines.columns, reason.alias("reason"))


def order_reconciliation(transactions: DataFrame, lines: DataFrame) -> DataFrame:
    """Units ordered, shipped and invoiced per sales order and item.

    Shipments and invoices count for the order they were created from; those without one
    are left out.  A side without lines is 0.  An order id without a sales order keeps its
    rows, with a null number and status.
    """
    headers = erp.current_headers(transactions, ["tranid", "transaction_type", "status", "created_from"])
    out = lines.filter(F.col("item_count") < 0).select(*erp.LINE_KEYS, "item_id", "account_id", (-F.col("item_count")).alias("units"))
    kind, status = F.col("transaction_type"), F.col("status")
    # Lines carry the number of their side, not the header's texts: Spark then removes repeats by hash, without sorting.
    sides = {"ordered": kind == "Sales Order",
             "shipped": (kind == "Item Fulfillment") & (status == "Shipped"),
             "invoiced": (kind == "Invoice") & status.isin("Open", "Paid In Full")}
    numbers = {name: number for number, name in enumerate(sides)}
    side = F.coalesce(*[F.when(condition, numbers[name]) for name, condition in sides.items()])
    order = F.when(kind == "Sales Order", F.col("transaction_id")).otherwise(F.col("created_from"))
    sources = headers.select("transaction_id", order.alias("order_id"), side.alias("side")).dropna()
    # More lines make more partitions, so that a task's memory stays the same.
    parts = max(8, -(-lines.count() // TASK_LINES))
    units = erp.header_lines(sources, out.repartition(parts, "transaction_id")).filter(
        (F.col("side") != numbers["shipped"]) | (F.col("account_id") == SHIPPING_ACCOUNT_ID)).repartition(parts, "order_id")
    sums = units.groupBy("order_id", "item_id").agg(
        *[F.coalesce(F.sum(F.when(F.col("side") == number, F.col("units"))), F.lit(0.0)).alias(name) for name, number in numbers.items()])
    orders = headers.filter(kind == "Sales Order").select(
        F.col("transaction_id").alias("order_id"), F.col("tranid").alias("so_number"), status.alias("order_status"))
    return (sums.join(orders, "order_id", "left")
            .select("order_id", "item_id", "so_number", "order_status", "ordered", "shipped", "invoiced"))


def store_validated(checked: DataFrame, clean_dir: str, quarantine_dir: str) -> DataFrame:
    """Write passing lines to the clean table and failing ones, with reason, to quarantine."""
    checked = checked.checkpoint()
    checked.filter(F.col("reason").isNull()).drop("reason").write.parquet(clean_dir)
    failing = checked.filter(F.col("reason").isNotNull())
    failing.write.parquet(quarantine_dir)
    return failing


def distinct_counts_approx(df: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per column: approximate distinct non-null values (HyperLogLog++) and the row count.

    Every row is turned into one (column, 64-bit hash of the value) pair per
    column, and one sketch per column is built by a grouped aggregate.  The
    sketches then live in separate fixed-size buffers instead of one very wide
    buffer holding all of them, which keeps the aggregate on its fast path.
    A 64-bit hash maps distinct values to distinct hashes except with
    negligible probability.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`"))).alias("h"))
        for c in df.columns])).alias("p")).select("p.*")
    return pairs.groupBy("column").agg(
        F.approx_count_distinct("h", relative_error).alias("approx_distinct"),
        F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- jobs


def run_transactions_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction headers as they stood at a past moment."""
    return transactions_as_of(Tables(spark, tables_dir).erp_transactions, AS_OF_MOMENT)


def run_erp_transactions_upsert(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Replay the stored header extract as quarterly batches into a current-state table."""
    root = target_dir or new_output_dir(spark, "erp_transactions_current")
    upsert(spark, root, period_batches(Tables(spark, tables_dir).erp_transactions))
    return merge_transactions(stored_transactions(spark, root))


def run_erp_lines_upsert(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge the line extract into a current table keyed by transaction and line."""
    root = target_dir or new_output_dir(spark, "erp_lines_current")
    extract = Tables(spark, tables_dir).erp_lines
    content = extract.agg(*extract_name(extract)).first()
    upsert(spark, root, [(f"extract-{content['rows']}-{content['sum']}", extract)])
    return merge_lines(stored_lines(spark, root))


def run_erp_lines_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check lines against their references; store clean and quarantined lines apart."""
    t = Tables(spark, tables_dir)
    root = out_dir or new_output_dir(spark, "erp_lines_validation")
    checked = validate_lines(t.erp_lines, t.erp_transactions, t.erp_items, t.erp_lists)
    failing = store_validated(checked, f"{root}/clean", f"{root}/quarantine")
    return failing.select(*erp.LINE_KEYS, "reason")


def run_erp_distinct_counts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct values per column of the transaction lines."""
    return distinct_counts_approx(Tables(spark, tables_dir).erp_lines)


def run_order_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units ordered, shipped and invoiced per sales order and item."""
    t = Tables(spark, tables_dir)
    return order_reconciliation(t.erp_transactions, t.erp_lines)
