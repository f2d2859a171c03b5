"""Discount accounting: how far below its channel's list price each account was invoiced.

Pipeline (each step a DataFrame function):

1. ``reported_lines``   invoice lines of accounts with a price list, in a period,
                        from the current transaction headers, each line once.
2. ``price_lines``      the account's sales channel and the item's list price on it.
3. ``classify_lines``   discount = list price * quantity - revenue, booked as
                        close-out (item being cleared) or promotion.
4. ``discount_report``  promotion and close-out totals per account name.

``discount_history`` applies the same rules per calendar day (half-open days, so
each line lands in exactly one report) and ``monthly_discount_by_channel`` per
channel and month.  Money stays decimal end to end, so totals do not depend on
partitioning or summation order.

The stored reports take a shorter road to the same totals: ``line_totals``
reduces the invoice lines to one row per (day or month, entity, item) right
after the header join, and only those rows meet the account, item and price
tables (``classify_totals``).  The discount is linear in quantity and revenue,
so the group sums give exactly the per-line totals, and a hot item or account
no longer skews the joins.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.joins import broadcast_if_small
from ledgerlake.plans import erp
from ledgerlake.session import new_output_dir
from ledgerlake.sinks.reports import read_report, write_report, write_reports
from ledgerlake.sources.tables import Tables

# Invoice statuses that count as invoiced.
INVOICE_STATUSES = ("Open", "Paid In Full")
# Item statuses whose discounts are close-outs (the item is being cleared).
CLOSEOUT_STATUSES = ("Close Out", "Discontinued", "Non-Replenishable (via DI)")
# Channels that book close-out discounts as promotion.
CLOSEOUT_AS_PROMOTION_CHANNELS = (
    "Retail (Driftwood Trade)",
    "Retail (Driftwood Drop Ship)",
    "Retail (Driftwood Import)",
    "Dot Com (Everstore)",
)
# item_price_id range of the sales-channel price lists.
CHANNEL_LIST_IDS = (2, 13)

MONEY = "decimal(38,2)"
REPORT_SCHEMA = f"account string, event_promotion {MONEY}, close_out_discount {MONEY}"

# The period of the stored monthly report, both ends included.
REPORT_START = "2020-06-01 00:00:00"
REPORT_END = "2020-07-01 00:00:00"
DAILY_RUN_DATE = "2020-05-12"
REPORT_DAY = "2020-06-01"
# Moment whose knowledge of the headers the restatement audit compares with today's.
RESTATEMENT_MOMENT = "2020-07-01 00:00:00"


def reported_lines(transactions: DataFrame, lines: DataFrame, entities: DataFrame,
                   items: DataFrame, lists: DataFrame, start: str | None = None,
                   end: str | None = None, end_inclusive: bool = True) -> DataFrame:
    """Invoice lines of accounts with a price list, in ``[start, end]`` (or ``[start, end)``).

    Open or paid-in-full invoices only, judged on the current header; lines
    with an amount and a known item and location.  ``qty = abs(item_count)``,
    ``revenue = -amount``.  Carries the price level, item status and trandate
    for the later steps.  ``start``/``end`` of None leave that side open.
    """
    hl = invoiced_lines(transactions, lines, lists, start, end, end_inclusive)
    return (hl.join(accounts(entities), "entity_id")
            .join(item_columns(items), "item_id")
            .select(*erp.LINE_KEYS, "entity_id", "account", "item_id", "item_name",
                    F.abs("item_count").alias("qty"), (-F.col("amount")).alias("revenue"),
                    "price_level", "status_id", "isinactive", "trandate"))


def invoiced_lines(transactions: DataFrame, lines: DataFrame, lists: DataFrame, start: str | None,
                   end: str | None, end_inclusive: bool = True) -> DataFrame:
    """Lines with an amount at a known location, of current open or paid invoices in the period."""
    headers = erp.current_headers(transactions, ["entity_id", "transaction_type", "status", "trandate"])
    keep = (F.col("transaction_type") == "Invoice") & F.col("status").isin(*INVOICE_STATUSES)
    if start is not None:
        keep = keep & (F.col("trandate") >= erp.ts(start))
    if end is not None:
        keep = keep & ((F.col("trandate") <= erp.ts(end)) if end_inclusive
                       else (F.col("trandate") < erp.ts(end)))
    headers = headers.filter(keep).select("transaction_id", "entity_id", "trandate")
    line_cols = lines.filter(F.col("amount").isNotNull()).select(
        *erp.LINE_KEYS, "item_id", "location_id", "item_count", "amount")
    known_locations = erp.locations(lists).select("location_id")
    return erp.header_lines(headers, line_cols).join(known_locations, "location_id", "left_semi")


def accounts(entities: DataFrame) -> DataFrame:
    """Accounts with a price list: (entity_id, account name, price_level)."""
    return entities.filter(F.col("price_level").isNotNull()).select(
        "entity_id", F.col("name").alias("account"), "price_level")


def item_columns(items: DataFrame) -> DataFrame:
    return items.select("item_id", F.col("name").alias("item_name"), "status_id", "isinactive")


def channel_names(prices: DataFrame) -> DataFrame:
    """Names of the sales-channel price lists (a handful of rows)."""
    lo, hi = CHANNEL_LIST_IDS
    return broadcast_if_small(prices.filter(F.col("item_price_id").between(lo, hi))
                              .select(F.col("name").alias("channel")).distinct())


def channel_list_prices(prices: DataFrame) -> DataFrame:
    """Lowest active unit price per (item, channel list)."""
    lo, hi = CHANNEL_LIST_IDS
    return (prices.filter(F.col("item_price_id").between(lo, hi) & erp.is_active()
                          & F.col("item_unit_price").isNotNull())
            .groupBy("item_id", F.col("name").alias("channel"))
            .agg(F.min("item_unit_price").alias("list_price")))


def price_lines(reported: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``channel`` (the account's price level when it names a channel list) and ``list_price``."""
    channels = channel_names(prices)
    with_channel = reported.join(channels, reported["price_level"] == channels["channel"], "left")
    return with_channel.join(channel_list_prices(prices), ["item_id", "channel"], "left")


def classify_lines(priced: DataFrame, lists: DataFrame) -> DataFrame:
    """Split each line's discount into promotion and close-out.

    ``status`` is the item's status name when the item is active.  Lines
    without a channel get zeros; lines with a channel but no list price or
    quantity get NULLs (they drop out of totals) and are flagged ``unpriced``
    when the price is missing.
    """
    with_status = priced.join(erp.statuses(lists), "status_id", "left").withColumn(
        "status", F.when(erp.is_active(), F.col("status")))
    discount = (F.col("list_price") * F.col("qty").cast("decimal(20,2)")
                - F.col("revenue")).cast(MONEY)
    closeout = (F.col("status").isin(*CLOSEOUT_STATUSES)
                & ~F.col("channel").isin(*CLOSEOUT_AS_PROMOTION_CHANNELS))
    zero = F.lit(0).cast(MONEY)
    null = F.lit(None).cast(MONEY)
    no_channel = F.col("channel").isNull()
    unknown = F.col("list_price").isNull() | F.col("qty").isNull()
    promotion = (F.when(no_channel, zero).when(unknown, null)
                 .when(closeout, zero).otherwise(discount))
    close_out = (F.when(no_channel, zero).when(unknown, null)
                 .when(closeout, discount).otherwise(zero))
    return with_status.select(
        "*", promotion.alias("promotion"), close_out.alias("close_out"),
        (~no_channel & F.col("list_price").isNull()).alias("unpriced"))


def counted(classified: DataFrame) -> DataFrame:
    """Lines that reach the totals: no channel (zeros), or priced with a quantity."""
    return classified.filter(F.col("channel").isNull() | F.col("promotion").isNotNull())


def discount_totals(classified: DataFrame, keys: list) -> DataFrame:
    return counted(classified).groupBy(*keys).agg(
        F.sum("promotion").cast(MONEY).alias("event_promotion"),
        F.sum("close_out").cast(MONEY).alias("close_out_discount"))


def line_totals(hl: DataFrame, grain: Column | None) -> DataFrame:
    """Invoice lines reduced to one row per (grain, entity, item) before any dimension join.

    Keeps what the discount rules need: all lines, lines with a quantity, and
    the sums of quantity (as decimal) and revenue over lines with a quantity.
    A hot item or account collapses here to one row per grain value, so the
    joins that follow are no longer skewed.
    """
    known_qty = F.col("item_count").isNotNull()
    keys = ([grain.alias("grain")] if grain is not None else [F.lit(None).cast("date").alias("grain")])
    return hl.groupBy(*keys, "entity_id", "item_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("item_count").alias("n_qty"),
        F.sum(F.abs("item_count").cast("decimal(20,2)")).alias("qty"),
        F.sum(F.when(known_qty, -F.col("amount"))).alias("revenue"))


def classify_totals(totals: DataFrame, entities: DataFrame, items: DataFrame, prices: DataFrame,
                    lists: DataFrame) -> DataFrame:
    """Promotion, close-out and counted lines per (grain, entity, item) group, by the line rules.

    Without a channel every line counts with zeros; with a channel, lines
    need a list price and a quantity, and the discount of the group is
    ``list_price * sum(qty) - sum(revenue)`` over those lines (exact in decimals).
    """
    joined = (totals.join(accounts(entities), "entity_id")
              .join(item_columns(items), "item_id"))
    priced = price_lines(joined, prices)
    with_status = priced.join(erp.statuses(lists), "status_id", "left").withColumn(
        "status", F.when(erp.is_active(), F.col("status")))
    discount = (F.col("list_price") * F.col("qty") - F.col("revenue")).cast(MONEY)
    closeout = (F.col("status").isin(*CLOSEOUT_STATUSES)
                & ~F.col("channel").isin(*CLOSEOUT_AS_PROMOTION_CHANNELS))
    zero = F.lit(0).cast(MONEY)
    no_channel = F.col("channel").isNull()
    counted_lines = (F.when(no_channel, F.col("n_lines"))
                     .when(F.col("list_price").isNull(), F.lit(0))
                     .otherwise(F.col("n_qty")))
    return with_status.select(
        "grain", "account", "channel",
        F.when(no_channel, zero).when(closeout, zero).otherwise(discount).alias("promotion"),
        F.when(no_channel, zero).when(closeout, discount).otherwise(zero).alias("close_out"),
        counted_lines.alias("lines")).filter(F.col("lines") > 0)


def totals_from(t: Tables, grain: Column | None, start: str | None, end: str | None,
                end_inclusive: bool = True, transactions: DataFrame | None = None) -> DataFrame:
    """Classified discount groups from the stored tables (headers from ``transactions`` if given)."""
    headers = t.erp_transactions if transactions is None else transactions
    hl = invoiced_lines(headers, t.erp_lines, t.erp_lists, start, end, end_inclusive)
    return classify_totals(line_totals(hl, grain), t.erp_entities, t.erp_items, t.erp_item_prices,
                           t.erp_lists)


def daily_totals(t: Tables, transactions: DataFrame | None = None) -> DataFrame:
    """Daily report rows (report_date, account, event_promotion, close_out_discount)."""
    groups = totals_from(t, F.to_date("trandate"), None, None, transactions=transactions)
    return sum_totals(groups, ["grain", "account"]).withColumnRenamed("grain", "report_date")


def report_restatements(t: Tables, moment: str) -> DataFrame:
    """Daily report rows that differ between headers known at ``moment`` and current headers.

    Headers are taken as they stood at ``moment`` (latest version modified
    then or before) and as they stand now; lines are the current extract.  A
    row missing on one side has NULL amounts there.
    """
    known = t.erp_transactions.filter(F.col("last_modified") <= erp.ts(moment))
    then = daily_totals(t, known).alias("a")
    now = daily_totals(t).alias("b")
    joined = then.join(now, ["report_date", "account"], "full")
    changed = ~(F.col("a.event_promotion").eqNullSafe(F.col("b.event_promotion"))
                & F.col("a.close_out_discount").eqNullSafe(F.col("b.close_out_discount")))
    return joined.filter(changed).select(
        "report_date", "account",
        F.col("a.event_promotion").alias("promotion_then"), F.col("b.event_promotion").alias("promotion_now"),
        F.col("a.close_out_discount").alias("close_out_then"),
        F.col("b.close_out_discount").alias("close_out_now"))


def sum_totals(groups: DataFrame, keys: list, with_lines: bool = False) -> DataFrame:
    aggs = [F.sum("promotion").cast(MONEY).alias("event_promotion"),
            F.sum("close_out").cast(MONEY).alias("close_out_discount")]
    if with_lines:
        aggs.append(F.sum("lines").cast("bigint").alias("lines"))
    return groups.groupBy(*keys).agg(*aggs)


def discount_report(classified: DataFrame) -> DataFrame:
    """Promotion and close-out totals per account name (equal names merge)."""
    return discount_totals(classified, ["account"])


def discount_history(classified: DataFrame) -> DataFrame:
    """Daily reports: totals per (report_date, account)."""
    return discount_totals(classified.withColumn("report_date", F.to_date("trandate")),
                           ["report_date", "account"])


def monthly_discount_by_channel(classified: DataFrame) -> DataFrame:
    month = F.trunc(F.to_date("trandate"), "month").alias("month")
    return counted(classified).groupBy(month, "channel").agg(
        F.sum("promotion").cast(MONEY).alias("event_promotion"),
        F.sum("close_out").cast(MONEY).alias("close_out_discount"),
        F.count(F.lit(1)).alias("lines"))


def unpriced_items_by_channel(classified: DataFrame) -> DataFrame:
    return (classified.filter("unpriced")
            .groupBy("channel", "item_id", "item_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("qty").alias("units")))


def status_frequencies(classified: DataFrame) -> DataFrame:
    return (classified.filter(F.col("status").isNotNull())
            .groupBy("status").agg(F.count(F.lit(1)).alias("lines")))


def item_name_collisions(items: DataFrame) -> DataFrame:
    """Item names (exact text) held by two or more item ids."""
    return (items.groupBy("name")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
            .withColumn("n", F.size("item_ids").cast("bigint"))
            .filter(F.col("n") >= 2))


# ---------------------------------------------------------------- jobs


def classified_lines_from(t: Tables, start: str | None = REPORT_START,
                          end: str | None = REPORT_END, end_inclusive: bool = True) -> DataFrame:
    reported = reported_lines(t.erp_transactions, t.erp_lines, t.erp_entities, t.erp_items,
                              t.erp_lists, start, end, end_inclusive)
    return classify_lines(price_lines(reported, t.erp_item_prices), t.erp_lists)


def run_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines of the reported accounts in the report period, before pricing."""
    t = Tables(spark, tables_dir)
    return reported_lines(t.erp_transactions, t.erp_lines, t.erp_entities, t.erp_items,
                          t.erp_lists, REPORT_START, REPORT_END).select(
        *erp.LINE_KEYS, "entity_id", "account", "item_id", "item_name", "qty", "revenue")


def run_priced_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported invoice lines with the account's channel and the item's list price."""
    t = Tables(spark, tables_dir)
    reported = reported_lines(t.erp_transactions, t.erp_lines, t.erp_entities, t.erp_items,
                              t.erp_lists, REPORT_START, REPORT_END)
    return price_lines(reported, t.erp_item_prices).select(
        *erp.LINE_KEYS, "account", "item_id", "qty", "revenue", "channel", "list_price")


def run_classified_discount_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reported line's discount split into promotion and close-out."""
    return classified_lines_from(Tables(spark, tables_dir)).select(
        *erp.LINE_KEYS, "account", "channel", "status", "promotion", "close_out", "unpriced")


def run_unpriced_items_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported lines left out of the totals for lack of a list price, per channel and item."""
    return unpriced_items_by_channel(classified_lines_from(Tables(spark, tables_dir)))


def run_invoice_status_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported invoice lines per item status."""
    return status_frequencies(classified_lines_from(Tables(spark, tables_dir)))


def run_discount_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        day: str = REPORT_DAY, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """Compute the report of ``start`` to ``end`` (both included), store it under ``report_date=day`` and return it."""
    report = sum_totals(totals_from(Tables(spark, tables_dir), None, start, end), ["account"])
    root = out_dir or new_output_dir(spark, "discount_report")
    write_report(report, root, day)
    return read_report(spark, root, day, REPORT_SCHEMA)


def run_daily_discount_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              run_date: str = DAILY_RUN_DATE) -> DataFrame:
    """The report of the day before ``run_date``, midnight to midnight, stored under that day."""
    day = (date.fromisoformat(run_date) - timedelta(days=1)).isoformat()
    return run_discount_report(spark, tables_dir, out_dir, day, f"{day} 00:00:00", f"{run_date} 00:00:00")


def run_discount_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily reports for every day of the data, each stored as its own dated report.

    The totals are checkpointed once to the shared checkpoint folder; the
    reports are written from that copy and the same rows are returned.
    """
    history = daily_totals(Tables(spark, tables_dir)).checkpoint()
    write_reports(history, out_dir or new_output_dir(spark, "discount_history"))
    return history


def run_stored_report_lookup(spark: SparkSession, tables_dir: str, day: str = "2020-06-15",
                             out_dir: str | None = None) -> DataFrame:
    """Find one business date's stored report and read it back.

    Without ``out_dir``, the folder of stored reports, the daily reports are made first.
    """
    root = out_dir or new_output_dir(spark, "discount_history")
    if out_dir is None:
        run_discount_history(spark, tables_dir, root)
    return read_report(spark, root, day, REPORT_SCHEMA)


def run_monthly_discount_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Promotion and close-out discount per channel and month over all history."""
    month = F.trunc(F.to_date("trandate"), "month")
    totals = totals_from(Tables(spark, tables_dir), month, None, None)
    return (sum_totals(totals, ["grain", "channel"], with_lines=True)
            .withColumnRenamed("grain", "month"))


def run_item_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item names shared by several item ids."""
    return item_name_collisions(Tables(spark, tables_dir).erp_items)


def run_discount_restatements(spark: SparkSession, tables_dir: str, moment: str = RESTATEMENT_MOMENT) -> DataFrame:
    """Daily report rows that changed between headers known at a moment and now."""
    return report_restatements(Tables(spark, tables_dir), moment)

