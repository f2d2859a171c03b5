"""Stock against orders: what can ship now, which shipment served which order line, how long stock lasts.

- ``open_order_allocation``  stock handed to open order lines, oldest order first.
- ``order_line_fulfilment``  shipped units matched to order lines, first in, first out.
- ``days_of_cover``          stock against the present and the busiest sales pace.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators.running import total_before
from ledgerlake.plans import erp, kits
from ledgerlake.sources.tables import Tables

OPEN_STATUS = "Pending Fulfillment"
SALES_START = "2020-01-01"
SALES_END = "2020-12-01"
PACE_DAYS = 28


def stock_by_location(stock: DataFrame, lists: DataFrame) -> DataFrame:
    """Mean positive count of each item at each known location that isn't in transit: (item_id, location_id, stock)."""
    places = erp.locations(lists).filter(~F.col("location").contains("In Transit")).select("location_id")
    return (stock.filter(F.col("available_count") > 0).join(places, "location_id", "left_semi")
            .groupBy("item_id", "location_id").agg(F.avg("available_count").alias("stock")))


def outbound_lines(lines: DataFrame) -> DataFrame:
    """Lines that take units out, each with its ``units`` and account."""
    return lines.filter(F.col("item_count") < 0).select(*erp.LINE_KEYS, "item_id", "location_id", "account_id", (-F.col("item_count")).alias("units"))


def open_order_allocation(transactions: DataFrame, lines: DataFrame, items: DataFrame, stock: DataFrame, lists: DataFrame) -> DataFrame:
    """Per open order line of an inventory item: units ordered, allocated from stock, and short.

    Lines of an item at a location are served by order date, then transaction and line id; a
    line may be served in part.  Lines without a location, or at one that holds no stock, get
    nothing.  The stock left for a line follows from the units ordered before it, so a very
    popular item is allocated by many tasks.
    """
    headers = (erp.current_headers(transactions, ["transaction_type", "status", "trandate"])
               .filter((F.col("transaction_type") == "Sales Order") & (F.col("status") == OPEN_STATUS)).select("transaction_id", "trandate"))
    stocked = items.filter(F.col("type_name") == kits.INVENTORY_TYPE).select("item_id")
    ordered = (erp.header_lines(headers, outbound_lines(lines)).join(stocked, "item_id", "left_semi")
               .select(*erp.LINE_KEYS, "item_id", "location_id", "trandate", F.col("units").alias("ordered")))
    queue = total_before(ordered, ["item_id", "location_id"], ["trandate", *erp.LINE_KEYS], "ordered")
    left = F.greatest(F.coalesce("stock", F.lit(0.0)) - F.col("before"), F.lit(0.0))
    return (queue.join(stock_by_location(stock, lists), ["item_id", "location_id"], "left")
            .withColumn("allocated", F.least("ordered", left))
            .select(*erp.LINE_KEYS, "item_id", "location_id", "ordered", "allocated", (F.col("ordered") - F.col("allocated")).alias("short")))


def order_line_fulfilment(transactions: DataFrame, lines: DataFrame) -> DataFrame:
    """Shipped units matched to the order lines they serve; what stays open has null shipment columns.

    Units of an item ordered and units shipped for that order are laid out in sequence: order
    lines by their number, shipments by date, transaction and line.  An order line and a
    shipment share the units where their stretches overlap.  Stretches are measured within an
    order and item, which is never more than one document's lines and its shipments.
    """
    headers = erp.current_headers(transactions, ["transaction_type", "status", "trandate", "created_from"])
    out = outbound_lines(lines)
    orders = headers.filter(F.col("transaction_type") == "Sales Order").select("transaction_id", "trandate")
    ordered = erp.header_lines(orders, out).select(F.col("transaction_id").alias("order_id"), F.col("transaction_line_id").alias("order_line_id"), "item_id",
                                                   F.to_date("trandate").alias("order_date"), "units")
    shipments = headers.filter((F.col("transaction_type") == "Item Fulfillment") & (F.col("status") == "Shipped") & F.col("created_from").isNotNull())
    shipped = (erp.header_lines(shipments.select("transaction_id", "trandate", "created_from"), out.filter(F.col("account_id") == kits.SHIPPING_ACCOUNT_ID))
               .select(F.col("created_from").alias("order_id"), "item_id", F.col("transaction_id").alias("shipment_id"), F.col("transaction_line_id").alias("shipment_line_id"),
                       "trandate", F.col("units").alias("shipped")))

    group = Window.partitionBy("order_id", "item_id")
    order_ends = F.sum("units").over(group.orderBy("order_line_id"))
    ship_ends = F.sum("shipped").over(group.orderBy("trandate", "shipment_id", "shipment_line_id"))
    wanted = ordered.withColumn("order_end", order_ends).withColumn("order_start", F.col("order_end") - F.col("units"))
    sent = shipped.withColumn("ship_end", ship_ends).withColumn("ship_start", F.col("ship_end") - F.col("shipped"))
    shared = F.least("order_end", "ship_end") - F.greatest("order_start", "ship_start")
    served = (wanted.join(sent, ["order_id", "item_id"]).withColumn("units", shared).filter(F.col("units") > 0)
              .withColumn("ship_date", F.to_date("trandate"))
              .select("order_id", "order_line_id", "item_id", "shipment_id", "shipment_line_id", "ship_date",
                      F.datediff("ship_date", "order_date").alias("lead_days"), "units"))
    totals = shipped.groupBy("order_id", "item_id").agg(F.sum("shipped").alias("sent"))
    still_open = (wanted.join(totals, ["order_id", "item_id"], "left")
                  .withColumn("units", F.col("order_end") - F.greatest("order_start", F.coalesce("sent", F.lit(0.0)))).filter(F.col("units") > 0)
                  .select("order_id", "order_line_id", "item_id", F.lit(None).cast("bigint").alias("shipment_id"), F.lit(None).cast("int").alias("shipment_line_id"),
                          F.lit(None).cast("date").alias("ship_date"), F.lit(None).cast("int").alias("lead_days"), "units"))
    return served.unionByName(still_open)


def days_of_cover(shipped: DataFrame, items: DataFrame, stock: DataFrame, lists: DataFrame,
                  start: str = SALES_START, end: str = SALES_END, days: int = PACE_DAYS) -> DataFrame:
    """Per active, current item: stock, daily sales of the last ``days``, the busiest such stretch, and how long stock lasts.

    ``shipped`` has ``item_id``, ``day`` and ``units`` of the days from ``start`` until before
    ``end``; days without a line count as none sold.  The busiest stretch ends on a day with
    sales, or is the first one of the period.  Items with neither sales nor stock are left out.
    """
    first = dt.date.fromisoformat(start)
    recent = F.lit(dt.date.fromisoformat(end) - dt.timedelta(days))
    opening = F.lit(first + dt.timedelta(days - 1))
    daily = shipped.groupBy("item_id", "day").agg(F.sum("units").alias("units"))
    stretch = Window.partitionBy("item_id").orderBy(F.datediff("day", F.lit(first))).rangeBetween(1 - days, 0)
    now = F.when(F.col("day") >= recent, F.col("units"))
    pace = (daily.withColumn("stretch", F.sum("units").over(stretch)).groupBy("item_id")
            .agg(F.coalesce(F.sum(now), F.lit(0.0)).alias("sum"), F.coalesce(F.sum(now * now), F.lit(0.0)).alias("squares"),
                 F.greatest(F.max("stretch"), F.sum(F.when(F.col("day") <= opening, F.col("units")))).alias("peak")))
    current = items.filter(erp.is_active() & F.col("status_id").isNotNull() & F.col("replaced_for_old_item").isNull()).select("item_id")
    held = stock_by_location(stock, lists).groupBy("item_id").agg(F.sum("stock").alias("stock"))
    figures = {c: F.coalesce(c, F.lit(0.0)) for c in ("stock", "sum", "squares", "peak")}
    spread = F.greatest(days * F.col("squares") - F.col("sum") * F.col("sum"), F.lit(0.0)) / (days * (days - 1))
    return (pace.join(held, "item_id", "full").join(current, "item_id", "left_semi").withColumns(figures)
            .select("item_id", "stock", (F.col("sum") / days).alias("daily_mean"), F.sqrt(spread).alias("daily_sd"), (F.col("peak") / days).alias("peak_mean"))
            .withColumns({"cover_days": F.try_divide("stock", "daily_mean"), "peak_cover_days": F.try_divide("stock", "peak_mean")}))


# ---------------------------------------------------------------- jobs


def run_open_order_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Available stock allocated to open sales-order lines, oldest order first."""
    t = Tables(spark, tables_dir)
    return open_order_allocation(t.erp_transactions, t.erp_lines, t.erp_items, t.erp_item_stock, t.erp_lists)


def run_order_line_fulfilment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipped units per order line, with lead times, and the units still open."""
    t = Tables(spark, tables_dir)
    return order_line_fulfilment(t.erp_transactions, t.erp_lines)


def run_days_of_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each item's stock lasts at its present and its busiest sales pace."""
    t = Tables(spark, tables_dir)
    shipped = kits.shipped_item_lines(t.erp_transactions, t.erp_lines, t.erp_items, t.erp_lists)
    return days_of_cover(shipped, t.erp_items, t.erp_item_stock, t.erp_lists)
