"""What accounts earn, and the money and time tied up in stock.

- ``account_profit``  per account and month: revenue less refunds and the cost of the goods.
- ``stock_age``       the units in stock by the day they were received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.plans import erp, inventory
from ledgerlake.plans.fulfilment import stock_by_location
from ledgerlake.sources.tables import Tables

STOCK_AS_OF = "2021-01-01"


def account_profit(transactions: DataFrame, lines: DataFrame, entities: DataFrame, prices: DataFrame) -> DataFrame:
    """Per account and calendar month: revenue, refunds, cost of the goods kept by the customer, and profit.

    Sales are the outbound lines of open or paid invoices and of cash sales; refunds the
    returned lines of refunded authorizations.  Lines without an amount or a known account
    are left out.  ``uncosted`` is the revenue, less refunds, of items without a known unit
    cost; they add nothing to ``cost``.  Lines are summed per account, month and item before
    they meet costs and names, so a popular item or a large account is no hot key there.
    """
    kind, status = F.col("transaction_type"), F.col("status")
    sale = ((kind == "Invoice") & status.isin("Open", "Paid In Full")) | (kind == "Cash Sale")
    refund = (kind == "Return Authorization") & (status == "Refunded")
    headers = (erp.current_headers(transactions, ["entity_id", "transaction_type", "status", "trandate"])
               .filter(F.col("entity_id").isNotNull() & (sale | refund))
               .select("transaction_id", "entity_id", F.to_date(F.date_trunc("month", "trandate")).alias("month"), F.coalesce(refund, F.lit(False)).alias("refund")))
    moved = lines.filter(F.col("amount").isNotNull() & (F.col("item_count") != 0)).select(*erp.LINE_KEYS, "item_id", "item_count", "amount")
    counted = erp.header_lines(headers, moved).filter(F.when(F.col("refund"), F.col("item_count") > 0).otherwise(F.col("item_count") < 0))
    per_item = counted.groupBy("entity_id", "month", "item_id").agg(
        F.sum(F.when(~F.col("refund"), -F.col("amount")).otherwise(0)).alias("revenue"),
        F.sum(F.when(F.col("refund"), F.col("amount")).otherwise(0)).alias("refunds"),
        F.sum(-F.col("item_count")).alias("units"))
    costed = per_item.join(inventory.unit_costs(prices), "item_id", "left")
    unknown = F.when(F.col("cost").isNull(), F.col("revenue") - F.col("refunds")).otherwise(0)
    sums = costed.groupBy("entity_id", "month").agg(
        *[F.sum(c).cast("decimal(38,2)").alias(c) for c in ("revenue", "refunds")],
        F.coalesce(F.sum(F.col("cost") * F.col("units")), F.lit(0.0)).alias("cost"), F.sum(unknown).cast("decimal(38,2)").alias("uncosted"))
    return (sums.join(entities.select("entity_id", F.col("name").alias("account")), "entity_id")
            .select("entity_id", "month", "account", "revenue", "refunds", "cost",
                    ((F.col("revenue") - F.col("refunds")).cast("double") - F.col("cost")).alias("profit"), "uncosted"))


def stock_age(transactions: DataFrame, lines: DataFrame, items: DataFrame, stock: DataFrame, prices: DataFrame, lists: DataFrame,
              as_of: str = STOCK_AS_OF) -> DataFrame:
    """The stock of sellable items at each location by day of receipt, the oldest units having left first.

    What is in stock are the units received last.  Receipts are summed per day first, so the
    running total from the latest day back covers at most one row per day.  Stock beyond all
    receipts before ``as_of`` has a null day.
    """
    headers = (erp.current_headers(transactions, ["transaction_type", "trandate"])
               .filter((F.col("transaction_type") == "Item Receipt") & (F.col("trandate") < erp.ts(as_of))).select("transaction_id", "trandate"))
    inbound = lines.filter((F.col("item_count") > 0) & (F.col("account_id") == inventory.SHIPPING_ACCOUNT_ID)).select(
        *erp.LINE_KEYS, "item_id", "location_id", "item_count")
    place = ["item_id", "location_id"]
    daily = erp.header_lines(headers, inbound).groupBy(*place, F.to_date("trandate").alias("received")).agg(F.sum("item_count").alias("came"))
    held = stock_by_location(stock, lists).join(inventory.stocked_items(items, lists).select("item_id"), "item_id", "left_semi")

    latest_first = Window.partitionBy(*place).orderBy(F.desc("received")).rowsBetween(Window.unboundedPreceding, -1)
    later = daily.withColumn("later", F.coalesce(F.sum("came").over(latest_first), F.lit(0.0)))
    dated = held.join(later, place).withColumn("units", F.least("came", F.col("stock") - F.col("later")))
    total = daily.groupBy(*place).agg(F.sum("came").alias("came"))
    undated = (held.join(total, place, "left").withColumn("units", F.col("stock") - F.coalesce("came", F.lit(0.0)))
               .withColumn("received", F.lit(None).cast("date")))
    rows = dated.select(*place, "received", "units").unionByName(undated.select(*place, "received", "units")).filter(F.col("units") > 0)
    return (rows.join(inventory.unit_costs(prices), "item_id", "left")
            .select(*place, "received", F.datediff(F.lit(as_of).cast("date"), "received").alias("age_days"), "units",
                    (F.col("units") * F.col("cost")).alias("value")))


# ---------------------------------------------------------------- jobs


def run_account_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue, refunds, cost of goods and profit of each customer account."""
    t = Tables(spark, tables_dir)
    return account_profit(t.erp_transactions, t.erp_lines, t.erp_entities, t.erp_item_prices)


def run_stock_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units in stock by day of receipt, with their age and the money tied up in them."""
    t = Tables(spark, tables_dir)
    return stock_age(t.erp_transactions, t.erp_lines, t.erp_items, t.erp_item_stock, t.erp_item_prices, t.erp_lists)
