"""Inventory aging: stock, cube and cost per item in the main warehouses, and days since it last shipped.

- ``stock_positions``     stock rows of sellable items outside in-transit locations.
- ``warehouse_summary``   per item: mean stock and cube in the two main
                          warehouses, least status, mean unit cost.
- ``last_fulfilment``     per item: latest shipped fulfilment before a cut-off
                          across the tracked warehouses.
- ``inventory_aging``     both sides in one full outer join, with days since
                          the last shipment; loaded into a typed table.

Every step is a single hash aggregate per item plus joins against the tiny
location and status lists, so the whole plan shuffles each input once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.operators.pivot import pivot_mean, pivot_unique
from ledgerlake.plans import erp
from ledgerlake.session import new_output_dir
from ledgerlake.sinks.csv import write_csv
from ledgerlake.sinks.tables import conform, create_table, load_table
from ledgerlake.sources.tables import Tables

# Statuses of items that are stocked and sold.
STOCKED_STATUSES = ("Tier 1 Seller", "Current", "Close Out")
# The two main warehouses summarised side by side.
MAIN_WAREHOUSES = {"CA-F": "ca", "IL-S": "il"}
# Warehouses whose shipments date an item's last fulfilment.
TRACKED_WAREHOUSES = ("CA-F", "IL-S", "CG-ER", "CG-CAN")
# Stock locations shown in the wide stock table, with their column names.
STOCK_LOCATION_COLUMNS = {
    "CA-F": "ca_f", "IL-S": "il_s", "CG-ER": "cg_er", "CG-CAN": "cg_can",
    "NJ-Overflow": "nj_overflow", "TX-Returns": "tx_returns", "Drop Ship": "drop_ship",
}
TRACKED_COLUMNS = {"CA-F": "ca_f", "IL-S": "il_s", "CG-ER": "cg_er", "CG-CAN": "cg_can"}
COST_LIST_ID = 102
SHIPPING_ACCOUNT_ID = 123
AS_OF = "2020-07-01"
# Days without a shipment after which stock counts as slow-moving.
SLOW_MOVER_DAYS = 90

# Declared schema of the published snapshot table.
AGING_TABLE_SCHEMA = ("Itemnumber string, Status string, CA_Inv double, IL_Inv double, "
                      "Inventory double, CA_Cub double, IL_Cub double, CubicFeet double, "
                      "Cost double, Itemname string, lastfulfill date, diff double")


def stocked_items(items: DataFrame, lists: DataFrame) -> DataFrame:
    """Active items with a sellable status: (item_id, item_name, status, unit_cube)."""
    return (items.filter(erp.is_active() & erp.sellable_status_id())
            .join(erp.statuses(lists), "status_id")
            .filter(F.col("status").isin(*STOCKED_STATUSES))
            .select("item_id", F.col("name").alias("item_name"), "status",
                    F.col("weight").alias("unit_cube")))


def unit_costs(prices: DataFrame) -> DataFrame:
    """Mean active cost-list price per item, ignoring missing and zero prices."""
    return (prices.filter((F.col("item_price_id") == COST_LIST_ID) & erp.is_active()
                          & F.col("item_unit_price").isNotNull() & (F.col("item_unit_price") != 0))
            .groupBy("item_id")
            .agg(F.avg(F.col("item_unit_price").cast("double")).alias("cost")))


def positions(items: DataFrame, stock: DataFrame, lists: DataFrame) -> DataFrame:
    """Positive stock rows of stocked items at known, non-transit locations (repeats kept)."""
    places = erp.locations(lists).filter(~F.col("location").contains("In Transit"))
    return (stock.filter(F.col("available_count") > 0)
            .join(places, "location_id")
            .join(stocked_items(items, lists), "item_id")
            .select("item_id", "item_name", "status", "location", "available_count", "unit_cube"))


def stock_positions(items: DataFrame, stock: DataFrame, prices: DataFrame, lists: DataFrame) -> DataFrame:
    return (positions(items, stock, lists)
            .join(unit_costs(prices), "item_id", "left"))


def warehouse_summary(items: DataFrame, stock: DataFrame, prices: DataFrame, lists: DataFrame,
                      weight_by_stock: bool = False) -> DataFrame:
    """Per item with a position: mean stock and cube in the main warehouses, with totals.

    Cube is the unit cube once per main warehouse holding the item, or with
    ``weight_by_stock`` the mean stock times the unit cube.  Items held only
    elsewhere stay, with zeros.
    """
    pos = positions(items, stock, lists)
    aggs = [F.min("status").alias("status"), F.max("unit_cube").alias("unit_cube")]
    for location, prefix in MAIN_WAREHOUSES.items():
        here = F.col("location") == location
        aggs += [F.avg(F.when(here, F.col("available_count"))).alias(f"{prefix}_mean"),
                 F.max(here).alias(f"{prefix}_held")]
    per_item = pos.groupBy("item_id", "item_name").agg(*aggs)
    cube = F.coalesce(F.col("unit_cube"), F.lit(0.0))
    cols = {}
    for prefix in MAIN_WAREHOUSES.values():
        inv = F.coalesce(F.col(f"{prefix}_mean"), F.lit(0.0))
        cols[f"{prefix}_inv"] = inv
        cols[f"{prefix}_cub"] = (inv * cube if weight_by_stock
                                 else F.when(F.col(f"{prefix}_held"), cube).otherwise(F.lit(0.0)))
    summary = per_item.select(
        "item_id", "item_name", "status",
        cols["ca_inv"].alias("ca_inv"), cols["il_inv"].alias("il_inv"),
        (cols["ca_inv"] + cols["il_inv"]).alias("inventory"),
        cols["ca_cub"].alias("ca_cub"), cols["il_cub"].alias("il_cub"),
        (cols["ca_cub"] + cols["il_cub"]).alias("cubic_feet"))
    return summary.join(unit_costs(prices), "item_id", "left")


def stock_by_location_wide(items: DataFrame, stock: DataFrame, lists: DataFrame) -> DataFrame:
    """Mean available stock per item in each non-transit location, one column per location."""
    return pivot_mean(positions(items, stock, lists), ["item_id"], "location",
                      "available_count", STOCK_LOCATION_COLUMNS)


def shipment_days(transactions: DataFrame, lines: DataFrame, items: DataFrame, lists: DataFrame,
                  as_of: str = AS_OF) -> DataFrame:
    """Latest shipped-fulfilment day before ``as_of`` per (item, location), for active items
    with a sellable status id.

    Returns (item_id, location, day), where location is the location name
    (NULL when unknown).  Lines are reduced to one row per (item, location)
    right after the header join; only those rows meet the item table, so an
    item with a large share of all lines does not skew that join.
    """
    headers = (erp.current_headers(transactions, ["entity_id", "transaction_type", "status", "trandate"])
               .filter((F.col("transaction_type") == "Item Fulfillment") & (F.col("status") == "Shipped")
                       & F.col("entity_id").isNotNull() & (F.col("trandate") < erp.ts(as_of)))
               .select("transaction_id", "trandate"))
    ship = lines.filter((F.col("item_count") < 0) & (F.col("account_id") == SHIPPING_ACCOUNT_ID)).select(
        "transaction_id", "item_id", "location_id")
    latest = (headers.join(ship, "transaction_id")
              .groupBy("item_id", "location_id").agg(F.max(F.to_date("trandate")).alias("day")))
    eligible = items.filter(erp.is_active() & erp.sellable_status_id()).select("item_id")
    return (latest.join(eligible, "item_id", "left_semi")
            .join(erp.locations(lists), "location_id", "left")
            .select("item_id", "location", "day"))


def last_fulfilment(transactions: DataFrame, lines: DataFrame, items: DataFrame, lists: DataFrame,
                    as_of: str = AS_OF) -> DataFrame:
    """Per item: latest shipment date at a tracked warehouse.

    An item is kept when it has such a date, or when it shipped from at least
    two distinct known locations (its date is then NULL).
    """
    shipped = shipment_days(transactions, lines, items, lists, as_of)
    per_item = shipped.groupBy("item_id").agg(
        F.max(F.when(F.col("location").isin(*TRACKED_WAREHOUSES), F.col("day"))).alias("last_date"),
        F.count_distinct("location").alias("n_locations"))
    kept = per_item.filter(F.col("last_date").isNotNull() | (F.col("n_locations") >= 2))
    names = items.select("item_id", F.col("name").alias("item_name"), "status_id").join(
        erp.statuses(lists), "status_id", "left")
    return kept.join(names, "item_id").select("item_id", "item_name", "status", "last_date")


def last_ship_by_location_wide(transactions: DataFrame, lines: DataFrame, items: DataFrame,
                               lists: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Latest shipment date per item and tracked warehouse, plus the latest of them.

    The dates arrive reduced to one per (item, warehouse); the pivot checks
    that every cell holds exactly one value.
    """
    latest = shipment_days(transactions, lines, items, lists, as_of).filter(
        F.col("location").isin(*TRACKED_WAREHOUSES))
    wide = pivot_unique(latest, ["item_id"], "location", "day", TRACKED_COLUMNS)
    return wide.withColumn("last_any", F.greatest(*[F.col(c) for c in TRACKED_COLUMNS.values()]))


def inventory_aging(summary: DataFrame, last: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Stock and last shipment side by side, keeping items found on either side."""
    s = summary.alias("s")
    f = last.alias("f")
    joined = s.join(f, F.col("s.item_id") == F.col("f.item_id"), "full")
    as_of_date = F.lit(as_of).cast("date")
    return joined.select(
        F.coalesce("s.item_name", "f.item_name").alias("Itemnumber"),
        F.coalesce("s.status", "f.status").alias("Status"),
        F.col("s.ca_inv").alias("CA_Inv"), F.col("s.il_inv").alias("IL_Inv"),
        F.col("s.inventory").alias("Inventory"),
        F.col("s.ca_cub").alias("CA_Cub"), F.col("s.il_cub").alias("IL_Cub"),
        F.col("s.cubic_feet").alias("CubicFeet"), F.col("s.cost").alias("Cost"),
        F.col("f.item_name").alias("Itemname"),
        F.col("f.last_date").alias("lastfulfill"),
        F.datediff(as_of_date, F.col("f.last_date")).cast("double").alias("diff"))


def inventory_value(summary: DataFrame) -> DataFrame:
    """Units held in the main warehouses times unit cost."""
    return summary.select("item_id", "inventory", "cost",
                          (F.col("inventory") * F.col("cost")).alias("value"))


def slow_moving_stock(summary: DataFrame, last: DataFrame, as_of: str = AS_OF,
                      min_days: int = SLOW_MOVER_DAYS) -> DataFrame:
    """Items holding stock in the main warehouses that have not shipped for ``min_days``.

    ``last`` has each item's latest shipment from any location.  An item that never
    shipped before ``as_of`` counts as slow (``days_since``
    NULL).  ``value`` is the tied-up stock value, units times unit cost.
    """
    days = F.datediff(F.lit(as_of).cast("date"), F.col("last_date"))
    return (summary.filter(F.col("inventory") > 0)
            .join(last.select("item_id", "last_date"), "item_id", "left")
            .withColumn("days_since", days)
            .filter(F.col("days_since").isNull() | (F.col("days_since") >= min_days))
            .select("item_id", "item_name", "status", "inventory", "cost",
                    (F.col("inventory") * F.col("cost")).alias("value"), "last_date", "days_since"))


# ---------------------------------------------------------------- jobs


def _summary(t: Tables, weight_by_stock: bool = False) -> DataFrame:
    return warehouse_summary(t.erp_items, t.erp_item_stock, t.erp_item_prices, t.erp_lists,
                             weight_by_stock)


def _last(t: Tables, as_of: str = AS_OF) -> DataFrame:
    return last_fulfilment(t.erp_transactions, t.erp_lines, t.erp_items, t.erp_lists, as_of)


def run_stock_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock positions of sellable items outside in-transit locations."""
    t = Tables(spark, tables_dir)
    return stock_positions(t.erp_items, t.erp_item_stock, t.erp_item_prices, t.erp_lists)


def run_warehouse_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: mean stock and cube in the main warehouses, least status, mean cost."""
    return _summary(Tables(spark, tables_dir))


def run_warehouse_summary_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse summary with cube weighted by stock."""
    return _summary(Tables(spark, tables_dir), weight_by_stock=True).select(
        "item_id", "ca_inv", "il_inv", "ca_cub", "il_cub", "cubic_feet")


def run_stock_by_location_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean available stock per item, one column per non-transit location."""
    t = Tables(spark, tables_dir)
    return stock_by_location_wide(t.erp_items, t.erp_item_stock, t.erp_lists)


def run_last_fulfilment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item, the latest shipped fulfilment date before the cut-off."""
    return _last(Tables(spark, tables_dir))


def run_last_ship_by_location_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest shipment date per item and tracked warehouse."""
    t = Tables(spark, tables_dir)
    return last_ship_by_location_wide(t.erp_transactions, t.erp_lines, t.erp_items, t.erp_lists)


def run_inventory_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value of stock held in the main warehouses per item."""
    return inventory_value(_summary(Tables(spark, tables_dir)))


def run_inventory_aging(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        table: str = "inventory.inventory_aging", as_of: str = AS_OF) -> DataFrame:
    """Build the snapshot, append it to the typed table (created if absent) and export it as CSV.

    The snapshot is checkpointed once to the shared checkpoint folder, so the
    table load and the CSV export read the same materialised rows.
    """
    t = Tables(spark, tables_dir)
    root = out_dir or new_output_dir(spark, "inventory_aging")
    schema = StructType.fromDDL(AGING_TABLE_SCHEMA)
    snapshot = conform(inventory_aging(_summary(t), _last(t, as_of), as_of), schema).checkpoint()
    create_table(spark, table, schema, f"{root}/table")
    load_table(snapshot, table)
    write_csv(snapshot, f"{root}/csv")
    return snapshot


def run_slow_moving_stock(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Stocked items without a shipment for 90 days before the cut-off."""
    t = Tables(spark, tables_dir)
    shipped = shipment_days(t.erp_transactions, t.erp_lines, t.erp_items, t.erp_lists, as_of)
    return slow_moving_stock(_summary(t), shipped.groupBy("item_id").agg(F.max("day").alias("last_date")), as_of)

