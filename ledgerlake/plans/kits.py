"""Kit detection: which sales orders bought the loose components of a kit.

A kit (``Kit/Package`` item) lists its members in a one-level bill of materials
(the ``members`` array of the item master).  Pipelines:

- ``kit_bom``               one row per member entry, with the kit's total units.
- ``order_lines`` / ``order_quantities``  outbound sales-order lines and units per order and item.
- ``order_line_classes``    lines of quantity one: single-item order or kit candidate.
- ``kit_detection``         unit-score rule: sum of 1/num over distinct candidate
                            pairs equals the kit's total units.
- ``kit_matches_complete``  every member present in the required quantity, and
                            how many whole kits the order holds.
- catalog lookups and the expansion of kit lines into member quantities.

Joins between orders and kits run on the member item, after reducing the
orders to one row per (order, item); a popular member only widens that join,
never crosses orders with kits.  The bill-of-materials side of those joins is
broadcast when its estimated size is within the bound, so the order side, where
a hot item concentrates, is not shuffled for them at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.operators.joins import broadcast_if_few, broadcast_if_small
from ledgerlake.plans import erp
from ledgerlake.session import computed_once, new_output_dir
from ledgerlake.sinks.csv import write_csv
from ledgerlake.sources.tables import Tables

KIT_TYPE = "Kit/Package"
INVENTORY_TYPE = "Inventory Item"
SHIPPING_ACCOUNT_ID = 123
# Period of the kit analysis (both ends excluded).
ORDER_START = "2020-08-01 00:00:00"
ORDER_END = "2020-12-01 00:00:00"
# Period of the shipped-sales series (both ends excluded).
SHIP_START = "2020-01-01 00:00:00"
SHIP_END = "2020-12-01 00:00:00"


def active_kits(items: DataFrame) -> DataFrame:
    return items.filter((F.col("type_name") == KIT_TYPE) & erp.is_active())


def kit_bom(items: DataFrame) -> DataFrame:
    """One row per member entry of every active kit (a kit without members keeps one NULL row).

    ``kit_units`` (the sum of the entries' quantities) is computed on the
    member array of each kit row itself, so no shuffle is needed for it.
    """
    kits = active_kits(items).select(
        F.col("item_id").alias("kit_id"), F.col("name").alias("kit"),
        F.aggregate(F.coalesce("members", F.array()), F.lit(0.0),
                    lambda acc, m: acc + F.coalesce(m["quantity"], F.lit(0.0))).alias("kit_units"),
        F.explode_outer("members").alias("m"))
    entries = kits.select("kit_id", "kit", F.col("m.member_id").alias("member_id"),
                          F.col("m.quantity").alias("num"), "kit_units")
    names = items.select(F.col("item_id").alias("member_id"), F.col("name").alias("member"))
    return (entries.join(names, "member_id", "left")
            .select("kit_id", "kit", "member_id", "member", "num", "kit_units"))


def order_lines(transactions: DataFrame, lines: DataFrame, items: DataFrame,
                item_types: tuple = (INVENTORY_TYPE,), start: str = ORDER_START,
                end: str = ORDER_END) -> DataFrame:
    """Outbound sales-order lines in ``(start, end)`` of items of the given types, each once.

    Returns (so_number, transaction_line_id, item_id, item_name, type_name,
    isinactive, quantity) with ``quantity = -item_count``.  Lines of other transactions are
    dropped where they are read, if the orders' ids are few enough to be broadcast.
    """
    ordered = ((F.col("transaction_type") == "Sales Order")
               & (F.col("trandate") > erp.ts(start)) & (F.col("trandate") < erp.ts(end)))
    headers = computed_once(erp.current_headers_where(transactions, ordered, ["tranid"])
                            .withColumnRenamed("tranid", "so_number"))
    out = (lines.filter(F.col("item_count") < 0)
           .join(broadcast_if_few(headers.select("transaction_id")), "transaction_id", "left_semi")
           .select(*erp.LINE_KEYS, "item_id", (-F.col("item_count")).alias("quantity")))
    typed = items.filter(F.col("type_name").isin(*item_types)).select(
        "item_id", F.col("name").alias("item_name"), "type_name", "isinactive")
    return (erp.header_lines(headers, out).join(typed, "item_id")
            .select("so_number", "transaction_line_id", "item_id", "item_name", "type_name",
                    "isinactive", "quantity"))


def order_quantities(order_lines_df: DataFrame) -> DataFrame:
    """Units per (order, item)."""
    return (order_lines_df.groupBy("so_number", "item_id", "item_name")
            .agg(F.sum("quantity").alias("quantity")))


def order_line_classes(order_lines_df: DataFrame) -> DataFrame:
    """Lines of quantity one: 'single' when alone in their order, else 'candidate'."""
    ones = order_lines_df.filter(F.col("quantity") == 1)
    n = F.count(F.lit(1)).over(Window.partitionBy("so_number"))
    return (ones.withColumn("n", n)
            .select("so_number", "transaction_line_id", "item_id", "item_name",
                    F.when(F.col("n") == 1, "single").otherwise("candidate").alias("class")))


def unmatched_component_lines(classes: DataFrame, bom: DataFrame) -> DataFrame:
    members = bom.filter(F.col("member_id").isNotNull()).select(F.col("member_id").alias("item_id"))
    return (classes.filter(F.col("class") == "candidate")
            .join(members, "item_id", "left_anti")
            .select("so_number", "transaction_line_id", "item_id", "item_name"))


def candidate_items(classes: DataFrame) -> DataFrame:
    """The distinct items on each order's candidate lines."""
    return classes.filter(F.col("class") == "candidate").select("so_number", "item_id").distinct()


def kit_entries(bom: DataFrame) -> DataFrame:
    """The distinct member entries of each kit, by ``item_id``."""
    return bom.filter(F.col("member_id").isNotNull()).select(
        F.col("member_id").alias("item_id"), "kit_id", "kit", "num", "kit_units").distinct()


def kit_detection(classes: DataFrame, bom: DataFrame) -> DataFrame:
    """Unit-score rule over distinct (order, item, kit, num) pairs of candidate lines.

    score = sum of 1/num (NULL num adds nothing); match 'YES' when the score
    equals the kit's total units.  A popular member pairs its orders with all its kits, so
    orders are dealt out before the join, and the pairs stay where they arise.
    """
    # A given number, as adaptive execution would merge these small partitions before they grow.
    parts = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = candidate_items(classes).repartition(parts, "so_number")
    pairs = candidates.join(broadcast_if_few(kit_entries(bom)), "item_id")
    scored = pairs.groupBy("so_number", "kit_id", "kit", "kit_units").agg(
        F.coalesce(F.sum(F.try_divide(F.lit(1.0), F.col("num"))), F.lit(0.0)).alias("score"))
    return scored.select(
        "so_number", "kit_id", "kit", "score", "kit_units",
        F.when(F.col("score") == F.col("kit_units"), "YES").otherwise("NO").alias("match"))


def detected_matches(classes: DataFrame, bom: DataFrame) -> DataFrame:
    """The orders and kits that ``kit_detection`` marks 'YES': (so_number, kit_id, kit).

    Without some of its members a kit can't reach its score.  Only orders with the rarest of
    these are scored, so a member that many orders and kits share costs no pair of its own.
    A kit that could do without any single member is tried with every order that has one.
    """
    candidates = computed_once(candidate_items(classes))
    uses = candidates.groupBy("item_id").agg(F.count("*").alias("uses"))
    kit = ["kit_id", "kit", "kit_units"]
    worth = F.coalesce(F.try_divide(F.lit(1.0), F.col("num")), F.lit(0.0))
    members = kit_entries(bom).groupBy(*kit, "item_id").agg(F.sum(worth).alias("worth"), F.sum(F.greatest(worth, F.lit(0.0))).alias("gain"))
    kits = members.groupBy(*kit).agg(F.collect_list(F.struct("item_id", "worth", "gain")).alias("members"), F.sum("gain").alias("most"))
    # Sums of fractions may be off in their last digits.
    enough = F.col("kit_units") - 1e-6 * (1 + F.col("most") + F.abs("kit_units"))
    tried = (kits.where(F.col("most") >= enough).select("*", F.explode("members").alias("m"))
             .select(*kit, "members", "m.item_id", (F.col("most") - F.col("m.gain") < enough).alias("required"))
             .join(uses, "item_id", "left").groupBy(*kit, "members")
             .agg(F.min(F.when(F.col("required"), F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "item_id"))).alias("rarest")))
    keys = F.when(F.col("rarest").isNull(), F.transform("members", lambda m: m["item_id"])).otherwise(F.array("rarest.item_id"))
    pairs = candidates.join(tried.select(*kit, "members", F.explode(keys).alias("item_id")), "item_id").drop("item_id").distinct()
    orders = candidates.groupBy("so_number").agg(F.collect_list("item_id").alias("items"))
    score = F.aggregate(F.filter("members", lambda m: F.array_contains("items", m["item_id"])), F.lit(0.0), lambda total, m: total + m["worth"])
    return pairs.join(orders, "so_number").where(score == F.col("kit_units")).select("so_number", "kit_id", "kit")


def kit_needs(bom: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Kits that an order can hold whole (kit_id, kit, n_members), and their ``need`` per member.

    Kits with no members, an unknown member or a missing or non-positive quantity are left out.
    """
    per_kit = bom.groupBy("kit_id", "kit").agg(
        F.count_distinct("member_id").alias("n_members"),
        F.max(F.when(F.col("member_id").isNull() | F.col("member").isNull()
                     | F.col("num").isNull() | (F.col("num") <= 0), 1).otherwise(0)).alias("bad"))
    valid = per_kit.filter((F.col("bad") == 0) & (F.col("n_members") > 0)).select("kit_id", "kit", "n_members")
    need = (bom.join(valid.select("kit_id"), "kit_id", "left_semi")
            .groupBy("kit_id", "member_id").agg(F.sum("num").alias("need")))
    return valid, need


def kit_matches_complete(quantities: DataFrame, bom: DataFrame) -> DataFrame:
    """Orders holding every member of a kit in the required quantity, and how many whole kits.

    Kits sharing a member are not allocated between.  Only orders with enough of a kit's
    rarest member are compared with all it needs.
    """
    valid, need = kit_needs(bom)
    have = computed_once(quantities.select("so_number", F.col("item_id").alias("member_id"), "quantity"))
    uses = have.groupBy("member_id").agg(F.count("*").alias("uses"))
    rarest = (need.join(uses, "member_id", "left").groupBy("kit_id")
              .agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "member_id", "need")).alias("r"))
              .select("kit_id", "r.member_id", "r.need"))
    tried = have.join(rarest, "member_id").where(F.col("quantity") >= F.col("need")).select("so_number", "kit_id").distinct()
    per_order = (tried.join(need, "kit_id").join(have, ["so_number", "member_id"])
                 .groupBy("so_number", "kit_id")
                 .agg(F.count(F.lit(1)).alias("present"),
                      F.min(F.floor(F.col("quantity") / F.col("need"))).alias("kits")))
    return (per_order.join(valid, "kit_id")
            .filter((F.col("present") == F.col("n_members")) & (F.col("kits") >= 1))
            .select("so_number", "kit_id", "kit", F.col("kits").cast("bigint").alias("kits")))


def latest_match_per_member(matches: DataFrame, bom: DataFrame) -> DataFrame:
    """Per member: the matched order with the greatest order number (ties: kit name, then kit id).

    Two hash aggregates instead of a window, so a member shared by many
    matches is combined map-side rather than sorted in one task.
    """
    members = bom.filter(F.col("member").isNotNull()).select("kit_id", "member_id", "member").distinct()
    expanded = matches.join(members, "kit_id")
    per_order = expanded.groupBy("member_id", "member", "so_number").agg(
        F.min(F.struct("kit", "kit_id")).alias("best"))
    latest = per_order.groupBy("member_id", "member").agg(
        F.max_by(F.struct("so_number", "best"), "so_number").alias("top"))
    return latest.select("member_id", "member", F.col("top.so_number").alias("so_number"),
                         F.col("top.best.kit_id").alias("kit_id"), F.col("top.best.kit").alias("kit"))


def kit_catalog(bom: DataFrame) -> DataFrame:
    """Per kit: sorted distinct member names and a member-to-quantity map."""
    per_member = bom.groupBy("kit_id", "kit", "member").agg(F.sum("num").alias("qty"))
    known = F.col("member").isNotNull()
    return per_member.groupBy("kit_id", "kit").agg(
        F.sort_array(F.collect_list("member")).alias("members"),
        F.map_from_entries(F.collect_list(F.when(known, F.struct("member", "qty")))).alias("member_qty"))


def kit_members(bom: DataFrame, kit_names: DataFrame) -> DataFrame:
    """Entries of the kits named in ``kit_names`` (a one-column table of names), by semi join."""
    names = kit_names.select(F.col(kit_names.columns[0]).alias("kit"))
    return bom.join(names, "kit", "left_semi")


def kits_containing_member(bom: DataFrame) -> DataFrame:
    return (bom.filter(F.col("member").isNotNull())
            .groupBy("member_id", "member")
            .agg(F.sort_array(F.collect_set("kit")).alias("kits")))


def orders_containing_kits(lines_df: DataFrame) -> DataFrame:
    """Every line of each order that sells an active kit item."""
    kit_line = (F.col("type_name") == KIT_TYPE) & erp.is_active()
    orders = lines_df.filter(kit_line).select("so_number").distinct()
    return (lines_df.join(orders, "so_number", "left_semi")
            .select("so_number", "transaction_line_id", "item_id", "item_name", "quantity"))


def expanded_kit_lines(lines_df: DataFrame, bom: DataFrame) -> DataFrame:
    """Kit lines expanded into the member quantities they stand for."""
    kit_lines = orders_containing_kits(lines_df)
    entries = bom.filter(F.col("member").isNotNull()).select(
        F.col("kit_id").alias("item_id"), "kit", "member", "num")
    return kit_lines.join(broadcast_if_small(entries), "item_id").select(
        "so_number", "transaction_line_id", "kit", "member",
        (F.col("quantity") * F.col("num")).alias("member_quantity"))


def component_demand(transactions: DataFrame, lines: DataFrame, items: DataFrame) -> DataFrame:
    """Per month and member item: units sold loose and units sold inside kit lines.

    Only members of active kits are listed.  Loose units are outbound sales-order
    lines of the item itself; kit units are kit lines times the member's quantity in
    the kit.  Lines are summed per month and item once, for both.
    """
    headers = (erp.current_headers(transactions, ["transaction_type", "trandate"])
               .filter(F.col("transaction_type") == "Sales Order")
               .select("transaction_id", F.trunc(F.to_date("trandate"), "month").alias("month")))
    out = lines.filter(F.col("item_count") < 0).select(
        *erp.LINE_KEYS, "item_id", (-F.col("item_count")).alias("quantity"))
    sold = erp.header_lines(headers, out)
    totals = computed_once(sold.groupBy("month", "item_id").agg(F.sum("quantity").alias("quantity")))
    entries = kit_bom(items).filter(F.col("member").isNotNull()).select(
        F.col("kit_id").alias("item_id"), "member_id", "num")
    members = entries.select(F.col("member_id").alias("item_id"))
    loose = totals.join(members, "item_id", "left_semi").withColumnRenamed("quantity", "loose_units")
    in_kits = (totals.join(entries, "item_id")
               .groupBy("month", F.col("member_id").alias("item_id"))
               .agg(F.sum(F.col("quantity") * F.col("num")).alias("kit_units")))
    names = items.select("item_id", F.col("name").alias("item_name"))
    return (loose.join(in_kits, ["month", "item_id"], "full")
            .join(names, "item_id", "left")
            .select("month", "item_id", "item_name",
                    F.coalesce("loose_units", F.lit(0.0)).alias("loose_units"),
                    F.coalesce("kit_units", F.lit(0.0)).alias("kit_units")))


def buildable_kits(items: DataFrame, stock: DataFrame, lists: DataFrame) -> DataFrame:
    """Whole kits that each location's loose stock can make, and the member that runs out first.

    Stock is the mean of an item's positive counts at the location.  Kits with an entry
    that is unknown or has no positive quantity can't be built and are left out, as are
    locations in transit.  Kits that share a member each count all of it.
    """
    entries = kit_bom(items)
    unusable = entries.filter(F.col("member").isNull() | F.coalesce(F.col("num") <= 0, F.lit(True))).select("kit_id")
    needs = (entries.join(unusable, "kit_id", "left_anti").groupBy("kit_id", "kit", "member_id").agg(F.sum("num").alias("need")))
    size = needs.groupBy("kit_id").agg(F.count("*").alias("members"))
    places = erp.locations(lists).filter(~F.col("location").contains("In Transit"))
    held = (stock.filter(F.col("available_count") > 0).groupBy("item_id", "location_id").agg(F.avg("available_count").alias("held"))
            .join(places, "location_id").withColumnRenamed("item_id", "member_id"))
    possible = needs.join(held, "member_id").withColumn("kits", F.floor(F.col("held") / F.col("need")))
    found = possible.groupBy("kit_id", "kit", "location_id", "location").agg(
        F.count("*").alias("present"), F.min(F.struct("kits", "member_id")).alias("least"))
    # A missing member makes no kit; the lowest such id limits, unless a lower one has too little stock.
    pairs = found.join(size, "kit_id")
    short = pairs.filter("present < members").select("kit_id", "location_id")
    missing = (short.join(needs.select("kit_id", "member_id"), "kit_id")
               .join(held.select("member_id", "location_id"), ["member_id", "location_id"], "left_anti")
               .groupBy("kit_id", "location_id").agg(F.min("member_id").alias("missing")))
    none = F.struct(F.lit(0).cast("bigint").alias("kits"), F.col("missing").alias("member_id"))
    return (pairs.join(missing, ["kit_id", "location_id"], "left")
            .withColumn("least", F.when(F.col("missing").isNull(), F.col("least")).otherwise(F.least("least", none)))
            .select("kit_id", "location_id", "kit", "location", "least.kits", F.col("least.member_id").alias("limiting_member")))


def shipped_item_lines(transactions: DataFrame, lines: DataFrame, items: DataFrame, lists: DataFrame,
                       start: str = SHIP_START, end: str = SHIP_END) -> DataFrame:
    """``shipped_lines`` with the ``item_id`` of each line, as several items may share a name."""
    headers = (erp.current_headers(transactions, ["entity_id", "transaction_type", "status", "trandate"])
               .filter((F.col("transaction_type") == "Item Fulfillment") & (F.col("status") == "Shipped")
                       & F.col("entity_id").isNotNull()
                       & (F.col("trandate") > erp.ts(start)) & (F.col("trandate") < erp.ts(end)))
               .select("transaction_id", "entity_id", "trandate"))
    ship = lines.filter((F.col("item_count") < 0) & (F.col("account_id") == SHIPPING_ACCOUNT_ID)).select(
        *erp.LINE_KEYS, "item_id", "location_id", "item_count")
    eligible = items.filter(erp.is_active() & F.col("status_id").isNotNull()
                            & F.col("replaced_for_old_item").isNull()).select(
        "item_id", F.col("name").alias("item_name"), "type_name")
    return (erp.header_lines(headers, ship)
            .join(eligible, "item_id")
            .join(erp.locations(lists), "location_id", "left")
            .select(*erp.LINE_KEYS, "item_id", "item_name", F.to_date("trandate").alias("day"), "location",
                    (-F.col("item_count")).alias("units"), "type_name", "entity_id"))


def shipped_lines(transactions: DataFrame, lines: DataFrame, items: DataFrame, lists: DataFrame,
                  start: str = SHIP_START, end: str = SHIP_END) -> DataFrame:
    """Shipped fulfilment lines of active, current items in ``(start, end)``; units positive."""
    return shipped_item_lines(transactions, lines, items, lists, start, end).drop("item_id")


def daily_item_sales(shipped: DataFrame) -> DataFrame:
    return shipped.groupBy("item_name", "day").agg(F.sum("units").alias("units"))


def first_groups(df: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The first ``n`` rows in ascending key order (a top-k, not a full sort)."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys]).limit(n)


# ---------------------------------------------------------------- jobs


def _order_lines(t: Tables, item_types: tuple = (INVENTORY_TYPE,)) -> DataFrame:
    return order_lines(t.erp_transactions, t.erp_lines, t.erp_items, item_types)


def _classes(t: Tables) -> DataFrame:
    return order_line_classes(_order_lines(t))


def run_kit_bom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member entries, required quantity and total units of every active kit."""
    return kit_bom(Tables(spark, tables_dir).erp_items)


def run_order_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units of each inventory item per sales order in the kit-analysis period."""
    return order_quantities(_order_lines(Tables(spark, tables_dir)))


def run_order_line_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales-order lines of quantity one, classed as single-item order or kit candidate."""
    return _classes(Tables(spark, tables_dir))


def run_unmatched_component_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kit-candidate lines whose item is a member of no active kit."""
    t = Tables(spark, tables_dir)
    return unmatched_component_lines(_classes(t), kit_bom(t.erp_items))


def run_kit_detection(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score order and kit pairs, export them as CSV, and set aside lines in no kit."""
    t = Tables(spark, tables_dir)
    bom = kit_bom(t.erp_items)
    classes = computed_once(_classes(t))
    scored = computed_once(kit_detection(classes, bom))
    root = out_dir or new_output_dir(spark, "kit_detection")
    write_csv(scored, f"{root}/scores")
    write_csv(unmatched_component_lines(classes, bom), f"{root}/unmatched")
    return scored


def _matches(t: Tables) -> tuple[DataFrame, DataFrame]:
    bom = kit_bom(t.erp_items)
    return detected_matches(_classes(t), bom), bom


def run_kit_matches_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders holding every member of a kit in the required quantity, and how many kits."""
    t = Tables(spark, tables_dir)
    return kit_matches_complete(order_quantities(_order_lines(t)), kit_bom(t.erp_items))


def run_latest_match_per_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kit member, the latest order that matched a kit containing it."""
    matches, bom = _matches(Tables(spark, tables_dir))
    return latest_match_per_member(matches, bom)


def run_kit_order_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct sales orders with at least one unit-score kit match."""
    matches, _ = _matches(Tables(spark, tables_dir))
    return matches.agg(F.count_distinct("so_number").alias("orders"))


def run_kit_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per active kit: sorted member names and a member-to-quantity map."""
    return kit_catalog(kit_bom(Tables(spark, tables_dir).erp_items))


def run_kit_catalog_without_pc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kit catalog without kits whose name contains 'PC'."""
    return run_kit_catalog(spark, tables_dir).filter(~F.col("kit").contains("PC"))


def run_kits_containing_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member item, the active kits that list it."""
    return kits_containing_member(kit_bom(Tables(spark, tables_dir).erp_items))


def run_orders_containing_kits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of each sales order that sells an active kit item."""
    return orders_containing_kits(_order_lines(Tables(spark, tables_dir), (INVENTORY_TYPE, KIT_TYPE)))


def run_expanded_kit_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kit lines of sales orders expanded into member quantities."""
    t = Tables(spark, tables_dir)
    return expanded_kit_lines(_order_lines(t, (INVENTORY_TYPE, KIT_TYPE)), kit_bom(t.erp_items))


def run_shipped_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipped fulfilment lines of current, active items in the sales period."""
    t = Tables(spark, tables_dir)
    return shipped_lines(t.erp_transactions, t.erp_lines, t.erp_items, t.erp_lists)


def run_daily_item_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units shipped per item name and day."""
    return daily_item_sales(run_shipped_lines(spark, tables_dir))


def run_first_daily_item_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 50 item-day groups of daily sales in key order."""
    return first_groups(run_daily_item_sales(spark, tables_dir), ["item_name", "day"], 50)


def run_kit_component_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and member item, units sold loose and inside kit lines."""
    t = Tables(spark, tables_dir)
    return component_demand(t.erp_transactions, t.erp_lines, t.erp_items)


def run_buildable_kits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole kits that the loose stock of each location can make."""
    t = Tables(spark, tables_dir)
    return buildable_kits(t.erp_items, t.erp_item_stock, t.erp_lists)
