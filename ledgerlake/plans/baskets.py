"""What orders hold together: candidates for new kits, and the kits that explain an order.

- ``kit_candidates``   sets of loose items that many orders share and no active kit covers.
- ``kit_breakdown``    the kits that use most of an order's loose units, none of them twice.
"""

from __future__ import annotations

from functools import cache

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans import erp, kits
from ledgerlake.session import computed_once
from ledgerlake.sources.tables import Tables

LEAST_ORDERS = 10
# Baskets for each partition of the search for common sets, which keeps their items in memory as trees.
TASK_BASKETS = 10_000


def order_baskets(transactions: DataFrame, lines: DataFrame, items: DataFrame) -> DataFrame:
    """The distinct inventory items on each sales order of any date: (so_number, items)."""
    headers = (erp.current_headers(transactions, ["tranid", "transaction_type"]).filter(F.col("transaction_type") == "Sales Order")
               .select("transaction_id", F.col("tranid").alias("so_number")))
    loose = items.filter(F.col("type_name") == kits.INVENTORY_TYPE).select("item_id")
    sold = headers.join(lines.filter(F.col("item_count") < 0).select("transaction_id", "item_id"), "transaction_id")
    return sold.join(loose, "item_id", "left_semi").groupBy("so_number").agg(F.sort_array(F.collect_set("item_id")).alias("items"))


def kit_candidates(baskets: DataFrame, items: DataFrame, least: int = LEAST_ORDERS) -> DataFrame:
    """Sets of two or more items that at least ``least`` baskets hold, but no active kit.

    ``orders`` is the number of baskets with the whole set.  ``lift`` compares it with the
    number to be expected if the items were bought independently.  Sets of every size are
    found, so their number doubles with each item that the same orders share.
    """
    baskets = computed_once(baskets)
    total = baskets.count()
    if not total:
        return baskets.sparkSession.createDataFrame([], "items array<bigint>, orders bigint, lift double")
    # More baskets make more partitions, both where trees arise and where they meet, so that a task's memory stays the same.
    parts = max(8, -(-total // TASK_BASKETS))
    # Half an order less, as the share is rounded up to whole orders again.
    growth = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / total), numPartitions=parts)
    frequent = growth.fit(baskets.repartition(parts, "so_number")).freqItemsets
    found = computed_once(frequent.select(F.sort_array("items").alias("items"), F.col("freq").alias("orders")))
    single = found.filter(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("orders") / total).alias("share"))
    sets = found.filter((F.size("items") > 1) & (F.col("orders") >= least))

    members = F.transform("members", lambda m: m["member_id"])
    known = kits.active_kits(items).select(F.explode(F.array_distinct(members)).alias("member"), members.alias("kit_members"))
    covered = (F.col("items")[0] == F.col("member")) & (F.size(F.array_except("items", "kit_members")) == 0)
    new = sets.join(known, covered, "left_anti")
    by_chance = (new.select("items", "orders", F.explode("items").alias("item")).join(single, "item")
                 .groupBy("items", "orders").agg(F.product("share").alias("expected")))
    return by_chance.select("items", "orders", (F.col("orders") / total / F.col("expected")).alias("lift"))


def best_kits(have: dict[int, float], needs: dict[int, dict[int, float]]) -> dict[int, int]:
    """How many of each kit to take so that they use the most units of ``have``, none twice.

    ``needs`` maps a kit to its units per item.  On ties the fewest kits win, then the choice
    with more of the lowest kit id.  Kits that share items, directly or through others, are
    searched together: every number of one kit with the best of the kits after it, which
    depends only on what is left of the items that those need.
    """
    groups: list[list[int]] = []
    for kit in sorted(needs):
        touching = [g for g in groups if any(needs[kit].keys() & needs[other].keys() for other in g)]
        groups = [g for g in groups if g not in touching] + [sorted([kit, *sum(touching, [])])]
    chosen = {}
    for group in groups:
        later = [sorted({i for kit in group[n:] for i in needs[kit]}) for n in range(len(group) + 1)]

        @cache
        def best(n: int, left: tuple[float, ...]) -> tuple[float, int, tuple[int, ...]]:
            if n == len(group):
                return 0.0, 0, ()
            held, need = dict(zip(later[n], left)), needs[group[n]]
            size, most = sum(need.values()), int(min(held[i] // q for i, q in need.items()))
            # The last kit that needs an item has no reason to leave whole kits out.
            least = most if not need.keys() & set(later[n + 1]) else 0
            options = []
            for count in range(least, most + 1):
                units, fewer, rest = best(n + 1, tuple(held[i] - count * need.get(i, 0) for i in later[n + 1]))
                options.append((units + count * size, fewer - count, (count, *rest)))
            return max(options)

        counts = best(0, tuple(have[i] for i in later[0]))[2]
        chosen |= {kit: count for kit, count in zip(group, counts) if count}
    return chosen


def _chosen_kits(options: pd.Series) -> pd.Series:
    def choose(entries):
        have, needs = {}, {}
        for entry in entries:
            have[entry["member_id"]] = entry["quantity"]
            needs.setdefault(entry["kit_id"], {})[entry["member_id"]] = entry["need"]
        return [{"kit_id": kit, "kits": count} for kit, count in best_kits(have, needs).items()]

    return options.map(choose)


def kit_breakdown(quantities: DataFrame, bom: DataFrame) -> DataFrame:
    """Per sales order, the kits that explain most of its loose units (``units`` of them per row).

    Only kits that the order holds whole are considered; they and the order's quantities meet
    in one row per order, where the choice is made.  Orders without a whole kit give no row.
    """
    choose = F.pandas_udf(_chosen_kits, "array<struct<kit_id: bigint, kits: bigint>>")
    quantities = computed_once(quantities.groupBy("so_number", "item_id").agg(F.sum("quantity").alias("quantity")))
    valid, need = kits.kit_needs(bom)
    held = kits.kit_matches_complete(quantities, bom).select("so_number", "kit_id")
    entries = (held.join(need, "kit_id").join(quantities.withColumnRenamed("item_id", "member_id"), ["so_number", "member_id"])
               .groupBy("so_number").agg(F.collect_list(F.struct("kit_id", "member_id", "need", "quantity")).alias("options")))
    sizes = need.groupBy("kit_id").agg(F.sum("need").alias("size")).join(valid.select("kit_id", "kit"), "kit_id")
    return (entries.select("so_number", F.explode(choose("options")).alias("c")).select("so_number", "c.kit_id", "c.kits").join(sizes, "kit_id")
            .select("so_number", "kit_id", "kit", "kits", (F.col("kits") * F.col("size")).alias("units")))


# ---------------------------------------------------------------- jobs


def run_new_kit_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item sets of ten or more sales orders that no active kit covers."""
    t = Tables(spark, tables_dir)
    return kit_candidates(order_baskets(t.erp_transactions, t.erp_lines, t.erp_items), t.erp_items)


def run_order_kit_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sales order's loose items explained by kits."""
    t = Tables(spark, tables_dir)
    ordered = kits.order_quantities(kits.order_lines(t.erp_transactions, t.erp_lines, t.erp_items))
    return kit_breakdown(ordered, kits.kit_bom(t.erp_items))
