"""Plan checks: the shapes that decide whether a job survives a much larger input."""

from __future__ import annotations

import pytest
from ledgerlake.plans import baskets, discounts, inventory, kits, listings
from ledgerlake.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_python_only_in_page_parsing(spark, sf_small):
    t = Tables(spark, sf_small)
    plan = physical_plan(listings.forum_listings(t.forum_pages))
    assert "ArrowEvalPython" in plan
    assert not any(node in plan for node in CROSS_NODES)


def test_windows_are_partitioned(spark, sf_small):
    t = Tables(spark, sf_small)
    plan = physical_plan(kits.order_line_classes(kits.order_lines(t.erp_transactions, t.erp_lines, t.erp_items)))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("so_number" in line.split("],")[1] for line in windows)


def test_lines_of_other_transactions_are_dropped_before_any_shuffle(spark, sf_small):
    t = Tables(spark, sf_small)
    plan = physical_plan(kits.order_lines(t.erp_transactions, t.erp_lines, t.erp_items)).splitlines()
    scan = next(n for n, line in enumerate(plan) if "FileScan" in line and "item_count" in line)
    above = [line for line in plan[:scan] if "LeftSemi" in line or "Exchange hashpartitioning" in line]
    assert "BroadcastHashJoin" in above[-1] and "LeftSemi" in above[-1]


def test_breakdown_does_not_read_order_lines_again(spark, sf_small):
    t = Tables(spark, sf_small)
    ordered = kits.order_quantities(kits.order_lines(t.erp_transactions, t.erp_lines, t.erp_items))
    assert "item_count" in physical_plan(ordered)
    assert "item_count" not in physical_plan(baskets.kit_breakdown(ordered, kits.kit_bom(t.erp_items)))


def test_scans_read_only_needed_columns(spark, sf_small):
    t = Tables(spark, sf_small)
    plan = physical_plan(discounts.discount_report(discounts.classified_lines_from(t)))
    # the large item master is read for four columns only, never its descriptions or member lists
    items_scan = [line for line in plan.splitlines() if "erp_items" in line]
    assert items_scan and all("salesdescription" not in line and "members" not in line for line in items_scan)


def test_broadcast_only_below_the_size_bound(spark, sf_small):
    from ledgerlake.operators.joins import broadcast_if_small, estimated_bytes
    t = Tables(spark, sf_small)
    small = t.erp_lists
    large = t.erp_lines
    assert estimated_bytes(small) < estimated_bytes(large)
    bound = estimated_bytes(small) + 1
    hinted = physical_plan(large.join(broadcast_if_small(small, bound), large["location_id"] == small["list_id"]))
    assert "BroadcastExchange" in hinted
    # above the bound no hint is added; with automatic broadcasting off the join is shuffled
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plain = physical_plan(small.join(broadcast_if_small(large, bound), large["location_id"] == small["list_id"]))
        assert "BroadcastExchange" not in plain and "SortMergeJoin" in plain
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
