"""Stock against orders: hand-worked cases, a plain loop over all units, and very popular items. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from comparisons import data_root
from ledgerlake.operators.running import total_before
from ledgerlake.plans import fulfilment
from ledgerlake.sources.tables import SCHEMAS, Tables

T0 = dt.datetime(2020, 6, 10)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_total_before_equals_a_plain_loop(spark):
    draw = random.Random(1)
    rows = [(draw.choice([1, 1, 1, 1, 2, None]), i, float(draw.randint(0, 5))) for i in range(3000)]
    want, sums = set(), Counter()
    for key, order, value in rows:
        want.add((key, order, value, sums[key]))
        sums[key] += value
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, "key bigint, place bigint, value double")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keep all ranges
    try:
        got = total_before(frame, ["key"], ["place"], "value").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(got) == len(rows) and {tuple(r) for r in got} == want


def test_allocation_by_hand(spark):
    lists = table(spark, "erp_lists", [(201, "location", "CA-F"), (205, "location", "CA-F In Transit")])
    items = table(spark, "erp_items", [(1, "A", "Inventory Item", 2, "No", 1.0, None, None, T0, None), (2, "S", "Service", 2, "No", 1.0, None, None, T0, None)])
    stock = table(spark, "erp_item_stock", [(1, 201, 8.0, None), (1, 201, 12.0, None), (1, 201, -5.0, None), (1, 205, 50.0, None)])
    orders = [(10, 1), (11, 0), (12, 0)]  # id and days after the first date: the later order has the lowest id
    headers = table(spark, "erp_transactions", [(i, f"S{i}", 1, "Sales Order", "Pending Fulfillment", T0 + dt.timedelta(d), None, T0) for i, d in orders]
                    + [(13, "S13", 1, "Sales Order", "Billed", T0, None, T0)])
    lines = table(spark, "erp_lines", [(10, 1, 1, 201, 123, -3.0, None), (11, 1, 1, 201, 123, -6.0, None), (11, 1, 1, 201, 123, -6.0, None), (12, 1, 1, 201, 123, -5.0, None),
                                       (12, 2, 1, 205, 123, -2.0, None), (12, 3, 1, None, 123, -2.0, None), (12, 4, 2, 201, 123, -1.0, None), (13, 1, 1, 201, 123, -9.0, None)])
    got = {(r.transaction_id, r.transaction_line_id): (r.ordered, r.allocated, r.short)
           for r in fulfilment.open_order_allocation(headers, lines, items, stock, lists).collect()}
    assert got == {(11, 1): (6, 6, 0), (12, 1): (5, 4, 1), (10, 1): (3, 0, 3), (12, 2): (2, 0, 2), (12, 3): (2, 0, 2)}


def test_shipments_served_unit_by_unit(spark):
    t = Tables(spark, f"{data_root()}/sf0.01")
    headers = {}
    for h in t.erp_transactions.collect():
        if h.transaction_id not in headers or headers[h.transaction_id].last_modified < h.last_modified:
            headers[h.transaction_id] = h
    ordered, shipped = defaultdict(list), defaultdict(list)
    for line in {(r.transaction_id, r.transaction_line_id, r.item_id, r.account_id, r.item_count) for r in t.erp_lines.collect()}:
        tid, number, item, account, count = line
        h = headers.get(tid)
        if h is None or count is None or count >= 0:
            continue
        if h.transaction_type == "Sales Order":
            ordered[tid, item].append((number, -count))
        elif h.transaction_type == "Item Fulfillment" and h.status == "Shipped" and account == 123:
            shipped[h.created_from, item].append((h.trandate, tid, number, -count))
    want = []
    for (order, item), lines in ordered.items():
        waiting = sorted(shipped.get((order, item), []))
        for number, units in sorted(lines):
            while units > 0 and waiting:
                date, tid, line, count = waiting.pop(0)
                used = min(units, count)
                want.append((order, number, item, tid, line, date.date(), (date.date() - headers[order].trandate.date()).days, used))
                units -= used
                if count > used:
                    waiting.insert(0, (date, tid, line, count - used))
            if units > 0:
                want.append((order, number, item, None, None, None, None, units))
    got = [tuple(r) for r in fulfilment.order_line_fulfilment(t.erp_transactions, t.erp_lines).collect()]
    assert len(got) > 1000 and Counter(got) == Counter(want)


def test_shipments_in_parts(spark):
    headers = table(spark, "erp_transactions", [(1, "S1", 1, "Sales Order", "Open", T0, None, T0)] + [
        (i, f"IF{i}", 1, "Item Fulfillment", "Shipped", T0 + dt.timedelta(d), 1, T0) for i, d in ((2, 5), (3, -1), (4, 9))])
    lines = table(spark, "erp_lines", [(1, 1, 7, 201, 123, -4.0, None), (1, 2, 7, 201, 123, -5.0, None), (1, 3, 8, 201, 123, -1.0, None),
                                       (2, 1, 7, 201, 123, -4.0, None), (3, 1, 7, 201, 123, -2.0, None), (4, 1, 8, 201, 123, -6.0, None), (4, 2, 9, 201, 123, -1.0, None)])
    got = {(r.order_line_id, r.shipment_id, r.lead_days, r.units) for r in fulfilment.order_line_fulfilment(headers, lines).collect()}
    assert got == {(1, 3, -1, 2.0), (1, 2, 5, 2.0), (2, 2, 5, 2.0), (2, None, None, 3.0), (3, 4, 9, 1.0)}
