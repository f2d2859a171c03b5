"""Small cases worked by hand, on tables built here (all rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from ledgerlake.plans import discounts, inventory, kits, maintenance
from ledgerlake.sources.tables import SCHEMAS

D = Decimal
T0 = dt.datetime(2020, 6, 10)
LISTS = [(1, "item_status", "Tier 1 Seller"), (2, "item_status", "Current"), (3, "item_status", "Close Out"),
         (5, "item_status", "Excluded"), (201, "location", "CA-F"), (202, "location", "IL-S"),
         (203, "location", "CG-ER"), (205, "location", "CA-F In Transit"), (207, "location", "NJ-Overflow")]


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def item(item_id, name, status_id=2, inactive="No", weight=2.0, type_name="Inventory Item", members=None):
    return (item_id, name, type_name, status_id, inactive, weight, None, None, T0, members)


@pytest.fixture()
def lists(spark):
    return frame(spark, "erp_lists", LISTS)


def test_discount_cases(spark, lists):
    channel, retail = "Dot Com (Nestly)", "Retail (Driftwood Trade)"
    entities = frame(spark, "erp_entities", [
        (1, "Acme", channel, "No", T0), (2, "Shop", retail, "No", T0), (3, "NoList", "Base Price", "No", T0)])
    items = frame(spark, "erp_items", [item(10, "CUR"), item(11, "CLO", status_id=3),
                                       item(12, "OLD", status_id=3, inactive="Yes"), item(13, "NOP")])
    prices = frame(spark, "erp_item_prices", [
        (i, 5, channel, D("100.00"), "No") for i in (10, 11, 12)] + [
        (i, 10, retail, D("100.00"), "No") for i in (10, 11, 12)] + [(10, 1, "Base Price", D("1.00"), "No")])
    # transaction per case: (id, entity, item, amount)
    cases = [(1, 1, 10, "-150"), (2, 1, 11, "-150"), (3, 2, 11, "-150"), (4, 1, 12, "-150"),
             (5, 1, 10, "-230"), (6, 3, 10, "-150"), (7, 1, 13, "-150")]
    headers = frame(spark, "erp_transactions", [
        (tid, f"INV{tid}", ent, "Invoice", "Open", T0, None, T0) for tid, ent, _, _ in cases]
        + [(1, "INV1", 1, "Invoice", "Voided", T0, None, T0 - dt.timedelta(days=1))])
    lines = frame(spark, "erp_lines", [(tid, 1, it, 201, 123, -2.0, D(a)) for tid, _, it, a in cases]
                  + [(1, 1, 10, 201, 123, -2.0, D("-150"))])
    reported = discounts.reported_lines(headers, lines, entities, items, lists, "2020-06-01 00:00:00",
                                        "2020-07-01 00:00:00")
    classified = discounts.classify_lines(discounts.price_lines(reported, prices), lists)
    got = {r.transaction_id: (r.promotion, r.close_out, r.unpriced) for r in classified.collect()}
    assert got == {1: (D("50.00"), D("0.00"), False), 2: (D("0.00"), D("50.00"), False),
                   3: (D("50.00"), D("0.00"), False), 4: (D("50.00"), D("0.00"), False),
                   5: (D("-30.00"), D("0.00"), False), 6: (D("0.00"), D("0.00"), False),
                   7: (None, None, True)}
    report = {r.account: (r.event_promotion, r.close_out_discount)
              for r in discounts.discount_report(classified).collect()}
    assert report == {"Acme": (D("70.00"), D("50.00")), "Shop": (D("50.00"), D("0.00")),
                      "NoList": (D("0.00"), D("0.00"))}
    # the aggregated path (lines reduced per entity and item before the joins) agrees
    hl = discounts.invoiced_lines(headers, lines, lists, "2020-06-01 00:00:00", "2020-07-01 00:00:00")
    groups = discounts.classify_totals(discounts.line_totals(hl, None), entities, items, prices, lists)
    assert {r.account: (r.event_promotion, r.close_out_discount)
            for r in discounts.sum_totals(groups, ["account"]).collect()} == report


def test_inventory_cases(spark, lists):
    items = frame(spark, "erp_items", [item(1, "A", weight=2.0), item(2, "B"), item(3, "C"), item(4, "D"),
                                       item(5, "E", weight=None), item(6, "X", status_id=5)])
    stock = frame(spark, "erp_item_stock", [
        (1, 201, 10.0, None), (1, 202, 5.0, None), (2, 201, 2.0, None), (2, 201, 4.0, None),
        (3, 207, 7.0, None), (4, 205, 9.0, None), (5, 202, 1.0, None), (6, 201, 3.0, None)])
    prices = frame(spark, "erp_item_prices", [(1, 102, "Cost", D("3.00"), "No"), (2, 102, "Cost", D("0"), "No"),
                                              (1, 102, "Cost", D("99.00"), "Yes")])
    summary = {r.item_id: r for r in inventory.warehouse_summary(items, stock, prices, lists).collect()}
    assert set(summary) == {1, 2, 3, 5}
    a = summary[1]
    assert (a.inventory, a.cubic_feet, a.cost) == (15.0, 4.0, 3.0)
    assert summary[2].ca_inv == 3.0 and summary[2].cost is None
    assert (summary[3].inventory, summary[3].cubic_feet) == (0.0, 0.0)
    assert summary[5].il_cub == 0.0
    weighted = {r.item_id: r.cubic_feet for r in
                inventory.warehouse_summary(items, stock, prices, lists, weight_by_stock=True).collect()}
    assert weighted[1] == 30.0
    value = {r.item_id: r.value for r in inventory.inventory_value(
        inventory.warehouse_summary(items, stock, prices, lists)).collect()}
    assert value[1] == 45.0 and value[2] is None


def test_last_fulfilment_cases(spark, lists):
    items = frame(spark, "erp_items", [item(1, "A"), item(2, "B"), item(3, "C"), item(4, "D")])
    ship = [(100, 1, 201, dt.datetime(2020, 6, 1)), (101, 1, 203, dt.datetime(2020, 6, 5)),
            (102, 1, 201, dt.datetime(2020, 6, 20)),   # after the cut-off
            (103, 2, 207, dt.datetime(2020, 6, 1)),    # one untracked site only
            (104, 3, 207, dt.datetime(2020, 6, 1)), (105, 3, 299, dt.datetime(2020, 6, 2)),
            (106, 4, 207, dt.datetime(2020, 6, 1)), (107, 4, 205, dt.datetime(2020, 6, 2))]
    headers = frame(spark, "erp_transactions", [
        (tid, f"IF{tid}", 9, "Item Fulfillment", "Shipped", day, None, day) for tid, _, _, day in ship])
    lines = frame(spark, "erp_lines", [(tid, 1, it, loc, 123, -1.0, None) for tid, it, loc, _ in ship])
    last = {r.item_id: r.last_date for r in
            inventory.last_fulfilment(headers, lines, items, lists, "2020-06-10").collect()}
    # item 3 shipped from one known and one unknown location: one distinct known location, dropped
    assert last == {1: dt.date(2020, 6, 5), 4: None}


def _kit_tables(spark):
    members_bed = [(1, 1.0), (2, 1.0)]
    members_dining = [(3, 1.0), (4, 4.0)]
    items = frame(spark, "erp_items", [
        item(1, "HEAD"), item(2, "RAIL"), item(3, "TABLE"), item(4, "CHAIR"),
        item(50, "BED", type_name="Kit/Package", members=members_bed),
        item(51, "DINING", type_name="Kit/Package", members=members_dining),
        item(52, "EMPTY", type_name="Kit/Package", members=[])])
    orders = {"S1": [(1, 1), (2, 1)], "S2": [(1, 1)], "S3": [(1, 2), (2, 2)], "S4": [(1, 1), (1, 1)],
              "S5": [(3, 1), (4, 4)], "S6": [(3, 1), (4, 1)]}
    day = dt.datetime(2020, 9, 1)
    headers, lines = [], []
    for n, (so, rows) in enumerate(orders.items(), start=1):
        headers.append((n, so, 9, "Sales Order", "Pending Fulfillment", day, None, day))
        lines += [(n, i + 1, it, 201, 123, -float(q), None) for i, (it, q) in enumerate(rows)]
    return items, frame(spark, "erp_transactions", headers), frame(spark, "erp_lines", lines)


def test_only_the_current_header_decides_whether_an_order_counts(spark):
    items, _, lines = _kit_tables(spark)
    day, later = dt.datetime(2020, 9, 1), dt.datetime(2020, 9, 2)
    after = dt.datetime(2021, 1, 1)
    headers = frame(spark, "erp_transactions", [
        (1, "S1", 9, "Sales Order", "Pending Fulfillment", day, None, day), (1, "S1", 9, "Sales Order", "Billed", after, None, later),
        (2, "S2", 9, "Sales Order", "Pending Fulfillment", after, None, day), (2, "S2", 9, "Sales Order", "Billed", day, None, later),
        (3, "S3", 9, "Sales Order", "Billed", None, None, later), (3, "S3", 9, "Sales Order", "Billed", day, None, day),
        (4, "S4", 9, "Sales Order", "Billed", day, None, later), (4, "S4", 9, "Sales Order", "Billed", day, None, later)])
    found = [r.so_number for r in kits.order_lines(headers, lines, items).collect()]
    assert set(found) == {"S2", "S4"} and len(found) == lines.filter("transaction_id in (2, 4)").count()


def test_kit_cases(spark):
    items, headers, lines = _kit_tables(spark)
    bom = kits.kit_bom(items)
    units = {r.kit: r.kit_units for r in bom.collect()}
    assert units == {"BED": 2.0, "DINING": 5.0, "EMPTY": 0.0}
    ol = kits.order_lines(headers, lines, items)
    classes = {(r.so_number, r.transaction_line_id): r["class"] for r in kits.order_line_classes(ol).collect()}
    assert classes == {("S1", 1): "candidate", ("S1", 2): "candidate", ("S2", 1): "single",
                       ("S4", 1): "candidate", ("S4", 2): "candidate", ("S5", 1): "single",
                       ("S6", 1): "candidate", ("S6", 2): "candidate"}
    scored = {(r.so_number, r.kit): (r.score, r.match) for r in
              kits.kit_detection(kits.order_line_classes(ol), bom).collect()}
    assert scored == {("S1", "BED"): (2.0, "YES"), ("S4", "BED"): (1.0, "NO"), ("S6", "DINING"): (1.25, "NO")}
    complete = {(r.so_number, r.kit): r.kits for r in
                kits.kit_matches_complete(kits.order_quantities(ol), bom).collect()}
    assert complete == {("S1", "BED"): 1, ("S3", "BED"): 2, ("S5", "DINING"): 1}
    catalog = {r.kit: (r.members, r.member_qty) for r in kits.kit_catalog(bom).collect()}
    assert catalog["DINING"] == (["CHAIR", "TABLE"], {"TABLE": 1.0, "CHAIR": 4.0})
    assert catalog["EMPTY"] == ([], {})


def test_pivot_unique_rejects_repeated_cells(spark):
    from ledgerlake.operators.pivot import pivot_unique
    df = spark.createDataFrame([(1, "A", 5), (1, "B", 6), (2, "A", 7), (2, "A", 8)], "k int, c string, v int")
    ok = pivot_unique(df.filter("k = 1"), ["k"], "c", "v", {"A": "a", "B": "b"}).collect()
    assert [(r.k, r.a, r.b) for r in ok] == [(1, 5, 6)]
    with pytest.raises(Exception, match="holds several values"):
        pivot_unique(df, ["k"], "c", "v", {"A": "a", "B": "b"}).collect()


def test_kit_members_lookup(spark):
    items, _, _ = _kit_tables(spark)
    names = spark.createDataFrame([("BED",), ("NOPE",)], "name string")
    got = sorted((r.kit, r.member) for r in kits.kit_members(kits.kit_bom(items), names).collect())
    assert got == [("BED", "HEAD"), ("BED", "RAIL")]


def test_csv_and_page_file_readers(spark, tmp_path):
    from ledgerlake.sources.tables import read_csv, read_page_files
    # invented rows: quoted comma, trailing blank, empty field
    (tmp_path / "h.csv").write_text('datetime,count\n"2021-01-01 00:00:00",5\n"a, b ",\n')
    rows = read_csv(spark, str(tmp_path / "h.csv"), "datetime string, count bigint").collect()
    assert [(r.datetime, r["count"]) for r in rows] == [("2021-01-01 00:00:00", 5), ("a, b ", None)]
    pages = tmp_path / "pages"
    pages.mkdir()
    (pages / "index1.html").write_text("<html>\n<div class='r-ent'>x</div>\n</html>")
    got = read_page_files(spark, str(pages)).collect()
    assert len(got) == 1 and got[0].url.endswith("index1.html") and got[0].html.count("\n") == 2


def test_component_demand_lists_members_only(spark):
    items = spark.createDataFrame(
        [(1, "CHAIR", "Inventory Item", "No", None), (2, "LAMP", "Inventory Item", "No", None), (9, "KIT-1", "Kit/Package", "No", [(1, 4.0)])],
        "item_id bigint, name string, type_name string, isinactive string, members array<struct<member_id: bigint, quantity: double>>")
    headers = spark.createDataFrame([(1, "Sales Order", "2020-05-03 00:00:00", "2020-05-03 00:00:00")],
                                    "transaction_id bigint, transaction_type string, trandate string, last_modified string")
    headers = headers.withColumns({c: headers[c].cast("timestamp_ntz") for c in ("trandate", "last_modified")})
    lines = spark.createDataFrame([(1, 1, 1, -2.0), (1, 2, 2, -5.0), (1, 3, 9, -3.0)],
                                  "transaction_id bigint, transaction_line_id int, item_id bigint, item_count double")
    rows = kits.component_demand(headers, lines, items).collect()
    assert [(r.item_name, r.loose_units, r.kit_units) for r in rows] == [("CHAIR", 2.0, 12.0)]


def test_reports_of_two_days_differ_and_keep_apart(spark, sf_small, tmp_path):
    root = str(tmp_path / "reports")
    first = discounts.run_daily_discount_report(spark, sf_small, root, "2020-05-12").collect()
    second = discounts.run_daily_discount_report(spark, sf_small, root, "2020-06-17").collect()
    assert sorted(first) != sorted(second)
    assert sorted(discounts.run_stored_report_lookup(spark, sf_small, "2020-05-11", root).collect()) == sorted(first)


def test_shipment_from_any_location_keeps_an_item_moving(spark):
    summary = spark.createDataFrame([(1, "A", "Current", 5.0, 2.0), (2, "B", "Current", 5.0, 2.0)],
                                    "item_id bigint, item_name string, status string, inventory double, cost double")
    last = spark.createDataFrame([(1, "2020-06-25")], "item_id bigint, last_date string").selectExpr("item_id", "cast(last_date as date) last_date")
    assert [r.item_id for r in inventory.slow_moving_stock(summary, last, "2020-07-01").collect()] == [2]


def test_reconciliation_of_more_lines_has_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(maintenance, "TASK_LINES", 2)
    headers = spark.sql("""SELECT id AS transaction_id, concat('S', id) AS tranid, 'Sales Order' AS transaction_type, 'Open' AS status,
                        CAST(NULL AS bigint) AS created_from, timestamp_ntz'2020-01-01' AS last_modified FROM range(30)""")
    lines = spark.sql("SELECT id AS transaction_id, 1 AS transaction_line_id, 7L AS item_id, 123L AS account_id, -2.0D AS item_count FROM range(30)")
    found = maintenance.order_reconciliation(headers, lines.union(lines))
    assert found.rdd.getNumPartitions() == 30
    assert {tuple(r) for r in found.collect()} == {(i, 7, f"S{i}", "Open", 2.0, 0.0, 0.0) for i in range(30)}
