"""Account profit and stock age, worked out by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlake.plans import profit
from ledgerlake.sources.tables import SCHEMAS

T0 = dt.datetime(2020, 6, 10)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def header(number, kind, status, day=T0, account=7, changed=T0):
    return (number, f"N{number}", account, kind, status, day, None, changed)


def costs(spark):
    return table(spark, "erp_item_prices", [(1, 102, "Cost", Decimal(4), "No"), (1, 102, "Cost", Decimal(90), "Yes"), (2, 102, "Cost", Decimal(0), "No")])


def test_profit_by_hand(spark):
    headers = [header(1, "Invoice", "Open"), header(2, "Cash Sale", "Voided"), header(3, "Return Authorization", "Refunded"),
               header(4, "Invoice", "Open"), header(4, "Invoice", "Voided", changed=T0 + dt.timedelta(1)), header(5, "Return Authorization", "Open"),
               header(6, "Invoice", "Paid In Full", day=dt.datetime(2020, 7, 31, 9)), header(7, "Invoice", "Open", account=None), header(8, "Invoice", "Open", account=99)]
    lines = [(1, 1, 1, 201, 123, -3.0, Decimal(-30)), (1, 1, 1, 201, 123, -3.0, Decimal(-30)), (1, 2, 1, 201, 123, 1.0, Decimal(10)), (1, 3, 1, 201, 123, -9.0, None),
             (2, 1, 2, 201, 123, -1.0, Decimal(-8)), (3, 1, 1, 201, 123, 1.0, Decimal(9)), (3, 2, 2, 201, 123, 1.0, Decimal(3)), (3, 3, 1, 201, 123, -1.0, Decimal(-1))]
    lines += [(i, 1, 1, 201, 123, 1.0 if i == 5 else -1.0, Decimal(5 if i == 5 else -5)) for i in (4, 5, 6, 7, 8)]
    entities = table(spark, "erp_entities", [(7, "Account ", None, "No", T0)])
    found = profit.account_profit(table(spark, "erp_transactions", headers), table(spark, "erp_lines", lines), entities, costs(spark)).collect()
    assert {tuple(r) for r in found} == {
        (7, dt.date(2020, 6, 1), "Account ", Decimal(38), Decimal(12), 8.0, 18.0, Decimal(5)),
        (7, dt.date(2020, 7, 1), "Account ", Decimal(5), Decimal(0), 4.0, 1.0, Decimal(0))}


def test_stock_age_by_hand(spark):
    lists = table(spark, "erp_lists", [(201, "location", "CA-F"), (205, "location", "CA-F In Transit"), (2, "item_status", "Current")])
    items = table(spark, "erp_items", [(i, f"I{i}", "Inventory Item", 2, "No", 1.0, None, None, T0, None) for i in (1, 2)])
    stock = table(spark, "erp_item_stock", [(1, 201, 10.0, None), (1, 201, 14.0, None), (1, 205, 5.0, None), (2, 201, 6.0, None)])
    days = {1: T0, 2: T0 + dt.timedelta(1), 3: T0 + dt.timedelta(1, 3600), 4: dt.datetime(2021, 1, 1)}
    headers = [header(i, "Item Receipt", "Any", day) for i, day in days.items()] + [header(5, "Invoice", "Open")]
    lines = [(1, 1, 1, 201, 123, 20.0, None), (2, 1, 1, 201, 123, 3.0, None), (2, 1, 1, 201, 123, 3.0, None), (3, 1, 1, 201, 123, 2.0, None),
             (4, 1, 1, 201, 123, 50.0, None), (5, 1, 1, 201, 123, 50.0, None), (1, 2, 2, 201, 123, 4.0, None), (1, 3, 2, 201, 9, 4.0, None)]
    found = profit.stock_age(table(spark, "erp_transactions", headers), table(spark, "erp_lines", lines), items, stock, costs(spark), lists).collect()
    assert {tuple(r) for r in found} == {
        (1, 201, dt.date(2020, 6, 11), 204, 5.0, 20.0), (1, 201, dt.date(2020, 6, 10), 205, 7.0, 28.0),
        (2, 201, dt.date(2020, 6, 10), 205, 4.0, None), (2, 201, None, None, 2.0, None)}
