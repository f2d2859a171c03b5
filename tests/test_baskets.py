"""New kits and kits within orders, against trying every set and every choice. All orders are made up."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations, product
from math import prod

import pytest

from comparisons import data_root
from ledgerlake.plans import baskets, kits
from ledgerlake.sources.tables import SCHEMAS, Tables

T0 = dt.datetime(2020, 6, 10)


def items_table(spark, bills):
    """Inventory items 1 to 12 and a kit per entry of ``bills``."""
    rows = [(i, f"I{i}", "Inventory Item", 2, "No", 1.0, None, None, T0, None) for i in range(1, 13)]
    rows += [(100 + n, f"KIT-{n}", "Kit/Package", 2, inactive, 1.0, None, None, T0, members) for n, (inactive, members) in enumerate(bills)]
    return spark.createDataFrame(rows, SCHEMAS["erp_items"])


def test_candidates_equal_trying_every_set(spark):
    draw = random.Random(3)
    orders = [sorted(set(draw.choices(range(1, 9), k=draw.randint(1, 6)))) for _ in range(120)] + [[1, 2, 3, 4, 5]] * 8
    kit_members = [("No", [(1, 2.0), (2, None), (3, 1.0)]), ("Yes", [(4, 1.0), (5, 1.0)]), ("No", []), ("No", None)]
    found = baskets.kit_candidates(spark.createDataFrame([(str(i), o) for i, o in enumerate(orders)], "so_number string, items array<bigint>"),
                                   items_table(spark, kit_members)).collect()
    want = {}
    for size in range(2, 9):
        for chosen in combinations(range(1, 9), size):
            count = sum(set(chosen) <= set(o) for o in orders)
            if count >= 10 and not set(chosen) <= {1, 2, 3}:
                want[chosen] = count, count / len(orders) / prod(sum(i in o for o in orders) / len(orders) for i in chosen)
    assert len(want) > 20 and len(found) == len(want)
    for row in found:
        assert want[tuple(row["items"])] == (row.orders, pytest.approx(row.lift))


def test_no_orders(spark):
    none = spark.createDataFrame([], "so_number string, items array<bigint>")
    assert baskets.kit_candidates(none, items_table(spark, [])).count() == 0


def test_more_orders_make_more_partitions(spark, monkeypatch):
    searched = []

    class Watched(baskets.FPGrowth):
        def fit(self, rows):
            searched.append((self.getNumPartitions(), rows.rdd.getNumPartitions()))
            return super().fit(rows)

    monkeypatch.setattr(baskets, "FPGrowth", Watched)
    monkeypatch.setattr(baskets, "TASK_BASKETS", 2)
    orders = spark.range(60).selectExpr("string(id) AS so_number", "array(1L, 2L + id % 2) AS items")
    found = baskets.kit_candidates(orders, items_table(spark, [])).collect()
    assert searched == [(30, 30)]
    assert {(*row["items"], row.orders) for row in found} == {(1, 2, 30), (1, 3, 30)}


def every_choice(have, needs):
    """The best by trying all numbers of all kits."""
    ids = sorted(needs)
    most = [int(min(have[i] // q for i, q in needs[k].items())) for k in ids]
    possible = [c for c in product(*[range(m + 1) for m in most])
                if all(sum(n * needs[k].get(i, 0) for n, k in zip(c, ids)) <= have[i] for i in have)]
    chosen = min(possible, key=lambda c: (-sum(n * sum(needs[k].values()) for n, k in zip(c, ids)), sum(c), [k for n, k in zip(c, ids) for _ in range(n)]))
    return {k: n for k, n in zip(ids, chosen) if n}


def test_best_kits_equal_trying_every_choice():
    draw = random.Random(4)
    for _ in range(400):
        have = {i: float(draw.randint(0, 5)) for i in range(5)}
        needs = {k: {i: float(draw.randint(1, 2)) for i in draw.sample(range(5), draw.randint(1, 3))} for k in draw.sample(range(50), draw.randint(1, 4))}
        assert baskets.best_kits(have, needs) == every_choice(have, needs)


def test_breakdown_of_orders(spark):
    items = items_table(spark, [("No", [(1, 1.0), (2, 1.0)]), ("No", [(2, 1.0), (3, 1.0), (4, 1.0)]), ("No", [(5, 2.0)]), ("No", [(6, None)]), ("Yes", [(1, 1.0)])])
    ordered = spark.createDataFrame([("A", 1, 1.0), ("A", 2, 1.0), ("A", 3, 1.0), ("A", 4, 1.0), ("B", 5, 5.0), ("B", 6, 1.0), ("C", 1, 9.0)],
                                    "so_number string, item_id bigint, quantity double")
    got = {tuple(r) for r in baskets.kit_breakdown(ordered, kits.kit_bom(items)).collect()}
    assert got == {("A", 101, "KIT-1", 1, 3.0), ("B", 102, "KIT-2", 2, 4.0)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_no_unit_is_used_twice(spark, folder):
    t = Tables(spark, f"{data_root()}/{folder}")
    ordered = kits.order_quantities(kits.order_lines(t.erp_transactions, t.erp_lines, t.erp_items))
    have = {(r.so_number, r.item_id): r.quantity for r in ordered.collect()}
    need = kits.kit_needs(kits.kit_bom(t.erp_items))[1].collect()
    used = {}
    for row in baskets.run_order_kit_breakdown(spark, f"{data_root()}/{folder}").collect():
        for entry in need:
            if entry.kit_id == row.kit_id:
                used[row.so_number, entry.member_id] = used.get((row.so_number, entry.member_id), 0) + row.kits * entry.need
    assert used and all(units <= have[key] for key, units in used.items())


def test_matches_found_by_rarest_member_equal_scoring_every_pair(spark):
    draw = random.Random(8)
    amounts = [1.0, 1.0, 1.0, 1.0, 0.5, 2.0, 0.0, -1.0, None]
    bills = [("No", [(draw.randint(1, 9), draw.choice(amounts)) for _ in range(draw.randint(1, 4))]) for _ in range(60)]
    bills += [("No", [(1, 1.0), (i, 1.0)]) for i in range(2, 10)] + [("No", [(3, None)]), ("No", [(1, 1.0), (12, 1.0)])]
    bom = kits.kit_bom(items_table(spark, bills))
    # Item 1 is on every order.
    lines = [(f"S{o}", i, "candidate") for o in range(80) for i in {1, *draw.choices(range(1, 10), k=draw.randint(0, 5))}]
    classes = spark.createDataFrame(lines, "so_number string, item_id bigint, class string")
    scored = kits.kit_detection(classes, bom).where("match = 'YES'").select("so_number", "kit_id", "kit").collect()
    found = kits.detected_matches(classes, bom).collect()
    assert len(found) > 100 and sorted(found) == sorted(scored)
