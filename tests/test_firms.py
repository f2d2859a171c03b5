"""Firms across registries: brute force, long chains, keys shared by thousands. Names and numbers are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from comparisons import data_root
from ledgerlake.operators import components
from ledgerlake.plans import firms
from ledgerlake.sources.tables import Tables

RECORD = "tax_id string, name string, address string"


def grouped_one_by_one(records):
    """Merge groups key by key."""
    group = {r: {r} for r in records}
    keys = defaultdict(list)
    for record in records:
        tax_id, name, address = record
        if tax_id is not None:
            keys[tax_id].append(record)
        if name is not None and address is not None:
            keys[name, address].append(record)
    for first, *others in keys.values():
        for other in others:
            if group[first] is not group[other]:
                small, large = sorted((group[first], group[other]), key=len)
                large |= small
                for record in small:
                    group[record] = large
    ids = {id(g): {r[0] for r in g} - {None} for g in group.values()}
    return {(*r, min(ids[id(g)], default=None), len(ids[id(g)])) for r, g in group.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_of_stored_records(spark, folder):
    t = Tables(spark, f"{data_root()}/{folder}")
    records = firms.registry_records(t.penalties, t.factory_registry, t.tax_registry)
    got = [tuple(r) for r in firms.firm_groups(records).collect()]
    assert len(got) == len(set(got)) and set(got) == grouped_one_by_one([tuple(r) for r in records.collect()])


@pytest.mark.parametrize("block", [components.BLOCK_EDGES, 0])
def test_long_chain_and_common_key(spark, monkeypatch, block):
    monkeypatch.setattr(components, "BLOCK_EDGES", block)  # 0: as for more links than a block holds
    records = []
    for i in range(300):  # each tax ID has the address of the next one
        records += [(f"{i:08}", f"firm {i}", "x"), (f"{i:08}", f"firm {i + 1}", "x")]
    records += [("99999999", f"branch {i}", "y") for i in range(3000)] + [(None, "lone", None), (None, None, None), (None, "branch 7", "y")]
    random.Random(1).shuffle(records)
    frame = spark.createDataFrame(sorted(set(records), key=str), RECORD).repartition(7)
    assert {tuple(r) for r in firms.firm_groups(frame).collect()} == grouped_one_by_one(set(records))


def test_similar_names_equal_comparing_all(spark):
    draw = random.Random(2)
    words = ["工業", "化學", "台", "大", "新", "榮", "Acme", "er", "o"]
    sides = [sorted({"".join(draw.choices(words, k=draw.randint(0, 7))) + draw.choice(["", "股份有限公司"]) for _ in range(450)}) for _ in range(2)]
    pairs = {n: {n[i:i + 2] for i in range(len(n) - 1)} for side in sides for n in side}
    want = {(a, b, len(pairs[a] & pairs[b]) / len(pairs[a] | pairs[b])) for a in sides[0] for b in sides[1]
            if pairs[a] and pairs[b] and 4 * len(pairs[a] & pairs[b]) >= 3 * len(pairs[a] | pairs[b])}
    got = [tuple(r) for r in firms.similar_names(*[spark.createDataFrame([(n,) for n in side], "name string") for side in sides]).collect()]
    assert len(want) > 100 and len(got) == len(set(got)) and set(got) == want


def test_unlike_names_are_not_passed_on(spark):
    """Names that only share a pair of characters are compared where they meet, not shuffled for it."""
    left, right = ([(f"{c}{i}金屬{i}{c}",) for i in range(10, 60)] for c in "甲乙")
    frames = [spark.createDataFrame(side, "name string") for side in (left, right)]
    found = firms.similar_names(*frames, percent=40)
    pairs = {n: {n[i:i + 2] for i in range(len(n) - 1)} for n, in left + right}
    want = {(a, b) for a, in left for b, in right if 5 * len(pairs[a] & pairs[b]) >= 2 * len(pairs[a] | pairs[b])}
    assert len(want) >= 50 and {(r.left, r.right) for r in found.collect()} == want
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("array_intersect") < plan.index("Join")
    assert not any("Join" in line for line in plan[:plan.index("array_intersect")].splitlines())
