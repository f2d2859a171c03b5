"""Connected components of an edge table of any size.

Each partition first reduces its own edges with union-find to at most one edge per
node.  What is left is put into as few partitions as BLOCK_EDGES allows and reduced
again; if that is a single one, its stars are the components.  A larger rest alternates two
rewriting steps: every node hands its larger neighbours to its least neighbour, then its
smaller neighbours and itself.  Both are a grouped minimum and a join, so a node with
very many edges is combined before the shuffle and its join partition can be split.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import scratch_dir

BLOCK_EDGES = 1 << 20


def union_find(left: list[int], right: list[int]) -> dict[int, int]:
    """The least member of each node's component; nodes that are their own least are left out."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.get(top, top)) != top:
            top = up
        while x != top:
            parent[x], x = top, parent.get(x, x)
        return top

    for a, b in zip(left, right):
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in parent if root(x) != x}


def _contract(batches):
    """Replace the edges of a partition by stars, block by block."""
    held: list[np.ndarray] = []

    def flush():
        edges = np.concatenate(held)
        held.clear()
        found = union_find(edges[:, 0].tolist(), edges[:, 1].tolist())
        return pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.int64())],
                                          names=["node", "least"])

    for batch in batches:
        held.append(np.stack([batch[0].to_numpy(), batch[1].to_numpy()], axis=1))
        if sum(map(len, held)) >= BLOCK_EDGES:
            yield flush()
    if held:
        yield flush()


def _contracted(edges: DataFrame) -> DataFrame:
    return edges.mapInArrow(_contract, "node bigint, least bigint").checkpoint()


def _rewire(edges: DataFrame, larger: bool) -> DataFrame:
    """One rewriting step over edges (node, least) with node > least."""
    if larger:
        both = edges.union(edges.select("least", "node"))
        least = (both.groupBy("node").agg(F.min("least").alias("to"))
                 .select("node", F.least("node", "to").alias("to")))
        moved = both.join(least, "node").where("least > node").select(F.col("least").alias("node"), F.col("to").alias("least"))
    else:
        least = edges.groupBy("node").agg(F.min("least").alias("to"))
        moved = (edges.join(least, "node").where("least > to")
                 .select(F.col("least").alias("node"), F.col("to").alias("least"))
                 .union(least))
    return moved.where("node <> least").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its component's least node) for every node of a pair table.

    ``edges`` has two bigint columns in any order and direction.  Nodes that are
    the least of their component are left out, as are nodes without an edge.
    Pairs with a null are ignored.
    """
    spark = edges.sparkSession
    scratch_dir(spark)
    a, b = edges.columns
    pairs = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("least")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    stars = _contracted(pairs)
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "least"))).first()
        if state[0] <= BLOCK_EDGES:
            stars = _contracted(stars.coalesce(1))
        elif state != before:
            before = state
            stars = _rewire(_rewire(stars, larger=True), larger=False).checkpoint()
            continue
        return stars.select("node", F.col("least").alias("component"))
