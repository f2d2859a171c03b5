"""The tree of common openings of all conversations, with figures for every node.

Conversations that begin with the same turns share the nodes of those turns; training or
scoring can compute a shared node once.  A conversation becomes its path: a fixed number of
bytes for each turn, so that sorted paths visit the tree node by node.

Paths are sorted into ranges, one per task.  A node whose conversations lie in several
ranges must be a beginning of a path at which a range starts.  These splitter paths form the
skeleton of the tree, which every task is sent.  A task finishes all other nodes of its range
alone, in one pass over the sorted paths; for skeleton nodes it returns what its range adds,
and a reduction over those few rows finishes them.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import scratch_dir

# A turn in a path: 16 bytes from role and text, then the number of the text's characters.
TURN_BYTES = 20
# Ids that are hashed or handed on at once, and finished nodes that a task holds before it returns them.
BLOCK_IDS = 100_000
BLOCK_NODES = 20_000
NO_ENDS = hashlib.sha256().hexdigest()

_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_PIECES = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, "
           "ends_sha256 string, node binary, parent_node binary, chars bigint, ends string")
_NAMES = [field.split()[0] for field in _PIECES.split(", ")]
_TYPES = [{"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}[field.split()[1]] for field in _PIECES.split(", ")]


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``path``, TURN_BYTES bytes for each turn.

    Turns are ordered by ``turn``, null first; equal numbers follow in a fixed order.  A null
    role or text counts as empty.  Rows without a ``conv_id`` are left out, repeated rows are
    turns of their own, and other columns are not read.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    content = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text).cast("binary"))
    keys = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.unhex(F.concat(content, F.lpad(F.hex(F.length(text)), 8, "0"))).alias("key"))
    ordered = F.sort_array(F.collect_list(F.struct("turn", "key")))
    return keys.groupBy("conv_id").agg(F.unhex(F.array_join(F.transform(ordered, lambda t: F.hex(t["key"])), "")).alias("path"))


def _common_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths begin with in common."""
    most = min(len(a), len(b)) // TURN_BYTES
    return bisect_left(range(1, most + 1), True, key=lambda n: a[:n * TURN_BYTES] != b[:n * TURN_BYTES])


class _Node:
    """An open node: what its range has added so far, and its place among the unfinished rows (None in the skeleton)."""

    __slots__ = ("first", "n_convs", "children", "leaves", "saved", "ends", "place")

    def __init__(self, place: int | None):
        self.first, self.n_convs, self.children, self.leaves, self.saved, self.ends, self.place = None, 0, 0, 0, 0, None, place


class _Range:
    """One pass over the sorted paths of a range that lies between two splitter paths."""

    def __init__(self, splitters: list[bytes]):
        self.splitters = splitters
        self.path, self.skeleton = b"", 0
        self.open = [_Node(None)]
        self.rows: list[tuple] = []
        self.waiting: list[list] = []  # rows of a subtree that isn't finished: parents' ids are still unknown
        self.ids: list[int] = []

    def _identity(self, depth: int) -> bytes:
        return hashlib.md5(self.path[:depth * TURN_BYTES]).digest()

    def _chars(self, depth: int) -> int:
        return int.from_bytes(self.path[depth * TURN_BYTES - 4:depth * TURN_BYTES]) if depth else 0

    def _add_ends(self) -> None:
        """Hand the collected ids to the node where the present path ends."""
        if not self.ids:
            return
        node, depth = self.open[-1], len(self.open) - 1
        node.n_convs += len(self.ids)
        node.first = self.ids[0] if node.first is None else min(node.first, self.ids[0])
        text = ",".join(map(str, self.ids))
        if node.place is None:
            self.rows.append((self.ids[0], depth, None, None, None, None, None, None, self._identity(depth), None, None, text))
        else:
            if node.ends:
                text = "," + text
            else:
                node.ends = hashlib.sha256()
            node.ends.update(text.encode())
        self.ids = []

    def _close(self) -> None:
        node, depth = self.open.pop(), len(self.open)
        if node.place is None:
            self.rows.append((node.first, depth, None, node.n_convs, node.children, node.leaves, node.saved, None, self._identity(depth),
                              self._identity(depth - 1) if depth else None, self._chars(depth), None))
            if depth:
                self._add_to_parent(node)
            return
        node.leaves = node.leaves or 1
        node.saved += (node.n_convs - 1) * self._chars(depth)
        parent = self.open[-1]
        parent.children += 1
        parent.leaves += node.leaves
        parent.saved += node.saved
        self._add_to_parent(node)
        self.waiting[node.place] = [node.first, depth, parent.place, node.n_convs, node.children, node.leaves, node.saved,
                                    node.ends.hexdigest() if node.ends else NO_ENDS, None, None, None, None]
        if parent.place is None:
            identity = self._identity(depth - 1)
            self.waiting[0][9] = identity
            for row in self.waiting:
                if row[2] is not None:
                    row[2] = self.waiting[row[2]][0]
            self.rows += self.waiting
            self.waiting = []

    def _add_to_parent(self, node: _Node) -> None:
        parent = self.open[-1]
        parent.n_convs += node.n_convs
        parent.first = node.first if parent.first is None else min(parent.first, node.first)

    def add(self, conv_id: int, path: bytes) -> None:
        if path != self.path:
            self._add_ends()
            common = _common_turns(path, self.path)
            while len(self.open) > common + 1:
                self._close()
            self.path = path
            self.skeleton = max((_common_turns(path, s) for s in self.splitters), default=0)
            for depth in range(common + 1, len(path) // TURN_BYTES + 1):
                if depth <= self.skeleton:
                    self.open.append(_Node(None))
                else:
                    self.open.append(_Node(len(self.waiting)))
                    self.waiting.append([])
        self.ids.append(conv_id)
        if len(self.ids) >= BLOCK_IDS:
            self._add_ends()

    def finish(self) -> None:
        self._add_ends()
        while self.open:
            self._close()

    def take(self) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else [[] for _ in _NAMES]
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], names=_NAMES)
        self.rows = []
        return batch


def _walk(starts):
    """Nodes of each range; ``starts`` holds the first path of every range, in order."""
    def walk(batches):
        found = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if found is None:
                firsts = dict(starts.value)
                own = batch["range"][0].as_py()
                later = min((r for r in firsts if r > own), default=None)
                # The first range starts at no splitter.
                found = _Range([firsts[r] for r in (own if own > min(firsts) else None, later) if r is not None])
            for conv_id, path in zip(batch["conv_id"].to_pylist(), batch["path"].to_pylist()):
                found.add(conv_id, path)
                if len(found.rows) >= BLOCK_NODES:
                    yield found.take()
        if found:
            found.finish()
            yield found.take()
    return walk


def _reduce_skeleton(batches):
    """Finish the skeleton from the sums of all ranges: what lies below a node is added from the deepest up."""
    nodes = {row["node"]: row for batch in batches for row in batch.to_pylist()}
    for row in sorted(nodes.values(), key=lambda r: -r["depth"]):
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved_tokens"] += (row["n_convs"] - 1) * row["chars"]
        if row["depth"]:
            parent = nodes[row["parent_node"]]
            row["parent_conv_id"] = parent["conv_id"]
            parent["n_children"] += 1
            parent["n_leaves"] += row["n_leaves"]
            parent["saved_tokens"] += row["saved_tokens"]
    names = ["node", "conv_id", "depth", "parent_conv_id", *_COUNTS]
    yield pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in nodes.values()], pa.binary() if n == "node" else pa.int64()) for n in names], names=names)


def _hash_ends(batches):
    """The hash of each skeleton node's ids, which arrive in order."""
    node, state = None, None
    for batch in batches:
        done = []
        for found, text in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if found != node:
                if state:
                    done.append((node, state.hexdigest()))
                node, state = found, hashlib.sha256(text.encode())
            else:
                state.update(b"," + text.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in ((0, pa.binary()), (1, pa.string()))], names=["node", "ends_sha256"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([state.hexdigest()])], names=["node", "ends_sha256"])


def prefix_trie(paths: DataFrame) -> DataFrame:
    """All nodes of the tree of ``paths`` (``conv_id`` and ``path``, ids unique), from the root on.

    A node stands for the first ``depth`` turns of its members.  It has ``conv_id`` (the least
    member), ``depth``, ``parent_conv_id`` (the parent's, null for the root), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes in its subtree, which includes
    the node), ``saved_tokens`` (characters that its subtree saves if each node is computed
    once instead of once per member) and ``ends_sha256`` (a hash of the ascending ids of the
    conversations that end here, joined by commas).  An empty table has no nodes.
    """
    scratch_dir(paths.sparkSession)
    rows = (paths.select("conv_id", "path").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
            .checkpoint().withColumn("range", F.spark_partition_id()))
    starts = paths.sparkSession.sparkContext.broadcast([tuple(r) for r in rows.groupBy("range").agg(F.min("path")).orderBy("range").collect()])
    pieces = rows.mapInArrow(_walk(starts), _PIECES).checkpoint()

    partial = pieces.where("node is not null")
    sums: list[Column] = [F.sum(c).alias(c) for c in _COUNTS]
    # As many rows as the splitter paths have turns.
    skeleton = (partial.where("ends is null").groupBy("node", "parent_node", "depth", "chars").agg(F.min("conv_id").alias("conv_id"), *sums)
                .coalesce(1).mapInArrow(_reduce_skeleton, "node binary, conv_id bigint, depth bigint, parent_conv_id bigint, " + ", ".join(f"{c} bigint" for c in _COUNTS))
                .checkpoint())
    ends = (partial.where("ends is not null").select("node", "conv_id", "ends").repartition("node").sortWithinPartitions("node", "conv_id")
            .select("node", "ends").mapInArrow(_hash_ends, "node binary, ends_sha256 string"))
    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256"]
    upper = skeleton.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))
    parents = F.broadcast(skeleton.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("upper_conv_id")))
    lower = (pieces.where("node is null").join(parents, "parent_node", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "upper_conv_id")))
    return lower.select(columns).union(upper.select(columns))


def conversation_trie(turns: DataFrame) -> DataFrame:
    """The tree of a table of turns (``conv_id``, ``turn``, ``role``, ``text``); see ``prefix_trie``."""
    return prefix_trie(conversation_paths(turns))
