"""Approximate nearest neighbours by inner product, with balanced posting lists.

1.  Balanced k-means on a bounded sample gives the centroids of the posting lists.
    Inner products become distances by one extra component that gives all vectors the
    same length.  The few longest vectors have a list of their own, which every query
    searches, so they don't squeeze all others together.
2.  Every vector joins the list of its nearest centroid and, near a boundary, those of the
    next ones.
3.  A query finds centroids by walking a neighbour graph held in memory, and searches the
    lists whose distance is within a ratio of the nearest.  The ratio is set on the sample,
    so that the wanted recall is met whatever the shape of the data.  Where the lists hold too
    few vectors for a full result, the next nearest lists are searched too.
4.  Lists are searched in blocks; the best rows of all blocks are merged per query.

Equal vectors are interchangeable but for their ids, so only as many as fit into a result
are kept of each, least ids first.  That loses nothing and keeps one very common vector
from filling a list.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.samples import bounded_sample
from ledgerlake.session import scratch_dir

NEIGHBOURS = 20
SAMPLE_ROWS = 20_000
LIST_ROWS = 200
MOST_LISTS = 1024
REPLICAS = 4
BOUNDARY_RATIO = 1.2
GRAPH_LINKS = 12
WANTED_RECALL = 0.97
CALIBRATION_QUERIES = 400
BLOCK_ROWS = 20_000
USUAL_SHARE = 0.99


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _packed(vectors: np.ndarray) -> pa.Array:
    """Vectors as binary values, which move between Spark and Python without a step per component."""
    width = vectors.shape[1] * 8
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(vectors), [None, pa.py_buffer(np.ascontiguousarray(vectors))]).cast(pa.binary())


def _unpacked(vectors: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float64).reshape(len(vectors), -1)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """Lengths of vectors, none of them zero, whose squares may be too large or small for a number."""
    largest = np.abs(vectors).max(axis=1)
    return largest * np.sqrt(((vectors / largest[:, None]) ** 2).sum(axis=1))


def _squares(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum((points ** 2).sum(axis=1)[:, None] - 2 * points @ centroids.T + (centroids ** 2).sum(axis=1), 0)


@dataclass
class PostingIndex:
    """``length``: length that all but the longest vectors keep to; ``links``: the centroids each
    centroid leads to; ``ratio``: how far beyond the nearest list a query looks; ``usual``: squared
    distance between a vector and its nearest centroid, which stands in for smaller ones, as a
    vector next to a centroid would look at that list only; ``share``: part of all lists that a
    query searches; ``homes``: vectors of each list that have no nearer one; ``blocks``: blocks of
    each list.  The list behind the last centroid's holds the longest vectors."""

    centroids: np.ndarray
    length: float
    links: np.ndarray
    ratio: float = 1.0
    usual: float = 0.0
    share: float = 1.0
    homes: np.ndarray | None = None
    blocks: np.ndarray | None = None

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Scale to ``length`` and add the component that makes all vectors equally long."""
        scaled = vectors / self.length
        return np.column_stack([scaled, np.sqrt(np.maximum(1 - (scaled ** 2).sum(axis=1), 0))])

    def aim(self, queries: np.ndarray) -> np.ndarray:
        """Queries scaled to the same length, which keeps the order of their neighbours."""
        return np.column_stack([queries / _lengths(queries)[:, None], np.zeros(len(queries))])

    def lists_of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of a vector's position and a list it belongs to, and whether that is the nearest."""
        long = _lengths(vectors) > self.length
        usual = (~long).nonzero()[0]
        squares = _squares(self.lift(vectors[usual]), self.centroids)
        near = np.argsort(squares, axis=1, kind="stable")[:, :REPLICAS]
        reach = np.take_along_axis(squares, near, axis=1)
        within = reach <= BOUNDARY_RATIO ** 2 * np.maximum(reach[:, :1], self.usual)
        within[:, :1] = True
        rows, columns = within.nonzero()
        return (np.concatenate([usual[rows], long.nonzero()[0]]), np.concatenate([near[rows, columns], np.full(long.sum(), len(self.centroids))]),
                np.concatenate([columns == 0, np.ones(long.sum(), bool)]))

    def walk(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query's position and a list to search for it.

        Starts from a few centroids and follows the links of all within the ratio of the nearest.
        """
        points = self.aim(queries)
        count = len(self.centroids)
        squares = np.full((len(points), count), np.inf)
        open_rows = np.repeat(np.arange(len(points)), len(starts := np.arange(0, count, max(1, int(count ** 0.5)))))
        open_lists = np.tile(starts, len(points))
        followed = np.zeros(squares.shape, bool)
        while len(open_rows):
            squares[open_rows, open_lists] = ((points[open_rows] - self.centroids[open_lists]) ** 2).sum(axis=1)
            reach = self.ratio ** 2 * np.maximum(squares.min(axis=1, keepdims=True), self.usual)
            rows, lists = ((squares <= reach) & ~followed).nonzero()
            followed[rows, lists] = True
            wanted = np.zeros(squares.shape, bool)
            wanted[np.repeat(rows, self.links.shape[1]), self.links[lists].ravel()] = True
            open_rows, open_lists = (wanted & np.isinf(squares)).nonzero()
        chosen = np.column_stack([squares <= reach, np.ones(len(points), bool)])
        # A full result and the query itself, if there are so many vectors.
        short = (chosen @ self.homes < min(NEIGHBOURS + 1, self.homes.sum())).nonzero()[0]
        order = np.argsort(_squares(points[short], self.centroids), axis=1)
        before = np.cumsum(self.homes[order], axis=1) - self.homes[order] + self.homes[-1]
        rows, columns = (before < NEIGHBOURS + 1).nonzero()
        chosen[short[rows], order[rows, columns]] = True
        return (chosen & (self.blocks > 0)).nonzero()


def _balanced_centroids(points: np.ndarray, count: int) -> np.ndarray:
    """k-means whose crowded clusters look farther away, so sizes even out."""
    draw = np.random.default_rng(7)
    centroids = points[draw.choice(len(points), count, replace=False)]
    handicap = np.zeros(count)
    for _ in range(12):
        squares = _squares(points, centroids)
        nearest = (squares + handicap).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=count)
        handicap += 0.1 * squares.min(axis=1).mean() * (sizes * count / len(points) - 1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], points[draw.choice(len(points), count)])
    return centroids


def fit_index(vectors: DataFrame, id_col: str, vector_col: str) -> PostingIndex:
    """Fit lists, graph and search ratio on a repeatable sample of about SAMPLE_ROWS vectors."""
    total = vectors.count()
    sample = _matrix(bounded_sample(vectors, id_col, SAMPLE_ROWS).orderBy(id_col).select(vector_col).toArrow()[0])
    lengths = _lengths(sample)
    index = PostingIndex(np.zeros((0, 0)), float(np.quantile(lengths, USUAL_SHARE, method="lower")), np.zeros((0, 0), int))
    usual = index.lift(sample[lengths <= index.length])
    count = int(np.clip(total // LIST_ROWS, 1, min(MOST_LISTS, len(usual))))
    index.centroids = _balanced_centroids(usual, count)
    index.usual = float(np.median(_squares(usual, index.centroids).min(axis=1)))
    near = np.argsort(_squares(index.centroids, index.centroids), axis=1)[:, 1:GRAPH_LINKS + 1]
    index.links = np.column_stack([near, (np.arange(count) + 1) % count, (np.arange(count) - 1) % count])

    # The ratio at which the lists of the sample's true neighbours come within reach.
    queries = sample[np.random.default_rng(8).choice(len(sample), min(len(sample), CALIBRATION_QUERIES), replace=False)]
    with np.errstate(over="ignore", invalid="ignore"):
        neighbours = np.argsort(-(queries @ sample.T), axis=1, kind="stable")[:, :NEIGHBOURS + 1]
    squares = np.column_stack([_squares(index.aim(queries), index.centroids), np.zeros(len(queries))])
    nearest = np.maximum(squares[:, :-1].min(axis=1, keepdims=True), index.usual)
    rows, lists, _ = index.lists_of(sample)
    reach = np.full((len(queries), len(sample)), np.inf)
    for query in range(len(queries)):
        np.minimum.at(reach[query], rows, squares[query, lists])
    needed = np.take_along_axis(reach, neighbours, axis=1) / np.maximum(nearest, np.finfo(float).tiny)
    index.ratio = float(np.quantile(needed, WANTED_RECALL)) ** 0.5 + 1e-9
    index.share = float((squares[:, :-1] <= index.ratio ** 2 * nearest).mean())
    return index


def _measure_lists(index: PostingIndex, vectors: DataFrame) -> None:
    """Count the vectors of every list, for its blocks and for how far a query must look."""
    def measure(batches):
        for batch in batches:
            if batch.num_rows:
                _, lists, nearest = index.lists_of(_matrix(batch["vector"]))
                sizes, homes = np.bincount(lists), np.bincount(lists, nearest).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sizes))), pa.array(sizes), pa.array(homes)], names=["list", "size", "home"])

    found = vectors.select("vector").mapInArrow(measure, "list bigint, size bigint, home bigint").groupBy("list").agg(F.sum("size"), F.sum("home")).toArrow()
    index.homes, index.blocks = np.zeros((2, len(index.centroids) + 1), np.int64)
    index.homes[found[0].to_numpy()] = found[2].to_numpy()
    index.blocks[found[0].to_numpy()] = -(-found[1].to_numpy() // BLOCK_ROWS)


def _search_block(postings: pa.Table, queries: pa.Table) -> pa.Table:
    """The best rows of one block for each of its queries, as a list of (away, vec_id)."""
    parts = []
    ids, vectors = postings["vec_id"].to_numpy(), _unpacked(postings["vector"]) if postings.num_rows else None
    for start in range(0, queries.num_rows if len(ids) else 0, 512):
        part = queries.slice(start, 512)
        asking, points = part["query_id"].to_numpy(), _unpacked(part["vector"])
        with np.errstate(over="ignore", invalid="ignore"):
            rough = points @ vectors.T
        # Equal vectors may differ in the last digit here, so a few more than needed are compared again.
        near = np.argpartition(-rough, min(2 * NEIGHBOURS + 2, len(ids)) - 1, axis=1)[:, :2 * NEIGHBOURS + 2]
        with np.errstate(over="ignore", invalid="ignore"):
            away = -np.einsum("qnd,qd->qn", vectors[near], points)
        near = ids[near]
        itself = near == asking[:, None]
        order = np.lexsort((near, away, itself), axis=1)[:, :NEIGHBOURS]
        away, near, real = (np.take_along_axis(x, order, axis=1) for x in (away, near, ~itself))
        bounds = np.concatenate([[0], np.cumsum(real.sum(axis=1))])
        items = pa.StructArray.from_arrays([pa.array(away[real]), pa.array(near[real])], names=["away", "vec_id"])
        parts.append(pa.table({"query_id": asking, "found": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)}))
    item = pa.list_(pa.struct([("away", pa.float64()), ("vec_id", pa.int64())]))
    return pa.concat_tables(parts) if parts else pa.table({"query_id": pa.array([], pa.int64()), "found": pa.array([], item)})


def usable(vector: str) -> Column:
    """Whether a vector has only finite components and is not all zero."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The 20 rows with the largest inner product for every row that ``is_query`` selects.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the inner product in
    double precision), nearest first and ties by id.  A query is no neighbour of itself.
    Null, empty and zero vectors, vectors with a null or non-finite component, rows without
    an id, and vectors of another than the most common length take no part.
    """
    rows = (vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
            .where(F.coalesce(usable("vector"), F.lit(False)) & F.col("vec_id").isNotNull()))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    result = "query_id bigint, rank int, vec_id bigint, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], result)
    rows = rows.where(F.size("vector") == lengths["length"])
    scratch_dir(vectors.sparkSession)
    equal = Window.partitionBy("vector").orderBy("vec_id")
    candidates = (rows.select("vec_id", "vector").withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= NEIGHBOURS + 1)
                  .select("vec_id", "vector").checkpoint())
    index = fit_index(candidates, "vec_id", "vector")
    _measure_lists(index, candidates)
    shared = vectors.sparkSession.sparkContext.broadcast(index)

    def post(batches):
        index = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _matrix(batch["vector"])
            at, lists, _ = index.lists_of(points)
            ids = batch["vec_id"].to_numpy()[at]
            yield pa.RecordBatch.from_arrays([pa.array(lists), pa.array(ids % index.blocks[lists]), pa.array(ids), _packed(points[at])],
                                             names=["list", "block", "vec_id", "vector"])

    def ask(batches):
        index = shared.value
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                points = _matrix(batch["vector"])
                at, lists = index.walk(points)
                counts = index.blocks[lists]
                block = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                at, lists = np.repeat(at, counts), np.repeat(lists, counts)
                yield pa.RecordBatch.from_arrays([pa.array(lists), pa.array(block), batch["vec_id"].take(pa.array(at)), _packed(points[at])],
                                                 names=["list", "block", "query_id", "vector"])

    # A list's queries come in turns of about BLOCK_ROWS, each with its own copy of the list.
    asking = rows.where("asks").select("vec_id", "vector")
    turns = 1 + int(asking.count() * index.share) // BLOCK_ROWS
    postings = (candidates.mapInArrow(post, "list bigint, block bigint, vec_id bigint, vector binary")
                .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1)))))
    queries = asking.mapInArrow(ask, "list bigint, block bigint, query_id bigint, vector binary").withColumn("turn", F.pmod(F.xxhash64("query_id"), F.lit(turns)).cast("int"))
    found = (postings.groupBy("list", "block", "turn").cogroup(queries.groupBy("list", "block", "turn"))
             .applyInArrow(_search_block, "query_id bigint, found array<struct<away: double, vec_id: bigint>>"))
    # A vector is in at most REPLICAS lists, so the first ones of all lists hold enough different ones.
    nearest = F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, REPLICAS * NEIGHBOURS)
    best = found.groupBy("query_id").agg(F.slice(F.array_distinct(nearest), 1, NEIGHBOURS).alias("found"))
    return (best.select("query_id", F.posexplode("found").alias("rank", "near"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "near.vec_id", (-F.col("near.away")).alias("score")))


def run_nearest_neighbours(spark, tables_dir: str) -> DataFrame:
    """Neighbours of every twentieth stored embedding among all of them."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
