"""Near-duplicate documents: SuperMinHash signatures, banding, verification, components.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles reaches the threshold.  The steps:

1.  One pass over the texts makes each set's size, fingerprint and signature.
    Documents with equal sets collapse to the one with the least id.
2.  The signature is cut into bands; documents that agree on a whole band share a
    bucket.  Each bucket compares its members with one leader only.  Every band
    orders the documents differently, so a large group meets many leaders and the
    number of pairs stays proportional to its size.
3.  Pairs whose signatures could reach the threshold are confirmed on the full sets,
    and the confirmed links give components.
4.  Where buckets still hold several components, their documents are written as
    differences from one center, and an equality join on rare differences finds the
    links that no leader covered, so none that could join two components is lost.

With the default 24 bands of 5 registers, a pair at the threshold of 0.85 shares no
bucket once in a million pairs.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.components import connected_components
from ledgerlake.llm.superminhash import signatures
from ledgerlake.llm.words import SHINGLE_WORDS, byte_batches, distinct, mix, split_words, windows
from ledgerlake.session import scratch_dir

BANDS = 24
BAND_REGISTERS = 5
REGISTERS = BANDS * BAND_REGISTERS
# Four bits of every register, as four planes of two 60-bit words each.
PLANES = 4
# Registers that may differ in a pair at the threshold: five standard deviations above the mean.
ESTIMATE_SLACK = 5.0
# Ids (8 bytes each) that may be sent to every executor.
BROADCAST_IDS = 1_000_000


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in ascending order, flat, with bounds."""
    words = split_words(texts)
    return distinct(*windows(words.hashes, words.bounds, SHINGLE_WORDS))


def _bit_planes(registers: np.ndarray) -> np.ndarray:
    weights = np.uint64(1) << np.arange(REGISTERS // 2, dtype=np.uint64)
    scrambled = mix(registers).reshape(len(registers), 2, REGISTERS // 2)
    return np.stack([(((scrambled >> np.uint64(p)) & np.uint64(1)) * weights).sum(axis=2, dtype=np.uint64)
                     for p in range(PLANES)], axis=1).reshape(len(registers), 2 * PLANES)


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(rows.reshape(-1).view(np.int64)), rows.shape[1]).cast(pa.list_(pa.int64()))


def _prints(sets: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Two sums over each set, which equal sets share."""
    sums = [np.concatenate([[0], np.cumsum(mix(sets + np.uint64(k)), dtype=np.uint64)]).astype(np.uint64) for k in (1, 2)]
    return _lists(np.stack([s[bounds[1:]] - s[bounds[:-1]] for s in sums], axis=1))


def _sign(batches):
    for batch in byte_batches(batches, 1 << 20):
        sets, bounds = shingle_sets(batch["text"])
        sizes = np.diff(bounds)
        registers = signatures(sets, bounds, REGISTERS)
        keys = np.zeros((len(registers), BANDS), np.uint64)
        for r in range(BAND_REGISTERS):
            keys = mix(keys + registers[:, r::BAND_REGISTERS])
        keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes), _prints(sets, bounds), _lists(keys), _lists(_bit_planes(registers))],
                                         names=["id", "size", "print", "bands", "planes"])


def _could_reach(a: str, b: str, threshold: float) -> Column:
    """Whether sizes and signatures allow the threshold; its cost is a few bit operations."""
    mean = REGISTERS * (1 - threshold) * (1 - 0.5 ** PLANES)
    allowed = mean + ESTIMATE_SLACK * (mean * threshold) ** 0.5
    differing = [F.bit_count(reduce(Column.bitwiseOR, [F.col(f"{a}.planes")[2 * p + half].bitwiseXOR(F.col(f"{b}.planes")[2 * p + half])
                                                       for p in range(PLANES)])) for half in (0, 1)]
    sizes = F.least(f"{a}.size", f"{b}.size") >= threshold * F.greatest(f"{a}.size", f"{b}.size")
    return sizes & (differing[0] + differing[1] <= allowed)


def _set_column(batches):
    for batch in byte_batches(batches):
        sets, bounds = shingle_sets(batch["text"])
        yield pa.RecordBatch.from_arrays([batch["id"], _prints(sets, bounds), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(sets.view(np.int64)))],
                                         names=["id", "print", "shingles"])


def _verifier(percent: int):
    def verify(batches):
        for batch in batches:
            keep = []
            for left, right in zip(batch["left_set"], batch["right_set"]):
                a, b = (x.values.to_numpy().view(np.uint64) for x in (left, right))
                at = np.searchsorted(b, a)
                common = int((b[np.minimum(at, len(b) - 1)] == a).sum())
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([batch["left"], batch["right"]], names=["left", "right"]).filter(pa.array(keep, pa.bool_()))
    return verify


def _sets_of(texts: DataFrame, members: DataFrame) -> DataFrame:
    """The full shingle sets of some documents.

    A short list of ids goes to the texts; a longer one is joined by shuffle.
    """
    members = members.checkpoint()
    chosen = F.broadcast(members) if members.count() <= BROADCAST_IDS else members
    return texts.join(chosen, "id", "left_semi").mapInArrow(_set_column, "id bigint, print array<bigint>, shingles array<bigint>").groupBy("id").agg(
        F.max_by("shingles", F.struct(F.size("shingles"), "print")).alias("shingles"))


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    members = pairs.select(F.explode(F.array("left", "right")).alias("id")).distinct()
    sets = _sets_of(texts, members)
    both = (pairs.join(sets.toDF("left", "left_set"), "left")
            .join(sets.toDF("right", "right_set"), "right"))
    return both.select("left", "right", "left_set", "right_set").mapInArrow(_verifier(percent), "left bigint, right bigint")


def _links_across(members: DataFrame, links: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between different components of documents whose buckets overlap.

    Documents joined by shared buckets form a family, whose best-linked member is its
    center.  Each set is written as its difference from the center's set: near copies
    have short differences, and the size of two documents' difference follows from what
    their differences share.  A link between documents that are not both linked to the
    center needs a shared element among the rarest of both differences, so an equality
    join on those finds all links without comparing all pairs of a family.
    """
    family = connected_components(members.select("id", "least")).withColumnRenamed("node", "id")
    open_docs = (members.select("id", F.col("component").alias("group")).distinct().join(family, "id", "left")
                 .select("id", "group", F.coalesce("component", "id").alias("family")))
    sets = _sets_of(texts, open_docs.select("id")).join(open_docs, "id").checkpoint()
    degrees = links.select(F.explode(F.array("left", "right")).alias("id")).groupBy("id").agg(F.count("*").alias("links"))
    centers = (sets.select("family", "id", F.size("shingles").alias("size")).join(degrees, "id", "left")
               .groupBy("family").agg(F.min(F.struct(-F.coalesce("links", F.lit(0)), "size", "id"))["id"].alias("id"))
               .join(sets.select("id", F.col("shingles").alias("core")), "id").select("family", F.col("id").alias("center"), "core"))
    changed = (sets.join(centers, "family")
               .select("family", "id", "group", "center", F.size("shingles").alias("size"), F.size("core").alias("core_size"),
                       F.concat(F.array_except("shingles", "core"), F.array_except("core", "shingles")).alias("changes"))
               .withColumn("n", F.size("changes")).checkpoint())
    to_center = (changed.where((F.col("id") != F.col("center")) & ((100 + percent) * F.col("n") <= (100 - percent) * (F.col("size") + F.col("core_size"))))
                 .select(F.col("id").alias("left"), F.col("center").alias("right")))

    elements = changed.select("family", "id", "group", "size", "n", F.explode("changes").alias("element"))
    common = elements.groupBy("family", "element").agg(F.count("*").alias("uses"))
    rarest_first = Window.partitionBy("id").orderBy("uses", "element")
    rare = (elements.join(common, ["family", "element"]).withColumn("before", F.row_number().over(rarest_first) - 1)
            .where((F.col("uses") > 1) & (percent * F.col("before") <= (100 - percent) * F.col("size"))).drop("uses").checkpoint())
    a, b = rare.where(2 * percent * F.col("before") <= (100 - percent) * F.col("size")).alias("a"), rare.alias("b")
    most_shared = F.least(F.col("a.n") - F.col("a.before"), F.col("b.n") - F.col("b.before"))
    pairs = (a.join(b, (F.col("a.family") == F.col("b.family")) & (F.col("a.element") == F.col("b.element"))
                    & (F.col("a.group") != F.col("b.group")) & (F.struct("a.n", "a.id") < F.struct("b.n", "b.id"))
                    & ((100 + percent) * (F.col("a.n") + F.col("b.n") - 2 * most_shared) <= (100 - percent) * (F.col("a.size") + F.col("b.size"))))
             .select(F.col("a.id").alias("left"), F.col("b.id").alias("right")).distinct().checkpoint())
    return to_center.union(_confirmed(pairs, texts, percent))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """Component of near-duplicates for every document.

    Returns one row per input row: the id, ``n_shingles`` (size of its set),
    ``component_id`` (least id reachable over links, itself included) and ``kept``
    (whether it is that document).  ``percent`` is the least similarity of a link.
    Null, empty and blank texts have an empty set and no links.  Texts under five
    words are one shingle.  Rows that repeat an id count as one document, whose text is the
    one with the largest set (of equally large ones, that with the largest sums of hashes); a
    null id gets a null component and is kept.  Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    scratch_dir(spark)
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = texts.mapInArrow(_sign, "id bigint, size bigint, print array<bigint>, bands array<bigint>, planes array<bigint>").checkpoint()
    linkable = signed.where("size > 0 and id is not null")
    text = F.struct("size", "print")
    repeated = (linkable.groupBy("id").agg(F.max(text).alias("largest"), F.min(text).alias("least")).where("largest <> least")
                .select("id", "largest").checkpoint())
    if not repeated.isEmpty():
        linkable = linkable.join(repeated, "id", "left").where(F.col("largest").isNull() | (F.col("largest") == text)).drop("largest")

    equal = (linkable.groupBy(F.col("print")[0].alias("p0"), F.col("print")[1].alias("p1"), "size")
             .agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first <> last").drop("last").checkpoint())
    with_first = (linkable.withColumns({"p0": F.col("print")[0], "p1": F.col("print")[1]})
                  .join(equal, ["p0", "p1", "size"], "left"))
    copies = with_first.where("id <> first").select("id", "first").distinct().checkpoint()
    single = linkable.join(copies, "id", "left_anti").dropDuplicates(["id"]).select("id", "size", "bands", "planes").checkpoint()

    # The leader of a bucket is its least member in the band's own order.
    placed = single.select("id", F.posexplode("bands").alias("band", "bucket"))
    order = F.xxhash64("id", "band")
    shared = (placed.groupBy("bucket").agg(F.min(order).alias("lead"), F.max(order).alias("last"))
              .where("lead <> last").drop("last"))
    members = placed.join(shared, "bucket").select("bucket", "id", (order == F.col("lead")).alias("leads")).checkpoint()
    leaders = members.where("leads").select("bucket", F.col("id").alias("leader"))
    led = (members.where("not leads").join(leaders, "bucket")
           .select(F.least("id", "leader").alias("left"), F.greatest("id", "leader").alias("right")).distinct())
    sketch = single.select("id", "size", "planes")

    def possible(pairs: DataFrame) -> DataFrame:
        return (pairs.join(sketch.alias("a"), F.col("left") == F.col("a.id")).join(sketch.alias("b"), F.col("right") == F.col("b.id"))
                .where(_could_reach("a", "b", percent / 100)).select("left", "right"))

    tried = possible(led).checkpoint()
    links = _confirmed(tried, texts, percent).checkpoint()
    groups = connected_components(links)

    # Buckets that still hold several components: their members may have links that no leader covered.
    labelled = (members.select("bucket", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
                .select("bucket", "id", F.coalesce("component", "id").alias("component")))
    still_open = (labelled.groupBy("bucket").agg(F.min("id").alias("least"), F.count("*").alias("n"),
                                                 F.min("component").alias("low"), F.max("component").alias("high"))
                  .where("low < high and n > 2").select("bucket", "least"))
    open_members = labelled.join(still_open, "bucket").checkpoint()
    if not open_members.isEmpty():
        further = _links_across(open_members, links, texts, percent).checkpoint()
        if not further.isEmpty():
            groups = connected_components(links.union(further))

    firsts = copies.withColumnRenamed("first", "single")
    return (signed.select("id", "size").join(firsts, "id", "left")
            .withColumn("single", F.coalesce("single", "id"))
            .join(groups.withColumnRenamed("node", "single"), "single", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.coalesce("component", "single").alias("component_id"),
                    (F.coalesce("component", "single", F.lit(-1)) == F.coalesce("id", F.lit(-1))).alias("kept")))


def run_near_duplicates(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate components of the stored documents."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
