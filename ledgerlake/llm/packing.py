"""Length buckets with least padding, and batches of a fixed token budget.

Every text of a bucket is padded to the bucket's longest.  The bucket bounds come from
dynamic programming over the histogram of all lengths, which finds the division with the
least padding.  Lengths share a histogram bin if they differ by under two percent, so the
histogram stays small whatever the corpus.

Within a bucket all texts take the same room, so a batch is a fixed number of texts.  Texts
are numbered in shards, and the shards' counts give each its first number: batches are full
but for the last one of each bucket, without sorting a bucket in one place.
"""

from __future__ import annotations

import base64
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.words import byte_batches
from ledgerlake.session import scratch_dir

BUCKETS = 16
BATCH_TOKENS = 1 << 16
SHARD_ROWS = 100_000
BIN_BITS = 6
VOCABULARY = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# White space that the split pattern would need too deep a stack for.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2000,}")


def count_tokens(encoding, text: str | None) -> int:
    """Number of tokens of a text, however much white space it holds in a row.

    The pattern makes one piece of white space but for its last character, which goes with
    what follows.  Long pieces are cut out here and encoded as they are.
    """
    count, start, text = 0, 0, text or ""
    for run in _LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        count += len(encoding.encode_ordinary(text[start:run.start()])) + len(encoding._encode_single_piece(text[run.start():end]))
        start = end
    return count + len(encoding.encode_ordinary(text[start:]))


def token_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and number of tokens of every text; null texts have none.

    ``vocabulary`` is a file of byte-pair ranks that the driver can read; its content
    travels to the executors.
    """
    with open(vocabulary, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, shared.value.splitlines())}
        encoding = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in byte_batches(batches):
            sizes = [count_tokens(encoding, text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64())], names=["id", "n_tokens"])

    return (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(count, "id bigint, n_tokens bigint").withColumnRenamed("id", id_col))


def bucket_bounds(tops: np.ndarray, counts: np.ndarray, buckets: int) -> np.ndarray:
    """The upper bounds that pad least, given the longest length and number of texts of each bin.

    ``tops`` ascend.  Fewer bounds come back if there are fewer bins.
    """
    size = len(tops)
    below = np.concatenate([[0.0], np.cumsum(counts, dtype=float)])
    cost = np.concatenate([[0.0], np.full(size, np.inf)])
    cuts = []
    for _ in range(min(buckets, size)):
        # Room taken if the last bucket starts behind bin i and ends with bin j.
        room = cost[:, None] + np.where(np.arange(size + 1)[:, None] < np.arange(1, size + 1), (below[1:] - below[:, None]) * tops, np.inf)
        cuts.append(room.argmin(axis=0))
        cost = np.concatenate([[np.inf], room.min(axis=0)])
    bounds, end = [], size
    for cut in reversed(cuts):
        bounds.append(tops[end - 1])
        end = cut[end - 1]
    return np.array(bounds[::-1])


def pack(lengths: DataFrame, id_col: str = "doc_id", buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Assign every text to a batch: adds ``bucket_tokens``, ``batch_id`` and ``place`` to id and ``n_tokens``.

    ``bucket_tokens`` is the length all texts of the batch are padded to.  Texts without
    tokens get a null batch.  One longer than ``batch_tokens`` fills a batch of its own.
    ``batch_id`` is unique over all buckets.  Texts are ordered by id; rows that repeat an
    id are packed each.
    """
    spark = lengths.sparkSession
    scratch_dir(spark)
    lengths = lengths.select(id_col, "n_tokens").checkpoint()
    full = lengths.where("n_tokens > 0")
    shift = F.greatest(F.floor(F.log2("n_tokens")) - BIN_BITS, F.lit(0))
    bins = full.groupBy(F.floor(F.col("n_tokens") / F.pow(F.lit(2.0), shift)).alias("step"), shift.alias("shift")).agg(
        F.max("n_tokens").alias("top"), F.count("*").alias("n")).orderBy("top").toArrow()
    shape = [id_col, "n_tokens", "bucket_tokens", "batch_id", "place"]
    if not bins.num_rows:
        return lengths.selectExpr(f"`{id_col}`", "n_tokens", "cast(null as bigint) bucket_tokens", "cast(null as bigint) batch_id", "cast(null as int) place")
    bounds = bucket_bounds(bins["top"].to_numpy().astype(float), bins["n"].to_numpy(), buckets).astype(int).tolist()
    bound = F.coalesce(*[F.when(F.col("n_tokens") <= b, F.lit(b).cast("bigint")) for b in bounds])
    shards = 1 + sum(bins["n"].to_pylist()) // SHARD_ROWS
    placed = full.withColumns({"bucket_tokens": bound, "shard": F.pmod(F.xxhash64(id_col), F.lit(shards))})
    # A shard's texts are numbered behind those of the bucket's earlier shards; a batch starts anew with each bucket.
    counts = placed.groupBy("bucket_tokens", "shard").count()
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("bucket_tokens", "shard", F.coalesce(F.sum("count").over(before.partitionBy("bucket_tokens").orderBy("shard")), F.lit(0)).alias("offset"))
    room = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket_tokens")))
    sizes = counts.groupBy("bucket_tokens").agg(F.sum("count").alias("texts")).withColumn("room", room)
    firsts = sizes.select("bucket_tokens", "room", F.coalesce(F.sum(F.ceil(F.col("texts") / F.col("room"))).over(before.orderBy("bucket_tokens")), F.lit(0)).alias("first_batch"))
    order = Window.partitionBy("bucket_tokens", "shard").orderBy(id_col)
    number = F.col("offset") + F.row_number().over(order) - 1
    packed = (placed.join(offsets, ["bucket_tokens", "shard"]).join(F.broadcast(firsts), "bucket_tokens").withColumn("number", number)
              .withColumns({"batch_id": F.col("first_batch") + F.floor(F.col("number") / F.col("room")), "place": (F.col("number") % F.col("room")).cast("int")}))
    rest = lengths.where("n_tokens = 0").withColumns({c: F.lit(None).cast("bigint") for c in ("bucket_tokens", "batch_id")}).withColumn("place", F.lit(None).cast("int"))
    return packed.select(shape).unionByName(rest)


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def run_packing(spark, tables_dir: str) -> DataFrame:
    """Training batches of the stored documents."""
    return pack(token_counts(spark.read.parquet(f"{tables_dir}/documents.parquet"), default_vocabulary()))
