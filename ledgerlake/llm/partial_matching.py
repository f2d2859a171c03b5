"""Log-probability of texts by prediction by partial matching (PPM).

The model is a trie of byte contexts.  A byte is predicted from the longest context
that the trie knows; if it never followed there, the model escapes to the next shorter
context and leaves out the bytes that the longer one has already ruled out.  Escapes
are as likely as the number of different bytes seen in a context.

Every probability is a ratio of counts fixed at training, so the escapes along a chain
of contexts are summed once per trie node, and scoring a byte takes a lookup or two
instead of a walk.

The trie grows with the corpus, so it stays a distributed table of counted runs.  The most
frequent runs are scored in place; the others are joined to the part of the trie that
holds their contexts.

Bytes are numbered from 1 (A-Z in lower case); 0 stands for the start and end of a text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.llm.hash_table import HashTable
from ledgerlake.llm.samples import in_fold
from ledgerlake.llm.words import LOWER, byte_batches, split_words, utf8
from ledgerlake.session import scratch_dir

ORDER = 5
SYMBOL_BITS = 9
SYMBOLS = 257
# So many runs of ORDER + 1 symbols, and words of this share of the corpus, are looked up in
# memory.  The others are joined, so neither changes a score.
HELD_RUNS = 1 << 20
WORD_SHARE = 2.0 ** -22
# Text has few different runs of this length, however large the corpus is, so every part of
# the trie holds all of them.  Longer ones lie in the part of their last SHARED_SYMBOLS of context.
SHARED_SYMBOLS = 3
_BITS = np.uint64(SYMBOL_BITS)
_FLAG = np.uint64(1 << 63)
END_WORD = 1


def _histories(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and each text's end: the last ORDER + 1 symbols as one number; and the bounds."""
    data, offsets = utf8(texts)
    count = len(offsets) - 1
    bounds = offsets + (ORDER + 1) * np.arange(count + 1)
    padded = np.zeros(bounds[-1] + ORDER, np.uint16)
    at = np.arange(len(data)) + np.repeat((ORDER + 1) * np.arange(count) + ORDER, np.diff(offsets))
    padded[at] = LOWER[data].astype(np.uint16) + 1
    codes = np.zeros(bounds[-1], np.uint64)
    for k in range(ORDER + 1):
        codes = (codes << _BITS) | padded[k:k + len(codes)]
    # The last ORDER positions of a text would read into the next one.
    keep = np.ones(len(codes), bool)
    for k in range(1, ORDER + 1):
        keep[bounds[1:] - k] = False
    return codes[keep], offsets + np.arange(count + 1)


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([p[0] for p in parts])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], np.concatenate([p[1] for p in parts])[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _counter(keys_of, limit: int = 2_000_000):
    """Count keys over a partition, sending rows on whenever ``limit`` different ones are held."""
    def count(batches):
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush():
            keys, counts = _merge(held)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], names=["key", "n"])

        for batch in byte_batches(batches, 8 << 20):
            keys, counts = np.unique(keys_of(batch["text"]), return_counts=True)
            held.append((keys, counts.astype(np.int64)))
            if len(held) >= 4:
                held[:] = [_merge(held)]
                if len(held[0][0]) >= limit:
                    yield flush()
        if held:
            yield flush()
    return count


def _word_keys(texts: pa.Array) -> np.ndarray:
    return np.concatenate([split_words(texts).hashes, np.full(len(texts), END_WORD, np.uint64)])


@dataclass
class ContextTrie:
    """Byte-context counts of all orders, with the escape sums that scoring needs.

    ``grams[k]`` and ``counts[k]``: runs of k + 1 symbols, and how often the corpus holds them.
    """

    grams: list[np.ndarray]
    counts: list[np.ndarray]
    tables: list = field(default_factory=list)

    def __post_init__(self):
        self.contexts, self.rows, self.totals = [], [], []
        kinds = []
        for grams, counts in zip(self.grams, self.counts):
            names, first = np.unique(grams >> _BITS, return_index=True)
            self.contexts.append(names)
            self.rows.append(np.repeat(np.arange(len(names)), np.diff(np.append(first, len(grams)))))
            self.totals.append(np.add.reduceat(counts, first).astype(float) if len(first) else np.zeros(0))
            kinds.append(np.diff(np.append(first, len(grams))).astype(float))
        # Escaping from a context of order k leads to order k - 1 without the bytes seen in it.
        self.leave, self.arrive, self.chance = [], [], []
        for k, names in enumerate(self.contexts):
            total, kind = self.totals[k], kinds[k]
            escape = np.log10(kind / (total + kind))
            if k == 0:
                rest = np.maximum(SYMBOLS - kind, 1)
                self.arrive.append(np.log10(rest))
                self.leave.append(escape)
                self.below = np.zeros(len(names))
            else:
                shorter = names & np.uint64((1 << SYMBOL_BITS * (k - 1)) - 1)
                parent = np.searchsorted(self.contexts[k - 1], shorter)
                low = self.grams[k] & np.uint64((1 << SYMBOL_BITS * k) - 1)
                ruled_out = np.bincount(self.rows[k], self.counts[k - 1][np.searchsorted(self.grams[k - 1], low)], len(names))
                other = np.maximum(kinds[k - 1][parent] - kind, 0)
                whole = np.maximum(self.totals[k - 1][parent] - ruled_out, 0) + other
                further = np.where(other > 0, np.log10(np.maximum(other, 1) / np.maximum(whole, 1)), 0.0)
                self.below = further + self.below[parent]
                self.arrive.append(np.log10(np.maximum(whole, 1)) + self.below)
                self.leave.append(escape + self.below)
            size = total[self.rows[k]] + kind[self.rows[k]]
            self.chance.append(np.log10(self.counts[k] / size))
        self.log_counts = [np.log10(c) for c in self.counts]

    def indexed(self) -> "ContextTrie":
        """With the lookup tables, which are built where the trie is used."""
        if not self.tables:
            # A leading bit keeps the key of an all-zero run apart from an empty slot.
            self.tables = [(HashTable(g | _FLAG), HashTable(c | _FLAG)) for g, c in zip(self.grams, self.contexts)]
        return self

    def score(self, histories: np.ndarray) -> np.ndarray:
        """log10 probability of the last symbol of each history, given the others."""
        out = np.empty(len(histories))
        left = np.arange(len(histories))
        escaped = np.zeros(len(histories))       # what the escapes up to here have cost
        longer = np.full(len(histories), np.nan)  # the cost of arriving from the longer context
        for k in range(len(self.grams) - 1, -1, -1):
            grams, contexts = self.tables[k]
            codes = histories[left] & np.uint64((1 << SYMBOL_BITS * (k + 1)) - 1)
            row = grams.find(codes | _FLAG)
            hit = row >= 0
            top = np.isnan(longer[left])
            direct, later = hit & top, hit & ~top
            out[left[direct]] = self.chance[k][row[direct]]
            out[left[later]] = escaped[left[later]] + self.log_counts[k][row[later]] - longer[left[later]]
            codes, left, top = codes[~hit], left[~hit], top[~hit]
            context = contexts.find((codes >> _BITS) | _FLAG)
            known = context >= 0
            start = known & top
            escaped[left[start]] = self.leave[k][context[start]]
            longer[left[known]] = self.arrive[k][context[known]]
        escaped[left[np.isnan(longer[left])]] = 0
        out[left] = escaped[left] - np.where(np.isnan(longer[left]), np.log10(SYMBOLS), longer[left])
        return out


def _levels(keys: np.ndarray, counts: np.ndarray, sizes: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """Counts of the last symbols of all runs, for each number of symbols in ``sizes``."""
    return [_merge([(keys & np.uint64((1 << SYMBOL_BITS * size) - 1), counts)]) for size in sizes]


def _trie(levels: list[tuple[np.ndarray, np.ndarray]]) -> ContextTrie:
    return ContextTrie([keys for keys, _ in levels], [counts.astype(float) for _, counts in levels])


def _arrays(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return rows["key"].to_numpy().astype(np.int64).view(np.uint64), rows["n"].to_numpy()


def count_runs(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """How often (``n``) each run of ORDER + 1 symbols (``key``) occurs; null texts count as empty."""
    return (texts.select(F.col(text_col).cast("string").alias("text"))
            .mapInArrow(_counter(lambda x: _histories(x)[0]), "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")).checkpoint())


def fit_trie(texts: DataFrame, text_col: str = "text") -> ContextTrie:
    """The whole trie of texts whose different runs fit in memory; ``score_texts`` has no such limit."""
    return _trie(_levels(*_arrays(count_runs(texts, text_col).toArrow()), range(1, ORDER + 2)))


def _whole_parts(batches, limit: int):
    """Join batches sorted by ``part`` into pieces of about ``limit`` rows that cut no part."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        part = batch["part"].to_numpy()
        if held and sum(b.num_rows for b in held) >= limit and part[-1] != held[-1]["part"][-1].as_py():
            cut = int(np.searchsorted(part, held[-1]["part"][-1].as_py(), "right"))
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
        if batch.num_rows:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def score_runs(asked: DataFrame, runs: DataFrame, limit: int = 1_000_000) -> DataFrame:
    """``cost``: log10 probability of the last symbol of each different ``key`` of ``asked``, given the others.

    ``runs`` are those of ``count_runs``.  A task holds about ``limit`` of them at a time.
    """
    def last(symbols: int):
        return F.col("key").bitwiseAND((1 << SYMBOL_BITS * symbols) - 1)

    short = _arrays(runs.groupBy(last(SHARED_SYMBOLS).alias("key")).agg(F.sum("n").alias("n")).toArrow())
    shared = asked.sparkSession.sparkContext.broadcast(_levels(*short, range(1, SHARED_SYMBOLS + 1)))

    def score(batches):
        for rows in _whole_parts(batches, limit):
            keys, counts = _arrays(rows)
            new = keys[counts == 0]
            if len(new):
                known = counts > 0
                trie = _trie(shared.value + _levels(keys[known], counts[known], range(SHARED_SYMBOLS + 1, ORDER + 2))).indexed()
                yield pa.RecordBatch.from_arrays([pa.array(new.view(np.int64)), pa.array(trie.score(new))], names=["key", "cost"])

    part = F.shiftright(last(SHARED_SYMBOLS + 1), SYMBOL_BITS)
    return (runs.select("key", "n").unionByName(asked.select("key").distinct().withColumn("n", F.lit(0).cast("bigint")))
            .withColumn("part", part).repartition("part").sortWithinPartitions("part").mapInArrow(score, "key bigint, cost double"))


def _frequent_runs(runs: DataFrame) -> tuple[HashTable, np.ndarray]:
    """A lookup of at most HELD_RUNS of the most frequent runs, and the log10 probability of each one's last symbol."""
    sizes = runs.groupBy("n").agg(F.count("*").alias("runs")).orderBy(F.desc("n")).toArrow()
    fits = int(np.searchsorted(np.cumsum(sizes["runs"].to_numpy()), HELD_RUNS, "right"))
    least = sizes["n"][fits - 1].as_py() if fits else None
    context = Window.partitionBy(F.shiftright("key", SYMBOL_BITS))
    held = (runs.withColumn("size", F.sum("n").over(context) + F.count("*").over(context)).where(F.col("n") >= F.lit(least))
            .select("key", F.log10(F.col("n") / F.col("size")).alias("n")).toArrow())
    keys, chances = _arrays(held)
    return HashTable(keys | _FLAG), chances


def score_texts(docs: DataFrame, training: DataFrame, text_col: str = "text") -> DataFrame:
    """Add model and baseline scores to every row, learned from all texts of ``training``.

    - ``score``: the model's log10 probability of the text (and of its end)
    - ``n_tokens``: words plus one end; ``n_known``: those that training holds
    - ``train_tokens``: tokens in training
    - ``base_score``: log10 probability under smoothed word frequencies

    Words are lower-cased (A-Z) runs without white space.  Null texts count as empty: one
    token, the end.  Columns with these names are replaced.
    """
    spark = docs.sparkSession
    scratch_dir(spark)
    runs = count_runs(training, text_col)
    words = (training.select(F.col(text_col).cast("string").alias("text")).mapInArrow(_counter(_word_keys), "key bigint, n bigint")
             .groupBy("key").agg(F.sum("n").alias("n")).checkpoint())
    train_tokens, distinct_words = words.agg(F.sum("n"), F.count("*")).first()
    train_tokens = train_tokens or 0
    # Frequent words are looked up in place; the others are joined to their counts.
    frequent = words.where(F.col("n") >= train_tokens * WORD_SHARE).toArrow()
    size = np.log10(train_tokens + 0.1 * (distinct_words + 1))
    shared = spark.sparkContext.broadcast((*_frequent_runs(runs), frequent["key"].to_numpy().astype(np.int64).view(np.uint64),
                                           np.log10(frequent["n"].to_numpy() + 0.1)))
    rows = docs.drop("score", "n_tokens", "n_known", "train_tokens", "base_score")
    kept = [f for f in rows.schema if f.name != text_col]
    names = [f.name for f in kept]

    def lists(owner: np.ndarray, keys: np.ndarray, count: int) -> pa.Array:
        ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=count))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[np.argsort(owner, kind="stable")].view(np.int64)))

    def score(batches):
        held, chances, keys, logs = shared.value
        table = HashTable(keys)
        for batch in byte_batches(batches, 1 << 20):
            count = batch.num_rows
            histories, bounds = _histories(batch["__text"])
            row = held.find(histories | _FLAG)
            known = row >= 0
            owner = np.repeat(np.arange(count), np.diff(bounds))
            found = np.bincount(owner[known], chances[row[known]], count).astype(float)
            rare = lists(owner[~known], histories[~known], count)
            tokens = split_words(batch["__text"])
            hashes = np.concatenate([tokens.hashes, np.full(count, END_WORD, np.uint64)])
            owner = np.concatenate([tokens.texts, np.arange(count)])
            row = table.find(hashes)
            known = row >= 0
            base = np.bincount(owner[known], logs[row[known]], count).astype(float)
            yield pa.RecordBatch.from_arrays(
                [*(batch[n] for n in names), pa.array(found), pa.array(tokens.counts + 1), pa.array(np.bincount(owner[known], minlength=count)), pa.array(base),
                 lists(owner[~known], hashes[~known], count), rare], names=[*names, "score", "n_tokens", "__found", "__base", "__rare", "__runs"])

    added = StructType.fromDDL("score double, n_tokens bigint, __found bigint, __base double, __rare array<bigint>, __runs array<bigint>")
    scored = (rows.withColumn("__text", F.col(text_col).cast("string")).drop(*[text_col] if text_col != "__text" else [])
              .mapInArrow(score, StructType([*kept, *added])).withColumn("__row", F.monotonically_increasing_id()).checkpoint())
    rare = (scored.select("__row", F.explode("__rare").alias("key")).join(words, "key")
            .groupBy("__row").agg(F.count("*").alias("__joined"), F.sum(F.log10(F.col("n") + 0.1)).alias("__logs")))
    asked = scored.select("__row", F.explode("__runs").alias("key"))
    costs = asked.join(score_runs(asked, runs), "key").groupBy("__row").agg(F.sum("cost").alias("__cost"))
    joined, logs, cost = F.coalesce("__joined", F.lit(0)), F.coalesce("__logs", F.lit(0.0)), F.coalesce("__cost", F.lit(0.0))
    n_known = F.col("__found") + joined
    return (scored.join(rare, "__row", "left").join(costs, "__row", "left")
            .select(*names, "n_tokens", n_known.alias("n_known"), F.lit(train_tokens).cast("bigint").alias("train_tokens"),
                    (F.col("__base") + logs - (F.col("n_tokens") - n_known) - F.col("n_tokens") * F.lit(float(size))).alias("base_score"),
                    (F.col("score") + cost).alias("score")))


def run_language_model(spark, tables_dir: str) -> DataFrame:
    """Score every stored document with a model of nine tenths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", in_fold("doc_id", 10, 0).alias("held_out"), "text")
    return score_texts(docs, docs.where("not held_out"))
