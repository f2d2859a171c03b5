"""Collocations: phrases of two or three words that occur together more often than by chance.

Counting every phrase of a corpus would keep billions that occur once.  So the first pass
only finds out which phrases can be frequent.  Phrases are dealt to partitions by hash, and
each partition keeps a Misra-Gries summary: a number of counters above the partition's
occurrences divided by the wanted count.  When there are more, all lose the same amount
and those at zero go.  Summaries merge by adding counters, and what a count can have lost
stays below the wanted count, so no frequent phrase is missed.

The second pass counts the surviving phrases exactly, by their words.  A filter of bounded
size tells it which ones survived; where it lets others through, their counts drop them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.words import LOWER, byte_batches, mix, split_words
from ledgerlake.session import scratch_dir

LONGEST = 3
LEAST_COUNT = 10
LISTED = 2000
# A phrase goes if a longer one accounts for this share of its occurrences.
COVERED_PERCENT = 50
# Text that one summary stands for, phrases that a task sums up at once, bytes of them that it
# returns at once, and counters per occurrence and wanted count: with twice as many as
# needed, counts lose half as much.
PARTITION_BYTES = 64 << 20
BLOCK_PHRASES = 2 << 20
SENT_BYTES = 4 << 20
SPARE = 2
# Words of the filter (64 bits each), and how many surviving phrases share one if there is room.
FILTER_WORDS = 1 << 22
PHRASES_PER_WORD = 4
# First step of the ranking: lists per language whose best phrases are merged in the second.
RANKING_LISTS = 64

_U = np.uint64
_PIECE_END = np.zeros(256, bool)
_PIECE_END[[10, 11, 12, 13, *b".,;:!?"]] = True
_WORD_END = _PIECE_END.copy()
_WORD_END[[9, 32]] = True


class Phrases:
    """All phrases of up to LONGEST words of a batch: ``sizes`` maps a number of words to the
    hashes of its phrases and the position of each one's first word."""

    def __init__(self, batch: pa.RecordBatch):
        self.words = words = split_words(batch["text"], _WORD_END)
        # Two words are in one piece if neither a piece nor a text ends between them.
        piece = np.searchsorted(_PIECE_END[words.data].nonzero()[0], words.starts) + words.texts
        named = batch["lang"].dictionary_encode()
        self.langs = named.dictionary.to_pylist()
        self.lang = named.indices.to_numpy()[words.texts]
        seeds = np.array([xxhash.xxh3_64_intdigest(name.encode()) for name in self.langs], np.uint64)
        run = mix(words.hashes + seeds[self.lang]) if len(words.hashes) else words.hashes
        self.sizes = {1: (run, np.arange(len(run)))}
        for size in range(2, LONGEST + 1):
            run = mix(run[:-1] * _U(2 * size + 1) + words.hashes[size - 1:])
            first = (piece[size - 1:] == piece[:len(run)]).nonzero()[0]
            self.sizes[size] = run[first], first

    def texts(self, first: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words from the given ones, in lower case with single spaces."""
        words = self.words
        breaks = np.append(_WORD_END[words.data].nonzero()[0], len(words.data))
        at = first[:, None] + np.arange(size)
        starts = words.starts[at]
        ends = np.minimum(breaks[np.searchsorted(breaks, starts)], words.offsets[1:][words.texts[at]])
        lengths = ends - starts + 1
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        place = np.arange(bounds[-1])
        data = LOWER[np.append(words.data, np.uint8(0))[np.repeat(starts.ravel() - bounds[:-1], lengths.ravel()) + place]]
        data[bounds[1:] - 1] = 32
        keep = np.ones(len(data), bool)
        keep[bounds[size::size] - 1] = False  # no space behind the last word
        return pa.StringArray.from_buffers(len(first), pa.py_buffer((bounds[::size] - np.arange(len(first) + 1)).astype(np.int32)), pa.py_buffer(data[keep]))


def _sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order with the sum of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.append(True, keys[1:] != keys[:-1]).nonzero()[0] if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts


class FrequentKeys:
    """A mergeable Misra-Gries summary: every key that occurs ``least`` times is among its ``survivors``.

    ``lost`` is the most that a counter can be short of its key's count.  With more than
    occurrences / ``least`` counters it stays below ``least``.  If ``capacity`` was set too
    low for that, it grows instead.
    """

    def __init__(self, least: int, capacity: int):
        self.least, self.capacity, self.lost = least, capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray, lost: int = 0) -> None:
        """Add counted keys, or another summary with what it lost."""
        self.keys, self.counts = _sums(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        self.lost += lost
        while len(self.keys) > self.capacity:
            cut = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            if self.lost + cut >= self.least:
                self.capacity *= 2
                continue
            self.lost += cut
            left = self.counts > cut
            self.keys, self.counts = self.keys[left], self.counts[left] - cut

    def survivors(self) -> np.ndarray:
        return self.keys[self.counts + self.lost >= self.least]


def _count_blocks(partitions: int):
    """Counted phrases of a task, in blocks dealt to partitions by hash; those seen once need no count."""
    def count(batches):
        held: list[np.ndarray] = []

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                                              names=["part", "once", "keys", "counts"])

        def blocks():
            found = np.concatenate(held)
            held.clear()
            found.sort()
            # Partitions are equal ranges of hashes.
            starts = np.array([-(-(p << 32) // partitions) << 32 for p in range(partitions)], np.uint64)
            bounds = np.append(np.searchsorted(found, starts), len(found))
            rows, size = [], 0
            for p in (np.diff(bounds) > 0).nonzero()[0].tolist():
                keys = found[bounds[p]:bounds[p + 1]]
                first = np.append(True, keys[1:] != keys[:-1]).nonzero()[0]
                n, keys = np.diff(np.append(first, len(keys))), keys[first]
                rows.append((p, keys[n == 1].tobytes(), keys[n > 1].tobytes(), n[n > 1].astype(np.uint32).tobytes()))
                size += keys.nbytes
                if size >= SENT_BYTES:
                    yield batch_of(rows)
                    rows, size = [], 0
            if rows:
                yield batch_of(rows)

        for batch in byte_batches(batches, 2 << 20):
            held += [keys for keys, _ in Phrases(batch).sizes.values() if len(keys)]
            if sum(map(len, held)) >= BLOCK_PHRASES:
                yield from blocks()
        if held:
            yield from blocks()
    return count


def _merge_blocks(least: int, capacity: int):
    """The phrases that can occur ``least`` times, from blocks sorted by partition."""
    def merge(batches):
        part, summary = None, None
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def add_waiting():
            if waiting:
                summary.add(*map(np.concatenate, zip(*waiting)))
                waiting.clear()

        def finished():
            add_waiting()
            return pa.RecordBatch.from_arrays([pa.array(summary.survivors().view(np.int64))], names=["phrase"])

        for batch in batches:
            for p, once, keys, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if p != part:
                    if summary:
                        yield finished()
                    part, summary = p, FrequentKeys(least, capacity)
                once = np.frombuffer(once, np.uint64)
                waiting.append((once, np.ones(len(once), np.int64)))
                waiting.append((np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.uint32).astype(np.int64)))
                if sum(len(k) for k, _ in waiting) >= BLOCK_PHRASES:
                    add_waiting()
        if summary:
            yield finished()
    return merge


def _filter_places(keys: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's word in the filter and the three bits it sets there."""
    mixed = mix(keys + _U(1))
    bits = [_U(1) << ((mixed >> _U(shift)) & _U(63)) for shift in (0, 6, 12)]
    return ((mixed >> _U(32)) * _U(words) >> _U(32)).astype(np.int64), bits[0] | bits[1] | bits[2]


def _phrase_filter(survivors: DataFrame) -> np.ndarray:
    """A Bloom filter of the surviving phrases, put together by Spark; at most FILTER_WORDS long."""
    size = int(np.clip(survivors.count() // PHRASES_PER_WORD, 1, FILTER_WORDS))

    def place(batches):
        for batch in batches:
            word, bits = _filter_places(batch["phrase"].to_numpy().view(np.uint64), size)
            yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(bits.view(np.int64))], names=["word", "bits"])

    set_bits = survivors.mapInArrow(place, "word bigint, bits bigint").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    found = np.zeros(size, np.uint64)
    found[set_bits["word"].to_numpy()] = set_bits["bits"].to_numpy().view(np.uint64)
    return found


def _count_survivors(shared):
    """Counts of the phrases that the filter lets through, per batch; all words of a language count under a null phrase."""
    def count(batches):
        known = shared.value
        for batch in byte_batches(batches):
            phrases = Phrases(batch)
            lang, text, n = [], [], []
            for size, (keys, first) in phrases.sizes.items():
                word, bits = _filter_places(keys, len(known))
                passed = (known[word] & bits) == bits
                _, at, counts = np.unique(keys[passed], return_index=True, return_counts=True)
                first = first[passed][at]
                lang.append(phrases.lang[first])
                text.append(phrases.texts(first, size))
                n.append(counts)
            totals = np.bincount(phrases.lang, minlength=len(phrases.langs))
            lang.append(np.arange(len(totals)))
            text.append(pa.nulls(len(totals), pa.string()))
            n.append(totals)
            langs = pa.array(phrases.langs, pa.string()).take(pa.array(np.concatenate(lang), pa.int64()))
            yield pa.RecordBatch.from_arrays([langs, pa.concat_arrays(text), pa.array(np.concatenate(n), pa.int64())], names=["lang", "phrase", "n"])
    return count


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Exact counts of all phrases of one to three words that occur ``least`` times in a language.

    Returns ``lang``, ``phrase`` and ``n``, and a row per language with a null phrase and the
    number of all its words.  A-Z count as a-z, phrases don't reach across line ends or
    ``.,;:!?``.  Null texts count as empty, a null language is ``und``.  Phrases are told
    apart by 64-bit hashes within a batch of texts and by their words across batches.
    """
    scratch_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + size // PARTITION_BYTES)
    # A word takes two bytes at least, mostly more than five, and begins LONGEST phrases.
    capacity = 1000 + SPARE * LONGEST * size // 5 // partitions // least
    survivors = (texts.mapInArrow(_count_blocks(partitions), "part int, once binary, keys binary, counts binary")
                 .repartition(partitions, "part").sortWithinPartitions("part").mapInArrow(_merge_blocks(least, capacity), "phrase bigint").checkpoint())
    shared = docs.sparkSession.sparkContext.broadcast(_phrase_filter(survivors))
    return (texts.mapInArrow(_count_survivors(shared), "lang string, phrase string, n bigint")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("phrase").isNull() | (F.col("n") >= least)))


def collocations(docs: DataFrame, least: int = LEAST_COUNT, listed: int = LISTED, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``listed`` strongest collocations of each language.

    A phrase of ``a`` occurrences is cut in two parts that occur ``l`` and ``r`` times.  Its
    score is a million times a * a / (l * r), rounded down, at its weakest cut (the first of
    equal ones).  A phrase goes if a longer frequent one holds at least half of its
    occurrences.  Returns ``lang``, ``rank`` (from 1; ties by ``a``, then phrase),
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.
    Empty tables and languages without a frequent phrase give no rows.
    """
    counts = phrase_counts(docs, least, text_col, lang_col).checkpoint()
    frequent = counts.where("phrase is not null")
    words = F.split("phrase", " ")
    joined = [F.array_join(F.slice(words, start, size), " ") for start, size in ((1, 1), (2, 2), (1, 2), (3, 1))]
    parts = F.when(F.size(words) == 2, F.array(words[0], words[1])).otherwise(F.array(*joined))
    cut = (frequent.where(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), F.posexplode(parts).alias("place", "part"))
           .join(frequent.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n")), ["lang", "part"]))
    covered = cut.where(F.col("part").contains(" ") & (100 * F.col("a") >= COVERED_PERCENT * F.col("part_n"))).select("lang", F.col("part").alias("phrase")).distinct()

    def score(left: str, right: str):
        wide = [f"cast({x} as decimal(13, 0))" for x in ("a", left, right)]
        return F.expr(f"(cast(1000000 as decimal(7, 0)) * ({wide[0]} * {wide[0]})) div ({wide[1]} * {wide[2]})")

    cuts = [F.struct(score(f"n{i}", f"n{i + 1}").alias("score"), F.lit(i).alias("cut"), F.col(f"n{i}").alias("l"), F.col(f"n{i + 1}").alias("r")) for i in (0, 2)]
    scored = (cut.groupBy("lang", "phrase", "a").agg(*[F.max(F.when(F.col("place") == i, F.col("part_n"))).alias(f"n{i}") for i in range(4)])
              .join(covered, ["lang", "phrase"], "left_anti")
              .select("lang", "phrase", "a", F.when(F.col("n2").isNull(), cuts[0]).otherwise(F.least(*cuts)).alias("best"))
              .select("lang", "phrase", "a", "best.l", "best.r", "best.score"))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_LISTS))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= listed)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= listed)
    totals = counts.where("phrase is null").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language in the stored documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
