"""Language identification with bit-sliced Bloom filters over byte n-grams.

One filter slot holds a bit per language.  Looking up an n-gram reads a few slots
and combines them with a bitwise and: the result names every language that uses
the n-gram.  A text's hits are counted per language and corrected for the share of
hits that a filter of this fill returns by chance; the language with most hits wins.

An n-gram belongs to the languages that hold a fair share of it, relative to the
amount of text seen in each, so a foreign quotation adds few bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.samples import bounded_sample, in_fold
from ledgerlake.llm.words import byte_batches, utf8

GRAM_BYTES = 4
SLOT_BITS = 20
PROBES = 2
TRAINING_ROWS = 20_000
LEAST_SHARE = 0.25
LEAST_COUNT = 3
UNKNOWN = "und"

# Letters keep their bytes (A-Z in lower case, everything beyond ASCII as it is); the rest is a gap.
LETTERS = np.full(256, 32, np.uint8)
LETTERS[97:123] = np.arange(97, 123)
LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)
_GAP = int.from_bytes(b" " * GRAM_BYTES, "little")


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-gram that starts at each byte, and the range of n-grams of each text."""
    data, offsets = utf8(texts)
    letters = LETTERS[data].astype(np.uint32)
    size = max(0, len(letters) - GRAM_BYTES + 1)
    grams = np.zeros(size, np.uint32)
    for k in range(GRAM_BYTES):
        grams |= letters[k:k + size] << np.uint32(8 * k)
    starts = np.minimum(offsets[:-1], size)
    return grams, starts, np.clip(offsets[1:] - GRAM_BYTES + 1, starts, size)


def _slots(grams: np.ndarray, probe: int) -> np.ndarray:
    factor = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)[probe]
    spread = grams * np.uint32(factor)
    return (spread ^ (spread >> np.uint32(15))) & np.uint32((1 << SLOT_BITS) - 1)


@dataclass
class LanguageFilters:
    """``slots[w]`` holds, for 64 languages each, one bit per language and slot.

    ``usual`` is the number of the language with most training text.
    """

    languages: list[str]
    slots: np.ndarray
    usual: int = 0

    def hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text and language, n-grams found beyond those expected by chance; and the text's n-grams."""
        grams, starts, ends = _grams(texts)
        found = np.zeros((len(starts), len(self.languages)))
        real = np.concatenate([[0], np.cumsum(grams != _GAP)])
        total = real[ends] - real[starts]
        for word, slots in enumerate(self.slots):
            masks = slots[_slots(grams, 0)]
            for probe in range(1, PROBES):
                masks &= slots[_slots(grams, probe)]
            masks[grams == _GAP] = 0
            for bit in range(min(64, len(self.languages) - 64 * word)):
                one = slots.dtype.type(1 << bit)
                chance = float(((slots & one) > 0).mean()) ** PROBES
                hit = np.concatenate([[0], np.cumsum((masks & one) > 0)])
                found[:, 64 * word + bit] = (hit[ends] - hit[starts] - total * chance) / max(1e-9, 1 - chance)
        return np.maximum(found, 0), total


def _count_grams(batches):
    """Per language and batch: each n-gram and how often it occurs."""
    for batch in byte_batches(batches, 16 << 20):
        languages = np.array(batch["lang"].to_pylist(), object)
        for language in sorted(set(languages)):
            texts = batch.filter(pa.array(languages == language))["text"]
            grams, starts, ends = _grams(texts)
            inside = np.zeros(len(grams) + 1, np.int32)
            np.add.at(inside, starts, 1)
            np.add.at(inside, ends, -1)
            found, counts = np.unique(grams[(np.cumsum(inside[:-1]) > 0) & (grams != _GAP)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(counts)],
                                             names=["lang", "gram", "n"])


def fit_language_filters(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", key: str = "doc_id",
                         most_rows: int = TRAINING_ROWS) -> LanguageFilters:
    """Build the filters from labelled texts; rows with a null text or language don't count.

    Fits on a repeatable sample of about ``most_rows`` rows, which also bounds the
    number of n-grams.  The filters' size is fixed: one slot array per 64 languages.
    """
    rows = bounded_sample(labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()), key, most_rows)
    counted = (rows.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
               .mapInArrow(_count_grams, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    sums = counted.groupBy("lang").agg(F.sum("n").alias("n")).orderBy("lang").collect()
    languages = [row["lang"] for row in sums]
    words = max(1, -(-len(languages) // 64))
    dtype = np.uint8 if len(languages) <= 8 else np.uint64
    slots = np.zeros((words, 1 << SLOT_BITS), dtype)
    if languages:
        shares = F.create_map(*[F.lit(x) for row in sums for x in (row["lang"], 1.0 / row["n"])])
        numbers = F.create_map(*[F.lit(x) for i, row in enumerate(sums) for x in (row["lang"], i)])
        weighted = counted.withColumn("share", F.col("n") * shares[F.col("lang")])
        members = (weighted.join(weighted.groupBy("gram").agg(F.sum("share").alias("all"), F.sum("n").alias("seen")), "gram")
                   .where((F.col("share") >= LEAST_SHARE * F.col("all")) & (F.col("seen") >= LEAST_COUNT))
                   .select("gram", numbers[F.col("lang")].alias("language")).toArrow())
        grams, language = members["gram"].to_numpy().astype(np.uint32), members["language"].to_numpy()
        for probe in range(PROBES):
            np.bitwise_or.at(slots, (language // 64, _slots(grams, probe)), (np.uint64(1) << (language % 64).astype(np.uint64)).astype(dtype))
    return LanguageFilters(languages, slots, int(np.argmax([row["n"] for row in sums])) if sums else 0)


def identify_languages(docs: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its share of all languages' hits, 0 to 1) to every row.

    A null text or one without a letter is ``und`` with score 0; so is every text if
    no language was learned.  A text with letters but no known n-gram gets the
    language with most training text and score 0.  Ties go to the language first in order.
    Existing columns named ``lang_pred`` or ``score`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(batches):
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in byte_batches(batches):
            found, _ = model.hits(batch["__text"])
            lettered = pc.fill_null(pc.match_substring_regex(batch["__text"], r"\p{L}"), False).to_numpy(zero_copy_only=False)
            blank = ~lettered | (len(model.languages) == 0)
            top = found.max(axis=1, initial=0)
            best = np.where(top > 0, found.argmax(axis=1), model.usual) if len(model.languages) else np.zeros(len(found), int)
            score = np.where(blank, 0.0, top / np.maximum(found.sum(axis=1), 1e-9))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(names[np.where(blank, -1, best)], pa.string()), pa.array(score)],
                                             names=[*kept, "lang_pred", "score"])

    rows = docs.drop("lang_pred", "score")
    kept = rows.columns
    schema = rows.schema.add("lang_pred", "string").add("score", "double")
    return rows.withColumn("__text", F.col(text_col).cast("string")).mapInArrow(predict, schema)


def run_language_id(spark, tables_dir: str) -> DataFrame:
    """Predicted language of every stored document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = in_fold("doc_id", 4, 2)
    filters = fit_language_filters(docs.where(~held_out))
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify_languages(rows, filters).select("doc_id", "held_out", "lang_pred", "score")
