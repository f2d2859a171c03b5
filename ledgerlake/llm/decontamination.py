"""Finds benchmark questions in documents, also with other numbers, names or units.

Texts become templates: numbers, names and units are replaced by typed placeholders.
Windows of template tokens are joined by hash to those of the benchmark; windows that are
mostly placeholders say too little and are joined by their literal tokens.  What stood in
the placeholders must then fit together: one value of the question always corresponds to
one value in the document, or the match is a coincidence of similar sentences.  A document
can hold a question several times with different values, so each occurrence is judged for
itself: its windows lie at about the same distance from their places in the question.

A bitmap of fixed size drops document windows that no question holds before the join, so
only matches are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.toxicity import GAPS
from ledgerlake.llm.words import byte_batches, mix, split_words, windows
from ledgerlake.session import scratch_dir

WINDOW = 8
LEAST_TOKENS = 5
MOST_SLOTS = 4
LEAST_COVERAGE = 0.5
BITMAP_BITS = 24
EXACT = 1 << 32  # keeps hashes of literal windows apart from those of templates

UNITS = ["mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles", "mg", "g", "kg", "ounce", "ounces",
         "pound", "pounds", "ton", "tons", "ml", "l", "litre", "litres", "liter", "liters", "gallon", "gallons", "second", "seconds", "minute",
         "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years", "percent", "dollar", "dollars", "euro",
         "euros", "cent", "cents", "mph", "kph", "degree", "degrees"]
NUMBER, NAME, UNIT = (np.uint64(x) for x in (11, 12, 13))
_SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?:\n\r"))


def template_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template hash of each token, the token's own hash where it is a placeholder (else 0), and text bounds.

    Tokens are runs of letters and digits.  One that starts with a digit is a number, one
    of UNITS a unit, and a capitalised one inside a sentence a name.
    """
    tokens = split_words(texts, GAPS)
    data, at = tokens.data, tokens.starts
    # Beyond A-Z, lower case may take other bytes, but leaves the tokens as they are.
    hashes = split_words(pc.utf8_lower(texts), GAPS).hashes
    first = data[at] if len(at) else np.zeros(0, np.uint8)
    number = (first >= 48) & (first < 58)
    units = np.sort(split_words(pa.array(UNITS), GAPS).hashes)
    unit = units[np.minimum(np.searchsorted(units, hashes), len(units) - 1)] == hashes
    second = data[np.minimum(at + 1, len(data) - 1)] if len(at) else first
    begins = np.isin(at, tokens.offsets) | _SENTENCE_ENDS[data[at - 1]] | _SENTENCE_ENDS[data[at - 2]] if len(at) else number
    name = (first >= 65) & (first < 91) & (second >= 97) & (second < 123) & ~begins
    kinds = np.where(number, NUMBER, np.where(unit, UNIT, np.where(name, NAME, hashes)))
    return kinds, np.where(number | unit | name, hashes, np.uint64(0)), tokens.bounds


def _windows(kinds: np.ndarray, literal: np.ndarray, bounds: np.ndarray, filled: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Windows of exactly ``size`` tokens: text, position, first token, whether enough words are literal, template hash and literal hash."""
    hashes, window_bounds = windows(kinds, bounds, size)
    exact, _ = windows(literal, bounds, size)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(window_bounds))
    place = np.arange(len(hashes)) - window_bounds[owner]
    token = bounds[owner] + place
    keep = (token + size <= bounds[owner + 1]).nonzero()[0]
    token = token[keep]
    few = filled[token + size] - filled[token] <= min(MOST_SLOTS, size // 2)
    return owner[keep], place[keep], token, few, mix(hashes[keep] + np.uint64(size)), mix(exact[keep] + np.uint64(size + EXACT))


def _emit(sizes: list[int], bitmap: np.ndarray | None, whole_only: bool):
    """Rows of matching windows; of a benchmark, each question only has windows of one size, and each window one hash."""
    def emit(batches):
        for batch in byte_batches(batches):
            kinds, slots, bounds = template_tokens(batch["text"])
            literal = np.where(slots != 0, slots, kinds)
            filled = np.concatenate([[0], np.cumsum(slots != 0)])
            for size in sizes:
                owner, place, token, few, template, exact = _windows(kinds, literal, bounds, filled, size)
                for is_exact, hashes in ((False, template), (True, exact)):
                    if whole_only:
                        fits = (few != is_exact) & (np.minimum(np.diff(bounds), WINDOW)[owner] == size)
                    else:
                        spot = hashes & np.uint64((1 << BITMAP_BITS) - 1)
                        fits = (few | is_exact) & ((bitmap[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8)) & 1 > 0)
                    # A document's capitals may hide its names, so literal matches give all tokens.
                    given = literal if is_exact and not whole_only else slots
                    at = token[fits]
                    values = given[at[:, None] + np.arange(size)] if len(at) else np.zeros((0, size), np.uint64)
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * size, pa.int32()), pa.array(values.reshape(-1).view(np.int64)))
                    yield pa.RecordBatch.from_arrays([batch["id"].take(pa.array(owner[fits])), pa.array(place[fits]), pa.array(hashes[fits].view(np.int64)), lists,
                                                      pa.array(np.full(len(at), is_exact))], names=["id", "place", "window", "slots", "exact"])
    return emit


def _occurrences():
    """The groups of windows that a matching window belongs to.

    These are all of the document, those at exactly its distance, and those at about its
    distance, as values of several words move what follows.  The latter are stretches of
    half a question in two staggered rows, so that no border cuts every group.
    """
    half = F.greatest(F.lit(2), F.floor((F.col("all") + WINDOW - 1) / 2))
    groups = [F.lit(0), F.col("distance"), F.floor(F.col("distance") / half), F.floor((F.col("distance") + F.floor(half / 2)) / half)]
    return F.array(*[F.struct(F.lit(i).alias("kind"), g.cast("bigint").alias("at")) for i, g in enumerate(groups)])


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark question it holds.

    Returns the two ids, and of the best occurrence ``coverage`` (share of the question's
    windows found, at least LEAST_COVERAGE) and ``changed`` (whether a number, name or unit
    differs).  Questions
    under LEAST_TOKENS tokens are too short to recognise; those under WINDOW tokens must
    appear whole.  Where most tokens are numbers, names or units, only the same ones match.  Null and empty texts match nothing; rows without an id are ignored.
    """
    spark = docs.sparkSession
    scratch_dir(spark)
    shape = "id bigint, place bigint, window bigint, slots array<bigint>, exact boolean"
    questions = (benchmark.select(F.col(item_col).cast("bigint").alias("id"), F.col(item_text_col).cast("string").alias("text"))
                 .where("id is not null and text is not null").dropDuplicates(["id"])
                 .mapInArrow(_emit(list(range(LEAST_TOKENS, WINDOW + 1)), None, True), shape).checkpoint())
    spots = questions.select(F.col("window").bitwiseAND((1 << BITMAP_BITS) - 1).alias("spot")).distinct().toArrow()["spot"].to_numpy()
    bits = np.zeros(1 << BITMAP_BITS, np.uint8)
    bits[spots] = 1
    shared = spark.sparkContext.broadcast(np.packbits(bits, bitorder="little"))
    sizes = [r["n"] for r in questions.select(F.size("slots").alias("n")).distinct().collect()]

    def match(batches):
        yield from _emit(sizes, shared.value, False)(batches)

    found = (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
             .where("id is not null").mapInArrow(match, shape))
    totals = questions.groupBy(F.col("id").alias(item_col)).agg(F.count("*").alias("all"), F.count_if(~F.col("exact")).alias("templates"))
    pairs = (found.alias("d").join(questions.alias("q"), "window")
             .select(F.col("d.id").alias(id_col), F.col("q.id").alias(item_col), F.col("q.place").alias("place"), "q.exact",
                     (F.col("d.place") - F.col("q.place")).alias("distance"), F.col("q.slots").alias("asked"), F.col("d.slots").alias("given"))
             .join(totals, item_col).withColumn("occurrence", F.explode(_occurrences())).checkpoint())
    keys = [id_col, item_col, "occurrence"]
    # One value of the question that stands for several in the occurrence breaks the match.
    torn = (pairs.select(*keys, F.explode(F.arrays_zip("asked", "given")).alias("slot")).where("slot.asked <> 0")
            .groupBy(*keys, "slot.asked").agg(F.min("slot.given").alias("low"), F.max("slot.given").alias("high"))
            .groupBy(*keys).agg(F.avg((F.col("low") != F.col("high")).cast("double")).alias("torn"),
                                F.max((F.col("asked") != F.col("low")) | (F.col("low") != F.col("high"))).alias("changed")))
    # With other values only the template windows can match, so they may also count alone.
    covered = (pairs.select(*keys, "all", "templates", "place", "exact").distinct().groupBy(*keys, "all", "templates")
               .agg(F.count("*").alias("n"), F.count_if(~F.col("exact")).alias("n_templates"))
               .withColumn("coverage", F.greatest(F.col("n") / F.col("all"), F.try_divide("n_templates", "templates"))))
    return (covered.where(F.col("coverage") >= LEAST_COVERAGE).join(torn, keys, "left").where(F.coalesce("torn", F.lit(0.0)) < 0.5)
            .groupBy(id_col, item_col).agg(F.max(F.struct("coverage", (~F.coalesce("changed", F.lit(False))).alias("same"))).alias("best"))
            .select(id_col, item_col, "best.coverage", (~F.col("best.same")).alias("changed")))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's id, whether it holds a benchmark question, and the ids of those questions."""
    hits = benchmark_matches(docs, benchmark, id_col, text_col).groupBy(id_col).agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return (docs.select(F.col(id_col).cast("bigint").alias(id_col)).join(hits, id_col, "left")
            .select(id_col, F.col("item_ids").isNotNull().alias("contaminated"), F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids")))


def run_decontamination(spark, tables_dir: str) -> DataFrame:
    """Benchmark questions held by each stored document."""
    return contaminated_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
