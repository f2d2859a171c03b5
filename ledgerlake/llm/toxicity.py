"""Toxic spans and document scores from a linear-chain conditional random field.

Documents carry labels, tokens don't, so token labels are derived first.  Tokens are
compared by their stem (the first six characters), which joins inflected and compound forms.
Scripts written without spaces, such as Chinese, Japanese or Thai, give a token for every
two neighbouring characters.
A stem is suspicious when it sits in toxic documents far more often than chance
allows, given how many stems are tested.  A document only counts for a stem if it was the first to
show it behind some other word, so neither a much-copied text nor one that repeats
itself can put its wording on the list.

The field has two states, clean and toxic.  Suspicious stems have weights of their
own, all other tokens share one, so a run of other tokens is a power of one 2x2
matrix.  Forward and backward sums over a text of any length therefore only stop at
its suspicious tokens, and are exact for the whole text.  A document's score weighs the
marginals of its tokens: an insult counts at once, a doubtful stem only if repeated.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.llm.samples import bounded_sample, in_fold
from ledgerlake.llm.words import LOWER, Words, byte_batches, mix, utf8
from ledgerlake.session import scratch_dir

TRAINING_ROWS = 20_000
STEM_LETTERS = 6
# Stems that may end up on the list by chance, as a power of e.
CHANCE_STEMS = -3.0
# How much more often than usual a suspicious stem's documents are toxic.
LEAST_LIFT = 3.0
CHAIN = 32
STEPS = 300
CUTOFF = 0.3

# Token bytes: letters, digits and everything beyond ASCII; the rest separates tokens.
GAPS = np.ones(256, bool)
GAPS[48:58] = GAPS[65:91] = GAPS[97:123] = GAPS[128:] = False
STEM_BASE = np.uint64(0x9E3779B97F4A7C15)


# First and last character of each script (or part of one) that is written without spaces.
UNSPACED = ["\u0e00\u0eff", "\u1000\u109f", "\u1780\u17ff", "\u3040\u9fff", "\U00020000\U0002ffff"]


@dataclass
class Tokens(Words):
    """Words with the byte position behind each."""

    ends: np.ndarray


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Positions of the characters that belong to a script without spaces; they have three or four bytes."""
    at = (data >= 0xE0).nonzero()[0]
    code = (data[at].astype(np.int64) << 16) + (data[at + 1].astype(np.int64) << 8) + data[at + 2]
    found = np.zeros(len(at), bool)
    for first, last in UNSPACED:
        low, high = (int.from_bytes(c.encode()[:3], "big") for c in (first, last))
        found |= (code >= low) & (code <= high)
    return at[found]


def _tokens(texts: pa.Array) -> Tokens:
    """The tokens of each text, with the hash of their stem."""
    data, offsets = utf8(texts)
    inside = ~GAPS[data]
    single = _unspaced(data)
    widths = 3 + (data[single] >= 0xF0)
    for k in range(4):
        inside[(single + k)[widths > k]] = False
    # A text's first byte begins a word, whatever the text before it ends with.
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    before, after = np.concatenate([[False], inside]), np.concatenate([inside, [False]])
    starts = (after & (~before | edges)).nonzero()[0]
    ends = (before & (~after | edges)).nonzero()[0]
    if len(single):
        close = single + widths
        paired = np.concatenate([(close[:-1] == single[1:]) & ~edges[single[1:]], [False]])
        starts, ends = np.concatenate([starts, single]), np.concatenate([ends, np.where(paired, np.roll(close, -1), close)])
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], ends[order]

    size = np.minimum(ends - starts, STEM_LETTERS)
    letters = (data & 0xC0) != 0x80
    if not letters.all():
        places = np.concatenate([letters.nonzero()[0], np.full(STEM_LETTERS, len(data))])
        size = np.minimum(ends, places[np.cumsum(letters)[starts] - 1 + STEM_LETTERS]) - starts
    stems = np.zeros(len(starts), np.uint64)
    live = np.arange(len(starts))
    for k in range(size.max(initial=0)):
        live = live[size[live] > k]
        stems[live] = stems[live] * STEM_BASE + LOWER[data[starts[live] + k]] + np.uint64(1)
    return Tokens(mix(stems), starts, np.searchsorted(starts, offsets), data, offsets, ends)


def _contexts(batches):
    """The distinct pairs of a word and the one before it, with the first document that holds them."""
    for batch in byte_batches(batches):
        tokens = _tokens(batch["text"])
        before = np.zeros(len(tokens.hashes), np.uint64)
        before[1:] = tokens.hashes[:-1]
        first = tokens.bounds[:-1]
        before[first[first < len(before)]] = 0
        pair = mix(tokens.hashes + mix(before + np.uint64(1)))
        _, first = np.unique(pair, return_index=True)
        owner = tokens.texts[first]
        yield pa.RecordBatch.from_arrays([pa.array(tokens.hashes[first].view(np.int64)), pa.array(pair[first].view(np.int64)),
                                          pa.array(batch["row"].to_numpy()[owner] * 2 + batch["toxic"].to_numpy()[owner])], names=["word", "pair", "document"])


def _numbered(hashes: np.ndarray, lexicon: np.ndarray) -> np.ndarray:
    """1 + the position of each hash in the sorted lexicon, or 0."""
    if not len(lexicon):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(lexicon, hashes), len(lexicon) - 1)
    return np.where(lexicon[at] == hashes, at + 1, 0)


@dataclass
class ToxicityField:
    """``lexicon``: hashes of suspicious stems; ``emit``: weight of the toxic state for
    other tokens and then for each stem; ``move``: weights from state to state;
    ``weigh``: what a document's score adds at first and then per marginal of each stem."""

    lexicon: np.ndarray
    emit: np.ndarray
    move: np.ndarray
    weigh: np.ndarray

    def marginals(self, words: np.ndarray, ahead: np.ndarray, owner: np.ndarray, behind: np.ndarray) -> np.ndarray:
        """Probability of the toxic state at each suspicious token.

        ``words`` numbers them text by text; ``ahead`` counts the other tokens since
        the last suspicious token (or the start), ``behind`` those to the next (or the end).
        """
        step = np.exp(self.move) * np.array([1.0, np.exp(self.emit[0])])
        values, vectors = np.linalg.eig(step)
        inverse = np.linalg.inv(vectors)
        order = np.argsort(-values.real)
        values, vectors, inverse = values.real[order], vectors.real[:, order], inverse.real[order]
        parts = [np.outer(vectors[:, i], inverse[i]) for i in (0, 1)]
        ratio = values[1] / values[0]

        def run(lengths):
            return parts[0] + (ratio ** lengths)[:, None, None] * parts[1]

        own = np.exp(self.emit[words])
        first = np.concatenate([[True], owner[1:] != owner[:-1]]) if len(owner) else np.zeros(0, bool)
        place = np.arange(len(owner)) - np.maximum.accumulate(np.where(first, np.arange(len(owner)), 0)) if len(owner) else owner
        last = np.concatenate([first[1:], [True]]) if len(owner) else first
        left, right = run(ahead), run(behind)
        move = np.exp(self.move)
        forward = np.ones((len(words), 2))
        backward = np.ones((len(words), 2))
        ranked = np.argsort(place, kind="stable")
        groups = np.split(ranked, np.cumsum(np.bincount(place))[:-1]) if len(place) else []
        start = np.array([1.0, 1e-9])
        for i, at in enumerate(groups):
            before = np.broadcast_to(start, (len(at), 2)) if i == 0 else forward[at - 1]
            forward[at] = np.einsum("ni,nij->nj", before, left[at]) @ move * np.stack([np.ones(len(at)), own[at]], axis=1)
            forward[at] /= forward[at].sum(axis=1, keepdims=True)
        for at in reversed(groups):
            after = np.ones((len(at), 2))
            inner = ~last[at]
            follow = at[inner] + 1
            after[inner] = (backward[follow] * np.stack([np.ones(len(follow)), own[follow]], axis=1)) @ move.T
            backward[at] = np.einsum("nij,nj->ni", right[at], after)
            backward[at] /= backward[at].sum(axis=1, keepdims=True)
        both = forward * backward
        return both[:, 1] / np.maximum(both.sum(axis=1), 1e-300)

    def tag(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every suspicious token of the texts: its text, byte range, probability and stem number."""
        tokens = _tokens(texts)
        numbers = _numbered(tokens.hashes, self.lexicon)
        at = numbers.nonzero()[0]
        owner = np.searchsorted(tokens.bounds, at, side="right") - 1
        same = np.concatenate([[False], owner[1:] == owner[:-1]]) if len(at) else np.zeros(0, bool)
        ahead = at - np.where(same, np.concatenate([[0], at[:-1] + 1]) if len(at) else at, tokens.bounds[owner])
        behind = np.where(np.concatenate([same[1:], [False]]), np.concatenate([ahead[1:], [0]]), tokens.bounds[owner + 1] - at - 1) if len(at) else at
        chance = self.marginals(numbers[at], ahead, owner, behind)
        shift = tokens.offsets[owner]
        return owner, tokens.starts[at] - shift, tokens.ends[at] - shift, chance, numbers[at]


def _chains(lexicon: np.ndarray):
    """Texts cut into chains of labelled tokens; equal chains are counted together."""
    def cut(batches):
        for batch in byte_batches(batches):
            tokens = _tokens(batch["text"])
            toxic = batch["toxic"].to_numpy()[tokens.texts].astype(np.int64)
            numbers = _numbered(tokens.hashes, lexicon)
            place = np.arange(len(numbers)) - tokens.bounds[tokens.texts]
            sizes = -(-tokens.counts // CHAIN)
            row = (np.cumsum(sizes) - sizes)[tokens.texts] + place // CHAIN
            chains = np.full((int(sizes.sum()), CHAIN), -1, np.int32)
            chains[row, place % CHAIN] = 2 * numbers + (toxic & (numbers > 0))
            found, counts = np.unique(chains, axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in found], pa.binary()), pa.array(counts)], names=["chain", "n"])
    return cut


def _fit(chains: np.ndarray, counts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the penalised likelihood of the labelled chains by gradient steps."""
    real, feature, label = chains >= 0, np.maximum(chains, 0) >> 1, np.maximum(chains, 0) & 1
    weight = counts / counts.sum()
    emit, move = np.concatenate([[-4.0], np.full(words, 2.0)]), np.zeros((2, 2))
    memory = [np.zeros(words + 5), np.zeros(words + 5)]
    pairs = real[:, 1:]
    seen_emit = np.bincount(feature.ravel(), (label * real * weight[:, None]).ravel(), words + 1)
    seen_move = np.array([[(((label[:, :-1] == a) & (label[:, 1:] == b) & pairs) * weight[:, None]).sum() for b in (0, 1)] for a in (0, 1)])
    for step in range(1, STEPS + 1):
        own = np.stack([np.ones(feature.shape), np.exp(emit[feature])], axis=2)
        own[~real] = 1
        moves = np.exp(move)
        forward = np.empty_like(own)
        backward = np.ones_like(own)
        forward[:, 0] = own[:, 0]
        for t in range(1, CHAIN):
            value = forward[:, t - 1] @ moves * own[:, t]
            forward[:, t] = np.where(real[:, t, None], value / value.sum(axis=1, keepdims=True), forward[:, t - 1])
        for t in range(CHAIN - 2, -1, -1):
            value = (backward[:, t + 1] * own[:, t + 1]) @ moves.T
            backward[:, t] = np.where(real[:, t + 1, None], value / value.sum(axis=1, keepdims=True), 1)
        both = forward * backward
        chance = both[..., 1] / both.sum(axis=2)
        joint = forward[:, :-1, :, None] * moves * (own[:, 1:] * backward[:, 1:])[:, :, None, :]
        joint *= (pairs * weight[:, None])[..., None, None] / joint.sum(axis=(2, 3), keepdims=True)
        expected = np.bincount(feature.ravel(), (chance * real * weight[:, None]).ravel(), words + 1)
        slope = np.concatenate([seen_emit - expected - 1e-6 * emit, (seen_move - joint.sum(axis=(0, 1)) - 1e-6 * move).ravel()])
        memory[0] = 0.9 * memory[0] + 0.1 * slope
        memory[1] = 0.99 * memory[1] + 0.01 * slope ** 2
        change = 0.1 * (memory[0] / (1 - 0.9 ** step)) / (np.sqrt(memory[1] / (1 - 0.99 ** step)) + 1e-9)
        emit, move = emit + change[:-4], move + change[-4:].reshape(2, 2)
    return emit, move


def _evidence(field: ToxicityField):
    """Per document, the sum of marginals of each suspicious stem."""
    def collect(batches):
        for batch in byte_batches(batches):
            owner, _, _, chance, stem = field.tag(batch["text"])
            sums = np.zeros((batch.num_rows, len(field.lexicon)), np.float32)
            np.add.at(sums, (owner, stem - 1), chance)
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array([x.tobytes() for x in sums.round(3)], pa.binary())], names=["toxic", "evidence"])
    return collect


def _weigh(evidence: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic weights of the evidence; each stem's weight is drawn towards a common one."""
    columns = np.column_stack([np.ones(len(evidence)), evidence.sum(axis=1), evidence])
    penalty = np.concatenate([[1e-3, 1e-3], np.full(evidence.shape[1], 0.3)])
    weights = np.zeros(columns.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(columns @ weights, -30, 30)))
        slope = columns.T @ (counts * (toxic - chance)) - penalty * weights
        curve = (columns * (counts * (chance * (1 - chance) + 1e-6))[:, None]).T @ columns + np.diag(penalty)
        change = np.linalg.solve(curve, slope)
        weights += change / max(1.0, np.abs(change).max() / 2)
    return np.concatenate([weights[:1], weights[1] + weights[2:]])


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", key: str = "doc_id",
                 most_rows: int = TRAINING_ROWS) -> ToxicityField:
    """Learn suspicious tokens and the field from documents labelled 0 or 1.

    Fits on a repeatable sample of about ``most_rows`` labelled rows.  Rows with a null
    label or text don't count; without toxic rows the lexicon stays empty.
    """
    scratch_dir(labelled.sparkSession)
    rows = (bounded_sample(labelled.where(F.col(label_col).isin(0, 1) & F.col(text_col).isNotNull()), key, most_rows)
            .select(F.col(text_col).alias("text"), F.col(label_col).cast("bigint").alias("toxic")))
    numbered = rows.withColumn("row", F.pmod(F.xxhash64("text"), F.lit(1 << 60)))
    counted = (numbered.mapInArrow(_contexts, "word bigint, pair bigint, document bigint")
               .groupBy("word", "pair").agg(F.min("document").alias("document")).select("word", "document").distinct()
               .groupBy("word").agg(F.sum(F.col("document") % 2).alias("toxic"), F.count("*").alias("n")).checkpoint())
    sums = counted.agg(F.sum("toxic"), F.sum("n"), F.count("*")).first()
    usual = min(max((sums[0] or 0) / max(sums[1] or 0, 1), 1e-6), 1 - 1e-6)
    share, clean = F.col("toxic") / F.col("n"), F.col("n") - F.col("toxic")
    surprise = (F.col("toxic") * F.log(share / usual) + F.when(clean > 0, clean * F.log((1 - share) / (1 - usual))).otherwise(0))
    words = counted.where((share > min(LEAST_LIFT * usual, (1 + usual) / 2)) & (surprise > np.log(max(sums[2], 1)) - CHANCE_STEMS)).select("word").toArrow()
    lexicon = np.sort(words["word"].to_numpy().astype(np.int64).view(np.uint64))
    chains = rows.mapInArrow(_chains(lexicon), "chain binary, n bigint").groupBy("chain").agg(F.sum("n").alias("n")).orderBy("chain").toArrow()
    if not len(lexicon) or not chains.num_rows:
        return ToxicityField(lexicon[:0], np.array([-9.0]), np.zeros((2, 2)), np.array([-9.0]))
    patterns = np.frombuffer(b"".join(chains["chain"].to_pylist()), np.int32).reshape(-1, CHAIN)
    emit, move = _fit(patterns, chains["n"].to_numpy().astype(float), len(lexicon))
    field = ToxicityField(lexicon, emit, move, np.zeros(len(lexicon) + 1))
    sums = rows.mapInArrow(_evidence(field), "toxic bigint, evidence binary").groupBy("toxic", "evidence").count().orderBy("toxic", "evidence").toArrow()
    evidence = np.frombuffer(b"".join(sums["evidence"].to_pylist()), np.float32).reshape(sums.num_rows, -1)
    return replace(field, weigh=_weigh(evidence.astype(float), sums["toxic"].to_numpy().astype(float), sums["count"].to_numpy().astype(float)))


def score_toxicity(docs: DataFrame, field: ToxicityField, text_col: str = "text", cutoff: float = CUTOFF) -> DataFrame:
    """Add ``score``, ``predicted`` and ``spans`` to every row.

    ``score`` is the probability that the document is toxic, ``predicted`` is 1 from
    ``cutoff`` on, and ``spans`` lists first and last byte position (end excluded) of the
    tokens whose own probability reaches it.  Null, empty and word-free texts have no
    spans and the score of a text without evidence.
    Existing columns with these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)
    rows = docs.drop("score", "predicted", "spans")
    kept = rows.columns
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def score(batches):
        for batch in byte_batches(batches):
            owner, begin, end, chance, stem = shared.value.tag(batch["__text"])
            weigh = shared.value.weigh
            evidence = weigh[0] + np.bincount(owner, chance * weigh[stem], batch.num_rows)
            scores = 1 / (1 + np.exp(-np.clip(evidence, -500, 500)))
            hit = chance >= cutoff
            bounds = np.concatenate([[0], np.cumsum(np.bincount(owner[hit], minlength=batch.num_rows))])
            spans = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays([pa.array(begin[hit]), pa.array(end[hit])], fields=list(span)))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(scores), pa.array((scores >= cutoff).astype(np.int32)), spans],
                                             names=[*kept, "score", "predicted", "spans"])

    added = StructType.fromDDL("score double, predicted int, spans array<struct<start: bigint, end: bigint>>")
    schema = StructType([*rows.schema, *added])
    return rows.withColumn("__text", F.col(text_col).cast("string")).mapInArrow(score, schema)


def labelled_documents(spark, tables_dir: str) -> DataFrame:
    """Text and toxicity label of the labelled documents outside the held-out quarter."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic").where(~in_fold("doc_id", 4, 2))
    return docs.join(labels, "doc_id")


def run_toxicity(spark, tables_dir: str) -> DataFrame:
    """Toxicity score of every stored document, learned from three quarters of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "text")
    scored = score_toxicity(docs, fit_toxicity(labelled_documents(spark, tables_dir)))
    return scored.select("doc_id", "held_out", "score", "predicted", "spans")
