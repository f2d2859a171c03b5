"""Finds credentials in texts: a random forest removes the false positives of a broad pattern.

Candidates are long runs of characters that keys consist of.  The forest judges each by
its length, its changes between kinds of characters, how much of it consists of letter
groups that ordinary words have, whether it is part of a path or address, and the words
in front of it.  It learns from labelled findings.

``seed_findings`` labels the clear cases of a corpus: a value assigned to a credential's
name or behind "Bearer" is a secret; words, numbers and paths made of them are not.  All
other candidates are left to the forest.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.llm.samples import bounded_sample
from ledgerlake.llm.words import byte_batches
from ledgerlake.session import scratch_dir

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# The name in front of an unquoted value, as in NAME=value.
ASSIGNED_NAME = re.compile(r"[A-Za-z0-9+/_-]+=+(?=[A-Za-z0-9+/_-]{16})")
SEED = re.compile(r"""(?i)(?:(?:token|secret|password|passwd|pwd|api[_-]?key|access[_-]?key|auth)\w{0,30}["']?\s{0,9}[:=]+\s{0,9}|\bbearer\s{1,9})"""
                  r"""(["']?)([A-Za-z0-9+/_=-]{16,})(["']?)""")
SEPARATORS = re.compile(r"[+/_=-]+")
PLAIN_PART = re.compile(r"(?:[A-Z]?[a-z]{2,}+)+[0-9]*|[A-Z]+|[0-9]+|[a-z]")
NEAR_WORDS = re.compile(r"(?i)token|secret|passw|pwd|key|auth|credential|bearer|private")
LETTERS = re.compile(r"[a-z]{3,}")
NEAR_CHARACTERS = 40
TRAINING_ROWS = 20_000
TREES = 20
DEPTH = 6
CUTOFF = 0.5
MASK = "[secret]"
FINDING = "candidate string, before string, after string, label double"


def _kind(character: str) -> int:
    return 0 if character.isdigit() else 1 if character.islower() else 2 if character.isupper() else 3


def describe(candidate: str, before: str, after: str, groups: frozenset[str]) -> list[float]:
    """The features of one candidate with up to NEAR_CHARACTERS of text around it.

    ``groups``: groups of three letters that are frequent in ordinary words.
    """
    size = len(candidate)
    kinds = [_kind(c) for c in candidate]
    letters = [w[i:i + 3] for w in LETTERS.findall(candidate.lower()) for i in range(len(w) - 2)]
    return [float(size), sum(a != b for a, b in zip(kinds, kinds[1:])) / size, kinds.count(0) / size, kinds.count(3) / size,
            -sum(n / size * log2(n / size) for n in map(candidate.count, set(candidate))),
            sum(g in groups for g in letters) / size,
            float("/" in candidate[1:] or before.endswith(("/", ".", "@", ":/")) or after.startswith((".", "@"))),
            float(bool(NEAR_WORDS.search(before))), float(before.rstrip("\"' ").endswith(("=", ":"))), float(before[-1:] in "\"'" and before != "")]


def candidates(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end and surroundings of each candidate; the name in front of an unquoted value is not part of it."""
    found = []
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        name = None if text[max(0, start - 1):start] in ("'", '"') else ASSIGNED_NAME.match(text, start, end)
        start = name.end() if name else start
        found.append((start, end, text[max(0, start - NEAR_CHARACTERS):start], text[end:end + NEAR_CHARACTERS]))
    return found


def _is_plain(candidate: str) -> bool:
    """Whether it consists of words, numbers and separators only."""
    return all(PLAIN_PART.fullmatch(part) for part in SEPARATORS.split(candidate) if part)


def seed_findings(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Labelled findings (candidate, text around it, label 1 or 0) from the clear cases of a corpus.

    An unquoted word behind a credential's name may be either, and so may a random-looking
    value without such a name; neither is labelled.
    """
    def label(batches):
        for batch in byte_batches(batches):
            rows = []
            for text in batch["text"].to_pylist():
                named = {m.start(2): m[1] != "" and m[1] == m[3] for m in SEED.finditer(text or "")}
                for start, end, before, after in candidates(text or ""):
                    plain = _is_plain(text[start:end])
                    if start in named and (named[start] or not plain):
                        rows.append((text[start:end], before, after, 1.0))
                    elif start not in named and plain:
                        rows.append((text[start:end], before, after, 0.0))
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in columns[:3]), pa.array(columns[3], pa.float64())],
                                             names=["candidate", "before", "after", "label"])

    return texts.select(F.col(text_col).cast("string").alias("text")).mapInArrow(label, FINDING)


@dataclass
class SecretForest:
    """Trees as flat arrays: split feature (-1 in a leaf), threshold, children, and the leaf's probability."""

    groups: frozenset[str]
    trees: list[np.ndarray]

    def chances(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros(len(features))
        for tree in self.trees:
            node = np.zeros(len(features), int)
            for _ in range(DEPTH):
                feature = tree[node, 0].astype(int)
                left = features[np.arange(len(features)), np.maximum(feature, 0)] <= tree[node, 1]
                node = np.where(feature < 0, node, np.where(left, tree[node, 2], tree[node, 3]).astype(int))
            total += tree[node, 4]
        return total / max(1, len(self.trees))


def _flat(tree) -> np.ndarray:
    """Read one fitted tree of Spark ML into an array."""
    rows: list[list[float]] = []

    def add(node) -> int:
        at = len(rows)
        rows.append([-1, 0, 0, 0, 0])
        if node.subtreeDepth():
            split = node.split()
            rows[at][:2] = [split.featureIndex(), split.threshold()]
            rows[at][2:4] = [add(node.leftChild()), add(node.rightChild())]
        else:
            stats = list(node.impurityStats().stats())
            rows[at][4] = stats[1] / max(sum(stats), 1e-9)
        return at

    add(tree._call_java("rootNode"))
    return np.array(rows, float)


def fit_secret_forest(findings: DataFrame, most_rows: int = TRAINING_ROWS) -> SecretForest:
    """Train on labelled findings (columns of FINDING); rows with a null are ignored.

    Fits on a repeatable sample of about ``most_rows`` findings of either label.  Unless both
    labels occur there is no forest, and nothing is reported.
    """
    spark = findings.sparkSession
    scratch_dir(spark)
    # Sampling reads the findings several times; searching the texts again each time costs most.
    known = findings.dropna().where(F.col("label").isin(0.0, 1.0)).distinct().checkpoint()
    rows = known.withColumn("key", F.concat_ws("\x1f", "candidate", "before", "after"))
    secret, plain = (bounded_sample(rows.where(F.col("label") == x), "key", most_rows) for x in (1.0, 0.0))
    known = secret.unionByName(plain).drop("key").orderBy("candidate", "before", "after").toArrow().to_pylist()
    if len({row["label"] for row in known}) < 2:
        return SecretForest(frozenset(), [])
    seen: dict[str, int] = {}
    for row in known:
        for word in LETTERS.findall(row["before"].lower()) + LETTERS.findall(row["after"].lower()):
            for i in range(len(word) - 2):
                seen[word[i:i + 3]] = seen.get(word[i:i + 3], 0) + 1
    groups = frozenset(g for g, n in seen.items() if n * 20_000 >= sum(seen.values()))
    table = spark.createDataFrame([(row["label"], describe(row["candidate"], row["before"], row["after"], groups)) for row in known],
                                  "label double, features array<double>")
    model = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=5).fit(table.select("label", array_to_vector("features").alias("features")))
    return SecretForest(groups, [_flat(tree) for tree in model.trees])


def mask_secrets(docs: DataFrame, forest: SecretForest, text_col: str = "text") -> DataFrame:
    """Replace every secret in the text by MASK and add ``secrets``: start, end and score of each.

    Positions count characters of the original text.  Null texts stay null and, like empty
    ones, hold no secret.  An existing column ``secrets`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(forest)
    rows = docs.drop("secrets")
    names = rows.columns
    item = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))

    def mask(batches):
        model = shared.value
        for batch in byte_batches(batches):
            texts = batch[text_col].to_pylist()
            spans: list[list[dict]] = [[] for _ in texts]
            at = [(i, c) for i, text in enumerate(texts) if text and model.trees for c in candidates(text)]
            if at:
                features = np.array([describe(texts[i][a:b], before, after, model.groups) for i, (a, b, before, after) in at])
                for (i, (a, b, _, _)), chance in zip(at, model.chances(features)):
                    if chance >= CUTOFF:
                        spans[i].append({"start": a, "end": b, "score": float(chance)})
            for i, found in enumerate(spans):
                if found:
                    texts[i] = MASK.join(texts[i][a:b] for a, b in zip([0, *(s["end"] for s in found)], [*(s["start"] for s in found), None]))
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if n == text_col else batch[n] for n in names] + [pa.array(spans, item)],
                                             names=[*names, "secrets"])

    added = StructType.fromDDL("secrets array<struct<start: bigint, end: bigint, score: double>>")
    return rows.withColumn(text_col, F.col(text_col).cast("string")).mapInArrow(mask, StructType([*rows.withColumn(text_col, F.col(text_col).cast("string")).schema, *added]))


def run_secret_scan(spark, tables_dir: str) -> DataFrame:
    """Secrets of every stored document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return mask_secrets(docs, fit_secret_forest(seed_findings(docs))).select("doc_id", F.size("secrets").alias("n_secrets"), "secrets")
