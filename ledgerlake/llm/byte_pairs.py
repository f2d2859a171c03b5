"""Byte-pair encoding of texts into token ids, and back.

A word's tokens are found by longest match instead of merge by merge.  An Aho-Corasick
automaton gives the longest token at every place of the word.  Two neighbouring tokens are
right if merging would leave them side by side, which a table of token pairs remembers.
Where a token doesn't go with the one before, its next shorter beginning is tried, or the
one before is taken back.  No place is tried again once nothing led on from it, so the time
grows with the length of the word, and the tokens are exactly those of merging.

Decoding looks every id up in a table of offsets into one string of all tokens.

The vocabulary is a JSON file of the ``tokenizers`` library, which also does the normalising
and splitting into words that the file describes.  Words must end with a mark of their own
(``end_of_word_suffix``), so that white space separates tokens and is not part of any.
"""

from __future__ import annotations

import json
import os
import re
from functools import cache, lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from ledgerlake.llm.words import byte_batches

VOCABULARY = "word_bpe_49k.json"
# Words and token pairs that a process remembers, and the longest word among them.
REMEMBERED_WORDS = 400_000
REMEMBERED_PAIRS = 400_000
REMEMBERED_LENGTH = 48
# Added to the code of a word's last symbol, which is another symbol than the same byte elsewhere.
_WORD_END = 0x1000
# Runs that share no token: split at white space, and where punctuation follows a letter or digit.
_RUNS = re.compile(r"[^\W_]++(?<=[0-9A-Za-zÀ-ÖØ-öø-ÿ])(?=[!-&(-/:-@\[-`{-~])|[^ \t-\r]+")
_PLAIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


def _pack(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class BytePairs:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        described = json.loads(definition)
        model = described["model"]
        suffix = model.get("end_of_word_suffix")
        if model["type"] != "BPE" or not suffix or described.get("decoder"):
            raise ValueError("the vocabulary must be byte pairs with a mark at word ends and no decoder")
        tokenizer = Tokenizer.from_str(definition)
        self._normalizer, self._splitter = tokenizer.normalizer, tokenizer.pre_tokenizer

        ids = model["vocab"]
        self._parts: dict[int, tuple[int, int]] = {}
        self._rank = dict.fromkeys(ids.values(), -1)
        self._merged: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (ids[left], ids[right]), ids[left + right]
            self._merged[pair] = rank
            self._parts[token], self._rank[token] = pair, rank
        symbols = {i: t if len(t) == 1 else chr(ord(t[0]) + _WORD_END) for t, i in ids.items() if i not in self._parts}
        for token, (left, right) in self._parts.items():
            symbols[token] = symbols[left] + symbols[right]
        self._automaton = ahocorasick.Automaton()
        for token, spelled in symbols.items():
            self._automaton.add_word(spelled, token)
        self._automaton.make_automaton()
        self._sizes = {i: len(t) for i, t in symbols.items()}
        # The longest token that each one begins with.
        known = {t: i for i, t in symbols.items()}
        self._shorter = {i: next((known[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in known), -1) for t, i in known.items()}

        self._special = {t["content"]: t["id"] for t in described.get("added_tokens", [])}
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")") if self._special else None
        # Symbols of letters, if the file's rules keep a run of them together, letter by letter.
        letters = "".join(chr(c) for c in range(256) if _PLAIN.match(chr(c)))
        spelled = [self._pieces(c) for c in letters]
        whole = self._pieces(letters)
        self._plain = dict(zip(map(ord, letters), (s[0] for s in spelled))) if [*map(len, spelled)] == [1] * len(letters) and whole == ["".join(s[0] for s in spelled)] else None
        self._word = lru_cache(REMEMBERED_WORDS)(self._encode_word)
        self._side_by_side = lru_cache(REMEMBERED_PAIRS)(self._stay_apart)

        names = {i: t.encode() for t, i in (ids | self._special).items()}
        spaced = [b" " + names.get(i, b"") if i in names else b"" for i in range(max(names) + 1)]
        self._lengths = np.array([*map(len, spaced)])
        self._offsets = np.cumsum(self._lengths) - self._lengths
        self._flat = np.frombuffer(b"".join(spaced), np.uint8)

    def _pieces(self, text: str) -> list[str]:
        """The words of the vocabulary in a text, normalised and with a character per byte."""
        return [piece for piece, _ in self._splitter.pre_tokenize_str(self._normalizer.normalize_str(text) if self._normalizer else text)]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the symbols of both tokens gives just these two.

        Goes back from the finished tokens to single symbols, the later merge first.  The
        two pieces that meet at the border must not merge with each other while both exist;
        of equal merges the one further left comes first.
        """
        rank, until = self._rank, len(self._merged)
        while True:
            if self._merged.get((left, right), until) < until:
                return False
            if rank[left] > rank[right]:
                until, left = rank[left], self._parts[left][1]
            elif rank[right] >= 0:
                until, right = rank[right] + 1, self._parts[right][0]
            else:
                return True

    def _merge(self, symbols: str) -> list[int]:
        """The tokens of a word."""
        sizes, shorter, side_by_side = self._sizes, self._shorter, self._side_by_side
        longest = {last + 1 - sizes[token]: token for last, token in self._automaton.iter(symbols)}
        found: list[int] = []
        place, length, before, token, hopeless = 0, len(symbols), -1, longest[0], set()
        while place < length:
            end = place + sizes[token]
            if end not in hopeless and (before < 0 or side_by_side(before, token)):
                found.append(token)
                place, before = end, token
                token = longest.get(end, -1)
            elif (token := shorter[token]) < 0:
                hopeless.add(place)
                token = found.pop()
                place -= sizes[token]
                before = found[-1] if found else -1
        return found

    def _encode_word(self, word: str) -> bytes:
        """Packed ids of a run of characters without white space; it may hold several words of the vocabulary."""
        if self._plain and _PLAIN.fullmatch(word):
            spelled = word.translate(self._plain)
            return _pack(self._merge(spelled[:-1] + chr(ord(spelled[-1]) + _WORD_END)))
        ids: list[int] = []
        for part in self._special_pattern.split(word) if self._special_pattern else [word]:
            if part in self._special:
                ids.append(self._special[part])
            elif part:
                for piece in self._pieces(part):
                    ids += self._merge(piece[:-1] + chr(ord(piece[-1]) + _WORD_END))
        return _pack(ids)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        return b"".join([self._word(w) if len(w) <= REMEMBERED_LENGTH else self._encode_word(w) for w in _RUNS.findall(text or "")])

    def decode(self, ids: pa.Array) -> pa.Array:
        """The texts of packed ids: their tokens with a space in between."""
        packed = ids.to_pylist()
        tokens = np.frombuffer(b"".join(p or b"" for p in packed), "<u4")
        bounds = np.concatenate([[0], np.cumsum([len(p or b"") // 4 for p in packed])])
        starts, lengths = self._offsets[tokens], self._lengths[tokens]
        first = bounds[:-1][np.diff(bounds) > 0]  # no space before a text's first token
        starts[first] += 1
        lengths[first] -= 1
        ends = np.concatenate([[0], np.cumsum(lengths)])
        data = self._flat[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
        return pa.LargeStringArray.from_buffers(len(packed), pa.py_buffer(ends[bounds].astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


@cache
def _codec(definition: str) -> BytePairs:
    """One codec for all tasks of a process, with the words it has met."""
    return BytePairs(definition)


def default_vocabulary() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _shared_definition(rows: DataFrame, vocabulary: str):
    with open(vocabulary, encoding="utf-8") as file:
        return rows.sparkSession.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``n_tokens`` and ``ids`` (little-endian 32-bit integers) of every whole text.

    ``vocabulary`` is a file that the driver can read; its content travels to the
    executors.  Null and blank texts have no tokens.  The vocabulary's special tokens are
    recognised where a text spells them out.  Rows that repeat an id are encoded each;
    other columns are not read.
    """
    shared = _shared_definition(docs, vocabulary)

    def run(batches):
        codec = _codec(shared.value)
        for batch in byte_batches(batches):
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([codec.encode(t) for t in batch["text"].to_pylist()], pa.binary())], names=["id", "ids"])

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, StructType([StructField("id", docs.schema[id_col].dataType), StructField("ids", BinaryType())]))
            .select(F.col("id").alias(id_col), F.floor(F.length("ids") / 4).alias("n_tokens"), "ids"))


def decode(encoded: DataFrame, vocabulary: str, ids_col: str = "ids") -> DataFrame:
    """Add the ``text`` that packed ids stand for, in place of a column of that name.

    Tokens are joined by spaces and keep their word ends, as the vocabulary has no rule to
    undo them.  Null or no ids give an empty text; ids that the vocabulary lacks are an error.
    """
    shared = _shared_definition(encoded, vocabulary)
    kept = encoded.drop("text")

    def run(batches):
        codec = _codec(shared.value)
        for batch in byte_batches(batches, 1 << 20):
            yield pa.RecordBatch.from_arrays([*batch.columns, codec.decode(batch[ids_col])], names=[*batch.schema.names, "text"])

    return kept.mapInArrow(run, StructType([*kept.schema, StructField("text", StringType())]))


def run_byte_pair_round_trip(spark, tables_dir: str) -> DataFrame:
    """Digests of every stored document's token ids and of the text they decode to."""
    vocabulary = default_vocabulary()
    encoded = encode(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary)
    return decode(encoded, vocabulary).select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                                              F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
