"""Byte-pair encoding against the library that defines the vocabulary format."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from ledgerlake.llm.byte_pairs import decode, default_vocabulary, encode

# Made-up text: letters that merge, letters whose lower case has two characters, marks, contractions.
PIECES = ["the", "ing", "er", "a", "b", "'s", "'ll", " ", "  ", "\n", "\t", "\x1c", "\x85", " ", "É", "ß", "İ", "Σ", "ς", "é", "̸", ">",
          "1", "½", "中文", "각", "👍🏽", "_", ".", ",", "?!", "<|", "|>", "<|endoftext|>", "<|startoftext|>"]


def test_ids_and_texts_equal_the_library(spark):
    draw = random.Random(5)
    texts = [None, "", "  \n", "a" * 5001, "ab" * 3000, "!" * 4000, " " * 100_000, " ".join(["word"] * 20_000),
             "".join(draw.choices("aeiourstn", k=50_000))]
    texts += ["".join(draw.choices(PIECES, k=draw.randint(1, 30))) for _ in range(3000)]
    docs = spark.createDataFrame([(i % 3000, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, ids string")
    got = decode(encode(docs, default_vocabulary()), default_vocabulary()).collect()
    library = Tokenizer.from_file(default_vocabulary())
    want = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    found = sorted((r.doc_id, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in got)
    assert found == sorted((i % 3000, len(ids), ids, library.decode(ids, skip_special_tokens=False)) for i, ids in enumerate(want))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert decode(encode(docs, default_vocabulary()), default_vocabulary()).count() == 0
