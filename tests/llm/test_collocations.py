"""Collocations against counting every phrase, and the guarantee of the summaries."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from ledgerlake.llm.collocations import FrequentKeys, collocations


def counted_one_by_one(rows, least, listed):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(" ".join(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, known in counts.items():
        frequent = {p: a for p, a in known.items() if " " in p and a >= least}
        covered = {part for p, a in frequent.items() if p.count(" ") == 2
                   for part in (p.rsplit(" ", 1)[0], p.split(" ", 1)[1]) if 100 * a >= 50 * known[part]}
        scored = []
        for phrase in frequent.keys() - covered:
            words, a = phrase.split(" "), frequent[phrase]
            sides = [(known[" ".join(words[:k])], known[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(sides))
            scored.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:listed], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


def test_equals_counting_every_phrase(spark):
    draw = random.Random(3)
    words = ["New", "york", "the", "of", "é", "ÉT", "x\x1cy", "a", "city", "B", "中文"]
    rows = [(draw.choice(["en", "fr", None, "und"]),
             "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"]) for _ in range(draw.randint(0, 60)))) for _ in range(400)]
    rows += [("en", None), ("en", ""), ("en", " .,\n"), ("en", "New York " * 20_000), ("xx", "rare words")]
    docs = spark.createDataFrame(rows * 2, "lang string, text string").selectExpr("*", "1 as phrase", "2 as n")
    for least, listed in ((10, 2000), (25, 7)):
        got = {tuple(r) for r in collocations(docs, least, listed).collect()}
        assert got == set(counted_one_by_one(rows * 2, least, listed))


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_summaries_keep_every_frequent_key():
    draw = np.random.default_rng(4)
    keys = np.concatenate([draw.integers(0, 1 << 40, 50_000), np.repeat(np.arange(300), 10), np.repeat(7, 9000)]).astype(np.uint64)
    draw.shuffle(keys)
    enough = len(keys) // 10 + 1
    merged = FrequentKeys(10, enough)
    for part in np.array_split(keys, 4):
        one = FrequentKeys(10, enough)
        for piece in np.array_split(part, 5):
            one.add(piece, np.ones(len(piece), np.int64))
        merged.add(one.keys, one.counts, one.lost)
    assert 0 < merged.lost < 10 and merged.capacity == enough
    values, counts = np.unique(keys, return_counts=True)
    assert set(values[counts >= 10]) <= set(merged.survivors())
    tight = FrequentKeys(10, 5)  # too few counters: they become more instead of losing frequent keys
    tight.add(keys, np.ones(len(keys), np.int64))
    assert set(values[counts >= 10]) <= set(tight.survivors())
