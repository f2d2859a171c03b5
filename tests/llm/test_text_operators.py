"""Operators on document texts: brute-force results, held-out accuracy and odd rows."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerlake.llm import decontamination, language_id, near_duplicates, packing, partial_matching, secrets, toxicity
from ledgerlake.operators.components import connected_components, union_find

DOCS = "doc_id bigint, text string, score string, id int, component string"
# Made-up words; no text below is real.
WORDS = ["tamo", "rilu", "veska", "porin", "dalo", "mirena", "sotu", "kelba", "unira", "fesso", "gorla", "hitam"]


def _text(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(9)) for _ in range(words))


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 7, "y") for i, t in texts], DOCS)


ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (4, "one"), (None, "two words"), (5, "x" * 300_000), (6, "É ß \x00 \U0001f600")]


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(rows):
    """Brute force over all pairs."""
    sets = [(i, _shingles(t)) for i, t in rows]
    least = {i: i for i, _ in sets}
    for _ in sets:
        for a, x in sets:
            for b, y in sets:
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    least[a] = least[b] = min(least[a], least[b])
    return least


def test_near_duplicates_match_brute_force(spark):
    base = _text(1, 120).split()
    rows = [(100, " ".join(base)), (50, " ".join(base).upper())]
    for i in range(25):  # one hub; its copies differ from each other more than from it
        copy = list(base)
        for k in random.Random(i).sample(range(5, 115), 1 + i % 3):
            copy[k] = f"edit{i}"
        rows.append((200 + i, " ".join(copy)))
    rows += [(300 + i, _text(i + 10)) for i in range(20)] + [(400, "a b"), (401, "A  b\n"), (402, "a b c"), (403, ""), (404, None)]
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(_docs(spark, rows)).collect()}
    assert {i: r.component_id for i, r in found.items()} == _components(rows)
    assert all(r.n_shingles == len(_shingles(dict(rows)[i])) and r.kept == (r.component_id == i) for i, r in found.items())


def test_repeated_ids_count_with_their_largest_text(spark):
    long, short, other = _text(1, 80), _text(2, 40), _text(3, 60)
    rows = [(1, short), (2, long), (2, short), (2, None), (3, long + " end"), (4, other), (4, other), (5, other)]
    for order in (rows, rows[::-1]):
        found = near_duplicates.near_duplicates(_docs(spark, order).repartition(3)).collect()
        assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == sorted(
            (i, len(_shingles(t)), {1: 1, 2: 2, 3: 2, 4: 4, 5: 4}[i]) for i, t in rows)


def test_links_within_one_family_match_brute_force(spark):
    """All documents share one bucket and start alone: variants of one text, some with common edits, and unlike texts."""
    base = _text(3, 120).split()
    rows = []
    for i in range(36):
        copy = list(base)
        for k in random.Random(i // 3).sample(range(5, 115), 6):  # three documents at a time share these
            copy[k] = f"shared{i // 3}"
        copy[random.Random(i).randrange(5, 115)] = f"own{i}"
        rows.append((i + 1, " ".join(copy)))
    rows += [(50 + i, _text(i + 60, 20)) for i in range(4)] + [(60, "a b"), (61, rows[0][1] + " end")]
    members = spark.createDataFrame([(1, i, i, 1) for i, _ in rows], "bucket bigint, id bigint, component bigint, least bigint")
    texts = spark.createDataFrame(rows, "id bigint, text string")
    no_links = spark.createDataFrame([], "left bigint, right bigint")
    found = near_duplicates._links_across(members, no_links, texts, 85).collect()
    sets = {i: _shingles(t) for i, t in rows}
    assert found and all(100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) for a, b in found)
    least = union_find([a for a, _ in found], [b for _, b in found])
    assert {i: least.get(i, i) for i in sets} == _components(rows)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(1000, 1000 + i) for i in range(1, 50)] + [(5, None)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {1000 + i: 1000 for i in range(1, 50)}


def test_toxicity_finds_spans_and_held_out_documents(spark):
    # "zork" and "blarg" stand for insults.
    rows = [(i, _text(i, 40) + (f" you {random.Random(i).choice(WORDS)} {'zork' if i % 6 else 'blarg'}! " + _text(-i, 3) if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    field = toxicity.fit_toxicity(labelled)
    new = _docs(spark, [(1, "Tamo é Zork, rilu"), (2, _text(999, 500))] + [(9, t) for _, t in ODD])
    found = toxicity.score_toxicity(new, field).collect()
    assert (found[0].predicted, found[1].predicted) == (1, 0)
    assert "Tamo é Zork, rilu".encode()[found[0].spans[0].start:found[0].spans[0].end] == b"Zork"
    assert len(found) == 2 + len(ODD) and all(0 <= r.score <= 1 and r.id == 7 for r in found)
    untrained = toxicity.fit_toxicity(labelled.limit(0))
    assert {r.predicted for r in toxicity.score_toxicity(new, untrained).collect()} == {0}


def test_tokens_match_a_character_loop():
    unspaced = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x9FFF), (0x20000, 0x2FFFF)]

    def kind(c):
        return "dense" if any(a <= ord(c) <= b for a, b in unspaced) else "word" if c.isascii() and c.isalnum() or not c.isascii() else "gap"

    def tokens(text):
        at = 0
        while at < len(text):
            end = at + 1
            if kind(text[at]) == "dense":
                yield text[at:at + 2] if kind(text[at + 1:at + 2] or " ") == "dense" else text[at]
            elif kind(text[at]) == "word":
                while kind(text[end:end + 1] or " ") == "word":
                    end += 1
                yield text[at:end]
            at = end

    draw = random.Random(4)
    texts = ["", None, "中", "a中", "中a", "é", "привет мир"] + ["".join(draw.choices("ab Zé я,中文ไท\U00020001\U0001f600", k=draw.randrange(30))) for _ in range(300)]
    found = toxicity._tokens(pa.array(texts, pa.string()))
    words = [found.data[a:b].tobytes().decode() for a, b in zip(found.starts, found.ends)]
    assert [words[a:b] for a, b in zip(found.bounds[:-1], found.bounds[1:])] == [list(tokens(t or "")) for t in texts]
    stems = {}
    for word, stem in zip(words, found.hashes):
        key = "".join(c.lower() if c.isascii() else c for c in word[:6])
        assert stems.setdefault(key, stem) == stem
    assert len(set(stems.values())) == len(stems)


def test_marginals_match_all_labellings():
    emit, move = np.array([-1.5, 2.0, 0.4]), np.array([[0.3, -1.1], [-0.4, 0.9]])
    lexicon = toxicity._tokens(pa.array(["zork blarg"])).hashes  # stand for insults
    numbers = dict(zip(lexicon.tolist(), (1, 2)))
    order = np.argsort(lexicon)
    field = toxicity.ToxicityField(lexicon[order], emit[[0, *(order + 1)]], move, np.zeros(3))
    texts = ["zork", "so zork", "zork you zork blarg", "a b c blarg d e zork f", "nothing here"]
    owner, begin, _, chance, _ = field.tag(pa.array(texts))
    expected = []
    for text in texts:
        words = [numbers.get(h, 0) for h in toxicity._tokens(pa.array([text])).hashes.tolist()]
        total, toxic = 0.0, np.zeros(len(words))
        for labels in itertools.product((0, 1), repeat=len(words) + 1):  # the first stands before the text
            weight = 1e-9 if labels[0] else 1.0
            for before, label, word in zip(labels, labels[1:], words):
                weight *= math.exp(move[before, label] + label * emit[word])
            total, toxic = total + weight, toxic + weight * np.array(labels[1:])
        expected += [x / total for x, word in zip(toxic, words) if word]
    assert chance == pytest.approx(expected) and len(expected) == 7


def test_toxicity_in_other_scripts(spark):
    # "坏蛋" and "дурачина" stand for insults; the other words only fill the texts and share their beginnings.
    han, cyrillic = "今天我们去公园散步然后回家吃饭看书", ["дом", "дура́к", "дурно", "поле", "река", "город", "ветер"]
    rows = []
    for i in range(400):
        draw = random.Random(i)
        clean = "".join(draw.choices(han, k=30)) if i % 2 else " ".join(draw.choices(cyrillic, k=20))
        insult = ("坏蛋" if i % 2 else " дурачина ") if i % 8 < 2 else ""
        rows.append((i, clean + insult + (clean[::-1] if i % 2 else " ".join(draw.choices(cyrillic, k=5))), int(i % 8 < 2)))
    field = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))
    new = ["我们今天坏蛋去公园", "我们今天去公园", "река дурачина поле", "река дурно поле"]
    found = toxicity.score_toxicity(_docs(spark, list(enumerate(new))), field).collect()
    assert [r.predicted for r in found] == [1, 0, 1, 0]


def test_languages_of_held_out_texts(spark):
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["strå", "ven", "gel", "und"], "cc": ["que", "ción", "llo", "ez"]}

    def text(lang, seed):
        draw = random.Random(f"{lang}{seed}")
        return " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(30))

    rows = [(i, text(lang, i), lang) for i in range(40) for lang in syllables] + [(900, None, "aa"), (901, "ka", None)]
    filters = language_id.fit_language_filters(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    new = [(i, text(lang, 100 + i)) for i, lang in enumerate(syllables)]
    assert [r.lang_pred for r in language_id.identify_languages(_docs(spark, new), filters).orderBy("doc_id").collect()] == list(syllables)
    odd = language_id.identify_languages(_docs(spark, ODD + [(7, "12 34")]), filters).collect()
    assert Counter(r.lang_pred for r in odd)["und"] == 4 and all(0 <= r.score <= 1 for r in odd)


def test_language_model_is_a_distribution_and_base_scores_are_exact(spark):
    texts = [_text(i, 30) for i in range(40)] + [None, "", "Tamo1 tamo1 new"]
    docs = _docs(spark, list(enumerate(texts)))
    training = docs.where("doc_id < 41")
    trie = partial_matching.fit_trie(training).indexed()
    for context in ("tamo", "zzzz", "a1 r"):
        code = 0
        for c in context.encode():
            code = code << partial_matching.SYMBOL_BITS | c + 1
        histories = np.array([code << partial_matching.SYMBOL_BITS | s for s in range(partial_matching.SYMBOLS)], np.uint64)
        assert (10 ** trie.score(histories)).sum() == pytest.approx(1)
    counts = Counter(w for t in texts[:41] for w in [*(t or "").lower().split(), None])
    total = sum(counts.values())
    for row in partial_matching.score_texts(docs, training).collect():
        tokens = [*(texts[row.doc_id] or "").lower().split(), None]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(t in counts for t in tokens), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens))
    assert partial_matching.score_texts(_docs(spark, ODD), training).count() == len(ODD)
    assert all(r.score < 0 for r in partial_matching.score_texts(docs, training.limit(0)).collect())


def test_contexts_seen_once_count_in_a_large_corpus(spark):
    common, rare = "ab " * 1_600_000, "quick zephyr jumbo"
    training = _docs(spark, [(1, common), (2, rare)])
    found = partial_matching.score_texts(_docs(spark, [(2, rare)]), training).first()
    # Both texts begin differently; behind that, every context of the rare text has one successor.
    assert found.score == pytest.approx(math.log10(1 / 4) + len(rare) * math.log10(1 / 2))


@pytest.mark.parametrize("held", [0, 50, 1 << 20])
def test_scores_are_those_of_the_whole_trie(spark, monkeypatch, held):
    monkeypatch.setattr(partial_matching, "HELD_RUNS", held)
    texts = [_text(i, 30) for i in range(30)] + [None, "", "Tamo1 new é"]
    docs = _docs(spark, list(enumerate(texts)))
    training = docs.where("doc_id < 20")
    trie = partial_matching.fit_trie(training).indexed()
    for row in partial_matching.score_texts(docs, training).collect():
        histories, _ = partial_matching._histories(pa.array([texts[row.doc_id]], pa.string()))
        assert row.score == pytest.approx(trie.score(histories).sum())
    keys = spark.createDataFrame([(int(k),) for k in np.unique(histories)], "key bigint")
    small = partial_matching.score_runs(keys, partial_matching.count_runs(training), limit=10).collect()
    assert [r.cost for r in small] == pytest.approx(trie.score(np.array([r.key for r in small], np.uint64)))
    assert len(small) == keys.count()


def test_questions_are_found_with_other_numbers_and_names(spark):
    question = "If the worker Anna buys 12 apples for 3 dollars and the seller keeps 12 more, how much does Anna pay in total?"
    changed = question.replace("Anna", "Boris").replace("12", "40").replace("3", "7")
    torn = question.replace("Anna buys 12", "Boris buys 5").replace("keeps 12", "keeps 9").replace("does Anna", "does Clara")
    benchmark = spark.createDataFrame([(1, question), (2, "too short"), (3, None), (None, "x"), (4, "what is the oldest known river")], "item_id bigint, text string")
    docs = _docs(spark, [(1, "Intro. " + question.upper()), (2, _text(3) + ". " + changed), (3, _text(4)), (4, "so WHAT is the, oldest known river?"), (5, torn)])
    found = {r.doc_id: r for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert sorted(found) == [1, 2, 4] and [found[i].changed for i in (2, 4)] == [True, False]
    odd = decontamination.contaminated_documents(_docs(spark, ODD), benchmark).collect()
    assert len(odd) == len(ODD) and not any(r.contaminated for r in odd)
    assert decontamination.benchmark_matches(docs, benchmark.limit(0)).count() == 0


def test_a_question_is_found_beside_variants_of_itself(spark):
    question = "If the worker Anna buys 12 apples for 3 dollars and the seller keeps 15 more, how much does Anna pay in total?"
    variants = [question.replace("Anna", name).replace("12", a).replace("3 dollars", f"{b} euros").replace("15", c)
                for name, a, b, c in (("Boris", "40", "7", "8"), ("Clara", "5", "9", "2"))]
    benchmark = spark.createDataFrame([(1, question)], "item_id bigint, text string")
    docs = _docs(spark, [(1, f"{variants[0]} {question} {variants[1]}"), (2, " ".join(variants))])
    assert {r.doc_id: r.changed for r in decontamination.benchmark_matches(docs, benchmark).collect()} == {1: False, 2: True}


def test_questions_of_numbers_are_found_as_exact_copies(spark):
    series, short = "12 15 18 21 24 27 30 33 36 39 42", "7 km 12 m 9 cm"
    benchmark = spark.createDataFrame([(1, series), (2, short)], "item_id bigint, text string")
    docs = _docs(spark, [(1, f"{_text(1)} {series} {_text(2)}"), (2, f"so {short} then"), (3, "11 14 17 20 23 26 29 32 35 38 41"), (4, "8 km 13 m 5 cm")])
    assert {(r.doc_id, r.item_id, r.changed) for r in decontamination.benchmark_matches(docs, benchmark).collect()} == {(1, 1, False), (2, 2, False)}


def _key(seed: int) -> str:
    """A made-up key."""
    return "".join(random.Random(seed).choices("0123456789abcdef", k=40))


def test_secrets_are_masked_and_other_long_values_stay(spark):
    rows = [(i, f'{_text(i, 20)} token = "{_key(i)}" {_text(-i, 5)}' if i % 2 else f"{_text(i, 20)} order 1234567890{i:08d} shipped, see docs/page{i:012d}/index") for i in range(200)]
    forest = secrets.fit_secret_forest(secrets.seed_findings(_docs(spark, rows)))
    new = _docs(spark, [(1, f'é secret: "{_key(777)}" end'), (2, "order 123456789012345678 shipped")] + ODD)
    found = secrets.mask_secrets(new, forest).collect()
    assert found[0].text == f'é secret: "{secrets.MASK}" end' and found[0].secrets[0].start == 11
    assert [r.text for r in found[1:]] == ["order 123456789012345678 shipped"] + [t for _, t in ODD]
    nothing = secrets.fit_secret_forest(secrets.seed_findings(new.limit(0)))
    assert sum(len(r.secrets) for r in secrets.mask_secrets(new, nothing).collect()) == 0


def test_a_long_text_with_many_secrets(spark):
    rows = [(i, f'token = "{_key(i)}" for order 1234567890{i:08d}') for i in range(100)]
    forest = secrets.fit_secret_forest(secrets.seed_findings(_docs(spark, rows)))
    parts = [(f'{_text(i, 8)} token = "', _key(i + 1000), '" ') for i in range(20_000)]
    found = secrets.mask_secrets(_docs(spark, [(1, "".join(map("".join, parts)))]), forest).first()
    assert found.text == "".join(before + secrets.MASK + after for before, _, after in parts) and len(found.secrets) == len(parts)


def test_unquoted_credentials_are_learned_and_masked(spark):
    def key(seed, characters="abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ"):
        """A made-up key."""
        return "".join(random.Random(seed).choices(characters, k=24))

    mixed = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ0123456789"
    forms = ["API_KEY={}", "Authorization: Bearer {}", "see docs/introduction/page{:05d}/overview", "an internationalisation number 12345678901{:05d}"]
    rows = [(i, f"{_text(i, 9)} {forms[i % 4].format(key(i, mixed) if i % 4 < 2 else i)} {_text(-i, 5)}") for i in range(400)]
    forest = secrets.fit_secret_forest(secrets.seed_findings(_docs(spark, rows)))
    new = [f"run API_KEY={key(901, mixed)} now", f"Authorization: Bearer {key(902, mixed)}", f"API_KEY={key(903)}", "the internationalisation of docs/introduction/overview"]
    found = secrets.mask_secrets(_docs(spark, list(enumerate(new))), forest).collect()
    assert [r.text for r in found] == [f"run API_KEY={secrets.MASK} now", f"Authorization: Bearer {secrets.MASK}", f"API_KEY={secrets.MASK}", new[3]]


def test_bucket_bounds_pad_least():
    from itertools import combinations

    tops, counts = np.array([2.0, 3, 5, 9, 14, 30]), np.array([5, 1, 7, 2, 3, 1])

    def room(bounds):
        return sum(n * min(b for b in bounds if b >= t) for t, n in zip(tops, counts))

    best = min(room([*c, 30]) for c in combinations(tops[:-1], 2))
    assert room(packing.bucket_bounds(tops, counts, 3)) == best
    assert packing.bucket_bounds(tops, counts, 9).tolist() == tops.tolist()


def test_batches_are_full_and_hold_every_text_once(spark):
    lengths = [(i, 1 + i * i % 300) for i in range(500)] + [(500, 0), (501, 5000), (501, 5000), (None, 4)]
    rows = packing.pack(spark.createDataFrame(lengths, "doc_id bigint, n_tokens bigint"), buckets=4, batch_tokens=1000).collect()
    assert len(rows) == len(lengths) and sum(r.batch_id is None for r in rows) == 1
    rows = [r for r in rows if r.n_tokens]
    assert all(r.n_tokens <= r.bucket_tokens for r in rows) and len({(r.batch_id, r.place) for r in rows}) == len(rows)
    sizes, bucket = Counter(r.batch_id for r in rows), {r.batch_id: r.bucket_tokens for r in rows}
    for b in set(bucket.values()):
        batches = sorted(i for i in bucket if bucket[i] == b)
        assert all(sizes[i] == max(1, 1000 // b) for i in batches[:-1])
    assert packing.pack(spark.createDataFrame([], "doc_id bigint, n_tokens bigint")).count() == 0


def test_long_white_space_counts_like_the_encoder(spark):
    """Pieces that the encoder's pattern can still handle whole give the same count; longer ones are counted at all."""
    import tiktoken

    with open(packing.default_vocabulary(), "rb") as file:
        ranks = {packing.base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.read().splitlines())}
    encoding = tiktoken.Encoding("test", pat_str=packing.PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(8)
    for after in ("", "a", ".", "7", "\x1cb", "é"):
        for space in (" " * 5000, "\n" * 4000 + " ", " \t" * 3000, "".join(draw.choices(" \n\t\r　\xa0", k=9000)), " " * 3000 + "b" + "\n" * 3000):
            text = f"one two{space}{after}"
            assert packing.count_tokens(encoding, text) == len(encoding.encode_ordinary(text))
    counted = {r.doc_id: r.n_tokens for r in packing.token_counts(_docs(spark, [(1, " " * 10_000_000), (2, " " * 10_000_000 + "a"), (3, None)]), packing.default_vocabulary()).collect()}
    assert counted == {1: 10_000_000, 2: 10_000_000, 3: 0}


def test_signs_are_no_letters(spark):
    docs = [(i, text, ["xx", "yy"][i % 2]) for i, text in enumerate(["tamo rilu veska", "éo ñandú für"] * 30)]
    filters = language_id.fit_language_filters(spark.createDataFrame(docs, "doc_id bigint, text string, lang string"))
    found = language_id.identify_languages(_docs(spark, [(1, "12 € – 34"), (2, "…“”👍"), (3, "é"), (4, "中")]), filters).collect()
    assert [(r.lang_pred == "und", r.score == 0) for r in sorted(found, key=lambda r: r.doc_id)][:2] == [(True, True)] * 2
    assert all(r.lang_pred != "und" for r in found if r.doc_id > 2)
