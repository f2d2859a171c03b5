"""Web pages, archives, vectors and the corpus pipeline."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from comparisons import data_root
from ledgerlake.llm import neighbours, packing, page_text, warc
from ledgerlake.session import new_output_dir

PAGES = "page_id bigint, url string, html string, text int"


def test_page_text_without_furniture_and_templates(spark):
    box = "<div><p>Join our club</p><p>It is free</p></div>"
    rows = [(i, f"http://a.example/{i}", f"<title>t{i}</title><body><ul class='menu'><li>Home</ul>{box}<h1>Head {i}</h1><p>Body\n of &amp; {i}<p>Quoted line</p></body>", 0) for i in range(8)]
    rows += [(20, "http://b.example/", "<nav>x</nav><article><header><h1>T</h1></header>one<br>two<div class='comments'>no</div><p>three</article><p>out", 0),
             (21, None, None, 0), (22, "bad", "", 0), (23, "http://a.example/x", "<![if x]>a<b>b</b> c", 0), (23, "http://a.example/x", "<script>1</script>", 0)]
    found = page_text.extract_page_text(spark.createDataFrame(rows, PAGES)).collect()
    texts = {r.page_id: r.text for r in found if r.page_id != 23}
    assert texts[3] == "Head 3\n\nBody of & 3"  # the quoted line is on every page, outside any article
    assert (texts[20], texts[21], texts[22]) == ("T\n\none two\n\nthree", "", "")
    assert sorted(r.text for r in found if r.page_id == 23) == ["", "ab c"] and all(r.n_chars == len(r.text) for r in found)
    assert page_text.extract_page_text(spark.createDataFrame([], PAGES)).count() == 0


@pytest.mark.parametrize("html, text", [
    ("<main class='has-sidebar'><p>a<p>b</main><div>x</div>", "a\n\nb"),
    ("<div class='layout-with-sidebar'><article><p>a</article></div>", "a"),
    ("<article class='post ad-free'><p>a<table class='related-work'><tr><td>b</table></article>", "a\n\nb"),
    ("<form id='page-form'><div class='widget'><article class='sponsored'><p>a</article></div></form>", "a"),
    ("<nav><h1>Site</h1></nav><h1>Head <i>line</i></h1><p>x<article><h2>b</h2>c</article><h1>later</h1>", "Head line\n\nb\n\nc"),
    ("<h1>Site</h1><article><h1>Own</h1><p>c</article>", "Own\n\nc"),
    ("<div class='site-header'>x</div><div id='sidebarLeft'>x</div><div class='post-body'>A longer text</div><div class='comment-list'>" + "x " * 50 + "</div>", "A longer text"),
    ("<div class='widget'><p>All of the text of this page</div><div class='ad-300'>x</div>", "All of the text of this page"),
    ("<article><p>a<script>" + "var x;" * 99 + "</script><aside>x</aside></article>", "a")])
def test_page_furniture_never_takes_the_article_along(spark, html, text):
    found = page_text.extract_page_text(spark.createDataFrame([(1, "http://a.example/", html, 0)], PAGES)).first()
    assert (found.text, found.n_chars) == (text, len(text))


def test_templates_equal_counting_subtrees_and_may_go_in_turns(spark, monkeypatch):
    """Boxes of two paragraphs on a varying number of pages; only those on five or more pages of a host go."""
    draw = random.Random(6)
    pages, uses = [], Counter()
    for i in range(120):
        host, boxes = draw.randrange(4), sorted({int(draw.triangular(0, 40, 0)) for _ in range(4)})
        uses.update((host, b) for b in boxes)
        pages.append((i, host, boxes))
    rows = [(i, f"http://h{host}.example/{i}", f"<h1>Head {i}</h1>" + "".join(f"<div><p>box {b}</p><p>more of {b}</p></div>" for b in boxes), 0) for i, host, boxes in pages]
    want = {i: "\n\n".join([f"Head {i}"] + [f"box {b}\n\nmore of {b}" for b in boxes if uses[host, b] < 5]) for i, host, boxes in pages}
    assert any(n >= 5 for n in uses.values()) and any(n == 4 for n in uses.values())
    for most in (page_text.BROADCAST_SUBTREES, 3):
        monkeypatch.setattr(page_text, "BROADCAST_SUBTREES", most)
        assert {r.page_id: r.text for r in page_text.extract_page_text(spark.createDataFrame(rows, PAGES)).collect()} == want


def test_many_open_elements_take_time_in_proportion():
    times = []
    for size in (5_000, 40_000):
        start = time.process_time()
        page_text.page_blocks("<div><b>x" * size)
        times.append(time.process_time() - start)
    assert times[1] < 30 * times[0]


def test_templates_are_found_beside_copies_and_on_large_hosts(spark):
    box = "<div><p>Join our club</p><p>It is free</p></div>"
    rows = [(i, f"http://copies.example/{i}", f"<body>{box}<h1>Head {min(i, 6)}</h1><p>Body {min(i, 6)}</p>", 0) for i in range(60)]
    rows += [(100 + i, f"http://bare.example/{i}", f"<body>{box}<p>A longer text without any headline {i}</p>", 0) for i in range(8)]
    rows += [(200 + i, f"http://large.example/{i}", f"<body>{box if i < 8 else ''}<h1>Head {i}</h1><p>Body {i}</p>", 0) for i in range(100)]
    texts = {r.page_id: r.text for r in page_text.extract_page_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert len(texts) == len(rows) and not any("club" in t for t in texts.values())
    assert (texts[50], texts[103], texts[203]) == ("Head 6\n\nBody 6", "A longer text without any headline 3", "Head 3\n\nBody 3")


@pytest.mark.parametrize("most_broadcast", [warc.BROADCAST_PAYLOADS, 0])
def test_archives_return_what_was_written(spark, tmp_path, monkeypatch, most_broadcast):
    monkeypatch.setattr(warc, "BROADCAST_PAYLOADS", most_broadcast)
    long = "é" + "x" * 200
    rows = [(3, "http://a", long, 0), (1, None, long, 0), (2, "u v\nw", "WARC/1.1\r\n\r\n" * 20, 0), (None, "n", long, 0), (5, "s", None, 0), (6, "s", "", 0)]
    path = new_output_dir(spark, "warc-test")
    warc.write_warc(spark.createDataFrame(rows, PAGES), path)
    found = {r.record_id: r for r in warc.read_warc(spark, path).collect()}
    assert len(found) == len(rows)
    assert (found["<urn:page:3>"].record_type, found["<urn:page:3>"].refers_to, found["<urn:page:3>"].payload) == ("revisit", "<urn:page:1>", None)
    for i, _, html, _ in rows[1:]:
        record, payload = found[f"<urn:page:{'' if i is None else i}>"], (html or "").encode()
        assert (bytes(record.payload), record.payload_bytes) == (payload, len(payload))
        assert record.payload_digest == "sha256:" + hashlib.sha256(payload).hexdigest()
    assert [r.record_id for r in warc.read_warc(spark, path, "record_type", "record_id").where("record_type = 'revisit'").collect()] == ["<urn:page:3>"]
    zipped = tmp_path / "one.warc.gz"
    zipped.write_bytes(b"".join(gzip.compress(f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <{i}>\r\nContent-Length: 2\r\n\r\nab\r\n\r\n".encode()) for i in range(3)))
    assert [bytes(r.payload) for r in warc.read_warc(spark, str(zipped)).collect()] == [b"ab"] * 3


def test_neighbours_reach_the_recall_of_brute_force(spark):
    draw = np.random.default_rng(3)
    points = draw.normal(size=(1500, 12)) * draw.uniform(0.5, 2, size=(1500, 1))
    points[100:200] = points[0]  # one common vector
    rows = [(i, p.tolist(), "a") for i, p in enumerate(points)] + [
        (2000, None, "a"), (2020, [0.0] * 12, "a"), (2040, [float("nan")] * 12, "a"), (2060, [None] * 12, "a"), (2080, [1.0], "a"), (None, [1.0] * 12, "a")]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, score string")
    found = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).collect()
    assert len(found) == 75 * 20
    hits = 0
    for query in range(0, 1500, 20):
        scores = points @ points[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:20].tolist()
        mine = [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)]
        assert mine == sorted(mine, key=lambda i: (-round(scores[i], 9), i))
        hits += len(set(best) & set(mine))
    assert hits >= 0.9 * len(found)
    few = neighbours.nearest_neighbours(vectors.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2]
    assert neighbours.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


def _recall(found, ids, points, queries):
    """Every query has all 20 neighbours; returns the share of the true ones."""
    hits = 0
    for query in queries:
        scores = points @ points[query]
        scores[query] = -np.inf
        mine = {r.vec_id for r in found if r.query_id == ids[query]}
        assert len(mine) == 20
        hits += len(mine & {ids[i] for i in np.lexsort((ids, -scores))[:20]})
    return hits / 20 / len(queries)


def test_neighbours_are_complete_in_uneven_groups(spark):
    draw = np.random.default_rng(5)
    points = np.concatenate([draw.normal(size=(1990, 8)) * 0.05 + [3, *[0] * 7], draw.normal(size=(10, 8)) * 0.05 - [0, 3, *[0] * 6]])
    order = draw.permutation(len(points))
    points = points[order]
    queries = sorted({*range(0, 2000, 40), *(order >= 1990).nonzero()[0].tolist()})
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, F.col("vec_id").isin(queries)).collect()
    assert _recall(found, np.arange(2000), points, queries) >= 0.9


def test_one_huge_vector_changes_nothing_for_others(spark, monkeypatch):
    draw = np.random.default_rng(6)
    points = draw.normal(size=(600, 8))
    points[77] = 0
    points[77, 0] = 1e200
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, embedding array<double>")
    for most in (neighbours.BLOCK_ROWS, 50):  # the second: several blocks and turns
        monkeypatch.setattr(neighbours, "BLOCK_ROWS", most)
        found = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0).collect()
        assert _recall(found, np.arange(600), points, range(0, 600, 20)) >= 0.9
        assert {r.rank for r in found if r.vec_id == 77} == {1}


def test_pipeline_keeps_columns_and_packs_what_is_left(spark):
    folder = os.path.join(data_root(), "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({"secrets": F.lit(1), "score": F.lit("s"), "id": F.lit(2)})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).checkpoint()
        assert after.columns == docs.columns and 0 < after.count() <= docs.count()
        docs = after
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.count() == docs.count() and os.path.exists(packing.default_vocabulary())
