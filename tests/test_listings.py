"""Record extraction from stored pages, on small pages built here (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from ledgerlake.functions.html import extract_records, parse_html, select
from ledgerlake.plans import listings

# Invented board page: a complete post, a post without push span, a deleted post
# without link and left unclosed, a post whose markup sits inside a script string,
# an entity in a title and a date with a leading blank.
PAGE = """<html><head><script>var tpl = '<div class="r-ent"><div class="title"><a href="#">x</a></div></div>';</script></head>
<body><div class="r-list-container">
<div class="r-ent"><div class="nrec"><span class="hl">12</span></div>
  <div class="title"><a href="/p/1.html">Tea &amp; cups </a></div>
  <div class="meta"><div class="author">alice</div><div class="date"> 5/27</div></div></div>
<div class="r-ent"><div class="nrec"></div>
  <div class="title"><a href="/p/2.html">No push</a></div>
  <div class="meta"><div class="author">bob</div><div class="date">6/01</div></div></div>
<div class="r-ent"><div class="nrec"><span>3</span></div>
  <div class="title">(deleted)</div>
  <div class="meta"><div class="author">carol</div><div class="date">6/02</div></div>
<div class="r-ent"><div class="nrec"><span>爆</span></div>
  <div class="title"><a href="/p/4.html">After unclosed</a></div>
  <div class="meta"><div class="author">dave</div><div class="date">6/03</div></div></div>
</div></body></html>"""


def test_blocks_fields_and_recovery():
    rows = extract_records(PAGE, listings.POST_RECORD, listings.POST_FIELDS, flat_records=True)
    assert [r["position"] for r in rows] == [1, 2, 3, 4]
    first, no_push, deleted, after = rows
    assert first == {"position": 1, "title": "Tea & cups ", "author": "alice", "date": " 5/27",
                     "push": "12", "url": "/p/1.html"}
    assert no_push["push"] is None and no_push["title"] == "No push"
    assert deleted["title"] is None and deleted["url"] is None and deleted["author"] == "carol"
    # the unclosed block ends where the next one begins, so fields do not leak between records
    assert after["title"] == "After unclosed" and after["author"] == "dave" and after["push"] == "爆"


def test_script_text_is_not_markup():
    root = parse_html(PAGE)
    assert len(select(root, "div.r-ent")) == 4


def test_nav_links_tolerate_unclosed_items():
    page = ('<nav><ul><li><a href="/a">A &amp; B</a><li><a href="/b">B</a></ul></nav>'
            '<ul><li><a href="/c">not in nav</a></li></ul>'
            '<nav><li><a>no href</a></li><li><a href="/d"><b>bold</b></a></li></nav>')
    rows = extract_records(page, listings.NAV_RECORD, listings.NAV_FIELDS)
    assert [(r["text"], r["href"]) for r in rows] == [("A & B", "/a"), ("B", "/b"), ("no href", None),
                                                      (None, "/d")]


def _pages(spark):
    t1 = dt.datetime(2020, 8, 1, 10, 0)
    t2 = dt.datetime(2020, 8, 2, 10, 0)
    refetched = PAGE.replace(">12<", ">15<")
    rows = [("https://board.example/index3.html", t1, PAGE),
            ("https://board.example/index3.html", t2, refetched),
            ("https://board.example/index1.html", t1, "<html></html>")]
    return spark.createDataFrame(rows, "url string, fetched_at timestamp_ntz, html string")


def test_listings_incomplete_and_latest(spark):
    pages = _pages(spark)
    got = listings.forum_listings(pages).collect()
    # two complete posts per copy of the refetched page
    assert len(got) == 4
    missing = {(r.fetched_at.day, r.position): r.missing for r in listings.incomplete_records(pages).collect()}
    assert missing == {(1, 2): ["push"], (1, 3): ["title", "url"], (2, 2): ["push"], (2, 3): ["title", "url"]}
    latest = {r.url: r.push for r in listings.latest_listings(pages).collect()}
    assert latest == {"/p/1.html": "15", "/p/4.html": "爆"}


def test_index_pages_count_down_to_one(spark):
    pages = _pages(spark)
    got = listings.index_pages(pages, "https://board.example/index{}.html", n=5000).collect()
    assert sorted((r.page_no, r.fetched_at.day) for r in got) == [(1, 1), (3, 1), (3, 2)]
    got = listings.index_pages(pages, "https://board.example/index{}.html", n=1).collect()
    assert sorted(r.page_no for r in got) == [3, 3]


def test_deeply_nested_unclosed_tags():
    # an invented page with 5000 unclosed divs around one post block
    page = "<div>" * 5000 + ('<div class="r-ent"><div class="title"><a href="/p">T</a></div>'
                             '<div class="author">a</div><div class="date">d</div><span>1</span></div>')
    rows = extract_records(page, listings.POST_RECORD, listings.POST_FIELDS, flat_records=True)
    assert [(r["title"], r["push"]) for r in rows] == [("T", "1")]


def test_nav_links_match_a_brute_force_scan(spark, sf_small):
    """Every stored page scanned with plain regular expressions gives the same link records."""
    import html as htmllib
    import re
    from collections import Counter

    from ledgerlake.sources.tables import read_table

    pages = read_table(spark, sf_small, "pages")
    expected = Counter()
    for row in pages.collect():
        body = re.sub(r"<script\b.*?</script>", "", row.html, flags=re.S)
        for nav in re.findall(r"<nav\b.*?</nav>", body, flags=re.S):
            for href, text in re.findall(r'<li[^>]*>\s*<a\s+href="([^"]*)"[^>]*>([^<]+)</a>', nav):
                expected[(row.page_id, htmllib.unescape(text), htmllib.unescape(href))] += 1
    got = Counter((r.page_id, r.text, r.href) for r in listings.nav_links(pages).collect())
    assert got == expected and sum(got.values()) > 0


def _brute_force_posts(page: str) -> list[dict]:
    """Post blocks found by splitting the page at each block start (scripts removed first)."""
    import html as htmllib
    import re

    body = re.sub(r"<script\b.*?</script>", "", page, flags=re.S)
    starts = [m.start() for m in re.finditer(r'<div class="r-ent">', body)]
    posts = []
    for i, start in enumerate(starts):
        block = body[start:starts[i + 1] if i + 1 < len(starts) else len(body)]

        def first(pattern, group=1):
            m = re.search(pattern, block, flags=re.S)
            return htmllib.unescape(m.group(group)) if m else None

        title_a = re.search(r'<div class="title">(?:(?!</div>).)*?<a href="([^"]*)">([^<]*)</a>', block, flags=re.S)
        posts.append({
            "title": htmllib.unescape(title_a.group(2)) if title_a and title_a.group(2) else None,
            "url": htmllib.unescape(title_a.group(1)) if title_a else None,
            "author": first(r'<div class="author">([^<]+)<'),
            "date": first(r'<div class="date">([^<]+)<'),
            "push": first(r"<span[^>]*>([^<]+)</span>"),
        })
    return posts


def test_forum_listings_match_a_brute_force_scan(spark, sf_small):
    from collections import Counter

    from ledgerlake.sources.tables import read_table

    pages = read_table(spark, sf_small, "forum_pages")
    expected = Counter()
    for row in pages.collect():
        for post in _brute_force_posts(row.html):
            if all(post[c] is not None for c in listings.LISTING_COLUMNS):
                expected[tuple(post[c] for c in listings.LISTING_COLUMNS)] += 1
    got = Counter(tuple(r) for r in listings.forum_listings(pages).collect())
    assert got == expected and sum(got.values()) > 0


def test_incomplete_and_latest_match_a_brute_force_scan(spark, sf_small):
    from ledgerlake.sources.tables import read_table

    pages = read_table(spark, sf_small, "forum_pages")
    missing, latest = {}, {}
    for row in pages.collect():
        for pos, post in enumerate(_brute_force_posts(row.html), start=1):
            absent = [c for c in listings.LISTING_COLUMNS if post[c] is None]
            if absent:
                missing[(row.url, row.fetched_at, pos)] = absent
                continue
            key = (row.fetched_at, post["push"])
            if post["url"] not in latest or key > latest[post["url"]][0]:
                latest[post["url"]] = (key, (post["title"], post["author"], post["date"], post["push"],
                                             row.fetched_at))
    got_missing = {(r.page_url, r.fetched_at, r.position): r.missing
                   for r in listings.incomplete_records(pages).collect()}
    assert got_missing == missing and missing
    got_latest = {r.url: (r.title, r.author, r.date, r.push, r.fetched_at)
                  for r in listings.latest_listings(pages).collect()}
    assert got_latest == {url: v for url, (_, v) in latest.items()}


def test_post_history_by_hand(spark):
    """Copies of one page: unchanged, changed push count, post removed, post back, nothing listed."""
    def page(*posts):
        return "".join(f'<div class="r-ent"><span>{push}</span><div class="title"><a href="{url}">{title}</a></div>'
                       '<div class="author">eve</div><div class="date">1/1</div></div>' for url, title, push in posts)

    day = [dt.datetime(2020, 8, d) for d in range(1, 9)]
    a, b = ("/a", "Tea", "3"), ("/b", "Cups", "1")
    copies = [page(a, b), page(a, b), page(("/a", "Tea", "5"), ("/a", "Tea", "4"), b), page(b), page(), page(a), page(a)]
    rows = [("p1", day[i], html) for i, html in enumerate(copies)] + [("p1", day[0], copies[0]), ("p2", day[7], page(a))]
    got = [(r.page_url, r.url, r.push, r.valid_from.day, r.valid_to and r.valid_to.day)
           for r in listings.post_history(spark.createDataFrame(rows, "url string, fetched_at timestamp_ntz, html string")).collect()]
    assert sorted(got, key=str) == sorted([("p1", "/a", "3", 1, 3), ("p1", "/a", "5", 3, 4), ("p1", "/a", "3", 6, None),
                                           ("p1", "/b", "1", 1, 5), ("p2", "/a", "3", 8, None)], key=str)


def test_records_of_more_pages_than_are_held_at_once(spark):
    from ledgerlake.functions import html

    count = 2 * html.PAGES_AT_ONCE + 1
    pages = spark.range(0, count, 1, 1).selectExpr("id", "concat('<p>', id, '</p>') AS html")
    found = pages.select("id", html.records_column("html", "p", {"text": ("b", None)}).alias("r")).selectExpr("id", "size(r) AS n").collect()
    assert [tuple(r) for r in found] == [(i, 1) for i in range(count)]


def test_more_pages_are_parsed_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(listings, "TASK_PAGES", 2)
    post = '<div class="r-ent"><div class="title"><a href="/a">Tea</a></div></div>'
    pages = spark.range(0, 40, 1, 1).selectExpr("concat('p', id) AS url", "timestamp_ntz'2020-08-01' AS fetched_at", f"'{post}' AS html")
    blocks = listings.post_blocks(pages)
    assert blocks.rdd.getNumPartitions() == 20
    assert sorted(r.page_url for r in blocks.collect()) == sorted(f"p{i}" for i in range(40))
