"""Reference SQL for the page selection of the forum board, written for DuckDB."""

FORUM_INDEX_PAGES_SQL = r"""
WITH n AS (
  SELECT CAST(regexp_extract(url, '^https://bbs\.example\.net/bbs/GroupBuy/index([0-9]+)\.html$', 1) AS BIGINT)
           AS page_no, url, fetched_at
  FROM forum_pages
  WHERE regexp_full_match(url, '^https://bbs\.example\.net/bbs/GroupBuy/index([0-9]+)\.html$')
), m AS (SELECT max(page_no) AS newest FROM n)
SELECT page_no, url, fetched_at FROM n, m
WHERE page_no BETWEEN greatest(1, newest - 5000 + 1) AND newest
"""
