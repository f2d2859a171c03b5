"""Listings of a forum board, extracted from stored index pages, and link records of web pages.

- ``post_blocks``         every ``div.r-ent`` post block of every stored page copy,
                          with its fields (NULL when absent) and position.
- ``forum_listings``      blocks with all five fields; a page fetched twice
                          yields its records twice.
- ``incomplete_records``  blocks dropped for a missing field, and which fields.
- ``latest_listings``     one record per post, from its most recent page copy.
- ``post_history``        periods in which a post stayed the same on its page.
- ``index_pages``         stored pages numbered from the newest downwards.
- ``nav_links``           ``li`` records inside ``nav`` of any stored page.

Pages are parsed on the executors by an Arrow-batched column function; the
per-post and per-page steps after it are ordinary Spark aggregates.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions.html import records_column
from ledgerlake.session import computed_once, new_output_dir
from ledgerlake.sinks.csv import write_csv_encoded
from ledgerlake.sources.tables import Tables

# A post block and its fields: (selector inside the block, attribute or None for text).
POST_RECORD = "div.r-ent"
POST_FIELDS = {
    "title": ("div.title a", None),
    "author": ("div.author", None),
    "date": ("div.date", None),
    "push": ("span", None),
    "url": ("div.title a", "href"),
}
LISTING_COLUMNS = ["title", "author", "date", "push", "url"]
NAV_RECORD = "nav li"
NAV_FIELDS = {"text": ("a", None), "href": ("a", "href")}
# The stored board's index pages, numbered by k.
BOARD_INDEX_URL = "https://bbs.example.net/bbs/GroupBuy/index{}.html"
INDEX_PAGES = 5000
EXPORT_ENCODING = "Big5"
# Pages for each task that parses them.
TASK_PAGES = 2_000


def post_blocks(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """(page_url, fetched_at, position, title, author, date, push, url) per post block.

    Pages compress well, so one part of a file can hold very many.  They are dealt out first:
    all cores then parse, and a task's memory doesn't grow with the table.
    """
    parts = max(8, -(-pages.count() // TASK_PAGES))
    dealt = pages.select(url_col, "fetched_at", "html").repartition(parts, url_col, "fetched_at")
    blocks = dealt.select(F.col(url_col).alias("page_url"), "fetched_at",
                          F.explode(records_column("html", POST_RECORD, POST_FIELDS, flat_records=True))
                          .alias("r"))
    return blocks.select("page_url", "fetched_at", F.col("r.position").alias("position"),
                         *[F.col(f"r.{c}").alias(c) for c in LISTING_COLUMNS])


def complete(blocks: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in LISTING_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return blocks.filter(cond)


def forum_listings(pages: DataFrame) -> DataFrame:
    return complete(post_blocks(pages)).select(*LISTING_COLUMNS)


def incomplete_records(pages: DataFrame) -> DataFrame:
    blocks = post_blocks(pages)
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in LISTING_COLUMNS]),
                       lambda x: x.isNotNull())
    return (blocks.withColumn("missing", missing)
            .filter(F.size("missing") > 0)
            .select("page_url", "fetched_at", F.col("position").cast("int").alias("position"), "missing"))


def latest_listings(pages: DataFrame) -> DataFrame:
    """One record per post url: from its latest page copy, then the greatest push text.

    A single aggregate keyed on the post url (map-side combined), no window.
    """
    records = complete(post_blocks(pages))
    latest = records.groupBy("url").agg(F.max_by(
        F.struct("title", "author", "date", "push", "fetched_at"),
        F.struct("fetched_at", "push")).alias("r"))
    return latest.select("url", "r.title", "r.author", "r.date", "r.push", "r.fetched_at")


def post_history(pages: DataFrame) -> DataFrame:
    """Periods in which a page showed a post unchanged, from its stored copies.

    A period starts with the copy (``valid_from``) that first shows the post with this title,
    author, date and push count, and ends with the next copy of the page that doesn't
    (``valid_to``, null if there is none).  A post that is gone for a while gets a new period.
    If a copy lists a post several times, the record with the greatest push count stands.
    """
    shown = ["push", "title", "author", "date"]
    page = Window.partitionBy("page_url").orderBy("fetched_at")
    copies = (pages.select(F.col("url").alias("page_url"), "fetched_at").distinct()
              .withColumn("copy", F.row_number().over(page)).withColumn("next_copy", F.lead("fetched_at").over(page)))
    records = complete(post_blocks(pages)).groupBy("page_url", "fetched_at", "url").agg(F.max(F.struct(*shown)).alias("post"))
    post = Window.partitionBy("page_url", "url").orderBy("copy")
    goes_on = (F.lag("copy").over(post) == F.col("copy") - 1) & (F.lag("post").over(post) == F.col("post"))
    periods = (records.join(copies, ["page_url", "fetched_at"]).withColumn("starts", F.when(goes_on, 0).otherwise(1))
               .withColumn("period", F.sum("starts").over(post)))
    return (periods.groupBy("page_url", "url", "post", "period")
            .agg(F.min("fetched_at").alias("valid_from"), F.max_by("next_copy", "copy").alias("valid_to"))
            .select("page_url", "url", "post.title", "post.author", "post.date", "post.push", "valid_from", "valid_to"))


def index_pages(pages: DataFrame, url_template: str, n: int = INDEX_PAGES) -> DataFrame:
    """Stored pages k = newest, newest-1, ... down to max(1, newest-n+1) of a numbered board.

    ``newest`` is the greatest page number stored; one aggregate job finds it.
    """
    prefix, _, suffix = url_template.partition("{}")
    pattern = "^" + re.escape(prefix) + "([0-9]+)" + re.escape(suffix) + "$"
    numbered = pages.select(F.when(F.col("url").rlike(pattern),
                                   F.regexp_extract("url", pattern, 1).cast("bigint")).alias("page_no"),
                            "url", "fetched_at").filter(F.col("page_no").isNotNull())
    newest = numbered.agg(F.max("page_no")).first()[0]
    if newest is None:
        return numbered.limit(0)
    low = max(1, newest - n + 1)
    return numbered.filter(F.col("page_no").between(low, newest))


def nav_links(pages: DataFrame) -> DataFrame:
    links = pages.select("page_id", F.explode(records_column("html", NAV_RECORD, NAV_FIELDS)).alias("r"))
    return (links.select("page_id", F.col("r.text").alias("text"), F.col("r.href").alias("href"))
            .filter(F.col("text").isNotNull() & F.col("href").isNotNull()))


# ---------------------------------------------------------------- jobs


def run_forum_listings(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Extract the listings and export them as Big5 CSV (characters Big5 lacks become '?')."""
    listings = computed_once(forum_listings(Tables(spark, tables_dir).forum_pages))
    write_csv_encoded(listings, out_dir or new_output_dir(spark, "forum_listings"), EXPORT_ENCODING)
    return listings


def run_forum_incomplete_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post blocks dropped from the listings, with the fields they lack."""
    return incomplete_records(Tables(spark, tables_dir).forum_pages)


def run_forum_listings_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current listing per post, from its most recently fetched page copy."""
    return latest_listings(Tables(spark, tables_dir).forum_pages)


def run_forum_post_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each post changed on its page over the stored copies."""
    return post_history(Tables(spark, tables_dir).forum_pages)


def run_forum_index_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored board index pages numbered from the newest downwards."""
    return index_pages(Tables(spark, tables_dir).forum_pages, BOARD_INDEX_URL, INDEX_PAGES)


def run_page_nav_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Navigation link records (li inside nav) of the stored web pages."""
    return nav_links(Tables(spark, tables_dir).pages)
