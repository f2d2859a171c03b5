"""Shared ERP views: current transaction headers, distinct lines, list lookups.

The ERP extract is incremental: a transaction header may appear several times
(its status moved on) and lines may be repeated.  Every pipeline starts from
the *current* header (greatest ``last_modified``) and counts a repeated line
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.rows import latest_per_key

LINE_KEYS = ["transaction_id", "transaction_line_id"]

# Item statuses that are never stocked or shipped (by status_id).
EXCLUDED_STATUS_IDS = (5, 8, 9, 10, 11, 12)


def ts(text: str):
    """A zone-less timestamp literal."""
    return F.lit(text).cast("timestamp_ntz")


def current_headers(transactions: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per transaction_id: its row with the greatest last_modified."""
    cols = columns or [c for c in transactions.columns if c != "transaction_id"]
    if "last_modified" not in cols:
        cols = [*cols, "last_modified"]
    return latest_per_key(transactions.select("transaction_id", *cols), ["transaction_id"],
                          "last_modified", cols)


def current_headers_where(transactions: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """The current headers that meet ``condition``: (transaction_id, *columns).

    Only numbers are grouped, in hash tables; texts are joined to the headers that remain.
    """
    latest = transactions.groupBy("transaction_id").agg(
        F.max("last_modified").alias("last_modified"),
        F.max_by(F.coalesce(condition, F.lit(False)), "last_modified").alias("met"))
    return (transactions.filter(condition).select("transaction_id", "last_modified", *columns)
            .join(latest.filter("met").drop("met"), ["transaction_id", "last_modified"])
            .dropDuplicates(["transaction_id"]).select("transaction_id", *columns))


def header_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of the given headers, each (transaction_id, transaction_line_id) once.

    The join shuffles both sides on transaction_id; the de-duplication that
    follows needs the same clustering, so it adds no second exchange.
    """
    return headers.join(lines, "transaction_id").dropDuplicates(LINE_KEYS)


def list_lookup(lists: DataFrame, list_type: str, id_name: str, name_name: str) -> DataFrame:
    """Rows of one ERP list as (id, name).  The lists table is a fixed, tiny lookup."""
    return F.broadcast(lists.filter(F.col("list_type") == list_type)
                       .select(F.col("list_id").alias(id_name),
                               F.col("list_item_name").alias(name_name)))


def locations(lists: DataFrame) -> DataFrame:
    return list_lookup(lists, "location", "location_id", "location")


def statuses(lists: DataFrame) -> DataFrame:
    return list_lookup(lists, "item_status", "status_id", "status")


def is_active(col: str = "isinactive"):
    return F.col(col) == "No"


def sellable_status_id(col: str = "status_id"):
    """status_id set and not one of the excluded statuses."""
    return F.col(col).isNotNull() & ~F.col(col).isin(*EXCLUDED_STATUS_IDS)
