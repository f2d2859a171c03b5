"""Row-level relational steps: current version per key, complementary splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str | Column,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Implemented as an aggregate with ``max_by`` over a struct of the wanted
    columns, so Spark combines map-side and shuffles at most one row per key
    and input partition; no window over a possibly hot key.  (With text in the
    struct Spark plans a sort-based aggregate, which spills rather than
    holding a whole key in memory.)
    Rows with equal keys and order values must be identical (copies); which
    copy wins is then irrelevant.
    """
    keys = list(keys)
    columns = [c for c in (columns or df.columns) if c not in keys]
    order_col = F.col(order) if isinstance(order, str) else order
    latest = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*columns), order_col).alias("_latest")))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in columns])


def split_rows(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Two complementary parts of ``df``; rows where ``condition`` is NULL go to the second."""
    cond = F.coalesce(condition, F.lit(False))
    return df.filter(cond), df.filter(~cond)


def exclude_matching(df: DataFrame, columns: Sequence[str], pattern: str) -> DataFrame:
    """Drop rows where any of ``columns`` matches the regex; NULL cells never match."""
    keep = F.lit(True)
    for c in columns:
        keep = keep & ~F.coalesce(F.col(c).rlike(pattern), F.lit(False))
    return df.filter(keep)
