"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import computed_once


def total_before(rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str = "before") -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the same ``keys`` (0 for the first).

    A window over ``keys`` alone would sort all rows of a group in one task.  Here rows are
    sorted into ranges of keys and order, a group with many rows being spread over several.
    Each range adds up its own part, and the ranges' sums give every part its start.
    ``order`` must tell the rows of a group apart; null keys are a group like any other.
    """
    keys, order = list(keys), list(order)
    ranged = computed_once(rows.repartitionByRange(*keys, *order)).withColumn("__range", F.spark_partition_id())
    own = Window.partitionBy(*keys, "__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(*keys, "__range").agg(F.sum(value).alias("__sum"))
    earlier = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row per range is left: only a group that reaches into the next range has a start there.
    starts = parts.withColumn("start", F.sum("__sum").over(earlier)).where("start is not null")
    starts = starts.select("start", F.struct(*keys, "__range").alias("part"))
    return (ranged.withColumn("__own", F.coalesce(F.sum(value).over(own), F.lit(0)))
            .join(F.broadcast(starts), F.struct(*keys, "__range").eqNullSafe(F.col("part")), "left")
            .select(*rows.columns, (F.col("__own") + F.coalesce("start", F.lit(0))).alias(name)))
