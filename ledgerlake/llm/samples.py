"""Bounded, repeatable samples of rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, or all when there are no more.

    Rows are chosen by a hash of ``key``, so the same rows come back on every run,
    whatever the partitions; no row passes through the driver.
    """
    total = rows.count()
    if total <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(_PARTS)) < int(_PARTS * most / total))


def in_fold(key: str, folds: int, fold: int):
    """Whether crc32 of the key's text leaves ``fold`` when divided by ``folds``; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))
