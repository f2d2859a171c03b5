"""Relational extracts over JDBC, read in parallel ranges of a numeric key.

Spark splits ``[lower, upper]`` of the partition column into ``partitions``
ranges and issues one query per range, so each task fetches its own slice
(the first and last ranges are open-ended, so rows outside the bounds are
still read exactly once).  Filters and column selections on the result are
pushed into those queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlake.sinks.tables import conform


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest key, computed by the database (one tiny query)."""
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                             properties=properties or {})
    row = bounds.first()
    return (None, None) if row is None else (row[0], row[1])


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, partitions: int,
                     schema: StructType | str | None = None, properties: dict | None = None,
                     bounds: tuple[int, int] | None = None) -> DataFrame:
    """The table read in ``partitions`` parallel key ranges, conformed to ``schema`` if given.

    ``schema`` also becomes the JDBC ``customSchema``, so decimals keep their
    declared scale instead of the driver's default mapping.
    """
    props = dict(properties or {})
    if schema is not None:
        declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        props.setdefault("customSchema", ", ".join(f"{f.name} {f.dataType.simpleString()}"
                                                   for f in declared.fields))
    lo, hi = bounds or key_bounds(spark, url, table, column, properties)
    if lo is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(url, table, column=column, lowerBound=int(lo), upperBound=int(hi),
                             numPartitions=max(1, partitions), properties=props)
    if schema is not None:
        df = conform(df.select([F.col(c).alias(c.lower()) for c in df.columns]),
                     StructType.fromDDL(schema) if isinstance(schema, str) else schema)
    return df


def extract_to_parquet(spark: SparkSession, url: str, table: str, column: str, out_dir: str,
                       partitions: int, schema: StructType | str | None = None,
                       properties: dict | None = None) -> str:
    """Copy a table into Parquet files, one range query per task."""
    read_jdbc_ranges(spark, url, table, column, partitions, schema, properties).write.parquet(out_dir)
    return out_dir
