"""Tables kept as named batches, each one partition ``batch=<name>`` of a Parquet folder.

Storing a batch again replaces its partition, so a job that was stopped can simply be
repeated.  Readers turn the rows of all batches into a state, such as the latest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_COLUMN = "batch"


def path_exists(spark: SparkSession, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def store_batch(rows: DataFrame, root: str, name: str) -> None:
    """Store ``rows`` as batch ``name`` (letters, digits, ``-`` and ``_``); other batches stay untouched."""
    (rows.withColumn(BATCH_COLUMN, F.lit(name)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH_COLUMN).parquet(root))


def has_batch(spark: SparkSession, root: str, name: str) -> bool:
    """Whether a batch is stored; it appears as a whole, when its job commits.  Batches without rows leave no trace."""
    return path_exists(spark, f"{root}/{BATCH_COLUMN}={name}")


def read_batches(spark: SparkSession, root: str, schema: StructType | str) -> DataFrame:
    """The rows of all stored batches, with the name of each row's batch."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    full = StructType([*fields]).add(BATCH_COLUMN, "string")
    return spark.read.schema(full).parquet(root) if path_exists(spark, root) else spark.createDataFrame([], full)
