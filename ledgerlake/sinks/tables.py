"""Typed catalog tables: create once with a declared schema, then append snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType


def create_table(spark: SparkSession, name: str, schema: StructType | str, path: str,
                 source: str = "parquet") -> str:
    """Create ``database.table`` with exactly ``schema`` at ``path`` unless it exists.

    A database that does not exist yet is created next to the table's folder,
    so nothing is written to the session's default warehouse location.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if "." in name:
        database = name.split(".")[0]
        if not spark.catalog.databaseExists(database):
            location = path.rstrip("/").rsplit("/", 1)[0] + f"/{database}.db"
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source=source, schema=schema)
    return name


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in order, cast to their declared types.

    Numeric columns use ``try_cast``, so text that is not a number (for
    instance an empty cost) becomes NULL instead of failing the load.
    """
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        c = c.try_cast(field.dataType) if isinstance(field.dataType, NumericType) else c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def load_table(df: DataFrame, name: str, mode: str = "append") -> None:
    """Append (or overwrite) ``df`` into an existing table, conformed to its schema."""
    target = df.sparkSession.table(name)
    conform(df, target.schema).write.mode(mode).insertInto(name, overwrite=(mode == "overwrite"))
