"""Dated reports: one CSV report per business date under ``report_date=YYYY-MM-DD``.

Writing uses dynamic partition overwrite, so a rerun replaces exactly the dates
it produces and leaves every other stored date alone.  Reading a date filters
on the partition column, so only that date's folder is listed and scanned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ledgerlake.sinks.csv import csv_writer

DATE_COLUMN = "report_date"
# Stands for quoted empty text while a file is read, as the reader makes null of both otherwise.
EMPTY_TEXT = "\ue000"


def write_reports(df: DataFrame, root: str, date_column: str = DATE_COLUMN) -> str:
    """Store each date's rows of ``df`` as its own report; other dates stay untouched.

    Rows are gathered by date, but a large date is written by several tasks.
    """
    (csv_writer(df.hint("rebalance", date_column), mode="overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_column)
     .csv(root))
    return root


def clear_reports(stored: DataFrame, days: DataFrame, root: str, date_column: str = DATE_COLUMN) -> None:
    """Replace the stored reports of ``days`` by empty ones; days without a report stay so."""
    outdated = stored.select(date_column).join(days, date_column, "left_semi").distinct().collect()
    for row in outdated:
        empty = stored.drop(date_column).limit(0).coalesce(1)
        csv_writer(empty, mode="overwrite").csv(f"{root}/{date_column}={row[0]}")


def write_report(df: DataFrame, root: str, day: str, date_column: str = DATE_COLUMN) -> str:
    """Store ``df`` as the report of one business date (``YYYY-MM-DD``); without rows it is an empty report."""
    csv_writer(df, mode="overwrite").csv(f"{root}/{date_column}={day}")
    return root


def read_reports(spark: SparkSession, root: str, schema: StructType | str,
                 date_column: str = DATE_COLUMN) -> DataFrame:
    """All stored reports under ``root``: the columns of ``schema`` and the date.

    Text comes back as it was stored, line breaks included; empty text and null stay apart.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    full = StructType([*schema.fields]).add(date_column, "date")
    stored = (spark.read.schema(full)
              .option("header", "true")
              .option("escape", '"')
              .option("multiLine", "true")
              .option("emptyValue", EMPTY_TEXT)
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false")
              .csv(root))
    texts = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    return stored.replace(EMPTY_TEXT, "", subset=texts) if texts else stored


def read_report(spark: SparkSession, root: str, day: str, schema: StructType | str,
                date_column: str = DATE_COLUMN) -> DataFrame:
    """The stored report of one business date; no rows when none was stored."""
    reports = read_reports(spark, root, schema, date_column)
    return (reports.filter(F.col(date_column) == F.lit(day).cast("date"))
            .drop(date_column))
