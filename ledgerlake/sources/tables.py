"""Stored tables with declared schemas.

Every table is read with an explicit schema, never inferred, so a file written
with a slightly different physical type fails loudly or is cast at the scan
instead of silently changing the meaning of a column.  Timestamps are
zone-less (``timestamp_ntz``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    # ERP extracts
    "erp_lists": "list_id bigint, list_type string, list_item_name string",
    "erp_entities": ("entity_id bigint, name string, price_level string, isinactive string, "
                     "date_created timestamp_ntz"),
    "erp_items": ("item_id bigint, name string, type_name string, status_id bigint, isinactive string, "
                  "weight double, replaced_for_old_item string, salesdescription string, "
                  "created timestamp_ntz, members array<struct<member_id: bigint, quantity: double>>"),
    "erp_item_prices": ("item_id bigint, item_price_id bigint, name string, "
                        "item_unit_price decimal(18,2), isinactive string"),
    "erp_item_stock": "item_id bigint, location_id bigint, available_count double, on_hand_count double",
    "erp_transactions": ("transaction_id bigint, tranid string, entity_id bigint, transaction_type string, "
                         "status string, trandate timestamp_ntz, created_from bigint, "
                         "last_modified timestamp_ntz"),
    "erp_lines": ("transaction_id bigint, transaction_line_id int, item_id bigint, location_id bigint, "
                  "account_id bigint, item_count double, amount decimal(18,2)"),
    # registries
    "penalties": ("DOCUMENT_NO string, EMS_NO string, FAC_NAME string, FAC_UNIFORMNO string, "
                  "FAC_ADDRESS string, PENALTY_DATE date, PENALTY_MONEY double, APPEAL_OR_RESCIND string, "
                  "PETITION_RESULTS string, TRANSGRESS_LAW string, OPENINFOR string, LAWSUIT_DATE_1 string, "
                  "ILLEGAL_MONEY double, TRACK_ILLEGAL_MONEY double, COUNTY_CODE string, "
                  "PETITION_AGENCY string, GIST_DEFINE string, IMPROVE_DEADLINE string, "
                  "INSPECTION_CONDITION string, TRANSGRESS_CONTROL_ID string, IS_IMPROVE string, "
                  "INSPECTION_DATETIME_S timestamp_ntz, PAYMENTSTATE string, ISREMINDER string, "
                  "ISADMINCOURT string, IsReduceMoney string"),
    "factory_registry": ("factory_reg_no string, factory_name string, owner_tax_no double, "
                         "factory_address string, industry string, reg_status string"),
    "tax_registry": ("tax_no bigint, business_name string, business_address string, capital bigint, "
                     "org_type string, established string, industry_code string"),
    # rentals
    "rental_hours": ("station_id bigint, datetime string, season int, holiday int, workingday int, "
                     "weather int, temp double, atemp double, humidity double, windspeed double, "
                     "casual bigint, registered bigint, count bigint"),
    # stored web pages
    "forum_pages": "url string, fetched_at timestamp_ntz, html string",
    "pages": "page_id bigint, url string, html string",
}


def schema_of(name: str) -> StructType:
    """The declared schema of a stored table."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table from ``tables_dir`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(tables_dir, name))


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """CSV files with a header row, typed by the declared schema (no inference).

    Values are kept verbatim (no trimming); empty fields are NULL.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return (spark.read.schema(schema)
            .option("header", "true")
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "FAILFAST")
            .csv(path))


def read_page_files(spark: SparkSession, path: str, pattern: str = "*.html") -> DataFrame:
    """Stored pages kept as files: one row per file with ``url`` (its path) and ``html``.

    Each file is read whole (``wholetext``), so a page is never split across
    rows; files are spread over tasks.
    """
    pages = (spark.read.option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true")
             .text(path, wholetext=True))
    return pages.select(F.input_file_name().alias("url"), F.col("value").alias("html"))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, dir).erp_lines``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
