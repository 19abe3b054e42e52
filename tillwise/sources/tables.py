"""Readers for the input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.profiles import EXPORTED_PANEL_SCHEMA, PANEL_SCHEMA
from tillwise.schemas import (
    INBOX_FILES_SCHEMA,
    INITIAL_PRICES_SCHEMA,
    INVOICES_SCHEMA,
    ORDER_LINES_SCHEMA,
    REQUESTS_SCHEMA,
    TEXT_LINES_SCHEMA,
    conform_to_schema,
)
from tillwise.scratch import materialize
from tillwise.sources.exports import read_csv

TABLE_SCHEMAS = {
    "order_lines": ORDER_LINES_SCHEMA,
    "order_csv_rows": TEXT_LINES_SCHEMA,
    "saved_invoices": INVOICES_SCHEMA,
    "saved_prices": INITIAL_PRICES_SCHEMA,
    "score_requests": REQUESTS_SCHEMA,
    "inbox_files": INBOX_FILES_SCHEMA,
    "customer_panel": PANEL_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table and conform it to its declared schema."""
    return conform_to_schema(
        spark.read.parquet(f"{data_dir}/{table_name}.parquet"),
        TABLE_SCHEMAS[table_name],
    )


def read_exported_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read a full panel export from CSV with exact monetary values, materialized so it is parsed only once."""
    return materialize(read_csv(spark, path, EXPORTED_PANEL_SCHEMA))


def read_saved_state(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the invoices and prices saved by a previous run."""
    return read_table(spark, data_dir, "saved_invoices"), read_table(
        spark, data_dir, "saved_prices"
    )
