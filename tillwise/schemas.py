"""Table schemas, as ordered mappings from column name to SQL type."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Fields = Mapping[str, str]

MONEY_TYPE = "decimal(38,4)"
PRICE_TYPE = "decimal(12,4)"

PRICE_BUCKETS = range(1, 6)
PRICE_DECILES = range(1, 11)
DAYPARTS = range(1, 4)
WEEKDAYS = range(7)
MONTHS = range(1, 13)

# Number of classes per score: recency, frequency, monetary value, discount and cancellation.
SCORE_CLASS_COUNTS = {"r": 4, "f": 4, "m": 4, "d": 4, "c": 3}
SCORE_COLUMNS = tuple(SCORE_CLASS_COUNTS)
LABEL_COLUMNS = (*SCORE_COLUMNS, "rfmdc")

BUCKET_SPEND_COLUMNS = [f"bucket_spend_{k}" for k in PRICE_BUCKETS]
BUCKET_SAVINGS_COLUMNS = [f"bucket_savings_{k}" for k in PRICE_BUCKETS]
DAYPART_SPEND_COLUMNS = [f"daypart_spend_{k}" for k in DAYPARTS]
WEEKDAY_SPEND_COLUMNS = [f"weekday_spend_{k}" for k in WEEKDAYS]

# Business columns of an order line; lines that match on all of these are duplicates.
BUSINESS_COLUMNS = {
    "invoice_no": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_ts": "timestamp_ntz",
    "unit_price": PRICE_TYPE,
    "customer_id": "bigint",
    "country": "string",
}
LINE_KEY = ("file_no", "line_seq")
ORDER_LINES_SCHEMA = {"line_seq": "bigint", **BUSINESS_COLUMNS, "file_no": "bigint"}
TEXT_LINES_SCHEMA = {"file_name": "string", "line_no": "bigint", "raw_text": "string"}

INITIAL_PRICES_SCHEMA = {"stock_code": "string", "initial_price": PRICE_TYPE}
PRICE_LIST_SCHEMA = {**INITIAL_PRICES_SCHEMA, "price_bucket": "int"}

# Columns that are immutable once an invoice is accepted. The other ledger columns are derived from them.
INVOICES_SCHEMA = {
    "invoice_no": "string",
    "invoice_ts": "timestamp_ntz",
    "customer_id": "bigint",
    **dict.fromkeys(
        [
            "total",
            "total_initial",
            "savings",
            "cancelled_amount",
            *BUCKET_SPEND_COLUMNS,
            *BUCKET_SAVINGS_COLUMNS,
        ],
        MONEY_TYPE,
    ),
}
LEDGER_SCHEMA = {
    **INVOICES_SCHEMA,
    "discount": "double",
    "daypart": "int",
    **dict.fromkeys(DAYPART_SPEND_COLUMNS, MONEY_TYPE),
    "weekday": "int",
    **dict.fromkeys(WEEKDAY_SPEND_COLUMNS, MONEY_TYPE),
    "order_gap": "int",
}

SCORE_LISTING_SCHEMA = {
    "customer_id": "bigint",
    "valid_at": "timestamp_ntz",
    "recency": "int",
    "frequency": "bigint",
    **dict.fromkeys(["spent_sum", "savings_sum", "cancelled_sum"], MONEY_TYPE),
    **dict.fromkeys(LABEL_COLUMNS, "int"),
}
PANEL_KEY = ("snapshot_date", "customer_id")

REQUESTS_SCHEMA = {"file_no": "bigint", "list_pos": "bigint", "customer_id": "bigint"}
INBOX_FILES_SCHEMA = {
    "file_no": "bigint",
    "folder": "string",
    "file_name": "string",
    "arrived_ts": "timestamp_ntz",
}


def to_ddl(schema: Fields) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Fields) -> DataFrame:
    """Select exactly the schema's columns, in order, and cast them to its types."""
    return df.selectExpr(
        *[
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        ]
    )


def create_empty_df(spark: SparkSession, schema: Fields) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).selectExpr(
        *[f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in schema.items()]
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Fields
) -> DataFrame:
    """Create a DataFrame from a few Python tuples, using Arrow to avoid starting Python workers."""
    # Pass timestamps as strings, because Spark would interpret Arrow timestamps in the session time zone.
    columns = [
        [str(value) if isinstance(value, datetime) else value for value in column]
        for column in zip(*rows)
    ]
    if not columns:
        return create_empty_df(spark, schema)
    return conform_to_schema(
        spark.createDataFrame(pa.table(columns, names=list(schema))), schema
    )
