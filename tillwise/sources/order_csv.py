"""Read order CSV files as numbered text lines and parse them into typed, validated records.

Spark's CSV reader silently accepts stray quotes and malformed numbers. Order files contain financial
data, so each record is validated against a strict format and rejected records include the reason.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from tillwise.operators.joins import join_group_summary, lookup
from tillwise.schemas import BUSINESS_COLUMNS, TEXT_LINES_SCHEMA
from tillwise.scratch import materialize
from tillwise.sources.files import FILE_NAME_EXPR

# The header of every order file; the unnamed first column is a row number.
EXPECTED_HEADER = (
    ",InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
RECORD_SCHEMA = {"line_seq": "bigint", **BUSINESS_COLUMNS}
GOOD_RECORDS_SCHEMA = {"file_name": "string", "line_no": "bigint", **RECORD_SCHEMA}
BAD_RECORDS_SCHEMA = {**TEXT_LINES_SCHEMA, "status": "string"}

# Regex patterns that the raw text of each typed field must match.
FIELD_FORMAT_PATTERNS = {
    "line_seq": "[0-9]{1,18}",
    "quantity": "-?[0-9]+",
    "invoice_ts": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
    "unit_price": "-?[0-9]{1,8}([.][0-9]{1,4})?",
    "customer_id": "[0-9]{1,18}([.]0)?",
}
# A quoted or unquoted field. Possessive quantifiers give linear time and constant stack usage for any length.
_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def is_data_file() -> Column:
    """Return a condition that is true when ``file_name`` has a supported extension."""
    return F.expr("endswith(file_name, '.csv') OR endswith(file_name, '.txt')")


def read_text(
    reader: DataFrameReader | DataStreamReader, path: str | list[str]
) -> DataFrame:
    """Read text files as one row per line, with the source file and input split offset."""
    return reader.text(path).selectExpr(
        FILE_NAME_EXPR,
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS split",
        "value AS raw_text",
    )


def with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` to the output of ``read_text``, while still reading large files in parallel."""
    indexed_df = materialize(
        text_df.withColumn("serial", F.monotonically_increasing_id())
    )
    split_stats = indexed_df.groupBy("file_path", "split").agg(
        F.expr("count(*) AS size"), F.expr("max(serial) AS last_serial")
    )
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("split")
    )
    offsets = split_stats.select(
        "file_path", "split", (cumulative_lines - F.col("last_serial")).alias("shift")
    )
    joined_df = join_group_summary(indexed_df, offsets, ["file_path", "split"])
    return joined_df.selectExpr(
        "file_path", "file_name", "serial + shift AS line_no", "raw_text"
    )


def validate_file_headers(text_lines: DataFrame) -> DataFrame:
    """Return a materialized DataFrame with each order file's header line number and ``header_ok`` flag."""
    header_ok = F.min("line_no").eqNullSafe(
        F.min(F.when(F.col("raw_text") == EXPECTED_HEADER, F.col("line_no")))
    )
    lines_by_file = text_lines.filter(is_data_file()).groupBy("file_name")
    return materialize(
        lines_by_file.agg(
            F.expr("min(line_no) AS header_line"), header_ok.alias("header_ok")
        )
    )


def parse_records(text_lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse each non-empty line after the header into a ``status`` and, if it is 'good', typed fields.

    The other statuses are 'bad_header' (applies to the whole file), 'bad_shape' (not nine RFC 4180 fields) and
    'bad_value' (a field is malformed or out of range). Empty fields become null and whitespace is not trimmed.
    """
    records = lookup(text_lines, headers, ["file_name"]).filter(
        "line_no > header_line AND raw_text != ''"
    )
    terminated_line = "concat(raw_text, ',')"
    is_well_formed = rf"{terminated_line} RLIKE r'\A(?:(?:{_FIELD_PATTERN}),){{{len(RECORD_SCHEMA)}}}\z'"
    tokenized_df = records.withColumn(
        "fields",
        F.expr(
            f"if({is_well_formed}, regexp_extract_all({terminated_line}, r'({_FIELD_PATTERN}),'), NULL)"
        ),
    )

    def build_unquote_expr(field: str) -> str:
        unescaped = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
        return f"""CASE WHEN {field} IN ('', '""') THEN NULL
                        WHEN startswith({field}, '"') THEN {unescaped} ELSE {field} END"""

    unquoted_df = tokenized_df.withColumns(
        {
            f"{name}_text": F.expr(build_unquote_expr(f"fields[{index}]"))
            for index, name in enumerate(RECORD_SCHEMA)
        }
    )
    source_exprs = {name: f"{name}_text" for name in RECORD_SCHEMA} | {
        "customer_id": "substring_index(customer_id_text, '.', 1)"
    }
    typed_df = unquoted_df.withColumns(
        {
            name: F.expr(f"try_cast({source_exprs[name]} AS {dtype})")
            for name, dtype in RECORD_SCHEMA.items()
        }
    )
    is_valid = " AND ".join(
        rf"({name}_text IS NULL OR {name} IS NOT NULL AND {name}_text RLIKE r'\A{pattern}\z')"
        for name, pattern in FIELD_FORMAT_PATTERNS.items()
    )
    status_expr = f"""CASE WHEN NOT header_ok THEN 'bad_header' WHEN fields IS NULL THEN 'bad_shape'
                      WHEN {is_valid} THEN 'good' ELSE 'bad_value' END"""
    validated_df = typed_df.withColumn("status", F.expr(status_expr))
    return validated_df.selectExpr(
        *BAD_RECORDS_SCHEMA,
        *[f"if(status = 'good', {name}, NULL) AS {name}" for name in RECORD_SCHEMA],
    )


def split_records(
    text_lines: DataFrame, headers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Parse the lines once and return the valid and invalid records, the latter with raw text and failure reason."""
    records = parse_records(text_lines, headers).withColumn(
        "raw_text", F.expr("if(status = 'good', NULL, raw_text)")
    )
    materialized_df = materialize(records)
    return materialized_df.filter("status = 'good'").select(
        *GOOD_RECORDS_SCHEMA
    ), materialized_df.filter("status != 'good'").select(*BAD_RECORDS_SCHEMA)
