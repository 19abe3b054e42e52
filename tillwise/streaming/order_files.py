"""Ingestion of raw order files: each is parsed once into valid records, invalid records and a file report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.schemas import TEXT_LINES_SCHEMA, conform_to_schema
from tillwise.sources.arrivals import compute_file_digests, find_new_files
from tillwise.sources.exports import write_tables
from tillwise.sources.journal import Journal
from tillwise.sources.order_csv import (
    BAD_RECORDS_SCHEMA,
    GOOD_RECORDS_SCHEMA,
    validate_file_headers,
    with_line_numbers,
    read_text,
    split_records,
)
from tillwise.streaming.folders import (
    read_landing_stream,
    create_file_stream_reader,
    start_foreach_batch_query,
)

FILE_REPORT_SCHEMA = {
    "file_name": "string",
    "header_ok": "boolean",
    "good_records": "bigint",
    "bad_records": "bigint",
    "first_ts": "timestamp_ntz",
    "last_ts": "timestamp_ntz",
}
_STORED_REPORT_SCHEMA = {**FILE_REPORT_SCHEMA, "digest": "bigint"}


class OrderFileStore:
    """Stores parsed order files in three tables under one directory. Files are deduplicated by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.journal = Journal(spark, root)

    def lines(self) -> DataFrame:
        """Return the valid records with their source file names."""
        return self.journal.read("lines", GOOD_RECORDS_SCHEMA)

    def bad_records(self) -> DataFrame:
        """Return the invalid records with their raw text and failure reason."""
        return self.journal.read("bad_records", BAD_RECORDS_SCHEMA)

    def report(self) -> DataFrame:
        """Return one summary row per ingested file."""
        return self.journal.read("files", FILE_REPORT_SCHEMA)

    def watch_text_files(
        self, input_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that ingests the .csv and .txt files arriving in ``input_dir``."""
        text_stream = read_text(
            create_file_stream_reader(self.spark).option(
                "pathGlobFilter", "*.{csv,txt}"
            ),
            input_dir,
        )
        return start_foreach_batch_query(
            text_stream,
            lambda batch_df: self.consume(with_line_numbers(batch_df)),
            f"{self.journal.root}/text_checkpoint",
            interval,
        )

    def watch_deliveries(
        self, landing_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that ingests files delivered as numbered text lines in Parquet format."""
        stream_df = read_landing_stream(self.spark, landing_dir, TEXT_LINES_SCHEMA)
        return start_foreach_batch_query(
            stream_df,
            self.consume,
            f"{self.journal.root}/delivery_checkpoint",
            interval,
        )

    def consume(self, text_lines: DataFrame) -> None:
        """Parse and store complete files not yet in the report. Raise if a known file name has different content."""
        incoming_files = validate_file_headers(text_lines).join(
            compute_file_digests(
                conform_to_schema(text_lines, TEXT_LINES_SCHEMA), "file_name"
            ),
            "file_name",
        )
        new_files = find_new_files(
            incoming_files.drop("lines"),
            self.journal.read("files", _STORED_REPORT_SCHEMA),
            "file_name",
        )
        valid_df, invalid_df = split_records(text_lines, new_files.drop("digest"))
        valid_stats = valid_df.groupBy("file_name").agg(
            F.expr("count(*) AS good_records"),
            F.expr("min(invoice_ts) AS first_ts"),
            F.expr("max(invoice_ts) AS last_ts"),
        )
        invalid_counts = invalid_df.groupBy("file_name").agg(
            F.expr("count(*) AS bad_records")
        )
        report_df = (
            new_files.join(valid_stats, "file_name", "left")
            .join(invalid_counts, "file_name", "left")
            .fillna(0)
        )
        with self.journal.new_entry() as entry_dir:
            write_tables(
                entry_dir,
                lines=valid_df,
                bad_records=invalid_df,
                files=conform_to_schema(report_df, _STORED_REPORT_SCHEMA),
            )
