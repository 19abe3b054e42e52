"""Directory-based inbox for the service: incoming files are numbered and parsed into staging tables.

Source files are never moved or deleted. A file counts as new if its name or modification time is new,
so rewriting ``stat.txt`` requests another score listing. Names starting with a dot or an underscore are
ignored: write a large file under such a name, and rename it once it is complete.
"""

import time
import warnings
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.operators.joins import lookup
from tillwise.operators.ordering import with_global_position
from tillwise.schemas import (
    INBOX_FILES_SCHEMA,
    ORDER_LINES_SCHEMA,
    REQUESTS_SCHEMA,
    conform_to_schema,
    create_small_df,
)
from tillwise.sources.exports import write_parquet
from tillwise.sources.files import escape_glob, get_modification_times
from tillwise.sources.journal import Journal
from tillwise.sources.order_csv import (
    BAD_RECORDS_SCHEMA,
    validate_file_headers,
    with_line_numbers,
    read_text,
    split_records,
)
from tillwise.sources.request_files import read_requests
from tillwise.streaming.inbox import (
    COMMAND_FOLDER,
    ORDER_FOLDER,
    Inbox,
    InboxService,
    route_files,
)


class DropFolders:
    """Loads files from the watched directories under ``root`` into staging tables under ``staging_dir``."""

    def __init__(self, spark: SparkSession, root: str, staging_dir: str):
        self.spark = spark
        self.root = root
        self.spool = Journal(spark, staging_dir)

    def inbox(self) -> Inbox:
        """Return all files, order lines and requests staged so far."""
        read = self.spool.read
        return Inbox(
            read("files", INBOX_FILES_SCHEMA),
            read("order_lines", ORDER_LINES_SCHEMA),
            read("requests", REQUESTS_SCHEMA),
        )

    def bad_records(self) -> DataFrame:
        """Return the order file records that could not be parsed."""
        return self.spool.read("bad_records", BAD_RECORDS_SCHEMA)

    def receive(self) -> None:
        """Load new files into the staging tables, numbering them oldest first."""
        key_schema = {
            "arrived_ts": "timestamp_ntz",
            "folder": "string",
            "file_name": "string",
        }
        listed_files = create_small_df(self.spark, self._dropped(), key_schema)
        staged_files = self.inbox().files
        new_files = listed_files.join(staged_files, list(key_schema), "left_anti")
        if new_files.isEmpty():
            return
        with self.spool.new_entry() as entry_dir:
            routed_files = route_files(
                write_parquet(
                    with_global_position(
                        new_files, list(key_schema), "file_no", staged_files.count() + 1
                    ),
                    f"{entry_dir}/files",
                )
            )
            self._copy_orders(routed_files.filter("action = 'ingest'"), entry_dir)
            self._copy_requests(routed_files.filter("action = 'predict'"), entry_dir)

    def _dropped(self) -> Iterator[tuple[datetime, str, str]]:
        for folder in (ORDER_FOLDER, COMMAND_FOLDER):
            for name, modified_at in get_modification_times(
                self.spark, f"{self.root}/{folder}"
            ).items():
                if ":" in name:
                    warnings.warn(
                        f"{folder}/{name} is left waiting: Spark cannot open a name with a colon."
                    )
                elif not name.startswith((".", "_")):
                    yield modified_at, folder, name

    def _paths(self, files: DataFrame) -> list[str]:
        return [
            f"{self.root}/{file.folder}/{escape_glob(file.file_name)}"
            for file in files.collect()
        ]

    def _copy_orders(self, files: DataFrame, entry_dir: str) -> None:
        if paths := self._paths(files):
            text_lines = with_line_numbers(read_text(self.spark.read, paths))
            valid_df, invalid_df = split_records(
                text_lines, validate_file_headers(text_lines)
            )
            order_lines = lookup(valid_df, files, ["file_name"]).withColumn(
                "line_seq", F.col("line_no")
            )
            write_parquet(
                conform_to_schema(order_lines, ORDER_LINES_SCHEMA),
                f"{entry_dir}/order_lines",
            )
            write_parquet(invalid_df, f"{entry_dir}/bad_records")

    def _copy_requests(self, files: DataFrame, entry_dir: str) -> None:
        if paths := self._paths(files):
            write_parquet(
                conform_to_schema(
                    lookup(read_requests(self.spark, paths), files, ["file_name"]),
                    REQUESTS_SCHEMA,
                ),
                f"{entry_dir}/requests",
            )


def run_inbox_service(
    spark: SparkSession,
    root: str,
    home: str,
    poll_seconds: float | None = None,
    tune: bool = False,
) -> InboxService:
    """Poll the directories under ``root`` until a stop command, or run a single pass if ``poll_seconds`` is None."""
    drop_folders = DropFolders(spark, root, f"{home}/spool")
    service = InboxService(spark, home, tune)
    while True:
        drop_folders.receive()
        if service.run(drop_folders.inbox()) or poll_seconds is None:
            return service
        time.sleep(poll_seconds)
