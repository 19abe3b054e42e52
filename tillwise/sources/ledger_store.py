"""Append-only storage for the ledger and price list, loaded incrementally from order files."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from heapq import merge
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.concurrency import run_concurrently
from tillwise.functions.dates import year_month
from tillwise.operators.invoices import (
    ACTIVE_WINDOW_DAYS,
    enrich_ledger,
    filter_trailing_window,
)
from tillwise.operators.loading import (
    PRICE_CUTS,
    accepted_lines,
    offered_lines,
    price_accepted,
    rejected_invoices,
    with_current_buckets,
)
from tillwise.operators.statistics import union_tables
from tillwise.schemas import (
    INVOICES_SCHEMA,
    ORDER_LINES_SCHEMA,
    PRICE_TYPE,
    Fields,
    conform_to_schema,
    create_empty_df,
    create_small_df,
)
from tillwise.sources.arrivals import ChangedFileError, compute_file_digests
from tillwise.sources.exports import write_partitioned_parquet, write_parquet
from tillwise.sources.journal import Journal

# Maximum files per load. This bounds the fan-out of prices and profiles, which are replicated per file.
FILES_PER_LOAD = 64
# Month partitions a task writes concurrently. Beyond this limit, it falls back to sorting its remaining invoices.
MAX_OPEN_MONTH_WRITERS = 32

STORED_INVOICES_SCHEMA = {**INVOICES_SCHEMA, "file_no": "bigint"}
STORED_PRICES_SCHEMA = {
    "stock_code": "string",
    "first_file_no": "bigint",
    "initial_price": PRICE_TYPE,
    "entry_bucket": "int",
    "price_bucket": "int",
}
REJECTED_INVOICES_SCHEMA = {
    "file_no": "bigint",
    "invoice_no": "string",
    "line_count": "bigint",
}


class FileAudit(NamedTuple):
    """Load metrics for one file, plus the ledger's invoice count and latest invoice timestamp after loading it."""

    file_no: int
    lines_read: int = 0
    digest: int = 0
    lines_clean: int = 0
    lines_rejected: int = 0
    invoices_rejected: int = 0
    invoices_added: int = 0
    products_added: int = 0
    ledger_invoices: int = 0
    clock: datetime | None = None


AUDIT_SCHEMA = {**dict.fromkeys(FileAudit._fields, "bigint"), "clock": "timestamp_ntz"}


@dataclass(frozen=True)
class PendingLoad:
    """A load that is about to be committed. Tables written to ``folder`` are committed with it."""

    folder: str
    earlier_invoices: DataFrame
    earlier_active: DataFrame
    earlier_clock: datetime | None
    new_invoices: DataFrame
    files: list[FileAudit]

    @property
    def file_nos(self) -> list[int]:
        """The file numbers in this load, in ascending order."""
        return [file.file_no for file in self.files]


ViewWriter = Callable[[PendingLoad], None]


class LedgerStore:
    """Stores invoices, prices and the audit trail under one root directory.

    A load appends only its new invoices, partitioned by month, and its new products. Values that later files
    can change, such as order gaps and price buckets, are derived on read, so late-arriving invoices are always
    accepted and nothing is rewritten. Each writer in ``views`` adds its own tables to every load.
    """

    def __init__(
        self, spark: SparkSession, root: str, views: Sequence[ViewWriter] = ()
    ):
        self.spark = spark
        self.journal = Journal(spark, root)
        self.views = views

    def invoices(self, since: datetime | None = None) -> DataFrame:
        """Return the stored invoices with their source ``file_no``, which is null for those from the initial state.

        If ``since`` is given, earlier month partitions are pruned.
        """
        month_expr = "int(regexp_extract(_metadata.file_path, 'month=([0-9]+)/[^/]*$'))"
        read_filters = {
            "since": self.journal.latest("base"),
            "files": f"{month_expr} >= {since:%Y%m}" if since else "true",
        }
        return union_tables(
            *(
                self.journal.read(table, STORED_INVOICES_SCHEMA, **read_filters)
                for table in ("base", "invoices")
            )
        )

    def active_invoices(self, clock: datetime | None) -> DataFrame:
        """Return the invoices in the active window ending at ``clock``, the ledger's latest invoice timestamp."""
        return filter_trailing_window(
            self.invoices(clock and clock - timedelta(ACTIVE_WINDOW_DAYS)), anchor=clock
        )

    def ledger(self) -> DataFrame:
        """Return the stored invoices with all derived columns."""
        return enrich_ledger(self.invoices())

    def products(self) -> DataFrame:
        """Return the price list as stored, where ``price_bucket`` may be null or stale."""
        return self.journal.read(
            "prices", STORED_PRICES_SCHEMA, since=self.journal.latest("base")
        )

    def prices(self) -> DataFrame:
        """Return the price list with current price buckets."""
        latest_entry = self.journal.latest("cuts")
        if latest_entry is None:
            return self.products()
        cut_points_df = self.journal.read("cuts", PRICE_CUTS, since=latest_entry)
        return with_current_buckets(self.products().drop("price_bucket"), cut_points_df)

    def rejected(self) -> DataFrame:
        """Return each file's invoices that were rejected as duplicates."""
        return self.journal.read("rejected", REJECTED_INVOICES_SCHEMA)

    def audit(self) -> DataFrame:
        """Return the audit trail, with one row per loaded file."""
        return self.journal.read("audit", AUDIT_SCHEMA)

    def size_and_clock(self) -> tuple[int, datetime | None]:
        """Return the invoice count and latest invoice timestamp, from the latest audit row if there is one."""
        latest_entry = self.journal.latest("audit")
        if latest_entry is None:
            return tuple(
                self.invoices().selectExpr("count(*)", "max(invoice_ts)").first()
            )
        latest_audit = FileAudit(
            *max(self.journal.read("audit", AUDIT_SCHEMA, since=latest_entry).collect())
        )
        return latest_audit.ledger_invoices, latest_audit.clock

    def start_from(self, invoices: DataFrame, prices: DataFrame) -> "LedgerStore":
        """Initialize a new store from a saved ledger and price list. Does nothing if the store already has entries."""
        if not self.journal.entries():
            self._write_base(invoices, prices)
        return self

    def consolidate(self, min_loads: int = 1) -> None:
        """Compact the store into a new base entry for later reads once at least ``min_loads`` loads have accumulated."""
        base_entry = self.journal.latest("base") or ""
        if sum(entry > base_entry for entry in self.journal.entries()) >= min_loads:
            self._write_base(self.invoices(), self.prices())

    def load(self, order_lines: DataFrame, announced: Iterable[int] = ()) -> None:
        """Load the complete files in ``order_lines`` in ascending ``file_no`` order, skipping those already loaded.

        Files in ``announced`` get an audit row even if they are empty. Raises ``ChangedFileError`` if a loaded
        file is redelivered with different lines, since skipping it would lose data.
        """
        digests_df = compute_file_digests(
            order_lines.select(*ORDER_LINES_SCHEMA), "file_no"
        ).orderBy("file_no")
        incoming_files = merge(
            (FileAudit(*row) for row in digests_df.toLocalIterator()),
            map(FileAudit, sorted(announced)),
        )
        for batch in batched(
            (max(group) for _, group in groupby(incoming_files, attrgetter("file_no"))),
            FILES_PER_LOAD,
        ):
            pending_files = {file.file_no: file for file in batch}
            for loaded_file in self.audit_of(pending_files):
                if pending_files.pop(loaded_file.file_no).digest != loaded_file.digest:
                    raise ChangedFileError(loaded_file.file_no)
            if pending_files:
                self._load_files(
                    order_lines.filter(F.col("file_no").isin(list(pending_files))),
                    list(pending_files.values()),
                )

    def load_records(self, records_df: DataFrame) -> int:
        """Load valid CSV records as one batch, ordered by file name and line number, and return its ``file_no``."""
        (file_no,) = (
            self.audit().selectExpr("coalesce(max(file_no), 0) + 1").collect()[0]
        )
        line_key_columns = {
            "file_no": F.lit(file_no).cast("bigint"),
            "line_seq": F.struct("file_name", "line_no"),
        }
        self.load(records_df.withColumns(line_key_columns))
        return file_no

    def audit_of(self, file_nos: Iterable[int]) -> list[FileAudit]:
        """Return the audit rows for the given files, omitting any that have not been loaded."""
        return sorted(
            FileAudit(*row)
            for row in self.audit()
            .filter(F.col("file_no").isin(list(file_nos)))
            .collect()
        )

    def _write_base(self, invoices: DataFrame, prices: DataFrame) -> None:
        def pad_to_schema(df: DataFrame, schema: Fields) -> DataFrame:
            return conform_to_schema(
                df.unionByName(
                    create_empty_df(self.spark, schema), allowMissingColumns=True
                ),
                schema,
            )

        with self.journal.new_entry() as entry_dir:
            run_concurrently(
                self.spark,
                lambda: _write_by_month(
                    pad_to_schema(invoices, STORED_INVOICES_SCHEMA), f"{entry_dir}/base"
                ),
                lambda: write_parquet(
                    pad_to_schema(prices, STORED_PRICES_SCHEMA), f"{entry_dir}/prices"
                ),
            )

    def _load_files(self, order_lines: DataFrame, files: list[FileAudit]) -> None:
        existing_invoices = self.invoices()
        file_nos = [file.file_no for file in files]
        lines, (size, clock) = run_concurrently(
            self.spark, lambda: offered_lines(order_lines), self.size_and_clock
        )
        with self.journal.new_entry() as entry_dir:
            rejected_df = write_parquet(
                rejected_invoices(lines, existing_invoices), f"{entry_dir}/rejected"
            )
            new_products, cut_points_df, new_invoices = price_accepted(
                accepted_lines(lines, rejected_df), self.products(), file_nos
            )
            invoices, prices, _ = run_concurrently(
                self.spark,
                lambda: _write_by_month(new_invoices, f"{entry_dir}/invoices"),
                lambda: write_parquet(new_products, f"{entry_dir}/prices"),
                lambda: write_parquet(cut_points_df, f"{entry_dir}/cuts"),
            )
            files = _build_file_audits(
                files,
                _compute_file_counts(lines, rejected_df, invoices, prices),
                size,
                clock,
            )
            write_parquet(
                create_small_df(self.spark, files, AUDIT_SCHEMA).coalesce(1),
                f"{entry_dir}/audit",
            )
            for write_view in self.views:
                write_view(
                    PendingLoad(
                        entry_dir,
                        existing_invoices,
                        self.active_invoices(clock),
                        clock,
                        invoices,
                        files,
                    )
                )


def _write_by_month(invoices: DataFrame, path: str) -> DataFrame:
    with_month_df = invoices.withColumn("month", year_month("invoice_ts"))
    return write_partitioned_parquet(
        with_month_df, path, "month", MAX_OPEN_MONTH_WRITERS
    ).drop("month")


def _compute_file_counts(
    lines: DataFrame, rejected_df: DataFrame, invoices: DataFrame, prices: DataFrame
) -> DataFrame:
    """Aggregate each audit counter per file, along with the latest timestamp of the added invoices."""

    def select_counter(
        df: DataFrame,
        counter: str,
        amount_expr: str = "1",
        timestamp_expr: str = "NULL",
    ) -> DataFrame:
        return df.selectExpr(
            "file_no",
            f"'{counter}' AS counter",
            f"{amount_expr} AS amount",
            f"{timestamp_expr} AS moment",
        )

    counters_df = union_tables(
        select_counter(lines, "lines_clean"),
        select_counter(rejected_df, "lines_rejected", amount_expr="line_count"),
        select_counter(rejected_df, "invoices_rejected"),
        select_counter(invoices, "invoices_added", timestamp_expr="invoice_ts"),
        select_counter(
            prices.withColumnRenamed("first_file_no", "file_no"), "products_added"
        ),
    )
    return counters_df.groupBy("file_no", "counter").agg(
        F.sum("amount"), F.max("moment")
    )


def _build_file_audits(
    incoming_files: list[FileAudit],
    counts_df: DataFrame,
    size: int,
    clock: datetime | None,
) -> list[FileAudit]:
    """Build the audit rows for one load, with the ledger's running invoice count and latest invoice timestamp."""
    counts_by_file = defaultdict(dict)
    latest_ts_by_file = {}
    for file_no, counter, amount, invoice_ts in counts_df.collect():
        counts_by_file[file_no][counter] = amount
        if invoice_ts:
            latest_ts_by_file[file_no] = invoice_ts
    audits = []
    for file in incoming_files:
        size += counts_by_file[file.file_no].get("invoices_added", 0)
        clock = max(
            filter(None, [clock, latest_ts_by_file.get(file.file_no)]), default=None
        )
        audits.append(
            file._replace(
                **counts_by_file[file.file_no], ledger_invoices=size, clock=clock
            )
        )
    return audits
