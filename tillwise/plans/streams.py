"""Jobs that backfill the streams from archived files and return their final state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwise.scratch import resolve_output_dir
from tillwise.sources.ledger_store import LedgerStore, ViewWriter
from tillwise.sources.tables import read_table, read_saved_state
from tillwise.streaming.ledger import (
    start_order_ingestion,
    keep_order_gaps,
    keep_score_listings,
    get_order_gap_history,
    read_score_listings,
)
from tillwise.streaming.order_files import OrderFileStore
from tillwise.streaming.replay import replay_archive


def _stream_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    from_saved: bool,
    views: Sequence[ViewWriter] = (),
) -> LedgerStore:
    output_root = resolve_output_dir(spark, output_dir)
    store = LedgerStore(spark, f"{output_root}/ledger", views)
    if from_saved:
        store.start_from(*read_saved_state(spark, data_dir))
    landing_dir = f"{output_root}/landing"
    replay_archive(
        read_table(spark, data_dir, "order_lines"),
        "file_no",
        landing_dir,
        lambda: start_order_ingestion(store, landing_dir),
    )
    return store


def stream_ledger_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all order files into the saved ledger and return it, with each invoice's source file."""
    return _stream_orders(spark, data_dir, output_dir, from_saved=True).ledger()


def stream_ingest_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each order file's read, clean, rejected and added counts, and the latest invoice timestamp after it."""
    return (
        _stream_orders(spark, data_dir, output_dir, from_saved=True)
        .audit()
        .drop("digest", "ledger_invoices")
    )


def stream_score_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the history of score listings, with one snapshot after each ingested order file."""
    return read_score_listings(
        _stream_orders(
            spark, data_dir, output_dir, from_saved=True, views=[keep_score_listings]
        )
    )


def stream_price_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the price list incrementally from an empty store, with each product's initial and current quintile."""
    return _stream_orders(spark, data_dir, output_dir, from_saved=False).prices()


def stream_late_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all ingested invoices with a late-arrival flag and their order gap before and after late data."""
    return get_order_gap_history(
        _stream_orders(
            spark, data_dir, output_dir, from_saved=False, views=[keep_order_gaps]
        )
    )


def stream_order_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each raw order file exactly once and report its header validity, record counts and time range."""
    output_root = resolve_output_dir(spark, output_dir)
    store = OrderFileStore(spark, f"{output_root}/intake")
    landing_dir = f"{output_root}/landing"
    replay_archive(
        read_table(spark, data_dir, "order_csv_rows"),
        "file_name",
        landing_dir,
        lambda: store.watch_deliveries(landing_dir),
    )
    return store.report()
