"""Tests for streaming ingestion: parity with a sequential Python reference, restarts and failure recovery."""

from collections import Counter
from datetime import datetime
from math import ceil

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, run_reference_sql
from tests.samples import (
    make_edge_case_tables,
    make_order_line,
    with_line_seq,
    write_tables,
)
from tillwise.operators.cleaning import FEE_CODES
from tillwise.plans.streams import stream_ledger_ingest, stream_order_files
from tillwise.plans.streams_sql import ORDER_FILE_REPORT
from tillwise.schemas import BUCKET_SPEND_COLUMNS, BUSINESS_COLUMNS, ORDER_LINES_SCHEMA
from tillwise.sources import ledger_store
from tillwise.sources.ledger_store import LedgerStore
from tillwise.sources.order_csv import EXPECTED_HEADER
from tillwise.sources.tables import TABLE_SCHEMAS
from tillwise.streaming.ledger import (
    start_order_ingestion,
    keep_order_gaps,
    get_order_gap_history,
)
from tillwise.streaming.order_files import OrderFileStore


def load_sequentially(lines: list[dict]) -> dict[str, tuple]:
    """Load files one at a time and return each accepted invoice's file number and spend per price bucket."""
    ledger, prices = {}, {}
    for file_no in sorted({row["file_no"] for row in lines}):
        valid_lines = {}
        for row in lines:
            is_complete = all(
                value is not None
                for name, value in row.items()
                if name != "description"
            )
            if (
                row["file_no"] != file_no
                or not is_complete
                or row["invoice_no"] in ledger
            ):
                continue
            if (
                row["country"] == "United Kingdom"
                and row["stock_code"] not in FEE_CODES
                and row["unit_price"] * 100 >= 1
            ):
                valid_lines.setdefault(
                    tuple(row[name] for name in BUSINESS_COLUMNS), row
                )
        for row in sorted(
            valid_lines.values(), key=lambda row: (row["invoice_ts"], row["line_seq"])
        ):
            prices.setdefault(row["stock_code"], row["unit_price"])
        for row in valid_lines.values():
            initial_price = prices[row["stock_code"]]
            bucket = ceil(
                5
                * sum(
                    (price < initial_price) + (price <= initial_price)
                    for price in prices.values()
                )
                / (2 * len(prices))
            )
            _, spend = ledger.setdefault(row["invoice_no"], (file_no, [0] * 5))
            spend[bucket - 1] += row["quantity"] * row["unit_price"]
    return ledger


def test_batch_load_matches_sequential_load(spark, frame, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger_store, "FILES_PER_LOAD", 3)
    lines = make_edge_case_tables(seed=1)["order_lines"]
    store = LedgerStore(spark, tmp_path)
    store.load(frame(lines, ORDER_LINES_SCHEMA))
    store.consolidate()
    store.load(frame(lines, ORDER_LINES_SCHEMA))
    rows = store.invoices().collect()
    assert {
        row.invoice_no: (row.file_no, [row[name] for name in BUCKET_SPEND_COLUMNS])
        for row in rows
    } == load_sequentially(lines)
    audit_rows = store.audit().collect()
    assert len(rows) == sum(row.invoices_added for row in audit_rows)
    rejected_counts = Counter(row.file_no for row in store.rejected().collect())
    assert all(
        rejected_counts[row.file_no] == row.invoices_rejected for row in audit_rows
    )


def test_failed_batch_is_retried_and_late_invoice_updates_next_order_gap(
    spark, frame, tmp_path
):
    def write_landing_file(*lines):
        frame(with_line_seq(lines), ORDER_LINES_SCHEMA).write.parquet(
            f"{tmp_path}/landing/{lines[0]['file_no']}"
        )

    def run_ingestion(*views):
        store = LedgerStore(spark, f"{tmp_path}/store", [keep_order_gaps, *views])
        start_order_ingestion(store, f"{tmp_path}/landing").awaitTermination()
        return store

    def fail_before_commit(load):
        raise OSError("made-up failure just before the commit")

    write_landing_file(
        make_order_line("1", "A", 1, "2011-01-01", "2", 7),
        make_order_line("3", "A", 1, "2011-01-31", "3", 7),
    )
    run_ingestion()
    write_landing_file(
        make_order_line("2", "A", 1, "2011-01-21", "1", 7, file_no=2),
        make_order_line("3", "B", 9, "2011-01-31", "9", 7, file_no=2),
    )
    with pytest.raises(StreamingQueryException):
        run_ingestion(fail_before_commit)
    assert LedgerStore(spark, f"{tmp_path}/store").invoices().count() == 2

    run_ingestion()
    store = run_ingestion()
    gaps = {
        row.invoice_no: (row.is_late, row.gap_on_arrival, row.order_gap)
        for row in get_order_gap_history(store).collect()
    }
    assert gaps == {"1": (False, 0, 0), "2": (True, 20, 20), "3": (False, 30, 10)}
    assert [
        (row.stock_code, row.initial_price) for row in store.prices().collect()
    ] == [("A", 2)]
    assert sorted(
        (row.file_no, row.invoices_rejected) for row in store.audit().collect()
    ) == [(1, 0), (2, 1)]


def test_late_part_of_loaded_file_raises_instead_of_losing_data(spark, frame, tmp_path):
    lines = with_line_seq(
        make_order_line(str(number), "A", 1, "2011-01-01", "2", 7)
        for number in range(3)
    )
    store = LedgerStore(spark, tmp_path)
    store.load(frame(lines[:2], ORDER_LINES_SCHEMA))
    with pytest.raises(ValueError, match="parts together"):
        store.load(frame(lines[2:], ORDER_LINES_SCHEMA))


def order_file(number: int, item: int) -> list[dict]:
    return with_line_seq(
        [make_order_line(str(item), "A", 1, "2011-01-01", "2", 7, file_no=number)]
    )


def text_file(number: int, item: int) -> list[dict]:
    raw_lines = [
        EXPECTED_HEADER,
        f"0,{item},A,x,1,2012-01-05 08:00:00,2,7.0,United Kingdom",
    ]
    return [
        {"file_name": f"{number}.csv", "line_no": line_no, "raw_text": text}
        for line_no, text in enumerate(raw_lines)
    ]


def make_request_file(number: int, item: int) -> list[dict]:
    return [{"file_no": number, "list_pos": 0, "customer_id": item}]


@pytest.mark.parametrize(
    "job, table, file, keys",
    [
        (stream_ledger_ingest, "order_lines", order_file, {"file_no": [1, 2]}),
        (
            stream_order_files,
            "order_csv_rows",
            text_file,
            {"file_name": ["1.csv", "2.csv"]},
        ),
    ],
)
def test_restart_ingests_new_files_and_rejects_late_parts(
    spark, frame, tmp_path_factory, job, table, file, keys
):
    output_dir = str(tmp_path_factory.mktemp("state"))

    def run_job(rows):
        return job(
            spark,
            write_tables(tmp_path_factory.mktemp("archive"), **{table: rows}),
            output_dir,
        )

    run_job(file(1, item=1))
    assert (
        run_job(file(2, item=2)).select(*keys).orderBy(*keys).toArrow().to_pydict()
        == keys
    )
    with pytest.raises(ValueError, match="parts together"):
        run_job(file(2, item=3))
    frame(file(2, item=3), TABLE_SCHEMAS[table]).write.parquet(
        f"{output_dir}/landing/late"
    )
    with pytest.raises(StreamingQueryException, match="parts together"):
        run_job([])


def test_load_appends_only_new_rows_and_reads_prune_old_partitions(
    spark, frame, tmp_path
):
    store = LedgerStore(spark, tmp_path)
    store.load(
        frame(
            with_line_seq([make_order_line("1", "A", 1, "2011-01-01", "2", 7)]),
            ORDER_LINES_SCHEMA,
        )
    )
    store.load(
        frame(
            with_line_seq(
                make_order_line("2", code, 1, "2011-12-01", "3", 7, file_no=2)
                for code in "AB"
            ),
            ORDER_LINES_SCHEMA,
        )
    )
    assert [
        row.stock_code
        for row in spark.read.parquet(f"{store.journal.latest()}/prices").collect()
    ] == ["B"]
    assert sorted(
        store.prices().select("stock_code", "entry_bucket", "price_bucket").collect()
    ) == [
        ("A", 3, 2),
        ("B", 4, 4),
    ]
    # Corrupt the January partition so that any query that reads it fails.
    (january_file,) = tmp_path.glob("*/invoices/month=201101/*.parquet")
    january_file.write_bytes(b"not parquet")
    assert store.size_and_clock() == (2, datetime(2011, 12, 1))
    assert [
        row.invoice_no for row in store.active_invoices(datetime(2011, 12, 1)).collect()
    ] == ["2"]


def test_backfill_retry_is_idempotent_after_files_have_landed(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(OrderFileStore, "watch_deliveries", None)
        stream_order_files(spark, awkward_dir, str(tmp_path))
    report_df = stream_order_files(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        report_df.toArrow(), run_reference_sql(ORDER_FILE_REPORT, awkward_dir)
    )


def test_text_files_are_ingested_once_and_malformed_file_does_not_stop_stream(
    spark, tmp_path
):
    input_dir = tmp_path / "orders"
    input_dir.mkdir()
    record = "0,1,A,x,1,2012-01-05 08:00:00,2,7.0,United Kingdom"
    (input_dir / "first one.csv").write_text(
        f"{EXPECTED_HEADER}\n{record}\n\ncut,off\n"
    )
    (input_dir / "semicolons.txt").write_text(
        f"{EXPECTED_HEADER}\n{record}\n".replace(",", ";")
    )
    (input_dir / "old.bak").write_text(f"{EXPECTED_HEADER}\n{record}\n")
    OrderFileStore(spark, f"{tmp_path}/intake").watch_text_files(
        str(input_dir)
    ).awaitTermination()
    (input_dir / "header.csv").write_text(EXPECTED_HEADER)
    store = OrderFileStore(spark, f"{tmp_path}/intake")
    store.watch_text_files(str(input_dir)).awaitTermination()

    assert sorted(row[:4] for row in store.report().collect()) == [
        ("first one.csv", True, 1, 1),
        ("header.csv", True, 0, 0),
        ("semicolons.txt", False, 0, 1),
    ]
    assert [
        (row.file_name, row.line_no, row.customer_id) for row in store.lines().collect()
    ] == [("first one.csv", 2, 7)]
    assert sorted(
        (row.line_no, row.status) for row in store.bad_records().collect()
    ) == [(2, "bad_header"), (4, "bad_shape")]
