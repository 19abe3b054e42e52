"""Tests for order and request files, exports, backups and the underlying journal."""

from pathlib import Path

import pytest

from tests.samples import CSV_RECORD_CASES, make_invoice
from tillwise.operators.invoices import enrich_ledger
from tillwise.plans.customers import customer_history_file
from tillwise.schemas import (
    INITIAL_PRICES_SCHEMA,
    INVOICES_SCHEMA,
    LEDGER_SCHEMA,
    TEXT_LINES_SCHEMA,
)
from tillwise.sources.backup import restore_backup, save_backup
from tillwise.sources.exports import write_parquet
from tillwise.sources.order_csv import (
    EXPECTED_HEADER,
    validate_file_headers,
    with_line_numbers,
    read_text,
    split_records,
)
from tillwise.sources.request_files import read_requests, write_requests


def test_split_records_assigns_status_and_keeps_raw_text_of_invalid_records(frame):
    raw_lines = [EXPECTED_HEADER, *CSV_RECORD_CASES]
    lines_df = frame(
        [
            {"file_name": "a.csv", "line_no": n, "raw_text": text}
            for n, text in enumerate(raw_lines)
        ],
        TEXT_LINES_SCHEMA,
    )
    valid, invalid = (
        df.orderBy("line_no").collect()
        for df in split_records(lines_df, validate_file_headers(lines_df))
    )
    assert {raw_lines[row.line_no]: "good" for row in valid} | {
        row.raw_text: row.status for row in invalid
    } == CSV_RECORD_CASES
    assert (valid[1].description, valid[1].customer_id) == (
        'A "B", C',
        999_999_999_999_999_999,
    )
    assert set(valid[2][2:]) == {None}


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    for file_name, newline in {"a b+c%41.csv": "\n", "windows.csv": "\r\n"}.items():
        (tmp_path / file_name).write_bytes(
            "".join(f"{line_no}{newline}" for line_no in range(1, 2001)).encode()
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1500)
    try:
        text_df = read_text(spark.read, str(tmp_path))
        assert text_df.select("split").distinct().count() > 3
        rows = with_line_numbers(text_df).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 4000 and {row.file_name for row in rows} == {
        "a b+c%41.csv",
        "windows.csv",
    }
    assert all(row.line_no == int(row.raw_text) for row in rows)


def test_request_ids_round_trip_without_precision_loss(spark, frame, tmp_path):
    ids = [-4, 0, 17, 2**53 + 1, 2**63 - 1]
    write_requests(
        frame([{"customer_id": x} for x in ids], {"customer_id": "bigint"}),
        f"{tmp_path}/request",
    )
    assert "2,17.0\n" in "".join(
        part.read_text() for part in tmp_path.glob("request/*.csv")
    )
    rows = read_requests(spark, f"{tmp_path}/request").collect()
    assert sorted((row.list_pos, row.customer_id) for row in rows) == list(
        enumerate(ids)
    )


def test_read_requests_parses_integral_ids_and_nulls_invalid_ids(spark, tmp_path):
    (tmp_path / "xgb-a.csv").write_text("0,12\n1,13.0\n2,\n3,14.5\n4,nan\n5\n")
    assert [
        row.customer_id for row in read_requests(spark, str(tmp_path)).collect()
    ] == [12, 13, None, None, None, None]


def test_export_fails_if_path_exists(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_parquet(spark.range(1), str(tmp_path))
    assert (tmp_path / "precious.txt").read_text() == "keep"


def test_restore_returns_empty_tables_when_backup_is_missing(spark, tmp_path):
    restored = restore_backup(spark, f"{tmp_path}/nothing")
    assert (restored.ledger.count(), restored.prices.count(), restored.clock) == (
        0,
        0,
        None,
    )
    assert dict(restored.ledger.dtypes) == LEDGER_SCHEMA


@pytest.mark.parametrize("as_csv", [False, True])
def test_backup_round_trips_strings_and_replaces_previous_backup(
    spark, frame, tmp_path, as_csv
):
    keys = ["007", "7", " 7 ", "", 'a,"b"', "two\nlines", "é"]
    ledger_df = enrich_ledger(
        frame(
            [
                make_invoice(key, "2011-03-13 02:30:00.000001", 1, "1.0001")
                for key in keys
            ],
            INVOICES_SCHEMA,
        )
    )
    prices_df = frame(
        [{"stock_code": key, "initial_price": 2} for key in keys], INITIAL_PRICES_SCHEMA
    )
    save_backup(ledger_df.limit(1), prices_df.limit(1), str(tmp_path), not as_csv)
    save_backup(ledger_df, prices_df, str(tmp_path), as_csv)
    restored = restore_backup(spark, str(tmp_path))
    assert sorted(restored.ledger.collect()) == sorted(ledger_df.collect())
    assert sorted(restored.prices.collect()) == sorted(prices_df.collect())


def test_customer_history_export_flattens_arrays_into_columns(
    spark, awkward_dir, tmp_path
):
    customers_df = customer_history_file(spark, awkward_dir, str(tmp_path))
    exported_df = spark.read.csv(f"{tmp_path}/customer_history", header=True)
    assert len(exported_df.columns) == 141 and {"inv1_total", "inv5_spend_10"} < set(
        exported_df.columns
    )
    expected_totals = {
        str(row.customer_id): str(row.inv_total[1]) for row in customers_df.collect()
    }
    assert {
        row.customer_id: row.inv2_total for row in exported_df.collect()
    } == expected_totals
