"""Tests for the inbox service on real directories and for prediction serving."""

import os
from itertools import count

import pytest
from tests.samples import make_invoice
from tillwise.ml.score_models import NotTrainedError, train_on_ledger
from tillwise.plans.customers import score_customers
from tillwise.schemas import INVOICES_SCHEMA, create_empty_df
from tillwise.sources.order_csv import EXPECTED_HEADER
from tillwise.sources.tables import read_table
from tillwise.streaming.drop_folders import DropFolders, run_inbox_service
from tillwise.streaming.predictions import PredictionStore


def test_processes_inbox_files_in_order_across_restart(spark, tmp_path):
    inbox_dir = tmp_path / "drop"
    home_dir = str(tmp_path / "home")
    mtimes = count(1_600_000_000)

    def write_inbox_file(path: str, text: str = "") -> None:
        (inbox_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (inbox_dir / path).write_text(text)
        os.utime(inbox_dir / path, (next(mtimes),) * 2)

    # Synthetic orders: 12 invoices for 4 customers over 12 days.
    records = [
        f"{n},{n},P{n % 3},x,{n},2012-01-{n:02d} 09:00:00,2,{n % 4}.0,United Kingdom"
        for n in range(1, 13)
    ]
    write_inbox_file("customer/xgb-early.csv", "0,1.0\n")
    write_inbox_file(
        "invoice/orders [1].csv", "\n".join([EXPECTED_HEADER, *records[:8], "broken"])
    )
    write_inbox_file("invoice/orders 2.txt", "\n".join([EXPECTED_HEADER, *records]))
    write_inbox_file("invoice/notes.pdf")
    write_inbox_file("customer/stat.txt")
    write_inbox_file("customer/train.txt")
    write_inbox_file("customer/kill.txt")
    write_inbox_file("customer/xgb-list.csv", "0,1.0\n1,2\n2,99.0\n")
    assert (
        run_inbox_service(spark, str(inbox_dir), home_dir, poll_seconds=1).log().count()
        == 7
    )

    write_inbox_file("customer/stat.txt")
    resumed_service = run_inbox_service(spark, str(inbox_dir), home_dir)
    assert [row[1:4] for row in resumed_service.log().orderBy("file_no").collect()] == [
        ("not_trained", 0, 0),
        ("ingest", 8, 8),
        ("ingest", 4, 12),
        ("ignored", 0, 12),
        ("score", 4, 12),
        ("train", 32, 12),
        ("stop", 0, 12),
        ("predict", 2, 12),
        ("score", 4, 12),
    ]
    assert {
        row.customer_id: row.found for row in resumed_service.answers().collect()
    } == {1: True, 2: True, 99: False}
    assert resumed_service.listings().count() == 8
    assert [
        row.raw_text
        for row in DropFolders(spark, str(inbox_dir), f"{home_dir}/spool")
        .bad_records()
        .collect()
    ] == ["broken"]
    assert len(list(inbox_dir.glob("*/*"))) == 8


def test_receive_skips_incomplete_and_unreadable_paths_but_accepts_empty_files(
    spark, tmp_path
):
    (tmp_path / "invoice" / "folder.csv").mkdir(parents=True)
    for name in ("at 10:30.csv", "_unfinished.csv", "empty.csv"):
        (tmp_path / "invoice" / name).touch()
    drop_folders = DropFolders(spark, str(tmp_path), f"{tmp_path}/spool")
    with pytest.warns(UserWarning, match="colon"):
        drop_folders.receive()
    assert [row.file_name for row in drop_folders.inbox().files.collect()] == [
        "empty.csv"
    ]


def test_prediction_requests_raise_without_trained_models(spark, tmp_path):
    with pytest.raises(NotTrainedError, match="not trained"):
        PredictionStore(spark, f"{tmp_path}/desk").watch(
            str(tmp_path), create_empty_df(spark, INVOICES_SCHEMA), f"{tmp_path}/models"
        )


def test_training_respects_sample_size(spark, small_dir):
    trained_models = train_on_ledger(
        read_table(spark, small_dir, "saved_invoices"), sample_size=100
    )
    assert trained_models.predictions().dropna().count() == 100
