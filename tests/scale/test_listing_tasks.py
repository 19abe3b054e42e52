"""Tests for the partition count used to compute a load's score listings."""

from tests.scale.invoices import make_stored_invoices
from tillwise.operators.invoices import get_latest_invoice_ts
from tillwise.operators.profiles import INVOICES_PER_TASK
from tillwise.sources.ledger_store import FileAudit, PendingLoad
from tillwise.streaming import ledger


def test_partition_count_scales_with_ledger_size(spark, tmp_path, monkeypatch):
    invoices_df = make_stored_invoices(spark).selectExpr("*", "1L AS file_no")
    span_dfs = []
    original_score_spans = ledger.score_spans
    monkeypatch.setattr(
        ledger,
        "score_spans",
        lambda *args: span_dfs.append(args[0]) or original_score_spans(*args),
    )
    audit = FileAudit(
        1,
        ledger_invoices=12 * INVOICES_PER_TASK,
        clock=get_latest_invoice_ts(invoices_df),
    )
    ledger.keep_score_listings(
        PendingLoad(
            str(tmp_path),
            invoices_df.limit(0),
            invoices_df.limit(0),
            None,
            invoices_df,
            [audit],
        )
    )
    assert spark.read.parquet(f"{tmp_path}/listings").count() == 6
    assert span_dfs[0].rdd.getNumPartitions() == 12
