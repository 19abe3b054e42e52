"""Tests for the ledger and customer scores, using sample orders with hand-computed expected results."""

from decimal import Decimal

import pytest

from tests.samples import make_invoice, make_order_line, with_line_seq
from tillwise.operators.cleaning import CleaningRules, clean_lines
from tillwise.operators.invoices import (
    build_invoices,
    enrich_ledger,
    filter_trailing_window,
)
from tillwise.operators.profiles import SCORING_MEASURES, summarize_customers
from tillwise.operators.scoring import score_listing, with_population_metrics
from tillwise.schemas import INVOICES_SCHEMA, ORDER_LINES_SCHEMA
from tillwise.scratch import materialize

ORDERS = with_line_seq(
    [
        make_order_line("1001", "A", 100, "2011-01-03 06:59", "1", 1),
        make_order_line("1001", "A", 100, "2011-01-03 06:59", "1", 1),
        make_order_line("1001", "POST", 1, "2011-01-03 06:59", "18", 1),
        make_order_line("C1002", "A", -1, "2011-01-04 06:58", "1", 1),
        make_order_line("1003", "B", 51, "2011-01-05 07:00", "2", 2),
        make_order_line("C1004", "B", -1, "2011-01-06 11:59", "2", 2),
        make_order_line("1005", "B", 27, "2011-01-07 12:00", "1", 3),
        make_order_line("C1006", "B", -2, "2011-01-08 19:59", "1", 3),
        make_order_line("1007", "E", 4, "2011-01-09 20:00", "5", 4),
        make_order_line("C1008", "E", -4, "2011-01-10 09:00", "5", 4),
        make_order_line("C1009", "A", -3, "2011-01-11 10:00", "1.5", 5),
        make_order_line("1010", "A", 1, "2011-01-11 11:00", "1", None),
        make_order_line("1011", "A", 1, "2011-01-11 11:00", "1", 6, country="France"),
        make_order_line("1012", "G", 1, "2011-01-11 11:00", "0.009", 1),
    ]
)


@pytest.fixture(scope="module")
def ledger(frame):
    return materialize(
        enrich_ledger(materialize(build_invoices(frame(ORDERS, ORDER_LINES_SCHEMA))))
    )


def test_clean_lines_applies_each_rule_and_is_idempotent(frame):
    cleaned_df = clean_lines(frame(ORDERS, ORDER_LINES_SCHEMA))
    assert sorted(row.line_seq for row in cleaned_df.collect()) == [0, *range(3, 11)]
    assert sorted(clean_lines(cleaned_df).collect()) == sorted(cleaned_df.collect())


def test_country_filter_is_configurable(frame):
    cleaned_df = clean_lines(
        frame(ORDERS, ORDER_LINES_SCHEMA), CleaningRules(country="France")
    )
    assert [row.invoice_no for row in cleaned_df.collect()] == ["1011"]


def test_daypart_and_order_gap_boundaries(ledger):
    rows = ledger.orderBy("invoice_ts").collect()
    assert [row.daypart for row in rows] == [3, 3, 1, 1, 2, 2, 3, 1, 1]
    assert [row.order_gap for row in rows] == [0, 0, 0, 1, 0, 1, 0, 0, 0]


@pytest.mark.parametrize(
    "family", ["bucket_spend_", "daypart_spend_", "weekday_spend_"]
)
def test_spend_breakdown_sums_to_invoice_total(ledger, family):
    for row in ledger.collect():
        assert (
            sum(
                value for name, value in row.asDict().items() if name.startswith(family)
            )
            == row.total
        )


def test_scores_at_cancellation_thresholds_and_after_full_refunds(ledger):
    scores = {
        row.customer_id: (row.recency, row.spent_sum, row.rfmdc)
        for row in score_listing(ledger).collect()
    }
    assert scores == {
        1: (7, 99, 42221),
        2: (4, 100, 32122),
        3: (2, 25, 22343),
        4: (1, 0, 22321),
        5: (0, Decimal("-4.5"), 14431),
    }


def test_cancel_ratio_is_null_when_no_customer_has_net_spend(frame):
    invoices = [
        make_invoice("1", "2011-01-01", 1, 5),
        make_invoice("C1", "2011-01-02", 1, -5),
        make_invoice("2", "2011-01-02", 2, 0),
    ]
    rows = with_population_metrics(
        summarize_customers(frame(invoices, INVOICES_SCHEMA), SCORING_MEASURES)
    ).collect()
    assert [(row.cancel_ratio, row.c) for row in rows] == [(None, 3), (None, 3)]


def test_trailing_window_excludes_invoice_exactly_150_days_old(frame):
    timestamps = {
        "out": "2011-01-01 12:00",
        "in": "2011-01-01 12:00:00.000001",
        "last": "2011-05-31 12:00",
    }
    active_df = filter_trailing_window(
        frame(
            [
                make_invoice(invoice_no, ts, 1, 1)
                for invoice_no, ts in timestamps.items()
            ],
            INVOICES_SCHEMA,
        )
    )
    assert {row.invoice_no for row in active_df.collect()} == {"in", "last"}
