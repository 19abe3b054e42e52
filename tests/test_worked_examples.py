"""Tests for the jobs on a small synthetic retail dataset with hand-calculated expected values."""

from datetime import date, datetime
from decimal import Decimal
from math import sqrt
from statistics import correlation

import pytest

from tests.samples import make_invoice, make_order_line, with_line_seq, write_tables
from tillwise.plans import customers, lines, models, reports, streams

# Initial prices are A=10, B=20 and C=30. Invoice 2 has a delivery charge and spans both files.
ORDER_LINES = [
    make_order_line("1", "A", 2, "2011-01-03 10:00", "10", 1),
    make_order_line("1", "A", 2, "2011-01-03 10:00", "10", 1),
    make_order_line("1", "B", 1, "2011-01-03 10:00", "20", 1),
    make_order_line("2", "A", 5, "2011-12-05 10:00", "8", 1),
    make_order_line("2", "POST", 1, "2011-12-05 10:00", "5", 1),
    make_order_line("2", "B", 1, "2011-12-05 10:00", "20", 1, file_no=2),
    make_order_line("3", "B", 5, "2011-12-06 14:00", "22", 2, file_no=2),
    make_order_line("C4", "B", -1, "2011-12-07 14:00", "22", 2, file_no=2),
    make_order_line("5", "C", 1, "2011-01-04 14:00", "30", 3),
    make_order_line("6", "A", 1, "2011-02-01", "0", 3),
    make_order_line("7", None, -3, "2011-02-01", "1", 3),
    make_order_line("8", "A", 1, "2011-02-01", "0", None),
    make_order_line("9", "A", -1, "2010-02-01", "1", 3, country="France"),
]


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    saved_invoices = [
        ("S1", "2010-03-01", 1),
        ("S2", "2010-08-20", 1),
        ("S3", "2010-10-01", 1),
        ("S4", "2010-04-01", 4),
    ]
    requests = [(1, 1), (1, 4), (1, 9), (1, None), (1, 4), (2, 4)]
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        order_lines=with_line_seq(ORDER_LINES),
        saved_invoices=[make_invoice(*fields, total=5) for fields in saved_invoices],
        saved_prices=[
            {"stock_code": code, "initial_price": Decimal(price)}
            for code, price in [("A", 50), ("Z", 1)]
        ],
        score_requests=[
            {"file_no": file_no, "customer_id": customer_id}
            for file_no, customer_id in requests
        ],
        customer_panel=[
            {
                "snapshot_date": date(2009, 6, day),
                "customer_id": customer_id,
                "m": customer_id,
                **dict.fromkeys("rfdc", 1),
            }
            for day in (1, 2)
            for customer_id in (1, 2)
        ],
    )


@pytest.fixture
def rows(spark, shop):
    """Return a helper that runs a job, filters it and collects the selected columns as sorted tuples."""

    def run_job(job, columns: str, where: str = "true", **options) -> list[tuple]:
        return sorted(
            map(
                tuple,
                job(spark, shop, **options)
                .filter(where)
                .select(*columns.split())
                .collect(),
            )
        )

    return run_job


def test_each_cleaning_rule_drops_one_line(rows):
    assert rows(lines.cleaning_funnel, "step lines_left") == list(
        enumerate([13, 12, 11, 10, 9, 8, 7])
    )
    assert rows(lines.suspect_lines, "invoice_no zero_price stray_negative") == [
        ("6", True, False),
        ("7", False, True),
    ]


def test_extend_price_list_is_idempotent(rows, tmp_path):
    columns = "stock_code initial_price price_bucket is_new"
    output_dir = str(tmp_path)
    expected = [
        ("A", 50, 5, False),
        ("B", 20, 2, True),
        ("C", 30, 4, True),
        ("Z", 1, 1, False),
    ]
    assert rows(lines.extend_price_list, columns, output_dir=output_dir) == expected
    assert rows(lines.extend_price_list, columns, output_dir=output_dir) == [
        (*row[:3], False) for row in expected
    ]


def test_basket_quantities_price_changes_and_bestsellers(rows):
    invoice_filter = "invoice_no = '2'"
    quantities = rows(
        lines.basket_quantities, "stock_code quantity basket_size", invoice_filter
    )
    assert quantities == [("A", 5, 3), ("B", 1, 3), ("POST", 1, 3)]
    assert rows(
        lines.basket_price_changes, "stock_code price_change", invoice_filter
    ) == [("A", -0.2), ("B", 0), ("POST", 0)]
    expected_vectors = {
        "1": [1, 2],
        "2": [1, 5],
        "3": [5, 0],
        "5": [0, 0],
        "C4": [-1, 0],
    }
    actual = rows(
        lines.bestseller_baskets, "invoice_no stock_code quantity", products=2
    )
    assert actual == [
        (invoice_no, ["B", "A"], vector)
        for invoice_no, vector in expected_vectors.items()
    ]


def test_drill_down_filters_by_subject_as_of_time_and_window(rows):
    params = {"kind": "product", "subject": "B", "as_of": datetime(2011, 12, 7)}
    anchor_ts = datetime(2011, 12, 6, 14)
    actual = rows(
        lines.order_drill_down, "invoice_no invoice_total anchor_ts", **params, months=1
    )
    assert actual == [("2", 60, anchor_ts), ("3", 110, anchor_ts)]
    assert rows(lines.order_drill_down, "invoice_no", kind="customer", subject="2") == [
        ("3",),
        ("C4",),
    ]


def test_lifetime_metrics_include_delivery_charges(rows):
    lifetime_metrics = rows(
        customers.customer_lifetime,
        "customer_id spent_sum days_since_last purchase_interval",
    )
    assert lifetime_metrics == [(1, 105, 26, 181), (2, 88, 24, 12.5), (3, 30, 361, 361)]
    assert rows(customers.lifetime_rfmd_scores, "customer_id r f m") == [
        (1, 3, 2, 1),
        (2, 4, 1, 3),
        (3, 1, 4, 4),
    ]
    assert rows(customers.orders_per_customer, "*") == [(1, 2, 1), (2, 2, 2), (3, 1, 0)]


def test_purchase_history_starts_with_latest_invoice(rows):
    # Of the eight paid prices, 5 is in decile 1, 8 in decile 2, 10 in decile 4 and 20 in decile 5.
    columns = "slot invoice_no month weekday hour total spend_1 spend_2 spend_4 spend_5 change_2"
    assert rows(customers.purchase_history, columns, "customer_id = 1") == [
        (1, "2", 12, 0, 10, 65, 5, 40, 0, 20, 0.2),
        (2, "1", 1, 0, 10, 40, 0, 0, 20, 20, 0),
    ]


def test_sales_by_calendar(rows):
    assert rows(
        reports.sales_by_calendar,
        "label invoice_count total_sum",
        "grain NOT IN ('day', 'month')",
    ) == [
        ("10", 2, 100),
        ("14", 3, 118),
        ("2011 - Dec", 3, 148),
        ("2011 - Jan", 2, 70),
        ("Monday", 2, 100),
        ("Tuesday", 2, 140),
        ("Wednesday", 1, -22),
    ]


def test_savings_by_month_and_bucket(rows):
    # December's invoices have savings of -10, 10 and -2.
    standard_error = sqrt((204 - 4 / 3) / 2 / 3)
    january, december = rows(
        reports.savings_by_month, "year_month savings_mean savings_low savings_high"
    )
    assert january == (201101, 0, 0, 0) and december == pytest.approx(
        (201112, -2 / 3, -2 / 3 - standard_error, -2 / 3 + standard_error)
    )
    assert rows(reports.savings_by_bucket, "*") == [
        (1, -10, -2),
        (2, 0, 0),
        (3, 8, 1.6),
        (4, 0, 0),
        (5, 0, 0),
    ]


def test_score_migration_counts_retained_new_and_churned_customers(rows):
    transitions = rows(
        reports.score_migration,
        "score from_class to_class customers",
        "score IN ('c', 'm')",
    )
    assert transitions == [
        ("c", 0, 3, 1),
        ("c", 1, 0, 1),
        ("c", 1, 1, 1),
        ("m", 0, 2, 1),
        ("m", 2, 4, 1),
        ("m", 4, 0, 1),
    ]


def test_box_plot_statistics_and_correlations(rows):
    assert rows(reports.spend_box_stats, "*", "subject IN ('total', 'unit_price')") == [
        ("total", 0, 5, 30, 40, 65, -22, 110, 0),
        ("unit_price", 0, 8, 9.5, 20, 22, 5, 30, 0),
    ]
    (actual,) = rows(
        reports.invoice_correlations,
        "pair_count correlation",
        "var_a = 'total' AND var_b = 'hour'",
    )
    assert actual == pytest.approx(
        (5, correlation([40, 65, 110, -22, 30], [10, 10, 14, 14, 14]))
    )


def test_stratified_folds_split_each_class_newest_first(rows):
    folds = rows(models.stratified_folds, "snapshot_date customer_id fold_r fold_m")
    assert [row[2:] for row in folds] == [(1, 1), (2, 1), (0, 0), (0, 0)]


def test_per_file_score_refresh_uses_saved_prices(rows):
    assert rows(
        streams.stream_score_refresh, "file_no customer_id spent_sum savings_sum rfmdc"
    ) == [
        (1, 1, 40, -210, 23331),
        (2, 1, 40, -210, 34441),
        (2, 2, 88, 8, 12223),
    ]
