"""Tests that each deterministic job matches its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, run_reference_sql
from tillwise.plans import (
    customers,
    customers_sql,
    lines,
    lines_sql,
    models,
    models_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL = {
    lines.read_order_csv: lines_sql.PARSED_RECORDS,
    lines.clean_order_lines: lines_sql.CLEAN_LINES,
    lines.cleaning_funnel: lines_sql.CLEANING_FUNNEL,
    lines.suspect_lines: lines_sql.SUSPECT_LINES,
    lines.line_column_profile: lines_sql.COLUMN_PROFILE,
    lines.chronological_lines: lines_sql.CHRONOLOGICAL_LINES,
    lines.price_list: lines_sql.PRICE_LIST,
    lines.extend_price_list: lines_sql.EXTENDED_PRICE_LIST,
    lines.priced_lines: lines_sql.PRICED_LINES,
    lines.dearest_product_lines: lines_sql.DEAREST_PRODUCT_LINES,
    lines.order_drill_down: lines_sql.BUSIEST_SUBJECT_LINES,
    lines.line_price_deciles: lines_sql.LINE_PRICE_DECILES,
    lines.basket_quantities: lines_sql.BASKET_QUANTITIES,
    lines.basket_price_changes: lines_sql.BASKET_PRICE_CHANGES,
    lines.bestseller_baskets: lines_sql.BESTSELLER_BASKETS,
    customers.score_customers: customers_sql.SAVED_SCORES,
    customers.orders_to_scores: customers_sql.ORDER_SCORES,
    customers.customer_profile: customers_sql.LIGHT_PROFILES,
    customers.customer_features: customers_sql.FULL_PROFILES,
    customers.yearly_customer_file: customers_sql.YEARLY_PROFILES,
    customers.tag_invoices: customers_sql.TAGGED_INVOICES,
    customers.best_customer_invoices: customers_sql.BEST_CUSTOMER_INVOICES,
    customers.missing_customers: customers_sql.MISSING_CUSTOMERS,
    customers.customer_lifetime: customers_sql.LIFETIMES,
    customers.lifetime_rfmd_scores: customers_sql.LIFETIME_SCORES,
    customers.orders_per_customer: customers_sql.ORDER_COUNTS,
    customers.purchase_history: customers_sql.PURCHASE_HISTORY,
    customers.customer_history_file: customers_sql.CUSTOMER_HISTORIES,
    reports.lines_by_country: reports_sql.LINES_BY_COUNTRY,
    reports.sales_by_calendar: reports_sql.SALES_BY_CALENDAR,
    reports.savings_by_month: reports_sql.SAVINGS_BY_MONTH,
    reports.savings_by_bucket: reports_sql.SAVINGS_BY_BUCKET,
    reports.shipments_by_month: reports_sql.SHIPMENTS_BY_MONTH,
    reports.product_sales: reports_sql.PRODUCT_SALES,
    reports.sales_by_segment: reports_sql.SALES_BY_SEGMENT,
    reports.score_migration: reports_sql.SCORE_MIGRATION,
    reports.describe_orders: reports_sql.ORDER_STATISTICS,
    reports.spend_box_stats: reports_sql.BOX_STATISTICS,
    reports.sales_histograms: reports_sql.SALES_HISTOGRAMS,
    reports.histograms_by_spend_score: reports_sql.HISTOGRAMS_BY_SPEND_SCORE,
    reports.invoice_correlations: reports_sql.INVOICE_CORRELATIONS,
    streams.stream_ledger_ingest: streams_sql.STREAMED_LEDGER,
    streams.stream_ingest_audit: streams_sql.INGEST_AUDIT,
    streams.stream_score_refresh: streams_sql.SCORES_AFTER_EACH_FILE,
    streams.stream_price_list: streams_sql.STREAMED_PRICES,
    streams.stream_late_invoices: streams_sql.LATE_INVOICES,
    streams.stream_order_files: streams_sql.ORDER_FILE_REPORT,
    models.stratified_folds: models_sql.STRATIFIED_FOLDS,
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run all selected cases concurrently, since a single job on small tables cannot saturate the cores."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(job, data_dir):
        return job(spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["tables"]): pool.submit(
            run_job, case["job"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_job_matches_sql(request, results, job, tables):
    assert_same_rows(
        results[job, tables].result(),
        run_reference_sql(REFERENCE_SQL[job], request.getfixturevalue(tables)),
    )
