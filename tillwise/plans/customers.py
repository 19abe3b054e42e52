"""Customer-level jobs: profiles, scores and lifetime histories."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.dates import subtract_days, timestamp
from tillwise.operators.cleaning import GOODS_AND_DELIVERY_RULES, filter_valid_lines
from tillwise.operators.invoices import (
    ACTIVE_WINDOW_DAYS,
    build_active_ledger,
    build_invoices,
    enrich_ledger,
    compute_invoice_savings,
    get_latest_invoice_ts,
    filter_by_values,
    get_requested_customers,
    filter_as_of,
    with_order_gaps,
)
from tillwise.operators.joins import lookup
from tillwise.operators.lifetime import (
    flatten_purchase_history,
    collect_purchase_history,
    compute_lifetime_metrics,
    build_price_change_lines,
    count_customer_orders,
    build_order_headers,
    compute_order_price_changes,
    get_recent_purchases,
    with_lifetime_scores,
    with_price_deciles,
)
from tillwise.operators.profiles import (
    COMPACT_LAYOUT_EXPRS,
    FULL_MEASURES,
    BASIC_FEATURES,
    BASIC_MEASURES,
    MONTH_MEASURES,
    build_stat_array_exprs,
    build_profile_exprs,
    summarize_customers,
)
from tillwise.operators.scoring import (
    score_listing,
    with_scores,
    with_population_metrics,
)
from tillwise.plans.ledger import invoice_price_changes
from tillwise.schemas import LABEL_COLUMNS
from tillwise.scratch import materialize, resolve_output_dir
from tillwise.sources.exports import write_csv, write_parquet
from tillwise.sources.tables import read_table

# Default dates for the yearly reports: the trading year's cutoff and the reference date for lookbacks.
YEAR_END_CUTOFF = datetime(2011, 12, 1)
REPORT_DATE = datetime(2012, 1, 1)
# The most recent, most frequent and highest spending customers.
BEST_CLASSES = {"r": 1, "f": 1, "m": 1}


def score_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five scores and the segment code of every active customer in the saved ledger."""
    scores_df = score_listing(read_table(spark, data_dir, "saved_invoices"))
    return write_parquet(scores_df, f"{resolve_output_dir(spark, output_dir)}/scores")


def orders_to_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, price and aggregate raw order lines, then write the score listing for active customers."""
    invoices_df = materialize(
        compute_invoice_savings(read_table(spark, data_dir, "order_lines"))
    )
    return write_parquet(
        score_listing(invoices_df), f"{resolve_output_dir(spark, output_dir)}/scores"
    )


def approx_customer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score listing using sketch-based quartile boundaries, which saves a pass over the customers."""
    return score_listing(
        read_table(spark, data_dir, "saved_invoices"), approximate=True
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active customer's recency, frequency, spend, savings, cancellations, order gaps and discounts."""
    active_ledger_df = build_active_ledger(
        read_table(spark, data_dir, "saved_invoices")
    )
    profiles_df = with_population_metrics(
        summarize_customers(active_ledger_df, BASIC_MEASURES)
    )
    return profiles_df.select("customer_id", "last_invoice_ts", *BASIC_FEATURES)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active customer's full profile, with breakdowns by price bucket, time of day and weekday."""
    active_ledger_df = build_active_ledger(
        read_table(spark, data_dir, "saved_invoices")
    )
    profiles_df = with_population_metrics(
        summarize_customers(active_ledger_df, FULL_MEASURES)
    )
    return profiles_df.selectExpr(
        "customer_id", *build_profile_exprs(COMPACT_LAYOUT_EXPRS)
    )


def yearly_customer_file(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END_CUTOFF
) -> DataFrame:
    """Return each customer's full profile, monthly spend and scores over all invoices up to ``as_of``."""
    invoices_df = materialize(
        filter_as_of(build_invoices(read_table(spark, data_dir, "order_lines")), as_of)
    )
    summaries_df = summarize_customers(
        enrich_ledger(invoices_df), FULL_MEASURES + MONTH_MEASURES, source=invoices_df
    )
    return with_scores(summaries_df).selectExpr(
        "customer_id",
        *build_profile_exprs(COMPACT_LAYOUT_EXPRS),
        *build_stat_array_exprs("month_spend", MONTH_MEASURES),
        *LABEL_COLUMNS,
    )


def tag_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every saved invoice to its customer's current scores, which are null for inactive customers."""
    invoices_df = read_table(spark, data_dir, "saved_invoices")
    scores_df = materialize(
        score_listing(invoices_df).select("customer_id", *LABEL_COLUMNS)
    )
    tagged_df = lookup(invoices_df, scores_df, ["customer_id"], "left")
    return tagged_df.select(
        "invoice_no", "customer_id", "invoice_ts", "total", *LABEL_COLUMNS
    )


def best_customer_invoices(
    spark: SparkSession, data_dir: str, classes: Mapping[str, int] = BEST_CLASSES
) -> DataFrame:
    """Return all saved invoices, with order gaps, for the customer segment defined by ``classes``."""
    invoices_df = read_table(spark, data_dir, "saved_invoices")
    segment_df = materialize(
        filter_by_values(score_listing(invoices_df), **classes).select(
            "customer_id", "rfmdc"
        )
    )
    segment_invoices_df = with_order_gaps(
        lookup(invoices_df, segment_df, ["customer_id"])
    )
    return segment_invoices_df.select(
        "customer_id",
        "rfmdc",
        "invoice_no",
        "invoice_ts",
        "total",
        "savings",
        "order_gap",
    )


def missing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requested customers without a current score: 'unknown' if they have no invoices, else 'lapsed'."""
    invoices_df = read_table(spark, data_dir, "saved_invoices")
    last_invoice_df = invoices_df.groupBy("customer_id").agg(
        F.expr("max(invoice_ts) AS last_invoice_ts")
    )
    is_lapsed = F.col("last_invoice_ts") <= subtract_days(
        timestamp(get_latest_invoice_ts(invoices_df)), ACTIVE_WINDOW_DAYS
    )
    return (
        get_requested_customers(read_table(spark, data_dir, "score_requests"))
        .join(last_invoice_df, "customer_id", "left")
        .filter(F.isnull("last_invoice_ts") | is_lapsed)
        .selectExpr(
            "file_no",
            "customer_id",
            "if(last_invoice_ts IS NULL, 'unknown', 'lapsed') AS reason",
            "last_invoice_ts",
        )
    )


def customer_lifetime(
    spark: SparkSession, data_dir: str, today: datetime = REPORT_DATE
) -> DataFrame:
    """Return each customer's lifetime metrics: purchases, spend, price changes and tenure."""
    return compute_lifetime_metrics(invoice_price_changes(spark, data_dir), today)


def lifetime_rfmd_scores(
    spark: SparkSession, data_dir: str, today: datetime = REPORT_DATE
) -> DataFrame:
    """Score all customers over their full history by recency, purchase interval, spend and price change."""
    return with_lifetime_scores(customer_lifetime(spark, data_dir, today)).select(
        "customer_id", "r", "f", "m", "d"
    )


def orders_per_customer(
    spark: SparkSession, data_dir: str, today: datetime = REPORT_DATE
) -> DataFrame:
    """Count each customer's invoices, overall and since 30 days before ``today``."""
    lines_df = filter_valid_lines(
        read_table(spark, data_dir, "order_lines"), GOODS_AND_DELIVERY_RULES
    )
    return count_customer_orders(build_order_headers(lines_df), today).drop(
        "days_since_last"
    )


def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's last five invoices with time features, plus spend and price reductions per price decile."""
    lines_df = with_price_deciles(
        build_price_change_lines(read_table(spark, data_dir, "order_lines"))
    )
    return get_recent_purchases(compute_order_price_changes(lines_df), lines_df)


def customer_history_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: datetime = REPORT_DATE,
) -> DataFrame:
    """Export one wide CSV row per customer: lifetime metrics, lifetime scores and the last five invoices."""
    lines_df = with_price_deciles(
        build_price_change_lines(read_table(spark, data_dir, "order_lines"))
    )
    orders_df = materialize(compute_order_price_changes(lines_df))
    history_df = collect_purchase_history(get_recent_purchases(orders_df, lines_df))
    customers_df = materialize(
        with_lifetime_scores(compute_lifetime_metrics(orders_df, today)).join(
            history_df, "customer_id"
        )
    )
    write_csv(
        flatten_purchase_history(customers_df),
        f"{resolve_output_dir(spark, output_dir)}/customer_history",
    )
    return customers_df
