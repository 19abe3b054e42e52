"""Sales reports and distributions computed from raw order lines."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.concurrency import map_concurrently, run_concurrently
from tillwise.functions.amounts import safe_divide
from tillwise.functions.dates import weekday_name, year_month, format_year_month
from tillwise.operators.baskets import compute_product_totals
from tillwise.operators.cleaning import (
    GOODS_AND_DELIVERY_RULES,
    clean_lines,
    prepare_invoice_lines,
    filter_valid_lines,
)
from tillwise.operators.invoices import (
    ACTIVE_WINDOW_DAYS,
    build_invoices,
    compute_invoice_savings,
    compute_invoice_totals,
    get_latest_invoice_ts,
    aggregate_invoices,
    filter_as_of,
    with_order_gaps,
)
from tillwise.operators.joins import join_group_summary, lookup
from tillwise.operators.lifetime import (
    count_customer_orders,
    build_order_headers,
    compute_order_totals,
)
from tillwise.operators.ordering import with_global_position
from tillwise.operators.pricing import get_initial_prices
from tillwise.operators.profiles import SCORING_MEASURES, summarize_customers
from tillwise.operators.ranking import unpivot_measures
from tillwise.operators.scoring import (
    count_class_transitions,
    score_listing,
    with_scores,
)
from tillwise.operators.statistics import (
    approximate_percentiles,
    compute_box_plot_stats,
    compute_correlations,
    compute_summary_stats,
    histograms,
    union_tables,
)
from tillwise.plans.customers import REPORT_DATE, YEAR_END_CUTOFF
from tillwise.plans.ledger import invoice_price_changes
from tillwise.schemas import PRICE_BUCKETS, create_small_df
from tillwise.scratch import materialize
from tillwise.sources.tables import read_table

# HyperLogLog sketches use 2 ** SKETCH_BITS registers, for a standard error of 0.4%.
SKETCH_BITS = 16


def lines_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw lines per country, with each country's share and rank, to identify the main markets."""
    lines = read_table(spark, data_dir, "order_lines").filter("country IS NOT NULL")
    counts = lines.groupBy("country").agg(F.expr("count(invoice_no) AS line_count"))
    ranked_df = with_global_position(
        counts, [F.desc("line_count"), "country"], "size_rank", start=1
    )
    with_total_df = join_group_summary(
        ranked_df, ranked_df.selectExpr("sum(line_count) AS total")
    )
    return with_total_df.select(
        "country",
        "line_count",
        safe_divide("line_count", "total").alias("share"),
        F.col("size_rank").cast("int"),
    )


def sales_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoice count, revenue and mean invoice value by hour, weekday, day of month, month and year-month."""
    invoices = compute_invoice_totals(read_table(spark, data_dir, "order_lines"))
    grains = {
        grain: F.expr(f"{grain}(invoice_ts)")
        for grain in ("hour", "weekday", "day", "month")
    }
    grains["year_month"] = year_month("invoice_ts")
    label = (
        F.when(F.col("grain") == "weekday", weekday_name("period"))
        .when(F.col("grain") == "year_month", format_year_month("period"))
        .otherwise(F.format_string("%02d", "period"))
    )
    return (
        invoices.withColumns(grains)
        .unpivot("total", list(grains), "grain", "period")
        .groupBy("grain", "period")
        .agg(
            label.alias("label"),
            F.expr("count(*) AS invoice_count"),
            F.expr("sum(total) AS total_sum"),
            F.expr("double(sum(total)) / count(*) AS total_mean"),
        )
    )


def savings_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly cost of discounts: the total, and the mean per invoice plus or minus one standard error."""
    invoices = compute_invoice_savings(read_table(spark, data_dir, "order_lines"))
    mean_expr = "double(sum(savings)) / count(*)"
    std_error_expr = "stddev_samp(savings) / sqrt(count(*))"
    return invoices.groupBy(year_month("invoice_ts").alias("year_month")).agg(
        F.expr("count(*) AS invoice_count"),
        F.expr("sum(savings) AS savings_sum"),
        F.expr(f"{mean_expr} AS savings_mean"),
        F.expr(f"{mean_expr} - {std_error_expr} AS savings_low"),
        F.expr(f"{mean_expr} + {std_error_expr} AS savings_high"),
    )


def savings_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and per-invoice savings by price quintile, to show which price ranges are discounted."""
    bucket_structs = ", ".join(
        f"""struct({bucket} AS price_bucket, coalesce(sum(bucket_savings_{bucket}), 0) AS savings_sum,
            double(sum(bucket_savings_{bucket})) / count(*) AS savings_mean)"""
        for bucket in PRICE_BUCKETS
    )
    invoices = build_invoices(read_table(spark, data_dir, "order_lines"))
    return invoices.selectExpr(f"array({bucket_structs}) AS buckets").selectExpr(
        "inline(buckets)"
    )


def shipments_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invoices without cancellations by month of the year, to show seasonality."""
    shipped_invoices = compute_invoice_totals(
        read_table(spark, data_dir, "order_lines")
    ).filter("cancelled_amount = 0")
    return shipped_invoices.groupBy(F.expr("month(invoice_ts) AS month")).agg(
        F.expr("count(*) AS shipments")
    )


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, units sold and mean selling price for each product and delivery charge."""
    return compute_product_totals(
        clean_lines(
            read_table(spark, data_dir, "order_lines"), GOODS_AND_DELIVERY_RULES
        )
    ).drop("was_sold")


def sales_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue, savings and cancellations by current segment. Inactive customers get code 0."""
    invoices = materialize(
        compute_invoice_savings(read_table(spark, data_dir, "order_lines"))
    )
    sum_columns = {
        "total_sum": "total",
        "savings_sum": "savings",
        "cancelled_sum": "cancelled_amount",
    }
    monthly_totals = invoices.groupBy(
        "customer_id", year_month("invoice_ts").alias("year_month")
    ).agg(
        F.expr("count(*) AS invoice_count"),
        *[F.sum(column).alias(name) for name, column in sum_columns.items()],
    )
    return (
        lookup(
            monthly_totals,
            materialize(score_listing(invoices).select("customer_id", "rfmdc")),
            ["customer_id"],
            "left",
        )
        .groupBy(F.expr("coalesce(rfmdc, 0) AS rfmdc"), "year_month")
        .agg(
            F.expr("sum(invoice_count) AS invoice_count"),
            F.expr("count(*) AS customers"),
            *[F.sum(name).alias(name) for name in sum_columns],
        )
    )


def score_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between score classes from the previous active window to the current one."""
    invoices = materialize(
        compute_invoice_savings(read_table(spark, data_dir, "order_lines"))
    )
    latest_ts = get_latest_invoice_ts(invoices)
    previous_invoices = filter_as_of(
        invoices, latest_ts and latest_ts - timedelta(days=ACTIVE_WINDOW_DAYS)
    )
    return count_class_transitions(
        *map_concurrently(spark, score_listing, [previous_invoices, invoices])
    )


def describe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for quantities, unit and initial prices, invoice totals and order gaps."""
    order_lines = read_table(spark, data_dir, "order_lines")
    clean_df = prepare_invoice_lines(order_lines).select(
        "invoice_no", "invoice_ts", "customer_id", "quantity", "unit_price"
    )
    lines, prices = run_concurrently(
        spark, lambda: materialize(clean_df), lambda: get_initial_prices(order_lines)
    )
    invoices = materialize(aggregate_invoices(lines, ["total"]))
    sources = [
        (lines, ["quantity", "unit_price"]),
        (prices, ["initial_price"]),
        (with_order_gaps(invoices), ["total", "order_gap"]),
    ]
    summary = compute_summary_stats(
        union_tables(*(unpivot_measures(*source) for source in sources)), ["measure"]
    )
    measures = create_small_df(
        spark,
        [(name,) for _, names in sources for name in names],
        {"measure": "string"},
    )
    return measures.join(summary, "measure", "left").fillna({"value_count": 0})


def spend_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for invoice totals (overall, by hour and by month) and for unit prices."""
    clean_df = prepare_invoice_lines(
        read_table(spark, data_dir, "order_lines"), GOODS_AND_DELIVERY_RULES
    )
    lines = materialize(clean_df.drop("stock_code", "description", "country"))
    stack_args = "'total', 0, 'total_by_hour', hour(invoice_ts), 'total_by_month', month(invoice_ts)"
    totals = compute_order_totals(lines).selectExpr(
        f"stack(3, {stack_args}) AS (subject, period)", "total AS value"
    )
    prices = lines.selectExpr(
        "'unit_price' AS subject", "0 AS period", "unit_price AS value"
    )
    return compute_box_plot_stats(union_tables(totals, prices), ["subject", "period"])


def sales_histograms(
    spark: SparkSession, data_dir: str, today: datetime = REPORT_DATE
) -> DataFrame:
    """Compute histograms of revenue and units per product, and of order counts and days since last order per customer."""
    order_lines = read_table(spark, data_dir, "order_lines")
    products = compute_product_totals(
        clean_lines(order_lines, GOODS_AND_DELIVERY_RULES)
    ).filter("was_sold")
    customers = count_customer_orders(
        build_order_headers(filter_valid_lines(order_lines, GOODS_AND_DELIVERY_RULES)),
        today,
    )
    product_bins = {"revenue": 100, "units": 100}
    customer_bins = {"invoice_count": 50, "recent_count": 10, "days_since_last": 10}
    unpivoted_df = union_tables(
        unpivot_measures(products, product_bins),
        unpivot_measures(customers, customer_bins),
    )
    return histograms(
        materialize(unpivoted_df.filter("measure != 'recent_count' OR value > 0")),
        product_bins | customer_bins,
    )


def histograms_by_spend_score(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END_CUTOFF
) -> DataFrame:
    """Compute year-end histograms of recency, frequency and spend for each spend class, using shared bins."""
    invoices = filter_as_of(
        compute_invoice_savings(read_table(spark, data_dir, "order_lines")), as_of
    )
    customers = with_scores(summarize_customers(invoices, SCORING_MEASURES))
    bins = dict.fromkeys(["recency", "frequency", "spent_sum"], 10)
    counts = histograms(unpivot_measures(customers, bins, ["m"]), bins, by=["m"])
    return counts.selectExpr("measure", "m", "bin", "value_count AS customers")


def invoice_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between invoice total, price change, month, day and hour."""
    date_parts = {
        part: F.expr(f"{part}(invoice_ts)") for part in ("month", "day", "hour")
    }
    return compute_correlations(
        invoice_price_changes(spark, data_dir).withColumns(date_parts),
        ["total", "price_change", *date_parts],
    )


def approx_line_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of unit price, quantity and line total over the clean lines."""
    clean_df = clean_lines(read_table(spark, data_dir, "order_lines"))
    lines = materialize(
        clean_df.selectExpr(
            "unit_price", "quantity", "quantity * unit_price AS line_total"
        )
    )
    return approximate_percentiles(unpivot_measures(lines, lines.columns))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers, invoices and products per month, with the overall counts under ``year_month`` 0.

    Duplicates do not affect a HyperLogLog sketch, so deduplication is skipped and only sketches are shuffled.
    The overall row is the union of the monthly sketches.
    """
    distinct_columns = {
        "customers": "customer_id",
        "invoices": "invoice_no",
        "products": "stock_code",
    }
    monthly_sketches = (
        filter_valid_lines(read_table(spark, data_dir, "order_lines"))
        .groupBy(year_month("invoice_ts").alias("year_month"))
        .agg(
            *[
                F.hll_sketch_agg(F.xxhash64(column), SKETCH_BITS).alias(name)
                for name, column in distinct_columns.items()
            ]
        )
    )
    return (
        monthly_sketches.withColumn(
            "year_month", F.expr("explode(array(year_month, 0))")
        )
        .groupBy("year_month")
        .agg(
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_columns
            ]
        )
    )
