"""Order line jobs: parsing, cleaning, pricing and basket matrices."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.concurrency import map_concurrently
from tillwise.operators.baskets import (
    build_dense_baskets,
    build_price_change_matrix,
    build_quantity_matrix,
    with_basket_size,
)
from tillwise.operators.cleaning import (
    GOODS_AND_DELIVERY_RULES,
    clean_lines,
    build_cleaning_funnel,
    prepare_invoice_lines,
    find_suspect_lines,
)
from tillwise.operators.drill_down import (
    DEFAULT_DRILL_DOWN_QUERIES,
    DrillDownQuery,
    drill_down,
)
from tillwise.operators.joins import join_group_summary, lookup
from tillwise.operators.lifetime import (
    build_price_change_lines,
    with_decile_columns,
    with_price_deciles,
)
from tillwise.operators.ordering import with_global_position
from tillwise.operators.pricing import (
    add_new_products,
    get_initial_prices,
    with_line_amounts,
    with_price_buckets,
)
from tillwise.operators.statistics import profile_columns, union_tables
from tillwise.schemas import BUSINESS_COLUMNS, LINE_KEY, PRICE_LIST_SCHEMA
from tillwise.scratch import materialize, resolve_output_dir
from tillwise.sources.exports import write_parquet
from tillwise.sources.journal import Journal
from tillwise.sources.order_csv import (
    RECORD_SCHEMA,
    validate_file_headers,
    split_records,
)
from tillwise.sources.tables import read_table


def read_order_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw order files into typed lines with a status, and quarantine invalid records with their raw text."""
    raw_df = read_table(spark, data_dir, "order_csv_rows")
    valid_df, invalid_df = split_records(raw_df, validate_file_headers(raw_df))
    invalid_df = write_parquet(
        invalid_df, f"{resolve_output_dir(spark, output_dir)}/bad_records"
    )
    records = valid_df.withColumn("status", F.lit("good")).unionByName(
        invalid_df, allowMissingColumns=True
    )
    return records.select("file_name", "line_no", "status", *RECORD_SCHEMA)


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, deduplicated lines of paid goods for known domestic customers, with cancellations flagged."""
    return clean_lines(read_table(spark, data_dir, "order_lines"))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many lines each cleaning rule drops and the time range of the remaining lines."""
    return build_cleaning_funnel(read_table(spark, data_dir, "order_lines"))


def suspect_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines that need manual review: zero prices, and negative quantities outside cancellations."""
    return find_suspect_lines(read_table(spark, data_dir, "order_lines"))


def line_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values in each business column, before and after cleaning."""
    raw_df = read_table(spark, data_dir, "order_lines")
    stages = [("raw", raw_df), ("clean", clean_lines(raw_df))]
    profiles = [
        profile_columns(df, BUSINESS_COLUMNS).selectExpr(f"'{stage}' AS stage", "*")
        for stage, df in stages
    ]
    return union_tables(*profiles)


def chronological_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw lines by invoice timestamp, regardless of file arrival order. Null timestamps sort last."""
    lines = read_table(spark, data_dir, "order_lines").select(
        *LINE_KEY, "invoice_no", "invoice_ts"
    )
    return with_global_position(
        lines, [F.asc_nulls_last("invoice_ts"), *LINE_KEY], "time_rank", start=1
    )


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's initial (first-seen) price and price quintile."""
    return with_price_buckets(
        get_initial_prices(read_table(spark, data_dir, "order_lines"))
    )


def extend_price_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add new products to the stored price list and recompute all quintiles. Existing prices are preserved.

    The list under ``output_dir`` is seeded from ``saved_prices``, and each run writes a new version.
    """
    journal = Journal(spark, f"{resolve_output_dir(spark, output_dir)}/prices")
    latest_version = journal.latest()
    existing_prices = (
        journal.read("prices", PRICE_LIST_SCHEMA, since=latest_version)
        if latest_version
        else read_table(spark, data_dir, "saved_prices")
    )
    merged_prices = add_new_products(
        existing_prices, get_initial_prices(read_table(spark, data_dir, "order_lines"))
    )
    with journal.new_entry() as entry_dir:
        return write_parquet(
            merged_prices.select(*PRICE_LIST_SCHEMA, "is_new"), f"{entry_dir}/prices"
        )


def priced_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each clean line with its initial price, price quintile, total, savings and cancelled amount."""
    priced_df = prepare_invoice_lines(
        read_table(spark, data_dir, "order_lines"), prices=price_list(spark, data_dir)
    )
    amount_columns = [
        "total",
        "total_initial",
        "savings",
        "item_discount",
        "cancelled_amount",
    ]
    return with_line_amounts(priced_df).select(
        *LINE_KEY, "invoice_no", *PRICE_LIST_SCHEMA, *amount_columns
    )


def dearest_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clean lines of the products with the highest initial price, with their mean selling price."""
    order_lines = read_table(spark, data_dir, "order_lines")
    prices = get_initial_prices(order_lines)
    max_price_products = join_group_summary(
        prices, prices.selectExpr("max(initial_price) AS top")
    ).filter("initial_price = top")
    lines = materialize(
        clean_lines(
            lookup(order_lines, max_price_products, ["stock_code"], "left_semi")
        )
    )
    mean_prices = lines.groupBy("stock_code").agg(
        F.expr("double(sum(unit_price)) / count(*) AS mean_price")
    )
    enriched_df = join_group_summary(
        lines, mean_prices.join(max_price_products, "stock_code"), ["stock_code"]
    )
    return enriched_df.select(
        *LINE_KEY, *BUSINESS_COLUMNS, "initial_price", "mean_price"
    )


def order_drill_down(
    spark: SparkSession,
    data_dir: str,
    kind: str | None = None,
    subject: str | None = None,
    as_of: datetime | None = None,
    months: int | None = None,
) -> DataFrame:
    """Return clean lines and invoice totals for one customer, invoice or product, with an optional cutoff and lookback.

    ``subject`` defaults to the entity of that ``kind`` with the most lines. Without ``kind``, the three default queries run.
    """
    if kind is None and (subject, as_of, months) != (None, None, None):
        raise ValueError("Name the kind of subject to look up.")
    order_lines = read_table(spark, data_dir, "order_lines")
    queries = (
        [DrillDownQuery(kind, subject, as_of, months)]
        if kind
        else DEFAULT_DRILL_DOWN_QUERIES
    )
    return union_tables(
        *map_concurrently(spark, lambda query: drill_down(order_lines, query), queries)
    )


def line_price_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line a unit price decile, and pivot its quantity, price and price change into per-decile columns."""
    lines = build_price_change_lines(read_table(spark, data_dir, "order_lines"))
    ranked_df = with_price_deciles(
        lines.select(*LINE_KEY, "quantity", "unit_price", "price_change")
    )
    return with_decile_columns(ranked_df).drop("quantity", "unit_price")


def basket_quantities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the sparse invoice-by-product matrix of quantities."""
    quantity_matrix = build_quantity_matrix(
        prepare_invoice_lines(
            read_table(spark, data_dir, "order_lines"), GOODS_AND_DELIVERY_RULES
        )
    )
    return write_parquet(
        with_basket_size(quantity_matrix),
        f"{resolve_output_dir(spark, output_dir)}/basket_quantities",
    )


def basket_price_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the sparse invoice-by-product matrix of price changes, to show where discounts applied."""
    lines = build_price_change_lines(read_table(spark, data_dir, "order_lines"))
    return write_parquet(
        build_price_change_matrix(lines),
        f"{resolve_output_dir(spark, output_dir)}/basket_price_changes",
    )


def bestseller_baskets(
    spark: SparkSession, data_dir: str, products: int = 20
) -> DataFrame:
    """Build the dense basket matrix for the top products by basket count, with their codes and quantities per invoice."""
    quantity_matrix = build_quantity_matrix(
        prepare_invoice_lines(
            read_table(spark, data_dir, "order_lines"), GOODS_AND_DELIVERY_RULES
        )
    )
    bestsellers = (
        quantity_matrix.groupBy("stock_code")
        .count()
        .orderBy(F.desc("count"), "stock_code")
        .limit(products)
    )
    return build_dense_baskets(
        quantity_matrix,
        [product.stock_code for product in bestsellers.collect()],
        "quantity",
    )
