"""The price list: each product's initial price and its price bucket among all products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.amounts import IS_CANCELLATION, safe_divide
from tillwise.operators.cleaning import (
    GOODS_ONLY_RULES,
    CleaningRules,
    filter_valid_lines,
)
from tillwise.operators.ranking import with_buckets
from tillwise.schemas import INITIAL_PRICES_SCHEMA, MONEY_TYPE, PRICE_BUCKETS
from tillwise.scratch import materialize


def get_initial_prices(
    order_lines: DataFrame, rules: CleaningRules = GOODS_ONLY_RULES
) -> DataFrame:
    """Return each product's ``initial_price`` from its earliest valid line, breaking ties by ingestion order."""
    initial_price = F.expr(
        "min_by(unit_price, struct(invoice_ts, file_no, line_seq)) AS initial_price"
    )
    return materialize(
        filter_valid_lines(order_lines, rules).groupBy("stock_code").agg(initial_price)
    )


def with_price_buckets(prices: DataFrame) -> DataFrame:
    """Add ``price_bucket``, the quintile of the initial price, with each product weighted equally."""
    return with_buckets(prices, {"price_bucket": "initial_price"}, len(PRICE_BUCKETS))


def add_new_products(prices: DataFrame, incoming_prices: DataFrame) -> DataFrame:
    """Append the new products in ``incoming_prices``, flagged ``is_new``, and recompute all price buckets."""
    existing_df = prices.selectExpr(*INITIAL_PRICES_SCHEMA, "false AS is_new")
    new_df = incoming_prices.join(existing_df, "stock_code", "left_anti").selectExpr(
        *INITIAL_PRICES_SCHEMA, "true AS is_new"
    )
    return with_price_buckets(materialize(existing_df.unionByName(new_df)))


def with_line_amounts(priced_lines: DataFrame) -> DataFrame:
    """Add each line's totals at the paid and initial prices, savings, cancelled amount and discount ratio.

    ``savings`` is negative, and ``item_discount`` above 1, when the customer paid less than the initial price.
    """
    amount_exprs = {
        "total": "quantity * unit_price",
        "total_initial": "quantity * initial_price",
        "savings": "quantity * (unit_price - initial_price)",
        "cancelled_amount": f"if({IS_CANCELLATION}, quantity * unit_price, 0)",
    }
    money_columns = {
        name: F.expr(expr).cast(MONEY_TYPE) for name, expr in amount_exprs.items()
    }
    return priced_lines.withColumns(
        {**money_columns, "item_discount": safe_divide("initial_price", "unit_price")}
    )
