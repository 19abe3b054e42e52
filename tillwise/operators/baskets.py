"""Sparse invoice-by-product matrices and per-product sales aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.amounts import safe_divide
from tillwise.operators.joins import join_group_summary
from tillwise.schemas import MONEY_TYPE
from tillwise.scratch import materialize


def build_quantity_matrix(lines: DataFrame) -> DataFrame:
    """Sum ``quantity`` by invoice and product, drop zero totals and materialize the result."""
    quantities = lines.groupBy("invoice_no", "stock_code").agg(
        F.expr("sum(quantity) AS quantity")
    )
    return materialize(quantities.filter("quantity != 0"))


def with_basket_size(entries: DataFrame) -> DataFrame:
    """Add ``basket_size``, the number of matrix entries for each row's invoice."""
    return join_group_summary(
        entries,
        entries.groupBy("invoice_no").agg(F.expr("count(*) AS basket_size")),
        ["invoice_no"],
    )


def build_price_change_matrix(priced_lines: DataFrame) -> DataFrame:
    """Sum the relative price changes of lines by invoice and product, without weighting by quantity."""
    relative_change = safe_divide(
        "sum(unit_price - initial_price)", "min(initial_price)"
    )
    return priced_lines.groupBy("invoice_no", "stock_code").agg(
        F.expr("count(*) AS line_count"), relative_change.alias("price_change")
    )


def build_dense_baskets(
    entries: DataFrame, products: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per invoice with parallel arrays of products (``stock_code``) and their values (``value_col``)."""
    product_sums = [
        F.coalesce(
            F.sum(F.when(F.col("stock_code") == product, F.col(value_col))), F.lit(0)
        )
        for product in products
    ]
    value_array = (
        F.array(*product_sums)
        .cast(f"array<{dict(entries.dtypes)[value_col]}>")
        .alias(value_col)
    )
    return entries.groupBy("invoice_no").agg(
        F.lit(list(products)).cast("array<string>").alias("stock_code"), value_array
    )


def compute_product_totals(lines: DataFrame) -> DataFrame:
    """Compute each product's revenue and units excluding cancellations, and its unweighted mean price over all lines."""
    return lines.groupBy("stock_code").agg(
        F.expr(
            f"CAST(sum(if(cancelled = 0, quantity * unit_price, 0)) AS {MONEY_TYPE}) AS revenue"
        ),
        F.expr("sum(if(cancelled = 0, quantity, 0)) AS units"),
        F.expr("double(sum(unit_price)) / count(*) AS mean_price"),
        F.expr("bool_or(cancelled = 0) AS was_sold"),
    )
