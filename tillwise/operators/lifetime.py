"""Customer lifetime metrics and purchase history, with delivery charges counted as spend."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.amounts import relative_change, pivot_amount
from tillwise.functions.dates import subtract_days, floor_days_between, timestamp
from tillwise.operators.cleaning import (
    GOODS_AND_DELIVERY_RULES,
    CleaningRules,
    prepare_invoice_lines,
)
from tillwise.operators.joins import lookup
from tillwise.operators.pricing import get_initial_prices
from tillwise.operators.ranking import with_buckets
from tillwise.schemas import MONEY_TYPE, PRICE_TYPE, PRICE_DECILES
from tillwise.scratch import materialize

HISTORY_SLOTS = 5
RECENT_DAYS = 30

_SLOT_VALUE_TYPES = {
    "month": "int",
    "weekday": "int",
    "hour": "int",
    "total": MONEY_TYPE,
    "price_change": "double",
}
_SLOT_DECILE_TYPES = {"spend": MONEY_TYPE, "change": "double"}
_EARLIEST_LINE_AGGREGATES = [
    "min(invoice_ts) AS invoice_ts",
    "min_by(customer_id, struct(invoice_ts, file_no, line_seq)) AS customer_id",
]


def build_price_change_lines(
    order_lines: DataFrame, rules: CleaningRules = GOODS_AND_DELIVERY_RULES
) -> DataFrame:
    """Return cleaned lines with the product's ``initial_price`` and the ``price_change`` relative to it."""
    priced_df = prepare_invoice_lines(
        order_lines, rules, get_initial_prices(order_lines, rules)
    ).drop("description", "country")
    return priced_df.withColumn(
        "price_change", relative_change("unit_price", "initial_price")
    )


def with_price_deciles(lines: DataFrame) -> DataFrame:
    """Materialize the lines and add ``decile``, the unit price decile with each line weighted equally."""
    return with_buckets(
        materialize(lines), {"decile": "unit_price"}, len(PRICE_DECILES)
    )


def with_decile_columns(lines: DataFrame) -> DataFrame:
    """Add ``quantity_k``, ``price_k`` and ``change_k``, holding the line's values for its decile and 0 for the rest."""
    price_columns = {
        name: price.cast(PRICE_TYPE)
        for name, price in pivot_amount(
            "unit_price", "decile", PRICE_DECILES, "price"
        ).items()
    }
    quantity_columns = pivot_amount("quantity", "decile", PRICE_DECILES, "quantity")
    return lines.withColumns(
        quantity_columns
        | price_columns
        | pivot_amount("price_change", "decile", PRICE_DECILES, "change")
    )


def build_order_headers(lines: DataFrame) -> DataFrame:
    """Return one row per invoice with the timestamp and customer of its earliest line. Duplicates have no effect."""
    return lines.groupBy("invoice_no").agg(*map(F.expr, _EARLIEST_LINE_AGGREGATES))


def compute_order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate cleaned lines into order headers with the order total."""
    agg_exprs = [
        *_EARLIEST_LINE_AGGREGATES,
        f"CAST(sum(quantity * unit_price) AS {MONEY_TYPE}) AS total",
    ]
    return lines.groupBy("invoice_no").agg(*map(F.expr, agg_exprs))


def compute_order_price_changes(lines: DataFrame) -> DataFrame:
    """Aggregate priced lines into order totals, with the quantity and the change relative to initial prices."""
    agg_exprs = [
        *_EARLIEST_LINE_AGGREGATES,
        "sum(quantity) AS quantity",
        f"CAST(sum(quantity * unit_price) AS {MONEY_TYPE}) AS total",
        f"CAST(sum(quantity * initial_price) AS {MONEY_TYPE}) AS total_initial",
    ]
    orders_df = lines.groupBy("invoice_no").agg(*map(F.expr, agg_exprs))
    return orders_df.withColumn(
        "price_change", relative_change("total", "total_initial")
    )


def count_customer_orders(
    orders: DataFrame, as_of: datetime, recent_days: int = RECENT_DAYS
) -> DataFrame:
    """Count each customer's invoices, overall and since ``recent_days`` before ``as_of``, and days since the last."""
    is_recent = F.col("invoice_ts") > subtract_days(timestamp(as_of), recent_days)
    counts_df = orders.groupBy("customer_id").agg(
        F.expr("count(*) AS invoice_count"),
        F.count_if(is_recent).alias("recent_count"),
        F.expr("max(invoice_ts) AS latest"),
        timestamp(as_of).alias("today"),
    )
    return counts_df.withColumn(
        "days_since_last", floor_days_between("latest", "today")
    ).drop("latest", "today")


def compute_lifetime_metrics(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each customer's first and last purchase, spend, mean price change, and tenure relative to ``as_of``."""
    agg_exprs = [
        "min(invoice_ts) AS first_purchase",
        "max(invoice_ts) AS last_purchase",
        "count(*) AS invoice_count",
        "sum(total) AS spent_sum",
        "min(total) AS spent_min",
        "max(total) AS spent_max",
        "double(sum(total)) / count(*) AS spent_mean",
        "avg(price_change) AS mean_price_change",
    ]
    customers_df = (
        orders.groupBy("customer_id")
        .agg(*map(F.expr, agg_exprs))
        .withColumn("today", timestamp(as_of))
    )
    tenure_columns = {
        "days_since_last": floor_days_between("last_purchase", "today"),
        "days_since_first": floor_days_between("first_purchase", "today"),
    }
    purchase_interval = F.expr("days_since_first / invoice_count")
    return (
        customers_df.withColumns(tenure_columns)
        .drop("today")
        .withColumn("purchase_interval", purchase_interval)
    )


def with_lifetime_scores(customers: DataFrame) -> DataFrame:
    """Add lifetime quartile scores. Unlike in the current scores, r = 4 is the most recent.

    Price changes are rounded first, so that floating-point noise cannot break a tie.
    """
    materialized_df = materialize(
        customers.withColumn("rounded_change", F.round("mean_price_change", 9))
    )
    rm_bucketed_df = with_buckets(
        materialized_df, {"r": "days_since_last", "m": "spent_sum"}, 4
    )
    bucketed_df = with_buckets(
        rm_bucketed_df, {"f": "purchase_interval", "d": "rounded_change"}, 4
    )
    return bucketed_df.selectExpr(
        *customers.columns, "5 - r AS r", "f", "5 - m AS m", "5 - d AS d"
    )


def get_recent_purchases(
    orders: DataFrame, lines: DataFrame, num_slots: int = HISTORY_SLOTS
) -> DataFrame:
    """Return each customer's latest invoices (``slot`` 1 is the newest) with spend and price reductions per decile.

    ``change_k`` is positive for reduced prices. It is 0 for all deciles of an invoice whose quantity-weighted
    decile spends sum to zero. Each task keeps only its latest invoices per customer before the shuffle,
    and only the selected invoices' lines are pivoted by decile.
    """
    recency_window = Window.partitionBy("customer_id").orderBy(
        F.desc("invoice_ts"), F.desc("invoice_no")
    )
    recent_orders_df = materialize(
        orders.withColumn("slot", F.row_number().over(recency_window)).filter(
            f"slot <= {num_slots}"
        )
    )

    def build_decile_sum(expr: str, decile: int) -> str:
        return f"coalesce(sum({expr}) FILTER (WHERE decile = {decile}), 0)"

    spend_exprs = {
        k: build_decile_sum("quantity * unit_price", k) for k in PRICE_DECILES
    }
    weighted_spend_expr = " + ".join(
        f"{spend_exprs[k]} * {build_decile_sum('quantity', k)}" for k in PRICE_DECILES
    )
    agg_exprs = [
        f"CAST({spend_exprs[k]} AS {MONEY_TYPE}) AS spend_{k}" for k in PRICE_DECILES
    ]
    agg_exprs += [
        f"0 - {build_decile_sum('price_change', k)} AS change_{k}"
        for k in PRICE_DECILES
    ]
    decile_totals_df = (
        lookup(
            lines, recent_orders_df.select("invoice_no"), ["invoice_no"], "left_semi"
        )
        .groupBy("invoice_no")
        .agg(F.expr(f"{weighted_spend_expr} = 0 AS is_void"), *map(F.expr, agg_exprs))
    )
    return recent_orders_df.join(decile_totals_df, "invoice_no").selectExpr(
        "customer_id",
        "slot",
        "invoice_no",
        *[f"{part}(invoice_ts) AS {part}" for part in ("month", "weekday", "hour")],
        "total",
        "price_change",
        *[f"spend_{k}" for k in PRICE_DECILES],
        *[f"if(is_void, 0, change_{k}) AS change_{k}" for k in PRICE_DECILES],
    )


def collect_purchase_history(
    purchases: DataFrame, num_slots: int = HISTORY_SLOTS
) -> DataFrame:
    """Collect recent purchases into zero-padded ``inv_*`` arrays, with one row per customer."""
    field_exprs = {
        name: (name, f"CAST(0 AS {dtype})") for name, dtype in _SLOT_VALUE_TYPES.items()
    }
    for name, dtype in _SLOT_DECILE_TYPES.items():
        decile_columns = ", ".join(f"{name}_{k}" for k in PRICE_DECILES)
        field_exprs[name] = (
            f"array({decile_columns})",
            f"array_repeat(CAST(0 AS {dtype}), {len(PRICE_DECILES)})",
        )
    struct_fields = ", ".join(
        f"{expr} AS {name}" for name, (expr, _) in field_exprs.items()
    )
    history_df = purchases.groupBy("customer_id").agg(
        F.expr(f"sort_array(collect_list(struct(slot, {struct_fields}))) AS history")
    )
    padded_exprs = [
        f"concat(history.{name}, array_repeat({pad_value}, {num_slots} - size(history))) AS inv_{name}"
        for name, (_, pad_value) in field_exprs.items()
    ]
    return history_df.selectExpr("customer_id", *padded_exprs)


def flatten_purchase_history(
    customers: DataFrame, num_slots: int = HISTORY_SLOTS
) -> DataFrame:
    """Flatten the ``inv_*`` arrays into one column per element, such as ``inv5_spend_10``."""
    select_exprs = [name for name in customers.columns if not name.startswith("inv_")]
    for slot in range(num_slots):
        select_exprs += [
            f"inv_{name}[{slot}] AS inv{slot + 1}_{name}" for name in _SLOT_VALUE_TYPES
        ]
        select_exprs += [
            f"inv_{name}[{slot}][{k - 1}] AS inv{slot + 1}_{name}_{k}"
            for name in _SLOT_DECILE_TYPES
            for k in PRICE_DECILES
        ]
    return customers.selectExpr(*select_exprs)
