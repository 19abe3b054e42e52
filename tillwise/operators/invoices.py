"""Aggregation of priced order lines into the invoice ledger, and filters on the ledger."""

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.amounts import IS_CANCELLATION, safe_divide, pivot_amount
from tillwise.functions.dates import (
    daypart,
    subtract_days,
    timestamp,
    full_days_between,
)
from tillwise.operators.cleaning import (
    GOODS_ONLY_RULES,
    CleaningRules,
    prepare_invoice_lines,
)
from tillwise.operators.joins import join_group_summary, lookup
from tillwise.operators.ordering import with_lag_columns
from tillwise.operators.pricing import get_initial_prices, with_price_buckets
from tillwise.schemas import (
    BUCKET_SAVINGS_COLUMNS,
    BUCKET_SPEND_COLUMNS,
    DAYPARTS,
    LEDGER_SCHEMA,
    MONEY_TYPE,
    PRICE_BUCKETS,
    WEEKDAYS,
    conform_to_schema,
)
from tillwise.scratch import materialize

# A customer is active for five 30-day months after an invoice.
ACTIVE_WINDOW_DAYS = 150

_LINE_TOTAL_EXPR = "quantity * unit_price"
_LINE_SAVINGS_EXPR = "quantity * (unit_price - initial_price)"
_AMOUNT_AGGREGATES = {
    "total": f"sum({_LINE_TOTAL_EXPR})",
    "total_initial": f"sum({_LINE_TOTAL_EXPR}) - sum({_LINE_SAVINGS_EXPR})",
    "savings": f"sum({_LINE_SAVINGS_EXPR})",
    "cancelled_amount": f"if({IS_CANCELLATION}, sum({_LINE_TOTAL_EXPR}), 0)",
    **{
        f"bucket_spend_{k}": f"coalesce(sum({_LINE_TOTAL_EXPR}) FILTER (WHERE price_bucket = {k}), 0)"
        for k in PRICE_BUCKETS
    },
    **{
        f"bucket_savings_{k}": f"coalesce(sum({_LINE_SAVINGS_EXPR}) FILTER (WHERE price_bucket = {k}), 0)"
        for k in PRICE_BUCKETS
    },
}


def aggregate_invoices(
    lines: DataFrame,
    amounts: Iterable[str] = tuple(_AMOUNT_AGGREGATES),
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate lines to one row per invoice with the earliest timestamp, lowest customer ID and given amounts."""
    agg_exprs = ["min(invoice_ts) AS invoice_ts", "min(customer_id) AS customer_id"]
    agg_exprs += [
        f"CAST({_AMOUNT_AGGREGATES[name]} AS {MONEY_TYPE}) AS {name}"
        for name in amounts
    ]
    return lines.groupBy("invoice_no", *by).agg(*map(F.expr, agg_exprs))


def compute_invoice_totals(
    order_lines: DataFrame, rules: CleaningRules = GOODS_ONLY_RULES
) -> DataFrame:
    """Compute each invoice's total and cancelled amount, which need no price list."""
    return aggregate_invoices(
        prepare_invoice_lines(order_lines, rules), ["total", "cancelled_amount"]
    )


def compute_invoice_savings(
    order_lines: DataFrame, rules: CleaningRules = GOODS_ONLY_RULES
) -> DataFrame:
    """Compute each invoice's totals and savings, which need initial prices but no price buckets."""
    priced_df = prepare_invoice_lines(
        order_lines, rules, get_initial_prices(order_lines, rules)
    )
    return aggregate_invoices(
        priced_df, ["total", "total_initial", "savings", "cancelled_amount"]
    )


def build_invoices(
    order_lines: DataFrame,
    prices: DataFrame | None = None,
    rules: CleaningRules = GOODS_ONLY_RULES,
) -> DataFrame:
    """Build invoices with all amounts. If ``prices`` is omitted, the price list is derived from ``order_lines``."""
    if prices is None:
        prices = with_price_buckets(get_initial_prices(order_lines, rules))
    return aggregate_invoices(prepare_invoice_lines(order_lines, rules, prices))


def with_order_gaps(
    invoices: DataFrame, by: Sequence[str] = (), older: DataFrame | None = None
) -> DataFrame:
    """Add ``order_gap``, the number of full days since the customer's previous invoice, or 0 for the first.

    Invoices on the same calendar day are under 24 hours apart, so only a day's first invoice can have a
    gap. Pre-aggregating by day limits each window partition to one row per day, even for skewed customers.
    ``older`` holds invoices that precede all of ``invoices``; only its latest timestamp per customer is used.
    """
    customer_keys = [*by, "customer_id"]
    last_invoice_ts = F.expr("max(invoice_ts) AS closing_ts")
    first_invoice = F.expr("min(struct(invoice_ts, invoice_no)) AS opening")
    daily_df = invoices.groupBy(
        *customer_keys, F.expr("CAST(invoice_ts AS date) AS day")
    ).agg(first_invoice, last_invoice_ts)
    if older is not None:
        daily_df = daily_df.unionByName(
            older.groupBy(*customer_keys).agg(last_invoice_ts), allowMissingColumns=True
        )
    window = Window.partitionBy(*customer_keys).orderBy("closing_ts")
    daily_df = daily_df.withColumn("previous_ts", F.lag("closing_ts").over(window))
    gaps_df = daily_df.select(
        *by,
        "opening.invoice_no",
        full_days_between("previous_ts", "opening.invoice_ts").alias("order_gap"),
    )
    return invoices.join(
        gaps_df.filter("order_gap > 0"), [*by, "invoice_no"], "left"
    ).fillna({"order_gap": 0})


def with_previous_invoice(invoices: DataFrame) -> DataFrame:
    """Add ``previous_invoice_no`` and the ``order_gap`` since it. Timestamp ties are broken by invoice number."""
    sort_columns = ["invoice_ts", "invoice_no"]
    gap = F.coalesce(full_days_between("previous_invoice_ts", "invoice_ts"), F.lit(0))
    return (
        with_lag_columns(invoices, "customer_id", sort_columns, sort_columns)
        .withColumn("order_gap", gap)
        .drop("previous_invoice_ts")
    )


def enrich_ledger(invoices: DataFrame, older: DataFrame | None = None) -> DataFrame:
    """Derive the full ledger from materialized invoices, adding discount, daypart and weekday spend, and order gaps.

    Null bucket amounts are filled with 0. Input columns outside the ledger schema are kept at the end.
    Order gaps take the ``older`` invoices into account, if given.
    """
    extra_fields = {
        name: dtype for name, dtype in invoices.dtypes if name not in LEDGER_SCHEMA
    }
    derived_columns = {
        **{
            name: F.expr(f"coalesce({name}, 0)")
            for name in BUCKET_SPEND_COLUMNS + BUCKET_SAVINGS_COLUMNS
        },
        "discount": F.coalesce(safe_divide("total", "total_initial"), F.lit(0.0)),
        "daypart": daypart("invoice_ts"),
        "weekday": F.weekday("invoice_ts"),
    }
    pivot_columns = pivot_amount(
        "total", "daypart", DAYPARTS, "daypart_spend"
    ) | pivot_amount("total", "weekday", WEEKDAYS, "weekday_spend")
    ledger_df = (
        with_order_gaps(invoices.drop("order_gap"), older=older)
        .withColumns(derived_columns)
        .withColumns(pivot_columns)
    )
    return conform_to_schema(ledger_df, {**LEDGER_SCHEMA, **extra_fields})


def get_latest_invoice_ts(invoices: DataFrame) -> datetime | None:
    """Return the latest invoice timestamp, which serves as the ledger's reference time, or None if it is empty."""
    return invoices.agg(F.max("invoice_ts")).collect()[0][0]


def filter_by_values(df: DataFrame, **values) -> DataFrame:
    """Return the rows whose named columns equal the given values, such as one customer, product or score class."""
    for name, value in values.items():
        df = df.filter(F.col(name) == value)
    return df


def filter_as_of(invoices: DataFrame, as_of: datetime | None) -> DataFrame:
    """Return the invoices at or before ``as_of``."""
    return invoices.filter(F.col("invoice_ts") <= timestamp(as_of))


def _is_within_window(anchor: datetime | None, days: int) -> Column:
    return F.col("invoice_ts") > subtract_days(timestamp(anchor), days)


def filter_trailing_window(
    invoices: DataFrame, days: int = ACTIVE_WINDOW_DAYS, anchor: datetime | None = None
) -> DataFrame:
    """Return the invoices less than ``days`` older than ``anchor``, which defaults to the latest invoice timestamp.

    The cutoff is a literal, so the filter is pushed down to the scan.
    """
    return invoices.filter(
        _is_within_window(anchor or get_latest_invoice_ts(invoices), days)
    )


def build_active_ledger(invoices: DataFrame) -> DataFrame:
    """Build the full ledger for the active window, with order gaps that account for earlier invoices."""
    is_active = _is_within_window(get_latest_invoice_ts(invoices), ACTIVE_WINDOW_DAYS)
    return enrich_ledger(invoices.filter(is_active), older=invoices.filter(~is_active))


def get_requested_customers(requests: DataFrame) -> DataFrame:
    """Return the distinct non-null customer IDs of each request."""
    return materialize(
        requests.filter("customer_id IS NOT NULL")
        .select("file_no", "customer_id")
        .distinct()
    )


def build_request_windows(
    invoices: DataFrame, customers: DataFrame, days: int = ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """For each request, return its customers' invoices in the window ending at ``anchor_ts``, their latest timestamp."""
    requested_df = lookup(invoices, customers, ["customer_id"])
    anchors_df = requested_df.groupBy("file_no").agg(
        F.expr("max(invoice_ts) AS anchor_ts")
    )
    anchored_df = join_group_summary(requested_df, anchors_df, ["file_no"])
    return anchored_df.filter(
        F.col("invoice_ts") > subtract_days(F.col("anchor_ts"), days)
    )
