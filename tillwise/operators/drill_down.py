"""Drill-down queries for the order lines of a single customer, invoice or product."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import timestamp
from tillwise.operators.cleaning import clean_lines, prepare_invoice_lines
from tillwise.operators.invoices import (
    get_latest_invoice_ts,
    filter_by_values,
    aggregate_invoices,
    filter_trailing_window,
    filter_as_of,
)
from tillwise.operators.joins import lookup
from tillwise.schemas import BUSINESS_COLUMNS, LINE_KEY
from tillwise.scratch import materialize

SUBJECT_COLUMNS = {
    "customer": "customer_id",
    "invoice": "invoice_no",
    "product": "stock_code",
}
DAYS_PER_MONTH = 30


@dataclass(frozen=True)
class DrillDownQuery:
    """A drill-down's subject, as-of time and lookback in months. The default subject is the one with the most lines."""

    kind: str
    subject: str | int | None = None
    as_of: datetime | None = None
    months: int | None = None

    def __post_init__(self):
        if self.kind not in SUBJECT_COLUMNS:
            raise ValueError(f"The kind must be one of {', '.join(SUBJECT_COLUMNS)}.")


DEFAULT_DRILL_DOWN_QUERIES = (
    DrillDownQuery("customer", as_of=datetime(2011, 12, 1), months=5),
    DrillDownQuery("invoice"),
    DrillDownQuery("product", months=4),
)


def drill_down(order_lines: DataFrame, query: DrillDownQuery) -> DataFrame:
    """Return the subject's cleaned lines in the window ending at ``anchor_ts``, their latest time up to ``as_of``.

    ``invoice_total`` covers each line's whole invoice. The subject and as-of filters are pushed down to the scan,
    and only the lines of matching invoices are shuffled.
    """
    column = SUBJECT_COLUMNS[query.kind]
    subject_df = filter_by_values(
        order_lines,
        **{
            column: (
                _get_most_frequent_value(order_lines, column)
                if query.subject is None
                else query.subject
            )
        },
    )
    subject_df = materialize(
        clean_lines(
            subject_df if query.as_of is None else filter_as_of(subject_df, query.as_of)
        )
    )
    anchor = get_latest_invoice_ts(subject_df)
    if query.months is not None:
        subject_df = filter_trailing_window(
            subject_df, DAYS_PER_MONTH * query.months, anchor
        )
    invoice_lines_df = lookup(
        order_lines,
        materialize(subject_df.select("invoice_no").distinct()),
        ["invoice_no"],
        "left_semi",
    )
    totals_df = materialize(
        aggregate_invoices(clean_lines(invoice_lines_df), ["total"]).selectExpr(
            "invoice_no", "total AS invoice_total"
        )
    )
    output_columns = [
        *LINE_KEY,
        *(name for name in BUSINESS_COLUMNS if name != "country"),
        "invoice_total",
    ]
    joined_df = lookup(subject_df, totals_df, ["invoice_no"])
    return joined_df.select(
        F.lit(query.kind).alias("kind"),
        *output_columns,
        timestamp(anchor).alias("anchor_ts"),
    )


def _get_most_frequent_value(order_lines: DataFrame, column: str) -> str | int | None:
    """Return the most frequent value of ``column`` in the cleaned lines, breaking ties by lowest value."""
    top_row = (
        prepare_invoice_lines(order_lines)
        .groupBy(column)
        .count()
        .orderBy(F.desc("count"), column)
        .first()
    )
    return top_row[column] if top_row else None
