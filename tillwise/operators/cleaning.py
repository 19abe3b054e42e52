"""Validation and deduplication of order lines, with data quality reports on the dropped rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.amounts import IS_CANCELLATION
from tillwise.operators.joins import aggregate_by_key, lookup
from tillwise.schemas import BUSINESS_COLUMNS, LINE_KEY

# Stock codes for fees rather than goods. ADJUSTMENT_CODES is the subset that excludes delivery charges.
FEE_CODES = ("POST", "DOT", "C2", "CRUK", "M", "BANK CHARGES", "PADS", "D")
ADJUSTMENT_CODES = ("M", "BANK CHARGES", "PADS", "D")
# Target number of lines per deduplication task. A task holds all of its lines in memory at once.
LINES_PER_TASK = 400_000


@dataclass(frozen=True)
class CleaningRules:
    """Validation rules that select domestic sales to identified customers. Strings must match exactly."""

    country: str = "United Kingdom"
    fee_codes: tuple[str, ...] = FEE_CODES
    min_price: Decimal = Decimal("0.01")

    def checks(self) -> dict[str, Column]:
        """Return the predicates that a valid line must satisfy, keyed by rejection reason."""
        return {
            "country": F.col("country") == self.country,
            "anonymous": F.expr("customer_id IS NOT NULL"),
            "fees": F.isnull("stock_code") | ~F.col("stock_code").isin(*self.fee_codes),
            "free": F.col("unit_price") >= self.min_price,
            "incomplete": F.expr(
                "invoice_no IS NOT NULL AND stock_code IS NOT NULL AND quantity IS NOT NULL AND invoice_ts IS NOT NULL"
            ),
        }


GOODS_ONLY_RULES = CleaningRules()
GOODS_AND_DELIVERY_RULES = CleaningRules(fee_codes=ADJUSTMENT_CODES)


def filter_valid_lines(
    lines: DataFrame, rules: CleaningRules = GOODS_ONLY_RULES
) -> DataFrame:
    """Return the lines that pass every check, without deduplicating them.

    This needs no shuffle and is sufficient for results unaffected by duplicates, such as initial prices.
    """
    return lines.filter(reduce(and_, rules.checks().values()))


def drop_repeats(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Deduplicate lines on the business columns, keeping the first in ingestion order.

    ``keep`` adds columns to the deduplication key: ``file_no`` deduplicates within each file only.
    """
    first_line_key = (
        F.struct(F.min("line_seq").alias("line_seq"))
        if "file_no" in keep
        else F.min(F.struct(*LINE_KEY))
    )
    deduped_df = lines.groupBy(*BUSINESS_COLUMNS, *keep).agg(
        first_line_key.alias("arrival")
    )
    return deduped_df.select("arrival.*", *BUSINESS_COLUMNS, *keep)


def clean_lines(lines: DataFrame, rules: CleaningRules = GOODS_ONLY_RULES) -> DataFrame:
    """Return valid, deduplicated lines, with ``cancelled`` set to 1 on cancellation lines."""
    deduped_df = aggregate_by_key(
        filter_valid_lines(lines, rules),
        "invoice_no",
        drop_repeats,
        LINES_PER_TASK,
        lines,
    )
    return deduped_df.withColumn("cancelled", F.expr(f"int({IS_CANCELLATION})"))


def prepare_invoice_lines(
    lines: DataFrame,
    rules: CleaningRules = GOODS_ONLY_RULES,
    prices: DataFrame | None = None,
    per_file: bool = False,
) -> DataFrame:
    """Return valid lines, deduplicated globally or ``per_file`` and joined to the materialized ``prices``, if given.

    Deduplication runs after repartitioning by invoice, so aggregating by invoice needs no second shuffle.
    An invoice too large for one task is handled separately: its duplicates are combined map-side, and its
    lines are distributed across all tasks.
    """
    valid_df, extra_keys = filter_valid_lines(lines, rules), (
        ["file_no"] if per_file else []
    )
    if prices is not None:
        valid_df, extra_keys = (
            lookup(valid_df, prices, ["stock_code"]),
            extra_keys + prices.drop("stock_code").columns,
        )
    return aggregate_by_key(
        valid_df,
        "invoice_no",
        lambda df: drop_repeats(df, extra_keys),
        LINES_PER_TASK,
        lines,
    )


def find_suspect_lines(
    lines: DataFrame, rules: CleaningRules = GOODS_ONLY_RULES
) -> DataFrame:
    """Return identified domestic customers' lines with a zero price, or a negative quantity outside a cancellation."""
    checks = rules.checks()
    flags = {
        "zero_price": F.expr("coalesce(unit_price = 0, false)"),
        "stray_negative": F.expr(
            f"coalesce(quantity < 0, false) AND NOT {IS_CANCELLATION}"
        ),
    }
    flagged_df = lines.filter(
        checks["country"]
        & checks["anonymous"]
        & (flags["zero_price"] | flags["stray_negative"])
    )
    return drop_repeats(flagged_df).withColumns(flags)


def build_cleaning_funnel(
    lines: DataFrame, rules: CleaningRules = GOODS_ONLY_RULES
) -> DataFrame:
    """Compute each cleaning step's dropped and remaining line counts and remaining time range in one pass."""
    checks = rules.checks()
    steps = ["read", "country", "duplicates", "anonymous", "fees", "free", "incomplete"]
    failed_step_exprs = [
        F.when(~F.coalesce(check, F.lit(False)), steps.index(rule))
        for rule, check in checks.items()
    ]

    def count_occurrences(df: DataFrame) -> DataFrame:
        return df.groupBy("invoice_key", *BUSINESS_COLUMNS).agg(
            F.expr("count(*) AS copies")
        )

    # The hash is never null, so skew from lines with a null invoice number is detected as a hot key.
    keyed_df = lines.withColumn("invoice_key", F.xxhash64("invoice_no"))
    distinct_df = aggregate_by_key(
        keyed_df, "invoice_key", count_occurrences, LINES_PER_TASK
    )
    distinct_df = distinct_df.withColumn(
        "dropped_at", F.coalesce(*failed_step_exprs, F.lit(len(steps)))
    )

    def build_remaining_expr(step: int) -> str:
        line_count = "copies" if step < steps.index("duplicates") else "1"
        return f"coalesce(sum({line_count}) FILTER (WHERE dropped_at > {step}), 0)"

    step_exprs = [
        f"""struct({step} AS step, '{rule}' AS rule, {build_remaining_expr(step)} AS lines_left,
            {build_remaining_expr(max(step - 1, 0))} - {build_remaining_expr(step)} AS lines_dropped,
            min(invoice_ts) FILTER (WHERE dropped_at > {step}) AS first_ts,
            max(invoice_ts) FILTER (WHERE dropped_at > {step}) AS last_ts)"""
        for step, rule in enumerate(steps)
    ]
    return distinct_df.selectExpr(
        f"array({', '.join(step_exprs)}) AS steps"
    ).selectExpr("inline(steps)")
