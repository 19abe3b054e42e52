"""Column expressions for monetary amounts. Amounts stay exact decimals; only ratios are floating point."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A leading capital C on the invoice number marks a cancellation.
IS_CANCELLATION = "coalesce(startswith(invoice_no, 'C'), false)"


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide as doubles, returning null for a zero denominator and normalizing negative zero to zero."""
    return F.expr(f"try_divide(double({numerator}), double({denominator})) + 0D")


def relative_change(paid: str, initial: str) -> Column:
    """Return the change from ``initial`` to ``paid`` as a fraction of ``initial``; negative for a discount."""
    return safe_divide(f"{paid} - {initial}", initial)


def pivot_amount(
    amount: str, category: str, categories: Iterable[int], prefix: str
) -> dict[str, Column]:
    """Build one ``prefix_k`` column per category, set to the amount for the row's category and 0 otherwise."""
    return {
        f"{prefix}_{k}": F.expr(f"if({category} = {k}, {amount}, 0)")
        for k in categories
    }
