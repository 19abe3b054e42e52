"""Tests for profiles that aggregate monetary amounts as fixed-point integers in units of 0.0001."""

from tests.scale.invoices import make_stored_invoices
from tillwise.operators.profiles import (
    BASIC_MEASURES,
    optimize_money_measures,
    summarize_customers,
)
from tillwise.scratch import materialize


def test_falls_back_to_decimals_when_integer_units_could_overflow(spark):
    assert (
        optimize_money_measures(
            BASIC_MEASURES, make_stored_invoices(spark, step="12345678901.2347")
        )
        == BASIC_MEASURES
    )
