"""Tests for the data shuffled when aggregating wide customer profiles."""

import re

import pytest

from tillwise.operators import profiles


@pytest.mark.parametrize(
    "customer, wide_shuffles", [("id % 500", 0), ("if(id % 2 = 0, 0, id % 500)", 1)]
)
def test_partial_aggregates_are_shuffled_only_for_skewed_customers(
    spark, monkeypatch, capsys, customer, wide_shuffles
):
    monkeypatch.setattr(profiles, "materialize", lambda df: df)
    invoices_df = spark.range(20_000, numPartitions=2).selectExpr(
        f"{customer} AS customer_id",
        "TIMESTAMP_NTZ '2011-01-01' AS invoice_ts",
        "CAST(id AS decimal(38,4)) AS total",
    )
    measures = [profiles.Measure("spent", "total", ("sum", "mean", "min", "max"))]
    summary_df = profiles.summarize_customers(invoices_df, measures, source=invoices_df)
    summary_df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert (
        len(exchange_inputs),
        sum("sum#" in columns for columns in exchange_inputs),
    ) == (1 + wide_shuffles, wide_shuffles)
    assert sorted(summary_df.collect()) == sorted(
        profiles.summarize_customers(invoices_df, measures).collect()
    )
