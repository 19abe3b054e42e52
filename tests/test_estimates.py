"""Tests that approximate and sampling jobs stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from math import ceil

import pandas as pd
import pytest

from tests.compare import run_reference_sql
from tillwise.operators.scoring import RANKED_SCORE_MEASURES
from tillwise.plans.customers import approx_customer_scores
from tillwise.plans.customers_sql import SAVED_SCORES
from tillwise.plans.lines_sql import CLEAN_LINES
from tillwise.plans.reports import approx_distinct_counts, approx_line_quantiles


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quartiles_are_within_one_percent_of_mid_rank(spark, data_dir):
    exact = {
        row["customer_id"]: row
        for row in run_reference_sql(SAVED_SCORES, data_dir).to_pylist()
    }
    rows = approx_customer_scores(spark, data_dir).collect()
    assert {row.customer_id: row.c for row in rows} == {
        customer_id: row["c"] for customer_id, row in exact.items()
    }
    for score, measure in RANKED_SCORE_MEASURES.items():
        values = sorted(row[measure] for row in exact.values())
        for row in rows:
            pct_rank = (
                bisect_left(values, row[measure]) + bisect_right(values, row[measure])
            ) / (2 * len(values))
            quartile = row[score] if score == "r" else 5 - row[score]
            assert (
                ceil(4 * (pct_rank - 0.01)) <= quartile <= ceil(4 * (pct_rank + 0.01))
            )


def test_approx_percentiles_are_input_values_within_rank_error_bound(spark, data_dir):
    lines = run_reference_sql(
        f"SELECT *, quantity * unit_price::DECIMAL(28, 4) AS line_total FROM ({CLEAN_LINES})",
        data_dir,
    )
    sorted_values = {
        name: sorted(lines[name].to_pylist())
        for name in ("unit_price", "quantity", "line_total")
    }
    rows = approx_line_quantiles(spark, data_dir).collect()
    assert len(rows) == 3 * 99
    for measure, pct, estimate in rows:
        rank_lo = bisect_left(sorted_values[measure], estimate)
        rank_hi = bisect_right(sorted_values[measure], estimate)
        assert rank_lo < rank_hi
        assert (
            rank_lo <= (pct / 100 + 0.001) * len(lines) + 1
            and rank_hi >= (pct / 100 - 0.001) * len(lines) - 1
        )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    lines = run_reference_sql(CLEAN_LINES, data_dir).to_pandas()
    lines_by_month = dict(
        iter(lines.groupby(lines.invoice_ts.dt.year * 100 + lines.invoice_ts.dt.month))
    ) | {0: lines}
    rows = approx_distinct_counts(spark, data_dir).collect()
    assert {row.year_month for row in rows} == lines_by_month.keys()
    for month, *estimates in rows:
        exact = (
            lines_by_month[month][["customer_id", "invoice_no", "stock_code"]]
            .nunique()
            .tolist()
        )
        assert estimates == pytest.approx(exact, rel=0.05)
