"""Tests for buckets, quantiles and histograms against directly computed expected values."""

import random
from decimal import Decimal
from fractions import Fraction
from math import ceil

import numpy as np
import pytest

from tillwise.operators import ranking
from tillwise.operators.ranking import unpivot_measures, compute_quantiles, with_buckets
from tillwise.operators.statistics import approximate_percentiles, histograms
from tillwise.schemas import MONEY_TYPE

_rng = random.Random(3)
GROUPS = {
    "single": [5],
    "all equal": [7] * 9,
    "a third tied": [0] * 40 + [_rng.randint(-500, 500) for _ in range(80)],
    "one cell": [10**9 + Decimal(step) / 10_000 for step in range(50)],
    "beyond doubles": [10**20 + step for step in range(11)],
    "wide": [
        Decimal(sign * 10**power) / 10_000 for sign in (-1, 1) for power in range(18)
    ],
    **{
        f"size {size}": [_rng.randint(0, 4) for _ in range(size)]
        for size in range(2, 25)
    },
}


@pytest.fixture(scope="module")
def values(frame):
    rows = [
        {"name": name, "x": Decimal(value)}
        for name, group in GROUPS.items()
        for value in group
    ]
    return frame(
        [*rows, {"name": "single", "x": None}], {"name": "string", "x": MONEY_TYPE}
    ).repartition(5, "x")


@pytest.mark.parametrize(
    "buckets, cell_rows", [(4, 10**6), (5, 10**6), (10, 10**6), (5, 2)]
)
def test_buckets_are_assigned_by_mid_rank(values, monkeypatch, buckets, cell_rows):
    monkeypatch.setattr(ranking, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(ranking, "SUBCELLS", 4)
    rows = with_buckets(values, {"bucket": "x"}, buckets, by=["name"]).collect()
    assert len(rows) == values.count()
    for name, x, bucket in rows:
        if x is None:
            assert bucket is None
        else:
            twice_mid_rank = sum((other < x) + (other <= x) for other in GROUPS[name])
            assert bucket == ceil(
                Fraction(buckets * twice_mid_rank, 2 * len(GROUPS[name]))
            ), (name, x)


def test_quantiles_interpolate_exactly(values):
    probabilities = {"lowest": 0, "low": 0.1, "middle": 0.5, "high": 0.75, "highest": 1}
    rows = compute_quantiles(
        unpivot_measures(values, ["x"], ["name"]), ["name"], probabilities
    ).collect()
    assert len(rows) == len(GROUPS)
    for row in rows:
        sorted_values = sorted(GROUPS[row.name])
        for column, probability in probabilities.items():
            position = Decimal(str(probability)) * (len(sorted_values) - 1)
            low = sorted_values[int(position)]
            high = sorted_values[ceil(position)]
            assert row[column] == low + (high - low) * (position % 1), (
                row.name,
                column,
            )


def test_quantiles_of_millions_of_dense_values_are_exact_without_large_window(spark):
    amounts_df = spark.range(2_000_001).selectExpr(
        "0 AS name", f"CAST(20000 + id * 0.0001 AS {MONEY_TYPE}) AS value"
    )
    assert compute_quantiles(amounts_df, ["name"]).select(
        "q1", "median", "q3"
    ).first() == (20_050, 20_100, 20_150)
    _, cells_df = ranking._refine_cell_ranges(
        amounts_df, ["name"], "array(n div 2)", "1", str(ranking.CELL_ROWS)
    )
    assert [cell.row_count < 3000 for cell in cells_df.collect()] == [True]


@pytest.mark.parametrize("numbers", [list(range(101)), [3, 3, 3], [-8, 0, 0, 1, 12]])
def test_histograms_match_numpy(frame, numbers):
    measures_df = unpivot_measures(
        frame([{"x": number} for number in numbers], {"x": "int"}), ["x"]
    )
    bins = histograms(measures_df, {"x": 10}).orderBy("bin").collect()
    counts, edges = np.histogram(numbers, 10)
    assert [row.value_count for row in bins] == counts.tolist()
    assert [row.bin_low for row in bins] + [bins[-1].bin_high] == pytest.approx(edges)


def test_approx_percentiles_return_input_values_beyond_double_precision(values):
    estimates = approximate_percentiles(
        unpivot_measures(values.filter("name = 'beyond doubles'"), ["x"])
    ).collect()
    assert len(estimates) == 99
    assert (
        len({row.estimate for row in estimates} & set(GROUPS["beyond doubles"])) >= 10
    )
