"""Tests for partition sizes when the cleaning funnel counts duplicates."""

import re

from tests.scale.lines import make_duplicate_lines
from tillwise.operators import cleaning


def test_funnel_scales_partitions_with_row_count_and_counts_null_invoice_lines(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 2000, raising=False)
    funnel_df = cleaning.build_cleaning_funnel(
        make_duplicate_lines(spark, "if(id < 10000, NULL, string(id div 20))")
    )
    assert [row.lines_left for row in funnel_df.collect()] == [
        40_000,
        40_000,
        *[20_000] * 4,
        15_000,
    ]
    funnel_df.explain()
    (num_partitions,) = set(
        re.findall(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
    )
    assert 15 <= int(num_partitions) <= 25
