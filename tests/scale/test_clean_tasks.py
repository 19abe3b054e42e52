"""Tests for partition sizes during order line deduplication."""

from pyspark.sql import functions as F

from tests.scale.lines import make_duplicate_lines
from tillwise.operators import cleaning


def test_clean_lines_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 2000, raising=False)
    cleaned_df = cleaning.clean_lines(make_duplicate_lines(spark)).select(
        "line_seq", F.spark_partition_id().alias("task")
    )
    cleaned_pdf = cleaned_df.toArrow().to_pandas()
    assert (
        sorted(cleaned_pdf.line_seq) == list(range(0, 40_000, 2))
        and cleaned_pdf.task.value_counts().max() <= 2000
    )
