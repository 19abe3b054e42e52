"""Tests for the number of vectors per partition in clustering jobs."""

from pyspark.sql import functions as F

from tillwise.ml import inputs
from tillwise.sources.tables import read_table


def test_partition_count_scales_with_vector_count(spark, awkward_dir, monkeypatch):
    panel_df = read_table(spark, awkward_dir, "customer_panel")
    expected = sorted(inputs.build_cluster_vectors(panel_df).collect())
    monkeypatch.setattr(inputs, "VECTORS_PER_TASK", len(expected) // 12, raising=False)
    partitioned_rows = (
        inputs.build_cluster_vectors(panel_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row[:-1] for row in partitioned_rows) == expected
    assert len({row.task for row in partitioned_rows}) >= 12
