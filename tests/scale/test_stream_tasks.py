"""Tests for per-task resource usage when order files are delivered and loaded."""

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.scale.lines import make_duplicate_lines
from tillwise.operators import cleaning
from tillwise.streaming import replay

MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def test_per_file_deduplication_bounds_partition_size(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 2000, raising=False)
    lines_df = cleaning.prepare_invoice_lines(
        make_duplicate_lines(spark), per_file=True
    )
    partition_sizes = [
        size for _, size in lines_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) <= 2000


def test_write_deliveries_uses_concurrent_writers_and_restores_config(
    spark, tmp_path, monkeypatch
):
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(*args, **kwargs):
        writer_limits.append(int(spark.conf.get(MAX_WRITERS_CONF)))
        original_parquet(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    replay._write_deliveries(
        make_duplicate_lines(spark), "file_no", f"{tmp_path}/share"
    )
    assert (
        writer_limits == [replay.MAX_OPEN_DELIVERIES]
        and spark.conf.get(MAX_WRITERS_CONF) == "0"
    )
    delivery_dfs = [
        spark.read.parquet(str(path)) for path in tmp_path.glob("share/delivery=*")
    ]
    assert sorted(df.groupBy("file_no").count().collect() for df in delivery_dfs) == [
        [(0, 20_000)],
        [(1, 20_000)],
    ]
