"""Backfill by replaying archived files through the same streaming queries that process live data."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.operators.joins import lookup
from tillwise.sources.arrivals import compute_file_digests, find_new_files
from tillwise.sources.exports import write_partitioned_parquet
from tillwise.sources.files import exists, rename

# Maximum number of deliveries that one task writes concurrently.
MAX_OPEN_DELIVERIES = 32


def replay_archive(
    archive_df: DataFrame,
    file_key: str,
    landing_dir: str,
    start_query: Callable[[], StreamingQuery],
    num_batches: int = 2,
) -> None:
    """Replay the archived files missing from ``landing_dir`` in batches, in ascending ``file_key`` order.

    After each batch is written, ``start_query`` resumes the stream from its checkpoint and it runs until it has
    caught up. Batches are published atomically, so a replay can be rerun after a failure or with additional files.
    Raises an error if a file has already landed with different content.
    """
    spark = archive_df.sparkSession
    if exists(spark, landing_dir):
        start_query().awaitTermination()
        landed_df = spark.read.schema(archive_df.schema).parquet(
            landing_dir, recursiveFileLookup=True
        )
        new_files = find_new_files(
            compute_file_digests(archive_df, file_key),
            compute_file_digests(landed_df, file_key),
            file_key,
        )
        archive_df = lookup(
            archive_df, new_files.select(file_key), [file_key], "left_semi"
        )
    partitioned_keys = (
        archive_df.select(file_key).distinct().repartitionByRange(num_batches, file_key)
    )
    key_ranges = partitioned_keys.groupBy(F.spark_partition_id()).agg(
        F.min(file_key), F.max(file_key)
    )
    for _, min_key, max_key in sorted(key_ranges.collect()):
        batch_name = f"share-{uuid.uuid4().hex}"
        _write_deliveries(
            archive_df.filter(F.col(file_key).between(min_key, max_key)),
            file_key,
            f"{landing_dir}/_{batch_name}",
        )
        rename(spark, f"{landing_dir}/_{batch_name}", f"{landing_dir}/{batch_name}")
        start_query().awaitTermination()


def _write_deliveries(df: DataFrame, file_key: str, path: str) -> None:
    """Write each file's rows to a separate partition directory."""
    write_partitioned_parquet(
        df.withColumn("delivery", F.xxhash64(file_key)),
        path,
        "delivery",
        MAX_OPEN_DELIVERIES,
    )
