"""Concurrency and partitioning helpers that increase parallelism for compute-heavy work on small data."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from operator import call

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_JOBS = 8
# Per-core bounds: smaller inputs don't justify the task overhead, and larger ones already have enough row groups.
MIN_SPREAD_BYTES, MAX_SPREAD_BYTES = 2**18, 2**22


def map_concurrently[Item, Result](
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    The Spark jobs share the cluster and inherit the caller's job group.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable) -> list:
    """Run independent callables concurrently and return their results in order."""
    return map_concurrently(spark, call, funcs)


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism.

    Use this for shuffles that adaptive query execution would coalesce into too few partitions.
    """
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
        spark.sparkContext.defaultParallelism,
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a job. For stored tables it is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame by ``keys``, since a file with one row group is read by a single task."""
    size_bytes = estimate_size_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // MIN_SPREAD_BYTES)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > 1 and size_bytes < num_cores * MAX_SPREAD_BYTES
        else df
    )
