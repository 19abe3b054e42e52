"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.files import get_filesystem_and_path

_paths_to_clean_up: ContextVar[list[str]] = ContextVar("to_release")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillwise-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_get_scratch_root(spark)}/tillwise-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path."""
    return output_dir.rstrip("/") if output_dir else new_scratch_path(spark, "output")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and read it back, so it is computed only once.

    Unlike caching, this survives executor loss, truncates the lineage, allows column pruning
    in later reads, and provides accurate size statistics for join planning.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    _paths_to_clean_up.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that ``materialize`` wrote inside this context.

    Long-running jobs wrap each batch in this context and read only its committed results afterwards.
    """
    materialized_paths = []
    token = _paths_to_clean_up.set(materialized_paths)
    try:
        yield
    finally:
        _paths_to_clean_up.reset(token)
        for fs, hadoop_path in (
            get_filesystem_and_path(spark, path) for path in materialized_paths
        ):
            fs.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in row format, which is faster than ``materialize`` for vectors and wide rows read in full."""
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()
