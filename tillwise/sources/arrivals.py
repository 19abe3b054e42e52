"""Digest-based detection of new files, retried files, and files redelivered with different content."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.scratch import materialize


class ChangedFileError(ValueError):
    """An already ingested file was redelivered with different rows. Skipping it would lose data."""

    def __init__(self, key: object):
        super().__init__(
            f"File {key} was taken with other lines; deliver a file's parts together."
        )


def compute_file_digests(df: DataFrame, key: str) -> DataFrame:
    """Compute each file's row count (``lines``) and a content ``digest`` independent of row and column order."""
    row_hash = F.hash(*sorted(df.columns)).cast("bigint")
    return df.groupBy(key).agg(
        F.count("*").alias("lines"),
        F.xxhash64(F.count("*"), F.sum(row_hash)).alias("digest"),
    )


def find_new_files(
    incoming_df: DataFrame, ingested_df: DataFrame, key: str
) -> DataFrame:
    """Return the incoming files not yet ingested, materialized. Both inputs need ``key`` and ``digest`` columns."""
    joined_df = materialize(
        incoming_df.join(ingested_df.selectExpr(key, "digest AS taken"), key, "left")
    )
    if changed_file := joined_df.filter("digest != taken").first():
        raise ChangedFileError(changed_file[key])
    return joined_df.filter("taken IS NULL").drop("taken")
