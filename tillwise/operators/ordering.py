"""Row numbering, lag columns and pagination without sorting a table, or a large group, in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.joins import join_group_summary
from tillwise.schemas import create_small_df
from tillwise.scratch import materialize

SortOrder = Sequence[str | Column]

# Maximum number of rows sorted in one window partition.
WINDOW_ROWS = 20_000


def with_global_position(
    df: DataFrame, order_by: SortOrder, name: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers in ``order_by`` order, which must not have ties.

    Rows are range-partitioned, then sorted and numbered within each partition. The offsets come from
    the partition sizes, collected as one row per partition. The sorted rows are materialized first, so
    that offsets and row numbers always refer to the same partitioning.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered_df = materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    offsets = []
    for partition_id, row_count, first_id in sorted(
        numbered_df.groupBy("_range").agg(F.count("*"), F.min("_serial")).collect()
    ):
        offsets.append((partition_id, start - first_id))
        start += row_count
    offsets = create_small_df(
        df.sparkSession, offsets, {"_range": "int", "_offset": "bigint"}
    )
    return numbered_df.join(F.broadcast(offsets), "_range").selectExpr(
        *df.columns, f"_serial + _offset AS {name}"
    )


def with_group_position(
    df: DataFrame, by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add a zero-based ``position`` within each group of non-null ``by`` values, and ``group_size``."""
    numbered_df = with_global_position(df, [*by, *order_by], "position")
    group_stats_df = numbered_df.groupBy(*by).agg(
        F.expr("min(position) AS _first"), F.expr("count(*) AS group_size")
    )
    return (
        join_group_summary(numbered_df, group_stats_df, by)
        .withColumn("position", F.expr("position - _first"))
        .drop("_first")
    )


def with_lag_columns(
    df: DataFrame, by: str, order_by: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>`` from the preceding row in the same group, or null for the group's first row.

    The sorted rows are split into fixed-size blocks regardless of group size. Each block also gets
    a copy of the preceding row, so a plain ``lag`` within the block is correct at block boundaries.
    """
    block_expr = f"_position div {WINDOW_ROWS}"
    next_row_block_expr = f"(_position + 1) div {WINDOW_ROWS}"
    blocks_df = with_global_position(df, [by, *order_by], "_position").selectExpr(
        "*", f"explode(sequence({block_expr}, {next_row_block_expr})) AS _block"
    )
    window = Window.partitionBy("_block", by).orderBy("_position")
    lagged_df = blocks_df.withColumns(
        {f"previous_{column}": F.lag(column).over(window) for column in columns}
    )
    return lagged_df.filter(f"_block = {block_expr}").drop("_block", "_position")


def get_page(
    df: DataFrame, order_by: SortOrder, page_number: int, size: int
) -> DataFrame:
    """Return the given one-based page, with each row's global position as ``row_pos``.

    Early pages use a top-k query. Deep pages number the whole table to avoid moving all preceding rows to one task.
    """
    last_position = page_number * size
    if last_position <= WINDOW_ROWS:
        row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
        numbered_df = (
            df.orderBy(*order_by).limit(last_position).withColumn("row_pos", row_number)
        )
    else:
        numbered_df = with_global_position(df, order_by, "row_pos", start=1)
    return numbered_df.filter(
        F.col("row_pos").between(last_position - size + 1, last_position)
    ).select("row_pos", *df.columns)


def sample_rows(
    df: DataFrame, size: int, keys: Sequence[str], seed: int = 0
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or return all rows if there are fewer.

    The rows with the lowest hashes of their unique ``keys`` are selected, so row order and partitioning
    do not matter. A top-k alone would collect ``size`` rows from every partition. Pre-filtering on the hash
    leaves about twice ``size`` rows in total; the probability of leaving too few is below 1e-20.
    """
    key_hash = F.xxhash64(F.lit(seed), *keys)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, *keys)
        .limit(size)
    )
