"""Skew-aware joins and aggregations for tables dominated by one customer, product or invoice."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from tillwise.concurrency import estimate_size_bytes, shuffle_partition_count
from tillwise.scratch import materialize

# Broadcast threshold, in bytes of uncompressed rows.
BROADCAST_BYTES = 32 * 2**20
# A table whose files are at least this many times smaller than the threshold is broadcast without a size scan.
MAX_COMPRESSION_RATIO = 64
# A key with more rows than this is salted across several tasks.
ROWS_PER_SALT = 2_000_000
# Number of sampled rows per salt when detecting hot join keys.
SAMPLED_PER_SALT = 200
# Skew detection before repartitioning samples one in ROWS_PER_SAMPLE rows; a hot key needs at least MIN_HOT_SAMPLES hits.
ROWS_PER_SAMPLE, MIN_HOT_SAMPLES = 500, 10


def can_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized table fits in ``BROADCAST_BYTES``, scanning it only if file size is inconclusive."""
    file_bytes = estimate_size_bytes(df)
    if not file_bytes <= BROADCAST_BYTES < file_bytes * MAX_COMPRESSION_RATIO:
        return file_bytes <= BROADCAST_BYTES
    column_sizes = [
        _estimate_value_bytes(df[field.name], field.dataType) for field in df.schema
    ]
    return (
        df.agg(F.sum(sum(column_sizes, F.lit(8)))).first()[0] or 0
    ) <= BROADCAST_BYTES


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size of a value in an uncompressed row, in bytes."""
    match kind:
        case StringType() | BinaryType():
            payload_bytes = F.octet_length(value)
        case StructType():
            payload_bytes = sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in kind
                ),
                F.lit(8),
            )
        case ArrayType():
            payload_bytes = F.aggregate(
                value,
                F.expr("16L"),
                lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
            )
        case MapType():
            map_arrays = (F.map_keys(value), kind.keyType), (
                F.map_values(value),
                kind.valueType,
            )
            payload_bytes = sum(
                _estimate_value_bytes(array, ArrayType(element_type))
                for array, element_type in map_arrays
            )
        case _:
            payload_bytes = F.lit(16 if isinstance(kind, DecimalType) else 0)
    return F.zeroifnull(payload_bytes).cast("bigint") + 8


def lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``fact_df``, whose keys may be skewed, to a materialized ``lookup_df`` with few rows per key.

    The lookup table is broadcast only if it fits in ``BROADCAST_BYTES``. Otherwise both sides are shuffled,
    with the hot keys salted. ``how`` is inner, left, left_semi or left_anti.
    """
    if can_broadcast(lookup_df):
        return fact_df.join(F.broadcast(lookup_df), list(join_keys), how)
    return _salted_join(fact_df, lookup_df, list(join_keys), how)


def _salted_join(
    fact_df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Join by salting the fact rows of hot keys and replicating only those keys' lookup rows for each salt.

    Sampling affects partition balance, never the result. It finds at most one hot key per
    ``ROWS_PER_SALT`` fact rows, which bounds the size of the broadcast.
    """
    sample_df = fact_df.select(*join_keys).sample(
        min(1.0, SAMPLED_PER_SALT / ROWS_PER_SALT), seed=0
    )
    salt_counts_df = sample_df.groupBy(*join_keys).agg(
        F.expr(f"int(ceil(count(*) / {SAMPLED_PER_SALT})) AS _salts")
    )
    hot_keys_df = F.broadcast(materialize(salt_counts_df.filter("_salts > 1")))
    salted_df = fact_df.join(hot_keys_df, join_keys, "left").withColumn(
        "_salt", F.expr("spark_partition_id() % coalesce(_salts, 1)")
    )
    replicated_df = lookup_df.join(hot_keys_df, join_keys, "left").withColumn(
        "_salt", F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))")
    )
    # Force a sort-merge join: Spark's size estimate counts an array as one value, so it may still broadcast either side.
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts").hint("merge"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def _estimate_key_distribution(df: DataFrame, key: str) -> tuple[int, list]:
    """Return the estimated number of rows with a non-null ``key``, and the list of hot keys."""
    num_partitions = shuffle_partition_count(df.sparkSession)
    sample_counts_df = (
        df.select(key).dropna().sample(1 / ROWS_PER_SAMPLE, seed=0).rollup(key).count()
    )
    counts = dict(
        sample_counts_df.filter(f"count >= {MIN_HOT_SAMPLES}")
        .orderBy(F.desc("count"))
        .limit(2 * num_partitions + 1)
        .collect()
    )
    sample_size = counts.pop(None, 0)
    return sample_size * ROWS_PER_SAMPLE, [
        value
        for value, count in counts.items()
        if 2 * num_partitions * count > sample_size
    ]


def find_skewed_keys(df: DataFrame, key: str) -> list:
    """Return the non-null values of ``key`` that would fill over half of a shuffle partition, based on a sample.

    The number of skewed keys is at most twice the number of partitions.
    """
    return _estimate_key_distribution(df, key)[1]


def aggregate_by_key(
    df: DataFrame,
    key: str,
    agg_func: Callable[[DataFrame], DataFrame],
    rows_per_task: int,
    source: DataFrame | None = None,
) -> DataFrame:
    """Apply ``agg_func``, whose grouping must include ``key``, in tasks of up to roughly ``rows_per_task`` rows.

    For small groups, map-side aggregation saves little and makes a task hold its whole input split in
    memory. Rows are therefore repartitioned first, except for hot keys, which are still combined map-side.
    Pass ``source`` to sample the keys from a DataFrame that has them and is cheaper to read than ``df``.
    """
    row_count, hot_keys = _estimate_key_distribution(
        df if source is None else source, key
    )
    num_tasks = ceil(row_count / rows_per_task)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_hot = F.col(key).isNotNull() & F.col(key).isin(hot_keys)
    non_skewed_df = df.filter(~is_hot)
    repartitioned_df = (
        non_skewed_df.repartition(num_tasks, key)
        if num_tasks > num_cores
        else non_skewed_df.repartition(key)
    )
    return (
        agg_func(repartitioned_df).unionByName(agg_func(df.filter(is_hot)))
        if hot_keys
        else agg_func(repartitioned_df)
    )


def join_group_summary(
    df: DataFrame, summary_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each row to its group's row in ``summary_df``, which is evaluated only once.

    Without grouping keys, the summary must be a single row and its values are added as literals.
    """
    if by:
        return lookup(df, materialize(summary_df), by)
    (summary_row,) = summary_df.selectExpr(
        *[f"string({name})" for name in summary_df.columns]
    ).collect()
    return df.withColumns(
        {
            name: F.lit(value).cast(dtype)
            for (name, dtype), value in zip(summary_df.dtypes, summary_row)
        }
    )
