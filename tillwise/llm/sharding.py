"""Build equal-byte shards by histogram sort (Kalé and Krishnan, 1993), using only DataFrame operations.

Each pass counts the exact bytes and rows below a set of probe keys. New probes are added only where a
splitter is still outside its tolerance. The passes scan a narrow table of keys and sizes, and the full
rows are shuffled once, after all splitters are known.
"""

import math
from bisect import bisect_left
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.concurrency import shuffle_partition_count
from tillwise.llm.frames import constant, restore_columns, isolate_columns, with_rank
from tillwise.scratch import materialize

# Storage overhead per record, excluding its text.
RECORD_OVERHEAD_BYTES = 16
# Shards are sorted in range partitions of about this size, so no task holds a whole shard of a large corpus.
RANGE_BYTES, MAX_RANGES = 2**28, 2**18
# Probe keys per unresolved splitter in each pass, reduced if the total would exceed the per-pass budget.
PROBES, PROBES_PER_PASS = 64, 2**16

_MIN_LONG = -(2**63)
_KEY_COLUMNS = ("major", "minor")


class Splitter(NamedTuple):
    """A split key, with the exact byte and row counts below it."""

    key: tuple[int, int]
    bytes: int
    rows: int


class Interval(NamedTuple):
    """Statistics for the rows between consecutive probes: byte and row counts, and min/max of both key columns."""

    start: tuple[int, int]
    bytes: int
    rows: int
    min_major: int
    max_major: int
    min_minor: int
    max_minor: int


def record_size(text: str = "text") -> Column:
    """Return the UTF-8 byte length of a text column (0 if null) plus ``RECORD_OVERHEAD_BYTES``."""
    return F.zeroifnull(F.octet_length(text)).cast("bigint") + RECORD_OVERHEAD_BYTES


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    key: Column | None = None,
    size: Column | None = None,
    tolerance: float = 0.005,
) -> DataFrame:
    """Sort rows into ``num_shards`` shards of near-equal bytes, adding ``size``, ``shard`` and ``slot``.

    Rows are ordered by an integer ``key`` and then ``doc_id``, nulls first, and slots are consecutive from 0
    within each shard. The default key is the text hash, which interleaves sources and keeps identical texts
    adjacent. Each boundary is within ``tolerance`` (a fraction of the shard size) of its ideal position, or as
    close as whole rows allow. Rows with the same key are split across shards only when the tolerance requires
    it, and rows with the same key and id are never split.

    A null text is treated as empty, and a null or negative ``size`` as 0. Some shards may be empty if a row is
    larger than a shard or there are too few rows. Empty input gives empty output. Other columns are preserved
    unless an output column has the same name.
    """
    if num_shards < 1:
        raise ValueError("There must be a shard.")
    key = (
        F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
        if key is None
        else key
    )
    keyed_df = isolate_columns(
        documents,
        major=F.coalesce(key.cast("bigint"), F.lit(_MIN_LONG)),
        minor=F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MIN_LONG)),
        size=F.greatest(
            (record_size() if size is None else size).cast("bigint"), F.lit(0)
        ),
    )
    keys_df = materialize(keyed_df.select(*_KEY_COLUMNS, "size"))
    initial_histogram = _compute_histogram(keys_df, [])
    total_bytes = sum(interval.bytes for interval in initial_histogram)
    target_range_count = min(
        MAX_RANGES,
        max(shuffle_partition_count(documents.sparkSession), total_bytes / RANGE_BYTES),
    )
    ranges_per_shard = math.ceil(target_range_count / num_shards)
    # Range boundaries inside a shard only need to be approximate, so they get a looser tolerance.
    targets = [
        (
            total_bytes * split / (num_shards * ranges_per_shard),
            total_bytes
            / num_shards
            * (0.25 / ranges_per_shard if split % ranges_per_shard else tolerance),
        )
        for split in range(1, num_shards * ranges_per_shard)
    ]
    splitters = _order_splitters(
        _find_splitters(keys_df, initial_histogram, targets), ranges_per_shard
    )

    row_offsets = [0, *(splitter.rows for splitter in splitters)]
    slot_offsets = [
        offset - row_offsets[range_id - range_id % ranges_per_shard]
        for range_id, offset in enumerate(row_offsets)
    ]
    ranged_df = with_rank(
        keyed_df, _KEY_COLUMNS, [splitter.key for splitter in splitters], "range"
    )
    index_in_range = (
        F.row_number().over(Window.partitionBy("range").orderBy(*_KEY_COLUMNS)) - 1
    )
    sharded_df = ranged_df.repartitionById(
        num_shards * ranges_per_shard, "range"
    ).withColumns(
        {
            "shard": F.expr(f"int(range div {ranges_per_shard})"),
            "slot": F.get(constant(slot_offsets, "array<bigint>"), F.col("range"))
            + index_in_range,
        }
    )
    return restore_columns(sharded_df, documents, "size", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to new ``shard=N`` Parquet partitions, with file names in slot order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _find_splitters(
    keys_df: DataFrame, intervals: list[Interval], targets: list[tuple[float, float]]
) -> list[Splitter]:
    """Find a splitter for each (byte offset, tolerance in bytes) target by iteratively refining ``intervals``."""
    resolved = {}
    while intervals:
        cumulative_bytes = list(
            accumulate((interval.bytes for interval in intervals), initial=0)
        )
        cumulative_rows = accumulate(
            (interval.rows for interval in intervals), initial=0
        )
        candidates = list(
            map(
                Splitter,
                (interval.start for interval in intervals),
                cumulative_bytes,
                cumulative_rows,
            )
        )
        unresolved_counts = Counter()
        for target_index in set(range(len(targets))) - resolved.keys():
            target_bytes, tolerance_bytes = targets[target_index]
            interval_index = max(0, bisect_left(cumulative_bytes, target_bytes) - 1)
            nearest = min(
                candidates[interval_index : interval_index + 2],
                key=lambda candidate: abs(candidate.bytes - target_bytes),
            )
            if abs(
                nearest.bytes - target_bytes
            ) <= tolerance_bytes or not _generate_probes(intervals[interval_index], 2):
                resolved[target_index] = nearest
            else:
                unresolved_counts[interval_index] += 1
        if not unresolved_counts:
            break
        probes_per_target = max(
            2, min(PROBES, PROBES_PER_PASS // unresolved_counts.total())
        )
        probes = {
            probe
            for index, count in unresolved_counts.items()
            for probe in _generate_probes(intervals[index], probes_per_target * count)
        }
        probes |= {
            candidate.key
            for index in unresolved_counts
            for candidate in candidates[index : index + 2]
        }
        intervals = _compute_histogram(keys_df, sorted(probes))
    return [resolved[target_index] for target_index in sorted(resolved)]


def _compute_histogram(
    keys_df: DataFrame, probes: list[tuple[int, int]]
) -> list[Interval]:
    """Return the non-empty intervals in key order. Map-side aggregation means only partial totals are shuffled."""
    min_max_aggs = [
        agg_func(column) for column in _KEY_COLUMNS for agg_func in (F.min, F.max)
    ]
    stats_df = (
        with_rank(keys_df, _KEY_COLUMNS, probes, "rank")
        .groupBy("rank")
        .agg(F.sum("size"), F.count("*"), *min_max_aggs)
    )
    start_keys = [(_MIN_LONG, _MIN_LONG), *probes]
    return [
        Interval(start_keys[rank], *stats)
        for rank, *stats in sorted(stats_df.collect())
    ]


def _generate_probes(interval: Interval, num_parts: int) -> set[tuple[int, int]]:
    """Return probes that evenly split an interval's observed range: by major key if it varies, otherwise by id."""

    def get_split_points(low: int, high: int) -> set[int]:
        return (
            {low + 1 + (high - low) * part // num_parts for part in range(1, num_parts)}
            if low < high
            else set()
        )

    major_probes = {
        (major, _MIN_LONG)
        for major in get_split_points(interval.min_major, interval.max_major)
    }
    return major_probes or {
        (interval.min_major, minor)
        for minor in get_split_points(interval.min_minor, interval.max_minor)
    }


def _order_splitters(
    splitters: list[Splitter], ranges_per_shard: int
) -> list[Splitter]:
    """Sort splitters by key, clamping range boundaries to their shard where the tolerance let them cross its bounds."""
    shard_boundaries = sorted(splitters[ranges_per_shard - 1 :: ranges_per_shard])
    range_boundaries = []
    for shard, start in enumerate(range(0, len(splitters), ranges_per_shard)):
        lower_bound, upper_bound = (
            shard_boundaries[max(0, shard - 1) : shard],
            shard_boundaries[shard : shard + 1],
        )
        range_boundaries += [
            min([max([splitter, *lower_bound]), *upper_bound])
            for splitter in splitters[start : start + ranges_per_shard - 1]
        ]
    return sorted(shard_boundaries + range_boundaries)
