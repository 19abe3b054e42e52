"""Distributed Bloom filters: a standard filter, and a seen-once/seen-twice pair for duplicate detection.

The seen-once filter must hold every hash, so it grows with the input and is never collected. It uses a
single probe and is sharded across the executors; each task sends the bit indices it sets to the owning
shard (Sanders, Schlag and Mueller, 2013). A hash whose bit is already set is added to the seen-twice filter.
Only that filter is broadcast, and its size depends on the number of distinct duplicates, not the input size.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.concurrency import shuffle_partition_count
from tillwise.llm.words import to_binary_array, flatten_bytes, mix64, mark_run_starts
from tillwise.ml.arrays import coalesce_batches, split_batches_by_key
from tillwise.scratch import materialize

# The seen-once filter has a false positive rate of 1 in 512. A task holds one shard of at most 32 MB at a time.
ONCE_BITS_PER_HASH, MAX_PART_BITS = 512, 2**28
# A broadcast filter has a false positive rate of about 1 in 400. Its segments are built in parallel.
BITS_PER_ENTRY = 16
MAX_PROBES = 4
SEGMENT_BITS = 2**16
# A task flushes its bit indices after this many hashes to bound memory usage.
HASHES_PER_TASK = 2_000_000

HashSource = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]


@dataclass(frozen=True)
class Layout:
    """Segment count and probes per entry of a blocked Bloom filter. All of an entry's bits are in one segment."""

    segments: int
    probes: int

    @classmethod
    def sized_for(cls, entries: int, max_bytes: int) -> "Layout":
        """Size a layout for the given entry count, capped at ``max_bytes`` but with at least one segment."""
        segments = max(
            1,
            min(
                math.ceil(entries * BITS_PER_ENTRY / SEGMENT_BITS),
                8 * max_bytes // SEGMENT_BITS,
            ),
        )
        return cls(
            segments,
            min(
                MAX_PROBES,
                math.ceil(math.log(2) * segments * SEGMENT_BITS / max(1, entries)),
            ),
        )

    def bits(self, entries: np.ndarray) -> np.ndarray:
        """Return the bit indices of each unsigned entry, one row per entry."""
        offsets = (
            mix64(entries).view(np.uint16).reshape(-1, MAX_PROBES)[:, : self.probes]
        )
        return (entries % np.uint64(self.segments)).astype(np.int64)[
            :, None
        ] * SEGMENT_BITS + offsets


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter that is small enough to broadcast."""

    layout: Layout
    data: np.ndarray

    @classmethod
    def of(cls, entries: DataFrame, max_bytes: int) -> "BloomFilter":
        """Build a filter from the ``entry`` column (non-negative longs) of a materialized DataFrame."""
        layout = Layout.sized_for(entries.count(), max_bytes)
        return cls(layout, _build_bitmap(entries, layout))

    def may_hold(self, entries: np.ndarray) -> np.ndarray:
        """Return a membership mask for unsigned entries, with possible false positives but no false negatives."""
        return _get_bits(self.data, self.layout.bits(entries)).all(axis=1)


@dataclass(frozen=True)
class DuplicateFilter:
    """The seen-twice filter, keyed by each hash's bit index in the seen-once filter of size ``once_bits``."""

    once_bits: int
    repeats: BloomFilter

    def suspects(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of candidate duplicates: every hash seen at least twice, plus a few false positives."""
        return self.repeats.may_hold(hashes % np.uint64(self.once_bits))


def build_duplicate_filter(
    df: DataFrame, hash_source: HashSource, expected_hashes: int, max_bytes: int
) -> DuplicateFilter:
    """Build both filters from the unsigned hashes that ``hash_source`` yields for ``df``.

    ``expected_hashes`` is the approximate number of hashes and determines the size of the seen-once filter.
    """
    target_bits = max(1, expected_hashes) * ONCE_BITS_PER_HASH
    num_shards = max(
        shuffle_partition_count(df.sparkSession), math.ceil(target_bits / MAX_PART_BITS)
    )
    bits_per_shard = math.ceil(target_bits / num_shards)
    repeated_bits_df = materialize(
        _find_repeated_bits(df, hash_source, num_shards, bits_per_shard)
    )
    return DuplicateFilter(
        num_shards * bits_per_shard, BloomFilter.of(repeated_bits_df, max_bytes)
    )


def _get_bits(data: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (data[bits >> 3] >> (bits & 7) & 1).astype(bool)


def _set_bits(data: np.ndarray, bits: np.ndarray) -> None:
    np.bitwise_or.at(data, bits >> 3, (1 << (bits & 7)).astype(np.uint8))


def _find_repeated_bits(
    df: DataFrame, hash_source: HashSource, num_shards: int, bits_per_shard: int
) -> DataFrame:
    """Return the index of each seen-once filter bit that is set more than once, as ``entry``.

    Each flush emits a given bit index at most twice.
    """

    def emit_shard_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(
            (pa.record_batch({"hash": hashes}) for hashes in hash_source(batches)),
            HASHES_PER_TASK,
        ):
            bits, counts = np.unique(
                table["hash"].to_numpy() % np.uint64(num_shards * bits_per_shard),
                return_counts=True,
            )
            shard_ids, offsets = np.divmod(
                np.repeat(bits.view(np.int64), np.minimum(counts, 2)), bits_per_shard
            )
            shard_starts = np.flatnonzero(mark_run_starts(shard_ids))
            packed = to_binary_array(
                offsets.astype(np.uint32).view(np.uint8),
                4 * np.append(shard_starts, len(shard_ids)),
            )
            yield pa.record_batch(
                {
                    "part": shard_ids[shard_starts].astype(np.int32),
                    "bits": packed.cast(pa.binary()),
                }
            )

    def merge_shard_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard_id,), chunks in groupby(
            split_batches_by_key(batches, ["part"]), key=itemgetter(0)
        ):
            seen, emitted = np.zeros((2, bits_per_shard // 8 + 1), np.uint8)
            for _, chunk in chunks:
                bits, counts = np.unique(
                    flatten_bytes(chunk["bits"])[0].view(np.uint32), return_counts=True
                )
                new_repeats = bits[
                    ((counts > 1) | _get_bits(seen, bits)) & ~_get_bits(emitted, bits)
                ]
                _set_bits(seen, bits)
                _set_bits(emitted, new_repeats)
                yield pa.record_batch(
                    {"entry": shard_id * bits_per_shard + new_repeats.astype(np.int64)}
                )

    sharded_df = df.mapInArrow(
        emit_shard_bits, "part int, bits binary"
    ).repartitionById(shuffle_partition_count(df.sparkSession), "part")
    return sharded_df.sortWithinPartitions("part").mapInArrow(
        merge_shard_bits, "entry long"
    )


def _build_bitmap(entries: DataFrame, layout: Layout) -> np.ndarray:
    """Build the bitmap of a filter containing every ``entry`` and collect it to the driver."""

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (segment,), chunks in groupby(
            split_batches_by_key(batches, ["segment"]), key=itemgetter(0)
        ):
            segment_bitmap = np.zeros(SEGMENT_BITS // 8, np.uint8)
            for _, chunk in chunks:
                _set_bits(
                    segment_bitmap,
                    layout.bits(chunk["entry"].to_numpy().view(np.uint64)).ravel()
                    % SEGMENT_BITS,
                )
            yield pa.record_batch(
                {"segment": [segment], "data": [segment_bitmap.tobytes()]}
            )

    partitioned_df = entries.withColumn(
        "segment", F.col("entry") % layout.segments
    ).repartition("segment")
    segments = (
        partitioned_df.sortWithinPartitions("segment")
        .mapInArrow(build_segments, "segment long, data binary")
        .toArrow()
    )
    data = np.zeros((layout.segments, SEGMENT_BITS // 8), np.uint8)
    for batch in segments.to_batches():
        data[batch["segment"].to_numpy()] = flatten_bytes(batch["data"])[0].reshape(
            -1, SEGMENT_BITS // 8
        )
    return data.ravel()
