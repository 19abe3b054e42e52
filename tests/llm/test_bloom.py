import numpy as np
import pytest

from tillwise.llm import bloom
from tillwise.llm.words import mix64

UNIQUE, REPEATED = 2_000_000, 20_000


def build_sample_filter(spark, max_bytes: int) -> bloom.DuplicateFilter:
    """Build a filter over ids where the lowest are duplicated across partitions and 0 is a third of the rows."""
    duplicates_df = spark.range(REPEATED, numPartitions=2).union(
        spark.range(UNIQUE // 2, numPartitions=2).selectExpr("0L")
    )
    df = spark.range(UNIQUE, numPartitions=3).union(duplicates_df)

    def hash_batches(batches):
        return (mix64(batch["id"].to_numpy().view(np.uint64)) for batch in batches)

    return bloom.build_duplicate_filter(df, hash_batches, df.count(), max_bytes)


@pytest.mark.parametrize("part_bits", [2**28, 2**24])
def test_broadcast_filter_is_sized_for_duplicates_only(spark, monkeypatch, part_bits):
    monkeypatch.setattr(bloom, "MAX_PART_BITS", part_bits)
    duplicate_filter = build_sample_filter(spark, 2**27)
    is_candidate = duplicate_filter.suspects(mix64(np.arange(UNIQUE, dtype=np.uint64)))
    assert is_candidate[:REPEATED].all() and is_candidate[REPEATED:].mean() < 0.01
    assert 8 * duplicate_filter.repeats.data.nbytes < UNIQUE / 4


def test_undersized_filter_has_no_false_negatives(spark):
    duplicate_filter = build_sample_filter(spark, 1)
    assert duplicate_filter.repeats.data.nbytes == bloom.SEGMENT_BITS // 8
    assert duplicate_filter.suspects(mix64(np.arange(REPEATED, dtype=np.uint64))).all()
