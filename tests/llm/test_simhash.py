import random

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    to_sorted_tuples,
    lower_ascii,
    random_text,
    collect_records,
    create_df,
    with_conflicting_columns,
    split_words,
)
from tillwise.llm import jobs, simhash
from tillwise.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_components,
    find_near_duplicate_groups,
    assign_bounded_buckets,
)
from tillwise.ml import components
from tillwise.scratch import materialize

ROWS = [
    *((n, f"{random_text(400, n % 7)} {random_text(n % 5, n)}") for n in range(70)),
    (
        100,
        random_text(400, 1)
        .upper()
        .replace("Ü", "ü")
        .replace("É", "é")
        .replace(" ", "\n "),
    ),
    (101, "a b c a b c a b d"),
    *EDGE_CASE_ROWS,
]


def reference_simhash(text: str | None) -> int:
    words = split_words(lower_ascii(text or ""))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(fingerprints: list[int], distance: int = 3) -> list[int]:
    """Return the lowest index in each fingerprint's connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= distance
    groups = np.arange(len(fingerprints))
    while not np.array_equal(
        groups,
        neighbor_min := np.where(adjacency, groups, len(fingerprints)).min(axis=1),
    ):
        groups = neighbor_min[neighbor_min]
    return groups.tolist()


def expected_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = brute_force_groups(fingerprints)
    ids_by_group = {
        group: {row[0] for row, row_group in zip(rows, groups) if row_group == group}
        - {None}
        for group in groups
    }
    return [
        (row[0], value, min(ids_by_group[group], default=None))
        for row, value, group in zip(rows, fingerprints, groups)
    ]


def test_groups_match_all_pairs_comparison(spark):
    actual = find_near_duplicate_groups(
        with_conflicting_columns(create_df(spark, ROWS), "fingerprint")
    ).collect()
    assert to_sorted_tuples(
        (doc_id, value % 2**64, min_id) for doc_id, value, min_id in actual
    ) == to_sorted_tuples(expected_groups(ROWS))


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated = collect_records(
        drop_near_duplicates(
            with_conflicting_columns(create_df(spark, ROWS), "fingerprint")
        )
    )
    groups = dict(
        zip(
            brute_force_groups([reference_simhash(text) for _, text in ROWS]),
            expected_groups(ROWS),
        )
    )
    assert to_sorted_tuples(deduplicated, "doc_id") == to_sorted_tuples(
        (min_id,) for *_, min_id in groups.values()
    )
    assert set(to_sorted_tuples(deduplicated, "doc_id", "text")) <= set(ROWS)
    assert_conflicting_columns_preserved(deduplicated)


@pytest.mark.parametrize("distance", [1, 3])
def test_splitting_oversized_buckets_preserves_components(spark, monkeypatch, distance):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 40)
    monkeypatch.setattr(components, "TASK_EDGES", 150)
    rng = random.Random(distance)
    center = rng.getrandbits(64)
    noisy_bits = [63, *rng.sample(range(63), 19)]
    cluster = {
        center ^ sum(1 << bit for bit in noisy_bits if rng.random() < 0.4)
        for _ in range(1200)
    }
    chain = [2 ** (distance * step) - 1 for step in range(20)]
    fingerprints = sorted(
        {*cluster, *chain, *(rng.getrandbits(64) for _ in range(200))}
    )
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = materialize(
        create_df(spark, [(value,) for value in signed], fingerprint="int64")
    )
    component_by_fingerprint = dict(
        find_fingerprint_components(fingerprints_df, distance).collect()
    )
    labels = [component_by_fingerprint.get(value, value) for value in signed]
    assert [labels.index(label) for label in labels] == brute_force_groups(
        fingerprints, distance
    )
    assert (
        assign_bounded_buckets(fingerprints_df, distance)
        .groupBy("bucket")
        .count()
        .filter("count > 40")
        .isEmpty()
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_records(find_near_duplicate_groups(create_df(spark, []))) == []


def test_job_matches_brute_force(spark, medium_dir):
    rows = jobs.read_corpus(spark, medium_dir).select("doc_id", "text").collect()
    expected = [
        (doc_id, f"{value:016x}", min_id)
        for doc_id, value, min_id in expected_groups(rows)
    ]
    assert to_sorted_tuples(
        jobs.simhash_groups(spark, medium_dir).collect()
    ) == to_sorted_tuples(expected)
