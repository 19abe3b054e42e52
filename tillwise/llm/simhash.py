"""Find near-duplicate groups using 64-bit SimHash fingerprints and pivot distance tables.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound
on their Hamming distance (Micó, Oncina and Vidal, 1994). A pair is pruned if its largest bound exceeds the
threshold, and the remaining candidates are verified. Pruning alone would still visit every pair, so fingerprints
are first partitioned into small buckets such that any two within the threshold share a bucket
(Manku, Jain and Das Sarma, 2007).
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.concurrency import shuffle_partition_count
from tillwise.llm.frames import (
    DOCUMENT_KEY_EXPR,
    constant,
    join_findings,
    apply_text_udf,
    restore_columns,
    sanitize_text,
    prepare_documents,
)
from tillwise.llm.words import Words, mix64, slice_spans, windows
from tillwise.ml.components import connected_components, merge_roots
from tillwise.operators.joins import lookup
from tillwise.scratch import materialize

HASH_SEED = 42
# At a threshold of three bits, each pivot prunes more than half of the unrelated pairs.
PIVOTS = mix64(np.arange(1, 17, dtype=np.uint64))
# Buckets with more distinct fingerprints than this are split again.
BUCKET_ROWS = 1024

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def simhash(text: str | Column, shingle_words: int = 3) -> Column:
    """Return the SimHash as a long: the bits set in over half of the XXH64 hashes of the full text's word shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. Repeated shingles count once per occurrence, a text
    shorter than ``shingle_words`` forms a single shingle, and a text that is null or has no words hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        words = Words.split(pc.ascii_lower(texts)).spaced()
        text_indices, starts, ends = windows(
            words.offsets, shingle_words, keep_short=True
        )
        shingles = slice_spans(words.data, words.starts[starts], words.ends[ends - 1])
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            "<u8",
            len(shingles),
        )
        bit_counts = [
            np.bincount(
                256 * text_indices + byte_values, minlength=256 * len(texts)
            ).reshape(-1, 256)
            @ _BYTE_TO_BITS
            for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        majority_bits = (
            2 * np.hstack(bit_counts)
            > np.bincount(text_indices, minlength=len(texts))[:, None]
        )
        return pa.array(
            np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
        )

    return apply_text_udf(compute_fingerprints, "bigint", sanitize_text(text))


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the lowest id in the group) for each input row.

    Groups are the connected components of fingerprints that differ in at most ``max_distance`` bits.
    Fingerprints are deduplicated before the search, so a group may have any size. Texts are not truncated;
    those that are null or have no words get fingerprint 0 and are matched like any other. ``component_id`` is
    null only if all ids in the group are null. Other columns are ignored, and empty input gives empty output.
    """
    groups_df = _assign_groups(
        prepare_documents(documents), shingle_words, max_distance
    )
    return groups_df.selectExpr("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one unmodified row, with the lowest id, per group from ``find_near_duplicate_groups``."""
    prepared_df = prepare_documents(documents)
    groups_df = materialize(
        _assign_groups(prepared_df, shingle_words, max_distance).filter(
            "component IS NOT NULL"
        )
    )
    min_id_by_component = groups_df.filter("document.doc_id <=> component_id").groupBy(
        "component"
    )
    representatives_df = materialize(
        min_id_by_component.agg(
            F.expr("min(document) AS document"), F.expr("count(*) > 1 AS tied")
        )
    )
    # Rows tied on the lowest id are removed along with the duplicates, then one of them is added back.
    excluded_df = lookup(
        groups_df,
        representatives_df.filter("NOT tied").select("document"),
        ["document"],
        "left_anti",
    )
    deduplicated_df = join_findings(
        prepared_df, materialize(excluded_df.select("document").distinct()), "left_anti"
    )
    tied_df = representatives_df.filter("tied").select("document")
    if not tied_df.isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            join_findings(prepared_df, tied_df, "left_semi").dropDuplicates(
                ["document"]
            )
        )
    return restore_columns(deduplicated_df, documents)


def find_fingerprint_components(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return the connected ``component`` of each ``fingerprint`` that is within ``max_distance`` of another.

    Expects distinct, materialized fingerprints. Each component is identified by one of its members.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("The distance must be from 0 to 15 bits.")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches):
            yield _find_spanning_edges(
                batch["bucket"].to_numpy(),
                batch["fingerprint"].to_numpy(),
                max_distance,
            )

    bucketed_df = assign_bounded_buckets(fingerprints_df, max_distance).repartition(
        shuffle_partition_count(fingerprints_df.sparkSession), "bucket"
    )
    edges_df = (
        bucketed_df.sortWithinPartitions("bucket")
        .mapInArrow(find_edges, "a long, b long")
        .withColumn("graph", F.lit(0))
    )
    return connected_components(edges_df).selectExpr("node AS fingerprint", "component")


def assign_bounded_buckets(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Replicate fingerprints into bounded-size buckets such that any two within ``max_distance`` share a bucket.

    The varying bits are distributed round-robin over ``max_distance + 1`` masks, so by the pigeonhole principle
    a near-duplicate pair matches under at least one mask. Oversized buckets are split recursively in the same
    way, on the bits that still vary within them.
    """
    varying_bits_expr = "filter(sequence(0, 63), place -> bit_get(varying, place) = 1)"
    mask_bits_expr = f"filter({varying_bits_expr}, (place, number) -> number % {max_distance + 1} = part)"
    mask_expr = (
        f"aggregate({mask_bits_expr}, 0L, (mask, place) -> mask | shiftleft(1L, place))"
    )
    masks_col = F.expr(
        f"transform(sequence(0, {max_distance}), part -> {mask_expr}) AS masks"
    )
    bucket_aggs = [
        F.expr("count(*) AS size"),
        F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
    ]

    (initial_masks,) = (
        fingerprints_df.sparkSession.sql("SELECT -1L AS varying")
        .select(masks_col)
        .first()
    )
    pending_df = fingerprints_df.withColumns(
        {"bucket": F.lit(0), "masks": constant(initial_masks, "array<bigint>")}
    )
    completed_dfs = []
    while True:
        bucketed_df = pending_df.selectExpr(
            "bucket", "fingerprint", "explode(masks) AS mask"
        )
        bucketed_df = materialize(
            bucketed_df.selectExpr(
                "xxhash64(bucket, mask, fingerprint & mask) AS bucket", "fingerprint"
            )
        )
        bucket_stats_df = bucketed_df.groupBy("bucket").agg(*bucket_aggs)
        oversized_df = bucket_stats_df.filter(
            f"size > {BUCKET_ROWS} AND bit_count(varying) > {max_distance}"
        )
        oversized_df = materialize(oversized_df.select("bucket", masks_col))
        if oversized_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, bucketed_df)
        completed_dfs.append(lookup(bucketed_df, oversized_df, ["bucket"], "left_anti"))
        pending_df = lookup(bucketed_df, oversized_df, ["bucket"])


def _assign_groups(
    prepared_df: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document``, ``fingerprint``, ``component_id`` and ``component`` (null for singletons)."""
    fingerprints_df = materialize(
        prepared_df.select(
            F.expr(DOCUMENT_KEY_EXPR),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.expr("min(document.doc_id) AS lowest"), F.expr("count(*) AS copies")
        )
    )
    components_df = lookup(
        distinct_df,
        find_fingerprint_components(distinct_df, max_distance),
        ["fingerprint"],
        "left",
    )
    duplicates_df = components_df.filter("component IS NOT NULL OR copies > 1")
    duplicates_df = materialize(
        duplicates_df.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_ids_df = materialize(
        duplicates_df.groupBy("component").agg(F.expr("min(lowest) AS component_id"))
    )
    mapping_df = materialize(
        lookup(
            duplicates_df.select("fingerprint", "component"),
            component_ids_df,
            ["component"],
        )
    )
    component_id = F.coalesce("component_id", "document.doc_id")
    return lookup(fingerprints_df, mapping_df, ["fingerprint"], "left").withColumn(
        "component_id", component_id
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        combined = pa.concat_batches([*buffered, batch])
        buckets = combined["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        buffered = [combined.slice(last_bucket_start)]
        yield combined.slice(0, last_bucket_start)
    yield from buffered


def _find_spanning_edges(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return a spanning forest of the near-duplicate graph within each bucket, with at most one edge per row."""
    pivot_distances = np.bitwise_count(
        fingerprints.view(np.uint64)[:, None] ^ PIVOTS
    ).astype(np.int8)
    order = np.lexsort((fingerprints, pivot_distances[:, 0], buckets))
    buckets = buckets[order]
    fingerprints = fingerprints[order]
    pivot_distances = pivot_distances[order]
    roots = active = np.arange(len(order))
    # Compare each row with later rows only while their first-pivot distances differ by at most max_distance.
    for offset in count(1):
        active = active[active + offset < len(order)]
        active = active[
            (buckets[active + offset] == buckets[active])
            & (
                pivot_distances[active + offset, 0] - pivot_distances[active, 0]
                <= max_distance
            )
        ]
        if not len(active):
            break
        candidates = active[
            np.abs(pivot_distances[active + offset] - pivot_distances[active]).max(
                axis=1
            )
            <= max_distance
        ]
        differing_bits = (
            fingerprints[candidates] ^ fingerprints[candidates + offset]
        ).view(np.uint64)
        matches = candidates[np.bitwise_count(differing_bits) <= max_distance]
        roots = merge_roots(roots, matches, matches + offset)
    non_roots = np.flatnonzero(roots != np.arange(len(order)))
    return pa.record_batch(
        {"a": fingerprints[roots[non_roots]], "b": fingerprints[non_roots]}
    )
