"""Remove every passage that occurs more than once, by applying genomic k-mer counting to word windows.

A window's minimiser is its lowest-ranked short phrase, so identical windows have the same minimiser and
adjacent windows usually share one. Each run of such windows, a super-k-mer, is shuffled to its minimiser's
bucket as one packed string, so a word is shuffled about three times instead of once per window. Sorting
within each bucket then gives exact window counts (Li et al., 2013; Deorowicz et al., 2015).
"""

from collections.abc import Iterator
from itertools import islice, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.concurrency import shuffle_partition_count, run_concurrently
from tillwise.llm.frames import (
    DOCUMENT_KEY_EXPR,
    DOCUMENT_KEY_FIELD,
    broadcast_model,
    join_findings,
    apply_text_udf,
    restore_columns,
    to_struct_array,
    prepare_documents,
)
from tillwise.llm.words import (
    HashIndex,
    Words,
    to_binary_array,
    chunk_batches,
    flatten_bytes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    slice_spans,
    hash_spans,
    windows,
)
from tillwise.ml.arrays import coalesce_batches
from tillwise.scratch import materialize

PHRASE_WORDS = 5
# Periodic text can keep the same minimiser indefinitely, so super-k-mers are capped at this many windows.
MAX_RUN_LENGTH = 256
# Number of super-k-mers a task checks for duplicates at a time before the shuffle (map-side combine).
COMBINE_BATCH_ROWS = 50_000
# Sample this many documents or this fraction, whichever is larger. Affects packing and balance, never the result.
SAMPLE_DOCUMENTS, SAMPLE_SHARE = 5_000, 0.001
# Limits on dictionary-encoded words and on common phrases ranked last. They cap the broadcast at about 30 MB.
CODED_WORDS = 250_000
MAX_CODED_BYTES = 40
COMMON_PHRASES = 500_000
MIN_COMMON_COUNT = 10

# Bytes that never occur in a word: whitespace other than the space character, and bytes invalid in UTF-8.
_CODE_TERMINATORS = bytes([9, 10, 11, 12, 13, 0xC0, 0xC1, *range(0xF5, 0x100)])
_IS_WORD_TERMINATOR = np.isin(np.arange(256), list(_CODE_TERMINATORS + b" "))


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Remove from ``text`` every word in a sequence of ``window`` consecutive words that also occurs elsewhere.

    Words are split on ASCII whitespace and are not normalised. All occurrences are removed, including repeats
    within one document, and windows are matched against the original input. Whitespace around a removed span
    is preserved. Adds ``n_words``, ``n_removed`` and ``removed``, the word index spans from ``start``
    (inclusive) to ``end`` (exclusive).

    A null text becomes empty, a text shorter than a window is unchanged, and long texts are not truncated.
    Duplicate rows count as repeats of each other, and ids may be null or non-unique. Empty input gives empty
    output. Other columns are preserved unless an output column has the same name.
    """
    if window < 1:
        raise ValueError("A window holds at least one word.")
    prepared_df = prepare_documents(documents)
    annotated_df = join_findings(
        prepared_df,
        _find_repeated_windows(
            prepared_df.selectExpr(DOCUMENT_KEY_EXPR, "text"), window
        ),
    )
    result_schema = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
    cleaned_df = annotated_df.withColumn(
        "cut",
        apply_text_udf(
            lambda texts, edges: _remove_covered_words(texts, edges, window),
            result_schema,
            "text",
            "edges",
        ),
    )
    return restore_columns(
        cleaned_df.drop("text").select("*", "cut.*"),
        documents,
        "text",
        "n_words",
        "n_removed",
        "removed",
    )


def super_kmers(texts_df: DataFrame, window: int) -> DataFrame:
    """Return one row per super-k-mer, a run of consecutive windows with the same minimiser.

    Each row has its ``bucket``, ``document``, ``first`` word index, number of ``windows`` and ``packed`` words.
    """
    broadcast_encoder = broadcast_model(
        texts_df.sparkSession, _fit_encoder(texts_df, window)
    )

    def emit_super_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in coalesce_batches(
            map(broadcast_encoder.value.super_kmers, chunk_batches(batches)),
            COMBINE_BATCH_ROWS,
        ):
            yield from (
                _salt_resolved_rows(_resolve_duplicates(batch))
                for batch in table.combine_chunks().to_batches()
            )

    return texts_df.mapInArrow(
        emit_super_kmers,
        f"bucket int, {DOCUMENT_KEY_FIELD}, first int, windows int, packed binary",
    )


def _find_repeated_windows(texts_df: DataFrame, window: int) -> DataFrame:
    """Return the sorted start and end positions (``edges``) of repeated-window runs, per document that has any."""

    def emit_run_boundaries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_run_boundaries(batch, window) for batch in _rebatch_by_bucket(batches)
        )

    bucketed_df = super_kmers(texts_df, window).repartition(
        shuffle_partition_count(texts_df.sparkSession), "bucket"
    )
    deltas_df = bucketed_df.sortWithinPartitions("bucket").mapInArrow(
        emit_run_boundaries, f"{DOCUMENT_KEY_FIELD}, edge int, step int"
    )
    # Merge adjacent runs: the -1 and +1 steps cancel where one run ends and the next begins.
    boundaries_df = (
        deltas_df.groupBy("document", "edge")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    return materialize(
        boundaries_df.groupBy("document").agg(
            F.expr("sort_array(collect_list(edge)) AS edges")
        )
    )


def _phrase_hashes(words: Words, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` single-spaced words, including those that cross text boundaries."""
    return hash_spans(
        words.data,
        words.starts[: max(0, len(words.starts) - size + 1)],
        words.ends[size - 1 :],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


class _SuperKmerEncoder:
    """Split texts into packed super-k-mers.

    Frequent words are dictionary-encoded in one to three bytes; other words are stored verbatim, followed by a
    space. Terminator bytes occur only at the end of a word, so packed windows are equal if and only if their
    words are. Common phrases get a rank penalty that grows with frequency, so that a boilerplate line does not
    cause skew by pulling all the surrounding windows into one bucket.
    """

    def __init__(
        self,
        window: int,
        vocabulary: pa.Array,
        phrase_hashes: np.ndarray,
        phrase_counts: np.ndarray,
    ):
        self.window = window
        self.phrase_words = min(window, PHRASE_WORDS)
        prefix_bytes = bytes(np.flatnonzero(~_IS_WORD_TERMINATOR).tolist())
        codes = (
            bytes(code)
            for size in range(3)
            for code in product(*[prefix_bytes] * size, _CODE_TERMINATORS)
        )
        data, offsets = flatten_bytes(vocabulary)
        word_hashes, order = np.unique(
            hash_spans(data, offsets[:-1], offsets[1:]), return_index=True
        )
        self.known = HashIndex(word_hashes)
        self.vocabulary = to_binary_array(data, offsets).take(order)
        self.codes = pa.array(
            list(islice(codes, len(vocabulary))), pa.large_binary()
        ).take(order)
        order = np.argsort(phrase_hashes)
        self.common = HashIndex(phrase_hashes[order])
        self.handicaps = (
            np.append(1 + np.log2(phrase_counts[order]), 0).astype(np.uint64) << 56
        )

    def pack(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Encode single-spaced words and return the packed bytes with each word's byte offset."""
        raw_words = to_binary_array(
            words.data, np.append(words.starts, len(words.data))
        )
        vocab_indices = self.known.find(
            hash_spans(words.data, words.starts, words.ends + 1)
        )
        vocab_indices = pa.array(vocab_indices, mask=vocab_indices < 0)
        in_vocabulary = pc.equal(
            self.vocabulary.take(vocab_indices), raw_words
        ).fill_null(False)
        return flatten_bytes(
            pc.if_else(in_vocabulary, self.codes.take(vocab_indices), raw_words)
        )

    def super_kmers(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the super-k-mer rows for one batch of texts."""
        words = Words.split(batch["text"]).spaced()
        phrase_hashes = _phrase_hashes(words, self.phrase_words)
        ranks = phrase_hashes >> 8 | self.handicaps[self.common.find(phrase_hashes)]
        text_indices, starts, _ = windows(words.offsets, self.window)
        minimisers = _sliding_minimum(ranks, self.window - self.phrase_words + 1)[
            starts
        ]
        run_starts = np.maximum.accumulate(
            starts * mark_run_starts(text_indices, minimisers)
        )
        first_windows = np.flatnonzero((starts - run_starts) % MAX_RUN_LENGTH == 0)
        text_indices = text_indices[first_windows]
        first_words = starts[first_windows]
        run_lengths = np.diff(first_windows, append=len(starts))
        data, offsets = self.pack(words)
        packed = slice_spans(
            data,
            offsets[first_words],
            offsets[first_words + run_lengths + self.window - 1],
        )
        return pa.record_batch(
            {
                "bucket": minimisers[first_windows].astype(np.int32),
                "document": batch["document"].take(text_indices),
                "first": (first_words - words.offsets[text_indices]).astype(np.int32),
                "windows": run_lengths.astype(np.int32),
                "packed": pa.array(packed, pa.binary()),
            }
        )


def _fit_encoder(texts_df: DataFrame, window: int) -> _SuperKmerEncoder:
    sample_fraction = min(
        1.0, max(SAMPLE_SHARE, SAMPLE_DOCUMENTS / max(1, texts_df.count()))
    )
    sample_df = materialize(texts_df.select("text").sample(sample_fraction, seed=0))

    def emit_phrase_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            hashes = _phrase_hashes(
                Words.split(chunk["text"]).spaced(), min(window, PHRASE_WORDS)
            )
            yield pa.record_batch({"value": hashes.view(np.int64)})

    def collect_most_frequent(
        values_df: DataFrame, min_count: int, limit: int
    ) -> pa.Table:
        counts_df = (
            values_df.groupBy("value").count().filter(F.col("count") >= min_count)
        )
        return counts_df.orderBy(F.desc("count"), "value").limit(limit).toArrow()

    words_df = sample_df.select(F.explode(F.split("text", r"\s+")).alias("word"))
    words_df = words_df.filter(
        F.octet_length("word").between(1, MAX_CODED_BYTES)
    ).selectExpr("concat(word, ' ') AS value")
    vocabulary, common_phrases = run_concurrently(
        texts_df.sparkSession,
        lambda: collect_most_frequent(words_df, 1, CODED_WORDS),
        lambda: collect_most_frequent(
            sample_df.mapInArrow(emit_phrase_hashes, "value long"),
            MIN_COMMON_COUNT,
            COMMON_PHRASES,
        ),
    )
    hashes = common_phrases["value"].to_numpy().view(np.uint64)
    return _SuperKmerEncoder(
        window,
        vocabulary["value"].combine_chunks(),
        hashes,
        common_phrases["count"].to_numpy(),
    )


def _resolve_duplicates(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Set ``packed`` to null on all but two copies of each super-k-mer. Null marks a row as a known duplicate."""
    value_ids = batch["packed"].dictionary_encode().indices.fill_null(-1).to_numpy()
    order = np.argsort(value_ids, kind="stable")
    is_resolved = np.zeros(len(batch), bool)
    is_resolved[order[2:]] = value_ids[order[2:]] == value_ids[order[:-2]]
    return batch.set_column(4, "packed", pc.if_else(is_resolved, None, batch["packed"]))


def _salt_resolved_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Assign known duplicates to pseudo-random buckets, so that a heavily repeated passage does not cause skew."""
    seeds = batch["document"].field("text_hash").to_numpy().view(np.uint64) + np.arange(
        len(batch), dtype=np.uint64
    )
    buckets = pc.if_else(
        batch["packed"].is_null(), mix64(seeds).astype(np.int32), batch["bucket"]
    )
    return batch.set_column(0, "bucket", buckets)


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that each bucket's unresolved rows stay in one batch.

    Buckets that span chunks are deduplicated to buffer at most two copies of each distinct packed string.
    """
    buffered = []
    for chunk in chunk_batches(batches, "packed"):
        combined = pa.concat_batches([*buffered, chunk])
        buckets = combined["bucket"].to_numpy()
        combined = (
            _resolve_duplicates(combined) if buckets[0] == buckets[-1] else combined
        )
        is_pending = (buckets == buckets[-1]) & combined["packed"].is_valid().to_numpy(
            zero_copy_only=False
        )
        buffered = [combined.filter(is_pending)]
        yield combined.filter(~is_pending)
    yield from buffered


def _find_adjacent_duplicates(order: np.ndarray, equals_next: np.ndarray) -> np.ndarray:
    """Return the indices in the sort ``order`` whose value equals the previous or next value."""
    return order[
        (np.append(equals_next, False) | np.append(False, equals_next))[: len(order)]
    ]


def _find_run_boundaries(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Emit a +1 ``step`` at the start of each run of repeated windows and a -1 at its end. Expects complete buckets.

    Sorting by hash filters out windows with a unique hash; the remaining candidates are sorted and compared by bytes.
    """
    data, row_byte_offsets = flatten_bytes(batch["packed"])
    word_offsets = np.append(0, np.flatnonzero(_IS_WORD_TERMINATOR.take(data)) + 1)
    row_word_offsets = np.searchsorted(word_offsets, row_byte_offsets)
    row_indices, starts, ends = windows(row_word_offsets, window)
    hashes = hash_spans(data, word_offsets[starts], word_offsets[ends])
    order = np.argsort(hashes)
    candidates = _find_adjacent_duplicates(order, np.diff(hashes[order]) == 0)
    candidate_bytes = pa.array(
        slice_spans(
            data, word_offsets[starts[candidates]], word_offsets[ends[candidates]]
        ),
        pa.large_binary(),
    )
    order = pc.sort_indices(candidate_bytes)
    candidate_bytes = candidate_bytes.take(order)
    equals_next = pc.equal(candidate_bytes[1:], candidate_bytes[:-1]).to_numpy(
        zero_copy_only=False
    )
    repeated = np.sort(
        _find_adjacent_duplicates(candidates[order.to_numpy()], equals_next)
    )

    run_offsets = np.flatnonzero(
        mark_run_starts(row_indices[repeated], repeated - np.arange(len(repeated)))
    )
    run_lengths = np.diff(run_offsets, append=len(repeated))
    first_windows = repeated[run_offsets]
    resolved_rows = np.flatnonzero(batch["packed"].is_null())
    first_words = batch["first"].to_numpy()
    run_starts = np.append(
        first_words[row_indices[first_windows]]
        + starts[first_windows]
        - row_word_offsets[row_indices[first_windows]],
        first_words[resolved_rows],
    )
    run_ends = run_starts + np.append(
        run_lengths, batch["windows"].to_numpy()[resolved_rows]
    )
    return pa.record_batch(
        {
            "document": batch["document"].take(
                np.tile(np.append(row_indices[first_windows], resolved_rows), 2)
            ),
            "edge": np.append(run_starts, run_ends).astype(np.int32),
            "step": np.repeat(np.int32([1, -1]), len(run_starts)),
        }
    )


def _remove_covered_words(texts: pa.Array, edges: pa.Array, window: int) -> pa.Array:
    """Remove the words covered by runs of repeated windows, returning the texts, word counts and removed spans."""
    words, (data, text_offsets) = Words.split(texts), flatten_bytes(texts)
    text_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(edges).fill_null(0).to_numpy() // 2
    )
    run_starts, run_ends = (
        edges.flatten().to_numpy().reshape(-1, 2).T + words.offsets[text_indices]
    )
    run_ends += window - 1
    is_span_start = mark_run_starts(text_indices)
    is_span_start[1:] |= run_starts[1:] > run_ends[:-1]
    text_indices = text_indices[is_span_start]
    starts = run_starts[is_span_start]
    ends = run_ends[np.roll(is_span_start, -1)]

    byte_lengths = words.ends[ends - 1] - words.starts[starts]
    retained_bytes = np.delete(data, concat_ranges(words.starts[starts], byte_lengths))
    span_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    spans = to_struct_array(
        start=starts - words.offsets[text_indices],
        end=ends - words.offsets[text_indices],
    )
    return to_struct_array(
        text=to_binary_array(
            retained_bytes,
            text_offsets - lengths_to_offsets(byte_lengths)[span_offsets],
        ).cast(pa.string()),
        n_words=np.diff(words.offsets),
        n_removed=np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        removed=to_list_array(spans, text_indices, len(texts)),
    )
