"""Remove boilerplate lines, shuffling only the few lines that are candidate duplicates.

The first pass builds Bloom filters of the line hashes seen once and twice. The second pass selects the
lines that match the seen-twice filter. Only those candidates are grouped, by their full text, so a false
positive adds a little work but never causes a line to be dropped.
"""

from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.bloom import build_duplicate_filter
from tillwise.llm.frames import (
    DOCUMENT_KEY_EXPR,
    DOCUMENT_KEY_FIELD,
    broadcast_model,
    join_findings,
    restore_columns,
    prepare_documents,
)
from tillwise.llm.words import WHITESPACE, chunk_batches, mark_run_starts, windows
from tillwise.operators.joins import lookup
from tillwise.scratch import materialize


def drop_repeated_lines(
    documents: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    keep: Literal["first", "last"] = "first",
    max_filter_bytes: int = 2**27,
) -> DataFrame:
    """Drop lines whose key occurs in at least ``min_documents`` rows from ``text``, except in one document.

    A line's key is the line trimmed of ASCII whitespace with A-Z lowercased; lines with keys shorter than
    ``min_chars`` code points are always kept. The document with the lowest id (the highest with ``keep="last"``)
    retains all its lines with that key. Adds ``n_lines`` (before dropping), ``n_dropped`` and the zero-based
    ``dropped_lines``. The broadcast Bloom filter uses two bytes per distinct repeated key, capped at
    ``max_filter_bytes``; beyond the cap more false positives are shuffled, but the result is unchanged.

    A null or empty text is treated as one empty line, and texts and lines may have any length. Duplicate rows
    count separately, all rows with the retained id keep the line, and a null id is chosen only if all ids are
    null. Empty input gives empty output. Other columns are preserved unless an output column has the same name.
    """
    if min_documents < 2:
        raise ValueError("A repeated line is in at least two documents.")
    retained_id = {"first": F.min, "last": F.max}[keep]("document.doc_id").alias(
        "keeper"
    )
    prepared_df = prepare_documents(documents)
    candidates_df = materialize(
        find_candidate_lines(prepared_df, min_chars, max_filter_bytes)
    )
    key_counts_df = candidates_df.groupBy("key").agg(
        F.count("*").alias("holders"), retained_id
    )
    repeated_keys_df = materialize(
        key_counts_df.filter(F.col("holders") >= min_documents).drop("holders")
    )
    duplicates_df = lookup(candidates_df, repeated_keys_df, ["key"]).filter(
        "NOT document.doc_id <=> keeper"
    )
    dropped_lines_df = duplicates_df.groupBy("document").agg(
        F.expr("sort_array(flatten(collect_set(lines))) AS dropped")
    )

    retained_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped), line -> lines[line])"
    output_columns = {
        "text": F.expr(
            rf"if(dropped IS NULL, text, array_join({retained_lines_expr}, '\n'))"
        ),
        "n_lines": F.expr("bigint(size(lines))"),
        "n_dropped": F.expr("bigint(coalesce(array_size(dropped), 0))"),
        "dropped_lines": F.expr("coalesce(dropped, array())"),
    }
    annotated_df = join_findings(prepared_df, materialize(dropped_lines_df)).withColumn(
        "lines", F.split("text", "\n")
    )
    return restore_columns(
        annotated_df.withColumns(output_columns), documents, *output_columns
    )


def find_candidate_lines(
    prepared_df: DataFrame, min_chars: int, max_filter_bytes: int
) -> DataFrame:
    """Return each ``document`` and ``key`` matching the seen-twice filter, with its line numbers in ``lines``."""
    num_lines = prepared_df.agg(F.sum(F.size(F.split("text", "\n")))).first()[0] or 0

    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            _hash_keys(_keys(chunk["text"], min_chars)["key"])
            for chunk in chunk_batches(batches)
        )

    duplicate_filter = build_duplicate_filter(
        prepared_df.select("text"), hash_lines, num_lines, max_filter_bytes
    )
    broadcast_filter = broadcast_model(prepared_df.sparkSession, duplicate_filter)

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            keys = _keys(chunk["text"], min_chars)
            keys = keys.filter(
                broadcast_filter.value.suspects(_hash_keys(keys["key"]))
            ).sort_by("key")
            key_ids = keys["key"].dictionary_encode().indices.to_numpy()
            group_starts = np.flatnonzero(
                mark_run_starts(key_ids, keys["owner"].to_numpy())
            )
            yield pa.record_batch(
                {
                    "document": chunk["document"].take(
                        keys["owner"].take(group_starts)
                    ),
                    "key": keys["key"].take(group_starts),
                    "lines": pa.ListArray.from_arrays(
                        np.append(group_starts, len(keys)), keys["line"]
                    ),
                }
            )

    return prepared_df.selectExpr(DOCUMENT_KEY_EXPR, "text").mapInArrow(
        select_candidates, f"{DOCUMENT_KEY_FIELD}, key string, lines array<int>"
    )


def _keys(texts: pa.Array, min_chars: int) -> pa.RecordBatch:
    """Return the line keys of at least ``min_chars`` code points, with their text index and line number."""
    lines = pc.split_pattern(texts, "\n")
    keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), WHITESPACE))
    offsets = lines.offsets.to_numpy()
    text_indices, line_indices, _ = windows(offsets, 1)
    batch = pa.record_batch(
        {
            "owner": text_indices,
            "line": (line_indices - offsets[text_indices]).astype(np.int32),
            "key": keys,
        }
    )
    return batch.filter(pc.greater_equal(pc.utf8_length(keys), min_chars))


def _hash_keys(keys: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(
            xxhash.xxh3_64_intdigest,
            keys.cast(pa.binary()).to_numpy(zero_copy_only=False),
        ),
        np.uint64,
    )
