"""FracMinHash sketches, which keep every shingle hash below a fixed fraction of the hash range (Irber et al., 2022).

Sketch size grows with text length, and whether a shingle is sampled depends only on its hash. The sketch of
a union is therefore the union of the sketches, and the fraction of one sketch found in another estimates
containment even for very different sizes (a paragraph in a book), where fixed-size signatures barely overlap.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.frames import (
    DOCUMENT_KEY_EXPR,
    join_findings,
    apply_text_udf,
    restore_columns,
    isolate_columns,
    sanitize_text,
    prepare_documents,
)
from tillwise.llm.words import flatten_bytes, to_list_array, mark_run_starts, hash_spans
from tillwise.operators.joins import lookup
from tillwise.scratch import materialize

# Distinct shingles are sampled at a rate of 1 / SCALE.
SCALE, SHINGLE_BYTES = 8, 16


def _max_hash(scale: int) -> int:
    return (2**63 - 1) // scale


def compute_sketch(
    text: str | Column, scale: int = SCALE, shingle_bytes: int = SHINGLE_BYTES
) -> Column:
    """Return the sorted, distinct 63-bit hashes of a text's byte shingles in the lowest ``1 / scale`` of the range.

    A text shorter than ``shingle_bytes`` is treated as a single shingle. Null and empty texts always produce
    an empty sketch, and short texts may too.
    """

    def sketch_batch(texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        hashes = (
            hash_spans(
                data,
                slice(max(0, len(data) - shingle_bytes + 1)),
                slice(shingle_bytes, None),
            )
            >> 1
        )
        starts = np.flatnonzero(hashes <= _max_hash(scale))
        text_indices = np.searchsorted(offsets, starts, side="right") - 1
        in_bounds = starts + shingle_bytes <= offsets[text_indices + 1]

        short_indices = np.flatnonzero(
            (np.diff(offsets) > 0) & (np.diff(offsets) < shingle_bytes)
        )
        data, offsets = flatten_bytes(texts.take(short_indices))
        text_indices = np.append(text_indices[in_bounds], short_indices)
        hashes = np.append(
            hashes[starts[in_bounds]], hash_spans(data, offsets[:-1], offsets[1:]) >> 1
        ).view(np.int64)

        order = np.lexsort((hashes, text_indices))
        order = order[
            mark_run_starts(text_indices[order], hashes[order])
            & (hashes[order] <= _max_hash(scale))
        ]
        return to_list_array(hashes[order], text_indices[order], len(texts))

    return apply_text_udf(sketch_batch, "array<bigint>", sanitize_text(text))


def merge(*sketches: str | Column) -> Column:
    """Return the union of several sketches."""
    return F.sort_array(F.array_distinct(F.concat(*sketches)))


def downsample_sketch(sketch: str | Column, scale: int) -> Column:
    """Downsample a sketch to a coarser ``scale`` so that sketches built at different scales can be compared."""
    return F.filter(sketch, lambda value: value <= _max_hash(scale))


def estimate_containment(query: str | Column, reference: str | Column) -> Column:
    """Estimate the fraction of ``query`` shingles that are in ``reference``; null if the query sketch is empty."""
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def estimate_jaccard(left: str | Column, right: str | Column) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches; null if both sketches are empty."""
    intersection_size = F.size(F.array_intersect(left, right))
    return F.try_divide(
        intersection_size, F.size(left) + F.size(right) - intersection_size
    )


def to_hex(sketch: str | Column) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def compare_texts(
    df: DataFrame, text_column: str, other_columns: Sequence[str], scale: int = SCALE
) -> DataFrame:
    """Compare ``text_column`` with each of ``other_columns`` row by row, without a shuffle.

    Adds ``<column>_sketch`` for every compared column, ``<other>_resemblance`` (Jaccard similarity) and
    ``<other>_containment`` (the fraction of the text contained in the other column). Null texts are treated as
    empty, texts are never truncated, identical texts have identical sketches, and empty input gives empty output.
    Input columns are preserved unless an output column has the same name.
    If both sketches are empty, resemblance is 1 for identical texts and 0 otherwise.
    """
    sketches = {
        f"{column}_sketch": compute_sketch(column, scale)
        for column in (text_column, *other_columns)
    }
    equality_flags = {
        f"{other}_equal": (sanitize_text(text_column) == sanitize_text(other)).cast(
            "double"
        )
        for other in other_columns
    }
    metrics = {}
    for other in other_columns:
        sketch_pair = f"{text_column}_sketch", f"{other}_sketch"
        metrics[f"{other}_resemblance"] = F.coalesce(
            estimate_jaccard(*sketch_pair), f"{other}_equal"
        )
        metrics[f"{other}_containment"] = estimate_containment(*sketch_pair)
    return restore_columns(
        isolate_columns(df, **sketches, **equality_flags).withColumns(metrics),
        df,
        *sketches,
        *metrics,
    )


def build_corpus_sketch(documents: DataFrame, scale: int = SCALE) -> DataFrame:
    """Sketch the whole corpus, one ``hash`` per row because it may not fit in an array. Merge results with a union."""
    return (
        documents.select(compute_sketch("text", scale).alias("hashes"))
        .selectExpr("explode(hashes) AS hash")
        .distinct()
    )


def with_containment(
    documents: DataFrame, corpus_sketch: DataFrame, scale: int = SCALE
) -> DataFrame:
    """Add ``containment``, the estimated fraction of each text that occurs in the corpus.

    ``corpus_sketch`` must come from ``build_corpus_sketch`` with the same scale. Containment is null for texts
    with an empty sketch. Edge cases and extra columns are handled as in ``compare_texts``.
    """
    prepared_df = prepare_documents(documents)
    sketches_df = materialize(
        prepared_df.select(
            F.expr(DOCUMENT_KEY_EXPR), compute_sketch("text", scale).alias("hashes")
        )
    )
    corpus_hashes_df = materialize(
        corpus_sketch.selectExpr("hash", "1 AS known").distinct()
    )
    joined_df = lookup(
        sketches_df.selectExpr("document", "explode(hashes) AS hash"),
        corpus_hashes_df,
        ["hash"],
        "left",
    )
    containment_df = joined_df.groupBy("document").agg(
        F.expr("count(known) / count(*) AS containment")
    )
    return restore_columns(
        join_findings(prepared_df, materialize(containment_df)),
        documents,
        "containment",
    )
