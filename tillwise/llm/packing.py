"""Build training batches from length buckets whose boundaries minimise padding.

Every sequence is padded to its bucket's boundary, so a model sees only a few tensor shapes. The sequence
length histogram has at most one row per possible length, and dynamic programming over it finds the
boundaries with the least padding. Each bucket is then split into batches that fill a token budget.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.frames import (
    DOCUMENT_KEY_EXPR,
    broadcast_model,
    constant,
    apply_text_udf,
    with_rank,
    prepare_documents,
)
from tillwise.llm.tokenizer import Tokenizer
from tillwise.llm.words import lengths_to_offsets
from tillwise.operators.ordering import with_global_position
from tillwise.scratch import materialize


def find_optimal_boundaries(histogram: dict[int, int], num_buckets: int) -> list[int]:
    """Return at most ``num_buckets`` ascending bucket boundaries that minimise total padding.

    The optimal previous boundary is non-decreasing in a bucket's end, so each layer of the
    recurrence is solved by divide and conquer.
    """
    lengths = sorted(histogram)
    if len(lengths) <= num_buckets:
        return lengths
    cumulative_counts = lengths_to_offsets(
        np.array([histogram[length] for length in lengths])
    )
    costs = cumulative_counts * [0, *lengths]
    backpointers = []
    for _ in range(num_buckets - 1):
        next_costs, splits = np.zeros_like(costs), np.zeros_like(costs)
        stack = [(1, len(lengths), 0, len(lengths))]
        while stack:
            first, last, low, high = stack.pop()
            if first <= last:
                end = (first + last) // 2
                starts = slice(low, min(high + 1, end))
                totals = (
                    costs[starts]
                    + (cumulative_counts[end] - cumulative_counts[starts])
                    * lengths[end - 1]
                )
                splits[end], next_costs[end] = low + totals.argmin(), totals.min()
                stack += [
                    (first, end - 1, low, splits[end]),
                    (end + 1, last, splits[end], high),
                ]
        costs = next_costs
        backpointers.append(splits)
    ends = accumulate(
        reversed(backpointers), lambda end, splits: splits[end], initial=len(lengths)
    )
    return sorted(lengths[end - 1] for end in ends if end)


def plan_batches(
    documents: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 4096,
    num_buckets: int = 16,
    token_budget: int = 131_072,
    seed: int = 0,
) -> DataFrame:
    """Return one row per training sequence, with its ``bucket``, ``padded_length``, ``batch_id`` and batch ``slot``.

    A sequence is the ``n_tokens`` tokens from ``token_start`` in the document identified by ``doc_id`` and
    ``text_hash``. Texts over ``max_length`` are split into several sequences rather than truncated; a null or
    empty text yields only the end-of-text token. Sequences are shuffled within each bucket using ``seed``, and
    only a bucket's last batch can be partial. Duplicate rows and rows with null ids each get their own slots,
    other columns are ignored, and empty input gives empty output.
    """
    if not 0 < max_length <= token_budget or num_buckets < 1:
        raise ValueError(
            "There must be a bucket, and the token budget must hold a sequence of max_length."
        )
    broadcast_tokenizer = broadcast_model(documents.sparkSession, tokenizer)

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(
            [len(broadcast_tokenizer.value.encode(text)) for text in texts.to_pylist()],
            pa.int64(),
        )

    token_counts_df = prepare_documents(documents).select(
        F.expr(DOCUMENT_KEY_EXPR),
        apply_text_udf(count_tokens, "bigint", "text").alias("tokens"),
    )
    sequences_df = (
        materialize(token_counts_df)
        .selectExpr(
            "document.*",
            "tokens",
            f"explode(sequence(0L, tokens - 1, {max_length})) AS token_start",
        )
        .selectExpr(
            "doc_id",
            "text_hash",
            "token_start",
            f"int(least(tokens - token_start, {max_length})) AS n_tokens",
        )
    )
    histogram = dict(sequences_df.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_boundaries(histogram, num_buckets)

    bucket_sizes = np.zeros(len(boundaries), np.int64)
    np.add.at(
        bucket_sizes,
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
    )
    batch_sizes = token_budget // np.array(boundaries, np.int64)
    padded_length, batch_size, bucket_offset, first_batch_id = (
        F.get(constant(np.asarray(values).tolist(), "array<bigint>"), F.col("bucket"))
        for values in (
            boundaries,
            batch_sizes,
            lengths_to_offsets(bucket_sizes),
            lengths_to_offsets(-(-bucket_sizes // batch_sizes)),
        )
    )
    bucketed_df = with_rank(
        sequences_df,
        ["n_tokens"],
        [(boundary + 1,) for boundary in boundaries],
        "bucket",
    )
    shuffle_key = F.xxhash64(F.lit(seed), *sequences_df.columns)
    index_in_bucket = F.col("position") - bucket_offset
    return with_global_position(
        bucketed_df, ["bucket", shuffle_key, *sequences_df.columns], "position"
    ).select(
        *bucketed_df.columns,
        padded_length.cast("int").alias("padded_length"),
        (first_batch_id + F.call_function("div", index_in_bucket, batch_size)).alias(
            "batch_id"
        ),
        (index_in_bucket % batch_size).cast("int").alias("slot"),
    )


def fill_batches(
    plan_df: DataFrame, documents: DataFrame, tokenizer: Tokenizer
) -> DataFrame:
    """Return one row per planned batch, with padded ``input_ids``, ``lengths`` and ``doc_ids`` in slot order."""
    broadcast_tokenizer = broadcast_model(documents.sparkSession, tokenizer)

    def encode_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_tokenizer.value.encode(text) for text in texts.to_pylist()],
            pa.list_(pa.int32()),
        )

    texts_df = (
        prepare_documents(documents)
        .selectExpr(DOCUMENT_KEY_EXPR, "text")
        .dropDuplicates(["document"])
    )
    assignments_df = plan_df.groupBy(
        F.expr("struct(doc_id, text_hash) AS document")
    ).agg(
        F.expr(
            "collect_list(struct(token_start, n_tokens, padded_length, batch_id, slot)) AS places"
        )
    )
    encoded_df = texts_df.join(assignments_df, "document").withColumn(
        "ids", apply_text_udf(encode_texts, "array<int>", "text")
    )
    padding_expr = f"array_repeat({tokenizer.end_of_text}, padded_length - n_tokens)"
    sequence_expr = f"struct(slot, doc_id, n_tokens, concat(slice(ids, int(token_start) + 1, n_tokens), {padding_expr}) AS ids)"
    return (
        encoded_df.selectExpr("document.doc_id", "ids", "inline(places)")
        .selectExpr("batch_id", "padded_length", f"{sequence_expr} AS sequence")
        .groupBy("batch_id", "padded_length")
        .agg(F.expr("sort_array(collect_list(sequence)) AS rows"))
        .selectExpr(
            "batch_id",
            "padded_length",
            "rows.ids AS input_ids",
            "rows.n_tokens AS lengths",
            "rows.doc_id AS doc_ids",
        )
    )
