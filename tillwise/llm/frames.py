"""DataFrame utilities shared by the corpus operators."""

import json
import pickle
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.bloom import BloomFilter
from tillwise.llm.words import chunk_batches
from tillwise.operators.joins import can_broadcast, lookup

# Join key that links a finding to its row without carrying the text. The struct also handles null or duplicate IDs.
DOCUMENT_KEY_EXPR = "struct(doc_id, xxhash64(text) AS text_hash) AS document"
DOCUMENT_KEY_FIELD = "document struct<doc_id: bigint, text_hash: bigint>"
# Maximum Bloom filter size, and the minimum bits per finding and maximum findings-to-rows ratio that justify using it.
FINDINGS_FILTER_BYTES = 2**27
MIN_BITS_PER_FINDING = 2
MAX_FILTERED_SHARE = 0.5


def sanitize_text(column: str | Column) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    column = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def isolate_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` and rename the existing columns to ``_0``, ``_1``, ... to avoid name collisions."""
    return df.select("*", *columns.values()).toDF(
        *[f"_{index}" for index in range(len(df.columns))], *columns
    )


def prepare_documents(documents: DataFrame) -> DataFrame:
    """Isolate the input columns and add a bigint ``doc_id`` and a non-null ``text``."""
    return isolate_columns(
        documents, doc_id=F.col("doc_id").cast("bigint"), text=sanitize_text("text")
    )


def restore_columns(
    isolated_df: DataFrame, original_df: DataFrame, *result_columns: str
) -> DataFrame:
    """Undo ``isolate_columns`` and add ``result_columns``, replacing any original column with the same name."""
    pending_results = {name.lower(): name for name in result_columns}
    restored_columns = [
        (
            F.col(pending_results.pop(name.lower()))
            if name.lower() in pending_results
            else F.col(f"_{index}").alias(name)
        )
        for index, name in enumerate(original_df.columns)
    ]
    return isolated_df.select(*restored_columns, *pending_results.values())


def join_findings(
    prepared_df: DataFrame, findings_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join prepared documents to materialized findings on ``DOCUMENT_KEY_EXPR``.

    ``how`` is left, left_semi or left_anti. Small findings are broadcast, so no text is shuffled. Otherwise,
    a Bloom filter excludes documents without findings from the shuffle, provided it excludes enough of them
    to justify an extra scan. All strategies return the same rows.
    """
    keyed_df = prepared_df.selectExpr("*", DOCUMENT_KEY_EXPR)
    if can_broadcast(findings_df):
        return keyed_df.join(F.broadcast(findings_df), "document", how)
    if findings_df.count() > min(
        prepared_df.count() * MAX_FILTERED_SHARE,
        8 * FINDINGS_FILTER_BYTES / MIN_BITS_PER_FINDING,
    ):
        return lookup(keyed_df, findings_df, ["document"], how)
    may_match = _may_have_finding(findings_df)
    joined_df = lookup(keyed_df.filter(may_match), findings_df, ["document"], how)
    return (
        joined_df
        if how == "left_semi"
        else joined_df.unionByName(
            keyed_df.filter(~may_match), allowMissingColumns=True
        )
    )


def _may_have_finding(findings_df: DataFrame) -> Column:
    """Build a Bloom filter predicate on ``document`` (false positives possible). Only key hashes are sent to Python."""
    key_hash = F.shiftrightunsigned(F.xxhash64("document"), 1)
    bloom_filter = BloomFilter.of(
        findings_df.select(key_hash.alias("entry")), FINDINGS_FILTER_BYTES
    )
    broadcast_filter = broadcast_model(findings_df.sparkSession, bloom_filter)

    def probe(key_hashes: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_filter.value.may_hold(key_hashes.to_numpy().view(np.uint64))
        )

    return F.arrow_udf(probe, "boolean")(key_hash)


def apply_text_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    text: str | Column,
    *extra_columns: str | Column,
) -> Column:
    """Apply ``func`` to ``text`` and ``extra_columns`` as an Arrow UDF, one chunk at a time."""

    def apply(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(arrays), names=[str(index) for index in range(len(arrays))]
        )
        return pa.concat_arrays(
            [func(*chunk.columns) for chunk in chunk_batches([batch], "0")]
        )

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call in filters on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(text, *extra_columns)


class _PickleByValue:
    """Wrapper that serializes a value and its class definitions with cloudpickle, and unpickles as that value."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def to_struct_array(**fields) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.record_batch(fields).to_struct_array()


def constant(value: list | dict, kind: str) -> Column:
    """Encode a list or dict of any size as a single literal of the DDL type ``kind``."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def with_rank(
    df: DataFrame, key: Sequence[str], bounds: Sequence[Sequence[int]], name: str
) -> DataFrame:
    """Add column ``name`` with the number of sorted ``bounds`` less than or equal to each row's integer ``key``.

    The binary search is a single expression, so the bounds appear only once in the query plan.
    """
    bounds_array = constant(list(bounds), "array<array<bigint>>")
    row_key = F.array(*key).cast("array<bigint>")

    def advance_rank(rank: Column, step: Column) -> Column:
        return rank + F.when(
            F.get(bounds_array, rank + step - 1) <= row_key, step
        ).otherwise(0)

    steps = constant(
        [2**power for power in reversed(range(len(bounds).bit_length()))], "array<int>"
    )
    return df.withColumn(name, F.aggregate(steps, F.lit(0), advance_rank))
