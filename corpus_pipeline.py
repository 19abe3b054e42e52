"""Pipeline that turns raw documents into a training batch plan.

Each stage takes a Spark session, the output of the previous stage, and the input table directory.
Its output is materialized before the next stage starts, so losing an executor recomputes at most part of
one stage. Every stage except the last preserves its input columns, regardless of their names. Empty input
produces empty output. See each operator for how it handles ties, duplicate rows and null ids.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm.decontamination import decontaminate
from tillwise.llm.frames import restore_columns, isolate_columns
from tillwise.llm.jobs import benchmark_items, read_corpus, training_labels
from tillwise.llm.packing import plan_batches
from tillwise.llm.repeated_lines import drop_repeated_lines
from tillwise.llm.simhash import drop_near_duplicates
from tillwise.llm.tokenizer import Tokenizer
from tillwise.llm.toxicity import drop_toxic, fit_toxicity
from tillwise.scratch import materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity >= 0.7. Keeps null and empty texts, and drops nothing if there are no labels."""
    return drop_toxic(
        docs, fit_toxicity(docs, training_labels(spark, sf_dir)), threshold=0.7
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``. Keeps every row; null texts become empty strings."""
    isolated_df = isolate_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    cleaned_df = drop_repeated_lines(
        isolated_df, min_chars=20, min_documents=3, keep="last"
    )
    return restore_columns(
        cleaned_df.withColumn("n_chars", F.length("text").cast("bigint")),
        docs,
        "text",
        "n_chars",
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. All texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Keeps null and empty texts."""
    return decontaminate(docs, benchmark_items(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token to a batch position. A null or empty text yields only its end-of-document token."""
    return plan_batches(docs, Tokenizer())


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the batch plan."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
