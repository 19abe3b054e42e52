"""Jobs that run the corpus operators with production settings on full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.concurrency import repartition_across_cores
from tillwise.llm.chat import format_conversations
from tillwise.llm.decontamination import flag_contamination, split_question_answer
from tillwise.llm.language import fit_text_model, identify_languages
from tillwise.llm.packing import fill_batches, plan_batches
from tillwise.llm.repeated_lines import drop_repeated_lines
from tillwise.llm.sharding import assign_shards
from tillwise.llm.simhash import find_near_duplicate_groups
from tillwise.llm.substrings import remove_repeated_passages
from tillwise.llm.tokenizer import Tokenizer
from tillwise.llm.toxicity import fit_toxicity, score_toxicity
from tillwise.schemas import conform_to_schema

TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table and conform it to its declared schema."""
    df = conform_to_schema(
        spark.read.parquet(f"{data_dir}/{table_name}.parquet"), TABLES[table_name]
    )
    return (
        repartition_across_cores(df, df.columns[0])
        if table_name in ("documents", "pages")
        else df
    )


def is_holdout() -> Column:
    """Return a predicate for the third of document IDs whose labels are held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_corpus(spark, data_dir, "labels").filter(~is_holdout())


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items and split them into questions and answers."""
    return split_question_answer(read_corpus(spark, data_dir, "benchmark"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that contain a benchmark item and report each one's best match."""
    documents = read_corpus(spark, data_dir).select("doc_id", "text")
    return flag_contamination(documents, benchmark_items(spark, data_dir)).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, using a model trained without the holdout labels."""
    documents = read_corpus(spark, data_dir)
    scored_df = score_toxicity(
        documents,
        fit_toxicity(documents, training_labels(spark, data_dir)),
        threshold=0.7,
    )
    return scored_df.select(
        "doc_id", is_holdout().alias("held_out"), "score", "predicted", "passages"
    )


def length_bucket_batches(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Assign each document's training sequences to a length bucket, batch and slot."""
    return plan_batches(read_corpus(spark, data_dir), Tokenizer(vocabulary))


def filled_batches(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Fill the batches planned by ``length_bucket_batches`` with their padded token sequences."""
    documents = read_corpus(spark, data_dir)
    tokenizer = Tokenizer(vocabulary)
    return fill_batches(plan_batches(documents, tokenizer), documents, tokenizer)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word passages and return per-document word counts and a hash of the remaining words."""
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    deduplicated_df = remove_repeated_passages(read_corpus(spark, data_dir), window=35)
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language using a text model trained on the documents' language labels."""
    return identify_languages(
        read_corpus(spark, data_dir, "pages"),
        fit_text_model(read_corpus(spark, data_dir)),
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 40
) -> DataFrame:
    """Assign documents to shards of near-equal byte size, with a checksum of each text after sharding.

    Balancing by size gives no placement guarantee when a shard is added, so ``grown_shard`` is null.
    """
    return assign_shards(read_corpus(spark, data_dir), num_shards).selectExpr(
        "doc_id",
        "size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and render each conversation, and return it with the spans to train on."""
    return format_conversations(read_corpus(spark, data_dir, "conversations"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep boilerplate lines only in their newest document; return line counts and a hash of the remaining text."""
    deduplicated_df = drop_repeated_lines(
        read_corpus(spark, data_dir), min_chars=20, min_documents=3, keep="last"
    )
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest ID in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_corpus(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
