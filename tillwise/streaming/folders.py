"""Shared Structured Streaming helpers for reading file sources and processing micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillwise.schemas import Fields, to_ddl
from tillwise.scratch import releasing_steps


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that accepts files of any age. By default Spark skips those a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_landing_stream(
    spark: SparkSession, landing_dir: str, schema: Fields
) -> DataFrame:
    """Stream the Parquet files that arrive under ``landing_dir``, including its subdirectories.

    A delivery (one ``file_no``) may have any number of part files, so large ones can be written and read in
    parallel. The parts must appear atomically: write them elsewhere, then move the directory into place.
    """
    return (
        create_file_stream_reader(spark)
        .schema(to_ddl(schema))
        .parquet(landing_dir, recursiveFileLookup=True)
    )


def start_foreach_batch_query(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame], None],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``batch_handler``, which must be idempotent.

    With a trigger ``interval`` such as '10 seconds', the query runs until stopped. Without one, it processes
    the available data and terminates, and the next run resumes from ``checkpoint_dir``.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with releasing_steps(batch_df.sparkSession):
            batch_handler(batch_df)

    trigger_options = (
        {"processingTime": interval} if interval else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch)
    return (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options)
        .start()
    )
