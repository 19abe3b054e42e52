"""Streaming inference: each request file is scored once using saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.ml.score_models import (
    PREDICTION_SCHEMA,
    ScoreModels,
    predict_for_requests,
)
from tillwise.operators.joins import lookup
from tillwise.schemas import REQUESTS_SCHEMA
from tillwise.sources.arrivals import compute_file_digests, find_new_files
from tillwise.sources.exports import write_parquet
from tillwise.sources.journal import Journal
from tillwise.sources.model_store import load_models
from tillwise.streaming.folders import read_landing_stream, start_foreach_batch_query

MISSING_SCORES_SCHEMA = {"file_no": "bigint", "customer_id": "bigint"}
_PROCESSED_REQUESTS_SCHEMA = {"file_no": "bigint", "digest": "bigint"}


def write_predictions(predictions: DataFrame, entry_dir: str) -> DataFrame:
    """Write the predictions and a separate table of unscored IDs. Return the scored customer count per request."""
    persisted_df = write_parquet(predictions, f"{entry_dir}/answers")
    write_parquet(
        persisted_df.filter("NOT found").select(*MISSING_SCORES_SCHEMA),
        f"{entry_dir}/missing",
    )
    return write_parquet(
        persisted_df.groupBy("file_no").agg(F.expr("count_if(found) AS found")),
        f"{entry_dir}/answered",
    )


class PredictionStore:
    """Stores the predictions for all processed requests under one directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.journal = Journal(spark, root)

    def answers(self) -> DataFrame:
        """Return the predictions, with one row per request and customer."""
        return self.journal.read("answers", PREDICTION_SCHEMA)

    def missing(self) -> DataFrame:
        """Return the requested customers who could not be scored."""
        return self.journal.read("missing", MISSING_SCORES_SCHEMA)

    def watch(
        self,
        landing_dir: str,
        invoices: DataFrame,
        models: ScoreModels | str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that scores requests from ``landing_dir``, using the given models or a saved model directory.

        Raises ``NotTrainedError`` before consuming any requests if no models exist. The query fails if an
        already processed ``file_no`` arrives with different content.
        """
        models = load_models(self.spark, models) if isinstance(models, str) else models

        def process_batch(requests: DataFrame) -> None:
            new_files = find_new_files(
                compute_file_digests(requests, "file_no"),
                self.journal.read("taken", _PROCESSED_REQUESTS_SCHEMA),
                "file_no",
            )
            new_requests = lookup(
                requests, new_files.select("file_no"), ["file_no"], "left_semi"
            )
            with self.journal.new_entry() as entry_dir:
                write_predictions(
                    predict_for_requests(new_requests, invoices, models), entry_dir
                )
                write_parquet(
                    new_files.select(*_PROCESSED_REQUESTS_SCHEMA), f"{entry_dir}/taken"
                )

        return start_foreach_batch_query(
            read_landing_stream(self.spark, landing_dir, REQUESTS_SCHEMA),
            process_batch,
            f"{self.journal.root}/checkpoint",
            interval,
        )
