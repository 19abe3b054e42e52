"""The inbox service, which processes order files, commands and prediction requests in arrival order.

Only .csv and .txt files are processed. Files in the ``invoice`` directory are order files. In the
``customer`` directory, ``stat.txt`` scores all active customers, ``train.txt`` trains the classifiers,
``kill.txt`` stops the service, and files prefixed with ``xgb-`` list customers to run predictions for.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwise.ml.score_models import (
    PREDICTION_SCHEMA,
    NotTrainedError,
    predict_for_requests,
    train_on_ledger,
)
from tillwise.operators.scoring import score_listing
from tillwise.schemas import create_small_df
from tillwise.scratch import releasing_steps
from tillwise.sources.exports import write_parquet
from tillwise.sources.journal import Journal
from tillwise.sources.ledger_store import FILES_PER_LOAD, LedgerStore
from tillwise.sources.model_store import load_models, save_models
from tillwise.sources.order_csv import is_data_file
from tillwise.streaming.ledger import LISTINGS_SCHEMA
from tillwise.streaming.predictions import write_predictions

# Watched directories, command file names and the request file prefix.
ORDER_FOLDER = "invoice"
COMMAND_FOLDER = "customer"
COMMAND_FILE_ACTIONS = {"stat.txt": "score", "train.txt": "train", "kill.txt": "stop"}
REQUEST_PREFIX = "xgb-"

# A stop command compacts the ledger only after this many loads.
LOADS_BEFORE_COMPACTION = 32


class FileOutcome(NamedTuple):
    """The action taken for a file, its result row count, and the ledger's size and clock after processing it."""

    file_no: int
    action: str
    result_rows: int
    ledger_invoices: int
    clock: datetime | None


OUTCOMES_SCHEMA = {
    **dict.fromkeys(FileOutcome._fields, "bigint"),
    "action": "string",
    "clock": "timestamp_ntz",
}


@dataclass(frozen=True)
class Inbox:
    """Received files, numbered in arrival order, and their parsed order lines and requests."""

    files: DataFrame
    order_lines: DataFrame
    requests: DataFrame


def route_files(files: DataFrame) -> DataFrame:
    """Add an ``action`` column based on each file's folder and name."""
    folder = F.col("folder")
    file_name = F.col("file_name")
    action = (
        F.when(~is_data_file() | ~folder.isin(ORDER_FOLDER, COMMAND_FOLDER), "ignored")
        .when(folder == ORDER_FOLDER, "ingest")
        .when(file_name.startswith(REQUEST_PREFIX), "predict")
    )
    for command_file, command_action in COMMAND_FILE_ACTIONS.items():
        action = action.when(file_name == command_file, command_action)
    return files.withColumn("action", action.otherwise("ignored"))


def _batch_consecutive_files(files: Iterable[Row]) -> Iterator[list[Row]]:
    """Yield batches of files in order, grouping consecutive order files or consecutive requests."""
    batch = []
    for file in files:
        is_batchable = (
            batch
            and batch[0].action in ("ingest", "predict", "ignored")
            and file.action
            in (
                batch[0].action,
                "ignored",
            )
        )
        if batch and not (is_batchable and len(batch) < FILES_PER_LOAD):
            yield batch
            batch = []
        batch.append(file)
    if batch:
        yield batch


class InboxService:
    """Processes inbox files. All state is persisted under ``home``, so a new instance resumes where the last stopped.

    A batch's results and log rows are committed atomically, so each file has its log row and results written exactly once.
    """

    def __init__(self, spark: SparkSession, home: str, tune: bool = False):
        self.spark = spark
        self.tune = tune
        self.store = LedgerStore(spark, f"{home}/ledger")
        self.outbox = Journal(spark, f"{home}/outbox")
        self.models_folder = f"{home}/models"
        try:
            self.models = load_models(spark, self.models_folder)
        except NotTrainedError:
            self.models = None

    def log(self) -> DataFrame:
        """Return the outcome of every file processed so far."""
        return self.outbox.read("log", OUTCOMES_SCHEMA)

    def listings(self) -> DataFrame:
        """Return the score listings, each identified by the ``file_no`` of the command that requested it."""
        return self.outbox.read("scores", LISTINGS_SCHEMA)

    def answers(self) -> DataFrame:
        """Return the predictions for all requests."""
        return self.outbox.read("answers", PREDICTION_SCHEMA)

    def run(self, inbox: Inbox) -> bool:
        """Process the files that are not yet in the log. Return True if a stop command ended the run."""
        pending_files = (
            route_files(inbox.files)
            .join(self.log(), "file_no", "left_anti")
            .orderBy("file_no")
        )
        ledger_state = self.store.size_and_clock()
        for batch in _batch_consecutive_files(pending_files.toLocalIterator()):
            action = batch[0].action
            file_nos = [file.file_no for file in batch if file.action == action]
            with releasing_steps(self.spark), self.outbox.new_entry() as entry_dir:
                outcome_updates = self._act(action, file_nos, inbox, entry_dir)
                outcomes = []
                for file in batch:
                    outcomes.append(
                        FileOutcome(
                            file.file_no, file.action, 0, *ledger_state
                        )._replace(**outcome_updates.get(file.file_no, {}))
                    )
                    ledger_state = outcomes[-1].ledger_invoices, outcomes[-1].clock
                write_parquet(
                    create_small_df(self.spark, outcomes, OUTCOMES_SCHEMA).coalesce(1),
                    f"{entry_dir}/log",
                )
            if action == "stop":
                return True
        return False

    def _act(
        self, action: str, file_nos: Sequence[int], inbox: Inbox, entry_dir: str
    ) -> dict[int, dict]:
        """Run the action for one batch and return the ``FileOutcome`` fields to update, keyed by file number."""
        in_batch = F.col("file_no").isin(file_nos)
        match action:
            case "ingest":
                return self._ingest(inbox.order_lines.filter(in_batch), file_nos)
            case "predict":
                return self._predict(
                    inbox.requests.filter(in_batch), file_nos, entry_dir
                )
            case "score":
                return {
                    file_nos[0]: {"result_rows": self._score(file_nos[0], entry_dir)}
                }
            case "train":
                return {file_nos[0]: {"result_rows": self._train()}}
            case "stop":
                # Each batch already persists its ledger, price and model changes, so only compaction remains.
                self.store.consolidate(LOADS_BEFORE_COMPACTION)
        return {}

    def _ingest(
        self, order_lines: DataFrame, file_nos: Sequence[int]
    ) -> dict[int, dict]:
        self.store.load(order_lines, announced=file_nos)
        return {
            audit_row.file_no: {
                "result_rows": audit_row.invoices_added,
                "ledger_invoices": audit_row.ledger_invoices,
                "clock": audit_row.clock,
            }
            for audit_row in self.store.audit_of(file_nos)
        }

    def _predict(
        self, requests: DataFrame, file_nos: Sequence[int], entry_dir: str
    ) -> dict[int, dict]:
        if self.models is None:
            return {file_no: {"action": "not_trained"} for file_no in file_nos}
        scored_counts = write_predictions(
            predict_for_requests(requests, self.store.invoices(), self.models),
            entry_dir,
        )
        return {
            file_no: {"result_rows": scored_count}
            for file_no, scored_count in scored_counts.collect()
        }

    def _score(self, file_no: int, entry_dir: str) -> int:
        _, clock = self.store.size_and_clock()
        listing = score_listing(self.store.active_invoices(clock)).withColumn(
            "file_no", F.lit(file_no).cast("bigint")
        )
        return write_parquet(listing, f"{entry_dir}/scores").count()

    def _train(self) -> int:
        """Train and save new models. Keep the existing ones if the ledger yields no snapshots."""
        training_result = train_on_ledger(self.store.invoices(), self.tune)
        row_count = training_result.training.rows.count()
        if row_count:
            save_models(training_result, self.models_folder)
            self.models = training_result.models
        return row_count
