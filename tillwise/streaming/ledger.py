"""Streaming ingestion of order deliveries into the ledger, with optional incrementally maintained views.

There is no watermark: invoices are rejected as duplicates, never for arriving late, so the persisted
ledger is the deduplication state. The result does not depend on how files are split into micro-batches.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.dates import subtract_days, timestamp
from tillwise.operators.invoices import ACTIVE_WINDOW_DAYS, with_order_gaps
from tillwise.operators.joins import lookup
from tillwise.operators.profiles import SCORING_MEASURES
from tillwise.operators.snapshots import score_spans, summarize_spans
from tillwise.schemas import ORDER_LINES_SCHEMA, SCORE_LISTING_SCHEMA, conform_to_schema
from tillwise.scratch import materialize
from tillwise.sources.exports import write_parquet
from tillwise.sources.ledger_store import LedgerStore, PendingLoad
from tillwise.streaming.folders import read_landing_stream, start_foreach_batch_query

LISTINGS_SCHEMA = {"file_no": "bigint", **SCORE_LISTING_SCHEMA}
GAP_LOG_SCHEMA = {
    "invoice_no": "string",
    "ledger_invoices": "bigint",
    "order_gap": "int",
    "is_late": "boolean",
}


def start_order_ingestion(
    store: LedgerStore, landing_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that loads order deliveries from ``landing_dir`` into the store."""
    stream_df = read_landing_stream(store.spark, landing_dir, ORDER_LINES_SCHEMA)
    return start_foreach_batch_query(
        stream_df, store.load, f"{store.journal.root}/checkpoint", interval
    )


def _with_load_step(invoices: DataFrame, load: PendingLoad) -> DataFrame:
    """Add ``step``: the 0-based index of the invoice's file in the load, or -1 if it was loaded earlier."""
    file_position = F.array_position(F.lit(load.file_nos), F.col("file_no"))
    return invoices.withColumn("step", F.zeroifnull(file_position).cast("int") - 1)


def keep_score_listings(load: PendingLoad) -> None:
    """Update the score listings view with one listing per file, based on the ledger state after that file."""
    invoices = load.earlier_active.unionByName(load.new_invoices)
    # The ledger clock never decreases, so an invoice is active from its own file until it falls out of the window.
    window_starts = F.array(
        *[
            subtract_days(timestamp(file.clock), ACTIVE_WINDOW_DAYS)
            for file in load.files
        ]
    )
    span_bounds = {
        "start": F.expr("greatest(step, 0)"),
        "stop": F.size(
            F.filter(
                window_starts,
                lambda start: start.isNull() | (start < F.col("invoice_ts")),
            )
        ),
    }
    ledger_size = load.files[-1].ledger_invoices
    spans = summarize_spans(
        _with_load_step(invoices, load).withColumns(span_bounds),
        SCORING_MEASURES,
        ledger_size,
    )
    scores = score_spans(spans, "file_no", "bigint", load.file_nos)
    write_parquet(
        scores.selectExpr(*LISTINGS_SCHEMA, "file_no AS listing"),
        f"{load.folder}/listings",
        ["listing"],
    )


def read_score_listings(store: LedgerStore) -> DataFrame:
    """Read all listings written by ``keep_score_listings``."""
    return store.journal.read("listings", LISTINGS_SCHEMA)


def keep_order_gaps(load: PendingLoad) -> None:
    """Update the order gap changelog with each new invoice's gap and any corrections to existing gaps.

    A customer's gaps are computed as of before the load and after each file that adds invoices for them,
    and the changes are logged. Invoices older than the customer's earliest new one cannot change, so they
    are aggregated to their latest timestamp. The ledger size after each file is the log's ordering key.
    """
    customer_aggs = [
        F.expr("array_append(collect_set(step), -1) AS steps"),
        F.expr("min(invoice_ts) AS earliest_new"),
    ]
    affected_customers = materialize(
        _with_load_step(load.new_invoices, load)
        .groupBy("customer_id")
        .agg(*customer_aggs)
    )
    invoices = _with_load_step(
        load.earlier_invoices.unionByName(load.new_invoices), load
    )
    customer_invoices = lookup(invoices, affected_customers, ["customer_id"])
    as_of = F.expr("explode(filter(steps, later -> later >= step))")
    prior_orders = customer_invoices.filter("invoice_ts < earliest_new").groupBy(
        "customer_id", "steps"
    )
    prior_orders = prior_orders.agg(F.expr("max(invoice_ts) AS invoice_ts")).withColumn(
        "as_of", F.explode("steps")
    )
    gap_snapshots = with_order_gaps(
        customer_invoices.filter("invoice_ts >= earliest_new").withColumn(
            "as_of", as_of
        ),
        ["as_of"],
        prior_orders,
    )
    previous_gap = F.lag("order_gap").over(
        Window.partitionBy("invoice_no").orderBy("as_of")
    )
    changes = gap_snapshots.withColumn("before", previous_gap).filter(
        "NOT order_gap <=> before"
    )

    previous_clocks = F.array(
        *map(timestamp, [load.earlier_clock, *(file.clock for file in load.files)])
    )
    is_before_clock = F.coalesce(
        F.col("invoice_ts") < previous_clocks[F.col("as_of")], F.lit(False)
    )
    log_columns = {
        "ledger_invoices": F.lit([file.ledger_invoices for file in load.files])[
            F.col("as_of")
        ],
        "is_late": F.expr("as_of = step") & is_before_clock,
    }
    write_parquet(
        conform_to_schema(
            changes.filter("as_of >= 0").withColumns(log_columns), GAP_LOG_SCHEMA
        ),
        f"{load.folder}/gaps",
    )


def get_order_gap_history(store: LedgerStore) -> DataFrame:
    """Return each loaded invoice with its late-arrival flag, its order gap on arrival and its current gap."""
    gaps = (
        store.journal.read("gaps", GAP_LOG_SCHEMA)
        .groupBy("invoice_no")
        .agg(
            F.expr("bool_or(is_late) AS is_late"),
            F.expr("min_by(order_gap, ledger_invoices) AS gap_on_arrival"),
            F.expr("max_by(order_gap, ledger_invoices) AS order_gap"),
        )
    )
    loaded_invoices = store.invoices().filter("file_no IS NOT NULL")
    return loaded_invoices.select(
        "invoice_no", "file_no", "customer_id", "invoice_ts"
    ).join(gaps, "invoice_no")
