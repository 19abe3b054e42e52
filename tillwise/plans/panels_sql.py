"""DuckDB reference queries for the panel jobs."""

from tillwise.plans.customers_sql import (
    AMOUNT_MEASURES,
    FULL_MEASURES,
    FULL_COLUMNS,
    BASIC_MEASURES,
    BASIC_COLUMNS,
    SCORE_COLUMNS,
    build_active_window_sql,
    build_scores_sql,
)
from tillwise.plans.ledger_sql import INVOICE_LEDGER, SAVED_LEDGER
from tillwise.plans.lines_sql import build_select_list

FINITE_OR_ZERO_TEMPLATE = "CASE WHEN isfinite({0}::DOUBLE) THEN {0}::DOUBLE ELSE 0 END"


def _build_panel_sql(
    ledger_sql: str,
    days: int,
    window_days: int,
    stride: int = 1,
    measures=tuple(FULL_MEASURES),
    columns: str = FULL_COLUMNS,
) -> str:
    snapshots_sql = f"""
        WITH ledger AS MATERIALIZED ({ledger_sql}), dates AS (
            SELECT snapshot_date FROM (SELECT DISTINCT invoice_ts::DATE AS snapshot_date FROM ledger)
            QUALIFY snapshot_date > max(snapshot_date) OVER () - {days}
                AND (row_number() OVER (ORDER BY snapshot_date DESC) - 1) % {stride} = 0
        )
        FROM dates JOIN ledger
          ON invoice_ts <= snapshot_date::TIMESTAMP
              AND invoice_ts > snapshot_date::TIMESTAMP - INTERVAL {window_days} DAY"""
    profiles_sql = build_scores_sql(snapshots_sql, measures, "snapshot_date")
    return f"SELECT population AS snapshot_date, customer_id, {columns}, {SCORE_COLUMNS} FROM ({profiles_sql})"


TRAINING_SNAPSHOTS = _build_panel_sql(
    build_active_window_sql(SAVED_LEDGER), days=8, window_days=1000
)
TRAINING_PANEL = _build_panel_sql(INVOICE_LEDGER, days=7, window_days=150)
CLUSTERING_PANEL = _build_panel_sql(INVOICE_LEDGER, days=400, window_days=120, stride=3)
BEHAVIOUR_PANEL = _build_panel_sql(
    INVOICE_LEDGER,
    days=400,
    window_days=600,
    measures=BASIC_MEASURES,
    columns=BASIC_COLUMNS,
)

FREQUENCY_DISTRIBUTION = f"""
    SELECT count(*) AS row_count, {build_select_list("count(*) FILTER (frequency <= {0}) AS at_most_{0}", [1, 2, 4])},
           quantile_cont(frequency, 0.25) AS q1, quantile_cont(frequency, 0.5) AS median,
           quantile_cont(frequency, 0.75) AS q3
    FROM ({BEHAVIOUR_PANEL})"""

COMPACT_PANEL = f"SELECT customer_id, snapshot_date, {FULL_COLUMNS}, {SCORE_COLUMNS} FROM customer_panel"

SEGMENT_SIZES = """
    SELECT rfmdc, count(*) AS row_count, count(DISTINCT customer_id) AS customers,
           row_number() OVER (ORDER BY count(*), rfmdc) <= 5 AS rarest
    FROM customer_panel GROUP BY rfmdc"""

_GENERAL_FEATURES = [
    "recency",
    "frequency",
    "spent_mean",
    "spent_sum",
    "order_gap_mean",
    "order_gap_std",
    "cancelled_sum",
]
SEGMENT_PROFILES = f"""
    SELECT coalesce(rfmdc::VARCHAR, 'all') AS segment, feature,
           CASE WHEN feature LIKE 'bucket%' THEN 'habit' WHEN feature LIKE '%day%' THEN 'time'
               ELSE 'general' END AS feature_group,
           count(*) AS row_count, avg(value) AS mean
    FROM (
        UNPIVOT (SELECT rfmdc, {build_select_list(FINITE_OR_ZERO_TEMPLATE + " AS {0}", _GENERAL_FEATURES + [f"{name}_mean" for name in AMOUNT_MEASURES[2:]])}
                 FROM customer_panel)
        ON COLUMNS(* EXCLUDE (rfmdc)) INTO NAME feature VALUE value)
    GROUP BY GROUPING SETS ((rfmdc, feature), (feature)) HAVING count(*) > 25 OR rfmdc IS NULL"""
