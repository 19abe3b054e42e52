"""DuckDB reference queries for the classifier jobs that have deterministic results."""

from tillwise.plans.lines_sql import build_select_list

_FOLD_TEMPLATE = "(ntile(3) OVER (PARTITION BY {0} ORDER BY snapshot_date DESC, customer_id) - 1)::INT AS fold_{0}"

STRATIFIED_FOLDS = f"SELECT snapshot_date, customer_id, {build_select_list(_FOLD_TEMPLATE, 'rfmdc')} FROM customer_panel"
