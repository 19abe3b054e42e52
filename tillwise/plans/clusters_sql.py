"""DuckDB reference queries for the deterministic outputs of the clustering jobs."""

from tillwise.ml.inputs import CLUSTER_INPUTS
from tillwise.plans.lines_sql import build_select_list
from tillwise.plans.panels_sql import FINITE_OR_ZERO_TEMPLATE

STANDARDIZED_VECTORS = f"""
    WITH cells AS (
        SELECT snapshot_date, customer_id, unnest([{build_select_list(FINITE_OR_ZERO_TEMPLATE, CLUSTER_INPUTS)}]) AS x,
               unnest(range({len(CLUSTER_INPUTS)})) AS dimension
        FROM customer_panel
    ), moments AS (
        SELECT dimension, avg(x) AS mean, stddev_pop(x) AS deviation, min(x) < max(x) AS varies
        FROM cells GROUP BY dimension
    )
    SELECT snapshot_date, customer_id, list(if(varies, (x - mean) / deviation, 0) ORDER BY dimension) AS vector
    FROM cells JOIN moments USING (dimension) GROUP BY snapshot_date, customer_id"""
