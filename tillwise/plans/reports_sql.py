"""DuckDB SQL equivalents of the report jobs."""

from tillwise.plans.customers_sql import (
    LIFETIMES,
    ORDER_COUNTS,
    ORDER_SCORES,
    YEARLY_PROFILES,
    build_active_window_sql,
    build_scores_sql,
)
from tillwise.plans.ledger_sql import INVOICE_LEDGER, INVOICE_PRICE_CHANGES
from tillwise.plans.lines_sql import CLEAN_LINES, LINES_WITH_DELIVERY, PRICE_LIST

_YEAR_MONTH_EXPR = "(year(invoice_ts) * 100 + month(invoice_ts))::INT"
_LEDGER_CTE = f"WITH ledger AS MATERIALIZED ({INVOICE_LEDGER}) "

LINES_BY_COUNTRY = """
    SELECT country, count(invoice_no) AS line_count, line_count / nullif(sum(line_count) OVER (), 0) AS share,
           (row_number() OVER (ORDER BY line_count DESC, country))::INT AS size_rank
    FROM order_lines WHERE country IS NOT NULL GROUP BY country"""

_GRAINS = {
    "hour": ("hour(invoice_ts)", "%H"),
    "weekday": ("isodow(invoice_ts) - 1", "%A"),
    "day": ("day(invoice_ts)", "%d"),
    "month": ("month(invoice_ts)", "%m"),
    "year_month": (_YEAR_MONTH_EXPR, "%Y - %b"),
}
SALES_BY_CALENDAR = _LEDGER_CTE + " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, ({period_expr})::INT AS period, strftime(invoice_ts, '{label_format}') AS label,
               count(*) AS invoice_count, sum(total) AS total_sum, avg(total) AS total_mean FROM ledger GROUP BY 2, 3"""
    for grain, (period_expr, label_format) in _GRAINS.items()
)

SAVINGS_BY_MONTH = f"""
    SELECT {_YEAR_MONTH_EXPR} AS year_month, count(*) AS invoice_count, sum(savings) AS savings_sum,
           avg(savings) AS savings_mean,
           savings_mean - stddev_samp(savings) / sqrt(invoice_count) AS savings_low,
           savings_mean + stddev_samp(savings) / sqrt(invoice_count) AS savings_high
    FROM ({INVOICE_LEDGER}) GROUP BY 1"""

SAVINGS_BY_BUCKET = _LEDGER_CTE + " UNION ALL ".join(
    f"""SELECT {bucket} AS price_bucket, coalesce(sum(bucket_savings_{bucket}), 0) AS savings_sum,
               avg(bucket_savings_{bucket}) AS savings_mean FROM ledger"""
    for bucket in range(1, 6)
)

SHIPMENTS_BY_MONTH = f"""
    SELECT month(invoice_ts)::INT AS month, count(*) AS shipments
    FROM ({INVOICE_LEDGER}) WHERE cancelled_amount = 0 GROUP BY 1"""

_PRODUCT_TOTALS = f"""
    SELECT stock_code, sum(paid) FILTER (cancelled = 0) AS revenue,
           (sum(quantity) FILTER (cancelled = 0))::BIGINT AS units,
           avg(unit_price) AS mean_price
    FROM ({LINES_WITH_DELIVERY}) GROUP BY stock_code"""
PRODUCT_SALES = f"""
    SELECT stock_code, coalesce(revenue, 0) AS revenue, coalesce(units, 0) AS units, mean_price FROM ({_PRODUCT_TOTALS})"""

SALES_BY_SEGMENT = f"""
    SELECT coalesce(rfmdc, 0) AS rfmdc, {_YEAR_MONTH_EXPR} AS year_month, count(*) AS invoice_count,
           count(DISTINCT customer_id) AS customers, sum(total) AS total_sum, sum(savings) AS savings_sum,
           sum(cancelled_amount) AS cancelled_sum
    FROM ({INVOICE_LEDGER}) LEFT JOIN (SELECT customer_id, rfmdc FROM ({ORDER_SCORES})) USING (customer_id) GROUP BY 1,
    2"""

_EARLIER_INVOICES = "SELECT * FROM ledger QUALIFY invoice_ts <= max(invoice_ts) OVER () - INTERVAL 150 DAY"
SCORE_MIGRATION = f"{_LEDGER_CTE}, earlier AS ({build_scores_sql(build_active_window_sql(_EARLIER_INVOICES))}), later AS ({build_scores_sql(build_active_window_sql('FROM ledger'))}) "
SCORE_MIGRATION += " UNION ALL ".join(
    f"""SELECT '{score}' AS score, coalesce(earlier.{score}, 0) AS from_class, coalesce(later.{score}, 0) AS to_class,
               count(*) AS customers FROM earlier FULL JOIN later USING (customer_id) GROUP BY 2, 3"""
    for score in "rfmdc"
)

_MEASURE_SOURCE_TABLES = {
    "quantity": "clean",
    "unit_price": "clean",
    "initial_price": "prices",
    "total": "ledger",
    "order_gap": "ledger",
}
ORDER_STATISTICS = (
    f"{_LEDGER_CTE}, clean AS ({CLEAN_LINES}), prices AS ({PRICE_LIST}) "
    + " UNION ALL ".join(
        f"""SELECT '{measure}' AS measure, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
               min(x) AS min_value,
               quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
               max(x) AS max_value
        FROM (SELECT {measure}::DOUBLE AS x FROM {table})"""
        for measure, table in _MEASURE_SOURCE_TABLES.items()
    )
)

BOX_STATISTICS = f"""
    WITH orders AS ({INVOICE_PRICE_CHANGES}), observed AS (
        SELECT 'total' AS subject, 0 AS period, total AS x FROM orders
        UNION ALL SELECT 'total_by_hour', hour(invoice_ts)::INT, total FROM orders
        UNION ALL SELECT 'total_by_month', month(invoice_ts)::INT, total FROM orders
        UNION ALL SELECT 'unit_price', 0, unit_price FROM ({LINES_WITH_DELIVERY})
    ), boxes AS (
        SELECT subject, period, quantile_cont(x::DECIMAL(38, 8), [0.25, 0.5, 0.75])::DECIMAL(36, 6)[] AS q
        FROM observed GROUP BY subject, period
    )
    SELECT subject, period, count(*) AS value_count, q[1]::DOUBLE AS q1, q[2]::DOUBLE AS median, q[3]::DOUBLE AS q3,
           min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
           count(*) FILTER (NOT inside) AS outliers
    FROM (
        SELECT *, x BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
        FROM observed JOIN boxes USING (subject, period))
    GROUP BY subject, period, q"""


def _build_histograms_sql(values_sql: str) -> str:
    """Build a histogram query over ``values_sql``, whose columns are measure, number of bins, class and value."""
    return f"""
        WITH observed(measure, bins, class, x) AS MATERIALIZED ({values_sql}), ranges AS (
            SELECT measure, bins, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS lo, max(x) + margin AS hi
            FROM observed GROUP BY measure, bins
        ), placed AS (
            SELECT *, least(bins, (bins * (x - lo) * 10000)::HUGEINT // ((hi - lo) * 10000)::HUGEINT + 1) AS bin
            FROM observed JOIN ranges USING (measure, bins)
        ), grid AS (
            SELECT *, unnest(range(1, bins + 1))::INT AS bin
            FROM (SELECT DISTINCT measure, class, bins, lo, hi FROM placed)
        )
        SELECT measure, class, grid.bin, grid.lo + (grid.hi - grid.lo) * (grid.bin - 1) / grid.bins AS bin_low,
               grid.lo + (grid.hi - grid.lo) * grid.bin / grid.bins AS bin_high, count(x) AS value_count
        FROM grid LEFT JOIN placed USING (measure, class, bin) GROUP BY ALL"""


_SALES_VALUES = f"""
    SELECT 'revenue', 100, 0, revenue FROM ({_PRODUCT_TOTALS}) WHERE revenue IS NOT NULL
    UNION ALL SELECT 'units', 100, 0, units FROM ({_PRODUCT_TOTALS}) WHERE units IS NOT NULL
    UNION ALL SELECT 'invoice_count', 50, 0, invoice_count FROM ({ORDER_COUNTS})
    UNION ALL SELECT 'recent_count', 10, 0, recent_count FROM ({ORDER_COUNTS}) WHERE recent_count > 0
    UNION ALL SELECT 'days_since_last', 10, 0, days_since_last FROM ({LIFETIMES})"""
SALES_HISTOGRAMS = (
    f"SELECT * EXCLUDE (class) FROM ({_build_histograms_sql(_SALES_VALUES)})"
)

_CUSTOMER_VALUES = f"""
    SELECT unnest(['recency', 'frequency', 'spent_sum']), 10, m, unnest([recency, frequency, spent_sum])
    FROM ({YEARLY_PROFILES})"""
HISTOGRAMS_BY_SPEND_SCORE = f"""
    SELECT measure, class AS m, bin, value_count AS customers FROM ({_build_histograms_sql(_CUSTOMER_VALUES)})"""

INVOICE_CORRELATIONS = f"""
    WITH observed AS (
        UNPIVOT (
            SELECT invoice_no, total::DOUBLE AS total, price_change, month(invoice_ts)::DOUBLE AS month,
                   day(invoice_ts)::DOUBLE AS day, hour(invoice_ts)::DOUBLE AS hour
            FROM ({INVOICE_PRICE_CHANGES}))
        ON COLUMNS(* EXCLUDE (invoice_no)) INTO NAME variable VALUE x
    ), pairs AS (
        SELECT a.variable AS var_a, b.variable AS var_b, count(*) AS pair_count,
               CASE WHEN count(DISTINCT a.x) > 1 AND count(DISTINCT b.x) > 1 THEN corr(a.x, b.x) END AS correlation
        FROM observed AS a JOIN observed AS b USING (invoice_no) GROUP BY 1, 2
    ), variables AS (SELECT ['total', 'price_change', 'month', 'day', 'hour'] AS names)
    SELECT var_a, var_b, coalesce(pair_count, 0) AS pair_count, correlation
    FROM (SELECT var_a, unnest(names) AS var_b FROM (SELECT unnest(names) AS var_a, names FROM variables))
    LEFT JOIN pairs USING (var_a, var_b)"""
