"""DuckDB reference queries for the customer jobs."""

from tillwise.plans.ledger_sql import (
    INVOICE_LEDGER,
    INVOICE_PRICE_CHANGES,
    REQUESTED_CUSTOMERS,
    SAVED_LEDGER,
    build_days_between_sql,
)
from tillwise.plans.lines_sql import (
    LINES_WITH_DELIVERY,
    build_select_list,
    build_mid_rank_bucket_sql,
)

DECILES = range(1, 11)
AMOUNT_MEASURES = [
    "savings",
    "cancelled",
    *(f"bucket_{metric}_{k}" for metric in ("spend", "savings") for k in range(1, 6)),
    *(f"daypart_spend_{k}" for k in range(1, 4)),
    *(f"weekday_spend_{k}" for k in range(7)),
]
MONTH_MEASURES = [f"month_spend_{k}" for k in range(1, 13)]
MONEY_MEASURES = ["spent", "savings", "cancelled"]
BASIC_MEASURES = [*MONEY_MEASURES, "order_gap", "discount"]
FULL_MEASURES = [*BASIC_MEASURES, *AMOUNT_MEASURES[2:]]

SCORE_COLUMNS = "r, f, m, d, c, rfmdc"
LISTING_COLUMNS = f"customer_id, valid_at, recency, frequency, spent_sum, savings_sum, cancelled_sum, {SCORE_COLUMNS}"
_STAT_COLUMNS_TEMPLATE = "{0}_mean, {0}_min, {0}_max, {0}_std"
BASIC_COLUMNS = f"""last_invoice_ts, recency, frequency, {build_select_list("{0}_sum, " + _STAT_COLUMNS_TEMPLATE, MONEY_MEASURES)},
    {build_select_list(_STAT_COLUMNS_TEMPLATE, ["order_gap", "discount"])}, cancel_ratio"""
FULL_COLUMNS = f"""last_invoice_ts, recency, frequency, spent_sum, {_STAT_COLUMNS_TEMPLATE.format("spent")},
    [{build_select_list("{}_sum", AMOUNT_MEASURES)}] AS amount_sum, [{build_select_list("{}_mean", AMOUNT_MEASURES)}] AS amount_mean,
    [{build_select_list("{}_min", AMOUNT_MEASURES[:12])}] AS amount_min, [{build_select_list("{}_max", AMOUNT_MEASURES[:12])}] AS amount_max,
    [{build_select_list("{}_std", AMOUNT_MEASURES)}] AS amount_std, {build_select_list(_STAT_COLUMNS_TEMPLATE, ["order_gap", "discount"])}, cancel_ratio"""

_STAT_AGGREGATES_TEMPLATE = """sum({0}) AS {0}_sum, avg({0}) AS {0}_mean, min({0}) AS {0}_min, max({0}) AS {0}_max,
    coalesce(stddev_samp({0}), 0) AS {0}_std"""


def build_active_window_sql(invoices_sql: str, population: str = "0") -> str:
    """Build a query for the last 150 days of invoices in each ``population`` partition."""
    return f"""
        SELECT * FROM ({invoices_sql})
        QUALIFY invoice_ts > max(invoice_ts) OVER (PARTITION BY {population}) - INTERVAL 150 DAY"""


def build_scores_sql(
    invoices_sql: str, measures=tuple(MONEY_MEASURES), population: str = "0"
) -> str:
    """Build a query for customer profiles and scores, partitioning the ranking by the ``population`` expression."""
    partition_clause = "PARTITION BY population"
    return f"""
        WITH sums AS (
            SELECT population, customer_id, max(invoice_ts) AS last_invoice_ts, count(*) AS frequency,
                   {build_select_list(_STAT_AGGREGATES_TEMPLATE, measures)}
            FROM (
                SELECT *, {population} AS population, total AS spent, cancelled_amount AS cancelled,
                       {build_select_list("if(month(invoice_ts) = {0}, total, 0) AS month_spend_{0}", range(1, 13))}
                FROM ({invoices_sql}))
            GROUP BY population, customer_id
        ), own AS (
            SELECT *, max(last_invoice_ts) OVER ({partition_clause}) AS valid_at,
                   {build_days_between_sql("last_invoice_ts", "valid_at")} AS recency,
                   cancelled_sum::DOUBLE / nullif(spent_sum, 0)::DOUBLE AS own_ratio,
                   CASE WHEN spent_sum = 0 THEN NULL
                        WHEN -cancelled_sum * sign(spent_sum) * 50 < abs(spent_sum) THEN 1
                        WHEN -cancelled_sum * sign(spent_sum) * 25 < abs(spent_sum) * 2 THEN 2
                        ELSE 3 END AS own_class
            FROM sums
        ), ranked AS (
            SELECT *,
                   CASE WHEN spent_sum != 0 THEN own_ratio
                        WHEN cancelled_sum != 0 THEN max(own_ratio) OVER ({partition_clause}) END AS cancel_ratio,
                   {build_mid_rank_bucket_sql("recency", 4, partition_clause)} AS r, 5 - {build_mid_rank_bucket_sql("frequency", 4, partition_clause)} AS f,
                   5 - {build_mid_rank_bucket_sql("spent_sum", 4, partition_clause)} AS m,
                   5 - {build_mid_rank_bucket_sql("savings_sum", 4, partition_clause)} AS d,
                   CASE WHEN spent_sum != 0 THEN own_class WHEN cancelled_sum = 0 THEN 3
                        ELSE coalesce(arg_max(own_class, own_ratio) OVER ({partition_clause}), 3) END AS c
            FROM own
        )
        SELECT *, concat(r, f, m, d, c)::INT AS rfmdc FROM ranked"""


SAVED_SCORES = f"SELECT {LISTING_COLUMNS} FROM ({build_scores_sql(build_active_window_sql('FROM saved_invoices'))})"

ORDER_SCORES = f"SELECT {LISTING_COLUMNS} FROM ({build_scores_sql(build_active_window_sql(INVOICE_LEDGER))})"

LIGHT_PROFILES = f"SELECT customer_id, {BASIC_COLUMNS} FROM ({build_scores_sql(build_active_window_sql(SAVED_LEDGER), BASIC_MEASURES)})"

FULL_PROFILES = f"SELECT customer_id, {FULL_COLUMNS} FROM ({build_scores_sql(build_active_window_sql(SAVED_LEDGER), FULL_MEASURES)})"

YEARLY_PROFILES = f"""
    SELECT customer_id, {FULL_COLUMNS}, [{build_select_list("{}_sum", MONTH_MEASURES)}] AS month_spend_sum,
           [{build_select_list("{}_mean", MONTH_MEASURES)}] AS month_spend_mean, [{build_select_list("{}_std", MONTH_MEASURES)}] AS month_spend_std, {SCORE_COLUMNS}
    FROM ({build_scores_sql(f"FROM ({INVOICE_LEDGER}) WHERE invoice_ts <= TIMESTAMP '2011-12-01'", FULL_MEASURES + MONTH_MEASURES)})"""

TAGGED_INVOICES = f"""
    SELECT invoice_no, customer_id, invoice_ts, total, {SCORE_COLUMNS}
    FROM saved_invoices LEFT JOIN ({SAVED_SCORES}) USING (customer_id)"""

BEST_CUSTOMER_INVOICES = f"""
    SELECT customer_id, rfmdc, invoice_no, invoice_ts, total, savings, order_gap
    FROM ({SAVED_LEDGER}) JOIN ({SAVED_SCORES}) USING (customer_id) WHERE r = 1 AND f = 1 AND m = 1"""

MISSING_CUSTOMERS = f"""
    SELECT file_no, customer_id, if(count(invoice_no) = 0, 'unknown', 'lapsed') AS reason,
           max(invoice_ts) AS last_invoice_ts
    FROM ({REQUESTED_CUSTOMERS}) ANTI JOIN ({SAVED_SCORES}) USING (customer_id) LEFT JOIN saved_invoices USING (customer_id)
    GROUP BY file_no, customer_id"""

LIFETIMES = f"""
    SELECT customer_id, min(invoice_ts) AS first_purchase, max(invoice_ts) AS last_purchase, count(*) AS invoice_count,
           sum(total) AS spent_sum, min(total) AS spent_min, max(total) AS spent_max, avg(total) AS spent_mean,
           avg(price_change) AS mean_price_change,
           {build_days_between_sql("last_purchase", "TIMESTAMP '2012-01-01'")} AS days_since_last,
           {build_days_between_sql("first_purchase", "TIMESTAMP '2012-01-01'")} AS days_since_first,
           days_since_first / invoice_count AS purchase_interval
    FROM ({INVOICE_PRICE_CHANGES}) GROUP BY customer_id"""

LIFETIME_SCORES = f"""
    SELECT customer_id, 5 - {build_mid_rank_bucket_sql("days_since_last", 4)} AS r,
           {build_mid_rank_bucket_sql("purchase_interval", 4)} AS f,
           5 - {build_mid_rank_bucket_sql("spent_sum", 4)} AS m, 5 - {build_mid_rank_bucket_sql("round(mean_price_change, 9)", 4)} AS d
    FROM ({LIFETIMES})"""

ORDER_COUNTS = f"""
    SELECT customer_id, count(*) AS invoice_count, count(*) FILTER (invoice_ts > TIMESTAMP '2011-12-02') AS recent_count
    FROM ({INVOICE_PRICE_CHANGES}) GROUP BY customer_id"""

PURCHASE_HISTORY = f"""
    WITH deciles AS (
        SELECT invoice_no, decile, sum(paid) AS spend, -sum(price_change) AS cut,
               sum(sum(paid) * sum(quantity)::BIGINT) OVER (PARTITION BY invoice_no) AS weighted
        FROM ({LINES_WITH_DELIVERY}) GROUP BY invoice_no, decile
    ), newest AS (
        SELECT *, (row_number() OVER (PARTITION BY customer_id ORDER BY invoice_ts DESC, invoice_no DESC))::INT AS slot
        FROM ({INVOICE_PRICE_CHANGES}) QUALIFY slot <= 5
    )
    SELECT customer_id, slot, invoice_no, month(invoice_ts)::INT AS month, (isodow(invoice_ts) - 1)::INT AS weekday,
           hour(invoice_ts)::INT AS hour, total, price_change,
           {build_select_list("sum(if(decile = {0}, spend, 0)) AS spend_{0}", DECILES)},
           {build_select_list("sum(if(decile = {0} AND weighted != 0, cut, 0)) AS change_{0}", DECILES)}
    FROM newest JOIN deciles USING (invoice_no) GROUP BY ALL"""

CUSTOMER_HISTORIES = f"""
    WITH slots AS (
        SELECT customer_id,
               {build_select_list("list(coalesce({0}, 0) ORDER BY slot) AS inv_{0}", ["month", "weekday", "hour", "total"])},
               list(if(invoice_no IS NULL, 0, price_change) ORDER BY slot) AS inv_price_change,
               list([{build_select_list("coalesce(spend_{}, 0)", DECILES)}] ORDER BY slot) AS inv_spend,
               list([{build_select_list("coalesce(change_{}, 0)", DECILES)}] ORDER BY slot) AS inv_change
        FROM (SELECT customer_id, unnest([1, 2, 3, 4, 5]) AS slot FROM ({LIFETIMES}))
        LEFT JOIN ({PURCHASE_HISTORY}) USING (customer_id, slot)
        GROUP BY customer_id
    )
    FROM ({LIFETIMES}) JOIN ({LIFETIME_SCORES}) USING (customer_id) JOIN slots USING (customer_id)"""
