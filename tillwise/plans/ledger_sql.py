"""DuckDB reference queries for the ledger jobs."""

from tillwise.plans.lines_sql import (
    BUSINESS_COLUMNS_SQL,
    CLEAN_LINES,
    LINES_WITH_DELIVERY,
    PARSED_RECORDS,
    PRICE_LIST,
    build_clean_lines_sql,
    build_select_list,
    build_mid_rank_bucket_sql,
)

BUCKETS = range(1, 6)


def build_days_between_sql(start: str, end: str) -> str:
    """Build an expression for the number of 24-hour periods between two timestamps, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400000000)::INT"


_CUSTOMER_TIME_WINDOW = (
    "OVER (PARTITION BY customer_id ORDER BY invoice_ts, invoice_no)"
)
ORDER_GAP_EXPR = f"coalesce({build_days_between_sql(f'lag(invoice_ts) {_CUSTOMER_TIME_WINDOW}', 'invoice_ts')}, 0)"

_INVOICE_COLUMNS = f"""
    invoice_no, min(invoice_ts) AS invoice_ts, min(customer_id) AS customer_id,
    sum(paid) AS total, sum(at_first) AS total_initial, sum(paid - at_first) AS savings,
    sum(cancelled * paid) AS cancelled_amount,
    {build_select_list("sum(if(price_bucket = {0}, paid, 0)) AS bucket_spend_{0}", BUCKETS)},
    {build_select_list("sum(if(price_bucket = {0}, paid - at_first, 0)) AS bucket_savings_{0}", BUCKETS)}"""
_LINE_AMOUNTS = "quantity * unit_price::DECIMAL(28, 4) AS paid, quantity * initial_price::DECIMAL(28, 4) AS at_first"


def build_enriched_ledger_sql(invoices_sql: str, extra_columns: str = "") -> str:
    """Build a query that adds the derived ledger columns to the stored invoices selected by ``invoices_sql``."""
    return f"""
        SELECT invoice_no, invoice_ts, customer_id, total, total_initial, savings, cancelled_amount,
               {build_select_list("coalesce(bucket_spend_{0}, 0) AS bucket_spend_{0}", BUCKETS)},
               {build_select_list("coalesce(bucket_savings_{0}, 0) AS bucket_savings_{0}", BUCKETS)},
               coalesce(total::DOUBLE / nullif(total_initial, 0)::DOUBLE, 0) AS discount,
               CASE WHEN hour(invoice_ts) BETWEEN 7 AND 11 THEN 1 WHEN hour(invoice_ts) BETWEEN 12 AND 19 THEN 2
                    ELSE 3 END AS daypart,
               {build_select_list("if(daypart = {0}, total, 0) AS daypart_spend_{0}", range(1, 4))},
               (isodow(invoice_ts) - 1)::INT AS weekday,
               {build_select_list("if(weekday = {0}, total, 0) AS weekday_spend_{0}", range(7))},
               {ORDER_GAP_EXPR} AS order_gap, {extra_columns}
        FROM ({invoices_sql})"""


def build_load_ctes(source: str = "order_lines", from_saved: bool = True) -> str:
    """Build a WITH clause that incrementally loads the files of ``source``, starting from saved or empty state."""
    return f"""
        WITH opening AS (FROM saved_invoices WHERE {from_saved}),
        opening_prices AS (FROM saved_prices WHERE {from_saved}),
        files AS (SELECT file_no, count(*) AS lines_read FROM {source} GROUP BY file_no),
        offered AS (
            SELECT *, file_no = min(file_no) OVER (PARTITION BY invoice_no)
                      AND invoice_no NOT IN (SELECT invoice_no FROM opening) AS is_accepted
            FROM ({build_clean_lines_sql(source=source, copies=f"file_no, {BUSINESS_COLUMNS_SQL}")})
        ), products AS (
            SELECT stock_code, initial_price, NULL AS first_file_no FROM opening_prices
            UNION ALL
            SELECT stock_code, unit_price, file_no FROM offered ANTI JOIN opening_prices USING (stock_code)
            WHERE is_accepted
            QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY file_no, invoice_ts, line_seq) = 1
        ), price_lists AS (
            SELECT *, {build_mid_rank_bucket_sql("initial_price", 5, "PARTITION BY file_no")} AS price_bucket
            FROM files JOIN products ON first_file_no IS NULL OR first_file_no <= file_no
        ), loaded AS (
            SELECT {_INVOICE_COLUMNS}, file_no
            FROM (SELECT *, {_LINE_AMOUNTS} FROM offered JOIN price_lists USING (file_no, stock_code) WHERE is_accepted)
            GROUP BY invoice_no, file_no
            UNION ALL BY NAME FROM opening
        )"""


INVOICE_LEDGER = build_enriched_ledger_sql(f"""
    SELECT {_INVOICE_COLUMNS}
    FROM (SELECT *, {_LINE_AMOUNTS} FROM ({CLEAN_LINES}) JOIN ({PRICE_LIST}) USING (stock_code))
    GROUP BY invoice_no""")

SAVED_LEDGER = build_enriched_ledger_sql("FROM saved_invoices")

RESTORED_LEDGER = build_enriched_ledger_sql(
    "FROM saved_invoices",
    "max(invoice_ts) OVER () AS clock, (SELECT count(*) FROM saved_prices) AS products",
)

_CSV_BATCH = f"""(
    SELECT 1 AS file_no, row_number() OVER (ORDER BY file_name, line_no) AS line_seq, {BUSINESS_COLUMNS_SQL}
    FROM ({PARSED_RECORDS}) WHERE status = 'good')"""
LEDGER_AFTER_CSV_LOAD = build_load_ctes(_CSV_BATCH) + build_enriched_ledger_sql(
    "FROM loaded", "file_no IS NOT NULL AS is_new"
)

REPLAYED_INVOICES = f"""
    SELECT invoice_no, count(*) AS line_count, min(file_no) AS first_file_no,
           sum(quantity * unit_price::DECIMAL(28, 4)) AS incoming_total, total AS saved_total
    FROM ({CLEAN_LINES}) JOIN saved_invoices USING (invoice_no) GROUP BY invoice_no, total"""

LEDGER_DIFFERENCES = f"""{build_load_ctes(from_saved=False)}
    SELECT invoice_no, file_no, rebuilt.total AS rebuilt_total, loaded.total AS loaded_total,
           rebuilt.total_initial AS rebuilt_initial, loaded.total_initial AS loaded_initial
    FROM loaded JOIN ({INVOICE_LEDGER}) AS rebuilt USING (invoice_no)
    WHERE rebuilt_total != loaded_total OR rebuilt_initial != loaded_initial"""

INVOICE_PRICE_CHANGES = f"""
    SELECT *, (total - total_initial)::DOUBLE / nullif(total_initial, 0)::DOUBLE AS price_change
    FROM (
        SELECT invoice_no, min(invoice_ts) AS invoice_ts,
               first(customer_id ORDER BY invoice_ts, file_no, line_seq) AS customer_id,
               sum(quantity)::BIGINT AS quantity,
               sum(paid) AS total, sum(quantity * initial_price::DECIMAL(28, 4)) AS total_initial
        FROM ({LINES_WITH_DELIVERY}) GROUP BY invoice_no)"""

ORDER_GAPS = f"""
    SELECT invoice_no, customer_id, invoice_ts, lag(invoice_no) {_CUSTOMER_TIME_WINDOW} AS previous_invoice_no,
           {ORDER_GAP_EXPR} AS order_gap
    FROM saved_invoices"""

REQUESTED_CUSTOMERS = "SELECT DISTINCT file_no, customer_id FROM score_requests WHERE customer_id IS NOT NULL"

LEDGER_EXTRACT = f"""
    SELECT file_no, invoice_no, customer_id, invoice_ts, total, max(invoice_ts) OVER (PARTITION BY file_no) AS anchor_ts
    FROM ({REQUESTED_CUSTOMERS}) JOIN saved_invoices USING (customer_id)
    WHERE invoice_ts <= TIMESTAMP '2010-09-01'
    QUALIFY invoice_ts > anchor_ts - INTERVAL 150 DAY"""

LEDGER_PAGE = """
    SELECT row_number() OVER (ORDER BY invoice_ts DESC, invoice_no) AS row_pos, invoice_no, customer_id, invoice_ts,
           total
    FROM saved_invoices QUALIFY row_pos BETWEEN 51 AND 100"""
