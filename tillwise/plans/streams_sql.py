"""DuckDB SQL equivalents of the streaming jobs' final outputs."""

from tillwise.plans.customers_sql import (
    LISTING_COLUMNS,
    build_active_window_sql,
    build_scores_sql,
)
from tillwise.plans.ledger_sql import (
    ORDER_GAP_EXPR,
    build_enriched_ledger_sql,
    build_load_ctes,
    build_days_between_sql,
)
from tillwise.plans.lines_sql import PARSED_RECORDS

STREAMED_LEDGER = build_load_ctes() + build_enriched_ledger_sql(
    "FROM loaded", "file_no"
)

STREAMED_PRICES = f"""{build_load_ctes(from_saved=False)}
    SELECT stock_code, first_file_no, initial_price, arg_min(price_bucket, file_no) AS entry_bucket,
           arg_max(price_bucket, file_no) AS price_bucket
    FROM price_lists GROUP BY stock_code, first_file_no, initial_price"""

_LEDGER_AS_OF_EACH_FILE = """
    SELECT files.file_no AS as_of, loaded.*
    FROM files JOIN loaded ON loaded.file_no IS NULL OR loaded.file_no <= files.file_no"""
_PREVIOUS_TS_ON_ARRIVAL = "lag(invoice_ts) OVER (PARTITION BY as_of, customer_id ORDER BY invoice_ts, invoice_no)"

LATE_INVOICES = f"""{build_load_ctes(from_saved=False)}
    SELECT invoice_no, file_no, customer_id, invoice_ts, is_late, gap_on_arrival, {ORDER_GAP_EXPR} AS order_gap
    FROM (
        SELECT *,
            coalesce(invoice_ts < max(invoice_ts) FILTER (file_no < as_of) OVER (PARTITION BY as_of), false) AS is_late,
            coalesce({build_days_between_sql(_PREVIOUS_TS_ON_ARRIVAL, "invoice_ts")}, 0) AS gap_on_arrival
        FROM ({_LEDGER_AS_OF_EACH_FILE}))
    WHERE as_of = file_no"""

INGEST_AUDIT = f"""{build_load_ctes()}
    SELECT file_no, lines_read,
           (SELECT count(*) FROM offered WHERE file_no = files.file_no) AS lines_clean,
           (SELECT count(*) FROM offered WHERE file_no = files.file_no AND NOT is_accepted) AS lines_rejected,
           (SELECT count(DISTINCT invoice_no) FROM offered
            WHERE file_no = files.file_no AND NOT is_accepted) AS invoices_rejected,
           (SELECT count(*) FROM loaded WHERE file_no = files.file_no) AS invoices_added,
           (SELECT count(*) FROM products WHERE first_file_no = files.file_no) AS products_added,
           (SELECT max(invoice_ts) FROM loaded WHERE file_no IS NULL OR file_no <= files.file_no) AS clock
    FROM files"""

SCORES_AFTER_EACH_FILE = f"""{build_load_ctes()}
    SELECT population AS file_no, {LISTING_COLUMNS}
    FROM ({build_scores_sql(build_active_window_sql(_LEDGER_AS_OF_EACH_FILE, "as_of"), population="as_of")})"""

ORDER_FILE_REPORT = f"""
    SELECT file_name, header_ok, count(*) FILTER (status = 'good') AS good_records,
           count(*) FILTER (status != 'good') AS bad_records, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts
    FROM (
        SELECT file_name, arg_min(raw_text, line_no)
               = ',InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country' AS header_ok
        FROM order_csv_rows WHERE file_name LIKE '%.csv' OR file_name LIKE '%.txt' GROUP BY file_name)
    LEFT JOIN ({PARSED_RECORDS}) USING (file_name)
    GROUP BY file_name, header_ok"""
