"""DuckDB SQL equivalents of the service jobs' deterministic outputs."""

from tillwise.plans.ledger_sql import (
    INVOICE_LEDGER,
    REQUESTED_CUSTOMERS,
    build_load_ctes,
    build_days_between_sql,
)

NUMBERED_CUSTOMERS = f"""
    SELECT customer_id, row_number() OVER (ORDER BY customer_id) - 1 AS list_pos
    FROM ({INVOICE_LEDGER}) GROUP BY customer_id"""

_ROUTED_FILES = """
    SELECT file_no, CASE
        WHEN file_name NOT LIKE '%.csv' AND file_name NOT LIKE '%.txt' THEN 'ignored'
        WHEN folder = 'invoice' THEN 'ingest'
        WHEN folder != 'customer' THEN 'ignored'
        WHEN file_name = 'stat.txt' THEN 'score'
        WHEN file_name = 'train.txt' THEN 'train'
        WHEN file_name = 'kill.txt' THEN 'stop'
        WHEN file_name LIKE 'xgb-%' THEN 'predict'
        ELSE 'ignored' END AS asked
    FROM inbox_files"""
_INGESTED_LINES = f"(FROM order_lines WHERE file_no IN (SELECT file_no FROM ({_ROUTED_FILES}) WHERE asked = 'ingest'))"

INBOX_OUTCOMES = f"""{build_load_ctes(_INGESTED_LINES)},
    routed AS ({_ROUTED_FILES}),
    states AS (
        SELECT routed.file_no, asked, loaded.file_no AS added_by, customer_id, invoice_ts
        FROM routed JOIN loaded ON loaded.file_no IS NULL OR loaded.file_no <= routed.file_no
    ), recent AS (
        SELECT * FROM states WHERE asked != 'predict' OR (file_no, customer_id) IN ({REQUESTED_CUSTOMERS})
        QUALIFY invoice_ts > max(invoice_ts) OVER (PARTITION BY file_no) - INTERVAL 150 DAY
    ), dates AS (
        SELECT DISTINCT file_no, invoice_ts::DATE AS day FROM recent WHERE asked = 'train'
        QUALIFY day >= max(day) OVER (PARTITION BY file_no) - 7
    ), results AS (
        SELECT file_no, count(*) AS size FROM states WHERE added_by = file_no GROUP BY 1
        UNION ALL SELECT file_no, count(DISTINCT customer_id) FROM recent WHERE asked IN ('score', 'predict') GROUP BY 1
        UNION ALL SELECT file_no, count(DISTINCT (day, customer_id)) FROM recent JOIN dates USING (file_no)
                  WHERE invoice_ts <= day::TIMESTAMP GROUP BY 1
    )
    SELECT file_no, if(untrained, 'not_trained', asked) AS action, if(untrained, 0, coalesce(size, 0)) AS result_rows,
           coalesce(invoices, 0) AS ledger_invoices, clock
    FROM (
        SELECT *, asked = 'predict' AND count(size) FILTER (asked = 'train') OVER (ORDER BY file_no) = 0 AS untrained
        FROM routed LEFT JOIN results USING (file_no))
    LEFT JOIN (SELECT file_no, count(*) AS invoices, max(invoice_ts) AS clock FROM states GROUP BY 1) USING (file_no)"""

REQUEST_PROFILES = f"""
    SELECT file_no, customer_id, count(invoice_no) > 0 AS found,
           {build_days_between_sql("max(invoice_ts)", "max(anchor)")} AS recency,
           nullif(count(invoice_no), 0) AS frequency, sum(total) AS spent_sum
    FROM ({REQUESTED_CUSTOMERS}) LEFT JOIN (
        SELECT *, max(invoice_ts) OVER (PARTITION BY file_no) AS anchor
        FROM ({REQUESTED_CUSTOMERS}) JOIN saved_invoices USING (customer_id)
        QUALIFY invoice_ts > anchor - INTERVAL 150 DAY
    ) USING (file_no, customer_id)
    GROUP BY file_no, customer_id"""
