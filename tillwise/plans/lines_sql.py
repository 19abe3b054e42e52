"""DuckDB reference queries for the order line jobs, written for readability rather than scale."""

BUSINESS_COLUMNS_SQL = "invoice_no, stock_code, description, quantity, invoice_ts, unit_price, customer_id, country"
FEE_CODES_SQL = "'POST', 'DOT', 'C2', 'CRUK', 'M', 'BANK CHARGES', 'PADS', 'D'"
ADJUSTMENT_CODES_SQL = "'M', 'BANK CHARGES', 'PADS', 'D'"


def build_select_list(template: str, values) -> str:
    """Build a comma-separated select list by formatting ``template`` with each value."""
    return ", ".join(template.format(value) for value in values)


def build_mid_rank_bucket_sql(
    column: str, num_buckets: int, partition_clause: str = ""
) -> str:
    """Build the mid-rank bucket expression ceil(num_buckets * (L + E) / 2n) using integer arithmetic.

    Of the n non-null values, L are less than the current value and E are less than or equal to it.
    """
    window = f"OVER ({partition_clause} ORDER BY {column} NULLS LAST)"
    value_count = f"count({column}) OVER ({partition_clause})"
    rank_sum = f"rank() {window} - 1 + count({column}) {window}"
    bucket = f"({num_buckets} * ({rank_sum}) + 2 * {value_count} - 1) // nullif(2 * {value_count}, 0)"
    return f"CASE WHEN {column} IS NOT NULL THEN ({bucket})::INT END"


def build_clean_lines_sql(
    excluded_codes: str = FEE_CODES_SQL,
    source: str = "order_lines",
    copies: str = BUSINESS_COLUMNS_SQL,
) -> str:
    """Build the query for the clean lines of ``source``, deduplicated on the columns in ``copies``."""
    return f"""
        SELECT file_no, line_seq, {BUSINESS_COLUMNS_SQL}, starts_with(invoice_no, 'C')::INT AS cancelled
        FROM {source}
        WHERE country = 'United Kingdom' AND unit_price >= 0.01 AND stock_code NOT IN ({excluded_codes})
          AND invoice_no IS NOT NULL AND quantity IS NOT NULL AND invoice_ts IS NOT NULL AND customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {copies} ORDER BY file_no, line_seq) = 1"""


CLEAN_LINES = build_clean_lines_sql()

_INITIAL_PRICE_EXPR = "first_value(unit_price) OVER (PARTITION BY stock_code ORDER BY invoice_ts, file_no, line_seq)"
_INITIAL_PRICES = f"SELECT DISTINCT stock_code, {_INITIAL_PRICE_EXPR} AS initial_price FROM ({CLEAN_LINES})"

LINES_WITH_DELIVERY = f"""
    SELECT *, (unit_price - initial_price)::DOUBLE / initial_price::DOUBLE AS price_change
    FROM (
        SELECT *, {_INITIAL_PRICE_EXPR} AS initial_price, {build_mid_rank_bucket_sql("unit_price", 10)} AS decile,
               quantity * unit_price::DECIMAL(28, 4) AS paid
        FROM ({build_clean_lines_sql(ADJUSTMENT_CODES_SQL)}))"""

_FIELD_PATTERN = """("(?:[^"]|"")*"|[^",]*)"""
_RECORD_PATTERN = ",".join([_FIELD_PATTERN] * 9)
_FIELD_NAMES = ["line_seq", *BUSINESS_COLUMNS_SQL.split(", ")]
_UNQUOTE_TEMPLATE = """
    nullif(CASE WHEN starts_with(f.{0}, '"') THEN replace(f.{0}[2:-2], '""', '"') ELSE f.{0} END, '') AS {0}"""
PARSED_RECORDS = rf"""
    WITH records AS (
        SELECT *, first_value(raw_text) OVER in_file AS header
        FROM order_csv_rows
        WHERE file_name LIKE '%.csv' OR file_name LIKE '%.txt'
        WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
        QUALIFY row_number() OVER in_file > 1 AND raw_text != ''
    ), texts AS (
        SELECT file_name, line_no, header, raw_text, {build_select_list(_UNQUOTE_TEMPLATE, _FIELD_NAMES)}
        FROM (SELECT *, regexp_extract(raw_text, '^{_RECORD_PATTERN}$', {_FIELD_NAMES}) AS f FROM records)
    ), checked AS (
        SELECT *, CASE
            WHEN header != ',InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country'
                THEN 'bad_header'
            WHEN NOT regexp_full_match(raw_text, '{_RECORD_PATTERN}') THEN 'bad_shape'
            WHEN NOT regexp_full_match(line_seq, '\d{{1,18}}')
              OR NOT regexp_full_match(quantity, '-?\d+')
              OR quantity IS NOT NULL AND try_cast(quantity AS INT) IS NULL
              OR invoice_ts IS DISTINCT FROM strftime(try_strptime(invoice_ts, '%Y-%m-%d %H:%M:%S'),
              '%Y-%m-%d %H:%M:%S')
              OR starts_with(invoice_ts, '0000')
              OR NOT regexp_full_match(unit_price, '-?\d{{1,8}}(\.\d{{1,4}})?')
              OR NOT regexp_full_match(customer_id, '\d{{1,18}}(\.0)?') THEN 'bad_value'
            ELSE 'good' END AS status
        FROM texts
    )
    SELECT file_name, line_no, status, line_seq::BIGINT AS line_seq, invoice_no, stock_code, description,
           quantity::INT AS quantity, invoice_ts::TIMESTAMP AS invoice_ts, unit_price::DECIMAL(12, 4) AS unit_price,
           split_part(customer_id, '.', 1)::BIGINT AS customer_id, country
    FROM checked WHERE status = 'good'
    UNION ALL BY NAME
    SELECT file_name, line_no, status FROM checked WHERE status != 'good'"""

_CLEANING_STEPS = [
    "read",
    "country",
    "duplicates",
    "anonymous",
    "fees",
    "free",
    "incomplete",
]
_STEP_COUNTS = " UNION ALL ".join(
    f"""SELECT {step} AS step, '{rule}' AS rule, count(*) AS lines_left,
               min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts FROM step_{step}"""
    for step, rule in enumerate(_CLEANING_STEPS)
)
CLEANING_FUNNEL = f"""
    WITH step_0 AS (FROM order_lines),
         step_1 AS (FROM step_0 WHERE country = 'United Kingdom'),
         step_2 AS (SELECT DISTINCT {BUSINESS_COLUMNS_SQL} FROM step_1),
         step_3 AS (FROM step_2 WHERE customer_id IS NOT NULL),
         step_4 AS (FROM step_3 WHERE stock_code IS NULL OR stock_code NOT IN ({FEE_CODES_SQL})),
         step_5 AS (FROM step_4 WHERE unit_price >= 0.01),
         step_6 AS (FROM step_5 WHERE COLUMNS(['invoice_no', 'stock_code', 'quantity', 'invoice_ts']) IS NOT NULL)
    SELECT step, rule, lines_left, coalesce(lag(lines_left) OVER (ORDER BY step) - lines_left, 0) AS lines_dropped,
           first_ts, last_ts
    FROM ({_STEP_COUNTS})"""

SUSPECT_LINES = f"""
    SELECT file_no, line_seq, {BUSINESS_COLUMNS_SQL}, coalesce(unit_price = 0, false) AS zero_price,
           coalesce(quantity < 0 AND (invoice_no IS NULL OR invoice_no NOT LIKE 'C%'), false) AS stray_negative
    FROM order_lines
    WHERE country = 'United Kingdom' AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {BUSINESS_COLUMNS_SQL} ORDER BY file_no, line_seq) = 1
        AND (zero_price OR stray_negative)"""

COLUMN_PROFILE = f"WITH raw AS (FROM order_lines), clean AS ({CLEAN_LINES}) " + " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count FROM {stage}"""
    for stage in ("raw", "clean")
    for name in BUSINESS_COLUMNS_SQL.split(", ")
)

CHRONOLOGICAL_LINES = """
    SELECT file_no, line_seq, invoice_no, invoice_ts,
           row_number() OVER (ORDER BY invoice_ts NULLS LAST, file_no, line_seq) AS time_rank
    FROM order_lines"""

PRICE_LIST = f"SELECT *, {build_mid_rank_bucket_sql('initial_price', 5)} AS price_bucket FROM ({_INITIAL_PRICES})"

EXTENDED_PRICE_LIST = f"""
    SELECT stock_code, initial_price, {build_mid_rank_bucket_sql("initial_price", 5)} AS price_bucket, is_new
    FROM (
        SELECT stock_code, initial_price, false AS is_new FROM saved_prices
        UNION ALL
        SELECT stock_code, initial_price, true FROM ({_INITIAL_PRICES}) ANTI JOIN saved_prices USING (stock_code))"""

PRICED_LINES = f"""
    SELECT file_no, line_seq, invoice_no, stock_code, initial_price, price_bucket,
           quantity * unit_price::DECIMAL(28, 4) AS total, quantity * initial_price::DECIMAL(28, 4) AS total_initial,
           total - total_initial AS savings, initial_price::DOUBLE / unit_price::DOUBLE AS item_discount,
           cancelled * total AS cancelled_amount
    FROM ({CLEAN_LINES}) JOIN ({PRICE_LIST}) USING (stock_code)"""

DEAREST_PRODUCT_LINES = f"""
    SELECT file_no, line_seq, {BUSINESS_COLUMNS_SQL}, initial_price, avg(unit_price) OVER (PARTITION BY stock_code) AS mean_price
    FROM ({CLEAN_LINES}) JOIN ({PRICE_LIST}) USING (stock_code)
    QUALIFY initial_price = max(initial_price) OVER ()"""

LINE_PRICE_DECILES = f"""
    SELECT file_no, line_seq, price_change, decile,
           {build_select_list("if(decile = {0}, quantity, 0) AS quantity_{0}", range(1, 11))},
           {build_select_list("if(decile = {0}, unit_price, 0) AS price_{0}", range(1, 11))},
           {build_select_list("if(decile = {0}, price_change, 0) AS change_{0}", range(1, 11))}
    FROM ({LINES_WITH_DELIVERY})"""

BASKET_QUANTITIES = f"""
    SELECT invoice_no, stock_code, sum(quantity)::BIGINT AS quantity,
           count(*) OVER (PARTITION BY invoice_no) AS basket_size
    FROM ({LINES_WITH_DELIVERY}) GROUP BY invoice_no, stock_code HAVING sum(quantity) != 0"""

BASKET_PRICE_CHANGES = f"""
    SELECT invoice_no, stock_code, count(*) AS line_count,
           sum(unit_price - initial_price)::DOUBLE / initial_price::DOUBLE AS price_change
    FROM ({LINES_WITH_DELIVERY}) GROUP BY invoice_no, stock_code, initial_price"""

BESTSELLER_BASKETS = f"""
    WITH entries AS ({BASKET_QUANTITIES}), bestsellers AS (
        SELECT list(stock_code ORDER BY baskets DESC, stock_code)[:20]
        FROM (SELECT stock_code, count(*) AS baskets FROM entries GROUP BY stock_code)
    )
    SELECT invoice_no, codes AS stock_code, [coalesce(basket[code], 0) FOR code IN codes] AS quantity
    FROM (
        SELECT invoice_no, map_from_entries(list((stock_code, quantity))) AS basket, (FROM bestsellers) AS codes
        FROM entries GROUP BY invoice_no)"""


def _build_drill_down_sql(
    kind: str, column: str, as_of: str = "infinity", days: int | None = None
) -> str:
    return f"""
        SELECT '{kind}' AS kind, * EXCLUDE (country, cancelled), max(invoice_ts) OVER () AS anchor_ts
        FROM totalled
        WHERE {column} = (SELECT {column} FROM totalled GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
          AND invoice_ts <= TIMESTAMP '{as_of}'
        QUALIFY {f"invoice_ts > anchor_ts - INTERVAL {days} DAY" if days else "true"}"""


BUSIEST_SUBJECT_LINES = f"""
    WITH totalled AS (
        SELECT *, sum(quantity * unit_price::DECIMAL(28, 4)) OVER (PARTITION BY invoice_no) AS invoice_total
        FROM ({CLEAN_LINES}))
    {_build_drill_down_sql("customer", "customer_id", "2011-12-01", 150)}
    UNION ALL {_build_drill_down_sql("invoice", "invoice_no")}
    UNION ALL {_build_drill_down_sql("product", "stock_code", days=120)}"""
