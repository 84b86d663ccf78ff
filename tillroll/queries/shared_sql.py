"""Common table expressions (CTEs) and SQL fragments shared across queries."""

from tillroll.operators.prepare import DEFAULT_RULES


def invoice_time_sql(column: str) -> str:
    """Build SQL that parses a string column as a timestamp, yielding null for invalid values."""
    return rf"""CASE WHEN regexp_full_match({column}, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d') AND NOT contains({column}, '/0000')
        THEN try_strptime({column}, '%m/%d/%Y %H:%M') END"""


IS_SALE = "customer_id IS NOT NULL AND quantity > 0 AND unit_price > 0"
HAS_FEE_CODE = f"stock_code IN {DEFAULT_RULES.codes}"
HAS_FEE_PREFIX = (
    f"regexp_matches(lower(stock_code), '^({'|'.join(DEFAULT_RULES.prefixes)})')"
)
HAS_NOTE_KEYWORD = (
    f"regexp_matches(lower(description), '{'|'.join(DEFAULT_RULES.keywords)}')"
)
IS_PRODUCT = (
    f"coalesce(NOT ({HAS_FEE_CODE} OR {HAS_FEE_PREFIX} OR {HAS_NOTE_KEYWORD}), false)"
)

LINE_COLUMNS = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"
VOLUMES = """coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS total_sold,
        coalesce(-sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS total_returned"""
CURRENT_FEED = "(FROM invoice_feed QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at DESC) = 1)"


def rfm_scores_sql(partition_clause: str = "") -> str:
    """Build SQL for the recency, frequency and monetary (RFM) quintile scores."""
    return f"""ntile(5) OVER ({partition_clause} ORDER BY recency NULLS FIRST, customer_id)::INT AS r_score,
        ntile(5) OVER ({partition_clause} ORDER BY frequency DESC, customer_id)::INT AS f_score,
        ntile(5) OVER ({partition_clause} ORDER BY monetary DESC, customer_id)::INT AS m_score"""


def base_ctes_sql(source: str) -> str:
    """Build a ``WITH`` clause defining the base datasets and main results over an invoice line table or subquery."""
    return f"""
WITH typed AS (
    SELECT {LINE_COLUMNS}, {invoice_time_sql("invoice_date")} AS invoice_ts,
        quantity * unit_price::DECIMAL(28, 3) AS line_total
    FROM {source}
), sales AS (FROM typed WHERE {IS_SALE}
), dated_sales AS (FROM sales WHERE invoice_ts IS NOT NULL
), products AS (FROM typed WHERE {IS_PRODUCT}
), customers AS (
    SELECT customer_id, max(invoice_ts) AS last_purchase,
        ((SELECT max(invoice_ts) FROM sales)::DATE - max(invoice_ts)::DATE)::INT AS recency,
        count(DISTINCT invoice_no) AS frequency, sum(line_total) AS monetary
    FROM sales GROUP BY customer_id
), segments AS (
    SELECT *, concat(r_score, f_score, m_score) AS rfm_segment, r_score + f_score + m_score AS rfm_score_sum
    FROM (SELECT *, {rfm_scores_sql()} FROM customers)
), customer_values AS (
    SELECT customer_id, country, sum(line_total)::DOUBLE AS clv, count(DISTINCT invoice_no) AS total_orders,
        clv / nullif(total_orders, 0) AS aov
    FROM sales GROUP BY customer_id, country
), gaps AS (
    SELECT *, lag(invoice_ts) OVER (PARTITION BY customer_id ORDER BY invoice_ts) AS previous_ts,
        (invoice_ts::DATE - previous_ts::DATE)::INT AS gap_days
    FROM (SELECT DISTINCT customer_id, invoice_ts FROM dated_sales) QUALIFY previous_ts IS NOT NULL
), cadences AS (SELECT customer_id, sum(gap_days)::DOUBLE / count(*) AS avg_cadence_days FROM gaps GROUP BY customer_id
), volumes AS (SELECT stock_code, description, {VOLUMES} FROM products GROUP BY ALL
), rates AS (SELECT *, total_returned / (total_sold + 1) AS return_rate FROM volumes WHERE total_sold > 100
), hours AS (SELECT hour(invoice_ts)::INT AS hour, count(DISTINCT invoice_no) AS total_orders FROM sales GROUP BY ALL
), weekdays AS (
    SELECT (dayofweek(invoice_ts) + 1)::INT AS day_of_week, count(DISTINCT invoice_no) AS total_orders
    FROM sales GROUP BY ALL
), items AS (SELECT DISTINCT invoice_no, stock_code, description FROM sales
), item_pairs AS (
    SELECT a.stock_code AS item_a_code, a.description AS item_a_desc,
        b.stock_code AS item_b_code, b.description AS item_b_desc, count(*) AS purchase_count
    FROM items a JOIN items b USING (invoice_no) WHERE a.stock_code < b.stock_code GROUP BY ALL
), affinity AS (
    SELECT * EXCLUDE (purchase_count),
        if(item_a_desc <> '', left(item_a_desc, 40) || ' (' || item_a_code || ')', item_a_code) || ' + ' ||
        if(item_b_desc <> '', left(item_b_desc, 40) || ' (' || item_b_code || ')', item_b_code) AS pair_label,
        purchase_count
    FROM item_pairs
), baskets AS (SELECT DISTINCT invoice_no, stock_code FROM sales WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL
), code_counts AS (SELECT stock_code, count(*) AS baskets FROM baskets GROUP BY stock_code
), code_pairs AS (
    SELECT a.stock_code, b.stock_code AS other_code, count(*) AS purchase_count
    FROM baskets a JOIN baskets b USING (invoice_no) WHERE a.stock_code <> b.stock_code GROUP BY ALL
)"""


BASE_CTES = base_ctes_sql("invoice_lines")
RECURSIVE_BASE_CTES = BASE_CTES.replace("WITH", "WITH RECURSIVE", 1)

# Parses invoice_csv records into raw string fields and typed invoice columns.
CSV_RECORDS = r"""(
    SELECT *, fields[1] AS invoice_no, fields[2] AS stock_code, fields[3] AS description,
        CASE WHEN regexp_full_match(fields[4], '[+-]?\d+') THEN try_cast(fields[4] AS INT) END AS quantity,
        fields[5] AS invoice_date,
        CASE WHEN regexp_full_match(fields[6], '[+-]?\d+(\.\d+)?')
            THEN try_cast(try_cast(fields[6] AS DECIMAL(38, 3)) AS DECIMAL(18, 3)) END AS unit_price,
        try_cast(regexp_extract(fields[7], '^([+-]?\d+)(\.0)?$', 1) AS BIGINT) AS customer_id,
        fields[8] AS country
    FROM (
        SELECT *, [
            nullif(if(regexp_full_match(field, '".*"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
        FROM invoice_csv
        WHERE trim(raw_text, ' ') <> ''
            AND raw_text <> 'InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country'
    )
)"""
