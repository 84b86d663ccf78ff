"""Data quality checks for CSV exports, invoice lines and exclusion rules."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import quality
from tillroll.operators.exports import infer_export_types
from tillroll.operators.rule_tables import audit_rule_table
from tillroll.plans.conversion import load_with_quarantine
from tillroll.queries.inputs import load, load_history, load_lines, load_sales
from tillroll.queries.shared_sql import (
    BASE_CTES,
    CSV_RECORDS,
    IS_PRODUCT,
    LINE_COLUMNS,
    invoice_time_sql,
)
from tillroll.schema import EXPORT_COLUMNS
from tillroll.sources.filesystem import join_path
from tillroll.sources.scratch import scratch_path


def csv_schema_inference(spark: SparkSession, tables: str) -> DataFrame:
    """Infer the column types of each CSV export to detect schema drift between files."""
    return infer_export_types(load(spark, tables, "invoice_csv"))


CSV_SCHEMA_INFERENCE_SQL = rf"""
SELECT file_name, column_no::INT AS column_no, {list(EXPORT_COLUMNS)}[column_no] AS column_name,
    CASE WHEN count(field) = 0 THEN 'string'
        WHEN count(try_cast(whole AS INT)) = count(field) THEN 'int'
        WHEN count(try_cast(whole AS BIGINT)) = count(field) THEN 'bigint'
        WHEN bool_and(regexp_full_match(field, '[+-]?\d+(\.\d+)?')) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(field) AS filled
FROM (
    SELECT file_name, column_no, fields[column_no] AS field, regexp_extract(field, '^[+-]?\d+$') AS whole
    FROM {CSV_RECORDS}, range(1, 9) AS numbers(column_no)
)
GROUP BY file_name, column_no"""


def csv_quarantine(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load valid export lines and return the quarantined ones with their source location and rejection reason."""
    output = output or scratch_path(spark, "load")
    raw_df = load(spark, tables, "invoice_csv")
    return load_with_quarantine(
        raw_df, join_path(output, "invoice_lines"), join_path(output, "quarantine")
    )


CSV_QUARANTINE_SQL = f"""
SELECT file_name, line_no, raw_text,
    CASE WHEN NOT regexp_full_match(raw_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN 'bad_quotes'
        WHEN len(fields) <> 8 THEN 'field_count'
        WHEN fields[4] IS NOT NULL AND quantity IS NULL THEN 'bad_quantity'
        WHEN fields[6] IS NOT NULL AND unit_price IS NULL THEN 'bad_price'
        WHEN fields[7] IS NOT NULL AND customer_id IS NULL THEN 'bad_customer'
        WHEN invoice_date IS NOT NULL AND {invoice_time_sql("invoice_date")} IS NULL THEN 'bad_date' END AS reason
FROM {CSV_RECORDS} WHERE reason IS NOT NULL"""


def line_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Count the invoice lines that fail each of ten data quality checks."""
    return quality.line_quality_report(load_lines(spark, tables))


LINE_QUALITY_REPORT_SQL = f"""{BASE_CTES}, failures AS (
    SELECT count(*) FILTER (coalesce(invoice_no, '') = '') AS missing_invoice_no,
        count(*) FILTER (coalesce(stock_code, '') = '') AS missing_stock_code,
        count(*) FILTER (coalesce(description, '') = '') AS missing_description,
        count(*) FILTER (coalesce(country, '') = '') AS missing_country,
        count(*) - count(customer_id) AS missing_customer,
        count(*) - count(invoice_ts) AS bad_date,
        count(*) FILTER (coalesce(quantity, 0) = 0) AS no_quantity,
        count(*) FILTER (coalesce(unit_price, 0) <= 0) AS no_price,
        count(*) - count(DISTINCT ({LINE_COLUMNS})) AS repeated_line,
        count(*) FILTER (invoice_no IN (
            SELECT invoice_no FROM typed GROUP BY invoice_no HAVING count(DISTINCT customer_id) > 1
        )) AS shared_invoice
    FROM typed
)
SELECT *, failed_lines / nullif((SELECT count(*) FROM typed), 0) AS failed_share
FROM (UNPIVOT failures ON COLUMNS(*) INTO NAME check_name VALUE failed_lines)"""


def revenue_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile the full ledger against the sales included in the analyses, by month."""
    return quality.revenue_reconciliation(load_lines(spark, tables))


REVENUE_RECONCILIATION_SQL = f"""{BASE_CTES}
SELECT date_trunc('month', invoice_ts)::DATE AS month_start,
    CASE WHEN line_total IS NULL THEN 'incomplete'
        WHEN quantity < 0 THEN 'return'
        WHEN quantity = 0 OR unit_price <= 0 THEN 'unpaid'
        WHEN customer_id IS NULL THEN 'anonymous_sale'
        WHEN NOT {IS_PRODUCT} THEN 'non_product_sale'
        ELSE 'product_sale' END AS line_class,
    count(*) AS line_count, coalesce(sum(line_total), 0)::DOUBLE AS amount
FROM typed GROUP BY ALL"""


def exclusion_rule_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count the lines each custom exclusion rule removes, to find unused or overly broad rules."""
    return audit_rule_table(
        load_history(spark, tables), load(spark, tables, "exclusion_rules")
    )


RULE_MATCHES = """rule_text <> '' AND CASE rule_kind
    WHEN 'code' THEN stock_code = rule_text
    WHEN 'prefix' THEN starts_with(lower(stock_code), lower(rule_text))
    WHEN 'keyword' THEN contains(lower(description), lower(rule_text)) END"""

EXCLUSION_RULE_AUDIT_SQL = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS line, {IS_PRODUCT} AS kept FROM invoice_lines
), matches AS (
    SELECT rule_id, line, kept, count(*) OVER (PARTITION BY line) AS rules
    FROM numbered JOIN exclusion_rules ON {RULE_MATCHES}
)
SELECT rule_id, rule_kind, rule_text, count(line) AS matched_lines, count(*) FILTER (kept) AS newly_removed,
    count(*) FILTER (kept AND rules = 1) AS removed_only_here
FROM exclusion_rules LEFT JOIN matches USING (rule_id) GROUP BY ALL"""


def canonical_descriptions(spark: SparkSession, tables: str) -> DataFrame:
    """Select a canonical description for each stock code and count the sales that differ from it."""
    return quality.canonical_descriptions(load_sales(spark, tables))


CANONICAL_DESCRIPTIONS_SQL = f"""{BASE_CTES}, chosen AS (
    SELECT stock_code, description AS name FROM sales WHERE description <> '' GROUP BY stock_code, description
    QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY count(*) DESC, description) = 1
)
SELECT stock_code, name AS description, count(DISTINCT nullif(sales.description, '')) AS variants,
    count(*) AS sale_count, count(*) - count(*) FILTER (sales.description = name) AS other_count
FROM sales LEFT JOIN chosen USING (stock_code) WHERE stock_code IS NOT NULL GROUP BY stock_code, name"""
