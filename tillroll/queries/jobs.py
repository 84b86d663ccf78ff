"""End-to-end batch jobs. Each writes under ``output``, or to a scratch directory if it is not given."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import refresh, report
from tillroll.plans.analysis import run_analyses
from tillroll.queries import charts
from tillroll.queries.activity import PEAK_PURCHASE_HOURS_SQL
from tillroll.queries.inputs import load_feed, load_history, table_path
from tillroll.queries.shared_sql import BASE_CTES, CURRENT_FEED, base_ctes_sql
from tillroll.sources.filesystem import join_path
from tillroll.sources.scratch import scratch_path


def run_all_analyses(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Write all seven main result tables and return their row counts."""
    output = output or scratch_path(spark, "results")
    return run_analyses(spark, table_path(tables, "invoice_lines"), output, single_file)


RESULT_ROW_COUNTS = """
SELECT 'rfm_segmentation' AS result_name, count(*) AS row_count FROM customers
UNION ALL SELECT 'aov_clv_summary', count(*) FROM customer_values
UNION ALL SELECT 'product_affinity', count(*) FROM item_pairs
UNION ALL SELECT 'return_rates', count(*) FROM rates
UNION ALL SELECT 'peak_purchase_hours', count(*) FROM hours
UNION ALL SELECT 'peak_purchase_days', count(*) FROM weekdays
UNION ALL SELECT 'purchase_cadence', count(*) FROM cadences"""

RUN_ALL_ANALYSES_SQL = BASE_CTES + RESULT_ROW_COUNTS


def build_chart_tables(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the seven result tables, build the nine chart tables from them, and return all chart data points."""
    output = output or scratch_path(spark, "report")
    run_all_analyses(spark, tables, join_path(output, "results"))
    return report.chart_points(
        report.build_chart_tables(
            spark, join_path(output, "results"), join_path(output, "charts")
        )
    )


BUILD_CHART_TABLES_SQL = f"""
WITH top_pairs AS ({charts.TOP_PRODUCT_PAIRS_SQL})
SELECT 'top_segments' AS chart, place, segment AS label, customers::DOUBLE AS amount
    FROM ({charts.TOP_SEGMENTS_SQL}) WHERE grouped_by = 'rfm_segment'
UNION ALL SELECT 'aov_histogram', bin, NULL, value_count FROM ({charts.AOV_HISTOGRAM_SQL})
UNION ALL SELECT 'clv_histogram', bin, NULL, value_count FROM ({charts.CLV_HISTOGRAM_SQL})
UNION ALL SELECT 'cadence_histogram', bin, NULL, value_count FROM ({charts.CADENCE_HISTOGRAM_SQL})
UNION ALL SELECT 'top_product_pairs', place, pair_text, purchase_count FROM top_pairs
UNION ALL SELECT 'top_product_pairs_compact', place, compact_text, purchase_count FROM top_pairs WHERE place <= 10
UNION ALL SELECT 'top_return_rates', place, description, return_rate FROM ({charts.TOP_RETURN_RATES_SQL})
UNION ALL SELECT 'peak_purchase_hours', hour, NULL, total_orders FROM ({PEAK_PURCHASE_HOURS_SQL}) WHERE hour >= 0
UNION ALL SELECT 'weekday_profile', place, day_name, total_orders FROM ({charts.WEEKDAY_PROFILE_SQL})"""


def feed_upsert(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Incrementally upsert the feed into a table that holds the latest version of each line."""
    return refresh.refresh(
        refresh.FEED_LINES,
        load_feed(spark, tables),
        output or scratch_path(spark, "store"),
    )


FEED_UPSERT_SQL = f"FROM {CURRENT_FEED}"

_HISTORY_AND_FEED = base_ctes_sql(
    f"(FROM invoice_lines UNION ALL BY NAME FROM {CURRENT_FEED})"
)


def customer_value_refresh(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Backfill the customer value table from history, then refresh it incrementally from the feed."""
    path = output or scratch_path(spark, "store")
    return refresh.refresh(
        refresh.CUSTOMER_VALUE,
        load_feed(spark, tables),
        path,
        load_history(spark, tables),
    )


CUSTOMER_VALUE_REFRESH_SQL = f"{_HISTORY_AND_FEED} FROM customer_values"


def product_affinity_refresh(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Backfill product pair counts from history, then refresh them incrementally from the feed."""
    path = output or scratch_path(spark, "store")
    return refresh.refresh(
        refresh.PRODUCT_PAIRS,
        load_feed(spark, tables),
        path,
        load_history(spark, tables),
    )


PRODUCT_AFFINITY_REFRESH_SQL = f"{_HISTORY_AND_FEED} FROM item_pairs"
