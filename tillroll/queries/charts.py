"""Queries that compute chart data directly from invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import charts, distributions
from tillroll.operators.activity import peak_purchase_days
from tillroll.operators.affinity import top_affinity_candidates
from tillroll.operators.cadence import purchase_cadence
from tillroll.operators.distributions import (
    AOV_RANGE,
    CADENCE_RANGE,
    CLV_RANGE,
    distribution,
)
from tillroll.operators.returns import return_rates
from tillroll.operators.rfm import rfm_segmentation
from tillroll.operators.value import aov_clv_summary
from tillroll.queries.inputs import load_history, load_sales
from tillroll.queries.shared_sql import BASE_CTES
from tillroll.sources.scratch import materialize


def top_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 15 largest RFM segments for each grouping: three-digit segment and score sum."""
    segments_df = rfm_segmentation(load_sales(spark, tables))
    return charts.top_segments(segments_df).unionByName(
        charts.top_segments(segments_df, by="rfm_score_sum")
    )


TOP_SEGMENTS_SQL = f"""{BASE_CTES}, sizes AS (
    SELECT 'rfm_segment' AS grouped_by, rfm_segment AS segment, count(*) AS customers FROM segments GROUP BY ALL
    UNION ALL
    SELECT 'rfm_score_sum', rfm_score_sum::VARCHAR, count(*) FROM segments GROUP BY ALL
)
SELECT grouped_by, row_number() OVER (PARTITION BY grouped_by ORDER BY customers DESC, segment::INT)::INT AS place,
    segment, customers
FROM sizes QUALIFY place <= 15"""


def top_product_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 15 most frequent product pairs with two-line labels, plus compact labels for the top 10."""
    return charts.top_product_pairs(top_affinity_candidates(load_sales(spark, tables)))


def _two_line_label_sql(width: int) -> str:
    def truncate_sql(column: str) -> str:
        return f"if(length({column}) > {width}, left({column}, {width - 3}) || '...', {column})"

    return f"{truncate_sql('one')} || if(other = '', '', chr(10) || '+ ' || {truncate_sql('other')})"


TOP_PRODUCT_PAIRS_SQL = rf"""{BASE_CTES}, ranked AS (
    SELECT *, row_number() OVER (
        ORDER BY purchase_count DESC, item_a_code, item_a_desc NULLS FIRST, item_b_code, item_b_desc NULLS FIRST
    )::INT AS place
    FROM affinity QUALIFY place <= 15
), marked AS (
    SELECT *, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$' AS padding, [
        mark FOR mark IN [chr(10) || '+' || chr(10), chr(10) || '+ ', '  +  ', ' + ', '+'] IF contains(pair_label, mark)
    ][1] AS separator
    FROM ranked
), sides AS (
    SELECT *, instr(pair_label, separator) AS cut, regexp_replace(left(pair_label, cut - 1), padding, '', 'g') AS one,
        regexp_replace(substr(pair_label, cut + length(separator)), padding, '', 'g') AS other
    FROM marked
)
SELECT place, item_a_code, item_a_desc, item_b_code, item_b_desc, purchase_count, {_two_line_label_sql(40)} AS pair_text,
    CASE WHEN place <= 10 THEN {_two_line_label_sql(36)} END AS compact_text
FROM sides"""


def top_return_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 15 products with the highest return rates, with chart labels."""
    return charts.top_return_rates(return_rates(load_history(spark, tables)))


TOP_RETURN_RATES_SQL = f"""{BASE_CTES}, highest AS (
    SELECT row_number() OVER (ORDER BY return_rate DESC, stock_code, description)::INT AS place, *
    FROM rates QUALIFY place <= 15
)
SELECT *, round_even(return_rate * 100, 0)::BIGINT || '%' AS rate_label,
    avg(return_rate) OVER (PARTITION BY description) AS description_rate
FROM highest"""


def weekday_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return order counts and day names for all seven days of the week, starting with Monday."""
    return charts.weekday_profile(peak_purchase_days(load_sales(spark, tables)))


WEEKDAY_PROFILE_SQL = f"""{BASE_CTES}
SELECT number::INT AS place, ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][number] AS day_name,
    count(DISTINCT invoice_no) AS total_orders
FROM range(1, 8) AS week(number) LEFT JOIN sales ON isodow(invoice_ts) = number GROUP BY number"""

_SHOWN_VALUES = f"""{BASE_CTES}, shown AS (
    SELECT 'aov' AS metric, 50 AS bins, aov AS value FROM customer_values WHERE aov BETWEEN 0 AND 1000
    UNION ALL SELECT 'clv', 50, clv FROM customer_values WHERE clv BETWEEN 0 AND 5000
    UNION ALL SELECT 'cadence', 45, avg_cadence_days FROM cadences WHERE avg_cadence_days BETWEEN 1 AND 90
)"""


def _histogram_sql(metric: str) -> str:
    return f"""{_SHOWN_VALUES}, axis AS (
    SELECT metric, bins, if(min(value) = max(value), 0.5, 0)::DOUBLE AS margin, min(value) - margin AS lo,
        (max(value) + margin - lo) / bins AS width
    FROM shown WHERE metric = '{metric}' GROUP BY metric, bins
)
SELECT bin::INT AS bin, lo + bin * width AS bin_lo, lo + (bin + 1) * width AS bin_hi,
    count(*) FILTER (least(floor((value - lo) / width), bins - 1) = bin) AS value_count
FROM (SELECT *, unnest(range(bins)) AS bin FROM axis) JOIN shown USING (metric, bins) GROUP BY ALL"""


def aov_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 50-bin histogram of average order values up to 1000."""
    return distribution(
        aov_clv_summary(load_sales(spark, tables)), *AOV_RANGE
    ).histogram()


AOV_HISTOGRAM_SQL = _histogram_sql("aov")


def clv_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 50-bin histogram of lifetime values up to 5000."""
    return distribution(
        aov_clv_summary(load_sales(spark, tables)), *CLV_RANGE
    ).histogram()


CLV_HISTOGRAM_SQL = _histogram_sql("clv")


def cadence_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 45-bin histogram of purchase cadences from 1 to 90 days."""
    return distribution(
        purchase_cadence(load_sales(spark, tables)), *CADENCE_RANGE
    ).histogram()


CADENCE_HISTOGRAM_SQL = _histogram_sql("cadence")


def cadence_mean(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the mean of the purchase cadences within the histogram's range."""
    return distributions.cadence_mean(purchase_cadence(load_sales(spark, tables)))


CADENCE_MEAN_SQL = f"""{_SHOWN_VALUES}
SELECT count(*) AS customers, avg(value) AS mean_cadence_days FROM shown WHERE metric = 'cadence'"""


def density_curves(spark: SparkSession, tables: str) -> DataFrame:
    """Compute kernel density estimates to overlay on the order value, lifetime value and cadence histograms."""
    sales_df = load_sales(spark, tables)
    return distributions.density_curves(
        materialize(aov_clv_summary(sales_df)), purchase_cadence(sales_df)
    )


DENSITY_CURVES_SQL = f"""{_SHOWN_VALUES}, shapes AS (
    SELECT metric, count(*) AS n, min(value) AS lo, max(value) AS hi, stddev_samp(value) * pow(n, -0.2) AS h
    FROM shown GROUP BY metric HAVING hi > lo
), grid AS (SELECT *, lo + point_no * (hi - lo) / 199 AS x FROM shapes, range(200) AS points(point_no))
SELECT metric, point_no::INT AS point_no, x, avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density,
    density * n * (hi - lo) / bins AS scaled_density
FROM grid JOIN shown USING (metric) GROUP BY metric, point_no, x, n, lo, hi, bins"""
