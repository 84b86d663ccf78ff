"""Report job that converts stored results into one small table per chart, usable by any plotting tool."""

import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.concurrency import run_concurrently
from tillroll.operators import charts, distributions
from tillroll.operators.distributions import (
    AOV_RANGE,
    CADENCE_RANGE,
    CLV_RANGE,
    ChartRange,
)
from tillroll.plans.analysis import RESULTS
from tillroll.sources.results import read_result, write_result

log = logging.getLogger(__name__)


class Chart(NamedTuple):
    """A chart's required results (``needs``), the ``build`` function applied to the first, and the columns to plot."""

    needs: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame]
    place: str
    label: str | None
    amount: str


def _histogram(result_name: str, chart_range: ChartRange) -> Chart:
    def build_histogram(df: DataFrame) -> DataFrame:
        return distributions.distribution(df, *chart_range).histogram()

    return Chart((result_name,), build_histogram, "bin", None, "value_count")


CHARTS = {
    "top_segments": Chart(
        ("rfm_segmentation",), charts.top_segments, "place", "segment", "customers"
    ),
    "aov_histogram": _histogram("aov_clv_summary", AOV_RANGE),
    "clv_histogram": _histogram("aov_clv_summary", CLV_RANGE),
    "cadence_histogram": _histogram("purchase_cadence", CADENCE_RANGE),
    "top_product_pairs": Chart(
        ("product_affinity",),
        charts.top_product_pairs,
        "place",
        "pair_text",
        "purchase_count",
    ),
    "top_product_pairs_compact": Chart(
        ("product_affinity",),
        partial(charts.top_product_pairs, k=10),
        "place",
        "compact_text",
        "purchase_count",
    ),
    "top_return_rates": Chart(
        ("return_rates",),
        charts.top_return_rates,
        "place",
        "description",
        "return_rate",
    ),
    # The hourly and weekday charts are two views of the same analysis, so each requires both results.
    "peak_purchase_hours": Chart(
        ("peak_purchase_hours", "peak_purchase_days"),
        lambda df: df.dropna(),
        "hour",
        None,
        "total_orders",
    ),
    "weekday_profile": Chart(
        ("peak_purchase_days", "peak_purchase_hours"),
        charts.weekday_profile,
        "place",
        "day_name",
        "total_orders",
    ),
}


def build_chart_tables(
    spark: SparkSession, results_dir: str, charts_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the table of every chart whose input results exist, and return the written tables by name.

    Also writes the histogram overlays ``density_curves`` and ``cadence_mean``.
    If a result is missing, a warning is logged and only the charts that depend on it are skipped.
    """
    results = run_concurrently(
        spark,
        {
            name: partial(read_result, spark, results_dir, name, True)
            for name in RESULTS
        },
    )
    for missing_result in [name for name, df in results.items() if df is None]:
        skipped_charts = [
            name for name, chart in CHARTS.items() if missing_result in chart.needs
        ]
        log.warning(
            "The result %s is missing in %s; skipping %s",
            missing_result,
            results_dir,
            ", ".join(skipped_charts),
        )

    chart_tables = {
        name: chart.build(results[chart.needs[0]])
        for name, chart in CHARTS.items()
        if all(results[dependency] is not None for dependency in chart.needs)
    }
    cadence_df = results["purchase_cadence"]
    if (
        curves_df := distributions.density_curves(
            results["aov_clv_summary"], cadence_df
        )
    ) is not None:
        chart_tables["density_curves"] = curves_df
    if cadence_df is not None:
        chart_tables["cadence_mean"] = distributions.cadence_mean(cadence_df)
    return run_concurrently(
        spark,
        {
            name: partial(write_result, df, charts_dir, name, True)
            for name, df in chart_tables.items()
        },
    )


def chart_points(chart_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the chart tables into one long-format table of ``chart``, ``place``, ``label`` and ``amount``."""
    point_dfs = [
        chart_tables[name].select(
            F.lit(name).alias("chart"),
            F.col(chart.place).alias("place"),
            (F.col(chart.label) if chart.label else F.lit(None))
            .cast("string")
            .alias("label"),
            F.col(chart.amount).cast("double").alias("amount"),
        )
        for name, chart in CHARTS.items()
        if name in chart_tables
    ]
    return reduce(DataFrame.unionByName, point_dfs)
