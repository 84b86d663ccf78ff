"""Histogram, density curve and mean of a metric over a range that excludes outliers."""

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import zero_if_null


class ChartRange(NamedTuple):
    """A column, the inclusive bounds of the values to show, and the number of bins."""

    column: str
    lo: float
    hi: float
    bins: int


AOV_RANGE = ChartRange("aov", 0, 1000, 50)
CLV_RANGE = ChartRange("clv", 0, 5000, 50)
CADENCE_RANGE = ChartRange("avg_cadence_days", 1, 90, 45)


@dataclass(frozen=True)
class Distribution:
    """Metric values in a ``value`` column. The histogram and density curve span the observed min to max."""

    values: DataFrame
    bins: int

    def histogram(self) -> DataFrame:
        """Count values in equal-width bins, including empty bins.

        The last bin includes its upper edge. Empty input returns no rows.
        """
        margin = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
        lo = F.min("value") - margin
        hi = F.max("value") + margin
        axis = self.values.agg(
            F.struct(lo.alias("lo"), ((hi - lo) / self.bins).alias("width"))
        )
        start = F.col("axis.lo")
        width = F.col("axis.width")
        bin_no = F.least(
            F.floor((F.col("value") - start) / width), F.lit(self.bins - 1)
        ).cast("int")
        counts = (
            self.values.withColumn("axis", axis.scalar())
            .groupBy(bin_no.alias("bin"))
            .agg(
                F.count("*").alias("values"),
                F.min(start).alias("lo"),
                F.min(width).alias("width"),
            )
            .groupBy("lo", "width")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("bin", "values"))).alias(
                    "filled_bins"
                )
            )
        )
        return counts.withColumn(
            "bin", F.explode(F.sequence(F.lit(0), F.lit(self.bins - 1)))
        ).select(
            "bin",
            (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_lo"),
            (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("bin_hi"),
            zero_if_null(F.try_element_at("filled_bins", "bin")).alias("value_count"),
        )

    def density(self, num_points: int = 200) -> DataFrame:
        """Compute a Gaussian kernel density estimate, using Scott's rule for the bandwidth.

        The result is empty if there are fewer than two distinct values. ``scaled_density`` is scaled
        to the histogram's counts. Equal values share one weighted kernel, and kernels are partially
        aggregated in each task before the shuffle.
        """
        stats = self.values.agg(
            F.struct(
                F.min("value").alias("lo"),
                (F.max("value") - F.min("value")).alias("span"),
                F.count("*").alias("n"),
                (F.stddev_samp("value") * F.pow(F.count("*"), -1 / 5)).alias(
                    "bandwidth"
                ),
            )
        )
        kernels = (
            self.values.groupBy("value")
            .agg(F.count("*").alias("weight"))
            .withColumn("shape", stats.scalar())
            .select("value", "weight", "shape.*")
            .filter(F.col("span") > 0)
            .withColumn(
                "point_no", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
            )
            .withColumn(
                "x", F.col("lo") + F.col("point_no") * F.col("span") / (num_points - 1)
            )
        )
        distance = (F.col("x") - F.col("value")) / F.col("bandwidth")
        contribution = (
            F.col("weight")
            * F.exp(-distance * distance / 2)
            / (F.col("bandwidth") * math.sqrt(2 * math.pi))
        )
        return kernels.groupBy("point_no").agg(
            F.min("x").alias("x"),
            (F.sum(contribution) / F.min("n")).alias("density"),
            (F.sum(contribution) * F.min("span") / self.bins).alias("scaled_density"),
        )

    def mean(self) -> DataFrame:
        """Return one row with ``value_count`` and the unweighted ``mean``, which is null for empty input."""
        return self.values.agg(
            F.count("*").alias("value_count"), F.avg("value").alias("mean")
        )


def distribution(
    df: DataFrame, column: str, lo: float, hi: float, bins: int
) -> Distribution:
    """Build the distribution of ``column`` values between ``lo`` and ``hi`` inclusive."""
    values = df.select(F.col(column).cast("double").alias("value"))
    return Distribution(values.filter(F.col("value").between(lo, hi)), bins)


def cadence_mean(cadence: DataFrame) -> DataFrame:
    """Compute the mean purchase cadence within ``CADENCE_RANGE`` for the cadence chart's reference line."""
    return (
        distribution(cadence, *CADENCE_RANGE)
        .mean()
        .toDF("customers", "mean_cadence_days")
    )


def density_curves(
    summary: DataFrame | None, cadence: DataFrame | None
) -> DataFrame | None:
    """Compute density curves for ``aov``, ``clv`` and ``cadence``, skipping metrics whose input is ``None``."""
    curves = None
    for metric, df, chart_range in (
        ("aov", summary, AOV_RANGE),
        ("clv", summary, CLV_RANGE),
        ("cadence", cadence, CADENCE_RANGE),
    ):
        if df is not None:
            curve = (
                distribution(df, *chart_range)
                .density()
                .select(F.lit(metric).alias("metric"), "*")
            )
            curves = curve if curves is None else curves.unionByName(curve)
    return curves
