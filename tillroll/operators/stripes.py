"""Co-occurrence counting with the *stripes* pattern: one row per item with its co-occurring basket items.

Most pairs occur only once, so map-side aggregation saves little. Stripes are exploded after the
shuffle instead, in the task that holds all stripes for the item and can compute its final pair counts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import total
from tillroll.operators.layout import get_pairs_per_task, get_partition_count
from tillroll.sources.scratch import materialize

# An item is skewed if its pair count exceeds this multiple of the target pairs per task.
_SKEW_FACTOR = 4


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the pair count above which an item is treated as a skewed key."""
    return _SKEW_FACTOR * get_pairs_per_task(spark)


def _explode_stripes(stripes_df: DataFrame) -> DataFrame:
    return stripes_df.withColumn("b", F.explode("partners")).drop("partners")


@dataclass(frozen=True)
class Stripes:
    """Item pairs stored as stripes. ``rows`` has item ``a``, its ``partners``, salt ``lane`` and pair ``weight``.

    ``crowded`` lists the skewed values of ``a``. Their pairs are pre-aggregated across all tasks and salted by
    partner. All other items use a constant salt. ``size`` is the approximate pair count, including duplicates.
    """

    rows: DataFrame
    size: int
    crowded: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "Stripes":
        """Build stripes from columns ``a``, ``partners``, an optional ``weight`` and any passthrough columns.

        The input is scanned more than once.
        """
        pair_counts_df = materialize(
            df.groupBy("a")
            .agg(F.sum(F.size("partners")).alias("pairs"))
            .groupBy(
                F.when(
                    F.col("pairs") > get_skew_threshold(df.sparkSession), F.col("a")
                ).alias("a")
            )
            .agg(F.sum("pairs").alias("pairs"))
        )
        return cls.estimated(
            df,
            pair_counts_df.agg(total("pairs")).first()[0],
            pair_counts_df.select("a").dropna(),
        )

    @classmethod
    def estimated(
        cls, df: DataFrame, pair_count: int, skewed_keys_df: DataFrame
    ) -> "Stripes":
        """Build stripes like :meth:`of`, using supplied statistics. Inaccurate estimates do not affect the counts."""
        df = df if "weight" in df.columns else df.selectExpr("*", "1L AS weight")
        non_skewed_df = df.join(skewed_keys_df, "a", "left_anti").selectExpr(
            "*", "0 AS lane"
        )
        skewed_pairs_df = _explode_stripes(df.join(skewed_keys_df, "a", "left_semi"))
        counts_df = skewed_pairs_df.groupBy(
            *skewed_pairs_df.drop("weight").columns
        ).agg(total("weight").alias("weight"))
        salted_df = counts_df.selectExpr(
            "*", "array(b) AS partners", "hash(b) AS lane"
        ).drop("b")
        return cls(non_skewed_df.unionByName(salted_df), pair_count, skewed_keys_df)

    @property
    def tasks(self) -> int:
        """The number of partitions needed for the exploded pairs."""
        return get_partition_count(self.rows.sparkSession, self.size)

    def pairs(self, *keys: str) -> DataFrame:
        """Explode to one row per partner ``b``. If ``keys`` are given, grouping by any superset needs no extra shuffle."""
        return _explode_stripes(
            self.rows.repartition(self.tasks, *keys).sortWithinPartitions("a")
            if keys
            else self.rows
        )

    def counts(self, count_col: str, *aggregates: Column) -> DataFrame:
        """Return each distinct ``(a, b)`` pair with its count in ``count_col`` and any additional aggregates."""
        grouped_pairs = self.pairs("a", "lane").groupBy("a", "lane", "b")
        return grouped_pairs.agg(total("weight").alias(count_col), *aggregates).drop(
            "lane"
        )
