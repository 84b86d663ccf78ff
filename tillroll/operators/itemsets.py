"""Frequent itemset mining: product sets of any size that are often bought together."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import safe_divide
from tillroll.operators.baskets import Baskets, min_support_count
from tillroll.operators.catalogue import Catalogue
from tillroll.sources.scratch import materialize


def _extended_itemset() -> Column:
    return F.array_append("prefix", F.col("item"))


def _build_initial_occurrences(baskets: Baskets) -> DataFrame:
    """Reassemble and deduplicate baskets of frequent items, counting identical ones in ``weight``.

    The number of frequent items is at most (mean lines per basket / minimum support), which bounds
    the array size regardless of catalogue or basket size.
    """
    full_baskets = baskets.tiles
    if baskets.has_large:
        full_baskets = full_baskets.groupBy("basket").agg(
            F.flatten(F.collect_list("items")).alias("items")
        )
    return (
        full_baskets.filter(F.size("items") > 2)
        .groupBy(F.col("items").alias("rest"))
        .agg(F.count("*").alias("weight"))
        .withColumn("prefix", F.array().cast("array<string>"))
    )


def _extend_prefixes(occurrences: DataFrame, frequent_sets: DataFrame) -> DataFrame:
    """Extend ``prefix`` by one code from ``rest``, then prune ``rest`` to the new prefix's frequent extensions."""
    extensions = materialize(
        frequent_sets.groupBy("prefix").agg(F.collect_list("item").alias("extensions"))
    )
    return (
        occurrences.withColumn("item", F.explode("rest"))
        .withColumn("prefix", _extended_itemset())
        .join(extensions, "prefix")
        .select(
            "prefix", F.array_intersect("extensions", "rest").alias("rest"), "weight"
        )
        .filter(F.size("rest") > 1)
    )


def _count_candidate_itemsets(occurrences: DataFrame) -> DataFrame:
    """Count itemsets made of a prefix and two of its frequent extensions; no others of that size can be frequent."""
    return (
        occurrences.withColumn("item", F.explode("rest"))
        .withColumn("last", F.explode("rest"))
        .filter(F.col("item") < F.col("last"))
        .select(
            _extended_itemset().alias("prefix"), F.col("last").alias("item"), "weight"
        )
        .groupBy("prefix", "item")
        .agg(F.sum("weight").alias("baskets"))
    )


def frequent_itemsets(
    sales: DataFrame, min_count: int = 10, min_support: float = 0.001
) -> DataFrame:
    """Find itemsets of two or more codes that occur in at least ``min_count`` baskets and meet ``min_support``.

    Itemsets grow by one code per pass and are stored as a sorted ``prefix`` and a last ``item``. Each
    pass is a join and a pre-aggregated count, so a best seller's baskets never end up in a single task.
    """
    catalogue = Catalogue.of(sales)
    basket_count = catalogue.sizes.basket_count()
    threshold = max(min_count, min_support_count(basket_count, min_support))
    frequent_lines = catalogue.lines.join(
        catalogue.on_at_least(threshold).entries, "stock_code", "left_semi"
    )
    baskets = catalogue.sizes.pack(
        frequent_lines.selectExpr("basket", "stock_code AS item")
    ).stored()
    pairs = baskets.pair_counts(threshold)
    levels = [
        materialize(
            pairs.select(
                F.array("a").alias("prefix"), F.col("b").alias("item"), "baskets"
            )
        )
    ]
    occurrences = _build_initial_occurrences(baskets)
    # Apriori property: a frequent itemset of size n has n frequent subsets of size n - 1.
    while levels[-1].count() >= len(levels) + 2:
        occurrences = materialize(_extend_prefixes(occurrences, levels[-1]))
        levels.append(
            materialize(
                _count_candidate_itemsets(occurrences).filter(
                    F.col("baskets") >= threshold
                )
            )
        )
    return reduce(DataFrame.unionByName, levels).select(
        _extended_itemset().alias("stock_codes"),
        F.size(_extended_itemset()).alias("set_size"),
        F.col("baskets").alias("purchase_count"),
        safe_divide("baskets", F.lit(basket_count)).alias("support"),
    )
