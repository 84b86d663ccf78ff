"""Personalised product recommendations from an item-to-item neighbourhood model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import safe_divide
from tillroll.functions.times import truncate_to_day
from tillroll.models.history import with_age
from tillroll.operators.affinity import (
    top_candidate_items,
    pair_overlaps,
    score_candidate_items,
)
from tillroll.operators.catalogue import Catalogue
from tillroll.operators.layout import repartition_for_fanout
from tillroll.operators.ordering import with_position
from tillroll.operators.prepare import dated_lines
from tillroll.sources.scratch import materialize

# Pseudo-count added to each product's basket count to shrink unreliable scores from low-support products.
SMOOTHING_BASKETS = 10
# Most pairs co-occur only once, by chance, and carry no preference signal.
MIN_SHARED_BASKETS = 2
_RANKS_PER_TASK = 10_000


def _get_unpurchased_best_sellers(
    purchases: DataFrame, target_purchases: DataFrame, k: int
) -> DataFrame:
    """Return at least the top ``k`` unpurchased items by buyer count for each customer in ``target_purchases``.

    Scores are negative. A customer with n purchased items only needs the top n + k checked, so the
    cost scales with their purchase history.
    """
    ranking = with_position(
        purchases.groupBy("item").agg(F.count("*").alias("buyers")),
        [F.desc("buyers"), "item"],
    )
    search_depths = target_purchases.groupBy("customer_id").agg(
        (F.count("*") + k).alias("depth")
    )
    rank_ranges = search_depths.withColumn(
        "start", F.explode(F.sequence(F.lit(1), "depth", F.lit(_RANKS_PER_TASK)))
    )
    ranks = F.sequence(
        "start", F.least("depth", F.col("start") + (_RANKS_PER_TASK - 1))
    )
    return (
        repartition_for_fanout(rank_ranges, "customer_id", "start")
        .select("customer_id", F.explode(ranks).alias("position"))
        .join(ranking, "position")
        .join(target_purchases, ["customer_id", "item"], "left_anti")
        .select(
            "customer_id",
            "item",
            (-safe_divide("position", "population")).alias("score"),
        )
    )


def recommend(
    sales: DataFrame,
    k: int = 10,
    neighbours: int = 10,
    min_shared_baskets: int = MIN_SHARED_BASKETS,
) -> DataFrame:
    """Recommend the top ``k`` unpurchased products for each customer.

    The model holds each product's nearest ``neighbours`` and their confidence: the probability that a
    basket with the product also contains the neighbour. Neighbours must co-occur in at least
    ``min_shared_baskets`` baskets. Scores sum these confidences over a customer's purchased products,
    so the full catalogue is never scored. Best sellers are the fallback for any remaining slots.
    """
    catalogue = Catalogue.of(sales)
    purchases = materialize(catalogue.numbered("customer_id").distinct())
    neighbour_pairs = pair_overlaps(catalogue, min_shared_baskets, neighbours)
    # Scale confidences to integers so that floating-point summation order can't affect ties.
    confidence = F.floor(
        1e6 * safe_divide("baskets", F.col("baskets_a") + SMOOTHING_BASKETS)
    )
    personalised = top_candidate_items(
        score_candidate_items(purchases, neighbour_pairs, confidence), k
    )
    personalised = materialize(personalised.withColumn("score", F.col("score") / 1e6))

    customers_with_k = personalised.filter(F.col("place") == k).select("customer_id")
    with_fallback = (
        personalised.join(customers_with_k, "customer_id", "left_anti")
        .drop("place")
        .unionByName(
            _get_unpurchased_best_sellers(
                purchases,
                purchases.join(customers_with_k, "customer_id", "left_anti"),
                k,
            )
        )
        .groupBy("customer_id", "item")
        .agg(F.max("score").alias("score"))
    )
    recommendations = personalised.join(
        customers_with_k, "customer_id", "left_semi"
    ).unionByName(top_candidate_items(with_fallback, k))
    return catalogue.with_codes(recommendations, item="stock_code")


def product_recommendations(
    sales: DataFrame, k: int = 10, held_out_days: int = 90
) -> DataFrame:
    """Run :func:`recommend` on earlier sales, holding out the last ``held_out_days`` as a test set."""
    valid_sales = dated_lines(sales.filter(F.col("stock_code").isNotNull()))
    lines = with_age(
        valid_sales.select(
            "invoice_no",
            "customer_id",
            "stock_code",
            truncate_to_day("invoice_ts").alias("day"),
        ),
        "day",
    )
    return recommend(lines.filter(F.col("age") >= held_out_days), k)
