"""Find products with similar buyer sets using an exact set-similarity join with prefix filtering.

Customers are ordered globally by the number of distinct products they buy, ascending. If two
products must share n buyers to be similar, the first third of those must fall in a prefix of both
buyer lists, since the other two thirds come after them. Candidates are therefore generated only
from the prefixes, and a pair needs a prefix overlap of n/3 before its full overlap is verified.

Trade customers, whose distinct products would fill multiple tiles, sort last in every list. They
generate candidates for a product only if they and the buyers after them could reach the required
overlap on their own. Otherwise an earlier buyer must generate the pair, and the skipped trade
customers are assumed to count towards its prefix overlap.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import safe_divide
from tillroll.operators.baskets import pack_baskets, get_tile_size
from tillroll.operators.layout import with_group_totals
from tillroll.operators.ordering import with_position
from tillroll.sources.scratch import materialize

# Filter with a slightly lower threshold so that rounding errors never drop a pair exactly on the boundary.
_TOLERANCE_FACTOR = 1 - 1e-9


def _min_overlap(size: Column, other_size: Column, threshold: float) -> Column:
    return F.ceil((size + other_size) * (threshold / (1 + threshold)))


def _min_suffix_length(overlap: Column) -> Column:
    return F.floor(overlap * 2 / 3)


def prefix_filter_pairs(
    buyers: DataFrame, threshold: float, min_buyers: int
) -> DataFrame:
    """Return one row per code pair and shared prefix buyer, where ``a`` has at most as many buyers as ``b``."""
    is_trade = F.col("breadth") > get_tile_size(buyers.sparkSession)
    buyer_stats = with_group_totals(
        buyers, "customer_id", F.count("*").alias("breadth")
    )
    buyer_stats = with_group_totals(
        buyer_stats, "stock_code", F.count_if(is_trade).alias("trade_buyers")
    )
    ranked = with_position(buyer_stats, ["breadth", "customer_id"], by=["stock_code"])
    size = F.col("population")
    suffix_length = F.col("population") - F.col("position")
    overlap_as_larger = _min_overlap(
        size, F.greatest(size * threshold, F.lit(min_buyers)), threshold
    )
    overlap_as_smaller = _min_overlap(size, size, threshold)
    entry = F.struct(
        size.alias("size"),
        "stock_code",
        suffix_length.alias("following"),
        (
            suffix_length
            >= F.when(is_trade, overlap_as_smaller - 1).otherwise(
                _min_suffix_length(overlap_as_smaller)
            )
        ).alias("proposes"),
        F.least("trade_buyers", overlap_as_smaller - 1).alias("unseen"),
    )
    prefix_buyers = ranked.filter(
        (size >= min_buyers) & (suffix_length >= _min_suffix_length(overlap_as_larger))
    )
    return pack_baskets(prefix_buyers, "customer_id", entry).pairs(
        first=lambda smaller: smaller["proposes"]
    )


def _find_candidate_pairs(
    buyers: DataFrame, threshold: float, min_buyers: int
) -> DataFrame:
    """Return candidate pairs as a ``small`` and a ``large`` code with their buyer counts."""
    required_overlap = _min_overlap(F.col("small_size"), F.col("large_size"), threshold)
    return (
        prefix_filter_pairs(buyers, threshold, min_buyers)
        .selectExpr(
            "a.stock_code",
            "a.size",
            "b.stock_code",
            "b.size",
            "a.unseen",
            "least(a.following, b.following)",
        )
        .toDF("small", "small_size", "large", "large_size", "unseen", "following")
        .filter(F.col("small_size") >= F.col("large_size") * threshold)
        .filter(F.col("following") >= _min_suffix_length(required_overlap))
        .groupBy("small", "small_size", "large", "large_size", "unseen")
        .agg(F.count("*").alias("witnesses"))
        .filter(
            F.col("witnesses")
            >= required_overlap
            - F.greatest(_min_suffix_length(required_overlap), "unseen")
        )
        .drop("witnesses", "unseen")
    )


def similar_products(
    sales: DataFrame, min_similarity: float = 0.4, min_buyers: int = 10
) -> DataFrame:
    """Find all code pairs whose buyer sets have a Jaccard index of at least ``min_similarity``.

    Only codes with at least ``min_buyers`` buyers are considered.
    """
    buyers = materialize(sales.select("customer_id", "stock_code").dropna().distinct())
    candidates = _find_candidate_pairs(
        buyers, min_similarity * _TOLERANCE_FACTOR, min_buyers
    )
    overlaps = (
        candidates.join(buyers.toDF("customer_id", "small"), "small")
        .join(
            buyers.toDF("customer_id", "large"), ["customer_id", "large"], "left_semi"
        )
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared_buyers"))
    )
    return overlaps.select(
        F.least("small", "large").alias("item_a_code"),
        F.greatest("small", "large").alias("item_b_code"),
        "shared_buyers",
        safe_divide(
            "shared_buyers",
            F.col("small_size") + F.col("large_size") - F.col("shared_buyers"),
        ).alias("similarity"),
    ).filter(F.col("similarity") >= min_similarity)
