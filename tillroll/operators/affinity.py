"""Product affinity based on co-purchases. Quantities and duplicate lines do not affect the counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.labels import product_label
from tillroll.functions.measures import safe_divide
from tillroll.operators.baskets import (
    symmetrize_pairs,
    cross_join_tiles,
    skip_largest_baskets,
    find_skipped_cooccurrences,
)
from tillroll.operators.catalogue import Catalogue
from tillroll.operators.giants import top_partners
from tillroll.operators.grid import described_totals
from tillroll.operators.hashed_products import HashedProducts
from tillroll.operators.layout import repartition_for_fanout, get_partition_count
from tillroll.operators.ordering import top_per_group, with_position
from tillroll.operators.prepare import dated_lines
from tillroll.operators.stripes import Stripes
from tillroll.schema import PRODUCT
from tillroll.sources.scratch import materialize

PAIR_COLUMNS = ("item_a_code", "item_a_desc", "item_b_code", "item_b_desc")


def basket_lines(sales: DataFrame) -> DataFrame:
    """Filter sales to lines with a non-null invoice number and stock code."""
    return sales.filter(
        F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull()
    )


def basket_items(sales: DataFrame) -> DataFrame:
    """Return the distinct products on each invoice."""
    return sales.select("invoice_no", *PRODUCT).distinct()


def _build_described_pairs(stripes: Stripes, entries: DataFrame) -> DataFrame:
    lookups = [
        entries.select("item", *PRODUCT).toDF(
            side, f"item_{side}_code", f"item_{side}_desc"
        )
        for side in "ab"
    ]
    pairs = described_totals(stripes, *lookups).filter("item_a_code != item_b_code")
    return pairs.selectExpr(*PAIR_COLUMNS, "weight AS purchase_count")


def _with_label(pairs: DataFrame, label_len: int) -> DataFrame:
    label_a, label_b = (
        product_label(F.col(f"item_{side}_code"), F.col(f"item_{side}_desc"), label_len)
        for side in "ab"
    )
    return pairs.select(
        *PAIR_COLUMNS,
        F.concat(label_a, F.lit(" + "), label_b).alias("pair_label"),
        "purchase_count",
    )


def _build_labelled_pairs(
    products: Catalogue, label_len: int, min_count: int = 1
) -> DataFrame:
    if min_count > 1:
        counts = materialize(products.baskets().pair_counts(min_count))
        stripes = Stripes.of(
            counts.selectExpr("a", "array(b) AS partners", "baskets AS weight")
        )
    else:
        stripes = products.baskets().pair_stripes()
    return _with_label(_build_described_pairs(stripes, products.entries), label_len)


def product_affinity(sales: DataFrame, label_len: int = 40) -> DataFrame:
    """Count the shared invoices for each pair of co-purchased products with different stock codes.

    The lower code comes first, and ``pair_label`` has the form ``RED MUG (10A) + BLUE PLATE (20)``.
    """
    return _with_label(product_pairs(sales), label_len)


def product_pairs(sales: DataFrame) -> DataFrame:
    """Return the result of :func:`product_affinity` without ``pair_label``."""
    products = HashedProducts.of(basket_lines(sales))
    return _build_described_pairs(products.pair_stripes(), products.entries)


def top_affinity_candidates(
    sales: DataFrame, k: int = 15, label_len: int = 40, first_try: int = 500
) -> DataFrame:
    """Return a subset of :func:`product_affinity` guaranteed to contain the top ``k`` pairs, including ties.

    The first pass pairs the ``first_try`` best sellers. A product with fewer lines than the kth pair's
    count cannot be in a top pair, so a second pass runs only if other products meet that threshold.
    """
    products = Catalogue.of(sales, PRODUCT)
    pairs = materialize(
        _build_labelled_pairs(products.best_sellers(first_try), label_len)
    )
    top_counts = (
        pairs.select("purchase_count").orderBy(F.desc("purchase_count")).take(k)
    )
    min_count = top_counts[-1].purchase_count if 0 < k == len(top_counts) else 1
    candidates = products.on_at_least(min_count)
    return (
        pairs
        if candidates.entries.count() <= first_try
        else _build_labelled_pairs(candidates, label_len, min_count)
    )


def code_pairs(catalogue: Catalogue, min_count: int = 1) -> DataFrame:
    """Return the stock code pairs that share at least ``min_count`` baskets, with the lower code first."""
    counts = catalogue.on_at_least(min_count).baskets().pair_counts(min_count)
    return catalogue.with_codes(
        counts, a="item_a_code", b="item_b_code"
    ).withColumnRenamed("baskets", "purchase_count")


def pair_overlaps(
    catalogue: Catalogue, min_count: int, max_neighbours: int | None = None
) -> DataFrame:
    """Return item pairs ``a``, ``b`` in both directions with their shared and individual basket counts.

    The counts are ``baskets``, ``baskets_a`` and ``baskets_b``. If ``max_neighbours`` is set, keep
    only that many items per ``a``, ranked by shared basket count.
    """
    baskets = catalogue.on_at_least(min_count).baskets().stored()
    item_counts = materialize(baskets.item_counts())
    pairs = symmetrize_pairs(baskets.pair_counts(min_count))
    if max_neighbours is not None:
        pairs = top_per_group(
            pairs, max_neighbours, [F.desc("baskets"), "b"], ["a"]
        ).drop("place")
    return pairs.join(item_counts.toDF("a", "baskets_a"), "a").join(
        item_counts.toDF("b", "baskets_b"), "b"
    )


def association_rules(sales: DataFrame, min_count: int = 5) -> DataFrame:
    """Compute support, confidence and lift in both directions for code pairs in at least ``min_count`` baskets."""
    catalogue = Catalogue.of(sales)
    total_baskets = F.lit(catalogue.sizes.basket_count())
    confidence = safe_divide("baskets", "baskets_a")
    return catalogue.with_codes(
        pair_overlaps(catalogue, min_count), a="from_code", b="to_code"
    ).select(
        "from_code",
        "to_code",
        F.col("baskets").alias("purchase_count"),
        safe_divide("baskets", total_baskets).alias("support"),
        confidence.alias("confidence"),
        safe_divide(confidence, safe_divide("baskets_b", total_baskets)).alias("lift"),
    )


def also_bought(sales: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` co-purchased codes for each stock code, breaking ties by ascending code."""
    catalogue = Catalogue.of(sales)
    partners = top_partners(catalogue.baskets(), k).select(
        "a", "place", "b", F.col("baskets").alias("purchase_count")
    )
    return catalogue.with_codes(partners, a="stock_code", b="other_code")


def score_candidate_items(
    purchases: DataFrame, partners: DataFrame, weight: Column
) -> DataFrame:
    """Sum ``weight`` into a ``score`` per customer and candidate ``item``, excluding items already purchased.

    ``partners`` maps item ``a`` to candidate ``b``. An item's candidates are shuffled as one row per
    buyer, then exploded and aggregated by customer. Each item is also appended to its own list with
    a null weight, which flags it as purchased in the same aggregation and avoids an anti-join.
    ``purchases`` is read twice.
    """
    candidate = F.struct("b", weight.alias("weight"))
    grouped = partners.groupBy(F.col("a").alias("item")).agg(
        F.collect_list(candidate).alias("offers")
    )
    candidate_lists = materialize(
        grouped.selectExpr("item", "offers.b AS others", "offers.weight AS weights")
    )
    max_candidates = candidate_lists.agg(F.max(F.size("others"))).first()[0] or 0
    num_partitions = get_partition_count(
        purchases.sparkSession, purchases.count() * (max_candidates + 1)
    )
    return (
        # A sort-merge join keeps copies of the same list adjacent, so they compress well.
        purchases.repartition(num_partitions, "item")
        .join(candidate_lists.hint("merge"), "item")
        .repartition(num_partitions, "customer_id")
        .select(
            "customer_id",
            "weights",
            F.posexplode(F.concat("others", F.array("item"))).alias(
                "index", "proposed"
            ),
        )
        .withColumn("weight", F.get("weights", "index"))
        .groupBy("customer_id", "proposed")
        .agg(
            F.sum("weight").alias("score"),
            F.bool_or(F.col("weight").isNull()).alias("is_owned"),
        )
        .filter(~F.col("is_owned"))
        .select("customer_id", F.col("proposed").alias("item"), "score")
    )


def top_candidate_items(candidates: DataFrame, k: int) -> DataFrame:
    """Return each customer's top ``k`` items by ``score``, with the rank in ``place``."""
    top_items = top_per_group(candidates, k, [F.desc("score"), "item"], ["customer_id"])
    return top_items.select("customer_id", "place", "item", "score")


def cross_sell_offers(
    sales: DataFrame, max_offers: int = 3, max_partners: int = 5
) -> DataFrame:
    """Recommend up to ``max_offers`` codes that each customer has never bought, ranked by co-purchase counts."""
    catalogue = Catalogue.of(sales)
    purchases = materialize(catalogue.numbered("customer_id").distinct())
    candidates = score_candidate_items(
        purchases, top_partners(catalogue.baskets(), max_partners), F.col("baskets")
    )
    return catalogue.with_codes(
        top_candidate_items(candidates, max_offers), item="stock_code"
    )


def _build_transitions(from_tiles: DataFrame, to_tiles: DataFrame) -> DataFrame:
    """Pair each item ``a`` in an order with each tile of the next order, as ``partners``."""
    rows = from_tiles.select("basket", "tile", "items").toDF("basket", "row", "firsts")
    cells = materialize(
        rows.join(to_tiles, "basket").select("basket", "row", "tile", "firsts", "items")
    )
    return repartition_for_fanout(cells, "basket", "row", "tile").selectExpr(
        "basket", "explode(firsts) AS a", "items AS partners"
    )


def _build_pruned_transitions(
    from_tiles: DataFrame, to_tiles: DataFrame, min_steps: int
) -> DataFrame:
    """Build transitions like :func:`_build_transitions`, pruning some infrequent item pairs.

    A pair can be pruned only if it occurs fewer than ``min_steps`` times, always between two large orders.
    """
    sizes = [
        side.filter("tile_count > 1").select("basket", "tile_count").distinct()
        for side in (from_tiles, to_tiles)
    ]
    large_steps = sizes[0].join(sizes[1].toDF("basket", "other_count"), "basket")
    large_steps = materialize(
        large_steps.select(
            "basket", F.greatest("tile_count", "other_count").alias("tile_count")
        )
    )
    large_from, large_to = (
        materialize(side.drop("tile_count").join(large_steps, "basket"))
        for side in (from_tiles, to_tiles)
    )
    pruned_tiles, skipped = skip_largest_baskets(large_from, min_steps - 1)
    candidates = _build_transitions(
        from_tiles.join(large_steps, "basket", "left_anti"), to_tiles
    ).union(cross_join_tiles(pruned_tiles, large_to))
    pairs = (
        candidates.join(skipped, "a", "left_semi")
        .selectExpr("a", "explode(partners) AS b")
        .distinct()
    )
    skipped_matches = materialize(find_skipped_cooccurrences(pairs, skipped, large_to))
    return candidates.union(skipped_matches.select("basket", "a", F.array("b")))


def next_order_affinity(sales: DataFrame, min_steps: int = 3) -> DataFrame:
    """Count code-to-code transitions between consecutive orders, and the distinct customers for each.

    Orders are numbered with a distributed sort and matched to the next order with an equi-join, so
    a customer with many orders does not skew a single partition.
    """
    order_keys = ["customer_id", "invoice_no"]
    lines = materialize(
        dated_lines(basket_lines(sales)).select(*order_keys, "stock_code", "invoice_ts")
    )
    catalogue = Catalogue.of(lines, basket=F.struct(*order_keys))
    orders = lines.groupBy(*order_keys).agg(F.min("invoice_ts").alias("order_ts"))
    ranked_orders = with_position(
        orders, ["order_ts", "invoice_no"], by=["customer_id"]
    )
    baskets = catalogue.on_at_least(min_steps).baskets()
    tiles = materialize(
        baskets.tiles.select("basket.*", "tile_count", "tile", "items").join(
            ranked_orders, order_keys
        )
    )

    def key_by_step(offset: int) -> DataFrame:
        step_key = F.struct("customer_id", (F.col("position") - offset).alias("step"))
        return tiles.select(step_key.alias("basket"), "tile_count", "tile", "items")

    transitions = (
        _build_pruned_transitions(key_by_step(0), key_by_step(1), min_steps)
        if baskets.has_large
        else _build_transitions(key_by_step(0), key_by_step(1))
    )
    stripes = Stripes.of(transitions.select("basket.customer_id", "a", "partners"))
    counts = stripes.counts(
        "step_count", F.count_distinct("customer_id").alias("customers")
    )
    return catalogue.with_codes(
        counts.filter(F.col("step_count") >= min_steps), a="from_code", b="to_code"
    )
