"""Group products into connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import safe_divide
from tillroll.operators.affinity import basket_lines, pair_overlaps
from tillroll.operators.baskets import symmetrize_pairs
from tillroll.operators.catalogue import Catalogue
from tillroll.operators.layout import with_group_totals
from tillroll.schema import PRODUCT
from tillroll.sources.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of the edges ``a``-``b`` to its ``root``, the minimum node in its component.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which flatten a chain
    in a logarithmic number of iterations. Neighbours are only aggregated and joined, never collected.
    """

    def canonicalize_edges(pairs: DataFrame) -> DataFrame:
        oriented = pairs.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
        return materialize(oriented.filter(F.col("a") != F.col("b")).distinct())

    current_edges = canonicalize_edges(edges)
    while True:
        nodes = materialize(
            symmetrize_pairs(current_edges)
            .groupBy("a")
            .agg(F.least("a", F.min("b")).alias("lowest"), F.count("*").alias("degree"))
        )
        if nodes.filter(
            (F.col("lowest") < F.col("a")) & (F.col("degree") > 1)
        ).isEmpty():
            release(nodes)
            return current_edges.toDF("node", "root")
        # Connect each node's larger neighbours (large-star), then its smaller ones (small-star), to its neighbourhood minimum.
        large_star = current_edges.join(
            nodes.select(F.col("a").alias("b"), "lowest"), "b"
        ).select("a", "lowest")
        min_neighbours = materialize(
            large_star.groupBy("a").agg(F.min("lowest").alias("b"))
        )
        small_star = canonicalize_edges(
            large_star.join(min_neighbours, "a").select(
                F.explode(F.array("a", "lowest")).alias("a"), "b"
            )
        )
        release(current_edges, nodes, min_neighbours)
        current_edges = small_star


def _with_components(
    df: DataFrame, node_col: str, edges: DataFrame, component_col: str, size_col: str
) -> DataFrame:
    """Add the minimum node of each row's component as ``component_col`` and its row count as ``size_col``."""
    roots = connected_components(edges).toDF(node_col, "root")
    labelled = df.join(roots, node_col, "left").withColumn(
        component_col, F.coalesce("root", node_col)
    )
    return with_group_totals(
        labelled, component_col, F.count("*").alias(size_col)
    ).select(*df.columns, component_col, size_col)


def copurchase_families(
    sales: DataFrame, min_count: int = 3, min_jaccard: float = 0.1
) -> DataFrame:
    """Group products into families, the connected components of strong co-purchase edges.

    Two stock codes share an edge if at least ``min_count`` baskets contain both and their basket sets have
    a Jaccard similarity of at least ``min_jaccard``. A code with no edges forms its own family.
    """
    catalogue = Catalogue.of(basket_lines(sales))
    jaccard = safe_divide(
        "baskets", F.col("baskets_a") + F.col("baskets_b") - F.col("baskets")
    )
    edges = pair_overlaps(catalogue, min_count).filter(
        (F.col("a") < F.col("b")) & (jaccard >= min_jaccard)
    )
    families = _with_components(
        catalogue.entries.select("item"), "item", edges, "family", "family_size"
    )
    return catalogue.with_codes(families, item="stock_code", family="family_code")


def product_identity_groups(sales: DataFrame) -> DataFrame:
    """Group the (stock code, description) pairs that refer to the same renamed or recoded product.

    Codes that share a description are linked to the minimum code rather than pairwise, so a
    description shared by many codes adds only one edge per code.
    """
    valid_sales = sales.filter(
        (F.col("stock_code") != "") & (F.col("description") != "")
    )
    products = materialize(valid_sales.select(*PRODUCT).distinct())
    edges = with_group_totals(
        products.toDF("a", "description"), "description", F.min("a").alias("b")
    )
    return _with_components(products, "stock_code", edges, "group_code", "group_size")
