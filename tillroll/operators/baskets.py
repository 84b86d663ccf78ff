"""Basket construction and all logic for expanding baskets into item pairs.

A basket of n items yields about n^2/2 pairs, so one wholesale invoice can cost more than millions of
ordinary ones. Three techniques handle this skew for any number of large baskets while keeping counts exact:

* Large baskets are split into *tiles* of bounded size. No task holds an entire large basket, and
  each pair of tiles is processed independently.
* A pair that shares at least n baskets still occurs after any n - 1 are excluded. Candidate generation
  therefore skips each item's n - 1 largest baskets, which are then checked only for the candidate pairs.
* Top-k lists and graphs never expand a large basket; see :mod:`tillroll.operators.giants`.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import total
from tillroll.operators.layout import repartition_for_fanout, get_partition_count
from tillroll.operators.ordering import top_per_group
from tillroll.operators.stripes import Stripes
from tillroll.sources.scratch import materialize

TILE_SIZE_SETTING = "spark.tillroll.basketTileSize"
DEFAULT_TILE_SIZE = 1000


def get_tile_size(spark: SparkSession) -> int:
    """Return the target number of items per tile. Baskets above this size are considered large."""
    return int(spark.conf.get(TILE_SIZE_SETTING, str(DEFAULT_TILE_SIZE)))


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each row twice: once unchanged and once with ``a`` and ``b`` swapped."""
    other_columns = [name for name in pairs.columns if name not in ("a", "b")]
    return pairs.selectExpr("stack(2, a, b, b, a) AS (a, b)", *other_columns)


def min_support_count(basket_count: int, min_support: float) -> int:
    """Convert a support fraction to a minimum basket count, rounding up without floating-point error."""
    return math.ceil(basket_count * Fraction(str(min_support)))


def explode_tiles(tiles: DataFrame) -> DataFrame:
    """Explode each tile into one row per ``item``."""
    return tiles.withColumn("item", F.explode("items")).drop("items")


def _collect_tiles(basket_items: DataFrame) -> DataFrame:
    """Aggregate item rows into tiles; the inverse of :func:`explode_tiles`.

    Grouping by a single struct forces a shuffle. With separate key columns, Spark would reuse an
    upstream join's partitioning by basket and leave all of a basket's tiles in one task.
    """
    tiles = basket_items.groupBy(F.struct("basket", "tile_count", "tile").alias("key"))
    return tiles.agg(F.sort_array(F.collect_set("item")).alias("items")).select(
        "key.*", "items"
    )


def cross_join_tiles(left_tiles: DataFrame, right_tiles: DataFrame) -> DataFrame:
    """Pair each item ``a`` in ``left_tiles`` with each right tile of the same ``basket``, as ``partners``.

    The left and right tiles form the rows and columns of a grid, and each cell is joined independently.
    """
    tile_index = F.explode(F.sequence(F.lit(0), F.col("tile_count") - 1))
    rows = left_tiles.select(
        "basket",
        F.col("tile").alias("row"),
        tile_index.alias("column"),
        F.expr("items AS firsts"),
    )
    columns = right_tiles.select(
        "basket", tile_index.alias("row"), F.col("tile").alias("column"), "items"
    )
    join_keys = ["basket", "row", "column"]
    return (
        repartition_for_fanout(rows, *join_keys)
        .join(repartition_for_fanout(columns, *join_keys), join_keys)
        .select(
            "basket", F.explode("firsts").alias("a"), F.col("items").alias("partners")
        )
    )


def _pair_with_later_items(indexed_items: DataFrame) -> DataFrame:
    """Pair each ``a`` with the ``items`` after its ``index``, as ``partners``."""
    return indexed_items.select(
        "a", F.slice("items", F.col("index") + 2, F.size("items")).alias("partners")
    )


def _pair_with_greater_items(
    left_tiles: DataFrame, right_tiles: DataFrame
) -> DataFrame:
    """Apply :func:`cross_join_tiles`, keeping only ``partners`` greater than ``a``."""
    greater_partners = F.filter("partners", lambda partner: partner > F.col("a"))
    return cross_join_tiles(left_tiles, right_tiles).select(
        "a", greater_partners.alias("partners")
    )


def skip_largest_baskets(
    tiles: DataFrame, skip_count: int
) -> tuple[DataFrame, DataFrame]:
    """Remove each item from its ``skip_count`` largest baskets.

    Return the pruned tiles and the skipped rows, with columns ``basket`` and ``a`` (the item).
    """
    basket_items = explode_tiles(tiles)
    skipped = materialize(
        top_per_group(
            basket_items, skip_count, [F.desc("tile_count"), "basket"], ["item"]
        )["basket", "item"]
    )
    return _collect_tiles(
        basket_items.join(skipped, ["basket", "item"], "left_anti")
    ), skipped.toDF("basket", "a")


def find_skipped_cooccurrences(
    pairs: DataFrame, skipped: DataFrame, tiles: DataFrame
) -> DataFrame:
    """For each pair, find the baskets skipped for ``a`` whose ``tiles`` contain ``b``. Expects distinct ``pairs``."""
    basket_items = explode_tiles(tiles).select("basket", F.col("item").alias("b"))
    return (
        pairs.select("a", "b")
        .join(skipped, "a")
        .join(basket_items, ["basket", "b"], "left_semi")
    )


@dataclass(frozen=True)
class Baskets:
    """Tiled item sets. ``tiles`` has the columns ``basket``, ``tile_count``, ``tile`` and sorted ``items``."""

    tiles: DataFrame
    has_large: bool = False
    is_stored: bool = False

    def stored(self) -> "Baskets":
        """Return these baskets with their tiles materialized for reuse."""
        return (
            self
            if self.is_stored
            else replace(self, tiles=materialize(self.tiles), is_stored=True)
        )

    def ordinary(self) -> "Baskets":
        """Return only the single-tile baskets."""
        return replace(
            self, tiles=self.tiles.filter(F.col("tile_count") == 1), has_large=False
        )

    def large_tiles(self) -> DataFrame:
        """Return the tiles of multi-tile baskets."""
        return self.tiles.filter(F.col("tile_count") > 1)

    def item_counts(self) -> DataFrame:
        """Count the ``baskets`` that contain each ``item``."""
        return (
            explode_tiles(self.tiles).groupBy("item").agg(F.count("*").alias("baskets"))
        )

    def _pairable(self) -> DataFrame:
        return repartition_for_fanout(
            self.ordinary().tiles.filter(F.size("items") > 1), "basket"
        )

    def stripes(self) -> Stripes:
        """Pair each item in a single-tile basket with all items in that basket, including itself."""
        single_tile_baskets = self.stored()._pairable()
        return Stripes.of(
            single_tile_baskets.select(
                F.explode("items").alias("a"), F.col("items").alias("partners")
            )
        )

    def pairs(self, first: Callable[[Column], Column] | None = None) -> DataFrame:
        """Return one row per pair ``a < b`` in each basket, optionally filtering ``a`` with the predicate ``first``."""
        indexed_items = self._starts()
        left_tiles = self.large_tiles()
        if first:
            indexed_items = indexed_items.filter(first(F.col("a")))
            left_tiles = left_tiles.withColumn(
                "items", F.filter("items", first)
            ).filter(F.size("items") > 0)
        return self._rising(indexed_items, left_tiles).select(
            "a", F.explode("partners").alias("b")
        )

    def _starts(self) -> DataFrame:
        return self._pairable().select(
            "items", F.posexplode("items").alias("index", "a")
        )

    def _rising(self, indexed_items: DataFrame, left_tiles: DataFrame) -> DataFrame:
        """Pair each item ``a`` with the greater ``partners`` in its basket.

        ``indexed_items`` supplies ``a`` for single-tile baskets, and ``left_tiles`` for large baskets.
        """
        rows = _pair_with_later_items(indexed_items)
        return (
            rows.union(_pair_with_greater_items(left_tiles, self.large_tiles()))
            if self.has_large
            else rows
        )

    def pair_stripes(self) -> Stripes:
        """Return the result of :meth:`pairs` as stripes."""
        baskets = self.stored()
        return Stripes.of(baskets._rising(baskets._starts(), baskets.large_tiles()))

    def pair_counts(self, min_count: int = 1) -> DataFrame:
        """Count the ``baskets`` shared by each pair ``a < b``, keeping pairs with at least ``min_count``."""
        if min_count <= 1 or not self.has_large:
            return (
                self.pair_stripes()
                .counts("baskets")
                .filter(F.col("baskets") >= min_count)
            )
        pruned_tiles, skipped = skip_largest_baskets(self.large_tiles(), min_count - 1)
        candidates = materialize(
            Stripes.of(self._rising(self._starts(), pruned_tiles)).counts("baskets")
        )
        skipped_matches = find_skipped_cooccurrences(
            candidates, skipped, self.large_tiles()
        ).select("a", "b", F.lit(1))
        counts = (
            candidates.union(skipped_matches)
            .groupBy("a", "b")
            .agg(F.sum("baskets").alias("baskets"))
        )
        return counts.filter(F.col("baskets") >= min_count)


@dataclass(frozen=True)
class BasketSizes:
    """Tile counts for baskets. ``counts`` has one row per large ``basket`` and a null-keyed row for all others."""

    counts: DataFrame
    has_large: bool

    @classmethod
    def measure(cls, basket_items: DataFrame) -> "BasketSizes":
        """Estimate basket sizes from ``basket`` and ``item`` rows using small sketches.

        The estimates only affect tiling, never the results.
        """
        # With many baskets, some estimates will be far too high, so cap each at the basket's row count.
        item_count = F.least(F.approx_count_distinct("item", rsd=0.2), F.count("*"))
        tile_count = F.ceil(item_count / get_tile_size(basket_items.sparkSession))
        counts = materialize(
            basket_items.filter("basket IS NOT NULL")
            .groupBy("basket")
            .agg(
                tile_count.cast("int").alias("tile_count"),
                (item_count * (item_count - 1) / 2).cast("long").alias("pairs"),
            )
            .groupBy(F.expr("if(tile_count > 1, basket, NULL) AS basket"), "tile_count")
            .agg(F.count("*").alias("baskets"), F.sum("pairs").alias("pairs"))
        )
        return cls(counts, not counts.filter("tile_count > 1").isEmpty())

    def basket_count(self) -> int:
        """Return the exact number of baskets."""
        return self.counts.agg(total("baskets")).first()[0]

    def pair_estimate(self) -> int:
        """Estimate the total number of pairs across all baskets, including duplicates."""
        return self.counts.agg(total("pairs")).first()[0]

    def pack(self, basket_items: DataFrame) -> Baskets:
        """Collect the distinct items of each non-null basket. Expects the measured rows or a subset of them."""
        basket_items = basket_items.filter("basket IS NOT NULL")
        if not self.has_large:
            item_sets = basket_items.groupBy("basket").agg(
                F.sort_array(F.collect_set("item")).alias("items")
            )
            return Baskets(
                item_sets.selectExpr("basket", "1 AS tile_count", "0 AS tile", "items")
            )
        basket_items = basket_items.join(self.counts, "basket", "left").fillna(
            {"tile_count": 1}
        )
        basket_items = basket_items.withColumn(
            "tile", F.pmod(F.xxhash64("item"), "tile_count").cast("int")
        )
        # Large and single-tile baskets are paired separately, so materialize to avoid scanning the input twice.
        return Baskets(_collect_tiles(basket_items), has_large=True).stored()

    def rising(self, basket_items: DataFrame, field: str) -> DataFrame:
        """Pair each item ``a`` with the greater ``partners`` in its basket, without materializing single-tile baskets.

        Items are structs; only ``field`` is kept after sorting.
        """
        single_tile_items = (
            basket_items.join(self.counts, "basket", "left_anti")
            if self.has_large
            else basket_items
        )
        single_tile_items = single_tile_items.repartition(
            get_partition_count(basket_items.sparkSession, self.pair_estimate()),
            "basket",
        )
        item_sets = (
            replace(self, has_large=False)
            .pack(single_tile_items)
            .tiles.select(F.col("items")[field].alias("items"))
        )
        indexed_items = item_sets.select(
            "items", F.posexplode("items").alias("index", "a")
        )
        rows = _pair_with_later_items(
            indexed_items.filter(F.col("index") < F.size("items") - 1)
        )
        if self.has_large:
            tiles = self.pack(
                basket_items.join(self.counts, "basket", "left_semi")
            ).tiles
            rows = rows.union(
                _pair_with_greater_items(tiles, tiles).select(
                    F.col("a")[field], F.col("partners")[field]
                )
            )
        return rows


def pack_baskets(df: DataFrame, basket: Column | str, item: Column | str) -> Baskets:
    """Group rows into baskets. ``item`` can be of any orderable type."""
    basket_items = df.select(basket, item).toDF("basket", "item")
    return BasketSizes.measure(basket_items).pack(basket_items)
