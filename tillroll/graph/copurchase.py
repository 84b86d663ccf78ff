"""The co-purchase graph: nodes are stock codes, and edge weights count the baskets containing both codes."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import total
from tillroll.operators.catalogue import Catalogue
from tillroll.operators.giants import Giants
from tillroll.operators.layout import with_group_totals
from tillroll.sources.scratch import materialize

MAX_BROADCAST_NODES_KEY = "spark.tillroll.maxBroadcastNodes"
# A node takes about 50 bytes in a broadcast.
DEFAULT_MAX_BROADCAST_NODES = 5_000_000


@dataclass(frozen=True)
class CoPurchaseGraph:
    """An undirected graph that stores large baskets as cliques instead of expanding them into edges.

    ``nodes`` has the ``node`` ID and its ``strength`` (weighted degree). ``cliques``, if present,
    has one row per ``clique`` and ``node``, with the node's number of ``members`` in that clique.
    ``edges`` has ``a``, ``b`` and ``weight`` from all other baskets, in both directions, and is
    partitioned by ``a`` into ``tasks`` partitions.
    """

    nodes: DataFrame
    edges: DataFrame
    cliques: DataFrame | None
    total_strength: float
    node_count: int
    tasks: int

    @property
    def _broadcasts(self) -> bool:
        conf = self.nodes.sparkSession.conf
        within_limit = self.node_count <= int(
            conf.get(MAX_BROADCAST_NODES_KEY, str(DEFAULT_MAX_BROADCAST_NODES))
        )
        return within_limit and not conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        ).startswith("-")

    def lookup(self, node_values: DataFrame) -> DataFrame:
        """Mark a narrow per-node table for a broadcast join with the much larger edge table, if allowed."""
        return F.broadcast(node_values) if self._broadcasts else node_values

    def beside_links(self, df: DataFrame) -> DataFrame:
        """Repartition by ``node`` so that the rows are co-partitioned with the edges."""
        return df.repartition(self.tasks, "node")

    @contextmanager
    def held(self) -> Iterator[None]:
        """Cache the edges within the context. Lost partitions are recomputed from materialized tables."""
        if self.edges.is_cached:
            yield
            return
        self.edges.persist()
        try:
            # The planner only uses a cached table's partitioning once the cache is populated.
            self.edges.count()
            yield
        finally:
            self.edges.unpersist()

    @contextmanager
    def links(self) -> Iterator[DataFrame]:
        """Yield the edges as ``node``, ``neighbour`` and ``weight``, cached within the context.

        They are partitioned by node, so each iteration can aggregate per node without shuffling the
        edges. If there are too many nodes to broadcast, they are partitioned by neighbour instead and
        each iteration shuffles the messages sent along them.
        """
        endpoint_cols = (
            ("node", "neighbour") if self._broadcasts else ("neighbour", "node")
        )
        with self.held():
            yield self.edges.toDF(*endpoint_cols, "weight")

    def partner_counts(self) -> DataFrame:
        """Count the ``partners`` that share an edge or a clique with each ``node``."""
        if self.cliques is None:
            counts = self.edges.selectExpr("a", "1 AS partners")
        else:
            large_baskets = Giants(
                self.cliques.selectExpr("clique AS basket", "node AS item")
            )
            non_clique_edges = large_baskets.with_shared(self.edges).filter(
                "shared_giants = 0"
            )
            counts = large_baskets.partner_counts().union(
                non_clique_edges.selectExpr("a", "1")
            )
        return counts.groupBy(F.col("a").alias("node")).agg(
            F.sum("partners").alias("partners")
        )


def build_copurchase_graph(sales: DataFrame) -> CoPurchaseGraph:
    """Build the graph of all stock codes that share a basket. Nodes also include their ``stock_code``."""
    catalogue = Catalogue.of(sales)
    baskets = catalogue.baskets().stored()
    cliques = None
    stripes = baskets.stripes()
    edges = (
        stripes.pairs("a")
        .filter("a != b")
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("weight"))
    )
    weights = baskets.ordinary().tiles.selectExpr(
        "explode(items) AS node", "size(items) - 1L AS weight"
    )
    if baskets.has_large:
        members = Giants.of(baskets).members
        cliques = materialize(
            members.selectExpr("basket AS clique", "item AS node", "1L AS members")
        )
        clique_degrees = with_group_totals(
            cliques, "clique", (F.count("*") - 1).alias("others")
        )
        weights = weights.union(clique_degrees.select("node", "others"))
    strengths = (
        weights.groupBy("node")
        .agg(F.sum("weight").alias("strength"))
        .filter("strength > 0")
    )
    nodes = materialize(
        catalogue.entries.selectExpr("item AS node", "stock_code").join(
            strengths, "node"
        )
    )
    total_strength, node_count = nodes.agg(total("strength"), F.count("*")).first()
    return CoPurchaseGraph(
        nodes, edges, cliques, float(total_strength), node_count, stripes.tasks
    )
