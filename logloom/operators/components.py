"""Connected components of an undirected graph, as iterated DataFrame joins.

The alternating large-star / small-star method (Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014) rewires every node toward the smallest node it can reach. Each
round is a few aggregations and joins, the number of rounds grows with the logarithm of the
component size, and at the fixed point every component is a star around its smallest node.

Nodes are compared as values (strings compare by code point), so the component label is the
smallest node of the component. Every round's edges are checkpointed to the shared checkpoint
folder, which cuts the lineage and lets a lost executor recompute only the last round.

One node may have a large share of all edges, such as an identifier that many devices share. The
few nodes with more than ``HUB_EDGES`` edges get their neighbourhood's minimum from a broadcast
table, so their edges stay where they are; only the edges of the others are shuffled by node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.session import shared_dir

#: A node with more edges than this is joined by broadcast. For n edges there are at most
#: n / HUB_EDGES such nodes, so the table stays small: 20,000 rows for ten billion edges.
HUB_EDGES = 500_000


def _adjacent(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
            .unionByName(edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))))


def _with_smallest(pairs: DataFrame, hub_edges: int) -> tuple[DataFrame, DataFrame]:
    """``pairs`` (u, v) with ``m``, the smallest of u's neighbours, and the table of u and m."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
    hubs = smallest.where(F.col("n") > hub_edges).select("u", F.col("m").alias("hub_m"))
    marked = pairs.join(F.broadcast(hubs), "u", "left")
    at_hub = marked.where("hub_m is not null").select("u", "v", F.col("hub_m").alias("m"))
    others = marked.where("hub_m is null").select("u", "v").join(smallest.select("u", "m"), "u")
    return at_hub.unionByName(others), smallest.select("u", "m")


def large_star(edges: DataFrame, hub_edges: int = HUB_EDGES) -> DataFrame:
    """Connect every larger neighbour of ``u`` to the smallest node of ``u``'s neighbourhood."""
    adj, _ = _with_smallest(_adjacent(edges), hub_edges)
    return (adj.where(F.col("v") > F.col("u"))
            .select(F.col("v").alias("src"), F.least("m", "u").alias("dst")).distinct())


def small_star(edges: DataFrame, hub_edges: int = HUB_EDGES) -> DataFrame:
    """Connect ``u`` and its smaller neighbours to the smallest of them."""
    oriented = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    spokes, smallest = _with_smallest(oriented, hub_edges)
    return (spokes.select(F.col("v").alias("src"), F.col("m").alias("dst"))
            .unionByName(smallest.select(F.col("u").alias("src"), F.col("m").alias("dst")))
            .where(F.col("src") != F.col("dst")).distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """The number of edges and a sum of their hashes, which tell whether a round changed anything."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, nodes: DataFrame | None = None,
                         hub_edges: int = HUB_EDGES) -> DataFrame:
    """``node, component`` for every node in ``edges`` (columns ``src, dst``) and ``nodes``.

    The component is the smallest node of the node's component; a node without edges is its own.
    """
    shared_dir(edges.sparkSession)
    current = (edges.where(F.col("src") != F.col("dst"))
               .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
               .distinct().checkpoint())
    before, now = None, _fingerprint(current)
    while now != before:
        current = small_star(large_star(current, hub_edges), hub_edges).checkpoint()
        before, now = now, _fingerprint(current)
    labels = current.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
        current.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct())
    if nodes is None:
        return labels
    alone = nodes.select(F.col("node")).distinct().join(labels, "node", "left_anti")
    return labels.unionByName(alone.select("node", F.col("node").alias("component")))


def linked_items(sets: DataFrame, hub_edges: int = HUB_EDGES) -> DataFrame:
    """``node, component`` for every item in the arrays of ``sets`` (column ``items``, distinct and not NULL).

    Items of one array are linked. The component is the smallest item that is reached. The arrays are numbered, and
    each item links the arrays that hold it to the first of them. So only numbers are rewired, and only those of
    arrays that share items, while the items themselves (long texts, most of them seen once) are shuffled a few times.
    """
    shared_dir(sets.sparkSession)
    numbered = sets.select(F.monotonically_increasing_id().alias("v"), "items").checkpoint()
    holders, first = _with_smallest(numbered.select(F.explode("items").alias("u"), "v"), hub_edges)
    labels = connected_components(holders.select(F.col("v").alias("src"), F.col("m").alias("dst")), hub_edges=hub_edges)
    members = (first.join(labels, F.col("m") == F.col("node"), "left")
               .select(F.coalesce("component", "m").alias("u"), F.col("u").alias("v")))
    return _with_smallest(members, hub_edges)[0].select(F.col("v").alias("node"), F.col("m").alias("component"))
