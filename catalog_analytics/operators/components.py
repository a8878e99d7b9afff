"""Connected components of a graph held as an edge DataFrame.

Two steps alternate: every node's larger neighbours are linked to the smallest
node around it, then every node and its smaller neighbours to the smallest of
those.  Components keep their nodes, and links turn into stars around each
component's smallest node in a number of rounds that grows with the logarithm
of the component's size, for chains as for hubs.  A round is two grouped minima and two joins;
the driver only compares a checksum of the links.  Lineage is cut every round
with a reliable checkpoint in the shared checkpoint folder, so a
lost executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalog_analytics.session import ensure_checkpoint_dir


def star_links(df: DataFrame, group: str, node: str) -> DataFrame:
    """Link every node of a group to the group's smallest node.

    A group of m nodes gives m - 1 links instead of m^2 pairs; the minimum per
    group is a partial aggregate, so a huge group is never gathered whole.
    """
    members = df.select(group, node).where(F.col(group).isNotNull() & F.col(node).isNotNull()).distinct()
    anchors = members.groupBy(group).agg(F.min(node).alias("__anchor"))
    return (
        members.join(anchors, group)
        .where(F.col(node) != F.col("__anchor"))
        .select(F.col(node).alias("src"), F.col("__anchor").alias("dst"))
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst`` and is
    treated as undirected.  Returns ``node``, ``label``.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    # Links point from the larger to the smaller node throughout.
    links = (
        edges.where("src != dst")
        .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("near"))
        .distinct()
        .checkpoint()
    )
    state = _fingerprint(links)
    while True:
        links = _to_smallest_below(_to_smallest_around(links)).checkpoint()
        before, state = state, _fingerprint(links)
        if state == before:
            break
    return nodes.join(links, "node", "left").select("node", F.coalesce("near", "node").alias("label"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "near"))).first())


def _to_smallest_around(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
    smallest = both.groupBy("node").agg(F.min(F.least("node", "near")).alias("smallest"))
    return (
        both.where("near > node").join(smallest, "node")
        .select(F.col("near").alias("node"), F.col("smallest").alias("near"))
        .distinct()
    )


def _to_smallest_below(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("node").agg(F.min("near").alias("smallest"))
    moved = links.join(smallest, "node").where("near != smallest").select(F.col("near").alias("node"), F.col("smallest").alias("near"))
    return moved.unionByName(smallest.withColumnRenamed("smallest", "near")).distinct()
