"""Connected components of labels that occur together, by alternating star contraction.

Edges link every token of a cell to the cell's smallest token (a star, k - 1 edges for
k tokens), never all pairs. Each round hangs every node's larger neighbours, then its
smaller ones, under the smallest node it knows of, so the distance to the component's
smallest node shrinks geometrically: a chain of n links takes about log(n) rounds. The
edges of each round are checkpointed to the shared folder, which cuts the lineage and
survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loghours.session import shared_dir


def star_edges(token_lists: DataFrame, column: str = "tokens") -> DataFrame:
    """Edges (src, dst) from each token list's tokens to its smallest token."""
    hub = F.array_min(column)
    return (
        token_lists.select(F.explode(column).alias("src"), hub.alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    hubs = both.groupBy("src").agg(F.min("dst").alias("low"))
    return (
        both.join(hubs, "src")
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.least("src", "low").alias("dst"))
        .distinct()
    )


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them (edges point down)."""
    hubs = edges.groupBy("src").agg(F.min("dst").alias("low"))
    return (
        edges.join(hubs, "src")
        .select(F.explode(F.array(F.struct(F.col("src").alias("src"), F.col("low").alias("dst")),
                                  F.struct(F.col("dst").alias("src"), F.col("low").alias("dst")))).alias("e"))
        .select("e.src", "e.dst")
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, root) where root is the smallest node of the node's component.

    nodes: one column `node`; edges: `src`, `dst`, in one direction or both. Nodes of
    edges must be among the nodes; null nodes get a null root.
    """
    shared_dir(nodes.sparkSession)  # checkpoints need a folder
    edges = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = _hang_smaller(_hang_larger(edges)).checkpoint()
    roots = edges.select(F.col("src").alias("node"), F.col("dst").alias("root"))
    return nodes.select("node").distinct().join(roots, "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"))


def component_sizes(assignments: DataFrame) -> DataFrame:
    """(node, root, size): size is the number of distinct nodes in the component."""
    sizes = assignments.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    return assignments.join(sizes, "root").select("node", "root", F.col("size").cast("bigint"))
