"""Connected components of large graphs.

Two steps alternate until the edges stay as they are: every node's larger
neighbours are linked to its smallest neighbour, then its smaller neighbours
and itself are. Distances shrink by a factor in each round, so the number of
rounds grows with the logarithm of the longest chain. A node's smallest
neighbour is a grouped minimum, which combines partially before the shuffle,
and the joins that follow can be split by adaptive execution if a node has very
many neighbours. Each round ends in a reliable checkpoint, so a lost executor
repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillstar.session import checkpoint_root


def _linked_to_smallest(pairs: DataFrame, kept) -> DataFrame:
    """Link the ``kept`` neighbours ``b`` of each node ``a`` to the smallest of them all and the node."""
    smallest = pairs.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return pairs.filter(kept).join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def connected_components(edges: DataFrame, first: str, second: str) -> DataFrame:
    """(node, component): each node that has an edge, and its component's smallest node.

    Both columns of ``edges`` must have one type. Edges have no direction;
    repeated ones, and nodes linked only to themselves, are allowed, and edges
    with a null end are ignored. Without edges there are no rows.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.col(first).alias("a"), F.col(second).alias("b")).dropna()
    nodes = edges.select("a").union(edges.select("b")).distinct().checkpoint()
    links = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        links = _linked_to_smallest(both, F.col("b") > F.col("a")).filter("a != b").distinct()
        own = links.groupBy("a").agg(F.min("b").alias("b"))
        links = _linked_to_smallest(links, F.lit(True)).union(own).filter("a != b").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (nodes.join(links, nodes.a == links.a, "left")
            .select(nodes.a.alias("node"), F.coalesce(links.b, nodes.a).alias("component")))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """(left, component): each left node and the smallest left node that it is linked with, in any number of steps."""
    side = lambda column, mark: F.concat(F.lit(mark), F.col(column).cast("string"))
    marked = edges.select(side(left, "0").alias("l"), side(right, "1").alias("r"))
    kind = edges.schema[left].dataType
    found = connected_components(marked, "l", "r").filter(F.col("node").startswith("0"))
    return found.select(*(F.substring(c, 2, 1 << 30).cast(kind).alias(n) for c, n in (("node", left), ("component", "component"))))
