"""Connected components, distributed for edge DataFrames and in memory for small graphs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.tables import get_shuffle_partitions, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, root) for each non-root node, where root is its component's minimum id.

    `edges` has (id, root) with root <= id. Alternating large-star and small-star steps (Kiveris
    et al. 2014) converge in a logarithmic number of rounds on long chains. Adjacency lists are
    never collected: each step is a min aggregation and a join, which is salted where high-degree
    roots could cause skew.
    """
    edges = stored(edges.filter("id != root").select("id", "root").distinct(), "edges")
    while not _is_forest_of_stars(edges):
        relinked = _large_star(edges)
        min_roots = relinked.groupBy("id").agg(F.min("root").alias("least"))
        star_edges = relinked.join(min_roots, "id").selectExpr(
            "explode(array(id, root)) AS id", "least"
        )
        edges = stored(
            star_edges.filter("id != least").toDF("id", "root").distinct(), "edges"
        )
    return edges


def local_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node in `range(n_nodes)` with the minimum node id in its component."""
    root = np.arange(n_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def _large_star(edges: DataFrame) -> DataFrame:
    """Run the large-star step: relink each edge to the minimum root of its current root."""
    salt = F.pmod(F.hash("id"), F.lit(get_shuffle_partitions(edges.sparkSession)))
    salted = edges.withColumn("salt", salt)
    min_roots = edges.groupBy(F.col("id").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    lookup = salted.select("root", "salt").distinct().join(min_roots, "root")
    return salted.join(lookup, ["root", "salt"], "left").selectExpr(
        "id", "nvl(lowest, root) root"
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, id, true, root, false) AS (node, has_root)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(has_root) AND count(*) > 1").alias("tangled")
    )
    return nodes.filter("tangled").count() == 0
