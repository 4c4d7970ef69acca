"""Connected components: distributed on Spark for graphs of any size, and in memory for edges within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from costlane.llm.frames import materialise
from costlane.operators.groups import aggregate_by_key


def find_star_components(pairs_df: DataFrame) -> DataFrame:
    """Return each ``node`` in a two-column edge list with its ``component``, the smallest node it is connected to.

    Alternates large-star and small-star steps until every component is a star centred on its smallest node (Kiveris
    et al., 2014). Neither step adds edges or collects a node's neighbours: their minimum uses partial aggregation.
    Self-loops are ignored.
    """
    non_loop_df = pairs_df.toDF("one", "other").filter("one != other")
    edges_df = materialise(
        non_loop_df.selectExpr(
            "greatest(one, other) as high", "least(one, other) as low"
        ).distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialise(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "component").union(
        edges_df.select("low", "low").distinct()
    )


def assign_component_ids(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in the connected component of each row's ``node``."""
    components_df = find_star_components(edges_df)
    min_ids_df = aggregate_by_key(
        components_df.join(nodes_df, "node"), ["component"], reached=F.min("first_id")
    )
    joined_df = nodes_df.join(
        components_df.join(min_ids_df, "component").select("node", "reached"),
        "node",
        "left",
    )
    return joined_df.withColumn("component_id", coalesce("reached", "first_id")).drop(
        "reached"
    )


def find_min_reachable(
    nodes: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node connected to each node. ``src`` and ``dst`` index ``nodes``, which may have duplicates."""
    unique_nodes, inverse = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(unique_nodes))
    src = inverse[src]
    dst = inverse[dst]
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]
    return unique_nodes[roots[inverse]]


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return aggregate_by_key(edges_df, ["high"], least=F.min("low"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = edges_df.join(
        _min_neighbours(edges_df).withColumnRenamed("high", "low"), "low", "left"
    )
    return joined_df.selectExpr("high", "coalesce(least, low) as low")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = edges_df.join(_min_neighbours(edges_df), "high")
    return joined_df.selectExpr(
        "if(low = least, high, low) as high", "least as low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) as (node, is_high)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(expr("bool_or(is_high) and count(*) > 1 as inside"))
        .filter("inside")
        .isEmpty()
    )
