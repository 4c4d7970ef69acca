"""Iterative algorithms for graphs and hierarchies of any depth.

Each iteration shortens paths by a constant factor, so the iteration count is logarithmic in the path length.
No iteration increases the row count, and each one ends with a checkpoint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, least

from costlane.operators.groups import aggregate_by_key
from costlane.runtime import broadcast_if_small, materialize_with_metrics


def trace_to_roots(nodes_df: DataFrame, sum_cols: Sequence[str] = ()) -> DataFrame:
    """Find the root of each ``node`` by following ``parent`` until it is null or not a known node.

    Returns ``node``, its ``root``, the ``depth`` in hops, and the sum of each of ``sum_cols`` along the path,
    including both endpoints. All columns except ``node`` are null if the path enters a cycle.
    """
    initial_df = _with_known_parent(nodes_df).selectExpr(
        "node", "next", "node as root", "0L as depth", *sum_cols
    )
    paths_df, metrics = materialize_with_metrics(initial_df, open=count("next"))
    prev_open_count = None
    # If an iteration resolves no paths, all remaining open paths must lead into cycles.
    while metrics.open not in (0, prev_open_count):
        prev_open_count = metrics.open
        next_paths_df = broadcast_if_small(
            paths_df.selectExpr("node as next", "struct(*) as onward"), metrics.rows
        )
        extended_df = paths_df.join(next_paths_df, "next").selectExpr(
            "node",
            "onward.next",
            "onward.root",
            "depth + onward.depth + 1",
            *_add_struct_fields_sql(nodes_df, sum_cols, "onward"),
        )
        paths_df, metrics = materialize_with_metrics(
            paths_df.filter("next is null").union(extended_df).hint("rebalance"),
            open=count("next"),
        )
    result_exprs = (
        f"if(next is null, {name}, null) as {name}"
        for name in ("root", "depth", *sum_cols)
    )
    return paths_df.withColumn("depth", col("depth").try_cast("int")).selectExpr(
        "node", *result_exprs
    )


def subtree_totals(nodes_df: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Sum ``sum_cols`` over each ``node`` and all of its descendants in the ``parent`` hierarchy.

    Each node is counted once, even in a cycle. The columns must not be null.
    """
    dtypes = dict(nodes_df.dtypes)
    sum_exprs = {name: F.sum(name).cast(dtypes[name]) for name in sum_cols}
    initial_df, initial_metrics = materialize_with_metrics(
        _with_known_parent(nodes_df).select("node", "next", *sum_cols)
    )

    # Pointer jumping: after k iterations a node sums its subtree to a depth of 2**k - 1 and points 2**k hops up.
    state_df = initial_df
    receiver_count = None
    prev_receiver_count = -1
    while receiver_count not in (0, prev_receiver_count):
        jumps_df = state_df.selectExpr("node as next", "next as jump")
        descendant_sums_df = aggregate_by_key(
            state_df, ["next"], **sum_exprs
        ).selectExpr("next as node", "struct(*) as got")
        state_df, metrics = materialize_with_metrics(
            state_df.join(
                broadcast_if_small(jumps_df, initial_metrics.rows), "next", "left"
            )
            .join(
                broadcast_if_small(descendant_sums_df, initial_metrics.rows),
                "node",
                "left",
            )
            .selectExpr(
                "node",
                "jump as next",
                "got is not null as receives",
                *_add_struct_fields_sql(nodes_df, sum_cols, "got"),
            ),
            receivers=count_if("receives"),
        )
        prev_receiver_count = receiver_count
        receiver_count = metrics.receivers

    acyclic_totals_df = state_df.filter("not receives").select("node", *sum_cols)
    if not receiver_count:
        return acyclic_totals_df

    # Nodes that still receive sums are on a cycle. Each gets the total of all nodes that can reach that cycle.
    cycles_df = connected_components(
        initial_df.join(state_df.filter("receives"), "node", "left_semi").select(
            "node", "next"
        )
    )
    cycle_totals_df = aggregate_by_key(
        initial_df.drop("next")
        .join(state_df.select("node", "next"), "node")
        .join(cycles_df.withColumnRenamed("node", "next"), "next"),
        ["component"],
        **sum_exprs,
    )
    return acyclic_totals_df.unionByName(
        cycles_df.join(cycle_totals_df, "component").select("node", *sum_cols)
    )


def find_reachable_nodes(seeds_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return the seed nodes and every ``node`` reachable from them along edges from ``parent`` to ``node``.

    The result may contain duplicates. Each node with multiple parents on a path adds one iteration.
    """
    # A null parent marks the node as reached.
    initial_df = (
        edges_df.select("node", "parent")
        .dropna()
        .unionByName(seeds_df.select("node"), allowMissingColumns=True)
    )
    state_df, metrics = materialize_with_metrics(
        initial_df, reached=count_if(isnull("parent"))
    )
    prev_reached_count = 0
    while prev_reached_count < metrics.reached < metrics.rows:
        prev_reached_count = metrics.reached
        # Prune unreached parents with no incoming edges, and skip over those with a single predecessor.
        incoming_df = aggregate_by_key(
            state_df,
            ["node"],
            is_reached=expr("bool_or(parent is null)"),
            only_way=expr("if(min(parent) = max(parent), min(parent), null)"),
        )
        advanced_df = state_df.join(
            broadcast_if_small(
                incoming_df.withColumnRenamed("node", "parent"), metrics.rows
            ),
            "parent",
        )
        advanced_df = advanced_df.selectExpr(
            "node", "if(is_reached, null, coalesce(only_way, parent))"
        )
        state_df, metrics = materialize_with_metrics(
            state_df.filter("parent is null").union(advanced_df).hint("rebalance"),
            reached=count_if(isnull("parent")),
        )
    return state_df.filter("parent is null").select("node")


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column undirected edge list with its ``component``, a representative node ID.

    Each iteration maps every node to the node with the lowest hash among itself and its neighbours.
    The hash is reseeded on every iteration, so the ordering of IDs cannot slow convergence.
    """
    symmetric_edges_df = edges_df.toDF("one", "another").selectExpr(
        "stack(2, one, another, another, one) as (node, other)"
    )
    remaining_edges_df, edge_metrics = materialize_with_metrics(
        symmetric_edges_df.distinct()
    )
    mappings: list[tuple[DataFrame, int]] = []
    while not mappings or edge_metrics.rows:
        min_sort_key = F.min(
            least(
                _hash_sort_key("node", len(mappings)),
                _hash_sort_key("other", len(mappings)),
            )
        )
        mapping_df, node_metrics = materialize_with_metrics(
            remaining_edges_df.groupBy("node").agg(
                min_sort_key["node"].alias("component")
            )
        )
        mappings.append((mapping_df, node_metrics.rows))
        lookup_df = broadcast_if_small(mapping_df, node_metrics.rows)
        remaining_edges_df, edge_metrics = materialize_with_metrics(
            remaining_edges_df.join(lookup_df, "node")
            .join(lookup_df.toDF("other", "other_component"), "other")
            .filter("component != other_component")
            .selectExpr("component as node", "other_component as other")
            .distinct()
        )

    # Compose the mappings in reverse order, smallest first, so the full node set is joined only once.
    components_df, row_count = mappings.pop()
    for earlier_df, earlier_count in reversed(mappings):
        components_df = _compose_component_mappings(
            earlier_df, broadcast_if_small(components_df, row_count)
        )
        row_count = earlier_count
    return components_df


def _with_known_parent(nodes_df: DataFrame) -> DataFrame:
    """Add a ``next`` column holding the parent if it exists as a node, or null otherwise."""
    return nodes_df.join(
        nodes_df.selectExpr("node as parent", "node as next"), "parent", "left"
    )


def _add_struct_fields_sql(
    nodes_df: DataFrame, sum_cols: Sequence[str], struct_col: str
) -> list[str]:
    """Build SQL expressions that sum each column with the same-named field of a nullable struct."""
    dtypes = dict(nodes_df.dtypes)
    return [
        f"cast({name} + zeroifnull({struct_col}.{name}) as {dtypes[name]}) as {name}"
        for name in sum_cols
    ]


def _hash_sort_key(column: str, seed: int) -> Column:
    return expr(f"struct(xxhash64({column}, {seed}) as hash, {column} as node)")


def _compose_component_mappings(
    earlier_df: DataFrame, later_df: DataFrame
) -> DataFrame:
    joined_df = earlier_df.join(
        later_df.toDF("component", "final"), "component", "left"
    )
    return joined_df.selectExpr("node", "coalesce(final, component) as component")
