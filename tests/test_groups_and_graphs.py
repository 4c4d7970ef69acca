"""Test group and graph operators against plain Python. They must not process a whole group or path in one task."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, when

from costlane.operators import changes, graphs, groups
from tests.support.builders import create_df
from tests.support.compare import assert_rows_equal, collect_tuples

# A long chain, a star, a cycle with a tail, a self-loop, and a dangling parent reference.
PARENTS = {
    **{node: node - 1 for node in range(1, 70)},
    0: None,
    **dict.fromkeys(range(100, 130), 5),
    **{200: 201, 201: 202, 202: 200, 203: 202, 204: 203},
    300: 300,
    400: 999,
}


def _trace_ancestors(node):
    path = [node]
    while (parent := PARENTS[path[-1]]) in PARENTS and parent not in path:
        path.append(parent)
    return path, parent in path


def _create_nodes_df(spark):
    return create_df(
        spark,
        "node int, parent int, cost bigint",
        [(*edge, edge[0] + 1) for edge in PARENTS.items()],
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("in_stripes", [False, True])
def test_running_aggregates_cover_preceding_rows(request, spark, keys, in_stripes):
    if in_stripes:
        request.getfixturevalue("tiny_tasks")
    rng = Random(1)
    rows = [
        (rng.choice([None, 1, 1, 1, rng.randrange(40)]), n, rng.choice([None, -n, n]))
        for n in range(150)
    ]
    expected = []
    for key, position, value in rows:
        preceding = [
            prev_value
            for prev_key, _, prev_value in rows[:position]
            if prev_value is not None and (prev_key == key or not keys)
        ]
        expected.append(
            (
                key,
                position,
                value,
                sum(preceding),
                min(preceding, default=None),
                max(preceding, default=None),
            )
        )
    result_df = groups.with_preceding_aggregates(
        create_df(spark, "key int, place int, value int", rng.sample(rows, len(rows))),
        keys,
        ["place"],
        total=groups.running_sum("value"),
        least=groups.running_min("value"),
        most=groups.running_max("value"),
    )
    assert_rows_equal(result_df, expected)


def test_skewed_group_is_split_into_balanced_range_buckets(spark):
    df = spark.range(8_000).withColumn(
        "key", when(col("id") >= 6_000, col("id")).otherwise(0)
    )
    bucket_sizes = dict(
        collect_tuples(
            groups.assign_range_buckets(df, ["key", "id"], 8).groupBy("stripe").count()
        )
    )
    assert len(bucket_sizes) == 8 and max(bucket_sizes.values()) < 1_600


def test_null_keys_form_their_own_group(spark):
    df = create_df(spark, "key int, value int", [(None, 1), (None, 2), (7, 4)])
    assert_rows_equal(
        groups.with_totals(df, ["key"], total=F.sum("value")),
        [(None, 1, 3), (None, 2, 3), (7, 4, 4)],
    )
    assert_rows_equal(
        groups.get_latest_records(df, ["key"], ["value"]), [(None, 2), (7, 4)]
    )


def test_latest_block_overwrites_all_rows_in_scope(spark):
    incoming_df = create_df(
        spark,
        "scope string, block int, line int",
        [("r", 1, 1), ("r", 2, 2), ("r", 2, 3), ("s", 1, 4)],
    )
    existing_df = create_df(
        spark,
        "scope string, block int, line int",
        [("r", 0, 5), ("r", 0, 6), ("t", 0, 7)],
    )
    result_df = changes.overwrite_by_scope(
        existing_df,
        changes.keep_latest_block(incoming_df, ["scope"], ["block"]),
        ["scope"],
    )
    assert_rows_equal(result_df.select("line"), zip([2, 3, 4, 7]))


def test_trace_to_roots(spark):
    expected = []
    for node in PARENTS:
        path, is_cyclic = _trace_ancestors(node)
        expected.append(
            (
                node,
                *(
                    (None,) * 3
                    if is_cyclic
                    else (path[-1], len(path) - 1, sum(path) + len(path))
                ),
            )
        )
    assert_rows_equal(
        graphs.trace_to_roots(_create_nodes_df(spark), ["cost"]), expected
    )


def test_subtree_totals(spark):
    expected = [
        (root, sum(node + 1 for node in PARENTS if root in _trace_ancestors(node)[0]))
        for root in PARENTS
    ]
    assert_rows_equal(
        graphs.subtree_totals(_create_nodes_df(spark), ["cost"]), expected
    )


def test_reachability_handles_long_chains_cycles_and_multiple_parents(spark):
    edges = [
        *PARENTS.items(),
        (201, 60),
        (500, 300),
        (500, 204),
        (501, 500),
        (600, 601),
        (601, 600),
    ]
    seeds_df = create_df(spark, "node int", zip([20, 999, 777]))
    reachable_df = graphs.find_reachable_nodes(
        seeds_df, create_df(spark, "node int, parent int", edges)
    )
    assert_rows_equal(
        reachable_df.distinct(),
        zip([*range(20, 70), *range(200, 205), 500, 501, 400, 999, 777]),
    )


def test_connected_components(spark):
    edges = [edge for edge in PARENTS.items() if edge[1] is not None]
    components_df = graphs.connected_components(
        create_df(spark, "one int, other int", edges)
    )
    members_df = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    expected = [[*range(70), *range(100, 130)], [*range(200, 205)], [300], [400, 999]]
    assert sorted(nodes for (nodes,) in collect_tuples(members_df)) == expected
