"""Tests for physical plan properties that determine whether jobs scale to large datasets."""

import re

import pytest

from costlane.catalog.mart import GENERAL
from costlane.operators.allocation import allocate
from costlane.queries import feed
from costlane.runtime import broadcast_if_small
from costlane.sources.tables import TableFolder


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_general_allocation_does_not_shuffle_after_join(spark, data_dir, plan_of):
    plan = plan_of(allocate(TableFolder(spark, data_dir), [GENERAL]).mart_rows())
    post_join_plan, join_marker, _ = plan.partition("SortMergeJoin")
    assert join_marker and "Exchange" not in post_join_plan
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


@pytest.mark.parametrize(
    "run",
    [
        feed.validate_packages,
        feed.route_blocks,
        feed.repeated_block_keys,
        feed.parse_goods_rows,
        feed.schema_drift_report,
        feed.field_fill_profile,
    ],
)
def test_filters_do_not_reparse_json_payloads(spark, data_dir, plan_of, run):
    parse_json_lines = [
        line
        for line in plan_of(run(spark, data_dir)).splitlines()
        if "parseJson" in line
    ]
    assert 1 <= len(parse_json_lines) <= 2
    assert not any(re.search(r"- (Filter|FileScan)", line) for line in parse_json_lines)


def test_only_small_dataframes_get_broadcast_hint(spark, plan_of, tiny_tasks):
    assert "broadcast" in plan_of(broadcast_if_small(spark.range(5), 5), "extended")
    assert "broadcast" not in plan_of(broadcast_if_small(spark.range(6), 6), "extended")
