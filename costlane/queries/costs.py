"""Management reports over a mart computed from the input folder's tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from costlane.catalog.freight import DEPARTMENTS, GOODS, GOODS_TYPES
from costlane.catalog.mart import DIRECT
from costlane.operators.allocation import get_all_expense_rows, allocate
from costlane.operators.bases import Policy, by_kilograms, by_value
from costlane.operators.loading import changes_to
from costlane.reports import costs, expenses
from costlane.runtime import run_concurrently
from costlane.sources.tables import TableFolder


def goods_landed_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's landed cost by expense kind, along with its margin."""
    tables = TableFolder(spark, data_dir)
    return costs.landed_costs(allocate(tables).shares(), tables.read(GOODS))


def client_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clients by margin: their charges minus the costs allocated to their goods."""
    tables = TableFolder(spark, data_dir)
    return costs.ranked_client_margins(allocate(tables).shares(), tables.read(GOODS))


def compare_direct_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each client's direct costs when allocated by value and by weight in kilograms."""
    tables = TableFolder(spark, data_dir)
    policies = [Policy(weight=by_value), Policy(weight=by_kilograms)]
    value_allocation, weight_allocation = run_concurrently(
        spark,
        [partial(allocate, tables, [DIRECT], policy=policy) for policy in policies],
    )
    comparison = costs.cost_shift(
        value_allocation.shares(), weight_allocation.shares(), tables.read(GOODS)
    )
    return comparison.withColumnsRenamed(
        {"cost": "cost_by_value", "other_cost": "cost_by_weight"}
    )


def department_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cost by month, department, expense kind and category, with subtotals at every level."""
    tables = TableFolder(spark, data_dir)
    allocation = allocate(tables)
    return costs.department_rollup(
        allocation.shares(), tables.read(DEPARTMENTS), allocation.split.pair_count
    )


def top_cost_goods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten goods by allocated cost for each department and month."""
    tables = TableFolder(spark, data_dir)
    return costs.costliest_goods(
        allocate(tables).shares(), tables.read(GOODS), count=10
    )


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and upper quantiles of cost per item, by month and expense kind."""
    return costs.cost_quantiles(allocate(TableFolder(spark, data_dir)).shares())


def category_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly trend for each cost category."""
    return expenses.category_trend(get_all_expense_rows(TableFolder(spark, data_dir)))


def goods_type_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up goods and their direct costs along the goods type hierarchy read from the packages."""
    tables = TableFolder(spark, data_dir)
    direct_allocation, type_changes = run_concurrently(
        spark,
        [
            partial(allocate, tables, [DIRECT]),
            partial(changes_to, [GOODS_TYPES], tables.packages()),
        ],
    )
    rollup = costs.goods_type_rollup(
        direct_allocation.shares(),
        tables.read(GOODS),
        type_changes.inserts(GOODS_TYPES),
    )
    return rollup.withColumnRenamed("cost", "direct_cost")
