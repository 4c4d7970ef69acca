"""Queries for expense allocations and their intermediate calculations."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from costlane.catalog.mart import DIRECT, GENERAL, MART_REJECTS, WAREHOUSE, ExpenseKind
from costlane.catalog.specs import Table
from costlane.functions.money import MONEY, round_money
from costlane.operators import bases
from costlane.operators.allocation import get_all_expense_rows, allocate, explain_direct
from costlane.operators.bases import Policy
from costlane.operators.split import SplitRule, compute_weight_totals
from costlane.queries.inputs import create_empty_store
from costlane.reports import expenses
from costlane.sources.tables import TableFolder

log = logging.getLogger(__name__)

ORDERS = Table("orders", {"o_orderkey": "bigint", "o_totalprice": "double"})
ORDER_LINES = Table(
    "lineitem",
    {
        "l_orderkey": "bigint",
        "l_partkey": "bigint",
        "l_suppkey": "bigint",
        "l_extendedprice": "double",
    },
)
PRICE_LIMIT = 1e12


def allocate_direct(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Allocate each transfer's direct expenses to its goods by value, exact to the cent."""
    return _allocate_and_report(TableFolder(spark, data_dir), DIRECT, output)


def allocate_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Allocate each department's warehouse expenses to the goods it dispatched in the same month."""
    return _allocate_and_report(TableFolder(spark, data_dir), WAREHOUSE, output)


def allocate_general(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Allocate each month's overhead across all goods loaded for export in that month."""
    return _allocate_and_report(TableFolder(spark, data_dir), GENERAL, output)


def allocate_overhead_proportional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate warehouse and general expenses strictly by value, regardless of how many a registrar posts."""
    policy = Policy(strictly_proportional=True)
    return allocate(
        TableFolder(spark, data_dir), [WAREHOUSE, GENERAL], policy=policy
    ).mart_rows()


def allocate_direct_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate direct expenses by weight in kilograms instead of by value, to compare the two policies."""
    return allocate(
        TableFolder(spark, data_dir), [DIRECT], policy=Policy(weight=bases.by_kilograms)
    ).mart_rows()


def allocate_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's total to its line items by price, applying the same algorithm to non-freight data."""
    tables = TableFolder(spark, data_dir)
    orders = tables.read(ORDERS).select(
        col("o_orderkey").alias("l_orderkey"), _round_price_to_cents("o_totalprice")
    )
    lines = tables.read(ORDER_LINES).select(
        "l_orderkey", "l_partkey", "l_suppkey", _round_price_to_cents("l_extendedprice")
    )
    rule = SplitRule(
        pool=["l_orderkey"],
        group=["l_orderkey"],
        recipient=["l_partkey", "l_suppkey"],
        amount="o_totalprice",
        weight="l_extendedprice",
        precision=2,
    )
    return (
        compute_weight_totals(orders, lines, rule)
        .settled.groupBy(*rule.pool, *rule.recipient)
        .agg(
            count("*").alias("line_count"),
            F.sum("allocated").cast(MONEY).alias("amount"),
        )
    )


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the three expense registers into the control totals that allocations must match."""
    return expenses.target_totals(get_all_expense_rows(TableFolder(spark, data_dir)))


def dispatch_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the goods dispatched per department and month, with their warehouse expense allocation weights."""
    tables = TableFolder(spark, data_dir)
    goods = bases.with_weights(bases.dispatched_goods(tables), tables)
    basis = expenses.weighted_basis(goods, ["month", "department_id"])
    return basis.withColumnsRenamed(
        {"copies": "dispatches", "pool_basis": "department_basis"}
    )


def export_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the goods loaded for export per month, with their overhead allocation weights."""
    tables = TableFolder(spark, data_dir)
    basis = expenses.weighted_basis(
        bases.with_weights(bases.exported_goods(tables), tables), ["month"]
    )
    return basis.withColumnsRenamed({"copies": "loadings", "pool_basis": "month_basis"})


def explain_direct_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each direct expense share with its weight, rank and rounding correction, for auditing."""
    return explain_direct(TableFolder(spark, data_dir))


def settlement_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each expense's rounding difference and how it was distributed across the shares."""
    return expenses.rounding_gaps(allocate(TableFolder(spark, data_dir)))


def reconcile_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the expense registers against the mart and report unallocated amounts."""
    tables = TableFolder(spark, data_dir)
    return expenses.reconcile(
        get_all_expense_rows(tables), allocate(tables).mart_rows()
    )


def unallocated_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expenses that cannot be fully allocated, with reasons, without computing shares."""
    return allocate(TableFolder(spark, data_dir)).unallocated()


def estimate_department_overhead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each department's monthly overhead from aggregate totals only."""
    return expenses.estimate_overhead(TableFolder(spark, data_dir))


def _allocate_and_report(
    tables: TableFolder, kind: ExpenseKind, output: str | None
) -> DataFrame:
    """Return the mart rows for one expense kind and write rejected rows, with reasons, to a table in ``output``."""
    allocation = allocate(tables, [kind])
    store = create_empty_store(tables, output)
    overwrite_partitions = {
        (month, code)
        for month, code in store.partitions(MART_REJECTS)
        if code == kind.code
    }
    store.write(MART_REJECTS, allocation.rejects(), overwrite_partitions)
    log.info(
        "%s expenses and shares that the mart cannot hold: %s",
        kind.code,
        store.folder.path_of(MART_REJECTS.name),
    )
    return allocation.mart_rows()


def _round_price_to_cents(price_col: str) -> Column:
    return when(F.abs(price_col) < PRICE_LIMIT, round_money(col(price_col), 2)).alias(
        price_col
    )
