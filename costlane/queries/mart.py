"""Jobs that write and refresh the cost mart."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from costlane.catalog.freight import (
    GOODS,
    DELETION_QUEUE,
    TRANSFER_LINKS,
    TRANSFERS,
    WAREHOUSES,
)
from costlane.catalog.mart import (
    DIRECT,
    EXPENSE_KINDS,
    GENERAL,
    MART,
    WAREHOUSE,
    ExpenseKind,
)
from costlane.functions.months import Period
from costlane.operators.allocation import Allocation, allocate
from costlane.operators.bases import DEFAULT_POLICY
from costlane.operators.impact import ALLOCATION_INPUTS, Impact
from costlane.operators.loading import LoadPreview, NetChanges, changes_to
from costlane.plans import recalculate, refresh
from costlane.plans.delete import apply_deletion_queue
from costlane.queries.inputs import read_declared_columns, create_working_copy
from costlane.reports import costs
from costlane.runtime import run_concurrently
from costlane.sources.tables import TableFolder

RECALCULATED_PERIOD = Period(date(2024, 6, 15), date(2025, 6, 10))
REPORTED_PERIOD = Period(date(2024, 5, 20), date(2025, 8, 3))
RECALCULATED_MONTH = date(2024, 12, 1)


def recalculate_period(
    spark: SparkSession, data_dir: str, period: Period = RECALCULATED_PERIOD
) -> DataFrame:
    """Populate an empty mart with all three expense kinds for a period, expanded to whole months."""
    store = create_working_copy(TableFolder(spark, data_dir), ALLOCATION_INPUTS)
    recalculate.recalculate_period(store, period)
    return read_declared_columns(store, MART)


def recalculate_month(
    spark: SparkSession,
    data_dir: str,
    month: date = RECALCULATED_MONTH,
    kind: ExpenseKind = GENERAL,
) -> DataFrame:
    """Build the mart, apply the queued deletions, then recalculate one partition (month and expense kind)."""
    store = create_working_copy(TableFolder(spark, data_dir), ALLOCATION_INPUTS)
    recalculate.recalculate_all(store)
    apply_deletion_queue(store)
    recalculate.recalculate_period(store, Period(month, month), [kind])
    return read_declared_columns(store, MART)


def load_and_recalculate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: load all packages, and calculate the mart from the updated tables."""
    tables = TableFolder(spark, data_dir)
    store = create_working_copy(tables, ALLOCATION_INPUTS)
    refresh.load_and_recalculate(store, tables.packages())
    return read_declared_columns(store, MART)


def replace_mart_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish post-load direct and warehouse costs, overwriting only the partitions present in the new allocation."""
    tables = TableFolder(spark, data_dir)
    store = create_working_copy(tables, ALLOCATION_INPUTS)
    _, new_allocation = run_concurrently(
        spark,
        [
            partial(recalculate.recalculate_all, store),
            partial(_allocate_after_load, tables, [DIRECT, WAREHOUSE]),
        ],
    )
    recalculate.store_allocation(store, new_allocation, keep_stale=True)
    return read_declared_columns(store, MART)


def refresh_direct_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the packages, recalculate only the affected direct costs, and return the changes."""
    tables = TableFolder(spark, data_dir)
    store = create_working_copy(
        tables, [DIRECT.register, TRANSFERS, TRANSFER_LINKS, GOODS, WAREHOUSES]
    )
    recalculate.recalculate_all(store, [DIRECT])
    return refresh.load_and_refresh_direct(store, tables.packages())


def allocation_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expenses and shares rejected from the mart, with rejection reasons."""
    return allocate(TableFolder(spark, data_dir)).rejects()


def mart_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how loading the packages would restate each department's monthly costs."""
    tables = TableFolder(spark, data_dir)
    before, after = run_concurrently(
        spark,
        [
            partial(allocate, tables),
            partial(_allocate_after_load, tables, EXPENSE_KINDS),
        ],
    )
    return costs.restatement(
        before.shares(),
        after.shares(),
        before.split.pair_count + after.split.pair_count,
    )


def stale_mart_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the months and expense kinds that need recalculating once the packages are loaded."""
    tables = TableFolder(spark, data_dir)
    return (
        Impact(_compute_input_changes(tables), tables, DEFAULT_POLICY)
        .stale_parts()
        .select("month", "type_expense")
        .distinct()
    )


def period_report(
    spark: SparkSession, data_dir: str, period: Period = REPORTED_PERIOD
) -> DataFrame:
    """Report each month of a period with its status and the cost allocated per expense kind."""
    return costs.monthly_totals(
        allocate(TableFolder(spark, data_dir), months=period.months).mart_rows(), period
    )


def _compute_input_changes(tables: TableFolder) -> NetChanges:
    return changes_to(
        list(ALLOCATION_INPUTS), tables.packages(), queue=tables.read(DELETION_QUEUE)
    )


def _allocate_after_load(
    tables: TableFolder, kinds: Sequence[ExpenseKind]
) -> Allocation:
    return allocate(LoadPreview(tables, _compute_input_changes(tables)), kinds)
