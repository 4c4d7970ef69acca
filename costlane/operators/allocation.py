"""Allocation rules that transform expenses into cost mart rows.

* A direct expense is allocated to the goods of the transfer that it was billed for.
* A warehouse expense is allocated to the goods that its department dispatched in the same month.
* A general expense is allocated to all goods loaded for export in the same month.

The rules differ only in the pool of goods that an expense is allocated to. Every key includes the kind and the
month, so any combination of kinds and months can be allocated in a single split.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from costlane.catalog.mart import (
    DIRECT,
    EXPENSE_KINDS,
    GENERAL,
    MART_KEY,
    MART_REJECTS,
    WAREHOUSE,
    ExpenseKind,
)
from costlane.functions.money import MONEY
from costlane.functions.months import filter_by_months
from costlane.operators import bases
from costlane.operators.bases import DEFAULT_POLICY, Months, Policy
from costlane.operators.groups import union_all
from costlane.operators.split import Split, SplitRule, compute_weight_totals
from costlane.runtime import repartition_by_keys, get_task_row_limit
from costlane.sources.tables import TableReader

# Months to allocate for each expense kind; None means all months.
Slices = Mapping[ExpenseKind, Months]

EXPENSE_KEY = [
    "type_expense",
    "registrar_id",
    "cost_category_id",
    "date",
    "goods_doc_id",
    "registrar_type",
]
SETTLEMENT_KEY = [
    "type_expense",
    "registrar_id",
    "cost_category_id",
    "goods_doc_id",
    "date",
]

# Mart key columns that come from the expense.
_POSTING = ["registrar_id", "cost_category_id", "date"]

# SQL expression for the join key between expenses and goods, by expense kind.
_POOL_EXPRESSIONS = {
    DIRECT: "goods_doc_id",
    WAREHOUSE: "month || ' ' || department_id",
    GENERAL: "month",
}


def get_expense_rows(
    tables: TableReader, kind: ExpenseKind, months: Months = None
) -> DataFrame:
    """Read an expense register into the common schema: the expense key, ``month``, ``amount``, ``pool`` and ``kind``.

    Only direct expenses have a document and a registrar type.
    """
    register_cols = kind.register.table.columns
    key_exprs = [
        name if name in register_cols else f"string(null) as {name}"
        for name in EXPENSE_KEY[1:]
    ]
    return filter_by_months(tables.read(kind.register), months).selectExpr(
        f"'{kind.label}' as type_expense",
        *key_exprs,
        "month",
        "amount",
        *_pool_columns(kind),
    )


def get_all_expense_rows(tables: TableReader, months: Months = None) -> DataFrame:
    """Return the union of the three expense registers."""
    return union_all(get_expense_rows(tables, kind, months) for kind in EXPENSE_KINDS)


@dataclass(frozen=True)
class Allocation:
    """The result of allocating expenses to goods by weight; see :func:`allocate`."""

    slices: Slices
    split: Split

    def shares(self, *kinds: ExpenseKind) -> DataFrame:
        """Return the allocated amounts in the mart schema for the given kinds (all by default).

        Mart keys may be duplicated, which is fine for reports that only sum amounts.
        """
        allocated_df = self.split.settled.filter("department_id is not null")
        if kinds:
            allocated_df = allocated_df.filter(
                col("kind").isin(*(kind.code for kind in kinds))
            )
        return allocated_df.selectExpr(*MART_KEY, "allocated as amount")

    def mart_rows(self, *kinds: ExpenseKind) -> DataFrame:
        """Return :meth:`shares` aggregated to one row per mart key.

        Only direct shares need aggregating, since a registrar can bill one good through several transfers.
        """
        kinds = kinds or tuple(self.slices)
        dfs = []
        if DIRECT in kinds:
            direct_df = self.shares(DIRECT)
            # Co-locating a posting's rows improves shuffle and file compression and lets one task aggregate them.
            if self._postings_fit_tasks:
                direct_df = repartition_by_keys(
                    direct_df, _POSTING, self.split.pair_count
                )
            dfs.append(
                direct_df.groupBy(*MART_KEY).agg(
                    F.sum("amount").cast(MONEY).alias("amount")
                )
            )
        if other_kinds := [kind for kind in kinds if kind != DIRECT]:
            dfs.append(self.shares(*other_kinds))
        return union_all(dfs)

    @cached_property
    def _postings_fit_tasks(self) -> bool:
        direct_df = self.split.charges.filter(col("kind") == DIRECT.code)
        row_limit = get_task_row_limit(direct_df.sparkSession)
        oversized_df = (
            direct_df.groupBy(*_POSTING)
            .agg(F.sum("pairs").alias("pairs"))
            .filter(col("pairs") > row_limit)
        )
        return self.split.pair_count <= row_limit or oversized_df.isEmpty()

    def is_clustered_by_month(self, kind: ExpenseKind) -> bool:
        """Return whether most of a kind's rows are already in single-month partitions, ready to be written."""
        return kind != DIRECT and self.split.has_large_pools

    def unallocated(self) -> DataFrame:
        """Return the expenses that are not fully allocated to the mart, each with the first applicable ``reason``."""
        reason = (
            when(isnull("amount"), "null_amount")
            .when(isnull("pairs"), "no_goods")
            .when(col("weight_total") == 0, "zero_basis")
            .when(col("oversized"), "oversized_share")
            .when(col("incomplete"), "no_department")
        )
        return self.split.charges.select(
            *EXPENSE_KEY, "amount", reason.alias("reason")
        ).filter("reason is not null")

    def rejects(self) -> DataFrame:
        """Return the amounts excluded from the mart. Rejects plus mart rows reconcile to the register totals."""
        rejected_df = (
            self.unallocated()
            .filter("reason != 'no_department'")
            .selectExpr("*", "string(null) as goods_id")
        )
        # A warehouse expense is allocated within its own department, so its shares never have a null department.
        if kind_codes := [kind.code for kind in self.slices if kind != WAREHOUSE]:
            rejected_df = rejected_df.unionByName(
                self.split.incomplete.filter(col("kind").isin(kind_codes))
                .filter("department_id is null")
                .selectExpr(
                    *EXPENSE_KEY,
                    "goods_id",
                    "allocated as amount",
                    "'no_department' as reason",
                )
            )
        return rejected_df.select(*MART_REJECTS.columns)


def allocate(
    tables: TableReader,
    kinds: Sequence[ExpenseKind] = EXPENSE_KINDS,
    months: Months = None,
    policy: Policy = DEFAULT_POLICY,
) -> Allocation:
    """Allocate the given expense kinds for the given months (all by default)."""
    return allocate_slices(tables, dict.fromkeys(kinds, months), policy)


def allocate_slices(
    tables: TableReader,
    slices: Slices,
    policy: Policy = DEFAULT_POLICY,
    registrars_df: DataFrame | None = None,
) -> Allocation:
    """Allocate the given months of each kind, optionally filtering direct expenses by ``registrar_id``.

    Weight totals never span months or registrars, so a slice yields the same rows as it would in a full run.
    """
    expense_dfs, goods_dfs = [], []
    for kind, months in slices.items():
        expenses_df = get_expense_rows(tables, kind, months)
        if kind == DIRECT:
            expenses_df = (
                expenses_df
                if registrars_df is None
                else expenses_df.join(registrars_df, "registrar_id", "left_semi")
            )
            goods_df = bases.carried_goods(
                tables,
                None if months is None and registrars_df is None else expenses_df,
            )
        elif kind == WAREHOUSE:
            goods_df = bases.dispatched_goods(tables, months, policy)
        else:
            goods_df = bases.exported_goods(tables, months, policy)
        expense_dfs.append(expenses_df)
        goods_dfs.append(
            goods_df.selectExpr(
                *_pool_columns(kind), "goods_id", "department_id", "copies"
            )
        )
    basis_df = bases.with_weights(union_all(goods_dfs), tables, policy)
    return Allocation(
        slices,
        compute_weight_totals(
            _with_denominator(union_all(expense_dfs)),
            basis_df,
            _build_split_rule(policy),
        ),
    )


def explain_direct(
    tables: TableReader, months: Months = None, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return a breakdown of direct allocations, with one row per expense, good and transfer header row."""
    goods_df = (
        bases.with_linked_goods(bases.transfer_departures(tables), tables)
        .withColumnRenamed("transfer_id", "goods_doc_id")
        .selectExpr(
            *_pool_columns(DIRECT), "goods_id", "department_id", "transfer_date"
        )
    )
    expenses_df = _with_denominator(get_expense_rows(tables, DIRECT, months))
    rule = replace(
        _build_split_rule(policy),
        copies=None,
        more_ties=("registrar_type", "transfer_date"),
    )
    return compute_weight_totals(
        expenses_df, bases.with_weights(goods_df, tables, policy), rule
    ).ranked.selectExpr(
        *DIRECT.register.key,
        "goods_id",
        "transfer_date",
        "department_id",
        "weight as basis",
        "weight_total as basis_total",
        "share",
        "share_rank",
        "correction",
        "allocated as amount",
    )


def _pool_columns(kind: ExpenseKind) -> list[str]:
    return [f"{_POOL_EXPRESSIONS[kind]} as pool", f"'{kind.code}' as kind"]


def _with_denominator(expenses_df: DataFrame) -> DataFrame:
    """Add ``direct_category_id``, a grouping key for weight totals.

    Expenses share one total per registrar and month; direct expenses are also grouped by document and category.
    """
    return expenses_df.selectExpr(
        "*", f"if(kind = '{DIRECT.code}', cost_category_id, null) as direct_category_id"
    )


def _build_split_rule(policy: Policy) -> SplitRule:
    denominator_cols = (
        "registrar_id",
        "month",
        "type_expense",
        "goods_doc_id",
        "direct_category_id",
    )
    return SplitRule(
        pool=("pool", "kind"),
        group=SETTLEMENT_KEY,
        denominator=() if policy.strictly_proportional else denominator_cols,
        recipient=("goods_id", "department_id"),
        copies="copies",
        precision=policy.precision,
    )
