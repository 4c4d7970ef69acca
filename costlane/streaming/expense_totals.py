"""Maintain running monthly expense totals from the package stream, without rewriting the registers.

A reposted document must retract its previous version's contribution. Each registrar's current subtotals are
therefore stored with the position of their source block, and only a later block replaces them. This makes the
totals independent of delivery order and makes batch replays idempotent.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from costlane.catalog.freight import FREIGHT_CATALOG
from costlane.catalog.mart import EXPENSE_KINDS
from costlane.catalog.specs import Catalog, Source, Table
from costlane.functions.money import MONEY, MONEY_SCALE, sum_or_zero
from costlane.functions.months import month_label_sql
from costlane.operators.changes import keep_latest_block, get_matching_rows
from costlane.operators.packages import (
    LOAD_ORDER,
    accepted_rows,
    validate_for_sources,
    build_cast_exprs,
)
from costlane.reports.contents import union_tables
from costlane.runtime import materialize_lookup, materialize
from costlane.sources.store import Partition, Store
from costlane.streaming.runner import for_each_update, with_months_of_keys

_REGISTERS = [kind.register for kind in EXPENSE_KINDS]
_GROUP_KEYS = ["table_name", "month", "cost_category_id"]
_REGISTRAR_KEYS = ["table_name", "registrar_id"]
_MIN_LOAD_POSITION = {"package_id": -(2**63), "block_pos": -1}

EXPENSE_TOTALS = Table(
    "expense_monthly_totals",
    {
        **dict.fromkeys(_GROUP_KEYS, "string"),
        "expense_rows": "bigint",
        "amount": MONEY_SCALE,
    },
)

REGISTRAR_SUBTOTALS = Table(
    "expense_registrar_parts",
    {
        "registrar_id": "string",
        "package_id": "bigint",
        "block_pos": "int",
        **EXPENSE_TOTALS.columns,
    },
    {"of_month": "month"},
)


def keep_expense_totals(
    store: Store, packages: DataFrame, catalog: Catalog = FREIGHT_CATALOG
) -> DataStreamWriter:
    """Maintain row counts and total amounts per register, month and category.

    The stored registers seed the totals and are treated as the oldest blocks.
    """
    min_position = {name: lit(value) for name, value in _MIN_LOAD_POSITION.items()}
    stored_df = union_tables(
        store, _REGISTERS, date="timestamp_ntz", cost_category_id="string", amount=MONEY
    )
    initial_df = _compute_registrar_subtotals(
        _to_expense_entries(
            stored_df.withColumnRenamed("scope_id", "registrar_id").withColumns(
                min_position
            )
        )
    )
    initial_df = store.spark.readStream.schema(REGISTRAR_SUBTOTALS.schema).parquet(
        store.keep_once("expense-parts", initial_df)
    )

    accepted_df = accepted_rows(
        validate_for_sources(_REGISTERS, packages, catalog), _REGISTERS
    )
    incoming_df = _to_expense_entries(
        accepted_df.select(
            "*", inline(array(coalesce(*map(_extract_expense, _REGISTERS))))
        ),
        "values",
    )
    entries_df = with_months_of_keys(
        incoming_df.unionByName(initial_df, allowMissingColumns=True), _REGISTRAR_KEYS
    )
    return for_each_update(
        store, entries_df, "expense_totals", partial(_apply_batch, store)
    )


def _apply_batch(store: Store, updated: DataFrame, months: set[Partition]) -> None:
    incoming_df = _compute_registrar_subtotals(
        updated.filter("row is not null").select("row.*")
    )
    updated_keys = [
        materialize_lookup(updated.filter("row is null").select(*_REGISTRAR_KEYS))
    ]
    existing_df = get_matching_rows(
        store.read(REGISTRAR_SUBTOTALS, months), updated_keys
    ).select(*incoming_df.columns)
    latest_df = materialize(
        keep_latest_block(
            existing_df.unionByName(incoming_df), _REGISTRAR_KEYS, LOAD_ORDER
        ).distinct()
    )
    store.merge(REGISTRAR_SUBTOTALS, latest_df, updated_keys, within=months)
    unchanged_df = store.read(EXPENSE_TOTALS).filter(
        ~col("month").isin([month for month, in months])
    )
    store.write(
        EXPENSE_TOTALS,
        unchanged_df.unionByName(
            _sum_entries(store.read(REGISTRAR_SUBTOTALS, months), *_GROUP_KEYS)
        ),
    )


def _extract_expense(register: Source) -> Column:
    """Return a struct of an accepted row's typed expense fields, or null if it belongs to another register."""
    expense_fields = ("registrar_id", "date", "cost_category_id", "amount")
    cast_exprs = dict(zip(register.table.columns, build_cast_exprs(register)))
    return when(
        col("table_name") == register.table_name,
        struct(*(expr(cast_exprs[name]) for name in expense_fields)),
    )


def _to_expense_entries(df: DataFrame, *extra_columns: str) -> DataFrame:
    entries_df = df.selectExpr(
        "*", f"{month_label_sql('date')} as month", "1L as expense_rows"
    )
    return entries_df.select(*REGISTRAR_SUBTOTALS.columns, *extra_columns)


def _compute_registrar_subtotals(entries_df: DataFrame) -> DataFrame:
    """Aggregate entries into subtotals for each version of each registrar."""
    return _sum_entries(entries_df, *_GROUP_KEYS, "registrar_id", *LOAD_ORDER)


def _sum_entries(entries_df: DataFrame, *keys: str) -> DataFrame:
    sums = F.sum("expense_rows").alias("expense_rows"), sum_or_zero("amount").alias(
        "amount"
    )
    return entries_df.groupBy(*keys).agg(*sums)
