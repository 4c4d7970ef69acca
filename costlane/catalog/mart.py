"""Definitions of the cost mart tables and the three expense kinds that populate them."""

from __future__ import annotations

from dataclasses import dataclass

from costlane.catalog.freight import (
    DIRECT_EXPENSES,
    GENERAL_EXPENSES,
    WAREHOUSE_EXPENSES,
)
from costlane.catalog.specs import MONTH_PARTITIONS, Source, Table
from costlane.functions.money import MONEY


@dataclass(frozen=True)
class ExpenseKind:
    """An expense kind: its partition value, its ``type_expense`` label in the mart and its source register."""

    code: str
    label: str
    register: Source


DIRECT = ExpenseKind("direct", "Прямые расходы", DIRECT_EXPENSES)
WAREHOUSE = ExpenseKind("warehouse", "Складские расходы", WAREHOUSE_EXPENSES)
GENERAL = ExpenseKind("general", "Общие расходы", GENERAL_EXPENSES)
EXPENSE_KINDS = (DIRECT, WAREHOUSE, GENERAL)

_KIND_CODES = ", ".join(f"'{kind.label}', '{kind.code}'" for kind in EXPENSE_KINDS)

# A slice is one (month, expense kind) partition, the mart's unit of recalculation.
SLICE_PARTITIONS = MONTH_PARTITIONS | {"kind": f"decode(type_expense, {_KIND_CODES})"}

MART = Table(
    "dm_goods_expense_alloc",
    {
        "type_expense": "string",
        "registrar_id": "string",
        "goods_id": "string",
        "department_id": "string",
        "cost_category_id": "string",
        "date": "timestamp_ntz",
        "amount": MONEY,
    },
    partitions=SLICE_PARTITIONS,
)

MART_KEY = [name for name in MART.columns if name != "amount"]

# Amounts rejected from the mart, with the reason: entire expenses (goods_id is null) or individual shares.
MART_REJECTS = Table(
    "dm_allocation_rejects",
    {
        "type_expense": "string",
        "registrar_id": "string",
        "cost_category_id": "string",
        "date": "timestamp_ntz",
        "goods_doc_id": "string",
        "registrar_type": "string",
        "goods_id": "string",
        "amount": MONEY,
        "reason": "string",
    },
    partitions=SLICE_PARTITIONS,
)
