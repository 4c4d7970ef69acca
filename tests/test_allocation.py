"""Tests for allocating expenses to goods. Each case has its own registrar in a small shared dataset."""

from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from costlane.catalog import freight
from costlane.catalog.mart import DIRECT, EXPENSE_KINDS, GENERAL
from costlane.operators.allocation import allocate
from costlane.operators.bases import Policy, by_kilograms
from tests.support.builders import (
    MARCH,
    make_direct_expense,
    make_overhead_expense,
    make_row,
    make_scan,
    create_seeded_store,
    make_transfer,
    build_two_shipment_dataset,
    uid,
)
from tests.support.compare import collect_tuples

APRIL = "2025-04-01T00:00:00"

EXPECTED_ALLOCATIONS = {
    "d1": "a east 25, b east 75",
    "w1": "a east 10, b east 30",
    "g1": "a east 5, b east 15",
    "two categories": "a east 18.75, a east 37.50, b east 31.25, b east 62.50",
    "two dates": "a east 37.50, a east 37.50, b east 62.50, b east 62.50",
    "two registrar types": "a east 75, b east 125",
    "two transfers of one good": "a east 5.50, a2 east 3, b east 7.50",
    "billed a month later": "a east 1, b east 3",
    "good shipped twice": "a east 66.67, a2 east 33.33",
    "transfer with two dates": "c east 50, c west 50",
    "flagged as reversal": "a east 1, b east 3",
    "flagged as earlier": "a east 1, b east 3",
    "last instant": "a east 1, b east 3",
    "partly without department": "a east 25",
}

UNALLOCATED_REASONS = {
    "null amount": "null_amount",
    "on a receipt": "no_goods",
    "unknown department": "no_goods",
    "month without freight": "no_goods",
    "worthless goods": "zero_basis",
    "partly without department": "no_department",
}


def _build_source_rows():
    tables = build_two_shipment_dataset()
    tables[freight.WAREHOUSES] += [
        make_row(id="yard", country_id="origin"),
        make_row(id="shed", country_id="nameless", department_id="gone"),
    ]
    tables[freight.COUNTRIES] += [make_row(id="nameless")]
    tables[freight.GOODS] += [
        make_row(id="a2", amount="1", weight=2.5),
        make_row(id="free", amount="0"),
        make_row(id="bare", weight=7.5),
    ]
    shipments = {
        "t3": ([make_transfer("t3", MARCH)], ["a", "a2", "bare", "unknown"]),
        "t4": ([make_transfer("t4", MARCH)], ["a"]),
        "t5": ([make_transfer("t5", APRIL)], ["a"]),
        "t6": ([make_transfer("t6", APRIL, out_warehouse_id="yard")], ["b"]),
        "domestic": ([make_transfer("domestic", in_warehouse_id="yard")], ["c"]),
        "to nowhere": ([make_transfer("to nowhere", in_warehouse_id="shed")], ["c"]),
        "other type": (
            [make_transfer("other type", type_transfer="погрузка в машину")],
            ["free"],
        ),
        "twice": (
            [
                make_transfer("twice", type_transfer=None),
                make_transfer("twice", MARCH, out_warehouse_id="depot"),
            ],
            ["c"],
        ),
    }
    for label, (headers, goods) in shipments.items():
        tables[freight.TRANSFERS] += headers
        tables[freight.TRANSFER_LINKS] += [
            make_row(transfer_id=label, goods_id=good) for good in goods
        ]
    tables[freight.LOCATIONS] += [
        make_scan("t1", "c", goods_status=3),
        make_scan("no transfer", "c"),
        make_scan("t2", "c", sender_warehouse_id="shed"),
    ]
    tables[freight.DIRECT_EXPENSES] += [
        make_direct_expense("two dates", "t1", "100"),
        make_direct_expense("two dates", "t1", "100", "2025-01-16T00:00:00"),
        make_direct_expense("two registrar types", "t1", "100"),
        make_direct_expense("two registrar types", "t1", "100", registrar_type="note"),
        make_direct_expense("two transfers of one good", "t1", "10"),
        make_direct_expense("two transfers of one good", "t3", "6"),
        make_direct_expense("billed a month later", "t1", "4", "2025-02-01T00:00:00"),
        make_direct_expense("last instant", "t1", "4", "2025-01-31T23:59:59.999999"),
        make_direct_expense("transfer with two dates", "twice", "100"),
        make_direct_expense("null amount", "t1", None),
        make_direct_expense("on a receipt", "receipt", "5"),
        make_direct_expense("worthless goods", "other type", "6"),
    ]
    tables[freight.WAREHOUSE_EXPENSES] += [
        make_overhead_expense(
            "flagged as reversal", "4", department_id="east", storno=True
        ),
        make_overhead_expense("unknown department", "7", department_id="gone"),
    ]
    tables[freight.GENERAL_EXPENSES] += [
        make_overhead_expense("two categories", "100"),
        make_overhead_expense("two categories", "50", cost_category_id="power"),
        make_overhead_expense("good shipped twice", "100", MARCH),
        make_overhead_expense("flagged as earlier", "4", is_previous_period=True),
        make_overhead_expense("partly without department", "100", APRIL),
        make_overhead_expense("month without freight", "8", "2025-05-01T00:00:00"),
    ]
    return tables


def _parse_allocations(text):
    return sorted(
        (uid(good), uid(department), Decimal(amount))
        for good, department, amount in map(str.split, text.split(","))
    )


def _group_by_registrar(allocation):
    rows_by_registrar = defaultdict(list)
    for _, registrar, good, department, _, _, amount in collect_tuples(
        allocation.mart_rows()
    ):
        rows_by_registrar[registrar].append((good, department, amount))
    return {registrar: sorted(rows) for registrar, rows in rows_by_registrar.items()}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return create_seeded_store(
        spark, tmp_path_factory.mktemp("cases"), _build_source_rows()
    )


@pytest.fixture(scope="module")
def allocation(tables):
    return allocate(tables)


@pytest.fixture(scope="module")
def mart(allocation):
    return _group_by_registrar(allocation)


@pytest.mark.parametrize("case", EXPECTED_ALLOCATIONS)
def test_allocates_expected_amounts(mart, case):
    assert mart[uid(case)] == _parse_allocations(EXPECTED_ALLOCATIONS[case])


def test_reports_reason_for_unallocated_expenses(allocation):
    reasons = collect_tuples(allocation.unallocated().select("registrar_id", "reason"))
    assert sorted(reasons) == sorted(
        (uid(case), reason) for case, reason in UNALLOCATED_REASONS.items()
    )


def test_mart_and_rejects_reconcile_with_register_totals(allocation, mart):
    posted_total = sum(
        Decimal(row["amount"] or 0)
        for kind in EXPENSE_KINDS
        for row in _build_source_rows()[kind.register]
    )
    rejected_total = sum(
        amount or 0
        for (amount,) in collect_tuples(allocation.rejects().select("amount"))
    )
    assert (
        sum(amount for rows in mart.values() for *_, amount in rows) + rejected_total
        == posted_total
    )


def test_large_pool_allocation_matches_default_allocation(tables, mart, tiny_tasks):
    large_pool_allocation = allocate(tables)
    assert large_pool_allocation.split.has_large_pools
    assert _group_by_registrar(large_pool_allocation) == mart


def test_single_month_allocation_matches_same_month_of_full_run(tables, allocation):
    january_rows = [
        row
        for row in collect_tuples(allocation.mart_rows())
        if row[5] < datetime(2025, 2, 1)
    ]
    assert sorted(
        collect_tuples(allocate(tables, months=["2025-01"]).mart_rows())
    ) == sorted(january_rows)


def test_strictly_proportional_allocation_ignores_other_expenses_of_same_registrar(
    tables,
):
    mart = _group_by_registrar(
        allocate(tables, [GENERAL], policy=Policy(strictly_proportional=True))
    )
    assert mart[uid("two categories")] == _parse_allocations(
        "a east 12.50, a east 25, b east 37.50, b east 75"
    )


def test_allocation_by_kilograms_includes_goods_with_null_amount(tables):
    mart = _group_by_registrar(
        allocate(tables, [DIRECT], policy=Policy(weight=by_kilograms))
    )
    assert mart == {
        uid("two transfers of one good"): _parse_allocations(
            "a2 east 1.50, bare east 4.50"
        )
    }
