"""Test exact proportional allocation for single-task pools and pools too large for one task."""

from collections import defaultdict
from decimal import Decimal
from itertools import product
from random import Random

import pytest

from costlane.functions.money import MONEY
from costlane.operators.split import SplitRule, compute_weight_totals
from tests.support import by_hand
from tests.support.builders import parse_amounts, create_df
from tests.support.compare import assert_rows_equal, collect_tuples

# Each case is (amount, weights in recipient order, expected allocations).
SPLIT_CASES = {
    "exact": ("100", "1 3", "25 75"),
    "a cent short": ("100", "1 4 7", "8.33 33.33 58.34"),
    "a cent over": ("200", "1 4 7", "16.67 66.67 116.66"),
    "highest share, not highest remainder": ("1", "104 204 692", "0.10 0.20 0.70"),
    "halves away from zero": ("0.10", "1 3", "0.03 0.07"),
    "tied shares": ("100", "1 1 1", "33.34 33.33 33.33"),
    "fewer cents than recipients": ("0.02", "1 1 1 1 1 1", "0.01 0.01 0 0 0 0"),
    "negative amount": ("-100", "1 4 7", "-8.34 -33.33 -58.33"),
    "rest below a cent": ("10.005", "1 3", "2.50 7.505"),
    "just below half a cent": ("1", "49999.99 9950000.01", "0 1"),
    "zero weight": ("100", "0 5", "0 100"),
    "negative weight": ("100", "-1 4", "-33.33 133.33"),
    "null weight": ("100", "5 null", "100"),
    "zero total": ("100", "2 -2", ""),
    "null amount": ("null", "1 3", ""),
    "no recipients": ("100", "", ""),
    "eighteen digits": (
        "99999999999999.9999",
        "99999999999999.9999 " * 10,
        "9999999999999.9999" + " 1e13" * 9,
    ),
}

RANDOM_RULE = SplitRule(
    pool=["pool"],
    group=["pool", "bill"],
    denominator=["bill"],
    recipient=["who"],
    more_ties=["line"],
    copies="copies",
)


@pytest.fixture(params=["whole pools", "striped pools"])
def is_striped(request):
    if request.param == "striped pools":
        request.getfixturevalue("tiny_tasks")
    return request.param == "striped pools"


def _weigh_cases(spark, cases, precision=2):
    charges = [(name, *parse_amounts(amount)) for name, (amount, _, _) in cases.items()]
    basis = [
        (name, *entry)
        for name, (_, weights, _) in cases.items()
        for entry in enumerate(parse_amounts(weights))
    ]
    return compute_weight_totals(
        create_df(spark, f"name string, amount {MONEY}", charges),
        create_df(spark, f"name string, who int, weight {MONEY}", reversed(basis)),
        SplitRule(
            pool=["name"], group=["name"], recipient=["who"], precision=precision
        ),
    )


def _generate_charges_and_basis():
    """Generate skewed data: one pool has most basis rows, one bill a third of the charges, and many shares tie."""
    rng = Random(5)
    weights = parse_amounts("0 1 1 1 2.5 -1 40 0.0001")
    amounts = parse_amounts("null 0 0.07 -3.3333 100 100 12345.6789")
    pool_sizes = {0: 70, 1: 9, 2: 2, 3: 1, 5: 30}
    basis = [
        (pool, recipient, rng.choice(weights), rng.choice([1, 1, 1, 2, 7]))
        for pool, size in pool_sizes.items()
        for recipient in (*range(1, size), None)
    ]
    charges = [
        (rng.randrange(5), rng.choice([0, rng.randrange(9)]), line, rng.choice(amounts))
        for line in range(24)
    ]
    return charges, basis


def _compute_expected_split(charges, basis):
    """Return the first rank and total allocated amount for each (charge line, recipient) pair."""
    joined_rows = [
        (pool, bill, line, amount, recipient, weight)
        for (pool, bill, line, amount), (
            basis_pool,
            recipient,
            weight,
            copies,
        ) in product(charges, basis)
        if pool == basis_pool and amount is not None
        for _ in range(copies)
    ]
    weight_totals = defaultdict(int)
    groups = defaultdict(list)
    results = {}
    for _, bill, *_, weight in joined_rows:
        weight_totals[bill] += weight
    for pool, bill, line, amount, recipient, weight in joined_rows:
        if weight_totals[bill]:
            share = by_hand.compute_share(
                amount, weight, weight_totals[bill], Decimal("0.01")
            )
            groups[pool, bill].append((-share, recipient is None, recipient, line))
    for group_key, members in groups.items():
        members.sort()
        target_total = sum(
            charge[-1] or 0 for charge in charges if charge[:2] == group_key
        )
        allocations = by_hand.distribute_remainder(
            target_total, [-member[0] for member in members], Decimal("0.01")
        )
        for rank, ((*_, recipient, line), amount) in enumerate(
            zip(members, allocations), start=1
        ):
            results.setdefault((line, recipient), [rank, 0])[1] += amount
    return results


def test_split_matches_expected_allocations(spark, is_striped):
    split = _weigh_cases(spark, SPLIT_CASES)
    expected = [
        (name, *entry)
        for name, (_, _, amounts) in SPLIT_CASES.items()
        for entry in enumerate(parse_amounts(amounts))
    ]
    assert split.has_large_pools == is_striped
    assert_rows_equal(split.settled.select("name", "who", "allocated"), expected)


def test_precision_sets_rounding_increment(spark):
    split = _weigh_cases(spark, {"whole": ("100.5", "1 1 1", "")}, precision=0)
    assert_rows_equal(
        split.settled.select("who", "allocated"), enumerate(parse_amounts("32.5 34 34"))
    )


def test_reports_rounding_adjustments(spark, is_striped):
    split = _weigh_cases(spark, {"odd": ("1.0049", "1 1 1 1 1 1 1", "")})
    assert collect_tuples(split.gaps) == [
        ("odd", 7, *parse_amounts("1.0049 0.98 0.0249"), 0, 2, Decimal("0.0049"))
    ]


def test_random_charge_allocations_match_reference(spark, is_striped):
    charges, basis = _generate_charges_and_basis()
    expected = _compute_expected_split(charges, basis)
    split = compute_weight_totals(
        create_df(spark, f"pool int, bill int, line int, amount {MONEY}", charges),
        create_df(spark, f"pool int, who int, weight {MONEY}, copies int", basis),
        RANDOM_RULE,
    )
    assert split.has_large_pools == is_striped
    assert_rows_equal(
        split.settled.select("line", "who", "allocated"),
        [(*key, values[1]) for key, values in expected.items()],
    )
    ranked_df = split.ranked.select("line", "who", "share_rank", "allocated")
    assert_rows_equal(ranked_df, [(*key, *values) for key, values in expected.items()])
