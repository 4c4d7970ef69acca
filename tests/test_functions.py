"""Tests for column expressions that handle money, months and upstream value formats."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from costlane.functions import money, months
from costlane.functions.values import exceeds_scale
from tests.support import by_hand
from tests.support.builders import parse_amounts, create_df
from tests.support.compare import collect_tuples

MAX_UNITS = 10**18 - 1
UNITS = st.integers(-(10**6), 10**6) | st.integers(-MAX_UNITS, MAX_UNITS)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            UNITS, UNITS, st.integers(0, 10**6) | st.integers(0, 10**24), st.booleans()
        ),
        min_size=100,
    )
)
@example(
    [
        (10_000, 499_999_900, 99_500_000_099, False),
        (MAX_UNITS, MAX_UNITS, 0, True),
        (100, 1, 0, False),
    ]
)
def test_share_is_rounded_once_at_any_magnitude(spark, samples):
    cases = [
        (amount, weight, (abs(weight) + extra_weight + 1) * (-1) ** is_negative)
        for amount, weight, extra_weight, is_negative in samples
    ]
    df = create_df(spark, f"a bigint, w bigint, total {money.WHOLE}", cases)
    shares = collect_tuples(
        df.select(money.rounded_share(col("a"), col("w"), col("total"), 100))
    )
    assert shares == [(by_hand.compute_share(*case, 100),) for case in cases]


def test_share_is_null_when_total_is_zero(spark):
    share = money.rounded_share(lit(5), lit(0), lit(0).cast(money.WHOLE), 100)
    assert collect_tuples(spark.range(1).select(share)) == [(None,)]


def test_round_money_uses_decimal_representation_of_doubles(spark):
    doubles_df = create_df(
        spark,
        "x double",
        [(x,) for x in (1.005, -1.005, 2.675, 1e-9, float("nan"), float("inf"), 1e15)],
    )
    rounded = [
        value
        for (value,) in collect_tuples(
            doubles_df.select(money.round_money(col("x"), 2))
        )
    ]
    assert rounded == parse_amounts("1.01 -1.01 2.68 0 null null null")


@pytest.mark.parametrize("precision", [-1, 5])
def test_step_units_rejects_unsupported_precision(precision):
    with pytest.raises(ValueError, match="precision"):
        money.step_units(precision)


def test_exceeds_scale_counts_only_significant_digits(spark):
    expected = {
        "1.23450000": False,
        "1.23451": True,
        "123451e-5": True,
        "1.23451e1": False,
        "0e-9": False,
        "100": False,
    }
    df = create_df(spark, "x string", zip(expected))
    assert dict(collect_tuples(df.select("x", exceeds_scale(col("x"), 4)))) == expected


def test_period_covers_whole_months_across_year_boundary():
    assert months.Period(date(2024, 11, 30), date(2025, 2, 1)).months == [
        "2024-11",
        "2024-12",
        "2025-01",
        "2025-02",
    ]
    assert months.Period(date(1, 1, 5), date(1, 1, 5)).months == ["0001-01"]


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="after its end"):
        months.Period(date(2025, 1, 16), date(2025, 1, 15))


def test_filter_by_months_uses_half_open_intervals(spark):
    in_range = [
        datetime(1, 1, 1),
        datetime(2025, 1, 1),
        datetime(2025, 1, 31, 23, 59, 59, 999_999),
        datetime.max,
    ]
    out_of_range = [datetime(2024, 12, 31, 23, 59, 59, 999_999), datetime(2025, 2, 1)]
    df = create_df(spark, "date timestamp_ntz", zip(in_range + out_of_range))
    filtered_rows = collect_tuples(
        months.filter_by_months(df, ["2025-01", "0001-01", "9999-12"])
    )
    assert filtered_rows == list(
        zip(in_range, ["0001-01", "2025-01", "2025-01", "9999-12"])
    )
    assert months.filter_by_months(df, []).isEmpty()


def test_utc_day_and_seconds_between_ignore_session_time_zone(spark):
    dst_interval = (datetime(2025, 3, 9, 1), datetime(2025, 3, 9, 4, 0, 0, 500_000))
    schema = "earlier timestamp_ntz, later timestamp_ntz, instant timestamp"
    df = create_df(spark, schema, [(*dst_interval, datetime(2025, 3, 1, tzinfo=UTC))])
    result_df = df.select(
        months.seconds_between(col("earlier"), col("later")), months.utc_day("instant")
    )
    assert collect_tuples(result_df) == [(Decimal("10800.5"), date(2025, 3, 1))]
