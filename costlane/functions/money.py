"""Exact money arithmetic.

Spark rounds a decimal quotient to as few as six places, so rounding it again to cents can be off by one.
Shares are therefore computed in integer *units*, the smallest increment of a stored amount.
"""

from __future__ import annotations

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    least,
    lit,
    nullif,
    rint,
    when,
)

PLACES = 4
MONEY = f"decimal(18,{PLACES})"
MONEY_SCALE = f"decimal(28,{PLACES})"
WHOLE = "decimal(38,0)"

# Conservative error bound for an estimated share, which accumulates six rounding errors of up to 2**-53 each.
_MAX_RELATIVE_ERROR = 2.0**-48


class ResidualSplit(NamedTuple):
    """The absolute value of a rounding residual, split across recipients. All components are non-negative."""

    even_steps: Column
    leftover_steps: Column
    rest_units: Column


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated towards zero."""
    return call_function("div", dividend, lit(divisor))


def sign_of(number: Column) -> Column:
    """Return -1 for a negative number and 1 otherwise."""
    return when(number < 0, -1).otherwise(1)


def step_units(precision: int) -> int:
    """Return the rounding step in units for ``precision`` decimal places, e.g. 100 for cents."""
    if not 0 <= precision <= PLACES:
        raise ValueError(f"precision must be from 0 to {PLACES}, not {precision}")
    return 10 ** (PLACES - precision)


def to_units(amount: Column) -> Column:
    """Convert a decimal amount to integer units."""
    return (amount.cast(MONEY) * 10**PLACES).cast("bigint")


def from_units(units: Column | str, money_type: str = MONEY) -> Column:
    """Convert integer units to a decimal amount."""
    units = col(units) if isinstance(units, str) else units
    return (units.cast("decimal(28,0)") * lit(Decimal(1).scaleb(-PLACES))).cast(
        money_type
    )


def round_money(number: Column, precision: int) -> Column:
    """Round half away from zero and cast to ``MONEY``, returning null on NaN or overflow.

    Doubles are rounded from their shortest decimal representation, so 1.005 becomes 1.01.
    """
    return number.try_cast(f"decimal(38,{precision})").try_cast(MONEY)


def total(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or null if all are null."""
    return F.sum(amount).cast(MONEY_SCALE)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null total with zero."""
    return coalesce(amount, lit(0)).cast(MONEY_SCALE)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, or zero if all are null."""
    return coalesce_zero(F.sum(amount))


def share_rate(amount: Column, weight_total: Column, step: int) -> Column:
    """Estimate the number of half steps of ``amount`` per unit of weight, as a double."""
    return (
        amount.cast("double") * 2 / (nullif(weight_total, lit(0)).cast("double") * step)
    )


def rounded_share(
    amount: Column,
    weight: Column,
    weight_total: Column,
    step: int,
    rate: Column | None = None,
) -> Column:
    """``amount * weight / weight_total`` rounded once to a multiple of ``step``, halves away from zero.

    All values are in units; ``weight_total`` is a whole decimal, and zero gives null. A double decides wherever its
    error cannot reach the next half step, so large amounts cost no more than small ones. The few other shares are
    divided as decimals. ``rate`` is the amount's :func:`share_rate`, if that has been worked out already.
    """
    estimate = (
        share_rate(amount, weight_total, step) if rate is None else rate
    ) * weight
    is_estimate_safe = (
        F.abs(estimate - rint(estimate)) >= F.abs(estimate) * _MAX_RELATIVE_ERROR
    )
    divisor = nullif(weight_total, lit(0))
    wide_product = (amount * 2).cast(WHOLE) * weight
    doubled_share = ((wide_product - wide_product % divisor) / divisor).cast("bigint")
    half_steps = when(is_estimate_safe, estimate.cast("bigint")).otherwise(
        integer_divide(doubled_share, step)
    )
    return integer_divide(half_steps + sign_of(estimate), 2) * step


def split_residual(
    residual: Column, recipient_count: Column, step: int
) -> ResidualSplit:
    """Split a residual into equal steps per recipient, leftover steps and a remainder smaller than one step."""
    steps = integer_divide(F.abs(residual), step)
    return ResidualSplit(
        integer_divide(steps, recipient_count),
        steps % recipient_count,
        F.abs(residual) % step,
    )


def residual_adjustment(
    residual: Column,
    recipient_count: Column,
    offset: Column,
    run_size: Column,
    step: int,
) -> Column:
    """Return the residual allocated to ``run_size`` consecutive recipients, starting at the zero-based ``offset``.

    Every recipient gets the equal steps. Leftover steps are assigned one each in order, and the first recipient
    also gets the remainder.
    """
    split = split_residual(residual, recipient_count, step)
    leftover_steps = greatest(lit(0), least(run_size, split.leftover_steps - offset))
    remainder_units = when(offset == 0, split.rest_units).otherwise(0)
    return sign_of(residual) * (
        (split.even_steps * run_size + leftover_steps) * step + remainder_units
    )
